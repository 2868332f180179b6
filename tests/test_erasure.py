"""Erased customers are gone from every layer, and nothing else changes."""

import datetime as dt
import json
import os
from collections import Counter

import pytest

from tierline.model import BATCH_EXTRACT, CUSTOMERS, ENTITY_EXTRACT, SCHEMAS, UNREAD_DELIVERIES
from tierline.plans.erasure import erase, erase_customers
from tierline.sources.warehouse import Warehouse

DAY = dt.datetime(2026, 3, 1)


def as_pairs(text):
    """The document with every member in order, repeated ones included, and numbers as delivered."""
    return json.loads(text, object_pairs_hook=lambda p: ("object", p), parse_float=str, parse_int=str)


def is_erased(element):
    """A plain reading of the rule: every twentieth customer."""
    members = dict(element[1])
    kind, number = members.get("entity_type"), members.get("entity_id")
    digits = isinstance(number, str) and number.removeprefix("-").isdecimal() and number.isascii()
    return isinstance(kind, str) and kind.strip(" ").lower() == "customer" and digits and abs(int(number)) < 2**63 and int(number) % 20 == 0


def expected_document(text):
    """The document without the erased elements, or as it was if it cannot be loaded."""
    try:
        doc = as_pairs(text)
    except (TypeError, ValueError):
        return text
    if not isinstance(doc, tuple):
        return text
    data = [v for k, v in doc[1] if k == "batch_data"]
    if any(v is not None and (not isinstance(v, list) or any(not isinstance(e, tuple) for e in v)) for v in data):
        return text
    return "object", [(k, [e for e in v if not is_erased(e)] if k == "batch_data" and v else v) for k, v in doc[1]]


def readable(text, like):
    return text if isinstance(like, str) or like is None else as_pairs(text)


def test_documents_keep_all_but_the_erased_elements(spark, tmp_path):
    """Made-up deliveries with numbers, escapes and members that are easily spoilt."""
    who = lambda i, kind="customer", rest="": f'{{"entity_id": {i}, "entity_type": "{kind}", "entity": {{"first_name": "I\\"da: \\u00e9\\n"{rest}}}}}'
    texts = [
        f'{{"batch_id": 7, "source_system": "s:\\"1\\"", "batch_data": [{who(20)}, {who(21)}, {who(40, " CUSTOMER ")}], "big": 12345678901234567890.10}}',
        f'{{"batch_data": [{who(20, "product")}, {who(20)}, {who(3, rest=", " + chr(34) + "n" + chr(34) + ": [1.50, -0, 1e5, true, null, {}]")}], "note": {{"a": ["x", 1.0]}}, "none": null, "yes": true}}',
        f'{{"batch_data": [{who(chr(34) + "60" + chr(34))}, {who(chr(34) + "6 0" + chr(34))}, {who("null")}, {who("20.0")}, {who("[20]")}]}}',
        f'{{"batch_data": [{who(20)}], "batch_data": [{who(1)}]}}', f'{{"batch_data": [{who(1)}], "batch_data": [{who(80)}]}}',
        f'{{"batch_data": [{who(20)}, 5]}}', f'{{"batch_data": [{who(20)}]', f'{{"batch_data": {who(20)}}}', '{"batch_data": null}', "", None, "[]",
        f'{{ "batch_data" : [ {who(21)} ] }}', f'{{"batch_data": [{who(0)}, {who(-20)}, {who(99999999999999999999)}]}}',
    ]
    wh = Warehouse(spark, None, str(tmp_path))
    ids = [None, -1, *range(len(texts) - 2)]
    wh.append(BATCH_EXTRACT, spark.createDataFrame([(i, DAY, t) for i, t in zip(ids, texts)], SCHEMAS[BATCH_EXTRACT]))
    report = {r.customer_id: r.landed_elements for r in erase(wh, lambda i: i % 20 == 0).collect()}
    assert report == {20: 3, 40: 1, 60: 1, 80: 1, 0: 1, -20: 1}
    left = {r.batch_id: r.json_data for r in wh.table(BATCH_EXTRACT).collect()}
    assert left[10] == texts[12]
    for i, text in zip(ids, texts):
        want = expected_document(text)
        assert readable(left[i], want) == want, text
    assert sorted(r.batch_id for r in wh.table(UNREAD_DELIVERIES).collect()) == [3, 4, 5, 7, 8, 9]


def test_a_whole_warehouse_forgets_and_a_rerun_finds_nothing(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    before, wh = Warehouse(spark, root), Warehouse(spark, root, str(tmp_path))
    rows = lambda w, name: Counter(map(tuple, w.table(name).collect()))
    assert erase_customers(spark, root, work=str(tmp_path)).count() > 0
    kept = lambda r: not (r[2] is not None and r[2] % 20 == 0 and (r[4] or "").strip(" ").lower() == "customer")
    assert rows(wh, ENTITY_EXTRACT) == Counter({r: n for r, n in rows(before, ENTITY_EXTRACT).items() if kept(r)})
    assert rows(wh, CUSTOMERS.table) == Counter({r: n for r, n in rows(before, CUSTOMERS.table).items() if r[2] is None or r[2] % 20})
    documents = lambda w, change: Counter((r[0], r[1], repr(change(r[2]))) for r in rows(w, BATCH_EXTRACT).elements())
    assert documents(wh, expected_document) == documents(before, expected_document)
    assert all(readable(r[2], expected_document(r[2])) == expected_document(r[2]) for r in rows(wh, BATCH_EXTRACT))
    assert erase_customers(spark, root, work=str(tmp_path)).count() == 0


def test_a_stopped_erasure_is_completed_by_the_next(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, None, str(tmp_path))
    wh.append(ENTITY_EXTRACT, spark.createDataFrame([(1, 1, 20, DAY, "customer", "{}"), (1, 2, 3, DAY, "customer", "{}")], SCHEMAS[ENTITY_EXTRACT]))
    wh.append(CUSTOMERS.table, spark.createDataFrame([(1, 1, 20, "a", "b", "F"), (1, 2, 3, "a", "b", "F")], SCHEMAS[CUSTOMERS.table]))
    whole = wh.replace
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(wh, "replace", lambda name, *a, **k: whole(name, *a, **k) if name != CUSTOMERS.table else (_ for _ in ()).throw(RuntimeError("stopped")))
        erase(wh, lambda i: i == 20)
    assert [tuple(r) for r in erase(wh, lambda i: i == 20).collect()] == [(20, 0, 0, 1)]
    assert [r.customer_id for r in wh.table(CUSTOMERS.table).collect()] == [r.entity_id for r in wh.table(ENTITY_EXTRACT).collect()] == [3]
