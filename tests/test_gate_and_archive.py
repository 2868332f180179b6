"""Batches pass the staging gate whole or not at all, and deliveries leave the landing table once staged."""

import datetime as dt
import json
import os
from collections import Counter

import pytest

from tierline.model import BATCH_ARCHIVE, BATCH_EXTRACT, CUSTOMERS, ENTITY_EXTRACT, HELD_BATCHES, PRODUCTS, SCHEMAS
from tierline.plans import archive, gate
from tierline.plans.ingest import load_new_events
from tierline.plans.staging import stage_all_new_events
from tierline.sources.warehouse import Warehouse

DAY = dt.datetime(2026, 3, 1)


def add(spark, wh, table, rows):
    wh.append(table, spark.createDataFrame(rows, SCHEMAS[table]))


def event(batch, i, kind="customer", **body):
    return (batch, i, i, DAY, kind, json.dumps(body or {"first_name": "Ida"}))


def test_a_batch_is_staged_whole_or_held(spark, tmp_path):
    """Made-up events; the prices "free" and the 60-letter name cannot be staged."""
    wh = Warehouse(spark, None, str(tmp_path))
    add(spark, wh, ENTITY_EXTRACT, [
        event(1, 1), event(1, 2, "product", unit_price=3), event(2, 3), event(2, 3), event(2, 4, "product", unit_price="free"),
        event(3, 5, first_name="x" * 60), event(4, 6), event(5, 7, "Customer")])
    report = lambda: sorted(map(tuple, gate.publish_batches(wh).collect()))
    held = [(2, "held", 2, 1, 1), (3, "held", 1, 0, 1)]
    assert report() == [(1, "published", 1, 1, 0), *held, (4, "published", 1, 0, 0)]
    staged = lambda: (sorted(r.entity_event_id for r in wh.table(CUSTOMERS.table).collect()), [r.entity_event_id for r in wh.table(PRODUCTS.table).collect()])
    assert staged() == ([1, 6], [2]) and report() == held and staged() == ([1, 6], [2])
    # The faulty price is corrected in the raw layer: the batch passes although the marks are beyond it.
    events = wh.table(ENTITY_EXTRACT)
    wh.replace(ENTITY_EXTRACT, events.where("entity_event_id != 4").union(spark.createDataFrame([event(2, 4, "product", unit_price=8)], SCHEMAS[ENTITY_EXTRACT])))
    assert report() == [held[1], *[(2, "published", 2, 1, 0)]][::-1] and staged() == ([1, 3, 3, 6], [2, 4])
    assert [tuple(r) for r in wh.table(HELD_BATCHES).collect()] == [(3, "customer")]


def test_a_stopped_gate_run_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, None, str(tmp_path))
    add(spark, wh, ENTITY_EXTRACT, [event(1, 1), event(1, 2, "product", unit_price=3)])
    whole = wh.append
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(wh, "append", lambda name, *a, **k: whole(name, *a, **k) if name != PRODUCTS.table else (_ for _ in ()).throw(RuntimeError("stopped")))
        gate.publish_batches(wh)
    gate.publish_batches(wh)
    assert wh.table(CUSTOMERS.table).count() == wh.table(PRODUCTS.table).count() == 1


def test_deliveries_are_archived_once_staged(spark, tmp_path, monkeypatch):
    person = {"entity_id": 1, "entity_type": "customer", "entity": {"first_name": "Ida"}}
    unfit = {"entity_id": 2, "entity_type": "product", "entity": {"unit_price": "free"}}
    doc = lambda *elements: json.dumps({"batch_data": list(elements)})
    wh = Warehouse(spark, None, str(tmp_path))
    first = [(1, DAY, doc(person, unfit)), (2, None, doc(person)), (2, None, doc(person)), (3, DAY, "{"), (4, DAY, doc())]
    add(spark, wh, BATCH_EXTRACT, first)
    load_new_events(wh)
    stage_all_new_events(wh)
    late = [(5, DAY, doc(person)), (None, DAY, doc(person))]
    add(spark, wh, BATCH_EXTRACT, late)
    whole = wh.replace
    with monkeypatch.context() as m, pytest.raises(RuntimeError):  # stops after the archive has the rows
        m.setattr(wh, "replace", lambda name, *a, **k: whole(name, *a, **k) if name != BATCH_EXTRACT else (_ for _ in ()).throw(RuntimeError("stopped")))
        archive.archive_deliveries(wh)
    newest = [(6, DAY, doc(person))]
    add(spark, wh, BATCH_EXTRACT, newest)
    states = Counter((r.batch_id, r.status) for r in archive.archive_deliveries(wh).collect())
    assert states == Counter({(5, "not_loaded"): 1, (6, "not_loaded"): 1, (3, "invalid"): 1, (None, "invalid"): 1})
    rows = lambda name: Counter(map(tuple, wh.table(name).collect()))
    assert rows(BATCH_ARCHIVE) == Counter(r for r in first if r[0] != 3)
    assert rows(BATCH_ARCHIVE) + rows(BATCH_EXTRACT) == Counter([*first, *late, *newest])


def test_archiving_keeps_all_rows_of_a_real_landing_table(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    wh = Warehouse(spark, root, str(tmp_path))
    before = Counter(map(tuple, wh.table(BATCH_EXTRACT).collect()))
    states = archive.archive_deliveries(wh)
    assert states.count() == sum(before.values()) and states.where("status = 'archived'").count() > 0
    assert Counter(map(tuple, wh.table(BATCH_ARCHIVE).collect())) + Counter(map(tuple, wh.table(BATCH_EXTRACT).collect())) == before
    assert archive.archive_deliveries(wh).where("status = 'archived'").count() == 0
