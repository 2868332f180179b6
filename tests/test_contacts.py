"""Staged customers are widened by contact columns, which later staging fills too."""

import datetime as dt
import json

from tierline.model import CUSTOMERS, ENTITY_EXTRACT, SCHEMAS, STG_CUSTOMERS
from tierline.plans.contacts import widen_customers
from tierline.plans.gate import publish_batches
from tierline.plans.staging import restage_batches, stage_all_new_events, stage_new_events
from tierline.sources.warehouse import Warehouse


def event(batch, i, body, kind="customer"):
    return (batch, i, i, dt.datetime(2026, 3, 1), kind, None if body is None else json.dumps(body))


def test_contacts_are_read_like_names(spark, tmp_path):
    """Made-up contacts, with every kind of JSON value in their place."""
    wh = Warehouse(spark, None, str(tmp_path))
    bodies = [
        {"email": " a@x.example ", "phone": 123.50, "loyalty": {"tier": "gold", "since": {"tier": "no"}}},
        {"email": None, "phone": True, "loyalty": "gold"}, {"email": {"tier": "x"}, "phone": ["1"], "loyalty": [{"tier": "gold"}]},
        {"email": "", "tier": "top", "loyalty": {"tier": 3}}, None, {"loyalty": {"tier": {"a": 1}}, "phone": "{7}"},
        {"loyalty": None, "email": "last@x.example"}, {"loyalty": 5, "email": "b@x.example", "phone": "8"}]
    events = [event(1, i, b, "Customer" if i == 1 else "customer") for i, b in enumerate(bodies, 1)]
    add = lambda table, rows: wh.append(table, spark.createDataFrame(rows, SCHEMAS[table]))
    add(ENTITY_EXTRACT, events + events[:1])
    staged = [(1, i, 7, "x", None, "F") for i in [1, 1, *range(2, 10)]]
    add(STG_CUSTOMERS, staged)
    contacts = {
        1: (" a@x.example ", "123.5", "gold"), 2: (None, "true", None), 3: (None, None, None), 4: ("", None, "3"), 5: (None, None, None),
        6: (None, "{7}", None), 7: ("last@x.example", None, None), 8: ("b@x.example", "8", None), 9: (None, None, None)}
    want = sorted(map(repr, [(*r, *contacts[r[1]]) for r in staged]))
    for _ in range(2):
        assert sorted(repr(tuple(r)) for r in widen_customers(wh).collect()) == want
        assert sorted(repr(tuple(r)) for r in wh.table(STG_CUSTOMERS).collect()) == want


def test_later_staging_fills_the_new_columns(spark, tmp_path):
    """Made-up contacts."""
    wh = Warehouse(spark, None, str(tmp_path))
    body = lambda n: {"first_name": "Ida", "email": f"{n}@x.example", "loyalty": {"tier": "gold"}}
    add = lambda *rows: wh.append(ENTITY_EXTRACT, spark.createDataFrame(list(rows), SCHEMAS[ENTITY_EXTRACT]))
    emails = lambda: {r.entity_event_id: (r.email, r.loyalty_tier) for r in wh.table(STG_CUSTOMERS).collect()}
    want = lambda n: {i: (f"{i}@x.example", "gold") for i in range(1, n + 1)}
    add(event(1, 1, body(1)))
    stage_new_events(wh, CUSTOMERS)
    widen_customers(wh)
    add(event(2, 2, body(2)))
    stage_new_events(wh, CUSTOMERS)
    assert emails() == want(2)
    add(event(3, 3, body(3)))
    publish_batches(wh)
    assert emails() == want(3)
    wh.replace(STG_CUSTOMERS, wh.table(STG_CUSTOMERS).where("entity_event_id != 2"))
    assert restage_batches(wh, CUSTOMERS).count() == 1 and emails() == want(3)
    stage_all_new_events(wh, refresh=True)
    assert emails() == want(3)
