"""Learned monitoring on small made-up histories."""

import datetime as dt
import json
import tempfile

from tierline.model import ENTITY_EXTRACT, RECON_DETAIL, SCHEMAS, STG_CUSTOMERS, STG_PRODUCTS
from tierline.plans.monitoring import loss_risk, volume_anomalies
from tierline.model import BATCH_EXTRACT
from tierline.sources.warehouse import Warehouse


def _delivery(bid, day, n, source="erp"):
    doc = {"batch_id": bid, "source_system": source,
           "batch_data": [{"entity_id": i, "entity_type": "product", "entity": {"product_name": "p", "unit_price": 1}}
                          for i in range(n)]}
    return (bid, dt.datetime(2026, 3, day, 9, 0, 0), json.dumps(doc))


def test_oversized_delivery_is_flagged(spark):
    # Twenty ordinary deliveries of 10 or 11 elements and one of 500, all made up.
    rows = [_delivery(b, 1 + b % 20, 10 + b % 2) for b in range(1, 21)] + [_delivery(99, 25, 500)]
    # Another source system with its own normal size is judged on its own.
    rows += [_delivery(200 + b, 2 + b, 100 + b % 3, source="pos") for b in range(8)]
    out = {r["batch_id"]: r for r in volume_anomalies(spark.createDataFrame(rows, SCHEMAS[BATCH_EXTRACT])).collect()}
    assert out[99]["is_anomaly"] and out[99]["reason"] in ("size", "size_and_mix")
    assert not any(out[b]["is_anomaly"] for b in range(1, 21))
    assert not any(out[200 + b]["is_anomaly"] for b in range(8))
    assert out[99]["expected_elements"] in (10.0, 11.0)


def test_nothing_is_scored_before_the_first_staging(spark):
    wh = Warehouse(spark, None, tempfile.mkdtemp(prefix="first-night-"))
    wh.append(ENTITY_EXTRACT, spark.createDataFrame([(1, 1, 1, dt.datetime(2026, 3, 1), "product", "{}")], SCHEMAS[ENTITY_EXTRACT]))
    assert loss_risk(wh).collect() == []


def test_model_ranks_planted_losses_higher(spark):
    # Made-up history: products with a non-integer price were reported lost.
    wh = Warehouse(spark, None, tempfile.mkdtemp(prefix="risk-"))
    events, detail = [], []
    for e in range(1, 401):
        batch = 1 + e // 40
        bad = e % 5 == 0
        body = {"product_name": "p", "unit_price": 2.5 if bad else 3}
        events.append((batch, e, 1000 + e, dt.datetime(2026, 3, 1), "product", json.dumps(body)))
        if bad and batch <= 8:
            detail.append((len(detail) + 1, 1, "RAW to STG", batch, "entity_extract", "entity_event_id", str(e),
                           "stg_products", "entity_event_id", None, "Missing in target table", dt.datetime(2026, 3, 2)))
    wh.append(ENTITY_EXTRACT, spark.createDataFrame(events, SCHEMAS[ENTITY_EXTRACT]))
    wh.append(RECON_DETAIL, spark.createDataFrame(detail, SCHEMAS[RECON_DETAIL]))
    wh.append(STG_PRODUCTS, spark.createDataFrame([(8, 1, 1001, "p", 3)], SCHEMAS[STG_PRODUCTS]))
    wh.append(STG_CUSTOMERS, spark.createDataFrame([], SCHEMAS[STG_CUSTOMERS]))
    scored = loss_risk(wh).collect()
    assert scored and all(r["batch_id"] > 8 for r in scored)
    bad = [r["loss_probability"] for r in scored if r["entity_event_id"] % 5 == 0]
    good = [r["loss_probability"] for r in scored if r["entity_event_id"] % 5 != 0]
    assert min(bad) > max(good)
