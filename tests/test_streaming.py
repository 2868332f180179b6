"""Continuous loads give the batch results however rows split into triggers."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tierline.model import BATCH_EXTRACT, DELIVERY_SESSIONS, ENTITY_EXTRACT, SCHEMAS, STAGE_SPECS, STG_CUSTOMERS, STG_PRODUCTS
from tierline.operators.compare import compare_counts
from tierline.operators.routing import route_by_type
from tierline.plans.ingest import load_new_events
from tierline.sources.warehouse import Warehouse
from tierline.streaming import loads, sessions

COLS = ["batch_id", "entity_id", "extraction_date", "entity_type", "entity_json_data"]


def _land(df, folder, parts):
    tagged = df.withColumn("__p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        tagged.where(F.col("__p") == i).drop("__p").coalesce(1).write.mode("append").parquet(folder)


def test_stream_equals_batch_load_across_a_restart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    batch = load_new_events(Warehouse(spark, root, tempfile.mkdtemp(prefix="b-"))).collect()
    wh = Warehouse(spark, root, tempfile.mkdtemp(prefix="s-"))
    landing, ckpt = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="ckpt-")
    source = wh.table(BATCH_EXTRACT)
    first, second = source.where(F.col("extraction_date") < "2026-04-01"), source.where(~(F.col("extraction_date") < "2026-04-01") | F.col("extraction_date").isNull())
    _land(first, landing, 3)
    loads.stream_entity_events_into(wh, landing, ckpt, max_files=1)
    _land(second, landing, 3)
    loads.stream_entity_events_into(wh, landing, ckpt, max_files=1)
    streamed = loads._tagged_rows(wh, ENTITY_EXTRACT, "events").collect()
    assert sorted(repr(tuple(r[c] for c in COLS)) for r in streamed) == sorted(repr(tuple(r[c] for c in COLS)) for r in batch)
    ids = [r["entity_event_id"] for r in streamed]
    start = Warehouse(spark, root).table(ENTITY_EXTRACT).agg(F.max("entity_event_id")).first()[0]
    assert len(set(ids)) == len(ids) and min(ids) > start


def test_late_alerts_do_not_depend_on_triggers(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    one = loads.stream_late_batch_alerts(spark, root).collect()
    wh = Warehouse(spark, root, tempfile.mkdtemp(prefix="late-"))
    landing = tempfile.mkdtemp(prefix="land-")
    ordered = wh.table(BATCH_EXTRACT).where(F.col("extraction_date").isNotNull())
    bounds = ordered.selectExpr("percentile_approx(extraction_date, array(0.33, 0.66))").first()[0]
    lo = ordered.where(F.col("extraction_date") < bounds[0])
    mid = ordered.where((F.col("extraction_date") >= bounds[0]) & (F.col("extraction_date") < bounds[1]))
    hi = ordered.where(F.col("extraction_date") >= bounds[1])
    for part in (lo, mid, hi):
        part.coalesce(1).write.mode("append").parquet(landing)
    loads.stream_late_alerts_into(wh, landing, tempfile.mkdtemp(prefix="ckpt-"), max_files=1)
    assert sorted(map(repr, wh.table(loads.LATE_ALERTS).collect())) == sorted(map(repr, one))


@pytest.mark.parametrize("triggers", [1, 2, 5])
def test_late_alerts_with_deliveries_of_one_time(spark, triggers):
    # Made-up deliveries: batches 7 and 9 share a time, and so do 3 and 8.
    rows = [(5, 1), (9, 2), (7, 2), (8, 3), (3, 3)]
    wh = Warehouse(spark, None, tempfile.mkdtemp(prefix="late-"))
    landing = tempfile.mkdtemp(prefix="land-")
    for i in range(triggers):
        part = [(b, dt.datetime(2026, 3, day), None) for b, day in rows[i * len(rows) // triggers:(i + 1) * len(rows) // triggers]]
        spark.createDataFrame(part, SCHEMAS[BATCH_EXTRACT]).coalesce(1).write.mode("append").parquet(landing)
    loads.stream_late_alerts_into(wh, landing, tempfile.mkdtemp(prefix="ckpt-"), max_files=1)
    assert sorted((r.batch_id, r.highest_seen) for r in wh.table(loads.LATE_ALERTS).collect()) == [(3, 9), (8, 9)]


@pytest.mark.parametrize("triggers", [1, 3, 7])
def test_bursts_do_not_depend_on_triggers_or_restarts(spark, triggers):
    # Made-up deliveries: "a" pauses for exactly a day, then for a microsecond more; "b" delivers twice at one time.
    start, day, tick = dt.datetime(2026, 3, 1), dt.timedelta(days=1), dt.timedelta(microseconds=1)
    times = [("a", start), ("b", start), ("b", start), (None, start + day), ("a", start + day), ("a", start + 2 * day + tick), ("b", start + 5 * day)]
    wh = Warehouse(spark, None, tempfile.mkdtemp(prefix="bursts-"))
    landing, clock, ckpt = (tempfile.mkdtemp(prefix=f"{n}-") for n in ("land", "clock", "ckpt"))
    sessions.tell_time(spark, clock, None)
    for i in range(triggers):
        part = [(1, at, json.dumps({"source_system": s} if s else {})) for s, at in times[i * len(times) // triggers:(i + 1) * len(times) // triggers]]
        spark.createDataFrame(part, SCHEMAS[BATCH_EXTRACT]).coalesce(1).write.mode("append").parquet(landing)
        if i == triggers // 2:
            sessions.stream_sessions_into(wh, landing, clock, ckpt, max_files=1)
    sessions.stream_sessions_into(wh, landing, clock, ckpt, max_files=1)
    sessions.tell_time(spark, clock, start + 7 * day)
    sessions.stream_sessions_into(wh, landing, clock, ckpt, max_files=1)
    assert sorted(map(tuple, wh.table(DELIVERY_SESSIONS).collect())) == [
        ("a", start, start + day, 2), ("a", start + 2 * day + tick, start + 2 * day + tick, 1), ("b", start, start, 2), ("b", start + 5 * day, start + 5 * day, 1)]


def test_stream_counts_equal_batch_counts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = {r["target_object"]: r for r in loads.stream_reconcile_counts(spark, root).collect()}
    wh = Warehouse(spark, root)
    for spec in STAGE_SPECS:
        src = route_by_type(wh.table(ENTITY_EXTRACT), spec.entity_type)
        want = compare_counts(src, wh.table(spec.table), "entity_event_id", "entity_event_id").first()
        for c in ("raw_batch_id_count", "stg_batch_id_count", "raw_records_count", "stg_records_count"):
            assert got[spec.table][c] == want[c]
    assert set(got) == {STG_CUSTOMERS, STG_PRODUCTS}
