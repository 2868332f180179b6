"""The physical plans stay JVM-side, push filters into scans and avoid single-task steps."""

import os

from tierline.model import BATCH_EXTRACT, ENTITY_EXTRACT, PRODUCTS
from tierline.operators.compare import missing_in_target
from tierline.operators.routing import route_by_type
from tierline.plans.ingest import flatten_new_deliveries
from tierline.plans.staging import stageable, type_events
from tierline.sources.warehouse import Warehouse


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_load_and_staging(spark, data_dir):
    wh = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    for df in (
        flatten_new_deliveries(wh.table(BATCH_EXTRACT), 0),
        type_events(stageable(wh.table(ENTITY_EXTRACT), PRODUCTS, 0), PRODUCTS),
    ):
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_type_and_mark_filters_reach_the_scan(spark, data_dir):
    wh = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        text = plan(stageable(wh.table(ENTITY_EXTRACT), PRODUCTS, 42))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull" in scan
    assert "EqualTo(entity_type,product)" in scan and "GreaterThan(batch_id,42)" in scan


def test_detail_uses_an_anti_join_over_target_keys(spark, data_dir):
    wh = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    src = route_by_type(wh.table(ENTITY_EXTRACT), "product")
    text = plan(missing_in_target(src, wh.table(PRODUCTS.table), "entity_event_id", "entity_event_id"))
    assert "LeftAnti" in text
    assert "SinglePartition" not in text


def test_numbering_never_uses_a_global_window(spark, data_dir):
    wh = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    text = plan(flatten_new_deliveries(wh.table(BATCH_EXTRACT), 0))
    assert "Window" not in text.split("BroadcastExchange")[0] or "SinglePartition" not in text


def _scans_of(text: str, table: str) -> int:
    return sum(1 for line in text.splitlines() if "FileScan parquet" in line and f"/{table}.parquet" in line)


def test_per_batch_audits_read_the_raw_layer_once(spark, data_dir):
    from tierline.plans.reconcile import batch_fingerprint_diff, batch_loss_breakdown

    root = os.path.join(data_dir, "sf0.001")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        for job in (batch_loss_breakdown, batch_fingerprint_diff):
            text = plan(job(spark, root))
            assert _scans_of(text, ENTITY_EXTRACT) == 1
            assert "In(entity_type, [customer,product])" in text
            assert "Window" not in text and "SinglePartition" not in text
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_running_maximum_has_no_unpartitioned_window_over_rows(spark):
    from tierline.operators.sequence import max_before

    df = spark.range(0, 1000).selectExpr("id % 37 AS o", "id AS v")
    text = plan(max_before(df, "o", "v", "h"))
    windows = [line for line in text.splitlines() if line.strip().lstrip("+-: ").startswith("Window ")]
    # One window runs inside range partitions; the other spans one row per partition.
    assert windows and all("__p" in line for line in windows)


def test_width_check_reads_the_raw_layer_once(spark, data_dir):
    from tierline.plans.staging import staging_width_violations

    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        text = plan(staging_width_violations(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert _scans_of(text, ENTITY_EXTRACT) == 1
