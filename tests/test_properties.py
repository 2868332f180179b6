"""Laws the loads and the numbering must obey."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tierline.model import ENTITY_EXTRACT
from tierline.operators.numbering import assign_ids
from tierline.plans.ingest import load_in_instalments, load_new_events
from tierline.sources.warehouse import Warehouse


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_ids_are_gap_free_under_any_partitioning(spark, partitions):
    # Many identical rows (a hot group) plus NULL keys.
    rows = [(k % 5 if k % 7 else None, "same") for k in range(400)] + [(2, "same")] * 300
    df = spark.createDataFrame(rows, "k INT, v STRING").repartition(partitions)
    got = assign_ids(df, ["k", "v"], 100, "id", partitions=partitions)
    ids = sorted(r["id"] for r in got.collect())
    assert ids == list(range(101, 101 + len(rows)))
    # The ids follow the order: a single global window over all rows agrees on every key.
    w = Window.orderBy(F.col("k").asc_nulls_first())
    brute = df.withColumn("rn", F.row_number().over(w) + 100).groupBy("k").agg(F.min("rn").alias("lo"), F.max("rn").alias("hi"))
    mine = got.groupBy("k").agg(F.min("id").alias("lo"), F.max("id").alias("hi"))
    key = lambda r: (r["k"] is not None, r["k"] or 0)
    assert sorted(brute.collect(), key=key) == sorted(mine.collect(), key=key)


def test_instalments_equal_one_load(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    once = load_new_events(Warehouse(spark, root, tempfile.mkdtemp(prefix="once-"))).collect()
    parts = load_in_instalments(Warehouse(spark, root, tempfile.mkdtemp(prefix="parts-")), 3).collect()
    assert sorted(map(repr, once)) == sorted(map(repr, parts))


def test_rerun_appends_nothing(spark, data_dir):
    wh = Warehouse(spark, os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="rerun-"))
    first = load_new_events(wh).count()
    assert first > 0
    assert load_new_events(wh).count() == 0


def test_uncommitted_append_is_invisible(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    wh = Warehouse(spark, root, tempfile.mkdtemp(prefix="crash-"))
    before = wh.table(ENTITY_EXTRACT).count()
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        wh.table(ENTITY_EXTRACT).limit(5).write.parquet(wh._next_segment(ENTITY_EXTRACT, "append"))
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert wh.table(ENTITY_EXTRACT).count() == before
    once = load_new_events(Warehouse(spark, root, tempfile.mkdtemp(prefix="clean-"))).collect()
    assert sorted(map(repr, load_new_events(wh).collect())) == sorted(map(repr, once))


def test_width_overflow_fails_the_whole_append(spark):
    from tierline.model import RECON_OVERVIEW, SCHEMAS

    wh = Warehouse(spark, None, tempfile.mkdtemp(prefix="width-"))
    rows = spark.createDataFrame([(1, 1, "x" * 51), (2, 1, "ok")], "audit_id BIGINT, audit_job_id BIGINT, load_phase STRING")
    with pytest.raises(Exception):
        wh.append(RECON_OVERVIEW, rows)
    assert wh.table(RECON_OVERVIEW).count() == 0
    ok = wh.append(RECON_OVERVIEW, rows.where("audit_id = 2")).collect()
    assert ok[0]["created_date"] is not None and wh.table(RECON_OVERVIEW).schema == SCHEMAS[RECON_OVERVIEW]
