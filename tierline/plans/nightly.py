"""Whole-run jobs: the nightly load-and-audit, and the landed-reach-staging check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions import json as J
from tierline.functions.rows import literal_rows
from tierline.model import BATCH_EXTRACT, STAGE_SPECS
from tierline.operators.compare import verdict
from tierline.plans.ingest import explode_deliveries, load_new_events
from tierline.plans.reconcile import OVERVIEW_COLUMNS, append_detail, append_overview, detail_run, overview_run
from tierline.plans.staging import stage_all_new_events, staging_problems
from tierline.sources.warehouse import Warehouse


def landed_reach_staging(deliveries: DataFrame) -> DataFrame:
    """Did every customer and product that landed reach staging? Nothing is written.

    This is the count audit of a load into empty layers (batch mark 0). Every
    loaded event gets an event id, so the key count of a side equals its row
    count, and the audit needs no numbering: each element is typed as staging
    would type it, then counts are taken per (target, batch) and rolled up.
    The two-level aggregation gives exact distinct batch counts without an
    Expand of the rows.
    """
    elements = explode_deliveries(deliveries.where(F.col("batch_id") > 0), require_valid_id=True)
    # Each element is judged for its own type in one projection, so every
    # payload is parsed once whatever the number of staged types.
    members = sorted({f.member for spec in STAGE_SPECS for f in spec.fields})
    texts = elements.where(F.col("entity_type").isin([spec.entity_type for spec in STAGE_SPECS])).select(
        "batch_id", "entity_type", J.scalar_texts(F.col("entity_json_data"), members).alias("__texts")
    )
    target = ok = None
    for spec in STAGE_SPECS:
        hit = F.col("entity_type") == F.lit(spec.entity_type)
        passes = staging_problems(spec, F.col("__texts")).isNull()
        target = F.when(hit, F.lit(spec.table)) if target is None else target.when(hit, F.lit(spec.table))
        ok = F.when(hit, passes) if ok is None else ok.when(hit, passes)
    rows = texts.select(target.alias("target_object"), "batch_id", ok.alias("ok"))
    per_batch = rows.groupBy("target_object", "batch_id").agg(
        F.count(F.lit(1)).alias("raw_n"), F.count(F.when(F.col("ok"), 1)).alias("stg_n")
    )
    totals = per_batch.groupBy("target_object").agg(
        F.count("batch_id").alias("raw_batch_id_count"),
        F.count(F.when(F.col("stg_n") > 0, F.col("batch_id"))).alias("stg_batch_id_count"),
        F.sum("raw_n").cast("bigint").alias("raw_records_count"),
        F.sum("stg_n").cast("bigint").alias("stg_records_count"),
    )
    listed = literal_rows(deliveries.sparkSession, [(s.table,) for s in STAGE_SPECS], "target_object STRING")
    t = listed.join(totals, "target_object", "left").select(
        "target_object", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                           ("raw_batch_id_count", "stg_batch_id_count", "raw_records_count", "stg_records_count")]
    )
    return t.select(
        "target_object",
        "raw_batch_id_count",
        "stg_batch_id_count",
        verdict(F.col("raw_batch_id_count"), F.col("stg_batch_id_count")).alias("batch_id_audit_result"),
        (F.col("raw_batch_id_count") - F.col("stg_batch_id_count")).alias("batch_id_audit_difference"),
        "raw_records_count",
        "stg_records_count",
        verdict(F.col("raw_records_count"), F.col("stg_records_count")).alias("records_audit_result"),
        (F.col("raw_records_count") - F.col("stg_records_count")).alias("records_audit_difference"),
    )


def nightly_run(wh: Warehouse) -> DataFrame:
    """Load, stage both tables, then audit both ways; each step appends before the next."""
    load_new_events(wh)
    stage_all_new_events(wh)
    overview = append_overview(wh, overview_run(wh))
    append_detail(wh, detail_run(wh))
    return overview.select(*OVERVIEW_COLUMNS)


def landed_reach_staging_check(spark: SparkSession, root: str) -> DataFrame:
    """Entry check: load all deliveries into empty layers and audit both targets."""
    return landed_reach_staging(Warehouse(spark, root).table(BATCH_EXTRACT, spread=True))


def nightly_load_and_audit(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Run the whole layered load and both audits; returns this run's overview rows."""
    return nightly_run(Warehouse(spark, root, work))
