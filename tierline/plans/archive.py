"""Moving deliveries out of the landing table once everything in them is staged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.rows import listed_rows
from tierline.model import BATCH_ARCHIVE, BATCH_EXTRACT, ENTITY_EXTRACT, KEY_COLUMN
from tierline.plans.ingest import parse_deliveries
from tierline.plans.staging import staging_losses
from tierline.sources.warehouse import Warehouse

ARCHIVED = "archived"
#: Status of each delivery at the last run, and the parts of the landing table that were looked at.
STATES, PARTS = "delivery_states", "delivery_parts"


def delivery_states(wh: Warehouse) -> DataFrame:
    """Every delivery, repeated ones included, with its `status`.

    It is 'invalid' if it can never load, 'not_loaded' while the raw layer
    holds fewer events of it than it has elements, 'not_staged' while one of
    them is missing from staging for another reason than its values, and else
    'archived'. Deliveries and events meet by batch id and time, NULL times
    included.
    """
    deliveries = wh.table(BATCH_EXTRACT, spread=True)
    # The payload goes beside the parsed document, which keeps it only for invalid deliveries.
    parsed = parse_deliveries(deliveries.withColumn("__text", F.col("json_data")), "__text")
    counted = parsed.select("batch_id", "extraction_date", F.col("__text").alias("json_data"), "reason", F.coalesce(F.size("elements"), F.lit(0)).alias("elements"))
    # A NULL time becomes the earliest one, so that both sides join on equal values.
    at = F.coalesce("extraction_date", F.expr("TIMESTAMP_NTZ '0001-01-01'")).alias("__at")
    loaded = wh.table(ENTITY_EXTRACT).groupBy(F.col("batch_id").alias("__batch"), at).agg(F.count_distinct(KEY_COLUMN).alias("loaded"))
    waiting = staging_losses(wh).where("cause != 'rejected'").select(F.col("batch_id").alias("__batch"), at, F.lit(True).alias("waiting")).distinct()
    keyed = counted.select("*", F.col("batch_id").alias("__batch"), at)
    status = (
        F.when(F.col("reason").isNotNull(), "invalid")
        .when(F.coalesce("loaded", F.lit(0)) < F.col("elements"), "not_loaded")
        .when(F.col("waiting"), "not_staged").otherwise(ARCHIVED)
    )
    return keyed.join(loaded, ["__batch", "__at"], "left").join(waiting, ["__batch", "__at"], "left").select(
        "batch_id", "extraction_date", "json_data", status.alias("status"))


def archive_deliveries(wh: Warehouse) -> DataFrame:
    """Move the deliveries that are done with to BATCH_ARCHIVE; returns the status of each delivery.

    The states are stored first, with the parts of the landing table that they
    cover, and the move is carried out by them.
    """
    finish_move(wh)
    wh.replace(PARTS, listed_rows(wh.spark, [{"path": p} for p in wh.paths(BATCH_EXTRACT)], "path string"))
    wh.replace(STATES, delivery_states(wh))
    finish_move(wh)
    return wh.table(STATES).drop("json_data")


def finish_move(wh: Warehouse) -> None:
    """Carry out what the last stored states ask for, unless it is done already.

    Rows leave the landing table only once the archive has them. Both writes
    carry the number of the states, so after a stop the missing one is made up
    for. Deliveries that landed since the states were taken stay.
    """
    if not wh.exists(STATES):
        return
    tag = f"states{wh.paths(STATES)[-1].rsplit('/', 1)[-1][:6]}"
    if wh.committed_tag(BATCH_EXTRACT, tag) is not None:
        return
    states, covered = wh.table(STATES), {r["path"] for r in wh.table(PARTS).collect()}
    later = [p for p in wh.paths(BATCH_EXTRACT) if p not in covered]
    wh.append(BATCH_ARCHIVE, states.where(F.col("status") == ARCHIVED), tag=tag)
    left = states.where(F.col("status") != ARCHIVED).drop("status")
    wh.replace(BATCH_EXTRACT, left.unionByName(wh.spark.read.schema(left.schema).parquet(*later)) if later else left, tag=tag)


def archive_staged_deliveries(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Free the landing table of deliveries whose content has reached the raw layer and staging."""
    return archive_deliveries(Warehouse(spark, root, work))
