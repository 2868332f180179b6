"""Where and when events get lost between the raw layer and staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions import json as J
from tierline.model import BATCH_EXTRACT, ENTITY_EXTRACT, KEY_COLUMN, STAGE_SPECS
from tierline.sources.warehouse import Warehouse

EVENT_SKETCHES, STAGED_SKETCHES = "event_sketches", "staged_sketches"
#: Binary logarithm of the ids that a sketch keeps. An estimate of L lost ids among N staged ones is off by about
#: sqrt(L * N) / 256, which is 0.4 % of N at worst.
SKETCH_SIZE = 16


def _staged_ids(wh: Warehouse) -> DataFrame:
    frames = [wh.table(s.table).select(F.lit(s.entity_type).alias("kind"), F.lit(s.table).alias("target_object"), KEY_COLUMN) for s in STAGE_SPECS]
    return frames[0].unionByName(frames[1])


def _month(at: str):
    return F.trunc(F.col(at).cast("date"), "month")


def lost_events(wh: Warehouse) -> DataFrame:
    """Each customer and product event once, with its month, source system, `kind` and whether it is `lost`.

    The source system is that of the delivery with the event's batch id and
    time; of several the first by code point counts.
    """
    events = wh.table(ENTITY_EXTRACT).where(F.col("entity_type").isin([s.entity_type for s in STAGE_SPECS]))
    # Rows that share an event id are copies, so any of them may stand for the event.
    once = events.groupBy(KEY_COLUMN).agg(F.min(F.struct("entity_type", "entity_id", "batch_id", "extraction_date")).alias("e")).select(KEY_COLUMN, "e.*")
    deliveries = wh.table(BATCH_EXTRACT, spread=True)
    sources = deliveries.groupBy("batch_id", "extraction_date").agg(F.min(J.source_system(F.col("json_data"))).alias("source_system"))
    staged = _staged_ids(wh).select(F.col("kind").alias("entity_type"), KEY_COLUMN, F.lit(False).alias("lost")).distinct()
    return once.join(staged, ["entity_type", KEY_COLUMN], "left").join(sources, ["batch_id", "extraction_date"], "left").select(
        _month("extraction_date").alias("month"), "source_system", F.col("entity_type").alias("kind"), "entity_id", F.coalesce("lost", F.lit(True)).alias("lost"))


def loss_cube(events: DataFrame) -> DataFrame:
    """Events, lost events and distinct lost entities by month, source system and kind, with all subtotals.

    Lost entities are kept as bitmaps for ranges of ids. A subtotal joins
    bitmaps, so an entity that was lost in several months counts once there,
    and no subtotal needs the ids again. Entities of different kinds differ.
    """
    has_id = F.col("lost") & F.col("entity_id").isNotNull()
    dims = ["month", "source_system", "kind"]
    bucket = F.when(has_id, F.expr("bitmap_bucket_number(entity_id)"))
    base = events.withColumn("bucket", bucket).withColumn("bit", F.when(has_id, F.expr("bitmap_bit_position(entity_id)"))).groupBy(*dims, "bucket").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("lost").alias("lost_events"), F.bitmap_construct_agg("bit").alias("ids")
    ).withColumn("of_kind", F.col("kind"))
    sets = ", ".join(f"({', '.join([*(d for i, d in enumerate(dims) if keep >> i & 1), 'of_kind', 'bucket'])})" for keep in range(8))
    totals = events.sparkSession.sql(f"""
        SELECT month, source_system, kind, grouping(month) = 1 AS all_months, grouping(source_system) = 1 AS all_sources, grouping(kind) = 1 AS all_kinds,
               sum(events) AS events, sum(lost_events) AS lost_events, if(bucket IS NULL, 0, bitmap_count(bitmap_or_agg(ids))) AS entities
        FROM {{base}} GROUP BY month, source_system, kind, of_kind, bucket GROUPING SETS ({sets})""", base=base)
    flags = ["all_months", "all_sources", "all_kinds"]
    return totals.groupBy(*dims, *flags).agg(*[F.sum(c).cast("bigint").alias(n) for c, n in (("events", "events"), ("lost_events", "lost_events"), ("entities", "lost_entities"))])


def store_sketches(wh: Warehouse) -> None:
    """Summaries of the distinct event ids: one for each month and target, and one of all ids staged in each target."""
    kinds = F.create_map(*[F.lit(x) for s in STAGE_SPECS for x in (s.entity_type, s.table)])
    events = wh.table(ENTITY_EXTRACT).where(F.col("extraction_date").isNotNull()).select(
        kinds[F.col("entity_type")].alias("target_object"), _month("extraction_date").alias("month"), KEY_COLUMN).where("target_object IS NOT NULL")
    wh.replace(EVENT_SKETCHES, events.groupBy("target_object", "month").agg(F.theta_sketch_agg(KEY_COLUMN, SKETCH_SIZE).alias("ids")))
    wh.replace(STAGED_SKETCHES, _staged_ids(wh).groupBy("target_object").agg(F.theta_sketch_agg(KEY_COLUMN, SKETCH_SIZE).alias("staged")))


def estimated_losses(wh: Warehouse) -> DataFrame:
    """Estimated lost events for every range of months, from the stored summaries alone.

    The summaries of the months of a range are united and those of the staged
    ids taken off. There is one summary a month, so all ranges together are few.
    """
    months = wh.table(EVENT_SKETCHES)
    first = months.select("target_object", F.col("month").alias("from_month"))
    last = months.select("target_object", F.col("month").alias("to_month"))
    ranges = first.join(last, "target_object").where("from_month <= to_month")
    united = ranges.join(months, "target_object").where("month BETWEEN from_month AND to_month").groupBy("target_object", "from_month", "to_month").agg(
        F.theta_union_agg("ids", SKETCH_SIZE).alias("ids"))
    lost = F.when(F.col("staged").isNull(), F.col("ids")).otherwise(F.theta_difference("ids", "staged"))
    return united.join(wh.table(STAGED_SKETCHES), "target_object", "left").select(
        "target_object", "from_month", "to_month", F.theta_sketch_estimate(lost).cast("double").alias("estimated_lost"))


# -- jobs over a folder of tables -------------------------------------------


def audit_cube(spark: SparkSession, root: str) -> DataFrame:
    """Lost events and entities by month, source system and kind, with all subtotals."""
    return loss_cube(lost_events(Warehouse(spark, root)))


def estimated_losses_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Estimated events lost in staging for every range of months."""
    wh = Warehouse(spark, root)
    store_sketches(wh)
    return estimated_losses(wh)
