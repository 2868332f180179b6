"""When sources deliver: shared silences, and how often an entity is sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions import json as J
from tierline.model import BATCH_EXTRACT, ENTITY_EXTRACT, STAGE_SPECS
from tierline.operators.intervals import containing
from tierline.operators.numbering import assign_ids
from tierline.operators.sequence import with_previous
from tierline.sources.warehouse import Warehouse

SILENCE = "INTERVAL '24' HOUR"
WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def silences(deliveries: DataFrame) -> DataFrame:
    """Per `source_system`, the times of more than a day (`start` to `stop`) without a delivery.

    A source is also silent from its last delivery to the newest of any source,
    but not before its first one.
    """
    times = deliveries.groupBy("source_system", F.col("extraction_date").alias("stop")).agg(F.lit(1).alias("n")).drop("n")
    between = with_previous(times, "source_system", "stop", ["stop"]).where("has_prev").select("source_system", F.col("prev_stop").alias("start"), "stop")
    newest = times.agg(F.max("stop").alias("stop"))
    since = times.groupBy("source_system").agg(F.max("stop").alias("start")).crossJoin(F.broadcast(newest))
    return between.unionByName(since).where(f"stop - start > {SILENCE}")


def shared_silences(deliveries: DataFrame) -> DataFrame:
    """Each time in which two or more sources are silent, cut where any silence begins or ends, once for each of them.

    Cuts are numbered in order, so a silence is a range of whole numbers and
    meets the pieces inside it by equal buckets, however long it is.
    """
    spans = silences(deliveries).checkpoint()
    edges = spans.select(F.explode(F.array("start", "stop")).alias("at")).distinct()
    cuts = assign_ids(edges, ["at"], -1, "cut").checkpoint()
    pieces = cuts.select(F.col("cut").alias("piece"), F.col("at").alias("silent_from")).join(
        cuts.select((F.col("cut") - 1).alias("piece"), F.col("at").alias("silent_to")), "piece")
    numbered = spans.join(cuts.select(F.col("at").alias("start"), F.col("cut").alias("first")), "start").join(
        cuts.select(F.col("at").alias("stop"), F.col("cut").alias("last")), "stop").select("source_system", "first", "last")
    silent = containing(numbered, pieces, "first", "last", "piece").checkpoint()
    together = silent.groupBy("piece").agg(F.count(F.lit(1)).alias("silent_sources")).where("silent_sources > 1")
    return silent.join(together, "piece").select("silent_from", "silent_to", "source_system", "silent_sources")


def events_before(events: DataFrame, key: list[str], at: str, out: str) -> DataFrame:
    """Add `out`: the rows of the same key at most a week earlier, those of the same time not counted.

    Rows are first counted by key and time. Time is cut into weeks; each week
    also receives the counts of the week before, which is all that a row in it
    can look back on. A key with very many rows is thus split by weeks.
    """
    micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01'"), F.col(at))
    week = F.floor(F.col("__t") / WEEK_MICROS)
    counts = events.groupBy(*key, micros.alias("__t")).agg(F.count(F.lit(1)).alias("__n"))
    placed = counts.withColumn("__own", week).withColumn("__week", F.explode(F.array(week, week + 1)))
    frame = Window.partitionBy(*key, "__week").orderBy("__t").rangeBetween(-WEEK_MICROS, -1)
    before = placed.withColumn(out, F.coalesce(F.sum("__n").over(frame), F.lit(0))).where("__own = __week").select(*key, "__t", out)
    return events.withColumn("__t", micros).join(before, [*key, "__t"]).select(*events.columns, out)


# -- jobs over a folder of tables -------------------------------------------


def dated_sources(deliveries: DataFrame) -> DataFrame:
    """Source system and time of each delivery that has both."""
    return deliveries.where("extraction_date IS NOT NULL").select(
        J.source_system(F.col("json_data")).alias("source_system"), "extraction_date").where("source_system IS NOT NULL")


def silent_sources_together(spark: SparkSession, root: str) -> DataFrame:
    """Times in which several source systems delivered nothing, which points to a fault on the receiving side."""
    wh = Warehouse(spark, root)
    return shared_silences(dated_sources(wh.table(BATCH_EXTRACT, spread=True)))


def trailing_week_volume(spark: SparkSession, root: str) -> DataFrame:
    """Each customer or product event with the number of its entity's events in the seven days before."""
    events = Warehouse(spark, root).table(ENTITY_EXTRACT).where(
        F.col("entity_type").isin([s.entity_type for s in STAGE_SPECS]) & F.col("entity_id").isNotNull() & F.col("extraction_date").isNotNull())
    return events_before(
        events.select("entity_type", "entity_id", "entity_event_id", "extraction_date"), ["entity_type", "entity_id"], "extraction_date", "events_before")
