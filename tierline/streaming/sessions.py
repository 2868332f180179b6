"""Bursts of deliveries for each source system, closed by time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions import json as J
from tierline.functions.rows import literal_rows
from tierline.model import BATCH_EXTRACT, DELIVERY_SESSIONS, SCHEMAS
from tierline.session import new_run_folder
from tierline.sources.warehouse import Warehouse
from tierline.streaming.loads import _reader, _run, _source

#: Deliveries that follow each other by up to this belong together, a gap of exactly a day included.
GAP = "24 hours"
#: A burst stays open a moment longer than that, for a delivery at the very end of the gap.
MOMENT = "1 millisecond"
EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def tell_time(spark: SparkSession, clock: str, at: dt.datetime | None) -> None:
    """Put a time under `clock`, for streams to read; None only makes the folder."""
    rows = literal_rows(spark, [] if at is None else [(None, at.isoformat(), None)], SCHEMAS[BATCH_EXTRACT])
    rows.write.mode("append").parquet(clock)


def as_instant(at: str) -> Column:
    """A time without a zone as an instant, read as UTC whatever the session's zone; streams need instants."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(EPOCH), F.col(at)))


def as_delivered(at: Column) -> Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(at), F.expr(EPOCH))


def stream_sessions_into(wh: Warehouse, source: str, clock: str, checkpoint: str, max_files: int | None = None) -> None:
    """Append each burst of deliveries to DELIVERY_SESSIONS, once, when it is over.

    Files under `source` are expected to land in order of extraction time.
    Time passes with the deliveries of all sources and with what `tell_time`
    put under `clock`, so that a burst also ends when nothing lands any more.
    Spark keeps the open bursts in its state store under `checkpoint`.
    """
    landed = _reader(wh.spark, BATCH_EXTRACT, source, max_files).unionByName(_reader(wh.spark, BATCH_EXTRACT, clock, None))
    timed = landed.where("extraction_date IS NOT NULL").withColumn("at", as_instant("extraction_date")).withWatermark("at", MOMENT)
    # The source is made to depend on the time, or the filter would move below the watermark and rows that only tell the time would not move it.
    source_system = F.when(F.unix_micros("at").isNotNull(), J.source_system(F.col("json_data")))
    bursts = timed.select("at", source_system.alias("source_system")).where("source_system IS NOT NULL").groupBy(
        "source_system", F.session_window("at", GAP)
    ).agg(as_delivered(F.min("at")).alias("first_time"), as_delivered(F.max("at")).alias("last_time"), F.count(F.lit(1)).alias("deliveries"))

    def per_batch(batch: DataFrame, epoch: int) -> None:
        wh.append(DELIVERY_SESSIONS, batch.drop("session_window"), tag=f"bursts{epoch:09d}")

    _run(bursts.writeStream.outputMode("append").foreachBatch(per_batch), checkpoint, until_done=True)


def stream_delivery_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of deliveries per source, in which each follows the one before by at most a day.

    When all that has landed is read, the clock moves on past the last
    deliveries, and the restarted stream closes their bursts.
    """
    wh = Warehouse(spark, root)
    run = new_run_folder(spark, "sessions")
    clock, checkpoint = f"{run}/clock", f"{run}/checkpoint"
    tell_time(spark, clock, None)
    stream_sessions_into(wh, _source(root, BATCH_EXTRACT), clock, checkpoint)
    newest = wh.table(BATCH_EXTRACT).agg(F.max("extraction_date")).first()[0]
    if newest is not None:
        tell_time(spark, clock, newest + dt.timedelta(days=2))
        stream_sessions_into(wh, _source(root, BATCH_EXTRACT), clock, checkpoint)
    return wh.table(DELIVERY_SESSIONS)
