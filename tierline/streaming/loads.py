"""Continuous loads and audits with Structured Streaming.

Each stream reads a table folder with the file source and hands every
micro-batch to `foreachBatch`, which runs the same batch functions as the
incremental loads. Every write of a micro-batch is tagged with the stream's
batch id, so when a micro-batch is retried after a failure (its offsets were
not committed yet) the writes that already committed are skipped and nothing
is written twice. Progress lives in the checkpoint folder; a restarted stream
resumes from it.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierline.functions.rows import literal_rows
from tierline.model import (
    BATCH_EXTRACT,
    ENTITY_EXTRACT,
    LATE_ALERTS,
    LATE_STATE,
    SCHEMAS,
    STAGE_SPECS,
    STREAM_COUNTS,
)
from tierline.operators.incremental import above_mark, high_water_marks
from tierline.operators.sequence import max_before
from tierline.plans.ingest import load_deliveries
from tierline.plans.staging import stage_rows, stageable
from tierline.session import HadoopFS, new_run_folder
from tierline.sources.warehouse import Warehouse

def _reader(spark: SparkSession, table: str, path: str, max_files: int | None):
    """A file-source stream over a table: a folder of part files, or one file among those of other tables."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not HadoopFS(spark).is_folder(path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(query_writer, checkpoint: str, until_done: bool) -> StreamingQuery:
    writer = query_writer.option("checkpointLocation", checkpoint)
    if until_done:
        writer = writer.trigger(availableNow=True)
    q = writer.start()
    if until_done:
        q.awaitTermination()
    return q


def _tagged_rows(wh: Warehouse, table: str, prefix: str) -> DataFrame:
    """Rows of `table` appended by the stream whose tags start with `prefix`."""
    paths = [p for p in wh.paths(table) if f"-{prefix}" in p.rsplit("/", 1)[-1]]
    if not paths:
        return literal_rows(wh.spark, [], SCHEMAS.get(table))
    return wh.spark.read.schema(SCHEMAS[table]).parquet(*paths)


def stream_entity_events_into(
    wh: Warehouse, source: str, checkpoint: str, max_files: int | None = None, until_done: bool = True,
    label: str = "events",
) -> StreamingQuery:
    """Flatten deliveries landing under `source` into entity_extract, each exactly once.

    The batch mark is read when the stream starts, as the incremental load
    reads it. Each micro-batch numbers its events after the largest event id
    written so far, which is stored with every trigger, so that none has to
    look through the raw layer for it.
    """
    marks_key = f"{label}-start"
    start = _start_marks(wh, marks_key)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        tag = f"{label}{epoch:09d}"
        marks = f"stream_marks_{label}"
        if wh.committed_tag(marks, tag) is not None:
            return
        last = wh.table(marks).agg(F.max("entity_event_id")).first()[0] if wh.exists(marks) else start["entity_event_id"]
        done = wh.committed_tag(ENTITY_EXTRACT, tag)
        added = wh.spark.read.schema(SCHEMAS[ENTITY_EXTRACT]).parquet(done) if done else load_deliveries(
            wh, above_mark(batch, start["batch_id"]), last, tag=tag)
        newest = max(last, high_water_marks(added, "entity_event_id")["entity_event_id"])
        wh.append(marks, literal_rows(wh.spark, [(newest,)], "entity_event_id BIGINT"), tag=tag)

    stream = _reader(wh.spark, BATCH_EXTRACT, source, max_files)
    return _run(stream.writeStream.foreachBatch(per_batch), checkpoint, until_done)


def _start_marks(wh: Warehouse, key: str) -> dict[str, int]:
    """Marks of entity_extract taken when a stream first starts, kept for restarts."""
    table = f"stream_marks_{key}"
    if wh.exists(table):
        row = wh.table(table).first()
        return {"batch_id": int(row["batch_id"]), "entity_event_id": int(row["entity_event_id"])}
    marks = high_water_marks(wh.table(ENTITY_EXTRACT), "batch_id", "entity_event_id")
    wh.append(table, literal_rows(wh.spark, [(marks["batch_id"], marks["entity_event_id"])],
                                               "batch_id BIGINT, entity_event_id BIGINT"))
    return marks


def _kept_marks(wh: Warehouse, key: str, tables: list[str]) -> dict[str, int]:
    """Batch marks of the tables when a stream first started, kept for restarts."""
    kept = f"stream_marks_{key}"
    if not wh.exists(kept):
        marks = [(t, high_water_marks(wh.table(t), "batch_id")["batch_id"]) for t in tables]
        wh.append(kept, literal_rows(wh.spark, marks, "table_name STRING, batch_id BIGINT"))
    return {r["table_name"]: r["batch_id"] for r in wh.table(kept).collect()}


def stream_stage_into(
    wh: Warehouse, source: str, checkpoint: str, max_files: int | None = None, until_done: bool = True,
    label: str = "stage",
) -> StreamingQuery:
    """Stage customer and product events as they reach the raw layer, each once."""
    marks = _kept_marks(wh, f"{label}-start", [spec.table for spec in STAGE_SPECS])

    def per_batch(batch: DataFrame, epoch: int) -> None:
        tag = f"{label}{epoch:09d}"
        for spec in STAGE_SPECS:
            stage_rows(wh, spec, stageable(batch, spec, marks[spec.table]), tag=tag)

    stream = _reader(wh.spark, ENTITY_EXTRACT, source, max_files)
    return _run(stream.writeStream.foreachBatch(per_batch), checkpoint, until_done)


def stream_counts_into(
    wh: Warehouse, sources: dict[str, str], checkpoint: str, max_files: int | None = None, until_done: bool = True,
) -> StreamingQuery:
    """Running key-rule counts per staging table while both sides stream in.

    A streaming aggregation keeps one state row per (target, side, batch id):
    the number of non-NULL keys. State grows with the number of batches, not
    with rows. Each micro-batch rewrites the small summary from the updated
    groups.
    """
    spark = wh.spark
    raw = _reader(spark, ENTITY_EXTRACT, sources[ENTITY_EXTRACT], max_files)
    target_of = F.lit(None).cast("string")
    for spec in STAGE_SPECS:
        target_of = F.when(F.col("entity_type") == spec.entity_type, F.lit(spec.table)).otherwise(target_of)
    sides = [raw.select(target_of.alias("target_object"), F.lit("raw").alias("side"), "batch_id", "entity_event_id")
             .where(F.col("target_object").isNotNull())]
    for spec in STAGE_SPECS:
        stg = _reader(spark, spec.table, sources[spec.table], max_files)
        sides.append(stg.select(F.lit(spec.table).alias("target_object"), F.lit("stg").alias("side"), "batch_id", "entity_event_id"))
    rows = sides[0]
    for s in sides[1:]:
        rows = rows.unionByName(s)
    per_batch_counts = rows.groupBy("target_object", "side", "batch_id").agg(F.count("entity_event_id").alias("keys"))

    def per_batch(state: DataFrame, epoch: int) -> None:
        summary = summarise_counts(state, [s.table for s in STAGE_SPECS])
        wh.replace(STREAM_COUNTS, summary, tag=f"counts{epoch:09d}")

    return _run(per_batch_counts.writeStream.outputMode("complete").foreachBatch(per_batch), checkpoint, until_done)


def summarise_counts(state: DataFrame, targets: list[str]) -> DataFrame:
    """Distinct batches and key counts per target and side, from per-batch counts."""
    def side(name: str, col: str):
        return F.coalesce(F.sum(F.when(F.col("side") == name, F.col(col))), F.lit(0)).cast("bigint")

    agg = state.groupBy("target_object").agg(
        F.count(F.when((F.col("side") == "raw") & F.col("batch_id").isNotNull(), 1)).cast("bigint").alias("raw_batch_id_count"),
        F.count(F.when((F.col("side") == "stg") & F.col("batch_id").isNotNull(), 1)).cast("bigint").alias("stg_batch_id_count"),
        side("raw", "keys").alias("raw_records_count"),
        side("stg", "keys").alias("stg_records_count"),
    )
    listed = literal_rows(state.sparkSession, [(t,) for t in targets], "target_object STRING")
    return listed.join(agg, "target_object", "left").select(
        "target_object",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("raw_batch_id_count", "stg_batch_id_count", "raw_records_count", "stg_records_count")],
    )


class Seen(NamedTuple):
    """The latest extraction time of a stream, the highest batch id before it, and the highest at it."""

    latest: dt.datetime | None
    before: int
    at: int


def dated_batches(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("batch_id").isNotNull() & F.col("extraction_date").isNotNull()).select("batch_id", "extraction_date")


def late_alerts(batch: DataFrame, seen: Seen) -> DataFrame:
    """Late deliveries of one micro-batch given what was seen before it.

    H of a delivery is the largest batch id with a strictly earlier extraction
    time, in this micro-batch or before. The running maximum inside it is taken
    over range partitions of the extraction times, so a large micro-batch is
    never one task.
    """
    before = max_before(dated_batches(batch), "extraction_date", "batch_id", "__h")
    known = F.lit(seen.before)
    if seen.latest is not None:
        later = F.col("extraction_date") > F.lit(seen.latest.isoformat()).cast("timestamp_ntz")
        known = F.when(later, F.lit(max(seen.before, seen.at))).otherwise(known)
    return before.select("batch_id", "extraction_date", F.greatest(known, "__h").cast("bigint").alias("highest_seen")).where(
        F.col("batch_id") <= F.col("highest_seen")
    )


def seen_after(batch: DataFrame, seen: Seen) -> Seen:
    """What has been seen once a micro-batch is over."""
    rows = dated_batches(batch)
    newest = rows.agg(F.max("extraction_date")).first()[0]
    if newest is None:
        return seen
    latest = newest if seen.latest is None else max(newest, seen.latest)
    at_end = F.col("extraction_date") == F.lit(latest.isoformat()).cast("timestamp_ntz")
    high = rows.agg(F.max(F.when(~at_end, F.col("batch_id"))).alias("before"), F.max(F.when(at_end, F.col("batch_id"))).alias("at")).first()
    before, at = ([seen.before, seen.at], []) if latest != seen.latest else ([seen.before], [seen.at])
    highest = lambda ids: max([i for i in ids if i is not None], default=0)
    return Seen(latest, highest([*before, high["before"]]), highest([*at, high["at"]]))


def stream_late_alerts_into(
    wh: Warehouse, source: str, checkpoint: str, max_files: int | None = None, until_done: bool = True,
) -> StreamingQuery:
    """Alert on deliveries landing with a batch id no higher than one already seen.

    Files are expected to land in extraction-time order; deliveries of one time
    may be split over micro-batches. The stream's only state is one small row
    for each micro-batch.
    """
    start = _kept_marks(wh, "late-start", [ENTITY_EXTRACT])[ENTITY_EXTRACT]

    def per_batch(batch: DataFrame, epoch: int) -> None:
        tag = f"late{epoch:09d}"
        if wh.committed_tag(LATE_STATE, tag) is not None:
            return
        seen = Seen(None, start, start)
        if wh.exists(LATE_STATE):
            last = wh.table(LATE_STATE).agg(F.max(F.struct("latest", "highest_before", "highest_at"))).first()[0]
            seen = Seen(*last) if last is not None else seen
        wh.append(LATE_ALERTS, late_alerts(batch, seen), tag=tag)
        latest, before, at = seen_after(batch, seen)
        row = (None if latest is None else latest.isoformat(), before, at)
        wh.append(LATE_STATE, literal_rows(wh.spark, [row], SCHEMAS[LATE_STATE]), tag=tag)

    stream = _reader(wh.spark, BATCH_EXTRACT, source, max_files)
    return _run(stream.writeStream.foreachBatch(per_batch), checkpoint, until_done)


# -- jobs over a folder of tables -------------------------------------------


def _source(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def stream_entity_events(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landing table into entity events; returns the rows the stream added."""
    wh = Warehouse(spark, root)
    stream_entity_events_into(wh, _source(root, BATCH_EXTRACT), new_run_folder(spark, "stream-ckpt"))
    return _tagged_rows(wh, ENTITY_EXTRACT, "events")


def stream_stage_entities(spark: SparkSession, root: str) -> DataFrame:
    """Stream raw events into both staging tables; returns the staged rows."""
    wh = Warehouse(spark, root)
    stream_stage_into(wh, _source(root, ENTITY_EXTRACT), new_run_folder(spark, "stream-ckpt"))
    frames = []
    for spec in STAGE_SPECS:
        frames.append(_tagged_rows(wh, spec.table, "stage").select(
            F.lit(spec.table).alias("target_object"), "batch_id", "entity_event_id",
            F.col(spec.id_column).alias("entity_id"),
        ))
    return frames[0].unionByName(frames[1])


def stream_reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running customer and product key-rule counts over streamed raw and staged rows."""
    wh = Warehouse(spark, root)
    sources = {ENTITY_EXTRACT: _source(root, ENTITY_EXTRACT)}
    sources.update({spec.table: _source(root, spec.table) for spec in STAGE_SPECS})
    stream_counts_into(wh, sources, new_run_folder(spark, "stream-ckpt"))
    return wh.table(STREAM_COUNTS)


def stream_late_batch_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for deliveries whose batch id is no higher than one already seen."""
    wh = Warehouse(spark, root)
    stream_late_alerts_into(wh, _source(root, BATCH_EXTRACT), new_run_folder(spark, "stream-ckpt"))
    return wh.table(LATE_ALERTS)
