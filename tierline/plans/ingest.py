"""Raw layer: validate deliveries, flatten them into numbered entity events.

A delivery is one row of `batch_extract`: a batch id, an extraction time and
one JSON document `{"batch_id": n, "batch_data": [element, ...]}`. Loading
flattens every element of every valid delivery above the raw layer's batch
mark into one `entity_extract` row and numbers the rows gap-free after the
largest existing event id. Invalid deliveries go to a quarantine table.

Parallelism comes from the number of deliveries: one document is parsed by one
task, and the flattened rows are then spread evenly by the range-partitioned
numbering in `tierline.operators.numbering`.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierline.functions import json as J
from tierline.functions.rows import keep_rows
from tierline.model import BATCH_EXTRACT, ENTITY_EXTRACT, QUARANTINE_DELIVERIES, SCHEMAS
from tierline.operators.incremental import above_mark, high_water_marks
from tierline.operators.numbering import assign_ids
from tierline.session import new_run_folder
from tierline.sources.warehouse import Warehouse

EVENT_ORDER = ["batch_id", "extraction_date", "entity_id", "position", "entity_type", "entity_json_data"]
EVENT_COLUMNS = [f.name for f in SCHEMAS[ENTITY_EXTRACT].fields]
# Load order of stored events: the flattening order, with the stored event id
# in place of the array position, so every column of a row takes part.
RENUMBER_ORDER = ["batch_id", "extraction_date", "entity_id", "entity_event_id", "entity_type", "entity_json_data"]

# Bytes of delivered text that one task parses, and whose events one task sorts, when a backlog is loaded by instalments.
PARSE_BYTES = 4 * 2**20
SORT_BYTES = 32 * 2**20


def with_validation(deliveries: DataFrame) -> DataFrame:
    """Add `__doc` (the parsed document) and `reason` (NULL for a valid delivery)."""
    doc = J.parse_delivery(F.col("json_data"))
    return deliveries.withColumn("__doc", doc).withColumn(
        "reason", J.delivery_reason(F.col("batch_id"), F.col("json_data"), F.col("__doc"))
    )


def parse_deliveries(deliveries: DataFrame, *others: str) -> DataFrame:
    """One row per delivery: its reason (NULL when valid), its element structs and the columns `others`.

    The payload text is kept only for invalid deliveries, for the quarantine
    table; valid ones carry their parsed elements instead.
    """
    checked = with_validation(deliveries)
    valid = F.col("reason").isNull()
    return checked.select(
        "batch_id",
        "extraction_date",
        "reason",
        F.when(~valid, F.col("json_data")).alias("json_data"),
        F.when(valid, J.delivery_elements(F.col("__doc"))).alias("elements"),
        *others,
    )


def elements_of(parsed: DataFrame) -> DataFrame:
    """Flattened rows of the valid deliveries of `parse_deliveries` output."""
    return parsed.where(F.col("reason").isNull()).select(
        "batch_id",
        "extraction_date",
        F.posexplode("elements").alias("position", "e"),
    ).select(
        "batch_id",
        "extraction_date",
        F.col("position").cast("int").alias("position"),
        F.col("e.entity_id").alias("entity_id"),
        F.col("e.entity_type").alias("entity_type"),
        F.col("e.entity_json_data").alias("entity_json_data"),
    )


def invalid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Every delivery that can never load, with the first reason it fails."""
    return keep_rows(
        with_validation(deliveries),
        F.col("reason").isNotNull(),
        "batch_id", "extraction_date", "reason", "json_data",
    )


def explode_deliveries(deliveries: DataFrame, require_valid_id: bool = False) -> DataFrame:
    """One row per element of every valid delivery, with its 0-based array position.

    Validity is a property of the document; with `require_valid_id` the batch
    id must also be non-NULL and positive. Empty, null and absent arrays give
    no rows.
    """
    checked = with_validation(deliveries)
    if require_valid_id:
        valid = F.col("reason").isNull()
    else:
        valid = J.delivery_is_valid(F.col("json_data"), F.col("__doc"))
    # No separate filter: it would be pushed below the parse and parse again.
    return checked.select(
        "batch_id",
        "extraction_date",
        F.posexplode(F.when(valid, J.delivery_elements(F.col("__doc")))).alias("position", "e"),
    ).select(
        "batch_id",
        "extraction_date",
        F.col("position").cast("int").alias("position"),
        F.col("e.entity_id").alias("entity_id"),
        F.col("e.entity_type").alias("entity_type"),
        F.col("e.entity_json_data").alias("entity_json_data"),
    )


def number_events(rows: DataFrame, last_event_id: int, partitions: int | None = None) -> DataFrame:
    """Give flattened rows gap-free event ids after `last_event_id`.

    The order is batch_id, extraction_date, entity_id (NULLs first), then
    array position, entity_type and body; rows still tied are identical.
    """
    return assign_ids(rows, EVENT_ORDER, last_event_id, "entity_event_id", partitions).select(*EVENT_COLUMNS)


def flatten_new_deliveries(deliveries: DataFrame, last_event_id: int) -> DataFrame:
    """Flatten and number deliveries that were already selected for loading."""
    return number_events(explode_deliveries(deliveries, require_valid_id=True), last_event_id)


def load_deliveries(
    wh: Warehouse, deliveries: DataFrame, last_event_id: int, tag: str | None = None, refresh: bool = False,
) -> DataFrame:
    """Quarantine the invalid deliveries and append the numbered events of the rest.

    With `refresh` these events become the whole table instead, in the same one
    commit: until then, and if the load fails, the old rows stay visible.
    """
    return load_parsed(wh, parse_deliveries(deliveries), last_event_id, tag, refresh)


def load_parsed(
    wh: Warehouse, parsed: DataFrame, last_event_id: int, tag: str | None = None, refresh: bool = False,
    partitions: int | None = None, written: Observation | None = None,
) -> DataFrame:
    """`load_deliveries` for `parse_deliveries` output.

    Each payload is parsed once: the parsed deliveries are kept on the
    executors (memory, then disk) for the quarantine write, the sampling of
    the numbering and its shuffle. Losing an executor only means recomputing
    its share from the scan.

    The events are numbered in `partitions` tasks. `written` learns their
    largest id as `last` while they are written, NULL without events.
    """
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wh.append(QUARANTINE_DELIVERIES, parsed.where(F.col("reason").isNotNull()), tag=tag)
        events = number_events(elements_of(parsed), last_event_id, partitions)
        if written is not None:
            events = events.observe(written, F.max("entity_event_id").alias("last"))
        store = wh.replace if refresh else wh.append
        return store(ENTITY_EXTRACT, events, tag=tag)
    finally:
        parsed.unpersist()


def load_new_events(wh: Warehouse) -> DataFrame:
    """Load every valid delivery above the raw mark; returns the appended rows.

    The marks are read once and pinned as literals before anything is
    written. Invalid deliveries above the mark are quarantined. A rerun finds
    the mark moved and appends nothing.
    """
    marks = high_water_marks(wh.table(ENTITY_EXTRACT), "batch_id", "entity_event_id")
    deliveries = above_mark(wh.table(BATCH_EXTRACT, spread=True), marks["batch_id"])
    return load_deliveries(wh, deliveries, marks["entity_event_id"])


def load_late_deliveries(wh: Warehouse) -> DataFrame:
    """Load deliveries at or below the raw mark whose batch never reached the raw layer.

    Their events are numbered after the current largest event id. Batches
    already present are never loaded again, since their ids then occur in
    the raw layer.
    """
    events = wh.table(ENTITY_EXTRACT)
    marks = high_water_marks(events, "batch_id", "entity_event_id")
    late = late_deliveries(wh.table(BATCH_EXTRACT, spread=True), events, marks["batch_id"])
    return load_deliveries(wh, late, marks["entity_event_id"])


def late_deliveries(deliveries: DataFrame, events: DataFrame, batch_mark: int) -> DataFrame:
    """Deliveries with 0 < batch_id <= mark whose batch id is absent from the events."""
    loaded = events.select("batch_id").where(F.col("batch_id").isNotNull()).distinct()
    return (
        deliveries.where((F.col("batch_id") > 0) & (F.col("batch_id") <= F.lit(batch_mark)))
        .join(loaded, "batch_id", "left_anti")
    )


def corrections(deliveries: DataFrame, events: DataFrame) -> DataFrame:
    """The newest valid delivery of each loaded batch that was sent again after it was loaded."""
    loaded = events.groupBy("batch_id").agg(F.max("extraction_date").alias("__loaded"))
    later = F.col("extraction_date").isNotNull() & F.coalesce(F.col("extraction_date") > F.col("__loaded"), F.lit(True))
    resent = with_validation(deliveries.join(loaded, "batch_id").where(later))
    valid = keep_rows(resent, F.col("reason").isNull(), "batch_id", "extraction_date", "json_data")
    return valid.groupBy("batch_id").agg(F.max(F.struct("extraction_date", "json_data")).alias("__last")).select("batch_id", "__last.*")


def replace_corrected(wh: Warehouse) -> DataFrame:
    """Replace the events of corrected batches by those of the correction; returns the new events.

    Old events go and new ones come in one commit. New events are numbered
    after the largest event id, and all other events keep theirs.
    """
    events = wh.table(ENTITY_EXTRACT)
    last = high_water_marks(events, "entity_event_id")["entity_event_id"]
    resent = corrections(wh.table(BATCH_EXTRACT, spread=True), events).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if resent.limit(1).count():
            kept = events.join(resent.select("batch_id"), "batch_id", "left_anti")
            wh.replace(ENTITY_EXTRACT, kept.unionByName(flatten_new_deliveries(resent, last)))
    finally:
        resent.unpersist()
    return wh.table(ENTITY_EXTRACT).where(F.col("entity_event_id") > F.lit(last))


def load_in_instalments(wh: Warehouse, instalment: int) -> DataFrame:
    """Catch up a backlog: load the next `instalment` distinct batch ids per round.

    The backlog is cut into instalments once and stored apart by them, so that
    every round reads only its own deliveries, whatever the order of the
    landing table. Each round is a whole load that numbers its events after
    those of the round before, in as many tasks as its bytes need: for a short
    one, sampling and counting ranges would take longer than the load. A round
    made only of invalid or empty deliveries adds nothing.
    """
    if instalment < 1:
        raise ValueError("instalment must be at least 1")
    marks = high_water_marks(wh.table(ENTITY_EXTRACT), "batch_id", "entity_event_id")
    backlog = above_mark(wh.table(BATCH_EXTRACT), marks["batch_id"])
    sizes = backlog.groupBy("batch_id").agg(F.sum(F.octet_length("json_data")).alias("bytes"))
    ids = assign_ids(sizes, ["batch_id"], -1, "n").withColumn("round", F.floor(F.col("n") / instalment))
    rounds = ids.groupBy("round").agg(F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")).orderBy("round").collect()
    if not rounds:
        return wh.table(ENTITY_EXTRACT).limit(0)
    folder = new_run_folder(wh.spark, "instalments")
    apart = backlog.join(ids.select("batch_id", "round"), "batch_id").hint("rebalance", "round")
    apart.write.partitionBy("round").parquet(folder)
    stored = wh.spark.read.schema(apart.schema).parquet(folder)
    tasks = 1 + max(r["bytes"] for r in rounds) // PARSE_BYTES
    if tasks > 1:
        stored = stored.repartition(tasks)
    # Planned once for all rounds; the condition on the round decides which folder is read.
    parsed = parse_deliveries(stored, "round")
    last = marks["entity_event_id"]
    for r in rounds:
        written = Observation()
        load_parsed(wh, parsed.where(F.col("round") == r["round"]), last, partitions=1 + r["bytes"] // SORT_BYTES, written=written)
        largest = written.get["last"]
        last = last if largest is None else largest
    return wh.table(ENTITY_EXTRACT).where(F.col("entity_event_id") > F.lit(marks["entity_event_id"]))


# -- jobs over a folder of tables -------------------------------------------


def explode_batch_entities(spark: SparkSession, root: str) -> DataFrame:
    """Unnest every valid delivery, whatever its batch id, one row per element."""
    return explode_deliveries(Warehouse(spark, root).table(BATCH_EXTRACT, spread=True))


def validate_batches(spark: SparkSession, root: str) -> DataFrame:
    """The landing layer's quarantine list: each delivery that can never load."""
    return invalid_deliveries(Warehouse(spark, root).table(BATCH_EXTRACT, spread=True)).drop("json_data")


def unseen_batches(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries the next incremental load would read: batch_id above the raw mark."""
    wh = Warehouse(spark, root)
    mark = high_water_marks(wh.table(ENTITY_EXTRACT), "batch_id")["batch_id"]
    return above_mark(wh.table(BATCH_EXTRACT), mark)


def load_entity_events(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Flatten every valid delivery above the raw mark and append it to entity_extract."""
    return load_new_events(Warehouse(spark, root, work))


def full_refresh_entity_events(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Replace entity_extract by the events of every delivery, in one commit; ids restart at 1."""
    wh = Warehouse(spark, root, work)
    return load_deliveries(wh, above_mark(wh.table(BATCH_EXTRACT, spread=True), 0), 0, refresh=True)


def backfill_late_batches(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Load late deliveries that incremental loads skip, numbered after the maximum."""
    return load_late_deliveries(Warehouse(spark, root, work))


def replace_resent_batches(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Bring corrected deliveries of loaded batches into the raw layer."""
    return replace_corrected(Warehouse(spark, root, work))


def catch_up_load_in_instalments(spark: SparkSession, root: str, instalment: int = 50, work: str | None = None) -> DataFrame:
    """Load the backlog in ascending instalments of 50 batch ids until none remain."""
    return load_in_instalments(Warehouse(spark, root, work), instalment)


def late_batches(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries at or below the raw mark whose batch never reached the raw layer."""
    wh = Warehouse(spark, root)
    events = wh.table(ENTITY_EXTRACT)
    mark = high_water_marks(events, "batch_id")["batch_id"]
    late = with_validation(late_deliveries(wh.table(BATCH_EXTRACT, spread=True), events, mark))
    return late.select("batch_id", "extraction_date", F.col("reason").isNull().alias("valid"))


def renumber_entity_events(spark: SparkSession, root: str) -> DataFrame:
    """Renumber every raw event 1..N in load order, repeated rows included.

    Rebuilds a gap-free event id sequence after deletions, double appends or
    out-of-order backfills. The numbering is a range-partitioned sort whose
    partitions are numbered by a running sum over their sizes, so no step
    gathers the rows into one task however they were partitioned.
    """
    events = Warehouse(spark, root).table(ENTITY_EXTRACT)
    return assign_ids(events, RENUMBER_ORDER, 0, "new_event_id").select(
        F.col("entity_event_id").alias("old_event_id"), "new_event_id"
    )
