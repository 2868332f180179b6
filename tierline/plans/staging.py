"""Staging layer: type raw entity events into one table per entity type.

Each staging table has its own batch mark. Events of exactly its entity type
(case and spaces count) above that mark are typed: staged text columns are the
scalar JSON text of one member of the entity body, and integer columns accept
only an optional minus and decimal digits within 32 bits. A row that breaks a
declared width or an integer rule is quarantined with a reason instead of
staged. Staging never parses a delivery again and never shuffles: it is a
scan, a filter pushed into the scan, a projection and a write.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions import json as J
from tierline.functions.rows import literal_rows
from tierline.model import (
    CUSTOMERS,
    ENTITY_EXTRACT,
    PRODUCTS,
    STAGE_SPECS,
    STAGED_MEMBERS,
    STG_CUSTOMERS,
    StageSpec,
)
from tierline.operators.incremental import delete_where, high_water_marks
from tierline.operators.routing import lenient_type, route_by_type
from tierline.sources.warehouse import Warehouse


def extract_fields(events: DataFrame, members=STAGED_MEMBERS) -> DataFrame:
    """Add one text column per JSON member: its scalar text, or NULL."""
    texts = J.scalar_texts(F.col("entity_json_data"), list(members))
    return events.withColumn("__texts", texts).select(
        *events.columns, *[F.col("__texts").getField(m).alias(m) for m in members]
    )


def staging_problems(spec: StageSpec, texts: Column) -> Column:
    """The first reason a row cannot be staged for `spec`, or NULL.

    `texts` is a struct of scalar member texts holding at least the spec's
    members, as built by `scalar_texts`.
    """
    problems: list[Column] = []
    for f in spec.fields:
        text = texts.getField(f.member)
        if f.integer:
            problems.append(F.when(J.int_error(text).isNotNull(), F.concat(F.lit(f"{f.column} "), J.int_error(text))))
        if f.width is not None:
            problems.append(
                F.when(F.char_length(text) > f.width, F.lit(f"{f.column} over {f.width} characters"))
            )
    return F.coalesce(*problems) if problems else F.lit(None).cast("string")


def type_events(events: DataFrame, spec: StageSpec) -> DataFrame:
    """Typed staging columns plus `reason` (NULL when the row may be staged)."""
    texts = J.scalar_texts(F.col("entity_json_data"), [f.member for f in spec.fields])
    cols: list[Column] = [
        F.col("batch_id"),
        F.col("entity_event_id"),
        F.col("entity_id").alias(spec.id_column),
    ]
    for f in spec.fields:
        text = F.col("__texts").getField(f.member)
        if f.integer:
            cols.append(J.strict_int(text).alias(f.column))
            cols.append(text.alias(f"__{f.column}_text"))
        else:
            cols.append(text.alias(f.column))
    reason = staging_problems(spec, F.col("__texts"))
    return events.withColumn("__texts", texts).select(*cols, reason.alias("reason"))


def stageable(events: DataFrame, spec: StageSpec, batch_mark: int | None) -> DataFrame:
    """Events of exactly the spec's type, above the batch mark when one is given."""
    rows = route_by_type(events, spec.entity_type)
    if batch_mark is not None:
        rows = rows.where(F.col("batch_id") > F.lit(batch_mark))
    return rows


def spec_in_use(wh: Warehouse, spec: StageSpec) -> StageSpec:
    """`spec` with those of its optional fields by which the stored table was widened."""
    stored = wh.schema(spec.table).fieldNames()
    return replace(spec, fields=spec.fields + tuple(f for f in spec.optional if f.column in stored), optional=())


def staged_columns(spec: StageSpec) -> list[str]:
    return ["batch_id", "entity_event_id", spec.id_column, *spec.columns]


def _quarantine_frame(typed: DataFrame, spec: StageSpec) -> DataFrame:
    bad = typed.where(F.col("reason").isNotNull())
    if spec.table == PRODUCTS.table:
        bad = bad.withColumn("price_text", F.col("__unit_price_text"))
    return bad


def stage_rows(
    wh: Warehouse, spec: StageSpec, events: DataFrame, tag: str | None = None, refresh: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Type `events` for `spec`, append good rows and quarantine the rest.

    Returns (staged rows, quarantined rows) as read back from what was written.
    The typed rows are kept on executors between the two writes so that the
    bodies are parsed once. With `refresh` the good rows become the whole table,
    in one commit, and the old ones stay visible until then.
    """
    store = wh.replace if refresh else wh.append
    spec = spec_in_use(wh, spec)
    typed = type_events(events, spec).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantined = wh.append(spec.quarantine_table, _quarantine_frame(typed, spec), tag=tag)
        staged = store(spec.table, typed.where(F.col("reason").isNull()).select(*staged_columns(spec)), tag=tag)
    finally:
        typed.unpersist()
    return staged, quarantined


def stage_new_events(wh: Warehouse, spec: StageSpec) -> tuple[DataFrame, DataFrame]:
    """Stage events of the spec's type above its table's own batch mark."""
    mark = high_water_marks(wh.table(spec.table), "batch_id")["batch_id"]
    return stage_rows(wh, spec, stageable(wh.table(ENTITY_EXTRACT, spread=True), spec, mark))


def stage_all_new_events(wh: Warehouse, refresh: bool = False) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Stage every staged type above its own table's mark, reading the raw layer once.

    One scan selects the events of every type above that type's mark (the
    filter reaches the Parquet reader); the selection is kept on the
    executors (memory, then disk) while each table types its share and writes
    its staged and quarantined rows. Returns {table: (staged, quarantined)}.
    With `refresh` all events are staged and replace what each table held.
    """
    marks = dict.fromkeys([spec.table for spec in STAGE_SPECS], 0) if refresh else {
        spec.table: high_water_marks(wh.table(spec.table), "batch_id")["batch_id"] for spec in STAGE_SPECS}
    wanted = None
    for spec in STAGE_SPECS:
        one = (F.col("entity_type") == F.lit(spec.entity_type)) & (F.col("batch_id") > F.lit(marks[spec.table]))
        wanted = one if wanted is None else wanted | one
    events = wh.table(ENTITY_EXTRACT, spread=True).where(wanted).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return {spec.table: stage_rows(wh, spec, route_by_type(events, spec.entity_type), refresh=refresh) for spec in STAGE_SPECS}
    finally:
        events.unpersist()


def staging_report(results: dict[str, tuple[DataFrame, DataFrame]], with_batches: bool = False) -> DataFrame:
    """Rows staged and quarantined per staging table, from the written rows."""
    frames = []
    for table, (staged, quarantined) in results.items():
        s = staged.agg(
            F.count(F.lit(1)).alias("staged_rows"),
            F.count_distinct("batch_id").alias("staged_batches"),
        )
        q = quarantined.agg(F.count(F.lit(1)).alias("quarantined_rows"))
        frames.append(s.crossJoin(q).select(F.lit(table).alias("target_object"), "staged_rows", "quarantined_rows", "staged_batches"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    cols = ["target_object", "staged_rows", "quarantined_rows"] + (["staged_batches"] if with_batches else [])
    return out.select(*cols)


# -- jobs over a folder of tables -------------------------------------------


def stage_customers(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Type customer events above the customer mark and append them to stg_customers."""
    staged, _ = stage_new_events(Warehouse(spark, root, work), CUSTOMERS)
    return staged


def stage_products(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Type product events above the product mark and append them to stg_products."""
    staged, _ = stage_new_events(Warehouse(spark, root, work), PRODUCTS)
    return staged


def stage_entities(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stage customers and products in one job; report staged and quarantined rows."""
    wh = Warehouse(spark, root, work)
    return staging_report(stage_all_new_events(wh))


def full_refresh_staging(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Replace each staging table by what all raw events give."""
    wh = Warehouse(spark, root, work)
    return staging_report(stage_all_new_events(wh, refresh=True), with_batches=True)


def all_missing_staged_events(wh: Warehouse, due_only: bool = True) -> DataFrame:
    """Events of every staged type whose id its table lacks; with `due_only`, at or below that table's mark.

    Adds `__table`, the staging table an event belongs to. One scan of the
    raw layer serves every type, and one anti join on (table, event id)
    against the distinct keys of all staging tables finds the missing ones.
    """
    marks = {spec.table: high_water_marks(wh.table(spec.table), "batch_id")["batch_id"] for spec in STAGE_SPECS}
    route = None
    wanted = None
    for spec in STAGE_SPECS:
        hit = F.col("entity_type") == F.lit(spec.entity_type)
        route = F.when(hit, F.lit(spec.table)) if route is None else route.when(hit, F.lit(spec.table))
        one = hit & (F.col("batch_id") <= F.lit(marks[spec.table])) if due_only else hit
        wanted = one if wanted is None else wanted | one
    events = wh.table(ENTITY_EXTRACT).where(wanted).withColumn("__table", route)
    keys = reduce(lambda a, b: a.unionByName(b), [
        wh.table(spec.table).select(F.lit(spec.table).alias("__kt"), F.col("entity_event_id").alias("__k"))
        for spec in STAGE_SPECS
    ]).where(F.col("__k").isNotNull()).distinct()
    on = (F.col("__table") == F.col("__kt")) & (F.col("entity_event_id") == F.col("__k"))
    return events.join(keys, on, "left_anti")


def repair_staging_losses(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Restage events at or below each staging mark that are missing from staging.

    The missing events of all tables are found in one pass and kept on the
    executors while each table types and appends its share.
    """
    wh = Warehouse(spark, root, work)
    missing = all_missing_staged_events(wh).persist(StorageLevel.MEMORY_AND_DISK)
    frames = []
    try:
        for spec in STAGE_SPECS:
            staged, _ = stage_rows(wh, spec, missing.where(F.col("__table") == F.lit(spec.table)).drop("__table"))
            frames.append(
                staged.select(
                    F.lit(spec.table).alias("target_object"),
                    "batch_id",
                    "entity_event_id",
                    F.col(spec.id_column).alias("entity_id"),
                )
            )
    finally:
        missing.unpersist()
    return reduce(lambda a, b: a.unionByName(b), frames)


def staging_losses(wh: Warehouse) -> DataFrame:
    """Each customer or product event missing from staging, with its time and the `cause`.

    'rejected' events break a width or the price rule, 'not_due' ones lie above
    the table's batch mark. Of the others, 'batch_lost' means that staging holds
    nothing of the batch and 'row_lost' that it holds other rows of it; those
    are the ones that `repair_staging_losses` restages.
    """
    missing = all_missing_staged_events(wh, due_only=False)
    members = sorted({f.member for spec in STAGE_SPECS for f in spec.fields})
    judged = missing.withColumn("__texts", J.scalar_texts(F.col("entity_json_data"), members))
    known = F.lit(None).cast("string")
    for spec in STAGE_SPECS:
        mark = high_water_marks(wh.table(spec.table), "batch_id")["batch_id"]
        known = F.when(
            F.col("__table") == F.lit(spec.table),
            F.when(staging_problems(spec, F.col("__texts")).isNotNull(), "rejected").when(F.col("batch_id") > mark, "not_due"),
        ).otherwise(known)
    judged = judged.select(F.col("__table").alias("target_object"), "batch_id", "extraction_date", "entity_event_id", known.alias("__known"))
    held = reduce(lambda a, b: a.unionByName(b), [
        wh.table(spec.table).select(F.lit(spec.table).alias("__bt"), F.col("batch_id").alias("__b")) for spec in STAGE_SPECS
    ]).distinct()
    on = (F.col("target_object") == F.col("__bt")) & F.col("batch_id").eqNullSafe(F.col("__b"))
    cause = F.coalesce("__known", F.when(F.col("__bt").isNull(), "batch_lost").otherwise("row_lost"))
    return judged.join(held, on, "left").select("target_object", "batch_id", "extraction_date", "entity_event_id", cause.alias("cause"))


def explain_staging_losses(spark: SparkSession, root: str) -> DataFrame:
    """Why each customer or product event is missing from staging."""
    return staging_losses(Warehouse(spark, root)).drop("extraction_date")


def faulty_batches(staged: DataFrame, expected: DataFrame) -> DataFrame:
    """Batches whose staged rows differ from the expected ones as multisets, with the rows of both sides.

    Equal rows are counted first, so a huge batch is spread by its rows.
    """
    both = staged.select("*", F.lit(1).alias("__s"), F.lit(0).alias("__e")).unionByName(
        expected.select("*", F.lit(0).alias("__s"), F.lit(1).alias("__e")))
    rows = both.groupBy(*staged.columns).agg(F.sum("__s").alias("__s"), F.sum("__e").alias("__e"))
    return rows.groupBy("batch_id").agg(
        F.sum("__s").alias("removed_rows"), F.sum("__e").alias("restaged_rows"), F.max(F.col("__s") != F.col("__e")).alias("__faulty")
    ).where("__faulty").drop("__faulty")


def restage_batches(wh: Warehouse, spec: StageSpec) -> DataFrame:
    """Replace the rows of every faulty batch up to the table's mark; returns those batches.

    The table is rewritten in one commit, so an interrupted repair changes nothing.
    """
    spec, table = spec_in_use(wh, spec), wh.table(spec.table)
    mark = high_water_marks(table, "batch_id")["batch_id"]
    due = F.col("batch_id") <= F.lit(mark)
    events = route_by_type(wh.table(ENTITY_EXTRACT, spread=True), spec.entity_type).where(due)
    expected = type_events(events, spec).where("reason IS NULL").select(*staged_columns(spec)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        faulty = wh.append(f"restaged_{spec.table}", faulty_batches(table.where(due), expected))
        if faulty.limit(1).count():
            ids = faulty.select("batch_id")
            wh.replace(spec.table, table.join(ids, "batch_id", "left_anti").unionByName(expected.join(ids, "batch_id", "left_semi")))
    finally:
        expected.unpersist()
    return faulty.select(F.lit(spec.table).alias("target_object"), "batch_id", "removed_rows", "restaged_rows")


def restage_faulty_batches(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Repair staging without a full refresh: restage only batches with lost, repeated, corrupted or orphaned rows."""
    wh = Warehouse(spark, root, work)
    return reduce(lambda a, b: a.unionByName(b), [restage_batches(wh, spec) for spec in STAGE_SPECS])


def staging_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per staging table: its batch mark and the raw events of its type waiting above it.

    The next incremental staging run picks up exactly these events, so the
    backlog shows how far staging lags behind the raw layer. Marks stay lazy
    (one small aggregate per staging table), and raw events of both types are
    read in one scan with the type filter pushed to the Parquet reader.
    """
    wh = Warehouse(spark, root)
    listed = literal_rows(
        spark, [(spec.table, spec.entity_type) for spec in STAGE_SPECS], "target_object STRING, entity_type STRING"
    )
    marks = reduce(lambda a, b: a.unionByName(b), [
        wh.table(spec.table).agg(F.max("batch_id").alias("__m")).select(F.lit(spec.table).alias("target_object"), "__m")
        for spec in STAGE_SPECS
    ])
    marks = listed.join(marks, "target_object", "left").select(
        "target_object", "entity_type", F.coalesce(F.col("__m"), F.lit(0)).cast("bigint").alias("stg_mark")
    )
    events = wh.table(ENTITY_EXTRACT).where(F.col("entity_type").isin([spec.entity_type for spec in STAGE_SPECS]))
    pending = events.join(F.broadcast(marks), "entity_type").where(F.col("batch_id") > F.col("stg_mark"))
    per_target = pending.groupBy("target_object").agg(
        F.count(F.lit(1)).alias("pending_events"),
        F.count_distinct("batch_id").alias("pending_batches"),
        F.min("extraction_date").alias("oldest_pending_extraction"),
    )
    return marks.join(per_target, "target_object", "left").select(
        "target_object",
        "stg_mark",
        F.coalesce(F.col("pending_events"), F.lit(0)).cast("bigint").alias("pending_events"),
        F.coalesce(F.col("pending_batches"), F.lit(0)).cast("bigint").alias("pending_batches"),
        "oldest_pending_extraction",
    )


def extract_entity_fields(spark: SparkSession, root: str) -> DataFrame:
    """The scalar text of every staged JSON member, for every raw event."""
    events = Warehouse(spark, root).table(ENTITY_EXTRACT, spread=True).select("entity_event_id", "entity_type", "entity_json_data")
    return extract_fields(events).drop("entity_json_data")


def coerce_staging_types(spark: SparkSession, root: str) -> DataFrame:
    """Each product event's price text, its integer value, or why it has none."""
    events = route_by_type(Warehouse(spark, root).table(ENTITY_EXTRACT, spread=True), PRODUCTS.entity_type)
    text = J.scalar_texts(F.col("entity_json_data"), ["unit_price"]).getField("unit_price")
    return events.select(
        "entity_event_id",
        text.alias("price_text"),
    ).select(
        "entity_event_id",
        "price_text",
        J.strict_int(F.col("price_text")).alias("unit_price"),
        J.int_error(F.col("price_text")).alias("error"),
    )


def route_by_type_customer(spark: SparkSession, root: str, entity_type: str = "customer") -> DataFrame:
    """Raw events whose type is exactly `entity_type` (default 'customer')."""
    return route_by_type(Warehouse(spark, root).table(ENTITY_EXTRACT), entity_type)


def route_types_ignoring_case(spark: SparkSession, root: str) -> DataFrame:
    """What each delivered type string routes to under the case-insensitive opt-in."""
    events = Warehouse(spark, root).table(ENTITY_EXTRACT)
    norm = lenient_type(F.col("entity_type"))
    return (
        events.where(norm.isin([s.entity_type for s in STAGE_SPECS]))
        .groupBy("entity_type")
        .agg(F.first(norm).alias("routed_to"), F.count(F.lit(1)).alias("events"))
    )


def unrouted_entity_events(spark: SparkSession, root: str) -> DataFrame:
    """Events per type string that reach neither staging table."""
    events = Warehouse(spark, root).table(ENTITY_EXTRACT)
    exact = F.col("entity_type").isin([s.entity_type for s in STAGE_SPECS])
    return (
        events.where(~F.coalesce(exact, F.lit(False)))
        .groupBy("entity_type")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("batch_id").alias("batches"))
    )


def staging_width_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw customer and product events whose text exceeds a staged column's width.

    One scan of the raw layer serves every staged type: each body is parsed
    once for the width-limited members of all types, and only the checks of
    the row's own type are emitted.
    """
    events = Warehouse(spark, root).table(ENTITY_EXTRACT, spread=True)
    limited = {spec.entity_type: [f for f in spec.fields if f.width is not None] for spec in STAGE_SPECS}
    limited = {t: fs for t, fs in limited.items() if fs}
    members = sorted({f.member for fs in limited.values() for f in fs})
    texts = F.col("__texts")
    checks = None
    for entity_type, fields in limited.items():
        per_type = F.array(*[
            F.struct(
                F.lit(f.column).alias("target_column"),
                F.lit(f.width).alias("width"),
                F.char_length(texts.getField(f.member)).alias("length"),
            )
            for f in fields
        ])
        hit = F.col("entity_type") == F.lit(entity_type)
        checks = F.when(hit, per_type) if checks is None else checks.when(hit, per_type)
    # The texts are a column of their own, so the generator reads one parse.
    parsed = events.where(F.col("entity_type").isin(list(limited))).select(
        "entity_event_id", "entity_type", J.scalar_texts(F.col("entity_json_data"), members).alias("__texts")
    )
    return parsed.select("entity_event_id", F.inline(checks)).where(F.col("length") > F.col("width"))


def delete_staged_events(
    spark: SparkSession,
    root: str,
    predicate: str = "entity_event_id % 97 = 0 OR lname = upper(lname)",
) -> DataFrame:
    """Delete staged customers where the predicate is true and store the survivors.

    Rows where the predicate is NULL stay, as in SQL's DELETE ... WHERE.
    """
    wh = Warehouse(spark, root)
    return wh.replace(STG_CUSTOMERS, delete_where(wh.table(STG_CUSTOMERS), predicate))
