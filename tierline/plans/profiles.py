"""Profiles and data-quality checks over the landing, raw and staging layers.

Every report here is one or two aggregations over whole tables. Aggregations
use Spark's partial (map-side) aggregation, so a hot key such as one product
that holds a large share of all events is combined inside each task before
the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.functions import json as J
from tierline.functions.rows import keep_rows
from tierline.model import (
    BATCH_EXTRACT,
    CUSTOMERS,
    ENTITY_EXTRACT,
    PRODUCTS,
    STAGE_SPECS,
    STG_CUSTOMERS,
)
from tierline.plans.ingest import explode_deliveries, with_validation
from tierline.plans.staging import extract_fields
from tierline.sources.warehouse import Warehouse

_STAGED_TYPES = [s.entity_type for s in STAGE_SPECS]


def _valid_documents(deliveries: DataFrame, *cols: Column | str) -> DataFrame:
    """`cols` of the valid deliveries, computed with the one parse of each payload."""
    checked = with_validation(deliveries)
    return keep_rows(checked, J.delivery_is_valid(F.col("json_data"), F.col("__doc")), *cols)


def _kind(col: Column) -> Column:
    return F.when(col == "customer", "customer").when(col == "product", "product").otherwise("other")


def _exact_staged(events: DataFrame) -> DataFrame:
    return events.where(F.col("entity_type").isin(_STAGED_TYPES) & F.col("entity_id").isNotNull())


# -- landing layer ------------------------------------------------------------


def batch_size_profile(spark: SparkSession, root: str) -> DataFrame:
    """Element counts per entity kind and payload size of every valid delivery."""
    types = F.transform(J.delivery_elements(F.col("__doc")), lambda e: e.getField("entity_type"))
    valid = _valid_documents(
        Warehouse(spark, root).table(BATCH_EXTRACT, spread=True),
        "batch_id", "extraction_date", "json_data", types.alias("__types"),
    )
    return valid.select(
        "batch_id",
        "extraction_date",
        F.size("__types").cast("bigint").alias("elements"),
        F.size(F.filter("__types", lambda t: t == "customer")).cast("bigint").alias("customers"),
        F.size(F.filter("__types", lambda t: t == "product")).cast("bigint").alias("products"),
        F.size(F.filter("__types", lambda t: ~F.coalesce(t.isin(_STAGED_TYPES), F.lit(False)))).cast("bigint").alias("other"),
        F.char_length("json_data").cast("bigint").alias("payload_chars"),
    )


def entity_type_profile(spark: SparkSession, root: str) -> DataFrame:
    """Elements and distinct entity ids per delivered type string."""
    deliveries = Warehouse(spark, root).table(BATCH_EXTRACT, spread=True).where(F.col("batch_id") > 0)
    elements = explode_deliveries(deliveries)
    return elements.groupBy("entity_type").agg(
        F.count(F.lit(1)).alias("elements"), F.count_distinct("entity_id").alias("distinct_entity_ids")
    ).select(
        "entity_type",
        F.lower(F.regexp_replace("entity_type", r"^\s+|\s+$", "")).alias("normalized_type"),
        "elements",
        "distinct_entity_ids",
    )


def approx_batch_size_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of elements per valid delivery with a positive batch id.

    `percentile_approx` keeps a bounded sketch per task and merges sketches,
    so its rank error is at most 1/accuracy of the population; the maximum is
    exact.
    """
    size = F.coalesce(F.size("__doc.batch_data"), F.lit(0))
    sizes = _valid_documents(
        Warehouse(spark, root).table(BATCH_EXTRACT, spread=True).where(F.col("batch_id") > 0),
        F.greatest(size, F.lit(0)).cast("bigint").alias("n"),
    )
    qs = [0.5, 0.9, 0.99]
    stats = sizes.agg(F.percentile_approx("n", qs, accuracy).alias("q"), F.max("n").alias("mx"))
    return stats.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(q).alias("quantile"), F.col("q")[i].cast("bigint").alias("elements")) for i, q in enumerate(qs)],
                F.struct(F.lit(1.0).alias("quantile"), F.col("mx").cast("bigint").alias("elements")),
            )
        )
    ).where(F.col("elements").isNotNull())


def duplicate_batch_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Batch ids delivered more than once: exact repeats versus re-sends."""
    rows = Warehouse(spark, root).table(BATCH_EXTRACT).where(F.col("batch_id").isNotNull())
    return (
        rows.groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct(F.struct("json_data")).alias("distinct_payloads"),
            F.min("extraction_date").alias("first_extraction"),
            F.max("extraction_date").alias("last_extraction"),
            F.count_distinct(F.struct("extraction_date", "json_data")).alias("__versions"),
        )
        .where(F.col("deliveries") >= 2)
        .select(
            "batch_id", "deliveries", "distinct_payloads", "first_extraction", "last_extraction",
            (F.col("__versions") == 1).alias("exact_repeat"),
        )
    )


def dedupe_batch_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Drop exact repeated delivery rows and store the result as the landing table."""
    wh = Warehouse(spark, root)
    return wh.replace(BATCH_EXTRACT, wh.table(BATCH_EXTRACT).dropDuplicates())


def batch_envelope_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Valid deliveries whose envelope batch id disagrees with the batch id column."""
    checked = with_validation(Warehouse(spark, root).table(BATCH_EXTRACT, spread=True).where(F.col("batch_id").isNotNull()))
    valid = J.delivery_is_valid(F.col("json_data"), F.col("__doc"))
    mismatch = ~J.envelope_id(F.col("__doc")).eqNullSafe(F.col("batch_id"))
    shown = J.envelope_id_text(F.col("json_data"), F.col("__doc"))
    return keep_rows(checked, valid & mismatch, "batch_id", shown.alias("envelope_batch_id"))


def empty_batches(spark: SparkSession, root: str) -> DataFrame:
    """Valid deliveries that yield no events: batch_data absent, null or empty."""
    checked = with_validation(Warehouse(spark, root).table(BATCH_EXTRACT, spread=True))
    state = J.batch_data_state(F.col("json_data"), F.col("__doc"))
    valid = J.delivery_is_valid(F.col("json_data"), F.col("__doc"))
    return keep_rows(checked, valid & (state != "elements"), "batch_id", "extraction_date", state.alias("reason"))


# -- raw layer ------------------------------------------------------------------


def daily_load_volume(spark: SparkSession, root: str) -> DataFrame:
    """Raw events, entities and batches per extraction day and entity kind."""
    events = Warehouse(spark, root).table(ENTITY_EXTRACT)
    return events.groupBy(F.to_date("extraction_date").alias("day"), _kind(F.col("entity_type")).alias("kind")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("entity_id").alias("entities"),
        F.count_distinct("batch_id").alias("batches"),
    )


def redelivered_entities(spark: SparkSession, root: str) -> DataFrame:
    """Customers and products delivered in several batches, and how many versions."""
    events = _exact_staged(Warehouse(spark, root).table(ENTITY_EXTRACT))
    fields = extract_fields(events)
    version = F.when(
        F.col("entity_type") == "customer", F.struct(F.col("first_name").alias("a"), F.col("last_name").alias("b"), F.col("gender").alias("c"))
    ).otherwise(F.struct(F.col("product_name").alias("a"), F.col("unit_price").alias("b"), F.lit(None).cast("string").alias("c")))
    return (
        fields.groupBy("entity_type", "entity_id")
        .agg(
            F.count_distinct("batch_id").alias("batches"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct(version).alias("versions"),
        )
        .where(F.col("batches") >= 2)
    )


def top_redelivered_entities(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k customer or product entities with the most raw events.

    The limit is the report itself: Spark keeps only the best k rows per task
    (TakeOrderedAndProject) instead of sorting all groups.
    """
    events = _exact_staged(Warehouse(spark, root).table(ENTITY_EXTRACT))
    counts = events.groupBy("entity_type", "entity_id").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.desc("events"), F.asc("entity_id"), F.asc("entity_type")).limit(k)
    w = Window.orderBy(F.desc("events"), F.asc("entity_id"), F.asc("entity_type"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "entity_type", "entity_id", "events")


def entity_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last delivery of each customer and product, and how often."""
    events = _exact_staged(Warehouse(spark, root).table(ENTITY_EXTRACT))
    return events.groupBy("entity_type", "entity_id").agg(
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.min("extraction_date").alias("first_extraction"),
        F.max("extraction_date").alias("last_extraction"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_distinct_entities(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct customers and products per extraction month."""
    events = _exact_staged(Warehouse(spark, root).table(ENTITY_EXTRACT)).where(F.col("extraction_date").isNotNull())
    return events.groupBy("entity_type", F.trunc(F.to_date("extraction_date"), "month").alias("month")).agg(
        F.approx_count_distinct("entity_id", rsd).cast("double").alias("distinct_entities"),
        F.count(F.lit(1)).alias("events"),
    )


def null_key_events(spark: SparkSession, root: str) -> DataFrame:
    """Per batch, raw events lacking an entity id, a type or a body."""
    events = Warehouse(spark, root).table(ENTITY_EXTRACT)
    agg = events.groupBy("batch_id").agg(
        F.count(F.when(F.col("entity_id").isNull(), 1)).alias("null_entity_id"),
        F.count(F.when(F.col("entity_type").isNull(), 1)).alias("null_entity_type"),
        F.count(F.when(F.col("entity_json_data").isNull(), 1)).alias("null_body"),
    )
    return agg.where((F.col("null_entity_id") + F.col("null_entity_type") + F.col("null_body")) > 0)


def entity_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Events per delivered type, top-level member and JSON value kind."""
    events = Warehouse(spark, root).table(ENTITY_EXTRACT).where(F.col("entity_json_data").isNotNull())
    members = events.select("entity_type", F.explode(J.member_kinds(F.col("entity_json_data"))).alias("m"))
    return members.groupBy("entity_type", F.col("m.member").alias("member"), F.col("m.kind").alias("kind")).agg(
        F.count(F.lit(1)).alias("events")
    )


def event_id_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Repeated event ids and every run of missing ids between the extremes.

    Gaps come from the distinct ids: each id whose successor is missing starts
    a gap that ends just before the next present id.
    """
    ids = Warehouse(spark, root).table(ENTITY_EXTRACT).select("entity_event_id").where(F.col("entity_event_id").isNotNull())
    counts = ids.groupBy("entity_event_id").agg(F.count(F.lit(1)).alias("rows"))
    dups = counts.where(F.col("rows") > 1).select(
        F.lit("duplicate").alias("kind"),
        F.col("entity_event_id").alias("first_id"),
        F.col("entity_event_id").alias("last_id"),
        F.col("rows").cast("bigint").alias("rows"),
    )
    gaps = _gaps(counts.select("entity_event_id"))
    return dups.unionByName(gaps)


def _gaps(distinct_ids: DataFrame) -> DataFrame:
    """Maximal runs of missing integers between consecutive distinct ids.

    The distinct ids are ranked 1..N with the range-partitioned numbering, and
    each id is paired with its successor by an equi-join on rank + 1. Unlike a
    global `lead()` window, no step moves all ids into one task.
    """
    from tierline.operators.numbering import assign_ids

    ranked = assign_ids(distinct_ids, ["entity_event_id"], 0, "__rank")
    nxt = ranked.select((F.col("__rank") - 1).alias("__rank"), F.col("entity_event_id").alias("__next"))
    pairs = ranked.join(nxt, "__rank")
    return pairs.where(F.col("__next") > F.col("entity_event_id") + 1).select(
        F.lit("gap").alias("kind"),
        (F.col("entity_event_id") + 1).alias("first_id"),
        (F.col("__next") - 1).alias("last_id"),
        (F.col("__next") - F.col("entity_event_id") - 1).cast("bigint").alias("rows"),
    )


def trace_entity_lineage(spark: SparkSession, root: str, entity_id: int = 777) -> DataFrame:
    """Each raw event of one entity id and its copies in each staging table."""
    wh = Warehouse(spark, root)
    events = wh.table(ENTITY_EXTRACT).where(F.col("entity_id") == F.lit(entity_id))
    out = events.select("batch_id", "entity_event_id", "entity_type")
    for spec, name in ((CUSTOMERS, "customer_copies"), (PRODUCTS, "product_copies")):
        copies = (
            wh.table(spec.table)
            .where(F.col(spec.id_column) == F.lit(entity_id))
            .groupBy(F.col("entity_event_id").alias("__e"))
            .agg(F.count(F.lit(1)).alias(name))
        )
        out = out.join(copies, out["entity_event_id"].eqNullSafe(copies["__e"]), "left").drop("__e")
    return out.select(
        "batch_id", "entity_event_id", "entity_type",
        F.coalesce("customer_copies", F.lit(0)).cast("bigint").alias("customer_copies"),
        F.coalesce("product_copies", F.lit(0)).cast("bigint").alias("product_copies"),
    )


# -- staging layer ----------------------------------------------------------------


def duplicate_staged_events(spark: SparkSession, root: str) -> DataFrame:
    """Event ids staged more than once, and whether the copies agree."""
    wh = Warehouse(spark, root)
    frames = []
    for spec in STAGE_SPECS:
        rows = wh.table(spec.table)
        frames.append(
            rows.groupBy("entity_event_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(F.struct(*rows.columns)).alias("__v"))
            .where(F.col("copies") >= 2)
            .select(F.lit(spec.table).alias("target_object"), "entity_event_id", "copies", (F.col("__v") == 1).alias("identical"))
        )
    return frames[0].unionByName(frames[1])


def orphan_staged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows with no raw event of the matching type behind them.

    Raw events are reduced once to one row per event id with a flag per
    staged type (combined map-side); both staging tables, tagged with their
    table and type, meet that reduction in one left join.
    """
    wh = Warehouse(spark, root)
    events = wh.table(ENTITY_EXTRACT).select("entity_event_id", "entity_type").where(F.col("entity_event_id").isNotNull())
    per_id = events.groupBy("entity_event_id").agg(*[
        F.max(F.coalesce((F.col("entity_type") == F.lit(spec.entity_type)).cast("int"), F.lit(0))).alias(f"__exact{i}")
        for i, spec in enumerate(STAGE_SPECS)
    ])
    staged = reduce(lambda a, b: a.unionByName(b), [
        wh.table(spec.table).select(
            F.lit(spec.table).alias("target_object"), F.lit(i).alias("__spec"), "batch_id", "entity_event_id"
        )
        for i, spec in enumerate(STAGE_SPECS)
    ])
    joined = staged.join(per_id, "entity_event_id", "left")
    exact = F.lit(None).cast("int")
    for i in range(len(STAGE_SPECS)):
        exact = F.when(F.col("__spec") == i, F.col(f"__exact{i}")).otherwise(exact)
    return joined.where(F.coalesce(exact, F.lit(0)) == 0).select(
        "target_object",
        "batch_id",
        "entity_event_id",
        F.when(exact.isNotNull(), "wrong_type").otherwise("no_such_event").alias("reason"),
    )


def conflicting_entity_versions(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers whose events disagree on name or gender."""
    rows = Warehouse(spark, root).table(STG_CUSTOMERS).where(F.col("customer_id").isNotNull())
    return (
        rows.groupBy("customer_id")
        .agg(
            F.count_distinct(F.struct("fname", "lname", "gender")).alias("versions"),
            F.count(F.lit(1)).alias("events"),
            F.max("entity_event_id").alias("last_event_id"),
        )
        .where(F.col("versions") >= 2)
    )
