"""Current state, versioned history and audit-history reports.

Current-state tables are merged with an aggregate, not a window: each key
keeps the winning row by comparing (event id, attributes) structs, which Spark
combines map-side, so a key with very many events is reduced inside every
task before the shuffle. Merging is idempotent: merging the same rows again,
or in any split or order, yields the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.model import ENTITY_EXTRACT, PRODUCTS, RECON_DETAIL, RECON_OVERVIEW, MISSING_IN_TARGET, STG_CUSTOMERS, STG_PRODUCTS
from tierline.operators.sequence import last_known, with_previous
from tierline.operators.routing import route_by_type
from tierline.sources.warehouse import Warehouse

CURRENT_CUSTOMERS = "current_customers"
CURRENT_PRODUCTS = "current_products"
CUSTOMER_HISTORY = "customer_history"


def _nulls_last(cols: list[str]) -> list[Column]:
    """Struct fields that order a tuple ascending with NULLs last."""
    out = []
    for c in cols:
        out += [F.col(c).isNull().alias(f"__{c}_null"), F.col(c).alias(c)]
    return out


def latest_per_key(rows: DataFrame, key: str, attrs: list[str], keep: list[str]) -> DataFrame:
    """One row per key: the largest entity_event_id, then the lowest attributes.

    The winner is the minimum of (-event id, attributes with NULLs last),
    computed with partial aggregation.
    """
    best = F.min(F.struct((-F.col("entity_event_id")).alias("__neg"), *_nulls_last(attrs), *[F.col(c) for c in keep]))
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(best.alias("__w")).select(
        key,
        *[F.col(f"__w.{c}").alias(c) for c in attrs + keep],
        (-F.col("__w.__neg")).alias("last_event_id"),
    )


def merge_current(wh: Warehouse, table: str, staged: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Merge staged events into a current-state table: newer events win."""
    current_cols = [key, *attrs, "batch_id", "last_event_id"]
    incoming = staged.select(key, *attrs, "batch_id", "entity_event_id")
    if wh.exists(table):
        existing = wh.table(table).select(key, *attrs, "batch_id", F.col("last_event_id").alias("entity_event_id"))
        incoming = existing.unionByName(incoming)
    merged = latest_per_key(incoming, key, attrs, ["batch_id"]).select(*current_cols)
    return wh.replace(table, merged)


def dedupe_events(rows: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """One row per (key, entity_event_id), the lowest attributes (NULLs last) winning."""
    best = F.min(F.struct(*_nulls_last(attrs), F.col("batch_id")))
    return rows.where(F.col(key).isNotNull()).groupBy(key, "entity_event_id").agg(best.alias("__w")).select(
        key, "entity_event_id", F.col("__w.batch_id").alias("batch_id"), *[F.col(f"__w.{c}").alias(c) for c in attrs]
    )


def _same(a: list[Column], b: list[Column]) -> Column:
    cond = F.lit(True)
    for x, y in zip(a, b):
        cond = cond & x.eqNullSafe(y)
    return cond


def version_history(rows: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Versions: maximal runs of consecutive events with equal attributes."""
    events = dedupe_events(rows, key, attrs)
    linked = with_previous(events, key, "entity_event_id", attrs, rank_col="__r")
    starts = linked.where(
        ~F.col("has_prev") | ~_same([F.col(f"prev_{a}") for a in attrs], [F.col(a) for a in attrs])
    ).select(key, "entity_event_id", "__r", *attrs)
    # Pair each version start with the next start of the same key.
    chained = with_previous(
        starts.select(key, "entity_event_id", "__r").withColumnRenamed("__r", "__start_rank"),
        key, "entity_event_id", ["entity_event_id", "__start_rank"], rank_col="__sr",
    )
    # `prev_*` of the *next* start is found by joining on the start rank order.
    nxt = chained.where("has_prev").select(
        F.col(key).alias("__k"),
        F.col("prev_entity_event_id").alias("__from"),
        F.col("entity_event_id").alias("next_event_id"),
        (F.col("__start_rank") - 1).alias("__end_rank"),
    )
    last = events.groupBy(key).agg(F.max("entity_event_id").alias("__last"))
    by_rank = linked.select(F.col("__r").alias("__end_rank"), F.col("entity_event_id").alias("__end_event"))
    versions = (
        starts.join(nxt, (starts[key] == nxt["__k"]) & (starts["entity_event_id"] == nxt["__from"]), "left")
        .join(by_rank, "__end_rank", "left")
        .join(last, key)
    )
    return versions.select(
        key,
        *attrs,
        F.col("entity_event_id").alias("from_event_id"),
        F.coalesce(F.col("__end_event"), F.col("__last")).alias("to_event_id"),
        F.col("next_event_id"),
        F.col("next_event_id").isNull().alias("is_current"),
    )


# -- jobs over a folder of tables -------------------------------------------


def upsert_current_customers(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Merge staged customers into the current customer table, latest event winning."""
    wh = Warehouse(spark, root, work)
    return merge_current(wh, CURRENT_CUSTOMERS, wh.table(STG_CUSTOMERS), "customer_id", ["fname", "lname", "gender"])


def upsert_current_products(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Merge staged products into the current product table, latest event winning."""
    wh = Warehouse(spark, root, work)
    return merge_current(wh, CURRENT_PRODUCTS, wh.table(STG_PRODUCTS), "product_id", ["product_name", "unit_price"])


def customer_history_scd2(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Versioned customer history (type 2): one row per run of equal attributes."""
    wh = Warehouse(spark, root, work)
    history = version_history(wh.table(STG_CUSTOMERS), "customer_id", ["fname", "lname", "gender"])
    return wh.replace(CUSTOMER_HISTORY, history)


def product_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every staged price change per product, in event order."""
    wh = Warehouse(spark, root)
    events = dedupe_events(wh.table(STG_PRODUCTS), "product_id", ["unit_price"])
    linked = with_previous(events, "product_id", "entity_event_id", ["unit_price"])
    return linked.where(F.col("has_prev") & ~F.col("prev_unit_price").eqNullSafe(F.col("unit_price"))).select(
        "product_id", "entity_event_id", "batch_id",
        F.col("prev_unit_price").alias("old_price"), F.col("unit_price").alias("new_price"),
    )


def price_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Each raw product event with the last staged price of its product up to it, and the event that set that price.

    A staged NULL price replaces nothing; of copies of one event with
    different prices the lowest counts.
    """
    wh = Warehouse(spark, root)
    prices = wh.table(STG_PRODUCTS).where("unit_price IS NOT NULL").groupBy("product_id", "entity_event_id").agg(F.min("unit_price").alias("unit_price"))
    events = route_by_type(wh.table(ENTITY_EXTRACT), PRODUCTS.entity_type).select("batch_id", "entity_event_id", F.col("entity_id").alias("product_id"))
    priced = last_known(events, prices, "product_id", "entity_event_id", ["unit_price"])
    return priced.withColumnRenamed("known_entity_event_id", "price_event_id")


def _first_per_job(overview: DataFrame) -> DataFrame:
    """Per (target_object, audit_job_id), the row with the smallest audit_id.

    Rows that share it go by time, the two differences and the result, NULLs last.
    """
    order = ["created_date", "batch_id_audit_difference", "records_audit_difference", "records_audit_result"]
    keys = [k for i, c in enumerate(order) for k in (F.col(c).isNull().alias(f"__n{i}"), F.col(c))]
    return overview.groupBy("target_object", "audit_job_id").agg(F.min(F.struct("audit_id", *keys)).alias("__w")).select(
        "target_object", "audit_job_id", *[f"__w.{c}" for c in ["audit_id", *order]]
    )


def audit_history_trend(spark: SparkSession, root: str) -> DataFrame:
    """Stored overview results per target across jobs, with the worst difference so far.

    The audit history holds one row per run and rule, so a window per target
    over it stays small.
    """
    history = Warehouse(spark, root).table(RECON_OVERVIEW).dropDuplicates()
    firsts = _first_per_job(history)
    w = Window.partitionBy("target_object").orderBy("audit_job_id").rowsBetween(Window.unboundedPreceding, 0)
    return firsts.select(
        "target_object", "audit_job_id", "created_date", "batch_id_audit_difference",
        "records_audit_difference", "records_audit_result",
        F.max("records_audit_difference").over(w).alias("worst_so_far"),
    )


def latest_audit_status(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored overview verdict per audited target and rule shape."""
    history = Warehouse(spark, root).table(RECON_OVERVIEW)
    shape = ["load_phase", "source_object", "source_column", "target_object", "target_column"]
    best = F.max(F.struct("audit_job_id", "audit_id", "batch_id_audit_result", "records_audit_result",
                          "records_audit_difference", "created_date"))
    return history.groupBy(*shape).agg(best.alias("__w")).select(
        *shape, "__w.audit_job_id", "__w.batch_id_audit_result", "__w.records_audit_result",
        "__w.records_audit_difference", "__w.created_date",
    )


def audit_job_diff(spark: SparkSession, root: str) -> DataFrame:
    """How each target's record difference moved between its two latest audit jobs."""
    firsts = _first_per_job(Warehouse(spark, root).table(RECON_OVERVIEW))
    jobs = firsts.groupBy("target_object").agg(
        F.max_by(F.struct("audit_job_id", "records_audit_difference"), "audit_job_id").alias("latest"),
        F.count(F.lit(1)).alias("__jobs"),
    )
    prev = firsts.join(jobs, "target_object").where(F.col("audit_job_id") < F.col("latest.audit_job_id")).groupBy(
        "target_object"
    ).agg(F.max_by(F.struct("audit_job_id", "records_audit_difference"), "audit_job_id").alias("previous"))
    return jobs.join(prev, "target_object").select(
        "target_object",
        F.col("previous.audit_job_id").alias("previous_job"),
        F.col("latest.audit_job_id").alias("latest_job"),
        F.col("previous.records_audit_difference").alias("previous_difference"),
        F.col("latest.records_audit_difference").alias("latest_difference"),
        (F.col("latest.records_audit_difference") - F.col("previous.records_audit_difference")).alias("change"),
    )


def recurring_losses(spark: SparkSession, root: str) -> DataFrame:
    """Events reported lost by several detail audit jobs, and whether still missing."""
    wh = Warehouse(spark, root)
    detail = wh.table(RECON_DETAIL).where(F.col("audit_result") == F.lit(MISSING_IN_TARGET))
    groups = detail.groupBy("target_object", "source_value").agg(
        F.count_distinct("audit_job_id").alias("jobs"),
        F.min("audit_job_id").alias("first_job"),
        F.max("audit_job_id").alias("last_job"),
    ).where(F.col("jobs") >= 2)
    present = None
    for table in (STG_CUSTOMERS, STG_PRODUCTS):
        keys = wh.table(table).select(
            F.lit(table).alias("target_object"), F.col("entity_event_id").cast("string").alias("source_value")
        ).where(F.col("source_value").isNotNull()).distinct()
        present = keys if present is None else present.unionByName(keys)
    flagged = present.withColumn("__present", F.lit(True))
    return groups.join(flagged, ["target_object", "source_value"], "left").select(
        "target_object", "source_value", "jobs", "first_job", "last_job",
        F.col("__present").isNull().alias("still_missing"),
    )
