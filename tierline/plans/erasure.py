"""Erasing customers from every layer, the delivered documents included."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions import json as J
from tierline.model import (
    BATCH_ARCHIVE,
    BATCH_EXTRACT,
    CUSTOMERS,
    ENTITY_EXTRACT,
    ERASED_CUSTOMERS,
    QUARANTINE_CUSTOMERS,
    SCHEMAS,
    UNREAD_DELIVERIES,
)
from tierline.plans.archive import finish_move
from tierline.plans.gate import finish_publishing
from tierline.plans.history import CURRENT_CUSTOMERS
from tierline.sources.warehouse import Warehouse

Choice = Callable[[Column], Column]


def is_chosen(entity_type: Column, entity_id: Column, chosen: Choice) -> Column:
    """Whether a row is of a chosen customer; case and outer spaces of the type do not count, NULL ids are never chosen."""
    return F.coalesce((F.lower(F.trim(entity_type)) == CUSTOMERS.entity_type) & chosen(entity_id), F.lit(False))


def without_customers(deliveries: DataFrame, chosen: Choice) -> DataFrame:
    """Every delivery without the elements of the chosen customers; `removed` lists their ids, repeats included.

    A document that holds none of them keeps its text. Others are put together
    again from their members and elements, which stay equal as JSON and in
    order. Documents that cannot be read stay as they are, with a `reason`; the
    batch id plays no part in that. Each delivery is handled by itself, without
    a shuffle.
    """
    hit = lambda e: is_chosen(e["entity_type"], e["entity_id"], chosen)
    text, doc, members = F.col("json_data"), F.col("__doc"), F.col("__members")
    # Of a repeated batch_data only one is loaded; the other may name the customer too.
    suspect = F.exists(J.delivery_elements(doc), hit) | (F.regexp_count(text, F.lit('"batch_data"')) > 1)
    removed = F.flatten(F.transform(members, lambda m: F.transform(F.filter(F.coalesce(m["elements"], F.array()), hit), lambda e: e["entity_id"])))
    kept = F.transform(members, lambda m: m.withField("elements", F.filter(m["elements"], lambda e: ~hit(e))))
    return (
        deliveries.withColumn("__doc", J.parse_delivery(text))
        .withColumn("reason", J.delivery_reason(F.lit(1), text, doc))
        .withColumn("__members", F.when(F.col("reason").isNull() & suspect, J.delivery_members(text)))
        .withColumn("removed", F.coalesce(removed, F.array()))
        .select("batch_id", "extraction_date", F.when(F.size("removed") > 0, J.delivery_text(kept)).otherwise(text).alias("json_data"), "reason", "removed")
    )


def erase(wh: Warehouse, chosen: Choice) -> DataFrame:
    """Remove the customers whose id `chosen` accepts from all tables; returns what was removed for each.

    The report is stored first and every table then changes in a commit of its
    own, so a run that stopped is completed by the next, which reports what was
    still there. Deliveries that cannot be read are listed in UNREAD_DELIVERIES.
    Archived deliveries count as landed ones. Quarantined customers and the
    current state lose these customers too, without being counted.

    Replaced parts of tables stay on disk until they are cleared away, and the
    gate and the archive keep working copies until their next run.
    """
    # An unfinished move would bring rows back later.
    finish_move(wh)
    finish_publishing(wh)
    documents = {t: without_customers(wh.table(t, spread=True), chosen).persist(StorageLevel.MEMORY_AND_DISK)
                 for t in (BATCH_EXTRACT, BATCH_ARCHIVE) if t == BATCH_EXTRACT or wh.exists(t)}
    by_id = F.coalesce(chosen(F.col(CUSTOMERS.id_column)), F.lit(False))
    rows = {ENTITY_EXTRACT: is_chosen(F.col("entity_type"), F.col("entity_id"), chosen), CUSTOMERS.table: by_id}
    found = [
        *[d.select(F.explode("removed").alias("id"), F.lit("landed_elements").alias("layer")) for d in documents.values()],
        wh.table(ENTITY_EXTRACT).where(rows[ENTITY_EXTRACT]).select(F.col("entity_id").alias("id"), F.lit("raw_events").alias("layer")),
        wh.table(CUSTOMERS.table).where(by_id).select(F.col(CUSTOMERS.id_column).alias("id"), F.lit("staged_rows").alias("layer")),
    ]
    counts = [F.count_if(F.col("layer") == c).alias(c) for c in SCHEMAS[ERASED_CUSTOMERS].fieldNames()[1:]]
    try:
        report = wh.append(ERASED_CUSTOMERS, reduce(DataFrame.unionByName, found).groupBy(F.col("id").alias("customer_id")).agg(*counts))
        unread = reduce(DataFrame.unionByName, documents.values()).where("reason IS NOT NULL")
        wh.replace(UNREAD_DELIVERIES, unread)
        for table, cleaned in documents.items():
            if cleaned.where(F.size("removed") > 0).limit(1).count():
                wh.replace(table, cleaned)
    finally:
        for cleaned in documents.values():
            cleaned.unpersist()
    rows |= {t: by_id for t in (QUARANTINE_CUSTOMERS, CURRENT_CUSTOMERS) if wh.exists(t)}
    for table, gone in rows.items():
        if wh.table(table).where(gone).limit(1).count():
            wh.replace(table, wh.table(table).where(~gone))
    return report


def erase_customers(spark: SparkSession, root: str, every: int = 20, work: str | None = None) -> DataFrame:
    """Erase each customer whose id is divisible by `every` from all layers."""
    return erase(Warehouse(spark, root, work), lambda customer_id: customer_id % every == 0)
