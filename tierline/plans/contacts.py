"""Widening the staged customers by contact columns, filled from the raw events behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions import json as J
from tierline.model import CUSTOMERS, ENTITY_EXTRACT, KEY_COLUMN
from tierline.plans.staging import staged_columns
from tierline.sources.warehouse import Warehouse


def with_contacts(staged: DataFrame, events: DataFrame) -> DataFrame:
    """Each staged row, unchanged, with the contact texts of the raw event of its id.

    The texts are NULL without such an event, and where the member is absent,
    null, an object or an array. Of several raw rows of one id one is taken
    (the greatest texts), so staged rows are never multiplied. Both sides are
    shuffled once, by event id, and the raw side carries only the texts.
    """
    fields = CUSTOMERS.optional
    texts = J.scalar_texts(F.col("entity_json_data"), [f.member for f in fields])
    found = events.select(KEY_COLUMN, texts.alias("__texts")).groupBy(KEY_COLUMN).agg(F.max("__texts").alias("__texts"))
    return staged.join(found, KEY_COLUMN, "left").select(
        *staged_columns(CUSTOMERS), *[F.col("__texts").getField(f.member).alias(f.column) for f in fields])


def widen_customers(wh: Warehouse) -> DataFrame:
    """Store the staged customers with contact columns, in one commit; later staging fills these too.

    A rerun fills the columns anew from the raw layer.
    """
    return wh.widen(CUSTOMERS.table, with_contacts(wh.table(CUSTOMERS.table), wh.table(ENTITY_EXTRACT, spread=True)))


def add_contact_columns(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Widen stg_customers by e-mail, phone and loyalty tier without restaging anything."""
    return widen_customers(Warehouse(spark, root, work))
