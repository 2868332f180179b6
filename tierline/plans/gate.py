"""A gate before staging: a batch is staged as a whole or not at all."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions import json as J
from tierline.model import CUSTOMERS, ENTITY_EXTRACT, GATED_EVENTS, HELD_BATCHES, PRODUCTS, STAGE_SPECS
from tierline.operators.incremental import high_water_marks
from tierline.operators.routing import route_by_type
from tierline.plans.staging import spec_in_use, staged_columns, staging_problems, type_events
from tierline.sources.warehouse import Warehouse


def gate_candidates(wh: Warehouse) -> DataFrame:
    """Events above their table's mark, and those of batches that were held back before, with why they cannot be staged."""
    marks = {s.entity_type: high_water_marks(wh.table(s.table), "batch_id")["batch_id"] for s in STAGE_SPECS}
    held = wh.table(HELD_BATCHES).withColumn("__held", F.lit(True))
    new = reduce(lambda a, b: a | b, [(F.col("entity_type") == t) & (F.col("batch_id") > mark) for t, mark in marks.items()])
    events = wh.table(ENTITY_EXTRACT, spread=True).where(F.col("entity_type").isin(list(marks)))
    due = events.join(held, ["batch_id", "entity_type"], "left").where(new | F.col("__held")).drop("__held")
    members = sorted({f.member for s in STAGE_SPECS for f in s.fields})
    reason = F.lit(None).cast("string")
    for spec in STAGE_SPECS:
        reason = F.when(F.col("entity_type") == spec.entity_type, staging_problems(spec, F.col("__texts"))).otherwise(reason)
    return due.withColumn("__texts", J.scalar_texts(F.col("entity_json_data"), members)).withColumn("reason", reason).drop("__texts")


def finish_publishing(wh: Warehouse) -> None:
    """Stage the batches of the last gate run that may pass and remember the others, unless it is done already.

    Every write carries the number of that run, so after a stop the missing
    ones are made up for and none is repeated.
    """
    if not wh.exists(GATED_EVENTS):
        return
    tag = f"gate{wh.paths(GATED_EVENTS)[-1].rsplit('/', 1)[-1][:6]}"
    events = wh.table(GATED_EVENTS)
    held = events.where("reason IS NOT NULL").select("batch_id").distinct()
    good = events.join(held, "batch_id", "left_anti")
    for spec in STAGE_SPECS:
        used = spec_in_use(wh, spec)
        wh.append(spec.table, type_events(route_by_type(good, spec.entity_type), used).select(*staged_columns(used)), tag=tag)
    wh.replace(HELD_BATCHES, events.join(held, "batch_id", "left_semi").select("batch_id", "entity_type").distinct(), tag=tag)


def publish_batches(wh: Warehouse) -> DataFrame:
    """Stage every new or held batch of which no event would be rejected; returns one row per batch considered.

    The events are stored first, rejected ones with the reason, and all that
    follows is done by what was stored.
    """
    finish_publishing(wh)
    events = wh.replace(GATED_EVENTS, gate_candidates(wh))
    finish_publishing(wh)
    of = lambda spec: F.count_if(F.col("entity_type") == spec.entity_type)
    return events.groupBy("batch_id").agg(
        F.when(F.count("reason") > 0, "held").otherwise("published").alias("status"),
        of(CUSTOMERS).alias("customers"), of(PRODUCTS).alias("products"), F.count("reason").alias("rejected"))


def publish_audited_batches(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Stage new batches behind a gate: a batch passes only if every customer and product event in it can be staged."""
    return publish_batches(Warehouse(spark, root, work))
