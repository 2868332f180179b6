"""Differences between the raw layer and staging, found from small summaries of each side.

Two summaries serve two needs. Digests of event ids name the ids that only one
side holds, so layers that are stored apart exchange a few thousand numbers
instead of all their ids. Hashes of id ranges are stored for every committed
part of a table, so that an audit reads only what was appended since the last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.rows import listed_rows, literal_rows
from tierline.model import ENTITY_EXTRACT, KEY_COLUMN, RANGE_HASHES, SCHEMAS, STAGE_SPECS
from tierline.operators.digest import CELLS, digest, peeled, subtracted
from tierline.plans.reconcile import staging_audit_sides
from tierline.plans.staging import stageable, type_events
from tierline.sources.warehouse import Warehouse

RAW, STAGING = "raw", "staging"

#: Ids in one range, and ranges that one range of the next level spans.
RANGE, FAN_OUT = 100, 100
LEVELS = 4


def differing_ids(wh: Warehouse, raw: DataFrame, staged: DataFrame, cells: int = CELLS) -> DataFrame:
    """Ids that only one side holds, per `target_object`; both sides have that column and `entity_event_id`.

    The digest of each side is stored under its own name. If they name all
    differences, only the ids named are looked up on both sides, to tell an id
    that one side lacks from one that it holds more often. Otherwise the ids of
    both sides are compared in full.
    """
    sides = [wh.replace(f"id_digest_{name}", digest(ids, "target_object", KEY_COLUMN, cells)) for name, ids in ((RAW, raw), (STAGING, staged))]
    by_target: dict[str, dict] = {}
    for r in subtracted(*sides, "target_object").collect():  # at most the cells of two digests
        by_target.setdefault(r["target_object"], {})[r["cell"]] = (int(r["n"]), int(r["ids"]), int(r["checks"]))
    named = {target: peeled(rows, cells) for target, rows in by_target.items()}
    both = raw.select("target_object", KEY_COLUMN, F.lit(True).alias("in_raw")).unionByName(
        staged.select("target_object", KEY_COLUMN, F.lit(False).alias("in_raw"))).where(F.col(KEY_COLUMN).isNotNull())
    if all(ids is not None for ids in named.values()):
        rows = [{"target_object": t, KEY_COLUMN: i} for t, ids in named.items() for i in ids]
        if not rows:
            return literal_rows(wh.spark, [], f"target_object STRING, {KEY_COLUMN} BIGINT, held_by STRING")
        wanted = listed_rows(wh.spark, rows, f"target_object: string, {KEY_COLUMN}: bigint")
        both = both.join(F.broadcast(wanted), ["target_object", KEY_COLUMN], "left_semi")
    held = both.groupBy("target_object", KEY_COLUMN).agg(F.max("in_raw").alias("in_raw"), F.min("in_raw").alias("only_raw"))
    return held.where("in_raw = only_raw").select("target_object", KEY_COLUMN, F.when(F.col("in_raw"), RAW).otherwise(STAGING).alias("held_by"))


def _row_hash(row: DataFrame) -> Column:
    """Hash of all columns; NULLs are hashed by their place, which the hash function alone would skip."""
    return F.xxhash64(*[F.col(c) for c in row.columns], *[F.col(c).isNull() for c in row.columns])


def _range(key: str | Column, level: int) -> Column:
    size = RANGE * FAN_OUT**level
    return (F.floor(F.col(key) / size) * size if isinstance(key, str) else F.floor(key / size) * size).cast("bigint")


def segment_hashes(wh: Warehouse, table: str, segment: str) -> DataFrame:
    """Hashes of the id ranges of one committed part of a table, on every level.

    Hashes are sums over rows, so those of several parts, and of the ranges
    inside a wider one, add up. Raw events are hashed as the rows that staging
    would make of them.
    """
    rows = wh.spark.read.schema(SCHEMAS[table]).parquet(segment)
    frames = []
    for spec in STAGE_SPECS:
        if table not in (ENTITY_EXTRACT, spec.table):
            continue
        staged = rows
        if table == ENTITY_EXTRACT:
            staged = type_events(stageable(rows, spec, None), spec).where("reason IS NULL")
        staged = staged.select(*[F.col(f.name) for f in SCHEMAS[spec.table].fields])
        frames.append(staged.where(F.col(KEY_COLUMN).isNotNull()).select(
            F.lit(spec.table).alias("target_object"), _range(KEY_COLUMN, 0).alias("range_start"), _row_hash(staged).cast("decimal(20,0)").alias("hash")))
    leaves = reduce(DataFrame.unionByName, frames).groupBy("target_object", "range_start").agg(F.count(F.lit(1)).alias("rows"), F.sum("hash").alias("hash"))
    levels = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), _range("range_start", k).alias("at")) for k in range(LEVELS)]))
    return leaves.select("target_object", "rows", "hash", levels.alias("l")).groupBy(
        F.col("l.level").alias("level"), "target_object", F.col("l.at").alias("range_start")
    ).agg(F.sum("rows").alias("rows"), F.sum("hash").alias("hash")).select(
        F.lit(segment).alias("segment"), "*", F.lit(table == ENTITY_EXTRACT).alias("expected"))


def hash_new_segments(wh: Warehouse) -> list[str]:
    """Store the hashes of all parts of the audited tables that have none yet; returns the parts read.

    A part never changes once it is committed. One row without a range marks
    each part as read, also if nothing in it concerns staging.
    """
    parts = {path: table for table in (ENTITY_EXTRACT, *[s.table for s in STAGE_SPECS]) for path in wh.paths(table)}
    known = {r["segment"] for r in wh.table(RANGE_HASHES).where("level = -1").select("segment").collect()}
    new = [path for path in parts if path not in known]
    if new:
        read = literal_rows(wh.spark, [(p, -1) for p in new], "segment STRING, level INT")
        frames = [segment_hashes(wh, parts[path], path) for path in new]
        stored = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*frames, read])
        wh.append(RANGE_HASHES, stored.repartition("level").sortWithinPartitions("level", "target_object", "range_start"))
    return new


def differing_ranges(wh: Warehouse) -> DataFrame:
    """Ranges of RANGE event ids in which the staged rows are not those that the raw events give.

    The widest ranges are compared first, and narrower ones only inside those
    that differ; the level is a filter on the scan of the stored hashes.
    """
    hash_new_segments(wh)
    current = [path for table in (ENTITY_EXTRACT, *[s.table for s in STAGE_SPECS]) for path in wh.paths(table)]
    hashes = wh.table(RANGE_HASHES).where(F.col("segment").isin(current))
    differing = None
    for level in reversed(range(LEVELS)):
        rows = hashes.where(F.col("level") == level)
        if differing is not None:
            parent = differing.select("target_object", F.col("range_start").alias("__parent"))
            rows = rows.withColumn("__parent", _range("range_start", level + 1)).join(parent, ["target_object", "__parent"], "left_semi")
        side = lambda c, expected: F.coalesce(F.sum(F.when(F.col("expected") == expected, F.col(c))), F.lit(0))
        differing = rows.groupBy("target_object", "range_start").agg(
            side("rows", True).alias("expected_rows"), side("rows", False).alias("staged_rows"),
            (side("hash", True) - side("hash", False)).alias("__hash"),
        ).where("expected_rows != staged_rows OR __hash != 0")
    return differing.select("target_object", "range_start", "expected_rows", "staged_rows")


# -- jobs over a folder of tables -------------------------------------------


def difference_digest(spark: SparkSession, root: str) -> DataFrame:
    """Event ids that only the raw layer or only staging holds, found from a digest of each side."""
    wh = Warehouse(spark, root)
    return differing_ids(wh, *staging_audit_sides(wh))


def audit_by_hash_tree(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Ranges of event ids whose staged rows differ from what the raw events give.

    With the same `work` folder, a later audit reads only rows appended since.
    """
    return differing_ranges(Warehouse(spark, root, work))
