"""Count comparisons and anti-joins between an audited source and its target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.model import MATCH, MISMATCH


def verdict(raw: Column, stg: Column) -> Column:
    """'Match' when the two counts are equal, else 'Mismatch' (NULL-safe)."""
    return F.when(raw.eqNullSafe(stg), F.lit(MATCH)).otherwise(F.lit(MISMATCH))


def side_counts(df: DataFrame, batch_col: str | None, key_col: str | None, prefix: str) -> DataFrame:
    """One row: exact distinct batch count and non-NULL key count of one side.

    Both counts come from one scan, with partial aggregation before the shuffle.
    A side without a batch column reports a NULL batch count.
    """
    aggs = [
        (F.count_distinct(F.col(batch_col)) if batch_col else F.lit(None)).cast("bigint").alias(f"{prefix}_batch_id_count"),
        (F.count(F.col(key_col)) if key_col else F.lit(None)).cast("bigint").alias(f"{prefix}_records_count"),
    ]
    return df.agg(*aggs)


def compare_counts(source: DataFrame, target: DataFrame, source_key: str, target_key: str,
                   batch_col: str = "batch_id") -> DataFrame:
    """One row comparing distinct batches and key counts of source and target."""
    raw = side_counts(source, batch_col if batch_col in source.columns else None, source_key, "raw")
    stg = side_counts(target, batch_col if batch_col in target.columns else None, target_key, "stg")
    both = raw.crossJoin(stg)
    return both.select(
        "raw_batch_id_count",
        "stg_batch_id_count",
        verdict(F.col("raw_batch_id_count"), F.col("stg_batch_id_count")).alias("batch_id_audit_result"),
        (F.col("raw_batch_id_count") - F.col("stg_batch_id_count")).alias("batch_id_audit_difference"),
        "raw_records_count",
        "stg_records_count",
        verdict(F.col("raw_records_count"), F.col("stg_records_count")).alias("records_audit_result"),
        (F.col("raw_records_count") - F.col("stg_records_count")).alias("records_audit_difference"),
    )


def compare_batch_counts(source: DataFrame, target: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    return compare_counts(source, target, batch_col, batch_col, batch_col).select(
        "raw_batch_id_count", "stg_batch_id_count", "batch_id_audit_result", "batch_id_audit_difference"
    )


def compare_record_counts(source: DataFrame, target: DataFrame, source_key: str, target_key: str) -> DataFrame:
    return compare_counts(source, target, source_key, target_key).select(
        "raw_records_count", "stg_records_count", "records_audit_result", "records_audit_difference"
    )


def missing_in_target(source: DataFrame, target: DataFrame, source_key: str, target_key: str) -> DataFrame:
    """Source rows whose key equals no non-NULL target key.

    Written as a left anti join on the reduced target keys: duplicate source
    rows are each returned and a NULL source key never matches, so it is
    always returned. Only the target's distinct keys are shuffled, after a
    partial aggregation that collapses repeated target keys map-side.
    """
    keys = target.select(F.col(target_key).alias("__tkey")).where(F.col("__tkey").isNotNull()).distinct()
    return source.join(keys, F.col(source_key) == F.col("__tkey"), "left_anti")


def counts_per_condition(
    df: DataFrame, specs: list[tuple[int, Column | None, str | None]], batch_col: str | None
) -> DataFrame:
    """Distinct batches and non-NULL keys for several filters in one pass over `df`.

    `specs` holds (id, predicate or None for all rows, key column). Rows are
    first grouped by batch id with per-filter hit flags and key counts; Spark
    combines these map-side, so the shuffle carries one row per batch and
    task. A second, tiny aggregation then counts the batches each filter hit
    (exact, NULL batch ids excluded) and sums its keys. Every filter shares
    the one scan, and no Expand of the rows is needed. A NULL predicate counts
    as false, as in WHERE.

    Returns one row per id: (id, batch_count, key_count); batch_count is NULL
    when `batch_col` is None.
    """
    def hit(pred: Column | None) -> Column:
        return F.lit(True) if pred is None else F.coalesce(pred, F.lit(False))

    if batch_col is not None:
        per_batch = df.groupBy(F.col(batch_col).alias("__b")).agg(
            *[F.max(hit(p).cast("int")).alias(f"__h{i}") for i, (_, p, _) in enumerate(specs)],
            *[F.count(F.when(hit(p), F.col(k) if k else F.lit(None))).alias(f"__n{i}") for i, (_, p, k) in enumerate(specs)],
        )
        totals = per_batch.agg(
            *[F.count(F.when(F.col(f"__h{i}") == 1, F.col("__b"))).alias(f"__bc{i}") for i in range(len(specs))],
            *[F.coalesce(F.sum(f"__n{i}"), F.lit(0)).alias(f"__kc{i}") for i in range(len(specs))],
        )
    else:
        totals = df.agg(
            *[F.lit(None).cast("bigint").alias(f"__bc{i}") for i in range(len(specs))],
            *[F.count(F.when(hit(p), F.col(k) if k else F.lit(None))).alias(f"__kc{i}") for i, (_, p, k) in enumerate(specs)],
        )
    rows = F.array(*[
        F.struct(
            F.lit(ident).cast("bigint").alias("id"),
            F.col(f"__bc{i}").cast("bigint").alias("batch_count"),
            F.col(f"__kc{i}").cast("bigint").alias("key_count"),
        )
        for i, (ident, _, _) in enumerate(specs)
    ])
    return totals.select(F.inline(rows))


def per_batch_losses(source: DataFrame, target: DataFrame, key: str, group: str,
                     batch_col: str = "batch_id") -> DataFrame:
    """Per (group, batch) on either side: keys on each side and source rows lost.

    `source` and `target` both carry `group` (which audit a row belongs to),
    `batch_col` and `key`. Returns (group, batch, raw_records, stg_records,
    missing): the non-NULL keys of each side in that batch, and the source rows
    of that batch whose key equals no target key of the same group in any
    batch (a NULL key never matches). NULL batch ids form one group.

    The source meets the target's distinct keys in one left join on (group,
    key), so a row is never multiplied; the rest are aggregations that Spark
    combines map-side, and the two per-batch results are merged by a union and
    a regrouping, which keeps NULL batch ids together without a NULL-safe join.
    """
    keys = (
        target.where(F.col(key).isNotNull())
        .select(F.col(group).alias("__g"), F.col(key).alias("__k"), F.lit(True).alias("__hit"))
        .distinct()
    )
    lost = (
        source.join(keys, (F.col(group) == F.col("__g")) & (F.col(key) == F.col("__k")), "left")
        .groupBy(F.col(group), F.col(batch_col))
        .agg(
            F.count(F.col(key)).alias("raw_records"),
            F.lit(0).cast("bigint").alias("stg_records"),
            F.count(F.when(F.col("__hit").isNull(), F.lit(1))).alias("missing"),
        )
    )
    staged = target.groupBy(F.col(group), F.col(batch_col)).agg(
        F.lit(0).cast("bigint").alias("raw_records"),
        F.count(F.col(key)).alias("stg_records"),
        F.lit(0).cast("bigint").alias("missing"),
    )
    return (
        lost.unionByName(staged)
        .groupBy(group, batch_col)
        .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("raw_records", "stg_records", "missing")])
    )


def multiset_differences(source: DataFrame, target: DataFrame, key: str, group: str,
                         batch_col: str = "batch_id") -> DataFrame:
    """Per (group, batch) whose multisets of non-NULL keys differ between the sides.

    Returns (group, batch, missing_in_target, extra_in_target): the sizes of
    the multiset differences source minus target and target minus source. A
    key held twice in the target and once in the source adds one to
    extra_in_target, so counts may agree while the multisets differ.

    Both sides are tagged and unioned, then counted per (group, batch, key):
    that shuffle is spread by the key rather than by the batch, so one huge
    batch is not one task, and repeated keys collapse map-side. A second
    aggregation per batch, also combined map-side, sums the differences. No
    join is needed and NULL batch ids stay one group.
    """
    tagged = source.select(group, batch_col, key, F.lit(1).alias("__s"), F.lit(0).alias("__t")).unionByName(
        target.select(group, batch_col, key, F.lit(0).alias("__s"), F.lit(1).alias("__t"))
    )
    per_key = (
        tagged.where(F.col(key).isNotNull())
        .groupBy(group, batch_col, key)
        .agg(F.sum("__s").alias("__ns"), F.sum("__t").alias("__nt"))
    )
    return (
        per_key.groupBy(group, batch_col)
        .agg(
            F.sum(F.greatest(F.col("__ns") - F.col("__nt"), F.lit(0))).cast("bigint").alias("missing_in_target"),
            F.sum(F.greatest(F.col("__nt") - F.col("__ns"), F.lit(0))).cast("bigint").alias("extra_in_target"),
        )
        .where((F.col("missing_in_target") > 0) | (F.col("extra_in_target") > 0))
    )
