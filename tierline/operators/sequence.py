"""Order-dependent values without a window that gathers rows into one task.

A window `PARTITION BY key ORDER BY seq` puts every row of one key into one
task, so a key that holds a large share of all rows becomes one huge task,
and a window with no `PARTITION BY` at all puts every row into one task.
Here rows are instead range-partitioned on the order, and what crosses a
partition boundary is carried by one small row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierline.operators.numbering import assign_ids
from tierline.session import checkpoint_root

RANK = "__rank"


def with_previous(df: DataFrame, key: str, seq: str, cols: list[str], rank_col: str = RANK) -> DataFrame:
    """Add `prev_<c>` for each of `cols` from the previous row of the same key.

    `seq` must be unique within a key. The first row of a key gets NULLs and
    `has_prev` = false. The global rank is kept in `rank_col`.
    """
    ranked = assign_ids(df, [key, seq], 0, rank_col)
    prev = ranked.select(
        (F.col(rank_col) + 1).alias(rank_col),
        F.col(key).alias("__prev_key"),
        *[F.col(c).alias(f"prev_{c}") for c in cols],
    )
    joined = ranked.join(prev, rank_col, "left")
    same = F.coalesce(joined["__prev_key"].eqNullSafe(joined[key]), F.lit(False))
    return joined.select(
        *ranked.columns,
        *[F.when(same, F.col(f"prev_{c}")).alias(f"prev_{c}") for c in cols],
        same.alias("has_prev"),
    )


def max_before(df: DataFrame, order: str, value: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add `out`: the largest `value` among rows whose `order` is strictly smaller.

    NULL `order` values take part in nothing and get a NULL `out`; so does
    the earliest order value. Rows are first reduced to one per distinct order
    value (its largest value, combined map-side), so a value shared by many
    rows costs one row. Those are range-partitioned on the order and
    checkpointed to the shared folder, which fixes the partitions; inside a
    partition a running maximum over earlier rows is a window partitioned by
    the partition id, and the maxima of all earlier partitions are folded in
    from one row per partition (broadcast, bounded by the partition count).
    Each row finally meets its order value's result through an equi-join.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_key = (
        df.where(F.col(order).isNotNull())
        .groupBy(F.col(order).alias("__o"))
        .agg(F.max(value).alias("__m"))
    )
    ranged = (
        per_key.repartitionByRange(n, "__o")
        .withColumn("__p", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    earlier = Window.partitionBy("__p").orderBy("__o").rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.select("__o", "__p", F.max("__m").over(earlier).alias("__in"))
    carried = (
        ranged.groupBy("__p")
        .agg(F.max("__m").alias("__pm"))
        .select(
            "__p",
            F.max("__pm").over(Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)).alias("__carry"),
        )
    )
    result = inside.join(F.broadcast(carried), "__p", "left").select(
        "__o", F.greatest(F.col("__in"), F.col("__carry")).alias(out)
    )
    joined = df.join(result, df[order] == result["__o"], "left")
    return joined.select(*[df[c] for c in df.columns], F.col(out))


def last_known(rows: DataFrame, values: DataFrame, key: str, seq: str, cols: list[str], partitions: int | None = None) -> DataFrame:
    """Add to each row `cols` and `known_<seq>` of the last of `values` with its key and a `seq` no greater than its own.

    `values` has one row per key and `seq`. Rows without a key or `seq`, and
    rows before the first value of their key, get NULLs. Both sides are laid
    out together by key and `seq` over range partitions, so a key with very
    many rows is spread over several. Inside a partition the last value is
    carried along; across the border it comes from one row per partition.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = F.struct(F.col(key).alias("k"), F.col(seq).alias("s"), *[F.col(c).alias(f"v{i}") for i, c in enumerate(cols)])
    row = F.struct(*[F.col(c) for c in rows.columns])
    placed = F.col(key).isNotNull() & F.col(seq).isNotNull()
    both = values.where(placed).select(F.col(key).alias("__k"), F.col(seq).alias("__s"), found.alias("__value")).unionByName(
        rows.where(placed).select(F.col(key).alias("__k"), F.col(seq).alias("__s"), row.alias("__row")), allowMissingColumns=True)
    is_row = F.col("__row").isNotNull()
    ranged = (
        both.withColumn("__tie", F.monotonically_increasing_id())
        .repartitionByRange(n, "__k", "__s", is_row, "__tie")
        .withColumn("__p", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    so_far = Window.partitionBy("__p").orderBy("__k", "__s", is_row).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    # The greatest value by key and `seq` is the last one of all partitions so far.
    carried = ranged.groupBy("__p").agg(F.max("__value").alias("__last")).select("__p", F.max("__last").over(before).alias("__carried"))
    known = F.coalesce(F.last("__value", ignorenulls=True).over(so_far), "__carried")
    filled = ranged.join(F.broadcast(carried), "__p").withColumn("__known", known).where(is_row)
    own = F.col("__known.k") == F.col("__k")
    names = [*cols, f"known_{seq}"]
    fields = [*[f"v{i}" for i in range(len(cols))], "s"]
    out = filled.select("__row.*", *[F.when(own, F.col(f"__known.{f}")).alias(c) for f, c in zip(fields, names, strict=True)])
    return out.unionByName(rows.where(~placed), allowMissingColumns=True)
