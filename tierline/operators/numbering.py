"""Gap-free global numbering without moving all rows into one task.

A global `row_number()` window runs in a single task, and
`monotonically_increasing_id()` leaves gaps. Instead the rows are
range-partitioned on the order (sampled boundaries keep partitions even, and a
per-row tie-breaker splits groups of identical rows), sorted inside each
partition and checkpointed to the shared folder. After the checkpoint every
partition is fixed, so one small job counts rows per partition, an exclusive
running sum over those few counts gives each partition's offset, and the id of
a row is its partition offset plus its position inside the partition. Only
the per-partition counts (one row per partition) are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.session import checkpoint_root

_TIE = "__tie"
_PART = "__part"
_POS = "__pos"
_OFF = "__off"


def _sort_key(c: str | Column) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def assign_ids(
    df: DataFrame,
    order: list[str | Column],
    start: int | Column = 0,
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Add `id_col` = start + 1..N following `order` (ascending, NULLs first).

    Rows that tie on every column of `order` take consecutive ids in an
    unspecified order. `start` is the previous maximum id. With
    `partitions` 1, for a few megabytes of rows, nothing is sampled or checkpointed.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = [_sort_key(c) for c in order]
    start_col = start if isinstance(start, Column) else F.lit(start)
    if partitions == 1:
        ordered = df.repartition(1).sortWithinPartitions(*keys)
        return ordered.withColumn(id_col, (start_col + F.monotonically_increasing_id() + 1).cast("bigint"))
    # Tie-breaker taken before any shuffle, where it is deterministic under
    # task retry; it lets range partitioning split runs of identical keys.
    tagged = df.withColumn(_TIE, F.monotonically_increasing_id())
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        tagged.repartitionByRange(n, *keys, F.col(_TIE))
        .sortWithinPartitions(*keys, F.col(_TIE))
        .checkpoint(eager=True)
    )
    located = ordered.withColumn(_PART, F.spark_partition_id()).withColumn(
        _POS, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    counts = located.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PART,
        F.coalesce(
            F.sum("__n").over(
                Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias(_OFF),
    )
    return (
        located.join(F.broadcast(offsets), _PART)
        .withColumn(id_col, (start_col + F.col(_OFF) + F.col(_POS) + 1).cast("bigint"))
        .drop(_TIE, _PART, _POS, _OFF)
    )
