"""High-water marks and the incremental selection they drive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def high_water_marks(df: DataFrame, *cols: str) -> dict[str, int]:
    """Largest non-NULL value of each column, 0 for an empty or all-NULL column.

    All marks of one table are read in a single aggregate, and the one result
    row is brought to the driver so that later steps see fixed literals: the
    mark is pinned before anything is written.
    """
    row = df.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in cols]).first()
    return {c: int(row[c]) for c in cols}


def high_water_mark_frame(df: DataFrame, *cols: str) -> DataFrame:
    """The marks as a one-row DataFrame, for plans that stay lazy."""
    return df.agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def above_mark(df: DataFrame, mark: int, col: str = "batch_id") -> DataFrame:
    """Rows strictly above the mark. NULL ids never qualify.

    The mark is a literal, so the comparison is pushed into the Parquet scan.
    """
    return df.where(F.col(col) > F.lit(mark))


def in_id_range(col: Column, low_exclusive: int, high_inclusive: int) -> Column:
    return (col > F.lit(low_exclusive)) & (col <= F.lit(high_inclusive))


def delete_where(df: DataFrame, predicate: str | Column) -> DataFrame:
    """The rows that survive `DELETE ... WHERE predicate`.

    Rows where the predicate is true go; rows where it is false or NULL
    (three-valued logic) stay. Store the result with `Warehouse.replace`.
    """
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(~F.coalesce(cond, F.lit(False)))
