"""Joins of points with the intervals that contain them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bucket sizes are powers of two below this one.
LEVELS = 40


def containing(intervals: DataFrame, points: DataFrame, first: str, stop: str, at: str, levels: int = LEVELS) -> DataFrame:
    """Each interval with each point inside it: `first` <= `at` < `stop`, all whole numbers from 0 on.

    An interval is cut into buckets whose sizes are powers of two, at most two
    of each size, that cover it exactly; a point stands in one bucket of every
    size. The equality of size and bucket is therefore the whole condition: no
    pair is found twice or has to be thrown away, a long interval makes only a
    few dozen rows, and no bucket gathers all intervals of a busy time.
    """
    size = F.lit(1).cast("bigint")
    low = lambda k: F.ceil(F.col(first) / F.pow(F.lit(2.0), k)).cast("bigint")
    high = lambda k: F.floor(F.col(stop) / F.pow(F.lit(2.0), k)).cast("bigint")
    cuts = F.transform(F.sequence(F.lit(0), F.lit(levels - 1)), lambda k: F.struct(
        k.alias("__level"),
        F.array_compact(F.array(
            F.when((low(k) < high(k)) & (low(k) % 2 == 1), low(k)),
            F.when((low(k) < high(k)) & (high(k) % 2 == 1), high(k) - size))).alias("__buckets")))
    cut = intervals.select("*", F.inline(F.filter(cuts, lambda c: F.size(c["__buckets"]) > 0))).select(
        *intervals.columns, "__level", F.explode("__buckets").alias("__bucket"))
    used = F.explode(F.sequence(F.lit(0), F.lit(levels - 1)))
    placed = points.select("*", used.alias("__level")).withColumn("__bucket", F.floor(F.col(at) / F.pow(F.lit(2.0), "__level")).cast("bigint"))
    return cut.join(placed, ["__level", "__bucket"]).drop("__level", "__bucket")
