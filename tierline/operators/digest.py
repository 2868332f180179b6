"""Digests of id sets that name the ids in which two sets differ.

A digest is an invertible Bloom lookup table: every id is added to three of a
fixed number of cells, and a cell keeps only the count and the sums of its ids
and of their checksums. Subtracting the digest of one side from that of the
other cancels all ids that both hold equally often, so its size depends on the
number of differences it should be able to name and not on the size of the
sets. A cell that holds copies of one id alone gives that id away; taking it
out of its other cells uncovers further ones, until nothing is left.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells of each of the three parts of a digest; all together name about 0.8 ids a cell.
CELLS = 4_096
PARTS = 3
# Hexadecimal digits of an id's MD5 that choose its cell in each part, and that make its checksum.
_CHOICE, _CHECK = 7, 11


def _digits(key: Column, start: int, count: int) -> Column:
    return F.conv(F.substring(F.md5(key.cast("string").cast("binary")), start + 1, count), 16, 10).cast("bigint")


def digest(ids: DataFrame, group: str, key: str, cells: int = CELLS) -> DataFrame:
    """Per `group` and `cell`: `n`, `ids` and `checks`. Rows with a NULL key are left out.

    Sums are taken inside each task first, so at most one row a cell and task
    is shuffled, whatever the number of ids.
    """
    known = ids.where(F.col(key).isNotNull())
    choices = F.array(*[_digits(F.col(key), p * _CHOICE, _CHOICE) % cells + p * cells for p in range(PARTS)])
    number = F.col(key).cast("decimal(20,0)")
    check = _digits(F.col(key), PARTS * _CHOICE, _CHECK).cast("decimal(20,0)")
    return known.select(group, F.explode(choices).alias("cell"), number.alias("id"), check.alias("check")).groupBy(group, "cell").agg(
        F.count(F.lit(1)).alias("n"), F.sum("id").alias("ids"), F.sum("check").alias("checks"))


def subtracted(left: DataFrame, right: DataFrame, group: str) -> DataFrame:
    """The cells in which two digests differ."""
    minus = right.select(group, "cell", *[(-F.col(c)).alias(c) for c in ("n", "ids", "checks")])
    return left.unionByName(minus).groupBy(group, "cell").agg(*[F.sum(c).alias(c) for c in ("n", "ids", "checks")]).where(
        "n != 0 OR ids != 0 OR checks != 0")


def _places(key: int, cells: int) -> tuple[list[int], int]:
    digits = hashlib.md5(str(key).encode()).hexdigest()
    cut = PARTS * _CHOICE
    return [int(digits[p * _CHOICE:(p + 1) * _CHOICE], 16) % cells + p * cells for p in range(PARTS)], int(digits[cut:cut + _CHECK], 16)


def peeled(rows: dict[int, tuple[int, int, int]], cells: int = CELLS) -> list[int] | None:
    """The ids that two sets hold unequally often, from the cells (n, ids, checks) of a difference; None if some stay hidden."""
    left, found, open_cells = {c: list(v) for c, v in rows.items()}, [], [*rows]
    while open_cells:
        cell = open_cells.pop()
        n, ids, checks = left.get(cell, (0, 0, 0))
        if n == 0 or ids % n:
            continue
        key = ids // n
        places, check = _places(key, cells)
        if cell not in places or check * n != checks:
            continue
        found.append(key)
        for place in places:
            own = left.setdefault(place, [0, 0, 0])
            own[0], own[1], own[2] = own[0] - n, own[1] - key * n, own[2] - check * n
            open_cells.append(place)
    return None if any(any(v) for v in left.values()) else found
