"""What the filters of a corpus remove, in every order of applying them.

Every document fails some of five filters. That mask decides what happens to it
at each step of each of the 120 orders, 600 steps in all: it is kept, removed
here, or fails a filter after it has gone. These outcomes are laid out in one
wide integer with a 64-bit field for each count, so that adding integers adds
all counts at once. Documents are first counted by mask; each mask's integer
times its count is added up per part of the corpus and unpacked at the end. No
field can overflow, since no table has 2 ** 64 rows.

Defined results: a null text counts as empty, and a null part as the empty
string. A text is a repeat if a smaller id has the same text anywhere in the
table; rows that share the smallest id, and rows without an id, are no repeats.
A document that is labelled more than once is good or toxic if any label says
so. An empty table has no parts and gives no rows.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Filters by their bit in a mask: few words, repeated words, capital letters, symbols, repeated text.
FILTERS = "ABCDE"
REPEATED_TEXT = 1 << FILTERS.index("E")
ORDERS = [*permutations(range(len(FILTERS)))]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
SHAPE = len(ORDERS), len(FILTERS), len(COUNTS)

LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 100, 80, 10


def failed_filters(text: Column) -> Column:
    """Mask of the filters that a text fails by itself: fewer than LEAST_WORDS words, under LEAST_DISTINCT percent of
    them distinct, over MOST_CAPITALS percent of A-Z, or any of the symbols `#$%&*|`."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    fails = [
        F.size(words) < LEAST_WORDS,
        100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
        100 * capitals.cast("long") > MOST_CAPITALS * F.length(text).cast("long"),
        text.rlike("[#$%&*|]"),
    ]
    return sum(F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails))


def counts_by_mask(documents: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """Documents (`n`) by `part`, `mask` of failed filters, and whether they are labelled `good` and `toxic`.

    Texts are compared by digest. Equal texts are counted by part and labels
    before the smallest id among them is looked for, so that a text with very
    many copies is no large group.
    """
    text = F.coalesce("text", F.lit(""))
    described = documents.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failed_filters(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest"))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]
    kind = ["part", "mask", "good", "toxic"]
    rows = described.join(known, "doc_id", "left").select("doc_id", "digest", "part", "mask", *flags).groupBy("doc_id", "digest", *kind).count()
    has_id = F.col("doc_id").isNotNull()
    copies = rows.groupBy("digest", *kind).agg(
        F.sum("count").alias("n"), F.sum(F.when(has_id, F.col("count")).otherwise(0)).alias("with_id"),
        F.min(F.when(has_id, F.struct("doc_id", "count"))).alias("first"))
    first = F.min("first.doc_id").over(Window.partitionBy("digest"))
    repeats = F.col("with_id") - F.when(F.col("first.doc_id") == F.col("least"), F.col("first.count")).otherwise(0)
    both = F.array(
        F.struct(F.col("mask"), (F.col("n") - F.col("repeats")).alias("n")),
        F.struct((F.col("mask") + REPEATED_TEXT).alias("mask"), F.col("repeats").alias("n")))
    return (
        copies.withColumn("least", first).withColumn("repeats", repeats)
        .select("part", "good", "toxic", F.inline(both)).where("n > 0").groupBy(*kind).agg(F.sum("n").alias("n"))
    )


@lru_cache(maxsize=None)
def packed(mask: int, good: bool, toxic: bool) -> int:
    """One document's outcome at all steps of all orders: a 64-bit field for each of COUNTS."""
    outcome = np.zeros(SHAPE, "<u8")
    for order, steps in zip(ORDERS, outcome, strict=True):
        gone = False
        for step, own in zip(steps, order, strict=True):
            fails = bool(mask >> own & 1)
            removed = fails and not gone
            step[:] = not (gone or fails), removed, fails and gone, mask == 1 << own, removed and good, removed and toxic
            gone = gone or fails
    return int.from_bytes(outcome.tobytes(), "little")


def unpacked(total: int) -> np.ndarray:
    """The counts by order, step and entry of COUNTS."""
    size = 8 * int(np.prod(SHAPE))
    return np.frombuffer(total.to_bytes(size, "little"), "<u8").reshape(SHAPE).astype(np.int64)


def steps_of_part(counts: pd.DataFrame) -> pd.DataFrame:
    """All steps of all orders for the mask counts of one part."""
    total = sum(int(n) * packed(int(m), bool(g), bool(t)) for m, g, t, n in counts[["mask", "good", "toxic", "n"]].itertuples(index=False))
    outcome, order = unpacked(total), np.array(ORDERS)
    removed = outcome[:, :, COUNTS.index("removed")]
    shapley = np.array([removed[order == own].sum() for own in range(len(FILTERS))])
    steps = pd.DataFrame(outcome.reshape(-1, len(COUNTS)), columns=COUNTS)
    steps.insert(0, "part", counts["part"].iloc[0])
    steps.insert(1, "filter_order", np.repeat(["".join(FILTERS[i] for i in o) for o in ORDERS], len(FILTERS)))
    steps.insert(2, "step", np.tile(np.arange(1, len(FILTERS) + 1), len(ORDERS)))
    return steps.assign(shapley=shapley[order.ravel()])


def filter_interactions(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """For every part, order of the filters and step: documents kept, removed here, and failing after they had gone.

    Also returned: documents that fail this step's filter only, those removed
    here that are labelled good or toxic, and `shapley`, what the filter
    removes in all orders together.
    """
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in [*COUNTS, "shapley"])
    return counts_by_mask(documents, labels, part).groupBy("part").applyInPandas(steps_of_part, schema)


#: What `filter_interactions` returns by language, over views named `documents` (unique ids) and `labels`.
ORDERS_SQL = r"""
WITH words AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
), fails AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic, map {
    'A': len(w) < 100, 'B': 100 * len(list_distinct(w)) < 80 * len(w),
    'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
    'D': regexp_matches(text, '[#$%&*|]'), 'E': doc_id > min(doc_id) OVER (PARTITION BY text)} AS f
  FROM words LEFT JOIN labels USING (doc_id)
), kinds AS (
  SELECT part, good, toxic, f, len(list_filter(map_values(f), lambda x: x)) AS fails, count(*) AS n FROM fails GROUP BY ALL
), letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x), orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
  SELECT part, filter_order, step, filter_order[step] AS own, good, toxic, n, f[filter_order[step]] AS failed, fails,
    len(list_filter(range(1, step), lambda i: f[filter_order[i]])) > 0 AS gone
  FROM kinds, orders, range(1, 6) AS r(step)
), counted AS (
  SELECT part, filter_order, step, own,
    sum(CASE WHEN NOT gone AND NOT failed THEN n ELSE 0 END) AS kept, sum(CASE WHEN NOT gone AND failed THEN n ELSE 0 END) AS removed,
    sum(CASE WHEN gone AND failed THEN n ELSE 0 END) AS redundant, sum(CASE WHEN failed AND fails = 1 THEN n ELSE 0 END) AS unique_fails,
    sum(CASE WHEN NOT gone AND failed AND good THEN n ELSE 0 END) AS good_lost, sum(CASE WHEN NOT gone AND failed AND toxic THEN n ELSE 0 END) AS toxic_lost
  FROM steps GROUP BY ALL
)
SELECT * EXCLUDE (own), sum(removed) OVER (PARTITION BY part, own) AS shapley FROM counted
"""
