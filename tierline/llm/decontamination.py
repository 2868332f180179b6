"""Benchmark items that stand inside documents.

Items are short and documents may be long, so whole-document similarity says
little. Items are partitioned by size, and for each size class a document is
cut into overlapping windows of that size. A window leaves one MinHash value
for each of its slots; a value that an item of the class also has makes the
document a candidate. Of candidates, all shingles that items have are looked
up, and a pair counts only if the document holds the asked share of the item's
distinct shingles.

The item values that documents are tested against travel as bitmaps of a fixed
size, whatever the number of items; the exact values then meet in joins.

Defined results: null and empty texts hold nothing, and an item without words
is held by nothing. An item of fewer words than a shingle must stand there
whole. Rows that share an id count as one document or one item; rows without
an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierline.llm.shared import WordHashes, shingles, stored
from tierline.session import new_run_folder

#: Items up to this many shingles are searched by all of them: too few for a sample.
WHOLE = 16
#: Slots for each shingle of a class's size.
SLOTS = 2
BITMAP_BITS = 1 << 24


def size_class(count: int) -> int:
    """Binary logarithm of the class's window size; 0 for items that are searched by all shingles."""
    return 0 if count <= WHOLE else (count - 1).bit_length()


def slot_minima(values: np.ndarray, step: int) -> np.ndarray:
    """MinHash values of all windows of two steps each, one step apart."""
    slots = SLOTS * step
    blocks = -(-len(values) // step)
    low = np.full((blocks + 1) * slots, np.iinfo(np.uint64).max, dtype=np.uint64)
    at = np.arange(len(values)) // step * slots + (values % np.uint64(slots)).astype(np.int64)
    np.minimum.at(low, at, values)
    low = low.reshape(blocks + 1, slots)
    return np.minimum(low[:-1], low[1:]).ravel()


def described_items(items: DataFrame, words: int) -> DataFrame:
    """`item_id`, its shingle length and class, its distinct shingles (`held`) and its MinHash values (`marks`)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for rows in batches:
            out = []
            for item, text in zip(rows.item_id, rows.text, strict=True):
                held = np.unique(shingles(text, words, hashes))
                if len(held):
                    size = size_class(len(held))
                    marks = held
                    if size:
                        slot = held % np.uint64(SLOTS << size)
                        marks = held[np.unique(slot, return_index=True)[1]]  # `held` is sorted: the first of a slot is its least
                    out.append((item, min(words, len(text.encode("utf-8", "replace").split())), size, held.view(np.int64), marks.view(np.int64)))
            yield pd.DataFrame(out, columns=["item_id", "words", "size", "held", "marks"])

    schema = "item_id long, words int, size int, held array<long>, marks array<long>"
    return items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL").mapInPandas(run, schema)


def bitmap(values: DataFrame) -> np.ndarray:
    """Which of BITMAP_BITS the leading bits of `value` set; at most BITMAP_BITS / 64 rows reach the driver."""
    bit = F.shiftrightunsigned("value", 40)
    rows = values.groupBy(F.shiftright(bit, 6).cast("int").alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(value, 40) & 63 as int))")).alias("bits")).collect()
    words = np.zeros(BITMAP_BITS // 64, dtype=np.int64)
    for row in rows:
        words[row["at"]] = row["bits"]
    return np.unpackbits(words.view(np.uint8), bitorder="little").astype(bool)


def contained_items(documents: DataFrame, items: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Each document (`doc_id`) with each item (`item_id`) of which it holds at least `percent` of the shingles.

    Also returned: `shared` and `n_shingles`, the item's shingles in the
    document and in all, and `containment`, their ratio.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "decontamination")
    known = stored(described_items(items, words), folder, "items")
    classes = [(r.size, r.words) for r in known.select("size", "words").distinct().collect()]  # at most a few dozen
    lengths = sorted({w for _, w in classes})
    sizes = sorted({s for s, _ in classes})
    marks = known.select("size", "item_id", F.explode("marks").alias("value"))
    held = known.select(F.explode("held").alias("value"))
    tests = spark.sparkContext.broadcast(({s: bitmap(marks.where(F.col("size") == s)) for s in sizes}, bitmap(held)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, (by_size, every) = WordHashes(), tests.value
        for rows in batches:
            out = []
            for doc, text in zip(rows.doc_id, rows.text, strict=True):
                runs = [r for n in lengths if len(r := shingles(text, n, hashes))]
                hits = []
                for run in runs:
                    for size in sizes:
                        low = slot_minima(run, 1 << size) if size else run
                        hits.extend((size, v) for v in np.unique(low[by_size[size][low >> np.uint64(40)]]).view(np.int64).tolist())
                if hits:
                    found = np.unique(np.concatenate([r[every[r >> np.uint64(40)]] for r in runs]))
                    out.append((doc, [{"size": s, "value": v} for s, v in hits], found.view(np.int64)))
            yield pd.DataFrame(out, columns=["doc_id", "hits", "found"])

    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    hits = stored(documents.mapInPandas(search, "doc_id long, hits array<struct<size: int, value: long>>, found array<long>"), folder, "hits")
    candidates = hits.select("doc_id", F.inline("hits")).join(marks, ["size", "value"]).select("doc_id", "item_id").distinct()
    # One row for each candidate, however many items and documents have a phrase in common.
    merged = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
    both = candidates.join(hits.groupBy("doc_id").agg(merged("found")), "doc_id").join(known.groupBy("item_id").agg(merged("held")), "item_id")
    shared = both.select("doc_id", "item_id", F.size(F.array_intersect("found", "held")).cast("long").alias("shared"), F.size("held").cast("long").alias("n_shingles"))
    return shared.where(F.col("shared") * 100 >= F.col("n_shingles") * percent).withColumn("containment", F.col("shared") / F.col("n_shingles"))
