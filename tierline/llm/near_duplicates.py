"""Groups of near-duplicate texts by SuperMinHash signatures.

Two texts are linked when their sets of word shingles are alike by at least the
asked share (intersection by union). Every text gets a SuperMinHash signature:
each shingle takes the slots in an order of its own, so its ranks are
correlated, and it stops as soon as every slot is filled lower than it could
reach. Signatures are cut into bands; texts that agree on a band are
candidates. Nothing is decided by signatures alone: a link counts only after
both full shingle sets were compared.

Large groups never become all their pairs. Texts with equal sets count as one.
In each bucket one member, drawn by hash, is the hub, and a text is compared with
the most alike of its buckets' hubs; union-find joins what is confirmed; and
only texts that are still apart from others in a bucket are compared with those
others.

Defined results: a null or empty text has no shingles and is linked with
nothing. Rows that share an id count as one document. Rows without an id are
never linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.shared import WordHashes, few, mixed, shingles, stored
from tierline.session import new_run_folder

#: Texts alike by 0.8 share no band with a chance of (1 - 0.8 ** ROWS) ** BANDS, 5 in 100 million.
BANDS, ROWS = 32, 4
SLOTS = BANDS * ROWS
#: Bits kept of every slot, for a cheap estimate before two texts are compared.
PLANES = 4
#: Hubs, the most alike of those a text meets in its buckets, that it is compared with at first.
HUBS = 3
#: Texts of each side that meet in one part of a comparison.
TOGETHER = 500
#: Parts that the rows of one block are dealt into before they learn the block's size.
SALTS = 64
#: Shingles whose signatures are built at once.
AT_ONCE = 200_000


def signatures(sets: list[np.ndarray], slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures, one row for each non-empty set of hashes."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    lowest = np.full(len(sets) * slots, np.inf)
    order = np.tile(np.arange(slots, dtype=np.uint8), (len(element), 1))
    for step in range(slots):
        if not len(element):
            break
        draw = mixed(element, 2 * step + 1)
        to = step + ((draw >> np.uint64(32)) * np.uint64(slots - step) >> np.uint64(32)).astype(np.int64)
        each = np.arange(len(element))
        slot = order[each, to]
        order[each, to] = order[:, step]
        rank = step + (mixed(element, 2 * step + 2) >> np.uint64(11)) * 2.0**-53
        np.minimum.at(lowest, owner * slots + slot, rank)
        open_sets = lowest.reshape(len(sets), slots).max(axis=1) > step + 1
        left = open_sets[owner]
        if not left.all():
            owner, element, order = owner[left], element[left], order[left]
    return lowest.reshape(len(sets), slots)


def described(texts: pd.Series, words: int, hashes: WordHashes) -> pd.DataFrame:
    """Set size, fingerprint of the set, band hashes and signature bits of each text."""
    sets = [np.unique(shingles(t, words, hashes)) for t in texts]
    bands, planes = [], []
    some = [s for s in sets if len(s)]
    cuts, size = [0], 0
    for i, s in enumerate(some):
        size += len(s)
        if size > AT_ONCE:
            cuts, size = [*cuts, i + 1], 0
    for a, b in zip(cuts, [*cuts[1:], len(some)], strict=True):
        if a == b:
            continue
        slot = mixed(signatures(some[a:b]).view(np.uint64))
        band = slot[:, ::ROWS].copy()
        for k in range(1, ROWS):
            band = mixed(band, k) + slot[:, k::ROWS]
        bands.extend(mixed(band + np.arange(BANDS, dtype=np.uint64)).view(np.int64).tolist())
        bits = [np.packbits((slot >> np.uint64(p) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64) for p in range(PLANES)]
        planes.extend(np.concatenate(bits, axis=1).tolist())
    bands, planes = iter(bands), iter(planes)
    return pd.DataFrame({
        "n_shingles": [len(s) for s in sets],
        "same": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
        "bands": [next(bands) if len(s) else None for s in sets],
        "planes": [next(planes) if len(s) else None for s in sets],
    })


def describe(text: Column, words: int) -> Column:
    @F.pandas_udf("n_shingles long, same binary, bands array<long>, planes array<long>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in few(batches):
            yield described(texts, words, hashes)

    return run(text)


def alike_slots(a: str, b: str) -> Column:
    """About how many signature slots of two texts agree, from their bits."""
    half = SLOTS // 64
    return sum(
        F.bit_count(F.bitwise_not(F.expr(" | ".join(f"({a}[{p * half + h}] ^ {b}[{p * half + h}])" for p in range(PLANES)))))
        for h in range(half)
    )


def dealt_in_blocks(asking: DataFrame, asked: DataFrame) -> DataFrame:
    """Both sides of each `block`, cut so that every asking text meets every asked one in some part of about TOGETHER of each.

    Both have the columns `block`, `doc_id` and `root`. Asking texts get `role` 0, asked ones 1.
    """
    def parts(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("block").agg(F.ceil(F.count("*") / TOGETHER).cast("int").alias(name))

    hashed = F.xxhash64("doc_id")
    large = parts(asking, "rows").join(parts(asked, "columns"), "block").where("rows > 1 OR columns > 1")
    sizes = large.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))

    def sized(side: DataFrame) -> DataFrame:
        salted = side.select("block", "doc_id", "root", F.pmod(hashed, F.lit(SALTS)).cast("int").alias("salt"))
        return salted.join(sizes, ["block", "salt"], "left").fillna(1, ["rows", "columns"])

    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    own = lambda count: F.pmod(hashed, F.col(count)).cast("int")
    a = sized(asking).select("block", "doc_id", "root", own("rows").alias("row"), every("columns").alias("column"), F.lit(0).alias("role"))
    b = sized(asked).select("block", "doc_id", "root", every("rows").alias("row"), own("columns").alias("column"), F.lit(1).alias("role"))
    return a.union(b)


def links(blocks: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (`node`, `root`) of asked and asking texts whose full shingle sets are alike by at least `percent`.

    Texts of one root are linked already and not compared; an asked text gives one link to each other root.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, at, asking, index = WordHashes(), None, [], None
        for rows in batches:
            found = []
            for block, row, column, role, doc, root, text in rows[["block", "row", "column", "role", "doc_id", "root", "text"]].itertuples(index=False):
                own = np.unique(shingles(text, words, hashes))
                if (block, row, column) != at:
                    at, asking, index = (block, row, column), [], None
                if role == 0:
                    asking.append((doc, root, own))
                    continue
                if not asking:
                    continue
                if index is None:
                    ids, roots = (np.array([a[k] for a in asking]) for k in (0, 1))
                    sizes = np.array([len(a[2]) for a in asking])
                    held = np.concatenate([a[2] for a in asking])
                    order = np.argsort(held, kind="stable")
                    index = held[order], np.repeat(np.arange(len(asking)), sizes)[order]
                first, last = (np.searchsorted(index[0], own, side) for side in ("left", "right"))
                count = last - first
                hits = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                both = np.bincount(index[1][hits], minlength=len(asking))
                alike = np.flatnonzero((both > 0) & (100 * both >= percent * (len(own) + sizes - both)) & (roots != root))
                found.extend((doc, other) for other in ids[alike[np.unique(roots[alike], return_index=True)[1]]].tolist())
            yield pd.DataFrame([(max(p), min(p)) for p in found], columns=["node", "root"]).astype("int64")

    dealt = blocks.join(texts.select("doc_id", "text"), "doc_id").repartition("block", "row", "column")
    return dealt.sortWithinPartitions("block", "row", "column", "role").mapInPandas(compare, "node long, root long")


def united(edges: DataFrame) -> DataFrame:
    """Links of every task's share of the edges (`node`, `root`), shortened by union-find to one link a node."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = parent[up]
                x = up
            return x

        for rows in batches:
            for a, b in zip(rows.node.tolist(), rows.root.tolist(), strict=True):
                a, b = root(a), root(b)
                parent[max(a, b)] = min(a, b)
            if len(parent) > 1_000_000:
                yield pd.DataFrame([(x, root(x)) for x in [*parent] if root(x) != x], columns=["node", "root"]).astype("int64")
                parent.clear()
        yield pd.DataFrame([(x, root(x)) for x in [*parent] if root(x) != x], columns=["node", "root"]).astype("int64")

    return edges.mapInPandas(run, "node long, root long")


def components(edges: DataFrame, folder: str) -> DataFrame:
    """Smallest id (`root`) that each `node` of the edges reaches; nodes that are their own root are left out.

    After union-find inside each task, every node's neighbours are pointed at
    the smallest of them, from above and from below in turn, until each node
    has one link, to a node without one.
    """
    found, turn = stored(united(edges), folder, "links-0"), 0
    while True:
        turn += 1
        both = found.union(found.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        above = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        low = above.groupBy("node").agg(F.min("root").alias("low"))
        below = above.join(low, "node")
        found = stored(
            below.select("node", F.col("low").alias("root"))
            .union(below.select(F.col("root").alias("node"), F.col("low").alias("root")))
            .where("node > root").distinct(),
            folder, f"links-{turn}",
        )
        loose = found.join(found.select(F.col("node").alias("root")).distinct(), "root", "left_semi").limit(1).count()
        if not loose and found.count() == found.select("node").distinct().count():
            return found


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id`, the smallest id among the documents linked with it.

    `documents` needs the columns `doc_id` and `text`; others are ignored.
    """
    folder = new_run_folder(documents.sparkSession, "near-duplicates")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    own = stored(documents.select("doc_id", describe(F.col("text"), words).alias("d")).select("doc_id", "d.*"), folder, "signatures")
    kinds = (
        own.where("doc_id IS NOT NULL AND same IS NOT NULL")
        .groupBy("same").agg(F.min(F.struct("doc_id", "bands", "planes")).alias("first"))
        .select("same", F.col("first.doc_id").alias("node"), "first.bands", "first.planes")
    )
    kinds = stored(kinds, folder, "kinds")
    spread = kinds.select("node", F.explode("bands").alias("bucket"))
    drawn = F.min_by("node", F.xxhash64("node", "bucket"))
    shared = spread.groupBy("bucket").agg(drawn.alias("hub"), F.min("node").alias("least"), F.max("node").alias("most"))
    shared = stored(shared.where("least < most").select("bucket", "hub"), folder, "buckets")
    spread = stored(spread.join(shared, "bucket"), folder, "candidates")
    texts = stored(documents.join(spread.select(F.col("node").alias("doc_id")).distinct().hint("merge"), "doc_id"), folder, "texts")
    planes = kinds.select("node", "planes")
    met = (
        spread.where("node != hub").select("node", "hub").distinct()
        .join(planes.withColumnRenamed("planes", "a"), "node")
        .join(planes.select(F.col("node").alias("hub"), F.col("planes").alias("b")), "hub")
        .groupBy("node").agg(F.sort_array(F.collect_list(F.struct(alike_slots("a", "b").alias("alike"), "hub")), asc=False).alias("hubs"))
    )
    best = stored(met.select("node", F.explode(F.slice("hubs", 1, HUBS)).alias("h")).select("node", "h.hub"), folder, "pairs")
    hubs = best.select(F.col("hub").alias("block"), F.col("hub").alias("doc_id"), F.col("hub").alias("root")).distinct()
    members = best.select(F.col("hub").alias("block"), F.col("node").alias("doc_id"), F.col("node").alias("root"))
    edges = stored(links(dealt_in_blocks(hubs, members), texts, words, percent), folder, "edges")
    roots = components(edges, f"{folder}/first")

    # Whoever is still apart from the main group of a bucket is compared with all that such buckets hold.
    labelled = spread.select("node", "bucket").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = labelled.groupBy("bucket", "root").count().groupBy("bucket").agg(
        F.max(F.struct("count", "root")).alias("main"), F.count("*").alias("roots")
    ).where("roots > 1").select("bucket", F.col("main.root").alias("block"))
    apart = stored(labelled.join(main, "bucket").select("block", F.col("node").alias("doc_id"), "root").distinct(), folder, "apart")
    more = stored(links(dealt_in_blocks(apart.where("root != block"), apart), texts, words, percent), folder, "more-edges")
    if more.limit(1).count():
        roots = components(roots.union(more), f"{folder}/second")
    groups = kinds.select("same", "node").join(roots, "node", "left").select("same", F.coalesce("root", "node").alias("component_id"))
    return own.select("doc_id", "n_shingles", "same").join(groups, "same", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("component_id", "doc_id")).alias("component_id"),
    )
