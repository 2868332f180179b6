"""Lines that a site repeats on many of its pages.

For every site, the pages that contain a line are divided by all pages of the
site; lines above the asked ratio are boilerplate there and are dropped from its
pages. The same line stays on sites where it is rare.

Copies of a page must not pass for a template, or their text would be dropped
from every copy. Pages with the same lines therefore count once. A line on most
of a site's different pages is boilerplate, however alike these pages are.
Lines that are common, but not on most pages, count again by min-hashes of the
pages that hold them: near copies share most of these hashes and count as few
pages, while pages that have only a template in common differ in them.

A site's boilerplate lines are few whatever its size: at a ratio r, at most the
mean number of lines a page times 1 / r. They therefore meet the pages as one
array for each site, and texts are shuffled only if those arrays are too large
to be broadcast.

Defined results: lines are compared without the white space around them; blank
lines stay. A null text stays null; a text of boilerplate alone becomes empty.
Pages without a site form a site of their own. Rows that are stored twice count
as one page, and both are cleaned. A site that is mostly near copies of one page
cannot be told from a template filled with little text: it loses the common
lines and keeps what differs. On a site of up to UNSEEN different pages no line
is on most pages, so that a page and its near copies stay whole there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.shared import WordHashes, few, mixed, shingles, spare_name, stored
from tierline.session import new_run_folder

#: Min-hashes of a page, over its five-word shingles; the counts they give are averaged.
SKETCHES, WORDS = 8, 5
#: Pages without a line that are assumed besides those seen before a line is said to be on most pages of a site.
UNSEEN = 3


def line_hash(line: Column) -> Column:
    """Hash of a line without outer white space; null for a blank line."""
    bare = F.btrim(line, F.lit(" \t\r\f\v"))
    return F.when(bare != "", F.xxhash64(bare))


def line_hashes(text: Column) -> Column:
    return F.array_distinct(F.transform(F.split(text, "\n"), line_hash))


def sketches(text: Column) -> Column:
    """Min-hashes of a text; two texts agree on each with a chance equal to the likeness of their shingle sets."""
    @F.pandas_udf("array<long>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes, highest = WordHashes(), np.uint64(2**64 - 1)
        for texts in few(batches):
            sets = [shingles(t, WORDS, hashes) for t in texts]
            yield pd.Series([np.array([mixed(s, k).min(initial=highest) for k in range(SKETCHES)]).view(np.int64) for s in sets], dtype=object)

    return run(text)


def boilerplate_lines(pages: DataFrame, ratio: float, least_pages: int, folder: str) -> DataFrame:
    """Per `site`: `lines`, the hashes of lines on at least `ratio` of its pages and on `least_pages`, copies left out.

    `pages` has the columns `site` and `text`.
    """
    different = stored(pages.select("site", line_hashes(F.col("text")).alias("lines")).distinct(), folder, "pages")
    totals = different.groupBy("site").agg(
        F.greatest(F.count("*") * ratio, F.lit(least_pages)).alias("least"), ((F.count("*") + UNSEEN) / 2).alias("half"))

    def common(counts: DataFrame) -> DataFrame:
        return counts.join(totals, counts["site"].eqNullSafe(totals["site"])).drop(totals["site"]).where("count >= least")

    counts = different.select("site", F.explode("lines").alias("line")).where("line IS NOT NULL").groupBy("site", "line").count()
    on_most = F.col("count") > F.col("half")
    known = stored(
        common(counts).groupBy(F.col("site").alias("_site")).agg(
            F.collect_set(F.when(on_most, F.col("line"))).alias("sure"), F.collect_set(F.when(~on_most, F.col("line"))).alias("lines")),
        folder, "common")
    held = (
        pages.join(known.where("size(lines) > 0"), F.col("site").eqNullSafe(F.col("_site")))
        .select("site", "text", F.array_intersect(line_hashes(F.col("text")), "lines").alias("held")).where("size(held) > 0")
        .select("site", "held", sketches(F.col("text")).alias("sketches"))
    )
    # Stored before the rows are exploded, or Spark would hash the texts of all pages to look for empty arrays.
    held = stored(held, folder, "held")
    unlike = held.select("site", "held", F.posexplode("sketches").alias("k", "sketch")).select("site", F.explode("held").alias("line"), "k", "sketch").distinct()
    repeated = common(unlike.groupBy("site", "line").agg(F.round(F.count("*") / SKETCHES).alias("count")))
    return (
        known.select(F.col("_site").alias("site"), F.explode("sure").alias("line")).union(repeated.select("site", "line"))
        .groupBy("site").agg(F.collect_set("line").alias("lines"))
    )


def drop_boilerplate(documents: DataFrame, site: str = "source", ratio: float = 0.08, least_pages: int = 2) -> DataFrame:
    """The documents with boilerplate lines taken out of `text`; all other columns stay as they are.

    A line is boilerplate from `ratio` of its site's pages on; `least_pages` is
    for callers who want it to stand on more than two pages besides.
    """
    folder = new_run_folder(documents.sparkSession, "line-dedup")
    pages = documents.select(F.col(site).alias("site"), "text")
    own_site, own_lines = (spare_name(documents, name) for name in ("_site", "_lines"))
    known = stored(boilerplate_lines(pages, ratio, least_pages, folder), folder, "boilerplate").select(
        F.col("site").alias(own_site), F.col("lines").alias(own_lines))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.coalesce(F.array_contains(own_lines, line_hash(line)), F.lit(False))), "\n")
    joined = documents.join(known, documents[site].eqNullSafe(known[own_site]), "left")
    text = F.when(F.col(own_lines).isNull(), F.col("text")).otherwise(kept)
    return joined.select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns])
