"""Documents made ready for training: filtered, cleaned, deduplicated, decontaminated and encoded.

`STAGES` lists the stages in order. Each takes a session, what the stage before
kept, and the folder of the source tables. All stages but the last return the
columns of `documents`; `run` writes each stage's rows to the shared run folder
and reads them back for the next.

Documents without an id pass the stages that compare documents with others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import bpe, queries
from tierline.llm.decontamination import contained_items
from tierline.llm.line_dedup import drop_boilerplate
from tierline.llm.near_duplicates import near_duplicates
from tierline.llm.quality import quality_score
from tierline.llm.shared import spare_name, stored
from tierline.session import new_run_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    weights = queries.quality_model(spark, docs, queries.table(spark, sf_dir, "labels"))
    score = spare_name(docs, "_score")
    scored = docs.withColumn(score, quality_score(F.col("text"), weights))
    return scored.where(F.col(score) >= queries.GOOD).select(*[F.col(f"`{c}`") for c in docs.columns])


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the boilerplate lines of their source."""
    return _counted(drop_boilerplate(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates (five-word shingles alike by 0.8), the one with the smallest id.

    Rows are compared under numbers of their own, as an id may be stored twice,
    with one text or with two. Texts without words are alike only under one id.
    """
    row = spare_name(docs, "_row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), new_run_folder(spark, "rows"), "numbered")
    groups = near_duplicates(rows.where("doc_id IS NOT NULL").select(F.col(row).alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias(row), F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("_group"))
    first = (
        rows.select("doc_id", row).join(groups, row)
        .groupBy("_group", F.when(F.col("_group").isNull(), F.col("doc_id"))).agg(F.min(F.struct("doc_id", row)).alias("first"))
        .select(f"first.{row}")
    )
    kept = first.union(rows.where("doc_id IS NULL").select(row))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = contained_items(docs, queries.table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document (little-endian unsigned 32-bit), their number, and whether they decode to the text."""
    words = queries.vocabulary(spark)
    coded = docs.select("doc_id", "lang", "source", "text", bpe.round_trip_column(F.col("text"), words).alias("r"))
    return coded.select(
        "doc_id", "lang", "source", (F.octet_length("r.ids") / 4).cast("long").alias("n_tokens"), F.col("r.ids").alias("token_ids"),
        (F.col("r.bytes") == F.coalesce("text", F.lit("")).cast("binary")).alias("round_trip"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("line dedup", drop_site_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; the encoded documents."""
    folder = new_run_folder(spark, "corpus")
    docs = queries.table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), folder, f"stage-{i}")
    return docs
