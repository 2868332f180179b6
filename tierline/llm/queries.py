"""The operators with production parameters, each over its whole table of a folder.

Every function takes a session and a folder with one `<table>.parquet` per
table. Tokenizer files are read from the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import bpe, html_text, line_rules, quality, toxicity, warc
from tierline.llm.decontamination import contained_items
from tierline.llm.filter_audit import filter_interactions
from tierline.llm.labelled import fold, labelled_sample
from tierline.llm.line_dedup import drop_boilerplate
from tierline.llm.near_duplicates import near_duplicates
from tierline.llm.token_counts import section_tokens
from tierline.llm.vector_search import nearest
from tierline.session import new_run_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Labelled documents that a classifier is fitted on, at most.
QUALITY_SAMPLE, TOXICITY_SAMPLE = 6_000, 12_000
#: Least scores of a good and of a toxic document.
GOOD, TOXIC = 0.3, 0.7
#: Pages with equal content of at least this many bytes are stored once.
SHARED_BYTES = 1_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(spark: SparkSession):
    return spark.sparkContext.broadcast(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document; returns token counts and digests of both results."""
    words = vocabulary(spark)
    coded = table(spark, folder, "documents").select("doc_id", bpe.round_trip_column(F.col("text"), words).alias("r")).select("doc_id", "r.*")
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def quality_model(spark: SparkSession, documents: DataFrame, labels: DataFrame):
    """Broadcast weights, learned from documents outside the held-out fifth."""
    sample = labelled_sample(documents, labels, "quality", fold(F.col("doc_id"), 5) != 0, QUALITY_SAMPLE)
    return spark.sparkContext.broadcast(quality.train(sample))


def _scored(documents: DataFrame, held_out: Column, result: Column, least: float) -> DataFrame:
    return documents.select("doc_id", held_out.alias("held_out"), result.alias("r")).select(
        "doc_id", "held_out", "r.*").withColumn("predicted", (F.col("score") >= least).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labelled ones is held out from learning."""
    documents = table(spark, folder, "documents")
    weights = quality_model(spark, documents, table(spark, folder, "labels"))
    return _scored(documents, fold(F.col("doc_id"), 5) == 0, F.struct(quality.quality_score(F.col("text"), weights).alias("score")), GOOD)


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document, encoded as a whole."""
    words = vocabulary(spark)
    counted = table(spark, folder, "documents").select("doc_id", section_tokens(F.col("text"), words).alias("sections"))
    return counted.select("doc_id", F.posexplode("sections").alias("line", "s")).select("doc_id", "line", "s.*")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and offending sentences of every document; a third of the labelled ones is held out from learning."""
    documents = table(spark, folder, "documents")
    sample = labelled_sample(documents, table(spark, folder, "labels"), "toxic", fold(F.col("doc_id"), 3) != 1, TOXICITY_SAMPLE)
    weights = spark.sparkContext.broadcast(toxicity.train(sample))
    scored = _scored(documents, fold(F.col("doc_id"), 3) == 1, toxicity.toxicity(F.col("text"), weights), TOXIC)
    return scored.select("doc_id", "held_out", "score", "predicted", "offending")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether its lines are content enough to keep it."""
    judged = table(spark, folder, "documents").select("doc_id", line_rules.quality_rules(F.col("text")).alias("r"))
    return judged.select("doc_id", "r.*")


def site_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on 8 of 100 different documents or more."""
    return drop_boilerplate(table(spark, folder, "documents"))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page, gives each record its own gzip member and index line, and reads all records back.

    Length and digest are those of the payload read; a record without one gives what its headers say.
    """
    files = new_run_folder(spark, "warc")
    streams = warc.write_streams(table(spark, folder, "pages"), files, SHARED_BYTES)
    read = warc.read_archives(warc.normalise_archives(streams, files), files)
    return read.select(
        "page_id", "url", F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type", "refers_to",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates (two-word shingles alike by 0.8) of every document; one of each group is kept."""
    groups = near_duplicates(table(spark, folder, "documents"), words=2, percent=80)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with each benchmark item of which it holds four fifths of the five-word shingles."""
    return contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five corpus filters remove from each language, under all 120 orders of applying them."""
    return filter_interactions(table(spark, folder, "documents"), table(spark, folder, "labels"))


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """`vec_id` and `vector`, each component as a whole number of 1024ths, rounded down; vectors with a component that is no finite number are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return embeddings.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long")).alias("vector"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors of highest inner product for every vector whose id is divisible by 100."""
    vectors = whole_vectors(table(spark, folder, "embeddings"))
    return nearest(vectors.where(F.col("vec_id") % 100 == 0), vectors, k=10)


#: What `nearest_vectors` returns, over a view named `embeddings`.
NEAREST_SQL = """
WITH whole AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(x::DOUBLE * 1024)) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score FROM whole q JOIN whole c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank, vec_id, score FROM scored QUALIFY rank <= 10
"""
