"""Every whole-table job over empty tables, and over small ones with nulls, repeated rows and clashing columns."""

import pytest
from pyspark.sql import functions as F

from tierline.llm import queries

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
#: Names that results or intermediate steps might use.
NAMES = ("r", "s", "id", "key", "ids", "site", "line", "lines", "label", "score", "held_out", "predicted", "kept", "count", "size", "node", "band",
         "block", "part", "salt", "item", "item_id", "items", "shingle", "shingles", "hash", "component_id", "n_shingles", "payload", "record_type",
         "refers_to", "digest", "rank", "query_id", "vector", "mask", "step", "folder", "file", "text_hash", "_site", "_lines", "_row", "_part")
LONG = " ".join(f"word{i}" for i in range(60))
#: The job, its table, and whether it gives one row for each row of that table.
JOBS = [
    (queries.byte_pair_round_trip, "documents", True), (queries.quality_scores, "documents", True), (queries.line_token_counts, "documents", False),
    (queries.toxicity_scores, "documents", True), (queries.document_rules, "documents", True), (queries.site_line_dedup, "documents", True),
    (queries.warc_round_trip, "pages", True), (queries.near_duplicate_groups, "documents", True), (queries.benchmark_leaks, "documents", False),
    (queries.page_text, "pages", True), (queries.filter_order_audit, "documents", False), (queries.nearest_vectors, "embeddings", False),
]


def small_rows():
    """Made-up rows; some are stored twice, and each column is null somewhere."""
    texts = [None, "", " \n", LONG, LONG, LONG + " more", "Menu\n" + LONG.upper(), "# & | $", "You rotten beast. Go away."]
    documents = [(i, t, [None, "en", "de"][i % 3], [None, "a"][i % 2], i or None) for i, t in enumerate(texts)]
    pages = [(i, ["u", None][i % 2], t) for i, t in enumerate([None, "", f"<p>{LONG}</p>" * 4, f"<p>{LONG}</p>" * 4, "<p", "text"])]
    vectors = [(0, [1.0, 2.0], 1), (100, [0.5, None], None), (1, [3.0, -1.0], 1), (2, None, 1), (3, [float("nan"), 1.0], 0), (4, [3.0, -1.0], 1)]
    return {
        "documents": [*documents, documents[3], (None, LONG, None, None, None)],
        "labels": [(i, i % 2, [0, 1, None][i % 3]) for i in range(9)] + [(3, None, None), (None, 1, 1)],
        "pages": [*pages, (None, None, None)], "benchmark": [(1, LONG), (1, LONG), (2, None), (None, "a b"), (3, "")], "embeddings": [*vectors, (None, [1.0, 1.0], 1)],
    }


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root, rows = tmp_path_factory.mktemp("odd-tables"), small_rows()
    for name, schema in TABLES.items():
        df = spark.createDataFrame(rows[name], schema).coalesce(1)
        more = [n for n in NAMES if n not in df.columns]
        df.write.parquet(f"{root}/plain/{name}.parquet")
        df.where("false").write.parquet(f"{root}/empty/{name}.parquet")
        df.withColumns({n: F.lit(f"clash {n}") for n in more}).write.parquet(f"{root}/clashing/{name}.parquet")
    return root


@pytest.mark.parametrize(("job", "table", "one_each"), JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_odd_tables(spark, folders, job, table, one_each):
    assert job(spark, f"{folders}/empty").count() == 0
    plain = job(spark, f"{folders}/plain")
    rows = sorted(repr(tuple(r)) for r in plain.collect())
    assert len(rows) == len(small_rows()[table]) if one_each else rows
    assert sorted(repr(tuple(r)) for r in job(spark, f"{folders}/clashing").select(*plain.columns).collect()) == rows
