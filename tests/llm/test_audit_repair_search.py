"""Filter orders, conversation repair and vector search against brute force. All rows are made up for the tests."""

import os
import re
from itertools import permutations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tierline.llm import queries
from tierline.llm.conversation_repair import BLOCK, cheapest, repair_conversations, repair_plan, SOUND
from tierline.llm.filter_audit import ORDERS_SQL, filter_interactions
from tierline.llm.vector_search import nearest


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def brute_force_audit(documents, labels):
    """All steps of all orders, one document after the other."""
    rows = [(i, part or "", text or "") for i, part, text in documents]
    good, toxic = ({i for i, *flags in labels if flags[k] == 1} for k in (0, 1))
    fails = []
    for i, part, text in rows:
        words = words_of(text)
        fails.append({f for f, is_so in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text), "E": any(j is not None and i is not None and j < i and t == text for j, _, t in rows)}.items() if is_so})
    out, shapley = {}, {}
    for order in permutations("ABCDE"):
        gone = set()
        for step, own in enumerate(order, 1):
            for part in {p for _, p, _ in rows}:
                here = [n for n, r in enumerate(rows) if r[1] == part]
                removed = [n for n in here if own in fails[n] and n not in gone]
                shapley[part, own] = shapley.get((part, own), 0) + len(removed)
                out[part, "".join(order), step] = [
                    len([n for n in here if n not in gone and own not in fails[n]]), len(removed), len([n for n in here if n in gone and own in fails[n]]),
                    len([n for n in here if fails[n] == {own}]), len([n for n in removed if rows[n][0] in good]), len([n for n in removed if rows[n][0] in toxic])]
            gone |= {n for n in range(len(rows)) if own in fails[n]}
    return {(part, order, step): (*v, shapley[part, order[step - 1]]) for (part, order, step), v in out.items()}


def test_filter_orders_equal_brute_force(spark):
    draw = np.random.default_rng(7)
    long = [" ".join(f"w{draw.integers(400)}" for _ in range(n)) for n in (99, 100, 101, 130, 300)]
    texts = [None, "", " \n", *long, long[1], long[1].upper(), long[2] + " #", " ".join(["same"] * 200), "ÄÖ É", "A", "a b\x0bc\xa0d", long[4]]
    documents = [(i, ["de", "en", None, ""][int(draw.integers(4))], texts[int(draw.integers(len(texts)))]) for i in range(70)] + [(None, "en", long[1]), (3, "en", ""), (3, "en", "")]
    labels = [(i, *(int(x) if x < 2 else None for x in draw.integers(3, size=2))) for i in range(0, 70, 2)] + [(4, 1, 0), (4, 0, 1)]
    docs = spark.createDataFrame(documents, "doc_id long, lang string, text string").withColumns({c: F.lit("clash") for c in ("mask", "part", "n", "digest")}).repartition(3)
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int").withColumn("good", F.lit(1))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_interactions(docs, known).collect()}
    assert got == brute_force_audit(documents, labels)
    assert filter_interactions(docs.where("false"), known).count() == 0


def all_repairs(turns):
    """Every audit that repairs the turns for no more than deleting them all, with its cost."""
    found, most = [], 2 * len(turns)

    def go(at, kinds, audit, cost):
        if cost > most:
            return
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", kinds):
            found.append((cost, audit))
        if len(kinds) <= len(turns) + 2:
            for kind in "ua":
                if re.fullmatch("s?(ua)*u?", kinds + kind):
                    go(at, kinds + kind, audit + "I", cost + 5)
        if at < len(turns):
            own = turns[at]
            go(at + 1, kinds, audit + "D", cost + 2)
            if own != "-":
                for kind in dict.fromkeys([own.lower(), "u", "a"]):
                    if re.fullmatch("s?(ua)*u?", kinds + kind):
                        go(at + 1, kinds + kind, audit + ("K" if kind == own.lower() else "R"), cost + 5 * own.isupper() + (kind != own.lower()))

    go(0, "", "", 0)
    return min(found)


def test_repairs_are_the_cheapest_with_the_least_audit():
    draw = np.random.default_rng(8)
    for n in range(7):
        for _ in range(60):
            turns = "".join(draw.choice(list("suaosuaUASO-uauaua"), n))
            assert repair_plan(turns) == all_repairs(turns), turns


def test_long_conversations_are_repaired_in_blocks():
    draw = np.random.default_rng(9)
    for n in (BLOCK - 1, BLOCK, BLOCK + 1, 2 * BLOCK + 50):
        turns = "".join(draw.choice(list("uauauasUA-"), n))
        assert repair_plan(turns) == cheapest.__wrapped__(turns, 0, SOUND)


def test_conversations_with_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Good day!"), (2, 0, "user", "Is it late?"), (2, 1, "user", "Is it late?"), (2, 3, "user", "It is nine."),
        (3, None, None, None), (3, None, "system", "Be kind."), (4, 5, "assistant", "breaks off"), (None, 1, "user", "Nobody's."), (5, 1, "user", "One.\t"), (5, 1, "assistant", "Two. \n"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"real": F.lit(0), "audit": F.lit("x")}).repartition(2)
    got = {r.conv_id: r for r in repair_conversations(turns, spark.createDataFrame([(6,), (1,), (1,), (None,)], "conv_id long")).collect()}
    told = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, [tuple(t) for t in r.turns]) for i, r in got.items()}
    hello = [("user", "Hello."), ("assistant", "Good day!")]
    assert told == {
        1: (0, 0, 0, 0, 0, 0, "KK", hello),
        2: (1, 0, 1, 0, 2, 3, "KDR", [("user", "Is it late?"), ("assistant", "It is nine.")]),
        3: (0, 1, 0, 0, 1, 4, "DD", []),
        4: (0, 0, 0, 1, 0, 2, "D", []),
        5: (0, 0, 0, 0, 0, 2, "RR", [("user", "Two. \n"), ("assistant", "One.\t")]),
        6: (0, 0, 0, 0, 0, 0, "", []),
    }
    assert repair_conversations(turns.where("false")).count() == 0


@pytest.mark.parametrize(("size", "largest"), [(6, 3), (6, 700), (3, 2**40), (1, 5)])
def test_nearest_vectors_equal_brute_force(spark, size, largest):
    draw = np.random.default_rng(size)
    rows = [(i, draw.integers(-largest, largest, size).tolist()) for i in range(900)]
    rows += [(900, [0] * size), (901, None), (902, [None] * size), (None, [1] * size), (903, []), (904, rows[3][1]), (7, rows[3][1])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumns({"block": F.lit(1), "score": F.lit("x")}).repartition(4)
    queries_of = df.where("vec_id % 50 = 0 OR vec_id > 899")
    got = {}
    for r in nearest(queries_of, df, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    usable = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    want = {}
    for q, a in usable:
        if q % 50 == 0 or q > 899:
            scores = sorted((-max(-2**63, min(2**63 - 1, sum(x * y for x, y in zip(a, b)))), i) for i, b in usable if i != q)
            want[q] = [(i, -s) for s, i in scores[:10]]
    assert got == want


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in nearest(df.where("vec_id = 0"), df, 10).collect()] == [(0, 1, 1, 11)]
    assert nearest(df, df.where("false"), 10).count() == 0 and nearest(df.where("false"), df, 10).count() == 0


def test_components_become_whole_numbers(spark):
    df = spark.createDataFrame([(1, [0.5, -0.0001]), (2, [float("nan")]), (3, [float("inf")]), (4, [None]), (5, None)], "vec_id long, embedding array<float>")
    assert [(r.vec_id, r.vector) for r in queries.whole_vectors(df).collect()] == [(1, [512, -1])]


@pytest.mark.parametrize(("job", "sql", "tables"), [
    (queries.filter_order_audit, ORDERS_SQL, ["documents", "labels"]), (queries.nearest_vectors, queries.NEAREST_SQL, ["embeddings"]),
])
def test_whole_tables_equal_sql(spark, data_dir, job, sql, tables):
    folder = os.path.join(data_dir, "sf0.01")
    known = duckdb.connect()
    for name in tables:
        known.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    want = known.sql(sql)
    got = job(spark, folder).select(want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(want.fetchall())
