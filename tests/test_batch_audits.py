"""Per-batch audits and the renumbering of raw events, against brute force.

Rows are small and built here, with the odd cases mixed in: NULL batch ids on
both sides, NULL keys, keys staged twice, keys staged under another batch and
keys only the target holds.
"""

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pytest

from tierline.model import ENTITY_EXTRACT, SCHEMAS
from tierline.operators.compare import multiset_differences, per_batch_losses
from tierline.plans.ingest import renumber_entity_events

SIDE = "g STRING, batch_id BIGINT, k BIGINT"

SOURCE = [
    ("a", 1, 10), ("a", 1, 11), ("a", 1, None), ("a", 2, 12), ("a", 2, 12),
    ("a", None, 13), ("a", None, 14), ("b", 1, 10), ("b", 3, 30),
]
TARGET = [
    ("a", 1, 10), ("a", 1, 10), ("a", 5, 11), ("a", 2, 12),
    ("a", None, 13), ("a", None, 99), ("b", 3, None), ("b", 4, 40),
]


def brute_losses(source, target):
    keys = {(g, k) for g, _, k in target if k is not None}
    out = {}
    for g, b, k in source:
        row = out.setdefault((g, b), [0, 0, 0])
        row[0] += k is not None
        row[2] += (g, k) not in keys
    for g, b, k in target:
        out.setdefault((g, b), [0, 0, 0])[1] += k is not None
    return {key: tuple(v) for key, v in out.items()}


def brute_differences(source, target):
    per = {}
    for rows, side in ((source, 0), (target, 1)):
        for g, b, k in rows:
            if k is not None:
                per.setdefault((g, b), (Counter(), Counter()))[side][k] += 1
    out = {}
    for key, (s, t) in per.items():
        missing, extra = sum((s - t).values()), sum((t - s).values())
        if missing or extra:
            out[key] = (missing, extra)
    return out


def _losses(spark, source, target):
    got = per_batch_losses(spark.createDataFrame(source, SIDE), spark.createDataFrame(target, SIDE), "k", "g")
    return {(r["g"], r["batch_id"]): (r["raw_records"], r["stg_records"], r["missing"]) for r in got.collect()}


def _differences(spark, source, target):
    got = multiset_differences(spark.createDataFrame(source, SIDE), spark.createDataFrame(target, SIDE), "k", "g")
    return {(r["g"], r["batch_id"]): (r["missing_in_target"], r["extra_in_target"]) for r in got.collect()}


def test_losses_by_batch(spark):
    got = _losses(spark, SOURCE, TARGET)
    assert got == brute_losses(SOURCE, TARGET)
    # Staged under batch 5 instead of 1: counted in neither side's batch, yet not lost.
    assert got[("a", 1)] == (2, 2, 1)
    assert got[("a", 5)] == (0, 1, 0)
    # NULL batch ids are one group on both sides.
    assert got[("a", None)] == (2, 2, 1)
    # Key 10 of audit "b" is not matched by key 10 of audit "a".
    assert got[("b", 1)] == (1, 0, 1)


def test_differences_by_batch(spark):
    got = _differences(spark, SOURCE, TARGET)
    assert got == brute_differences(SOURCE, TARGET)
    # Equal counts, different multisets: {10, 11} against {10, 10}.
    assert got[("a", 1)] == (1, 1)
    # The two copies of 12 in the source meet one staged copy.
    assert got[("a", 2)] == (1, 0)
    assert ("b", 3) in got and ("b", 4) in got


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_sides_match_brute_force(spark, seed):
    rnd = random.Random(seed)

    def rows(n):
        return [
            (rnd.choice("ab"), rnd.choice([None, 1, 2, 3]), rnd.choice([None] + list(range(8))))
            for _ in range(n)
        ]

    source, target = rows(120), rows(90)
    assert _losses(spark, source, target) == brute_losses(source, target)
    assert _differences(spark, source, target) == brute_differences(source, target)


def test_renumbering_is_gap_free_in_load_order(spark):
    t1, t2 = "2026-01-05 08:00:00", "2026-02-01 00:00:00"
    rows = [
        (2, 7, 5, t1, "customer", '{"a": 1}'),
        (2, 7, 5, t1, "customer", '{"a": 1}'),
        (1, 9, None, t2, "product", None),
        (1, 3, 4, None, None, '{"b": 2}'),
        (1, 2, 4, None, "customer", '{"b": 2}'),
        (1, 2, 4, None, "Customer", '{"b": 2}'),
        (3, 1, 1, t1, "product", "{}"),
    ] + [(4, 100 + i % 3, 777, t2, "product", '{"x": 0}') for i in range(60)]
    frame = spark.createDataFrame(
        [(b, e, i, None if t is None else dt.datetime.fromisoformat(t), ty, j)
         for b, e, i, t, ty, j in rows],
        SCHEMAS[ENTITY_EXTRACT],
    ).repartition(5)
    root = tempfile.mkdtemp(prefix="renumber-")
    frame.write.parquet(os.path.join(root, f"{ENTITY_EXTRACT}.parquet"))

    got = sorted((r["new_event_id"], r["old_event_id"]) for r in renumber_entity_events(spark, root).collect())
    assert [n for n, _ in got] == list(range(1, len(rows) + 1))

    def nulls_first(v):
        return (v is not None, v if v is not None else 0)

    def order(r):
        b, e, i, t, ty, j = r
        return (nulls_first(b), nulls_first(t), nulls_first(i), nulls_first(e), nulls_first(ty), nulls_first(j))

    expected = [r[1] for r in sorted(rows, key=order)]
    assert [old for _, old in got] == expected


@pytest.mark.parametrize("partitions", [1, 4])
def test_max_before_matches_brute_force(spark, partitions):
    from tierline.operators.sequence import max_before

    rnd = random.Random(partitions)
    # Ties on the order, NULL orders and values, and one order value shared by many rows.
    rows = [(rnd.choice([None] + list(range(30))), rnd.choice([None] + list(range(100)))) for _ in range(300)]
    rows += [(7, 5)] * 200
    df = spark.createDataFrame(rows, "o INT, v INT").repartition(3)
    got = Counter((r["o"], r["v"], r["h"]) for r in max_before(df, "o", "v", "h", partitions=partitions).collect())

    def brute(o):
        if o is None:
            return None
        earlier = [v for oo, v in rows if oo is not None and oo < o and v is not None]
        return max(earlier) if earlier else None

    assert got == Counter((o, v, brute(o)) for o, v in rows)
