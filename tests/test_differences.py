"""Digests, range hashes, values in force and interval joins against brute force on made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tierline.model import CUSTOMERS, ENTITY_EXTRACT, SCHEMAS
from tierline.operators.intervals import containing
from tierline.operators.sequence import last_known
from tierline.plans import differences
from tierline.sources.warehouse import Warehouse


@pytest.mark.parametrize(("differing", "cells"), [(0, 64), (40, 64), (400, 64)])
def test_digest_names_all_differences_or_compares_in_full(spark, monkeypatch, differing, cells):
    draw = random.Random(differing)
    shared = draw.sample(range(-500, 10**6), 3000)
    raw, staged = [(i, draw.choice([1, 1, 3])) for i in shared], [(i, draw.choice([1, 1, 2])) for i in shared if i % 9 or not differing]
    kept = {i for i, _ in staged}
    extra = [(10**9 + i, draw.choice([1, 2])) for i in range(differing)]
    if differing == 40:  # few enough to be named
        raw, staged, kept = [(i, 1) for i, _ in raw], [(i, 1) for i, _ in raw], {i for i, _ in raw}
        raw[0] = (raw[0][0], 2)
    rows = lambda ids: spark.createDataFrame([("t", i) for i, n in ids for _ in range(n)] + [("t", None)], "target_object string, entity_event_id long")
    answers = []
    whole = differences.peeled
    monkeypatch.setattr(differences, "peeled", lambda *a: answers.append(whole(*a)) or answers[-1])
    if not differing:
        staged = raw
    got = differences.differing_ids(Warehouse(spark, None), rows(raw), rows(staged + extra), cells).collect()
    want = {(i, "raw") for i, _ in raw if i not in kept and differing} | {(i, "staging") for i, _ in extra}
    assert {(r.entity_event_id, r.held_by) for r in got} == want and len(got) == len(want)
    assert answers == [] if not differing else (answers[0] is None) == (differing == 400)


def test_later_audits_read_only_what_was_appended(spark, tmp_path):
    day = dt.datetime(2026, 3, 1)
    event = lambda i, name="Vega": (1 + i // 50, i, i, day, "customer", f'{{"last_name": "{name}"}}')
    staged = lambda i, name="Vega": (1 + i // 50, i, i, None, name, None)
    wh = Warehouse(spark, None, str(tmp_path / "lasting"))
    add = lambda table, rows: wh.append(table, spark.createDataFrame(rows, SCHEMAS[table]))
    add(ENTITY_EXTRACT, [event(i) for i in range(300)])
    add(CUSTOMERS.table, [staged(i) for i in range(250)])
    found = lambda w: sorted((r.range_start, r.expected_rows, r.staged_rows) for r in differences.differing_ranges(w).collect())
    assert found(wh) == [(200, 100, 50)]
    assert differences.hash_new_segments(wh) == []
    add(CUSTOMERS.table, [staged(i) for i in range(250, 299)] + [staged(299, "VEGA"), staged(10**7)])
    add(ENTITY_EXTRACT, [event(10**8)])
    later = [wh.paths(t)[-1] for t in (ENTITY_EXTRACT, CUSTOMERS.table)]
    assert differences.hash_new_segments(wh) == later
    want = [(200, 100, 100), (10**7, 0, 1), (10**8, 1, 0)]
    assert found(wh) == want
    fresh = Warehouse(spark, None, str(tmp_path / "fresh"))
    for table in (ENTITY_EXTRACT, CUSTOMERS.table):
        fresh.append(table, wh.table(table))
    assert found(fresh) == want
    wh.replace(CUSTOMERS.table, spark.createDataFrame([staged(i) for i in [*range(300), 10**8]], SCHEMAS[CUSTOMERS.table]))
    assert found(wh) == []


def test_last_known_values_cross_partitions(spark):
    draw = random.Random(3)
    values = {(draw.choice([1, 1, 1, 2, 3]), draw.randrange(400)): draw.randrange(100) for _ in range(60)}
    rows = [(draw.choice([1, 1, 1, 1, 2, 4, None]), draw.choice([*range(400), None]), i) for i in range(800)]
    left = spark.createDataFrame(rows, "k long, s long, n long")
    right = spark.createDataFrame([(k, s, v) for (k, s), v in values.items()], "k long, s long, v long")
    for partitions in (1, 7, 60):
        got = {r.n: (r.v, r.known_s) for r in last_known(left, right, "k", "s", ["v"], partitions).collect()}
        for k, s, n in rows:
            at = max((t for j, t in values if s is not None and j == k and t <= s), default=None)
            assert got[n] == (values.get((k, at)), at)


def test_intervals_meet_each_point_inside_once(spark):
    draw = random.Random(4)
    spans = [(a, a + draw.choice([0, 1, 2, 7, 64, 300])) for a in (draw.randrange(500) for _ in range(80))]
    intervals = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(spans)], "i long, a long, b long")
    got = sorted((r.i, r.at) for r in containing(intervals, spark.range(900).select(F.col("id").alias("at")), "a", "b", "at", levels=12).collect())
    assert got == sorted((i, p) for i, (a, b) in enumerate(spans) for p in range(a, b))
