"""Catching up a backlog in instalments gives what one load gives, damaged deliveries included."""

import datetime as dt

import pytest

from tests.seed import ELEMENTS, delivery_rows
from tierline.model import BATCH_EXTRACT, ENTITY_EXTRACT, QUARANTINE_DELIVERIES, SCHEMAS
from tierline.plans import ingest
from tierline.plans.ingest import load_in_instalments, load_new_events
from tierline.sources.warehouse import Warehouse


def backlog():
    """The shop's deliveries under many batch ids; those above 100 are damaged on purpose, and one comes twice."""
    valid = [(b + 40 * k, at, text) for k in range(2) for b, at, text in delivery_rows()]
    broken = [(b, dt.datetime(2026, 4, 1), text) for b, text in ((101, None), (102, '{"batch_data": ['), (103, '{"batch_data": [1]}'), (None, "{}"), (-4, "{}"))]
    return [*valid, *broken, valid[1], (104, None, '{"batch_data": []}'), (130, None, valid[0][2])]


def landed(spark, folder):
    wh = Warehouse(spark, None, str(folder))
    wh.append(BATCH_EXTRACT, spark.createDataFrame(backlog(), SCHEMAS[BATCH_EXTRACT]))
    return wh


@pytest.mark.parametrize("instalment", [1, 2, 50])
def test_tables_equal_those_of_one_load(spark, tmp_path, instalment):
    once, parts = landed(spark, tmp_path / "once"), landed(spark, tmp_path / "parts")
    want, got = load_new_events(once).collect(), load_in_instalments(parts, instalment).collect()
    assert len(want) == 2 * sum(map(len, ELEMENTS.values())) + len(ELEMENTS[20]) + len(ELEMENTS[10])
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    for table in (ENTITY_EXTRACT, QUARANTINE_DELIVERIES):
        assert sorted(map(repr, parts.table(table).collect())) == sorted(map(repr, once.table(table).collect()))


def test_instalments_too_large_for_one_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "PARSE_BYTES", 400)
    monkeypatch.setattr(ingest, "SORT_BYTES", 700)
    once, parts = landed(spark, tmp_path / "once"), landed(spark, tmp_path / "parts")
    want, got = load_new_events(once).collect(), load_in_instalments(parts, 4).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_another_instalment_costs_few_jobs(spark, tmp_path):
    sc = spark.sparkContext

    def jobs(instalment):
        group = f"instalments of {instalment}"
        sc.setJobGroup(group, group)
        load_in_instalments(landed(spark, tmp_path / str(instalment)), instalment)
        return len(sc.statusTracker().getJobIdsForGroup(group))

    ids = len({b for b, *_ in backlog() if b and b > 0})
    try:
        assert jobs(1) - jobs(ids) <= 5 * (ids - 1)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
