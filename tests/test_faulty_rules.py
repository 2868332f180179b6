"""Audits run on when a rule names nothing or something unknown, and odd JSON texts are read as defined."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierline.functions import json as J
from tierline.model import CUSTOMERS, ENTITY_EXTRACT, PRODUCTS, RECON_DETAIL, RECON_RULES, SCHEMAS
from tierline.plans import reconcile


@pytest.fixture
def folder(spark, tmp_path):
    """Two customer events, one staged with another name, and a value rule among faulty ones."""
    def write(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")

    good = ["load", "raw", ENTITY_EXTRACT, "entity_json_data", None, "entity_type = 'customer'", "stg", CUSTOMERS.table, "lname"]
    faulty = [{3: None}, {3: "no_column"}, {7: None}, {7: "no_table"}, {8: None}, {8: "no_column"}]
    rules = [(i, *[change.get(k, v) for k, v in enumerate(good)]) for i, change in enumerate([{}, *faulty, {2: "no_table"}, {2: None}])]
    write(RECON_RULES, rules)
    write(ENTITY_EXTRACT, [(1, e, e, dt.datetime(2026, 3, 1), "customer", '{"last_name": "Vega"}') for e in (1, 2)])
    write(CUSTOMERS.table, [(1, 1, 1, None, "Vega", None), (1, 2, 2, None, "VEGA", None)])
    write(PRODUCTS.table, [])
    write(RECON_DETAIL, [])
    return str(tmp_path)


def test_value_audits_leave_faulty_rules_out(spark, folder):
    assert [tuple(r) for r in reconcile.batch_value_breakdown(spark, folder).collect()] == [(0, 1, CUSTOMERS.table, "lname", 2, 1)]
    (row,) = reconcile.value_audit_detail_run(spark, folder).collect()
    assert (row.audit_id, row.source_value, row.target_value) == (1, "Vega", "VEGA")


def test_a_null_count_matches_nothing(spark, folder):
    got = {r.reference_id: tuple(r)[1:] for r in reconcile.reconcile_overview_all_rules(spark, folder).collect()}
    no_source_column, no_target, no_target_column, no_source = (1, 1, None, 2, "Mismatch"), (1, None, 2, None, "Mismatch"), (1, 1, 2, None, "Mismatch"), (None, 1, None, 2, "Mismatch")
    assert got == {0: (1, 1, 2, 2, "Match")} | {
        1: no_source_column, 2: no_source_column, 3: no_target, 4: no_target, 5: no_target_column, 6: no_target_column, 7: no_source, 8: no_source}


def test_a_number_ends_before_a_line_break(spark):
    texts = spark.createDataFrame([("12",), ("12\n",), ("-3",), ("1 ",)], "t string")
    assert [tuple(r) for r in texts.select(J.strict_int(F.col("t")), J.int_error(F.col("t"))).collect()] == [
        (12, None), (None, "not_integer"), (-3, None), (None, "not_integer")]


def test_kinds_of_repeated_and_odd_members(spark):
    body = r'''{"a": 1, "a" : "x", "a": 2, "b": "{\"c\": 1}", "c": {"d": "e: \"f\""}, "g:h": [1, "i"], "j": 1.0, "k": -1e3, "l": true, "m": null, "n": "7", "": ""}'''
    rows = spark.createDataFrame([(body,), ("{}",), (None,)], "j string").select(F.explode(J.member_kinds(F.col("j"))).alias("m")).select("m.*")
    assert sorted(map(tuple, rows.collect())) == sorted([
        ("a", "integer"), ("a", "string"), ("b", "string"), ("c", "object"), ("g:h", "array"), ("j", "decimal"), ("k", "decimal"),
        ("l", "boolean"), ("m", "null"), ("n", "string"), ("", "string")])
