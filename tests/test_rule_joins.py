"""Lookup joins of audit rules keep each source row once."""

import os

import duckdb
import pytest

from tierline.operators.rules import Rule, apply_rule_join
from tierline.plans import reconcile


@pytest.mark.parametrize(("join", "condition", "kept"), [
    ("LEFT SEMI JOIN b ON b.k = src.k", None, [1, 1, 2]),
    ("LEFT ANTI JOIN b ON b.k = src.k", "k > 5", [3]),  # the caller filters
    ("JOIN b ON b.k = src.k", None, [1, 1, 2]),
    ("INNER JOIN b ON b.k = src.k", "b.v = 'x'", [1, 1]),
    ("LEFT JOIN b ON b.k = src.k", None, [1, 1, 2, 3]),
    ("LEFT JOIN b ON b.k = src.k", "b.k IS NULL", [3]),
    ("JOIN b ON b.k = src.k JOIN c ON c.v = b.v", None, [1, 1]),
])
def test_source_rows_are_kept_once(spark, join, condition, kept):
    tables = {
        "b": spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (2, "z")], "k int, v string"),
        "c": spark.createDataFrame([("x",), ("y",)], "v string"),
    }
    source = spark.createDataFrame([(1,), (1,), (2,), (3,)], "k int")
    rule = Rule(1, None, None, "s", "k", join, condition, None, "b", "k")
    before = spark.catalog.listTables()
    assert sorted(r.k for r in apply_rule_join(source, rule, tables).collect()) == kept
    assert spark.catalog.listTables() == before


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_landed_and_archived_events_are_audited_apart(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    read = lambda name: f"read_parquet('{root}/{name}.parquet')"
    expected = []
    for i, (kind, table, ident, landed) in enumerate([("customer", "stg_customers", "customer_id", "IN"), ("product", "stg_products", "product_id", "NOT IN")], 1):
        ids = f"(SELECT batch_id FROM {read('batch_extract')} WHERE batch_id IS NOT NULL)"
        keys = f"(SELECT entity_event_id FROM {read(table)} WHERE entity_event_id IS NOT NULL)"
        expected.append((i, *duckdb.sql(f"""
            SELECT count(DISTINCT entity_id), (SELECT count(DISTINCT {ident}) FROM {read(table)}), count(entity_event_id),
                   (SELECT count(entity_event_id) FROM {read(table)}), count(*) FILTER (WHERE coalesce(entity_event_id NOT IN {keys}, true))
            FROM {read("entity_extract")} WHERE entity_type = '{kind}' AND coalesce(batch_id {landed} {ids}, {i == 2})""").fetchall()[0]))
    assert sorted(map(tuple, reconcile.audit_landed_and_archived_events(spark, root).collect())) == expected
