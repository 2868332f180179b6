"""Fused per-rule measurements and audits against one plain computation per rule."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tierline.model import RECON_RULES
from tierline.operators.compare import compare_counts, verdict
from tierline.operators.rules import RULE_FIELDS, apply_rule_filter, apply_rule_join, collect_rules, group_rules
from tierline.plans.reconcile import (
    extra_target_rows,
    key_rules,
    reconcile_overview_all_rules,
    rule_source_rows,
    rule_tables,
)
from tierline.sources.warehouse import Warehouse


def one_rule_at_a_time(spark, root):
    wh = Warehouse(spark, root)
    rules = collect_rules(wh.table(RECON_RULES))
    tables = rule_tables(wh, rules)
    out = []
    for r in rules:
        if r.source_object not in tables:
            out.append((r.reference_id, None, None, None))
            continue
        src = apply_rule_filter(apply_rule_join(tables[r.source_object], r, tables), r)
        batches = (src.where(F.col("batch_id").isNotNull()).select("batch_id").distinct().count()
                   if "batch_id" in src.columns else None)
        values = (src.where(F.col(r.source_column).isNotNull()).count()
                  if r.source_column is not None and r.source_column in src.columns else None)
        out.append((r.reference_id, src.count(), batches, values))
    return Counter(out)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fused_counts_equal_per_rule_counts(spark, data_dir, scale):
    # The odd rule table repeats ids, has a NULL id, a NULL source column,
    # a blank filter and a lookup join.
    root = os.path.join(data_dir, scale)
    got = Counter(tuple(r) for r in rule_source_rows(spark, root).collect())
    assert got == one_rule_at_a_time(spark, root)


def all_rules_one_at_a_time(spark, root):
    wh = Warehouse(spark, root)
    rules = collect_rules(group_rules(wh.table(RECON_RULES), RULE_FIELDS + ("join_query",)))
    tables = rule_tables(wh, rules)
    out = []
    for r in rules:
        counts = compare_counts(apply_rule_filter(tables[r.source_object], r), tables[r.target_object],
                                r.source_column, r.target_column)
        out.extend(tuple(x) for x in counts.select(
            F.lit(r.reference_id).cast("bigint"), "raw_batch_id_count", "stg_batch_id_count",
            "raw_records_count", "stg_records_count",
            verdict(F.col("raw_records_count"), F.col("stg_records_count")),
        ).collect())
    return Counter(out)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fused_all_rule_audit_equals_per_rule_audit(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    got = Counter(tuple(r) for r in reconcile_overview_all_rules(spark, root).collect())
    assert got == all_rules_one_at_a_time(spark, root)


def extras_one_rule_at_a_time(spark, root):
    wh = Warehouse(spark, root)
    rules = key_rules(wh)
    tables = rule_tables(wh, rules)
    out = {}
    for i, r in enumerate(rules):
        source_keys = {x[0] for x in apply_rule_filter(tables[r.source_object], r)
                       .select(r.source_column).where(F.col(r.source_column).isNotNull()).collect()}
        copies = Counter(x[0] for x in tables[r.target_object].select(r.target_column)
                         .where(F.col(r.target_column).isNotNull()).collect())
        out[i] = sum(1 for k in copies if k not in source_keys) + sum(n - 1 for n in copies.values())
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fused_extra_target_rows_equal_per_rule_counts(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    wh = Warehouse(spark, root)
    got = {r["__rule"]: r["extra_target_rows"] for r in extra_target_rows(wh, key_rules(wh)).collect()}
    assert got == extras_one_rule_at_a_time(spark, root)
