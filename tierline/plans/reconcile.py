"""Rule-driven reconciliation between layers.

The rule table maps a source column (after an optional stored filter and
lookup join) to a target column. Key rules (`source_column` =
`entity_event_id`) drive two audits:

* the overview compares distinct batch counts and key counts per rule;
* the detail lists every filtered source row whose key has no equal value in
  the target (a left anti join).

Value rules compare mapped columns of rows present on both sides. Each audit
run is stamped with the next job id, and its rows continue the stored audit id
sequence. Rules are few, so they are brought to the driver; every rule then
becomes a lazily built plan over the audited tables, and all rules of one run
are unioned into one DataFrame that is written in one append.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions import json as J
from tierline.functions.rows import literal_rows
from tierline.model import (
    BATCH_EXTRACT,
    ENTITY_EXTRACT,
    KEY_COLUMN,
    MATCH,
    MISMATCH,
    MISSING_IN_TARGET,
    PRODUCTS,
    CUSTOMERS,
    RECON_DETAIL,
    RECON_OVERVIEW,
    RECON_RULES,
    SCHEMAS,
    STAGE_SPECS,
    VALUE_MISMATCH,
    member_for_column,
)
from tierline.operators.compare import (
    compare_counts,
    counts_per_condition,
    missing_in_target,
    multiset_differences,
    per_batch_losses,
    verdict,
)
from tierline.operators.incremental import high_water_marks
from tierline.operators.numbering import assign_ids
from tierline.operators.routing import route_by_type
from tierline.operators.rules import (
    RULE_FIELDS,
    Rule,
    apply_rule_filter,
    apply_rule_join,
    collect_rules,
    group_rules,
    select_key_rules,
)
from tierline.sources.warehouse import Warehouse

OVERVIEW_COLUMNS = [f.name for f in SCHEMAS[RECON_OVERVIEW].fields if f.name != "created_date"]
RULE_NOTE = "rule_position"
DETAIL_COLUMNS = [f.name for f in SCHEMAS[RECON_DETAIL].fields if f.name != "created_date"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _qualified(schema: str | None, obj: str | None) -> Column:
    # `concat` propagates NULL, as string concatenation does in SQL.
    return F.concat(F.lit(schema).cast("string"), F.lit("."), F.lit(obj).cast("string"))


def rule_tables(wh: Warehouse, rules: list[Rule]) -> dict[str, DataFrame]:
    """The tables the rules name: their sides, and lookups named in their joins."""
    available = wh.available_tables()
    names = {r.source_object for r in rules} | {r.target_object for r in rules}
    for r in rules:
        if r.has_join:
            names |= {n for n in available if re.search(rf"\b{re.escape(n)}\b", r.join_query)}
    return {n: wh.table(n) for n in available if n in names}


def key_rules(wh: Warehouse, with_join: bool = False) -> list[Rule]:
    """The distinct key rules, each with the smallest reference_id of its group."""
    grouped = select_key_rules(wh.table(RECON_RULES), KEY_COLUMN, with_join)
    if not with_join:
        grouped = grouped.withColumn("join_query", F.lit(None).cast("string"))
    return collect_rules(grouped)


# -- overview ----------------------------------------------------------------


def overview_counts(wh: Warehouse, rules: list[Rule], use_join: bool = False) -> DataFrame:
    """Per rule: the eight count columns plus the rule's labels and reference_id.

    Rules are grouped by the table they read: every rule over one source
    (after its optional lookup join) is counted in one pass with its filter as
    a condition, and every rule over one target table in another pass, so a
    run scans each audited table once however many rules it has. A side whose
    table is NULL or unknown has NULL counts, and one whose column is NULL or
    not in its table has no key count.
    """
    tables = rule_tables(wh, rules)
    if not rules:
        return literal_rows(wh.spark, [], "__rule BIGINT, reference_id BIGINT").join(
            literal_rows(wh.spark, [], SCHEMAS[RECON_OVERVIEW]).drop("created_date", "audit_id", "audit_job_id"),
            how="cross",
        )
    # Rules are tagged by their position in the list (reference_id order):
    # a reference_id may be NULL.
    sources: dict[tuple, list[tuple[int, Rule]]] = {}
    targets: dict[str, list[tuple[int, Rule]]] = {}
    for i, r in enumerate(rules):
        sources.setdefault(r.joined_source if use_join else (r.source_object,), []).append((i, r))
        targets.setdefault(r.target_object, []).append((i, r))

    def side(df: DataFrame | None, specs, prefix: str) -> DataFrame:
        if df is None:
            counts = literal_rows(wh.spark, [(i, None, None) for i, _, _ in specs], "id BIGINT, batch_count BIGINT, key_count BIGINT")
            known = []
        else:
            present = {c.lower() for c in df.columns}
            specs = [(i, p, k if k is not None and k.lower() in present else None) for i, p, k in specs]
            counts = counts_per_condition(df, specs, "batch_id" if "batch_id" in present else None)
            known = [i for i, _, k in specs if k is not None]
        return counts.select(
            F.col("id").alias("__rule"),
            F.col("batch_count").alias(f"{prefix}_batch_id_count"),
            F.when(F.col("id").isin(known), F.col("key_count")).alias(f"{prefix}_records_count"),
        )

    raw = []
    for (name, *_), rs in sources.items():
        df = tables.get(name)
        if use_join and df is not None:
            df = apply_rule_join(df, rs[0][1], tables)
        own = lambda r: r.source_filter if use_join else F.expr(r.filter_query) if r.has_filter else None
        raw.append(side(df, [(i, own(r), r.source_column) for i, r in rs], "raw"))
    stg = [side(tables.get(name), [(i, None, r.target_column) for i, r in rs], "stg") for name, rs in targets.items()]
    labels = literal_rows(
        wh.spark,
        [(i, r.reference_id, r.load_phase,
          None if r.source_schema is None or r.source_object is None else f"{r.source_schema}.{r.source_object}",
          r.source_column,
          None if r.target_schema is None or r.target_object is None else f"{r.target_schema}.{r.target_object}",
          r.target_column) for i, r in enumerate(rules)],
        "__rule BIGINT, reference_id BIGINT, load_phase STRING, source_object STRING, source_column STRING, "
        "target_object STRING, target_column STRING",
    )
    both = labels.join(_union(raw), "__rule").join(_union(stg), "__rule")
    return both.select(
        "__rule", "reference_id", "load_phase", "source_object", "source_column", "target_object", "target_column",
        "raw_batch_id_count", "stg_batch_id_count",
        verdict(F.col("raw_batch_id_count"), F.col("stg_batch_id_count")).alias("batch_id_audit_result"),
        (F.col("raw_batch_id_count") - F.col("stg_batch_id_count")).alias("batch_id_audit_difference"),
        "raw_records_count", "stg_records_count",
        verdict(F.col("raw_records_count"), F.col("stg_records_count")).alias("records_audit_result"),
        (F.col("raw_records_count") - F.col("stg_records_count")).alias("records_audit_difference"),
    )


def overview_run(wh: Warehouse, job_id: int | None = None) -> DataFrame:
    """This run's overview rows (without created_date), numbered after the history."""
    rules = key_rules(wh)
    marks = high_water_marks(wh.table(RECON_OVERVIEW), "audit_id", "audit_job_id")
    job = job_id if job_id is not None else marks["audit_job_id"] + 1
    counts = overview_counts(wh, rules)
    # Rules are few and already ordered by reference_id on the driver.
    id_col = (F.lit(marks["audit_id"] + 1) + F.col("__rule")).cast("bigint")
    return counts.select(id_col.alias("audit_id"), F.lit(job).cast("bigint").alias("audit_job_id"), *OVERVIEW_COLUMNS[2:], "reference_id")


def append_overview(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Append overview rows by column name; created_date takes the append time."""
    return wh.append(RECON_OVERVIEW, rows.drop("reference_id"))


# -- detail ------------------------------------------------------------------


def lost_rows(wh: Warehouse, rules: list[Rule]) -> DataFrame:
    """Every filtered source row of each key rule whose key is not in the target.

    Rules that compare the same source key with the same target key share one
    anti join: each source row is tagged with the rules whose filter it
    passes (one output row per passing rule), and the tagged rows meet the
    target's distinct keys once.
    """
    tables = rule_tables(wh, rules)
    # Rules are tagged by their position in the list: a reference_id may be NULL.
    position = {id(r): i for i, r in enumerate(rules)}
    groups: dict[tuple, list[Rule]] = {}
    for r in rules:
        groups.setdefault((r.source_object, r.source_column, r.target_object, r.target_column), []).append(r)
    frames = []
    for (src_name, src_col, tgt_name, tgt_col), rs in groups.items():
        source = tables[src_name]
        passing = F.filter(
            F.array(*[
                F.when(F.coalesce(F.expr(r.filter_query), F.lit(False)) if r.has_filter else F.lit(True),
                       F.lit(position[id(r)]).cast("bigint"))
                for r in rs
            ]),
            lambda x: x.isNotNull(),
        )
        batch = F.col("batch_id") if "batch_id" in source.columns else F.lit(None)
        tagged = source.select(
            batch.cast("bigint").alias("batch_id"), F.col(src_col).alias("__src"), F.explode(passing).alias("__rule")
        )
        lost = missing_in_target(tagged, tables[tgt_name], "__src", tgt_col)
        phase = F.lit(None).cast("string")
        ref = F.lit(None).cast("bigint")
        for r in rs:
            here = F.col("__rule") == F.lit(position[id(r)])
            phase = F.when(here, F.lit(r.load_phase)).otherwise(phase)
            ref = F.when(here, F.lit(r.reference_id).cast("bigint")).otherwise(ref)
        frames.append(
            lost.select(
                "__rule",
                ref.alias("reference_id"),
                phase.alias("load_phase"),
                "batch_id",
                F.lit(src_name).cast("string").alias("source_object"),
                F.lit(src_col).cast("string").alias("source_column"),
                F.col("__src").cast("string").alias("source_value"),
                F.lit(tgt_name).cast("string").alias("target_object"),
                F.lit(tgt_col).cast("string").alias("target_column"),
                F.lit(None).cast("string").alias("target_value"),
                F.lit(MISSING_IN_TARGET).alias("audit_result"),
                F.col("__src").try_cast("decimal(38,0)").alias("__key"),
            )
        )
    if not frames:
        empty = literal_rows(wh.spark, [], SCHEMAS[RECON_DETAIL]).drop("created_date", "audit_id", "audit_job_id")
        return (empty.withColumn("reference_id", F.lit(None).cast("bigint")).withColumn("__rule", F.lit(None).cast("bigint"))
                .withColumn("__key", F.lit(None).cast("decimal(38,0)")))
    return _union(frames)


def detail_run(wh: Warehouse, job_id: int | None = None) -> DataFrame:
    """This run's detail rows, numbered by reference_id, batch_id and key (NULLs first)."""
    rules = key_rules(wh)
    marks = high_water_marks(wh.table(RECON_DETAIL), "audit_id", "audit_job_id")
    job = job_id if job_id is not None else marks["audit_job_id"] + 1
    lost = lost_rows(wh, rules)
    numbered = assign_ids(lost, ["__rule", "batch_id", "__key", "source_value"], marks["audit_id"], "audit_id")
    return numbered.select(
        "audit_id", F.lit(job).cast("bigint").alias("audit_job_id"), *DETAIL_COLUMNS[2:], "reference_id", F.col("__rule").alias(RULE_NOTE)
    )


def append_detail(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Append detail rows; the position of each row's rule is noted beside it."""
    return wh.append(RECON_DETAIL, rows.drop("reference_id"), notes=(RULE_NOTE,))


# -- values ------------------------------------------------------------------


def value_rules(wh: Warehouse) -> list[Rule]:
    rules = wh.table(RECON_RULES).where(
        (F.col("source_object") == F.lit(ENTITY_EXTRACT)) & (F.col("source_column") != F.lit(KEY_COLUMN))
    )
    return collect_rules(rules)


def _source_value(r: Rule, texts: Column) -> tuple[Column, Column, Column] | None:
    """(source text, source value in the target's type, convertible) for a value rule."""
    if r.source_column == "entity_json_data":
        f = member_for_column(r.target_object, r.target_column)
        if f is None:
            return None
        text = texts.getField(f.member)
        if f.integer:
            return text, J.strict_int(text), text.isNull() | J.strict_int(text).isNotNull()
        return text, text, F.lit(True)
    col = F.col(f"s.{r.source_column}")
    return col.cast("string"), col, F.lit(True)


def compared_pairs(wh: Warehouse, rules: list[Rule], chosen: Column | None = None) -> DataFrame:
    """One row per (value rule, source-target pair joined on entity_event_id).

    Rules that share a source filter and target share one join: the rules'
    comparisons become an array of structs that is inlined after the join, so
    a table pair is joined once however many columns are compared. A rule that
    names a NULL or unknown table or column compares nothing. `chosen` may pick
    events by their id, on both sides before the join.
    """
    chosen = F.lit(True) if chosen is None else chosen
    source_all = wh.table(ENTITY_EXTRACT).where(chosen)
    known = {r.target_object for r in rules if r.target_object in SCHEMAS or r.target_object is not None and wh.exists(r.target_object)}
    groups: dict[tuple, list[tuple[int, Rule]]] = {}
    for i, r in enumerate(rules):
        if r.target_object not in known or r.source_column not in source_all.columns:
            continue
        groups.setdefault((r.source_object, r.filter_query if r.has_filter else None, r.target_object), []).append((i, r))
    frames = []
    for (src_name, _, tgt_name), rs in groups.items():
        target = wh.table(tgt_name).where(chosen)
        source = apply_rule_filter(source_all, rs[0][1]).alias("s")
        members = sorted({f.member for spec in STAGE_SPECS for f in spec.fields})
        source = source.withColumn("__texts", J.scalar_texts(F.col("entity_json_data"), members)).alias("s")
        pairs = source.join(target.alias("t"), F.col(f"s.{KEY_COLUMN}") == F.col(f"t.{KEY_COLUMN}"))
        checks = []
        for i, r in rs:
            if r.target_column not in target.columns:
                continue
            sv = _source_value(r, F.col("s.__texts"))
            if sv is None:
                continue
            s_text, s_val, ok = sv
            t_col = F.col(f"t.{r.target_column}")
            t_type = target.schema[r.target_column].dataType
            typed = s_val.try_cast(t_type)
            differs = ~ok | (s_val.isNotNull() & typed.isNull()) | ~typed.eqNullSafe(t_col)
            checks.append(
                F.struct(
                    F.lit(i).alias("rule"),
                    F.lit(r.reference_id).cast("bigint").alias("reference_id"),
                    F.lit(r.target_column).alias("target_column"),
                    s_text.cast("string").alias("source_value"),
                    t_col.cast("string").alias("target_value"),
                    differs.alias("differs"),
                )
            )
        if not checks:
            continue
        frames.append(
            pairs.select(
                F.col(f"s.batch_id").alias("batch_id"),
                F.col(f"s.{KEY_COLUMN}").alias("entity_event_id"),
                F.lit(tgt_name).alias("target_object"),
                F.inline(F.array(*checks)),
            )
        )
    if not frames:
        return literal_rows(
            wh.spark,
            [], "batch_id BIGINT, entity_event_id BIGINT, target_object STRING, rule INT, reference_id BIGINT, "
                "target_column STRING, source_value STRING, target_value STRING, differs BOOLEAN"
        )
    return _union(frames)


def value_mismatches(wh: Warehouse) -> DataFrame:
    pairs = compared_pairs(wh, value_rules(wh))
    return pairs.where("differs").select(
        "reference_id", "batch_id", "entity_event_id", "target_object", "target_column",
        "source_value", "target_value", F.lit(VALUE_MISMATCH).alias("audit_result"),
    )


def stamp_run(results: DataFrame, history: DataFrame, order: list[str]) -> DataFrame:
    """One job id for the run and consecutive audit ids continuing the history."""
    marks = high_water_marks(history, "audit_id", "audit_job_id")
    return assign_ids(results, order, marks["audit_id"], "audit_id").withColumn(
        "audit_job_id", F.lit(marks["audit_job_id"] + 1).cast("bigint")
    )


# -- jobs over a folder of tables -------------------------------------------


def reconcile_overview(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Count audit per distinct key rule, appended to recon_overview as one new run."""
    wh = Warehouse(spark, root, work)
    rows = overview_run(wh)
    return append_overview(wh, rows).select(*OVERVIEW_COLUMNS)


def reconcile_detail(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every lost source row per distinct key rule, appended to recon_detail as one run."""
    wh = Warehouse(spark, root, work)
    return append_detail(wh, detail_run(wh)).select(*DETAIL_COLUMNS)


def reconcile_values(spark: SparkSession, root: str) -> DataFrame:
    """One row per value rule and source-target pair whose mapped values differ."""
    return value_mismatches(Warehouse(spark, root))


def value_mismatch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per value rule: pairs compared, pairs that differ, and their ratio."""
    wh = Warehouse(spark, root)
    rules = value_rules(wh)
    agg = compared_pairs(wh, rules).groupBy("rule").agg(
        F.count(F.lit(1)).alias("compared_pairs"), F.count(F.when(F.col("differs"), 1)).alias("mismatches")
    )
    listed = literal_rows(
        spark,
        [(i, r.reference_id, r.target_column) for i, r in enumerate(rules)], "rule INT, reference_id BIGINT, target_column STRING"
    )
    return listed.join(agg, "rule", "left").select(
        "reference_id",
        "target_column",
        F.coalesce("compared_pairs", F.lit(0)).cast("bigint").alias("compared_pairs"),
        F.coalesce("mismatches", F.lit(0)).cast("bigint").alias("mismatches"),
        (F.col("mismatches") / F.col("compared_pairs")).cast("double").alias("mismatch_rate"),
    )


def batch_value_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Per value rule and batch: pairs compared and pairs that differ, to show which deliveries carried corrupted values."""
    wh = Warehouse(spark, root)
    counts = compared_pairs(wh, value_rules(wh)).groupBy("rule", "reference_id", "batch_id", "target_object", "target_column").agg(
        F.count(F.lit(1)).alias("compared_pairs"), F.count(F.when(F.col("differs"), 1)).alias("mismatches")
    )
    return counts.drop("rule")


def value_audit_run(wh: Warehouse) -> DataFrame:
    """Every value mismatch as a row of the detail audit history, stamped as its next run."""
    rules = value_rules(wh)
    named = literal_rows(
        wh.spark, [(i, r.load_phase, r.source_object, r.source_column) for i, r in enumerate(rules)],
        "rule INT, load_phase STRING, source_object STRING, source_column STRING",
    )
    found = compared_pairs(wh, rules).where("differs").join(named, "rule").withColumn("audit_result", F.lit(VALUE_MISMATCH))
    order = ["reference_id", "batch_id", KEY_COLUMN, "source_value", "target_value", "target_object", "target_column", "source_column", "load_phase"]
    return stamp_run(found, wh.table(RECON_DETAIL), order).select(*DETAIL_COLUMNS)


def value_audit_detail_run(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Append all value mismatches to the detail audit history as one run; returns the appended rows."""
    wh = Warehouse(spark, root, work)
    return wh.append(RECON_DETAIL, value_audit_run(wh)).select(*DETAIL_COLUMNS)


def stamp_audit_run(spark: SparkSession, root: str) -> DataFrame:
    """Stamp this run's value mismatches as one detail audit run."""
    wh = Warehouse(spark, root)
    stamped = stamp_run(
        value_mismatches(wh), wh.table(RECON_DETAIL),
        ["reference_id", "batch_id", "entity_event_id", "source_value", "target_value"],
    )
    return stamped.select("audit_id", "audit_job_id", "reference_id", "entity_event_id")


def append_audit_rows(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Append one overview run to the history and return the whole table."""
    wh = Warehouse(spark, root, work)
    append_overview(wh, overview_run(wh))
    return wh.table(RECON_OVERVIEW)


def select_key_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """The key rules that drive both audits, one per distinct definition."""
    return select_key_rules(Warehouse(spark, root).table(RECON_RULES))


def compare_batch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct batch counts of customer events against staged customers."""
    wh = Warehouse(spark, root)
    source = route_by_type(wh.table(ENTITY_EXTRACT), CUSTOMERS.entity_type)
    return compare_counts(source, wh.table(CUSTOMERS.table), "batch_id", "batch_id").select(
        "raw_batch_id_count", "stg_batch_id_count", "batch_id_audit_result", "batch_id_audit_difference"
    )


def compare_record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Key counts of product events against staged products, duplicates counted."""
    wh = Warehouse(spark, root)
    source = route_by_type(wh.table(ENTITY_EXTRACT), PRODUCTS.entity_type)
    return compare_counts(source, wh.table(PRODUCTS.table), KEY_COLUMN, KEY_COLUMN).select(
        "raw_records_count", "stg_records_count", "records_audit_result", "records_audit_difference"
    )


def missing_in_target_job(spark: SparkSession, root: str) -> DataFrame:
    """Product events whose event id is in no staged product row."""
    wh = Warehouse(spark, root)
    source = route_by_type(wh.table(ENTITY_EXTRACT), PRODUCTS.entity_type)
    return missing_in_target(source, wh.table(PRODUCTS.table), KEY_COLUMN, KEY_COLUMN).select(
        "batch_id", "entity_event_id", "entity_id"
    )


def staging_audit_sides(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Both staging audits as one tagged source and one tagged target.

    Raw events of type exactly 'customer' or 'product' are tagged with their
    staging table in `target_object`, and so is every row of both staging
    tables. One scan of the raw layer (its type filter pushed to the Parquet
    reader) then serves both audits.
    """
    events = wh.table(ENTITY_EXTRACT)
    route = None
    for spec in STAGE_SPECS:
        hit = F.col("entity_type") == F.lit(spec.entity_type)
        route = F.when(hit, F.lit(spec.table)) if route is None else route.when(hit, F.lit(spec.table))
    source = events.where(F.col("entity_type").isin([s.entity_type for s in STAGE_SPECS])).select(
        route.alias("target_object"), "batch_id", KEY_COLUMN
    )
    target = _union([
        wh.table(spec.table).select(F.lit(spec.table).alias("target_object"), "batch_id", KEY_COLUMN)
        for spec in STAGE_SPECS
    ])
    return source, target


def batch_loss_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Customer and product key audits per batch: keys on each side and rows lost.

    One row per (staging table, batch id) seen on either side, NULL batch ids
    as one group. `missing` counts the batch's raw rows whose event id is in
    no row of the whole staging table, so a row staged under another batch id
    is not lost.
    """
    source, target = staging_audit_sides(Warehouse(spark, root))
    rows = per_batch_losses(source, target, KEY_COLUMN, "target_object")
    return rows.select(
        "target_object",
        "batch_id",
        "raw_records",
        "stg_records",
        "missing",
        verdict(F.col("raw_records"), F.col("stg_records")).alias("records_audit_result"),
    )


def batch_fingerprint_diff(spark: SparkSession, root: str) -> DataFrame:
    """Batches whose multiset of event ids differs between raw and staging.

    Catches what equal counts hide: a lost row offset by a duplicated one, or
    an event staged under the wrong batch id.
    """
    source, target = staging_audit_sides(Warehouse(spark, root))
    return multiset_differences(source, target, KEY_COLUMN, "target_object").select(
        "target_object", "batch_id", "missing_in_target", "extra_in_target"
    )


def _detail_per_rule(detail: DataFrame) -> DataFrame:
    return detail.groupBy("__rule").agg(
        F.count(F.lit(1)).alias("detail_rows"), F.count_distinct("batch_id").alias("lost_batches")
    )


def extra_target_rows(wh: Warehouse, rules: list[Rule]) -> DataFrame:
    """Per key rule: target rows its detail audit never reports, as (__rule, extra_target_rows).

    These are the non-NULL target keys equal to no filtered source key plus
    the surplus copies of keys held more than once, which together are the
    target's non-NULL keys minus its distinct keys that the filtered source
    also holds. Rules comparing the same columns of the same two tables share
    one pass: each source row is tagged with the rules whose filter it passes,
    the distinct (rule, key) pairs meet the target's distinct keys in one semi
    join, and the matches are counted per rule.
    """
    spark = wh.spark
    tables = rule_tables(wh, rules)
    groups: dict[tuple, list[int]] = {}
    for i, r in enumerate(rules):
        groups.setdefault((r.source_object, r.source_column, r.target_object, r.target_column), []).append(i)
    frames = []
    for (src_name, src_col, tgt_name, tgt_col), members in groups.items():
        passing = F.filter(
            F.array(*[
                F.when(F.coalesce(F.expr(rules[i].filter_query), F.lit(False)) if rules[i].has_filter else F.lit(True),
                       F.lit(i).cast("bigint"))
                for i in members
            ]),
            lambda x: x.isNotNull(),
        )
        tagged = (
            tables[src_name].select(F.col(src_col).alias("k"), F.explode(passing).alias("__rule"))
            .where(F.col("k").isNotNull())
            .distinct()
        )
        target_keys = tables[tgt_name].select(F.col(tgt_col).alias("k")).where(F.col("k").isNotNull())
        matched = (
            tagged.join(target_keys.distinct(), "k", "left_semi")
            .groupBy("__rule")
            .agg(F.count(F.lit(1)).alias("__matched"))
        )
        total = target_keys.agg(F.count(F.lit(1)).alias("__total"))
        listed = literal_rows(spark, [(i,) for i in members], "__rule BIGINT")
        frames.append(
            listed.crossJoin(total).join(matched, "__rule", "left").select(
                "__rule",
                (F.col("__total") - F.coalesce(F.col("__matched"), F.lit(0))).cast("bigint").alias("extra_target_rows"),
            )
        )
    return _union(frames) if frames else literal_rows(spark, [], "__rule BIGINT, extra_target_rows BIGINT")


def audit_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Does each key rule's record difference equal its number of lost rows?

    The difference also moves with extra target rows: keys the filtered
    source lacks, and surplus copies of keys held more than once.
    """
    wh = Warehouse(spark, root)
    rules = key_rules(wh)
    overview = overview_counts(wh, rules).select("__rule", "reference_id", "records_audit_difference")
    detail = _detail_per_rule(lost_rows(wh, rules))
    extra = extra_target_rows(wh, rules)
    return (
        overview.join(detail, "__rule", "left")
        .join(extra, "__rule", "left")
        .select(
            "reference_id",
            "records_audit_difference",
            F.coalesce("detail_rows", F.lit(0)).cast("bigint").alias("detail_rows"),
            "extra_target_rows",
            F.coalesce(F.col("records_audit_difference") == F.coalesce("detail_rows", F.lit(0)), F.lit(False)).alias("consistent"),
        )
    )


def publish_audit_report(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Audit both ways, append both runs to history, and publish a per-rule report as CSV.

    The report goes to `report_dir` (default: a fresh folder in the run's
    work folder) as one CSV file with a header; an existing folder is never
    overwritten. The report holds one row per key rule, so one file is small.
    """
    wh = Warehouse(spark, root)
    rules = key_rules(wh)
    overview_rows = overview_run(wh)
    written = append_overview(wh, overview_rows)
    job = high_water_marks(append_detail(wh, detail_run(wh)), "audit_job_id")["audit_job_id"]
    marks_first = written.agg(F.min("audit_id")).first()[0]
    labels = literal_rows(
        spark,
        [(i, r.reference_id, r.target_object, r.filter_query) for i, r in enumerate(rules)],
        "__rule BIGINT, reference_id BIGINT, target_object STRING, filter_query STRING",
    )
    verdicts = written.select(
        (F.col("audit_id") - F.lit(marks_first or 0)).alias("__rule"),
        "batch_id_audit_result", "records_audit_result", "records_audit_difference",
    )
    noted = wh.notes(RECON_DETAIL, f"audit_job_id BIGINT, batch_id BIGINT, {RULE_NOTE} BIGINT").where(F.col("audit_job_id") == job)
    per_rule = _detail_per_rule(noted.withColumnRenamed(RULE_NOTE, "__rule"))
    report = (
        labels.join(verdicts, "__rule")
        .join(per_rule, "__rule", "left")
        .select(
            "reference_id", "target_object", "filter_query", "batch_id_audit_result",
            "records_audit_result", "records_audit_difference",
            F.coalesce("detail_rows", F.lit(0)).cast("bigint").alias("detail_rows"),
            F.coalesce("lost_batches", F.lit(0)).cast("bigint").alias("lost_batches"),
        )
    )
    out = report_dir or f"{wh.work}/audit_report"
    # Filters are SQL text: their outer spaces and line breaks must survive.
    verbatim = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
    report.coalesce(1).write.mode("errorifexists").options(**verbatim).csv(out)
    return spark.read.schema(report.schema).options(**verbatim, multiLine=True).csv(out)


def reconcile_with_rule_joins(spark: SparkSession, root: str) -> DataFrame:
    """Key-rule counts with each rule's lookup join applied before its filter."""
    wh = Warehouse(spark, root)
    return overview_counts(wh, key_rules(wh, with_join=True), use_join=True).select(
        "reference_id", "raw_batch_id_count", "stg_batch_id_count", "raw_records_count", "stg_records_count"
    )


def audit_joined(tables: dict[str, DataFrame], rule: Rule, source_batch: str, target_batch: str) -> DataFrame:
    """Counts of both sides of a rule with a lookup join, by the batch column of each side, and the source rows lost."""
    source, target = apply_rule_join(tables[rule.source_object], rule, tables), tables[rule.target_object]
    if rule.source_filter is not None:
        source = source.where(rule.source_filter)
    lost = missing_in_target(source, target, rule.source_column, rule.target_column).agg(F.count(F.lit(1)).alias("missing_records"))
    sides = [
        df.agg(F.count_distinct(batch).alias(f"{name}_batches"), F.count(key).alias(f"{name}_records"))
        for df, batch, key, name in ((source, source_batch, rule.source_column, "raw"), (target, target_batch, rule.target_column, "stg"))
    ]
    return sides[0].crossJoin(sides[1]).crossJoin(lost).select("raw_batches", "stg_batches", "raw_records", "stg_records", "missing_records")


def audit_landed_and_archived_events(spark: SparkSession, root: str) -> DataFrame:
    """Audit staging apart for customers whose delivery is still landed (1) and products whose delivery is gone (2)."""
    wh = Warehouse(spark, root)
    tables = {name: wh.table(name) for name in (BATCH_EXTRACT, ENTITY_EXTRACT, CUSTOMERS.table, PRODUCTS.table)}
    delivery = f"JOIN {BATCH_EXTRACT} b ON b.batch_id = src.batch_id"
    cases = [
        (CUSTOMERS, delivery, "src.entity_type = 'customer'"),
        (PRODUCTS, f"LEFT {delivery}", "src.entity_type = 'product' AND b.batch_id IS NULL"),
    ]
    return _union([
        audit_joined(
            tables, Rule(i, None, None, ENTITY_EXTRACT, KEY_COLUMN, join, condition, None, spec.table, KEY_COLUMN), "entity_id", spec.id_column,
        ).select(F.lit(i).alias("rule_id"), "*")
        for i, (spec, join, condition) in enumerate(cases, 1)
    ])


def reconcile_overview_all_rules(spark: SparkSession, root: str) -> DataFrame:
    """The count audit for every distinct rule, not only key rules.

    Rules are grouped on every field but reference_id (join included, though
    joins are not applied here). All rules over one table share one pass over
    it, as in the key-rule overview. A side whose table or column is NULL or
    unknown reports NULL, and a NULL count matches nothing, not even another.
    """
    wh = Warehouse(spark, root)
    rules = collect_rules(group_rules(wh.table(RECON_RULES), RULE_FIELDS + ("join_query",)))
    counts = overview_counts(wh, rules)
    raw, stg = F.col("raw_records_count"), F.col("stg_records_count")
    return counts.select(
        "reference_id",
        "raw_batch_id_count",
        "stg_batch_id_count",
        raw.cast("bigint").alias("raw_values"),
        stg.cast("bigint").alias("stg_values"),
        F.when(raw == stg, MATCH).otherwise(MISMATCH).alias("values_result"),
    )


def rule_source_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per rule row: source rows, distinct batches and non-NULL values it audits.

    Each rule reads its source table (aliased `src`) through its optional
    lookup join and then its stored filter. Rules that read the same table
    through the same join are counted in one pass over it, each filter as a
    condition, so the run scans each source once however many rules it has.
    A rule whose source table is unknown reports NULL counts; one whose source
    column is NULL or absent reports NULL values; a source without `batch_id`
    reports NULL batches.
    """
    wh = Warehouse(spark, root)
    rules = collect_rules(wh.table(RECON_RULES))
    tables = rule_tables(wh, rules)
    groups: dict[tuple, list[tuple[int, Rule]]] = {}
    for i, r in enumerate(rules):
        if r.source_object in tables:
            groups.setdefault(r.joined_source, []).append((i, r))
    frames = []
    has_values = {}
    for (name, *_), rs in groups.items():
        source = apply_rule_join(tables[name], rs[0][1], tables).withColumn("__one", F.lit(1))
        present = {c.lower() for c in source.columns}
        specs = []
        for i, r in rs:
            pred = r.source_filter
            has_values[i] = r.source_column is not None and r.source_column.lower() in present
            specs.append((2 * i, pred, "__one"))
            specs.append((2 * i + 1, pred, r.source_column if has_values[i] else None))
        frames.append(counts_per_condition(source, specs, "batch_id" if "batch_id" in present else None))
    labels = literal_rows(
        spark,
        [(i, r.reference_id, has_values.get(i, False)) for i, r in enumerate(rules)],
        "__rule BIGINT, reference_id BIGINT, has_values BOOLEAN",
    )
    if not frames:
        return labels.select(
            "reference_id", *[F.lit(None).cast("bigint").alias(c) for c in ("source_rows", "source_batches", "source_values")]
        )
    is_rows = F.col("id") % 2 == 0
    per_rule = _union(frames).groupBy(F.floor(F.col("id") / 2).cast("bigint").alias("__rule")).agg(
        F.max(F.when(is_rows, F.col("key_count"))).alias("source_rows"),
        F.max(F.when(is_rows, F.col("batch_count"))).alias("source_batches"),
        F.max(F.when(~is_rows, F.col("key_count"))).alias("source_values"),
    )
    return labels.join(per_rule, "__rule", "left").select(
        "reference_id",
        F.col("source_rows").cast("bigint").alias("source_rows"),
        F.col("source_batches").cast("bigint").alias("source_batches"),
        F.when(F.col("has_values"), F.col("source_values")).cast("bigint").alias("source_values"),
    )


def approx_reconcile_overview(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Monitoring audit: HyperLogLog batch estimates and exact key counts.

    Both staging audits come from one tagged scan of the raw layer, grouped
    by target; each group keeps one HyperLogLog sketch per task, and sketches
    are merged, so no distinct batch ids are shuffled.
    """
    source, target = staging_audit_sides(Warehouse(spark, root))

    def side(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("target_object").agg(
            F.approx_count_distinct("batch_id", rsd).cast("double").alias(f"{prefix}_batch_id_count"),
            F.count(KEY_COLUMN).alias(f"{prefix}_records_count"),
        )

    listed = literal_rows(spark, [(spec.table,) for spec in STAGE_SPECS], "target_object STRING")
    both = listed.join(side(source, "raw"), "target_object", "left").join(side(target, "stg"), "target_object", "left")
    return both.select(
        "target_object",
        *[F.coalesce(F.col(f"{p}_batch_id_count"), F.lit(0.0)).alias(f"{p}_batch_id_count") for p in ("raw", "stg")],
        *[F.coalesce(F.col(f"{p}_records_count"), F.lit(0)).cast("bigint").alias(f"{p}_records_count") for p in ("raw", "stg")],
    )


def sampled_value_audit(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Estimate value mismatches per rule from the pairs of randomly chosen events.

    Sampling is the point of this report: a quick estimate for very large
    tables. An event is chosen with probability `fraction`, by a hash of its id,
    so both sides are thinned out before anything is joined or parsed; the estimate scales
    the sampled mismatches back by 1 / fraction, and the rate is the sampled
    ratio.
    """
    wh = Warehouse(spark, root)
    rules = value_rules(wh)
    steps = 1_000_000
    sampled = compared_pairs(wh, rules, F.pmod(F.xxhash64(KEY_COLUMN, F.lit(seed)), F.lit(steps)) < int(fraction * steps))
    agg = sampled.groupBy("reference_id", "target_column").agg(
        F.count(F.lit(1)).alias("sampled_pairs"), F.count(F.when(F.col("differs"), 1)).alias("sampled_mismatches")
    )
    return agg.select(
        "reference_id", "target_column", "sampled_pairs", "sampled_mismatches",
        (F.col("sampled_mismatches") / F.lit(fraction)).alias("estimated_mismatches"),
        (F.col("sampled_mismatches") / F.col("sampled_pairs")).alias("estimated_rate"),
    )
