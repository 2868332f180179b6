"""Audit rules: selection, grouping, and applying stored filters and joins.

Rules are trusted configuration: `filter_query` is a Spark SQL predicate over
the source table's columns and `join_query` a join clause in which the source
is aliased `src`. The rule table is small (a handful of rows per audited
table pair), so it is brought to the driver once and each rule becomes part
of a lazily built plan.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_FIELDS = (
    "load_phase",
    "source_schema",
    "source_object",
    "source_column",
    "filter_query",
    "target_schema",
    "target_object",
    "target_column",
)


@dataclass(frozen=True)
class Rule:
    reference_id: int | None
    load_phase: str | None
    source_schema: str | None
    source_object: str | None
    source_column: str | None
    join_query: str | None
    filter_query: str | None
    target_schema: str | None
    target_object: str | None
    target_column: str | None

    @property
    def has_filter(self) -> bool:
        return self.filter_query is not None and self.filter_query.strip() != ""

    @property
    def has_join(self) -> bool:
        return self.join_query is not None and self.join_query.strip() != ""

    @property
    def joins_rows(self) -> bool:
        """Whether the join gives joined rows, not only a choice of source rows (semi and anti joins)."""
        joins = lambda kind: len(re.findall(rf"\b{kind}JOIN\b", self.join_query, re.I))
        return self.has_join and joins("") > joins(r"(?:SEMI|ANTI)\s+")

    @property
    def source_filter(self) -> Column | None:
        """The predicate that is left to apply after `apply_rule_join`."""
        return F.expr(self.filter_query) if self.has_filter and not self.joins_rows else None

    @property
    def joined_source(self) -> tuple[str | None, ...]:
        """What `apply_rule_join` reads and does: rules that agree on it can share one pass."""
        return (self.source_object, self.join_query if self.has_join else None, self.filter_query if self.joins_rows else None)


def group_rules(rules: DataFrame, fields: tuple[str, ...] = RULE_FIELDS) -> DataFrame:
    """One row per distinct rule definition, represented by its smallest reference_id.

    Grouping compares text exactly, and NULLs group together as GROUP BY does.
    """
    return rules.groupBy(*fields).agg(F.min("reference_id").alias("reference_id")).select(
        "reference_id", *fields
    )


def select_key_rules(
    rules: DataFrame, key_column: str = "entity_event_id", with_join: bool = False
) -> DataFrame:
    """Key rules, one per distinct definition, so a repeated rule is audited once."""
    fields = RULE_FIELDS + (("join_query",) if with_join else ())
    return group_rules(rules.where(F.col("source_column") == F.lit(key_column)), fields)


def collect_rules(rules: DataFrame) -> list[Rule]:
    """Bring the (small) rule table to the driver, ordered by reference_id.

    NULL ids come first, and rules sharing an id are ordered by their other
    fields (NULLs first), so a rule's position is the same on every run. The
    table is configuration of a few rows, so it is sorted after the collect
    rather than by a distributed sort.
    """
    cols = ["reference_id", "load_phase", "source_schema", "source_object", "source_column",
            "join_query", "filter_query", "target_schema", "target_object", "target_column"]
    present = set(rules.columns)
    sel = [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in cols]
    rows = [r.asDict() for r in rules.select(*sel).collect()]

    def position(r: dict) -> tuple:
        return tuple((r[c] is not None, r[c] if r[c] is not None else 0) for c in cols)

    return [Rule(**r) for r in sorted(rows, key=position)]


def apply_rule_filter(source: DataFrame, rule: Rule) -> DataFrame:
    """Restrict the audited source by the rule's stored predicate.

    NULL or blank means no filter; rows where the predicate is NULL drop out.
    """
    if not rule.has_filter:
        return source
    return source.where(F.expr(rule.filter_query))


def apply_rule_join(source: DataFrame, rule: Rule, tables: dict[str, DataFrame]) -> DataFrame:
    """Apply the rule's lookup join with the source aliased `src`.

    Semi and anti joins run as written, and the rule's filter is left to the
    caller. Other joins may repeat a source row and bring columns that the
    filter reads, so the filter is applied here, to the joined rows: a source
    row is kept once if any of its joined rows passes.
    """
    if not rule.has_join:
        return source
    named = [n for n in tables if re.search(rf"\b{re.escape(n)}\b", rule.join_query)]
    lookups = ", ".join(f"`{n}` AS (SELECT * FROM {{t{i}}})" for i, n in enumerate(named))
    literal = lambda text: text.replace("{", "{{").replace("}", "}}")
    query = f"{f'WITH {lookups} ' if named else ''}SELECT src.* FROM {{source}} src {literal(rule.join_query)}"
    frames = {f"t{i}": tables[n] for i, n in enumerate(named)}
    if not rule.joins_rows:
        return source.sparkSession.sql(query, source=source, **frames)
    if rule.has_filter:
        query += f" WHERE {literal(rule.filter_query)}"
    tagged = source.withColumn("__row", F.monotonically_increasing_id())
    return source.sparkSession.sql(query, source=tagged, **frames).dropDuplicates(["__row"]).drop("__row")
