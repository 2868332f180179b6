"""Routing raw events to the staging table of their entity type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_by_type(events: DataFrame, entity_type: str) -> DataFrame:
    """Events whose type equals `entity_type` exactly: case and spaces count.

    Other types, case variants and NULL types reach no staging table.
    """
    return events.where(F.col("entity_type") == F.lit(entity_type))


def lenient_type(col: Column) -> Column:
    """The opt-in comparison form of a type: lower-cased, trailing spaces removed.

    Leading spaces are kept, so ' product' stays distinct from 'product'.
    """
    return F.regexp_replace(F.lower(col), r" +$", "")


def route_ignoring_case(events: DataFrame, entity_type: str) -> DataFrame:
    """Events whose type matches `entity_type` ignoring case and trailing spaces."""
    return events.where(lenient_type(F.col("entity_type")) == F.lit(entity_type))
