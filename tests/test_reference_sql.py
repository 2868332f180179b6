"""Each query with stored reference SQL equals it, as a multiset, on real tables."""

import os

import pytest

from tierline.plans import  nightly
from tierline.plans.sql import reference_sql
from tierline.testing.compare import diff, duckdb_rows


def test_landed_reach_staging_matches_reference(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = nightly.landed_reach_staging_check(spark, root)
    cols, rows = duckdb_rows(root, reference_sql("landed_reach_staging_check"))
    assert diff(df.collect(), df.columns, rows, cols) is None
