"""Row selection on expensive derived values, and small literal frames."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def keep_rows(df: DataFrame, condition: Column, *cols: Column | str) -> DataFrame:
    """Rows where `condition` holds, projected to `cols`, evaluating both once.

    A `where` on a column computed by an earlier projection (such as a parsed
    JSON document) is pushed by the optimizer below that projection, with the
    column's expression copied into the predicate, so each payload would be
    parsed again for the output and possibly before a repartition meant to
    spread the parsing. A generator is not looked through: the condition and
    the output are computed in one projection and `inline` emits the row
    only when the condition holds.
    """
    fields = [F.col(c) if isinstance(c, str) else c for c in cols]
    return df.select(F.inline(F.when(condition, F.array(F.struct(*fields)))))


def literal_rows(spark: SparkSession, rows: list[tuple] | list[list], schema: str | StructType) -> DataFrame:
    """A small DataFrame of literal rows (ints, strings, booleans or None), built in the JVM.

    `createDataFrame` on a Python list ships its rows through Python worker
    processes on the executors; for a handful of rule labels, table names or
    marks that costs more than the query that uses them. Here each row is a
    literal struct, unpacked by `inline` from a one-row, one-partition range,
    so the plan is a Range and a Generate and no Python process is involved.
    """
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    if not rows:
        return spark.range(0, 0, 1, 1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in st.fields])
    structs = [
        F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, st.fields, strict=True)])
        for row in rows
    ]
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))


def listed_rows(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Up to some thousand rows of numbers and strings, held in the plan as one JSON literal."""
    return spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))
