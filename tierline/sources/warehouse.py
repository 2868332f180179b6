"""The layered tables of one pipeline, with all-or-nothing appends.

A `Warehouse` reads each table from a source folder that holds one
`<name>.parquet` per table and writes every change into a work folder, as one
new folder per append or replacement:

    <work>/<table>/000001-append/part-*.parquet  (+ _SUCCESS)
    <work>/<table>/000002-replace/...

A table is the source file (unless a replacement came later) plus every
committed folder after the last replacement. A folder counts only once Spark's
commit protocol has written its `_SUCCESS` marker, so a writer that dies
mid-append leaves nothing visible and a rerun starts from the last committed
state. The source folder is never written to, so it may be read-only. One
writer per table is assumed, as with any plain Parquet table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierline.functions.rows import literal_rows
from tierline.model import CREATED_AT_DEFAULT, SCHEMAS, WIDTHS
from tierline.session import HadoopFS, new_run_folder

#: Ends the name of a folder whose columns are those of the table from then on.
WIDENED = "-widened"
#: A glob for the folders of a table's changes.
_NUMBERED = "[0-9]" * 6 + "*"


def conform(df: DataFrame, schema: StructType, table: str = "") -> DataFrame:
    """Select `schema`'s columns by name, cast to their declared types.

    Widths declared for `table` are checked: a longer value raises an error
    inside the write job, so the whole append fails and no file is committed.
    Missing creation-time columns take the time of the append.
    """
    widths = WIDTHS.get(table, {})
    created = CREATED_AT_DEFAULT.get(table)
    cols: list[Column] = []
    present = set(df.columns)
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name).cast(f.dataType)
        elif f.name == created:
            c = F.localtimestamp()
        else:
            c = F.lit(None).cast(f.dataType)
        width = widths.get(f.name)
        if width is not None:
            c = F.when(
                F.char_length(c) > width,
                F.raise_error(
                    F.concat(
                        F.lit(f"value longer than {width} characters for {table}.{f.name}: "),
                        c,
                    )
                ).cast(f.dataType),
            ).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


class Warehouse:
    """Tables read from `source` and changed only under `work`."""

    def __init__(self, spark: SparkSession, source: str | None, work: str | None = None):
        self.spark = spark
        self.source = source.rstrip("/") if source else None
        self.work = (work or new_run_folder(spark, "warehouse")).rstrip("/")
        self._fs = HadoopFS(spark)

    # -- reading ---------------------------------------------------------

    def _source_path(self, name: str) -> str | None:
        if self.source is None:
            return None
        path = f"{self.source}/{name}.parquet"
        return path if self._fs.exists(path) else None

    def _segments(self, name: str) -> list[str]:
        folder = f"{self.work}/{name}"
        return [
            f"{folder}/{d}"
            for d in self._fs.list_dirs(folder)
            if d[:6].isdigit() and self._fs.exists(f"{folder}/{d}/_SUCCESS")
        ]

    def paths(self, name: str) -> list[str]:
        segments = self._segments(name)
        last_replace = max(
            (i for i, s in enumerate(segments) if "-replace" in s.rsplit("/", 1)[-1]), default=None
        )
        if last_replace is not None:
            return segments[last_replace:]
        base = self._source_path(name)
        return ([base] if base else []) + segments

    def exists(self, name: str) -> bool:
        return bool(self.paths(name))

    def schema(self, name: str) -> StructType:
        """The table's declared schema, or that of its last widening."""
        # Asked on every write: a look at each segment would make many small appends slow.
        if self._fs.last_match(f"{self.work}/{name}/{_NUMBERED}{WIDENED}"):
            widened = [s for s in self._segments(name) if s.endswith(WIDENED)]
            if widened:
                return self.spark.read.parquet(widened[-1]).schema
        if name in SCHEMAS:
            return SCHEMAS[name]
        paths = self.paths(name)
        if not paths:
            raise KeyError(f"no table named {name}")
        return self.spark.read.parquet(*paths).schema

    def table(self, name: str, spread: bool = False) -> DataFrame:
        """The current rows of `name`, with its declared schema.

        With `spread`, a scan that yields fewer partitions than the cluster
        has cores (a few large files, each one row group) is dealt
        round-robin over the default parallelism, for CPU-heavy row work
        such as JSON parsing. A scan of many files already has enough
        partitions and is left as it is. The check is free: a bare scan
        runs no job to report its partitions.
        """
        schema = self.schema(name) if name in SCHEMAS else None
        paths = self.paths(name)
        if not paths:
            if schema is None:
                raise KeyError(f"no table named {name}")
            return literal_rows(self.spark, [], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(*paths)
        if spread:
            cores = self.spark.sparkContext.defaultParallelism
            if df.rdd.getNumPartitions() < cores:
                df = df.repartition(cores)
        return df

    def available_tables(self) -> list[str]:
        names = set()
        if self.source is not None:
            for f in self._fs.list_files(self.source) + [
                f"{self.source}/{d}" for d in self._fs.list_dirs(self.source)
            ]:
                base = f.rsplit("/", 1)[-1]
                if base.endswith(".parquet"):
                    names.add(base[: -len(".parquet")])
        names.update(d for d in self._fs.list_dirs(self.work) if self._segments(d))
        return sorted(names)

    # -- writing ---------------------------------------------------------

    def _next_segment(self, name: str, kind: str) -> str:
        folder = f"{self.work}/{name}"
        seq = int((self._fs.last_match(f"{folder}/{_NUMBERED}") or "0")[:6]) + 1
        return f"{folder}/{seq:06d}-{kind}"

    def committed_tag(self, name: str, tag: str) -> str | None:
        """The committed folder of `name` written under `tag`, if any."""
        for seg in self._segments(name):
            if seg.endswith(f"-{tag}"):
                return seg
        return None

    def _write(self, name: str, df: DataFrame, kind: str, tag: str | None = None, notes: tuple[str, ...] = ()) -> DataFrame:
        schema = self.schema(name) if name in SCHEMAS else df.schema
        if tag is not None:
            done = self.committed_tag(name, tag)
            if done is not None:
                return self.spark.read.schema(schema).parquet(done)
        out = conform(df, StructType([*schema.fields, *[df.schema[c] for c in notes]]), name)
        path = self._next_segment(name, kind) + (f"-{tag}" if tag else "")
        out.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def append(self, name: str, df: DataFrame, tag: str | None = None, notes: tuple[str, ...] = ()) -> DataFrame:
        """Append `df` by column name in one committed write; returns the new rows.

        With a `tag` (such as a stream's batch id) the append happens at most
        once: a retried write whose tag is already committed is skipped.
        Columns named in `notes` are stored beside those of the table; only
        `notes` reads them.
        """
        return self._write(name, df, "append", tag, notes)

    def notes(self, name: str, schema: str) -> DataFrame:
        """What appends stored beside the rows of a table, also of rows that were replaced since."""
        segments = self._segments(name)
        return self.spark.read.schema(schema).parquet(*segments) if segments else literal_rows(self.spark, [], schema)

    def replace(self, name: str, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Make `df` the whole table; older rows stay on disk but are no longer read."""
        return self._write(name, df, "replace", tag)

    def widen(self, name: str, df: DataFrame) -> DataFrame:
        """Make `df`, which has more columns than the table, the whole table; later writes fill these columns too.

        Columns that a later write lacks are NULL in its rows.
        """
        path = self._next_segment(name, "replace") + WIDENED
        conform(df, df.schema, name).write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def truncate(self, name: str) -> None:
        """Empty a table, so that its marks restart from zero."""
        schema = self.schema(name)
        self._write(name, literal_rows(self.spark, [], schema), "replace")
