"""Session helpers: the shared work folder and Hadoop file-system access."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is read from the session (`spark.checkpoint.dir`, or a folder already
    given to `setCheckpointDir`). Only a local-mode session may fall back to a
    fresh private temporary folder: on a cluster a machine-local folder would be
    invisible to the executors, so an unset setting is an error there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="tierline-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_run_folder(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder under the shared checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/tierline-{label}-{uuid.uuid4().hex[:12]}"


class HadoopFS:
    """Minimal listing and marker access through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._resolve(path)
        return bool(fs.exists(p))

    def list_dirs(self, path: str) -> list[str]:
        fs, p = self._resolve(path)
        if not fs.exists(p):
            return []
        return sorted(
            s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()
        )

    def list_files(self, path: str) -> list[str]:
        fs, p = self._resolve(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isFile())

    def last_match(self, pattern: str) -> str | None:
        """The last name, in order, of the paths matching a glob."""
        fs, p = self._resolve(pattern)
        found = fs.globStatus(p) or []
        return found[len(found) - 1].getPath().getName() if len(found) else None

    def empty_files(self, pattern: str) -> list[str]:
        """Paths matching a glob whose length is zero."""
        fs, p = self._resolve(pattern)
        found = fs.globStatus(p) or []
        return sorted(s.getPath().toString() for s in found if s.isFile() and s.getLen() == 0)

    def is_folder(self, path: str) -> bool:
        fs, p = self._resolve(path)
        return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
