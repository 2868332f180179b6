"""Landing delivery files: one JSON document per file, kept as text.

Files are laid out as `<root>/batch_id=<id>/<yyyyMMddHHmmssSSSSSS>-<n>.json`.
The batch id comes from the folder (Spark's partition discovery) and the
extraction time from the file name; the document itself is read whole and not
parsed, so a malformed file lands too and is judged later by the loader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions.rows import listed_rows
from tierline.model import BATCH_EXTRACT
from tierline.session import HadoopFS
from tierline.sources.warehouse import Warehouse

NAME_TIME_FORMAT = "yyyyMMddHHmmssSSSSSS"


def land_batches(
    wh: Warehouse,
    df: DataFrame,
    batch_id: str = "batch_id",
    extraction_date: str = "extraction_date",
    payload: str = "json_data",
) -> DataFrame:
    """Land deliveries from any DataFrame, payloads kept whole and unparsed.

    Later deliveries append; the rows written are returned.
    """
    return wh.append(
        BATCH_EXTRACT,
        df.select(
            F.col(batch_id).cast("bigint").alias("batch_id"),
            F.col(extraction_date).cast("timestamp_ntz").alias("extraction_date"),
            F.col(payload).cast("string").alias("json_data"),
        ),
    )


def delivery_files(spark: SparkSession, folder: str) -> DataFrame:
    """`file_path` of each delivery file and whether it is `empty`; no file is opened.

    File scans create no split for a zero-length file, so empty files are taken
    from the file listing, the same metadata Spark lists to plan the scan.
    """
    base = folder.rstrip("/")
    full = _binary(spark).option("basePath", base).load(f"{base}/batch_id=*").select(F.col("path").alias("file_path"), F.lit(False).alias("empty"))
    empty = HadoopFS(spark).empty_files(f"{base}/batch_id=*/*.json")
    return full.unionByName(listed_rows(spark, [{"file_path": p, "empty": True} for p in empty], "file_path string, empty boolean")) if empty else full


def _binary(spark: SparkSession):
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.json")


def read_delivery_files(spark: SparkSession, full: list[str], empty: list[str]) -> DataFrame:
    """One row per file: batch_id, extraction_date, json_data and the file path.

    Bytes are decoded as UTF-8 and not parsed; an empty file has an empty text.
    """
    raw = listed_rows(spark, [{"path": p, "text": ""} for p in empty], "path string, text string")
    if full:
        raw = raw.unionByName(_binary(spark).load(full).select("path", F.decode(F.col("content"), "UTF-8").alias("text")))
    path = F.col("path")
    # yyyyMMddHHmmssSSSSSS has no separators, which the datetime parser
    # cannot split reliably; the fields are cut out at fixed offsets instead.
    stamp = F.regexp_replace(
        F.regexp_extract(path, r"/([0-9]{20})-[0-9]+\.json$", 1),
        r"^([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{2})([0-9]{6})$",
        "$1-$2-$3 $4:$5:$6.$7",
    )
    return raw.select(
        F.regexp_extract(path, r"/batch_id=(-?[0-9]+)/[^/]+$", 1).cast("bigint").alias("batch_id"),
        stamp.cast("timestamp_ntz").alias("extraction_date"),
        F.col("text").alias("json_data"),
        path.alias("file_path"),
    )


def land_delivery_files(wh: Warehouse, folder: str, tag: str | None = None) -> DataFrame:
    """Append files not landed before to batch_extract; returns the landed rows.

    Each row is stored with the path of its file, in the same commit. So a stop
    at any point lands every file once, and a rerun opens only new files. The
    driver holds the paths of the new files, as it does to plan any scan.
    """
    landed = wh.notes(BATCH_EXTRACT, "file_path STRING").where("file_path IS NOT NULL")
    new = delivery_files(wh.spark, folder).join(landed, "file_path", "left_anti").collect()
    full, empty = ([r["file_path"] for r in new if r["empty"] == is_empty] for is_empty in (False, True))
    return wh.append(BATCH_EXTRACT, read_delivery_files(wh.spark, full, empty), tag=tag, notes=("file_path",))
