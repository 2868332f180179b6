"""Landing delivery files: one document per file, kept as text, each file once."""

import datetime as dt
import os
import tempfile

import pytest

from tierline.plans import ingest, staging
from tierline.sources.files import land_delivery_files
from tierline.sources.warehouse import Warehouse


def _write(folder, batch_id, stamp, n, text):
    d = os.path.join(folder, f"batch_id={batch_id}")
    os.makedirs(d, exist_ok=True)
    with open(os.path.join(d, f"{stamp}-{n}.json"), "wb") as fh:
        fh.write(text.encode("utf-8"))


def test_files_land_once_with_their_text(spark):
    folder = tempfile.mkdtemp(prefix="files-")
    # Made-up payloads, one of them cut off and one empty.
    _write(folder, 7, "20260105080000123456", 1, '{"batch_id": 7, "batch_data": []}')
    _write(folder, 7, "20260105080000123456", 2, '{"batch_id": 7, "batch_data": []}')
    _write(folder, 8, "20260106090102000001", 1, '{"batch_id": 8, "batch_data": [{"entity_id": 1')
    _write(folder, 9, "20260107000000000000", 1, "")
    wh = Warehouse(spark, None, tempfile.mkdtemp(prefix="land-"))
    rows = sorted((r["batch_id"], r["extraction_date"], r["json_data"]) for r in land_delivery_files(wh, folder).collect())
    assert rows == [
        (7, dt.datetime(2026, 1, 5, 8, 0, 0, 123456), '{"batch_id": 7, "batch_data": []}'),
        (7, dt.datetime(2026, 1, 5, 8, 0, 0, 123456), '{"batch_id": 7, "batch_data": []}'),
        (8, dt.datetime(2026, 1, 6, 9, 1, 2, 1), '{"batch_id": 8, "batch_data": [{"entity_id": 1'),
        (9, dt.datetime(2026, 1, 7), ""),
    ]
    assert land_delivery_files(wh, folder).count() == 0
    _write(folder, 10, "20260108000000000000", 1, '{"batch_id": 10}')
    assert [r["batch_id"] for r in land_delivery_files(wh, folder).collect()] == [10]
    assert wh.table("batch_extract").count() == 5


def test_a_stopped_landing_repeats_nothing(spark, monkeypatch):
    """Made-up stop: the write leaves its rows without ever being committed."""
    folder = tempfile.mkdtemp(prefix="files-")
    for i in range(1, 4):
        _write(folder, i, "20260105080000000000", 1, "{}")
    wh = Warehouse(spark, None, tempfile.mkdtemp(prefix="land-"))
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        land_delivery_files(wh, folder)
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert wh.table("batch_extract").count() == 0
    assert land_delivery_files(wh, folder).count() == 3 and land_delivery_files(wh, folder).count() == 0
    wh.replace("batch_extract", wh.table("batch_extract").where("batch_id > 1"))
    assert land_delivery_files(wh, folder).count() == 0 and wh.table("batch_extract").count() == 2


def test_a_failed_refresh_keeps_the_old_rows(spark, data_dir, monkeypatch, tmp_path):
    root, work = os.path.join(data_dir, "sf0.001"), str(tmp_path / "work")
    before = Warehouse(spark, root, work).table("entity_extract").count()
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(ingest, "number_events", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        ingest.full_refresh_entity_events(spark, root, work)
    assert Warehouse(spark, root, work).table("entity_extract").count() == before
    fresh = ingest.full_refresh_entity_events(spark, root, work)
    assert fresh.agg({"entity_event_id": "min"}).first()[0] == 1


def test_jobs_go_on_from_each_other_in_one_work_folder(spark, data_dir, tmp_path):
    root, work = os.path.join(data_dir, "sf0.001"), str(tmp_path / "work")
    assert ingest.load_entity_events(spark, root, work).count() > 0
    assert ingest.load_entity_events(spark, root, work).count() == 0
    assert staging.stage_customers(spark, root, work).count() > staging.stage_customers(spark, root).count()
