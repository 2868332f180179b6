"""The seed delivery history: load, stage, lose rows, audit, restage, refresh."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tests import seed
from tierline.model import (
    BATCH_EXTRACT, CUSTOMERS, ENTITY_EXTRACT, PRODUCTS, RECON_RULES, SCHEMAS, STG_CUSTOMERS, STG_PRODUCTS,
)
from tierline.operators.incremental import delete_where
from tierline.plans.ingest import load_new_events
from tierline.sources.files import land_batches
from tierline.plans.reconcile import append_detail, append_overview, detail_run, overview_run
from tierline.plans.staging import stage_new_events
from tierline.sources.warehouse import Warehouse


def fresh(spark, batch_ids=seed.BATCH_IDS):
    wh = Warehouse(spark, None, tempfile.mkdtemp(prefix="seed-"))
    landed = spark.createDataFrame(seed.delivery_rows(batch_ids), "id INT, sent TIMESTAMP_NTZ, doc STRING")
    land_batches(wh, landed, "id", "sent", "doc")
    wh.append(RECON_RULES, spark.createDataFrame(seed.rules(), SCHEMAS[RECON_RULES]))
    return wh


def stage_all(wh):
    for spec in (CUSTOMERS, PRODUCTS):
        stage_new_events(wh, spec)


def delete_events(wh, table, ids):
    wh.replace(table, delete_where(wh.table(table), F.col("entity_event_id").isin(ids)))


def overview(wh):
    rows = append_overview(wh, overview_run(wh)).collect()
    return {r["target_object"]: r for r in rows}


def counts(r):
    return (r["raw_batch_id_count"], r["stg_batch_id_count"], r["batch_id_audit_result"], r["batch_id_audit_difference"],
            r["raw_records_count"], r["stg_records_count"], r["records_audit_result"], r["records_audit_difference"])


@pytest.fixture
def loaded(spark):
    wh = fresh(spark)
    load_new_events(wh)
    stage_all(wh)
    return wh


def test_event_ids_follow_batch_then_entity_id(spark):
    rows = load_new_events(fresh(spark)).collect()
    assert {(r["batch_id"], r["entity_id"]): r["entity_event_id"] for r in rows} == seed.EVENT_IDS


def test_incremental_load_and_rerun(spark):
    wh = fresh(spark, batch_ids=(10, 20))
    assert sorted(r["entity_event_id"] for r in load_new_events(wh).collect()) == [1, 2, 3, 4, 5, 6]
    wh.append(BATCH_EXTRACT, spark.createDataFrame(seed.delivery_rows((35,)), SCHEMAS[BATCH_EXTRACT]))
    assert sorted(r["entity_event_id"] for r in load_new_events(wh).collect()) == [7, 8, 9]
    assert load_new_events(wh).count() == 0


def test_clean_load_audits_match(loaded):
    ov = overview(loaded)
    assert counts(ov["stg.stg_customers"]) == (3, 3, "Match", 0, 5, 5, "Match", 0)
    assert counts(ov["stg.stg_products"]) == (3, 3, "Match", 0, 4, 4, "Match", 0)
    assert detail_run(loaded).count() == 0


@pytest.fixture
def lossy(loaded):
    """The customers of the last batch and one repriced product are gone."""
    delete_events(loaded, STG_CUSTOMERS, [7, 8])
    delete_events(loaded, STG_PRODUCTS, [5])
    return loaded


def test_losses_are_counted_and_listed(lossy):
    ov = overview(lossy)
    assert counts(ov["stg.stg_customers"]) == (3, 2, "Mismatch", 1, 5, 3, "Mismatch", 2)
    assert counts(ov["stg.stg_products"]) == (3, 3, "Match", 0, 4, 3, "Mismatch", 1)
    detail = append_detail(lossy, detail_run(lossy)).orderBy("audit_id").collect()
    assert [(r["audit_id"], r["audit_job_id"], r["batch_id"], r["source_value"], r["target_object"]) for r in detail] == [
        (1, 1, 35, "7", STG_CUSTOMERS), (2, 1, 35, "8", STG_CUSTOMERS), (3, 1, 20, "5", STG_PRODUCTS),
    ]
    assert {(r["load_phase"], r["source_object"], r["source_column"], r["target_column"], r["target_value"], r["audit_result"])
            for r in detail} == {("nightly", ENTITY_EXTRACT, "entity_event_id", "entity_event_id", None, "Missing in target table")}
    # A second overview run continues the ids with the next job id.
    second = append_overview(lossy, overview_run(lossy)).collect()
    assert sorted((r["audit_id"], r["audit_job_id"]) for r in second) == [(3, 2), (4, 2)]


def test_restage_repairs_only_below_fallen_mark(lossy):
    stage_all(lossy)
    ov = overview(lossy)
    assert counts(ov["stg.stg_customers"]) == (3, 3, "Match", 0, 5, 5, "Match", 0)
    assert counts(ov["stg.stg_products"]) == (3, 3, "Match", 0, 4, 3, "Mismatch", 1)


def test_full_refresh_restores_clean_state(lossy):
    for table in (STG_CUSTOMERS, STG_PRODUCTS):
        lossy.truncate(table)
    stage_all(lossy)
    assert {counts(r)[4:] for r in overview(lossy).values()} == {(5, 5, "Match", 0), (4, 4, "Match", 0)}


def test_entity_extract_keeps_declared_schema(loaded):
    assert loaded.table(ENTITY_EXTRACT).schema == SCHEMAS[ENTITY_EXTRACT]
