"""Repairs of the raw and staging layers, and per-batch value audits."""

import os
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from tierline.model import BATCH_EXTRACT, CUSTOMERS, ENTITY_EXTRACT, RECON_DETAIL, SCHEMAS, STG_CUSTOMERS
from tierline.plans import ingest, reconcile, staging
from tierline.sources.warehouse import Warehouse


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_lost_rows_are_those_that_the_repair_restages(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    causes = staging.explain_staging_losses(spark, root).persist()
    assert {r.cause for r in causes.select("cause").distinct().collect()} >= {"rejected", "not_due", "row_lost"}
    lost = causes.where("cause IN ('batch_lost', 'row_lost')").drop("cause")
    assert rows(lost) == rows(staging.repair_staging_losses(spark, root).drop("entity_id"))


def test_faulty_batches_are_restaged_once(spark, tmp_path):
    # Made-up events: batch 1 is staged well, 2 lost a row, 3 has a changed name, 4 a row without an event.
    event = lambda batch, n: (batch, n, n, None, "customer", '{"first_name": "Ida"}')
    staged = lambda batch, n, name="Ida": (batch, n, n, name, None, None)
    wh = Warehouse(spark, None, str(tmp_path))
    wh.append(ENTITY_EXTRACT, spark.createDataFrame([event(1, 1), event(2, 2), event(2, 3), event(3, 4)], SCHEMAS[ENTITY_EXTRACT]))
    wh.append(STG_CUSTOMERS, spark.createDataFrame([staged(1, 1), staged(2, 2), staged(3, 4, "IDA"), staged(4, 9)], SCHEMAS[STG_CUSTOMERS]))
    found = staging.restage_batches(wh, CUSTOMERS)
    assert rows(found) == Counter([(STG_CUSTOMERS, 2, 1, 2), (STG_CUSTOMERS, 3, 1, 1), (STG_CUSTOMERS, 4, 1, 0)])
    assert rows(wh.table(STG_CUSTOMERS)) == Counter([staged(1, 1), staged(2, 2), staged(2, 3), staged(3, 4)])
    assert staging.restage_batches(wh, CUSTOMERS).count() == 0


def test_corrections_replace_the_events_of_their_batch(spark, tmp_path):
    day = lambda n: datetime(2026, 3, n)
    document = lambda *ids: '{"batch_data": [%s]}' % ", ".join('{"entity_id": %d, "entity_type": "t", "entity": {}}' % i for i in ids)
    wh = Warehouse(spark, None, str(tmp_path))
    wh.append(ENTITY_EXTRACT, spark.createDataFrame(
        [(1, 1, 5, day(1), "t", "{}"), (2, 2, 6, day(1), "t", "{}"), (3, 3, 7, None, "t", "{}"), (4, 4, 8, day(9), "t", "{}")], SCHEMAS[ENTITY_EXTRACT]))
    wh.append(BATCH_EXTRACT, spark.createDataFrame([
        (1, day(2), document(50)), (1, day(3), document(52, 51)), (1, day(4), "cut off"),  # the last valid one counts
        (2, day(2), document()),  # empty: the events go
        (3, day(2), document(70)), (4, day(9), document(80)), (4, None, document(81)), (5, day(9), document(90)),
    ], SCHEMAS[BATCH_EXTRACT]))
    new = [(1, 5, 51), (1, 6, 52), (3, 7, 70)]
    columns = ["batch_id", "entity_event_id", "entity_id"]
    assert rows(ingest.replace_corrected(wh).select(columns)) == Counter(new)
    assert rows(wh.table(ENTITY_EXTRACT).select(columns)) == Counter([*new, (4, 4, 8)])
    assert ingest.replace_corrected(wh).count() == 0


def test_value_audits_by_batch_and_as_a_stored_run_agree_with_the_mismatches(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    total = lambda df: df.groupBy("reference_id", "target_column").agg(F.sum("compared_pairs"), F.sum("mismatches"))
    summary = reconcile.value_mismatch_summary(spark, root).where("compared_pairs > 0")
    assert rows(total(reconcile.batch_value_breakdown(spark, root))) == rows(total(summary))

    run = reconcile.value_audit_detail_run(spark, root).persist()
    columns = ["batch_id", "target_object", "target_column", "source_value", "target_value", "audit_result"]
    assert rows(run.select(columns)) == rows(reconcile.reconcile_values(spark, root).select(columns))
    before = Warehouse(spark, root).table(RECON_DETAIL).agg(F.max("audit_id"), F.max("audit_job_id")).first()
    assert sorted(r.audit_id for r in run.collect()) == list(range(before[0] + 1, before[0] + 1 + run.count()))
    assert {r.audit_job_id for r in run.collect()} == {before[1] + 1}
