"""Deliveries and bodies keep what was delivered. All documents are made up for the tests."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tierline.functions import json as J
from tierline.model import BATCH_EXTRACT, ENTITY_EXTRACT, RECON_RULES, SCHEMAS, STG_CUSTOMERS
from tierline.plans import reconcile
from tierline.plans.ingest import explode_deliveries, invalid_deliveries
from tierline.sources.warehouse import Warehouse
from tierline.streaming import loads


def deliveries(spark, *documents):
    return spark.createDataFrame([(i, None, d) for i, d in enumerate(documents, 1)], SCHEMAS[BATCH_EXTRACT])


@pytest.mark.parametrize("text", ['{"batch_data": []}{"batch_data": []}', '{"batch_data": []} x}', '{"a": 1'])
def test_only_one_whole_document_is_a_delivery(spark, text):
    assert [r.reason for r in invalid_deliveries(deliveries(spark, text)).collect()] == [J.MALFORMED_JSON]


def test_bodies_keep_their_numbers(spark):
    body = '{"a":12345678901234567890.123456789,"b":[1e2,12.50],"c":"7 \\"8\\" 9","d":{"e":100000000.0,"f":-0.10}}'
    text = '{"batch_id": 4, "batch_data": [{"entity_id": 5, "entity_type": "product", "entity": %s}, {"entity_id": "6", "entity_type": 7}]}' % body
    rows = explode_deliveries(deliveries(spark, text)).orderBy("position").collect()
    assert [(r.entity_id, r.entity_type, r.entity_json_data) for r in rows] == [(5, "product", body), (6, None, None)]


def test_strings_are_told_from_objects_of_the_same_text(spark):
    element = '{"entity_id": 1, "entity_type": "[1]", "entity": "{\\"a\\": 1}"}, {"entity_type": [1], "entity": {"entity": "x", "a": 1, "a": 2}}'
    rows = explode_deliveries(deliveries(spark, '{"batch_data": [%s]}' % element)).orderBy("position").collect()
    assert [(r.entity_type, r.entity_json_data) for r in rows] == [("[1]", None), (None, '{"entity":"x","a":1,"a":2}')]


@pytest.mark.parametrize(("data", "reason"), [
    ('""', J.BAD_BATCH_DATA), ('"[]"', J.BAD_BATCH_DATA), ("{}", J.BAD_BATCH_DATA), ("7", J.BAD_BATCH_DATA), ("false", J.BAD_BATCH_DATA),
    ('[""]', J.BAD_ELEMENT), ("[{}, null]", J.BAD_ELEMENT), ("[{}, 1]", J.BAD_ELEMENT), ("[[]]", J.BAD_ELEMENT), ('["{}"]', J.BAD_ELEMENT),
    ("null", None), ("[]", None), ("[{}]", None),
])
def test_only_arrays_of_objects_are_batch_data(spark, data, reason):
    found = invalid_deliveries(deliveries(spark, '{"batch_data": %s}' % data)).collect()
    assert [r.reason for r in found] == ([reason] if reason else [])


def test_very_large_delivery_loads(spark, tmp_path):
    element = F.lit('{"entity_id": 3, "entity_type": "product", "entity": {"unit_price": 12.50, "description": "')
    body = F.concat(element, F.repeat(F.lit("long text "), 15_000), F.lit('"}}'))
    text = F.concat(F.lit('{"batch_data": ['), F.repeat(F.concat(body, F.lit(",")), F.expr("999 + cast(id AS int)")), body, F.lit("]}"))
    large = spark.range(1).select(F.lit(1).alias("batch_id"), F.lit(None).cast("timestamp_ntz").alias("extraction_date"), text.alias("json_data"))
    large.write.parquet(f"{tmp_path}/large")
    found = explode_deliveries(spark.read.parquet(f"{tmp_path}/large")).agg(F.count("*"), F.min(F.length("entity_json_data"))).first()
    assert tuple(found) == (1000, 150_000 + len('{"unit_price":12.50,"description":""}'))


def test_scalar_texts_keep_digits_and_parse_once(spark):
    df = spark.createDataFrame([('{"a": 12.50, "b": 1e2, "c": 100000000.0, "d": "1 2", "e": [1], "f": true}',)], "body string")
    found = df.select(J.scalar_texts(F.col("body"), list("abcdefg")).alias("t")).select("t.*")
    assert tuple(found.first()) == ("12.50", "1e2", "100000000.0", "1 2", None, "true", None)


def test_stream_reads_a_folder_of_part_files(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    parts = f"{tempfile.mkdtemp(prefix='parts-')}/{BATCH_EXTRACT}.parquet"
    spark.read.parquet(f"{source}/{BATCH_EXTRACT}.parquet").repartition(3).write.parquet(parts)
    totals = []
    for path in (f"{source}/{BATCH_EXTRACT}.parquet", parts):
        wh = Warehouse(spark, None, tempfile.mkdtemp(prefix="stream-"))
        loads.stream_entity_events_into(wh, path, tempfile.mkdtemp(prefix="ckpt-"))
        totals.append(wh.table(ENTITY_EXTRACT).count())
    assert totals[0] == totals[1] > 0


def test_value_audit_takes_values_without_the_target_type_and_repeated_ids(spark, tmp_path):
    root = str(tmp_path)
    rule = lambda source, target: (3, "p", "raw", ENTITY_EXTRACT, source, None, None, "stg", STG_CUSTOMERS, target)
    tables = {
        ENTITY_EXTRACT: [(1, 1, 8, None, "customer", '{"last_name": "Ode"}')],
        STG_CUSTOMERS: [(1, 1, 8, None, "Ode", None)],
        RECON_RULES: [rule("entity_type", "customer_id"), rule("entity_id", "customer_id")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    assert [(r.source_value, r.target_value) for r in reconcile.reconcile_values(spark, root).collect()] == [("customer", "8")]
    summary = reconcile.value_mismatch_summary(spark, root).collect()
    assert sorted((r.reference_id, r.compared_pairs, r.mismatches) for r in summary) == [(3, 1, 0), (3, 1, 1)]
