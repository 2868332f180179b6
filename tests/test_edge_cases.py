"""Odd deliveries and audits, built as small rows inside each test.

Payloads here are made up for the tests, including the broken ones.
"""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from tierline.functions import json as J
from tierline.model import BATCH_EXTRACT, ENTITY_EXTRACT, RECON_RULES, SCHEMAS, STG_CUSTOMERS, STG_PRODUCTS
from tierline.operators.compare import compare_counts, missing_in_target
from tierline.plans.ingest import explode_deliveries, invalid_deliveries, load_new_events
from tierline.plans.reconcile import detail_run, key_rules, overview_run
from tierline.plans.staging import extract_fields, type_events
from tierline.model import CUSTOMERS, PRODUCTS
from tierline.sources.warehouse import Warehouse

T0 = dt.datetime(2026, 1, 5, 8, 0, 0)


def deliveries(spark, rows):
    return spark.createDataFrame([(b, T0, j) for b, j in rows], SCHEMAS[BATCH_EXTRACT])


def test_invalid_deliveries_and_reasons(spark):
    rows = [
        (None, '{"batch_data": []}'),
        (0, '{"batch_data": []}'),
        (-3, '{"batch_data": []}'),
        (5, None),
        (6, ""),
        (7, '{"batch_id": 7, "batch_data": [{"entity_id": 1}'),
        (8, '{"a": 1} trailing'),
        (9, "[1, 2]"),
        (10, '{"batch_data": {"entity_id": 5}}'),
        (11, '{"batch_data": [7, "x"]}'),
        (12, '{"batch_data": [{}, null]}'),
        (13, '{"batch_data": []}'),
        (14, '{"batch_data": null}'),
        (15, '{"batch_id": 15}'),
    ]
    got = {r["batch_id"]: r["reason"] for r in invalid_deliveries(deliveries(spark, rows)).collect()}
    assert got == {
        None: "null_batch_id", 0: "non_positive_batch_id", -3: "non_positive_batch_id", 5: "null_json",
        6: "malformed_json", 7: "malformed_json", 8: "malformed_json", 9: "malformed_json",
        10: "bad_batch_data", 11: "bad_element", 12: "bad_element",
    }


def test_element_fields(spark):
    doc = {"batch_id": 99, "batch_data": [
        {"entity_id": "7", "entity_type": "customer", "entity": {"first_name": " Ann ", "gender": "FF"}},
        {"entity_id": 7.5, "entity_type": 5, "entity": "scalar"},
        {"entity_type": "Customer ", "entity": None},
        {"entity_id": 12345678901234567890, "entity": [1, 2]},
        {"entity_id": 3, "entity_type": "product", "entity": {"unit_price": 12.0, "product_name": {"x": 1}}},
    ]}
    rows = explode_deliveries(deliveries(spark, [(1, json.dumps(doc))])).orderBy("position").collect()
    assert [(r["position"], r["entity_id"], r["entity_type"]) for r in rows] == [
        (0, 7, "customer"), (1, None, None), (2, None, "Customer "), (3, None, None), (4, 3, "product")]
    assert [r["batch_id"] for r in rows] == [1] * 5  # the column wins over the envelope
    assert rows[1]["entity_json_data"] is None and rows[2]["entity_json_data"] is None
    assert json.loads(rows[0]["entity_json_data"]) == doc["batch_data"][0]["entity"]
    assert '"unit_price":12.0' in rows[4]["entity_json_data"]


def test_scalar_texts_keep_digits_and_drop_containers(spark):
    df = spark.createDataFrame([
        ('{"first_name": "  Ab ", "unit_price": 12.0, "gender": true, "last_name": {"x": 1}, "product_name": [1]}',),
        ('{"unit_price": "12", "product_name": null}',),
        (None,),
    ], "entity_json_data STRING")
    rows = extract_fields(df).collect()
    assert (rows[0]["first_name"], rows[0]["unit_price"], rows[0]["gender"], rows[0]["last_name"], rows[0]["product_name"]) \
        == ("  Ab ", "12.0", "true", None, None)
    assert (rows[1]["unit_price"], rows[1]["product_name"]) == ("12", None)
    assert all(rows[2][m] is None for m in ("first_name", "unit_price"))


@pytest.mark.parametrize("text,value,error", [
    ("12", 12, None), ("-7", -7, None), ("12.5", None, "not_integer"), ("12.0", None, "not_integer"),
    ("abc", None, "not_integer"), ("3000000000", None, "out_of_range"), (None, None, None),
])
def test_strict_integer(spark, text, value, error):
    row = spark.createDataFrame([(text,)], "t STRING").select(
        J.strict_int(F.col("t")).alias("v"), J.int_error(F.col("t")).alias("e")).first()
    assert (row["v"], row["e"]) == (value, error)


def test_staging_quarantines_widths_and_prices(spark):
    events = spark.createDataFrame([
        (1, 1, 10, T0, "customer", json.dumps({"first_name": "x" * 51, "last_name": "ok", "gender": "F"})),
        (1, 2, 11, T0, "customer", json.dumps({"first_name": "ok", "last_name": "ok", "gender": "FF"})),
        (1, 3, 12, T0, "customer", json.dumps({"first_name": "ok", "gender": ""})),
        (1, 4, 20, T0, "product", json.dumps({"product_name": "p", "unit_price": 2.5})),
        (1, 5, 21, T0, "product", json.dumps({"product_name": "p", "unit_price": None})),
    ], SCHEMAS[ENTITY_EXTRACT])
    cust = {r["entity_event_id"]: r["reason"] for r in type_events(events.where("entity_type = 'customer'"), CUSTOMERS).collect()}
    assert cust[1] is not None and cust[2] is not None and cust[3] is None
    prod = {r["entity_event_id"]: (r["unit_price"], r["reason"]) for r in type_events(events.where("entity_type = 'product'"), PRODUCTS).collect()}
    assert prod[4][1] is not None and prod[5] == (None, None)


def test_counts_skip_null_keys_and_cancel(spark):
    src = spark.createDataFrame([(1, 1), (1, 2), (1, None), (2, 3)], "batch_id BIGINT, entity_event_id BIGINT")
    tgt = spark.createDataFrame([(1, 1), (1, 1), (2, 3)], "batch_id BIGINT, entity_event_id BIGINT")
    row = compare_counts(src, tgt, "entity_event_id", "entity_event_id").first()
    assert (row["raw_records_count"], row["stg_records_count"], row["records_audit_result"]) == (3, 3, "Match")
    lost = missing_in_target(src, tgt, "entity_event_id", "entity_event_id").collect()
    assert sorted((r["entity_event_id"] is None, r["entity_event_id"]) for r in lost) == [(False, 2), (True, None)]
    empty = spark.createDataFrame([], "batch_id BIGINT, entity_event_id BIGINT")
    row = compare_counts(empty, empty, "entity_event_id", "entity_event_id").first()
    assert (row["raw_batch_id_count"], row["batch_id_audit_result"], row["records_audit_difference"]) == (0, "Match", 0)


def _rules_wh(spark, rules):
    wh = Warehouse(spark, None, tempfile.mkdtemp(prefix="edge-"))
    wh.append(RECON_RULES, spark.createDataFrame(rules, SCHEMAS[RECON_RULES]))
    events = spark.createDataFrame([
        (1, 1, 10, T0, "customer", "{}"), (1, 2, 11, T0, "customer", "{}"), (2, 3, 12, T0, "Customer", "{}"),
    ], SCHEMAS[ENTITY_EXTRACT])
    wh.append(ENTITY_EXTRACT, events)
    wh.append(STG_CUSTOMERS, spark.createDataFrame([(1, 1, 10, "a", "b", "F")], SCHEMAS[STG_CUSTOMERS]))
    wh.append(STG_PRODUCTS, spark.createDataFrame([], SCHEMAS[STG_PRODUCTS]))
    return wh


def test_repeated_rule_is_audited_once_and_blank_filter_means_none(spark):
    base = ("RAW to STG", "raw", "entity_extract", "entity_event_id", None)
    wh = _rules_wh(spark, [
        (1, *base, "entity_type = 'customer'", "stg", "stg_customers", "entity_event_id"),
        (2, *base, "entity_type = 'customer'", "stg", "stg_customers", "entity_event_id"),
        (3, *base, "  ", "stg", "stg_customers", "entity_event_id"),
        (4, *base, "entity_type = 'customer' OR lower(entity_type) = 'customer' AND batch_id > 0", "stg", "stg_customers", "entity_event_id"),
    ])
    assert [r.reference_id for r in key_rules(wh)] == [1, 3, 4]
    ov = sorted((r["reference_id"], r["audit_id"], r["raw_records_count"]) for r in overview_run(wh).collect())
    assert ov == [(1, 1, 2), (3, 2, 3), (4, 3, 3)]
    detail = detail_run(wh).collect()
    # Rule 1 loses event 2; rules 3 and 4 see the 'Customer' event too.
    assert sorted((r["reference_id"], r["source_value"]) for r in detail) == [(1, "2"), (3, "2"), (3, "3"), (4, "2"), (4, "3")]
    assert [r["audit_id"] for r in sorted(detail, key=lambda r: r["audit_id"])] == [1, 2, 3, 4, 5]


def test_no_key_rules_gives_empty_results(spark):
    wh = _rules_wh(spark, [(1, "RAW to STG", "raw", "entity_extract", "batch_id", None, None, "stg", "stg_customers", "batch_id")])
    assert overview_run(wh).count() == 0
    assert detail_run(wh).count() == 0


def test_late_and_non_positive_batches_never_load(spark):
    wh = Warehouse(spark, None, tempfile.mkdtemp(prefix="edge-"))
    doc = lambda b: json.dumps({"batch_data": [{"entity_id": b, "entity_type": "product", "entity": {}}]})
    wh.append(BATCH_EXTRACT, deliveries(spark, [(3, doc(3)), (0, doc(0)), (None, doc(9))]))
    assert [r["batch_id"] for r in load_new_events(wh).collect()] == [3]
    wh.append(BATCH_EXTRACT, deliveries(spark, [(2, doc(2))]))
    assert load_new_events(wh).count() == 0


def test_literal_rows_keep_types_nulls_and_stay_in_the_jvm(spark):
    from tierline.functions.rows import literal_rows

    df = literal_rows(spark, [(1, "a", True), (None, None, None), (2**40, "", False)],
                      "n BIGINT, s STRING, b BOOLEAN")
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields] == [
        ("n", "bigint"), ("s", "string"), ("b", "boolean")]
    assert sorted(df.collect(), key=lambda r: (r["n"] is not None, r["n"] or 0)) == [
        (None, None, None), (1, "a", True), (2**40, "", False)]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ExistingRDD" not in plan and "Python" not in plan

    empty = literal_rows(spark, [], SCHEMAS[ENTITY_EXTRACT])
    assert empty.count() == 0
    assert [f.dataType for f in empty.schema.fields] == [f.dataType for f in SCHEMAS[ENTITY_EXTRACT].fields]
