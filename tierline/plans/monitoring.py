"""Learned monitoring: unusual deliveries and events likely to be lost in staging."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.functions import json as J
from tierline.functions.rows import keep_rows, literal_rows
from tierline.model import BATCH_EXTRACT, ENTITY_EXTRACT, MISSING_IN_TARGET, RECON_DETAIL, STAGE_SPECS
from tierline.operators.incremental import high_water_marks
from tierline.plans.ingest import with_validation
from tierline.sources.warehouse import Warehouse

# Robust z-score above which a delivery counts as unusual (Iglewicz and Hoaglin).
ANOMALY_SCORE = 3.5
# Scale that makes the median absolute deviation comparable to a standard deviation.
MAD_SCALE = 0.6745
# Stands for the month of deliveries without an extraction date, which form groups of their own.
NO_MONTH = "DATE '0001-01-01'"


def _robust_scores(df: DataFrame, keys: list[str], value: str, prefix: str) -> DataFrame:
    """Median, MAD and robust z-score of `value` within each group of `keys`.

    Both the median and the MAD come from `percentile_approx`, which merges
    bounded sketches per task, so a group holding most rows never sits whole
    in one task.
    """
    med = df.groupBy(*keys).agg(F.percentile_approx(value, 0.5, 1000).alias(f"{prefix}_median"))
    with_med = df.join(med, keys, "left")
    dev = with_med.withColumn("__dev", F.abs(F.col(value) - F.col(f"{prefix}_median")))
    mad = dev.groupBy(*keys).agg(F.percentile_approx("__dev", 0.5, 1000).alias(f"{prefix}_mad"))
    scored = dev.join(mad, keys, "left")
    z = F.when(
        F.col(f"{prefix}_mad") > 0,
        F.lit(MAD_SCALE) * (F.col(value) - F.col(f"{prefix}_median")) / F.col(f"{prefix}_mad"),
    ).otherwise(F.when(F.col(value) == F.col(f"{prefix}_median"), F.lit(0.0)).otherwise(F.lit(None)))
    return scored.withColumn(f"{prefix}_score", z.cast("double")).drop("__dev")


def volume_anomalies(deliveries: DataFrame) -> DataFrame:
    """Score every valid delivery against its month and source system.

    Features are the element count and the customer share of elements. A
    delivery is flagged when either robust z-score exceeds 3.5, or when its
    group's values are all equal and it differs from them.
    """
    checked = with_validation(deliveries.where(F.col("batch_id") > 0))
    types = F.transform(
        J.delivery_elements(F.col("__doc")), lambda e: e.getField("entity_type")
    )
    source = J.scalar(F.col("__doc.source_system"))
    feats = keep_rows(
        checked,
        F.col("reason").isNull(),
        "batch_id",
        "extraction_date",
        F.coalesce(source, F.lit("unknown")).alias("source_system"),
        F.expr(f"coalesce(trunc(to_date(extraction_date), 'month'), {NO_MONTH})").alias("period"),
        types.alias("__types"),
    ).select(
        "batch_id", "extraction_date", "source_system", "period",
        F.size("__types").cast("double").alias("elements"),
        F.when(F.size("__types") > 0, F.size(F.filter("__types", lambda t: t == "customer")) / F.size("__types"))
        .otherwise(F.lit(0.0)).alias("customer_share"),
    )
    keys = ["source_system", "period"]
    scored = _robust_scores(_robust_scores(feats, keys, "elements", "size"), keys, "customer_share", "mix")
    flag_size = F.coalesce(F.abs(F.col("size_score")) > ANOMALY_SCORE, F.col("size_score").isNull())
    flag_mix = F.coalesce(F.abs(F.col("mix_score")) > ANOMALY_SCORE, F.col("mix_score").isNull())
    return scored.select(
        "batch_id", "extraction_date", "source_system", F.expr(f"nullif(period, {NO_MONTH})").alias("period"),
        F.col("elements").cast("bigint").alias("elements"),
        F.round("customer_share", 4).alias("customer_share"),
        F.col("size_median").alias("expected_elements"),
        F.round("size_score", 3).alias("size_score"),
        F.round("mix_score", 3).alias("mix_score"),
        (flag_size | flag_mix).alias("is_anomaly"),
        F.when(flag_size & flag_mix, "size_and_mix").when(flag_size, "size").when(flag_mix, "mix").alias("reason"),
    )


FEATURES = [
    "is_customer", "body_chars", "members", "missing_staged", "long_text", "bad_price",
    "batch_events", "copies", "null_entity_id",
]


def event_features(events: DataFrame) -> DataFrame:
    """Per raw customer or product event: features that may explain a staging loss."""
    exact = events.where(F.col("entity_type").isin([s.entity_type for s in STAGE_SPECS]))
    members = ["first_name", "last_name", "gender", "product_name", "unit_price"]
    texts = J.scalar_texts(F.col("entity_json_data"), members)
    is_customer = F.col("entity_type") == "customer"
    missing = F.when(
        is_customer,
        sum((texts.getField(m).isNull().cast("int") for m in ("first_name", "last_name", "gender")), F.lit(0)),
    ).otherwise(sum((texts.getField(m).isNull().cast("int") for m in ("product_name", "unit_price")), F.lit(0)))
    long_text = F.greatest(
        *[F.coalesce((F.char_length(texts.getField(m)) > 50).cast("int"), F.lit(0)) for m in ("first_name", "last_name", "product_name")],
        F.coalesce((F.char_length(texts.getField("gender")) > 1).cast("int"), F.lit(0)),
    )
    bad_price = F.when(~is_customer, F.coalesce(J.int_error(texts.getField("unit_price")).isNotNull().cast("int"), F.lit(0))).otherwise(0)
    per_batch = exact.groupBy("batch_id").agg(F.count(F.lit(1)).alias("batch_events"))
    copies = exact.groupBy("entity_event_id").agg(F.count(F.lit(1)).alias("copies"))
    return (
        exact.select(
            "batch_id", "entity_event_id", "entity_type",
            is_customer.cast("double").alias("is_customer"),
            F.coalesce(F.char_length("entity_json_data"), F.lit(0)).cast("double").alias("body_chars"),
            F.coalesce(F.size(F.json_object_keys("entity_json_data")), F.lit(0)).cast("double").alias("members"),
            missing.cast("double").alias("missing_staged"),
            long_text.cast("double").alias("long_text"),
            bad_price.cast("double").alias("bad_price"),
            F.col("entity_id").isNull().cast("double").alias("null_entity_id"),
        )
        .join(per_batch, "batch_id", "left")
        .join(copies, "entity_event_id", "left")
        .withColumn("batch_events", F.col("batch_events").cast("double"))
        .withColumn("copies", F.col("copies").cast("double"))
    )


def loss_risk(wh: Warehouse) -> DataFrame:
    """Train on events the staging loads already passed; score events above the marks.

    Label: the event was reported 'Missing in target table' by a past detail
    audit of its staging table. Training rows are the events at or below
    their table's staging mark (staging has seen them); new events are those
    above it. The model is a logistic regression fitted with MLlib, which
    trains on the partitioned rows without collecting them. As long as staging
    has seen no events, nothing can be learned and nothing is scored.
    """
    events = wh.table(ENTITY_EXTRACT)
    feats = event_features(events)
    marks = {s.entity_type: high_water_marks(wh.table(s.table), "batch_id")["batch_id"] for s in STAGE_SPECS}
    target_of = F.lit(None).cast("string")
    mark_of = F.lit(None).cast("bigint")
    for s in STAGE_SPECS:
        target_of = F.when(F.col("entity_type") == s.entity_type, F.lit(s.table)).otherwise(target_of)
        mark_of = F.when(F.col("entity_type") == s.entity_type, F.lit(marks[s.entity_type])).otherwise(mark_of)
    feats = feats.withColumn("target_object", target_of).withColumn("__mark", mark_of)
    lost = (
        wh.table(RECON_DETAIL)
        .where(F.col("audit_result") == F.lit(MISSING_IN_TARGET))
        .select("target_object", F.col("source_value").try_cast("bigint").alias("entity_event_id"))
        .where(F.col("entity_event_id").isNotNull())
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    labelled = feats.join(lost, ["target_object", "entity_event_id"], "left").withColumn(
        "label", F.coalesce("label", F.lit(0.0))
    )
    train = labelled.where(F.col("batch_id") <= F.col("__mark"))
    score = labelled.where(F.col("batch_id") > F.col("__mark"))
    if train.isEmpty():
        return literal_rows(wh.spark, [], "target_object STRING, batch_id BIGINT, entity_event_id BIGINT, loss_probability DOUBLE")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(score)
    return scored.select(
        "target_object", "batch_id", "entity_event_id",
        F.round(vector_to_array("probability")[1], 6).alias("loss_probability"),
    )


# -- jobs over a folder of tables -------------------------------------------


def batch_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries whose size or type mix departs from their month and source system."""
    return volume_anomalies(Warehouse(spark, root).table(BATCH_EXTRACT, spread=True))


def loss_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Loss probability of each event above the staging marks, learned from past audits."""
    return loss_risk(Warehouse(spark, root))
