"""Estimated losses against exact counts."""

import os

import duckdb

from tierline.plans import losses

EXACT = """
WITH e AS (SELECT DISTINCT 'stg_' || entity_type || 's' AS target, CAST(date_trunc('month', extraction_date) AS DATE) AS m, entity_event_id AS id
  FROM '{0}/entity_extract.parquet' WHERE entity_type IN ('customer', 'product') AND extraction_date IS NOT NULL),
s AS (SELECT 'stg_customers' AS target, entity_event_id AS id FROM '{0}/stg_customers.parquet' UNION SELECT 'stg_products', entity_event_id FROM '{0}/stg_products.parquet'),
r AS (SELECT DISTINCT a.target, a.m AS a, b.m AS b FROM e a JOIN e b ON a.target = b.target AND a.m <= b.m)
SELECT r.target, a, b, count(DISTINCT e.id) AS n, count(DISTINCT CASE WHEN s.id IS NULL THEN e.id END) AS lost
FROM r JOIN e ON e.target = r.target AND e.m BETWEEN a AND b LEFT JOIN s ON s.target = e.target AND s.id = e.id GROUP BY ALL
"""


def test_estimates_stay_within_the_stated_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    got = {(r.target_object, r.from_month, r.to_month): r.estimated_lost for r in losses.estimated_losses_by_period(spark, folder).collect()}
    exact = duckdb.sql(EXACT.format(folder)).fetchall()
    assert len(got) == len(exact) > 10
    for target, a, b, n, lost in exact:
        assert abs(got[target, a, b] - lost) <= 0.05 * lost + 0.005 * n


def test_small_sketches_are_off_by_their_share(spark, monkeypatch):
    """With 1,024 ids kept of 200,000, the error stays within four times sqrt(lost * all / 1024)."""
    monkeypatch.setattr(losses, "SKETCH_SIZE", 10)
    ids = spark.range(200_000)
    sketch = lambda df: df.agg(losses.F.theta_sketch_agg("id", 10).alias("s"))
    both = sketch(ids).crossJoin(sketch(ids.where("id % 10 != 0")).withColumnRenamed("s", "t"))
    estimate = both.select(losses.F.theta_sketch_estimate(losses.F.theta_difference("s", "t"))).first()[0]
    assert abs(estimate - 20_000) < 4 * (20_000 * 200_000 / 1024) ** 0.5
