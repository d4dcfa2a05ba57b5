"""Edge cases of cleaning, the join and the KPIs, on small rows built here.

All sales and readings below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from storepulse.operators import kpis, scoring
from storepulse.operators.cleaning import dedup_device_readings, dedup_sale_orders
from storepulse.operators.enrichment import silver_sales_readings
from storepulse.schemas import DEVICE_SCHEMA, SALE_SCHEMA


def sale(order, store, time, amount=10.0, region="North", product="Mobile"):
    return (order, "C1", region, store, product, 1, amount, amount, time) + (None,) * 5


def reading(order, store, time, device="POS", flag="0"):
    return (order, store, time, device, "DEV-1", "20.0", "OK", flag, None, "1.0")


def frames(spark, sales, readings):
    s = spark.createDataFrame(sales, SALE_SCHEMA)
    r = spark.createDataFrame(readings, DEVICE_SCHEMA)
    return dedup_sale_orders(s), dedup_device_readings(r)


def test_store_spellings_do_not_match(spark):
    s, r = frames(spark, [sale("O1", "Store-001", "2025-03-01 10:00:00")],
                  [reading("O1", "Store-1", "2025-03-01 10:00:00")])
    assert silver_sales_readings(s, r).count() == 0


def test_null_order_ids_collapse_to_one_sale(spark):
    s, _ = frames(spark, [sale(None, "Store-001", "2025-03-01 10:00:00"),
                          sale(None, "Store-002", "2025-03-01 11:00:00"),
                          sale(None, "Store-003", "2025-03-01 12:00:00")], [])
    assert s.count() == 1


def test_two_spellings_of_one_reading_both_survive_and_join(spark):
    s, r = frames(spark, [sale("O1", "Store-001", "2025-03-01 10:00:00")],
                  [reading("O1", "Store-001", " 2025-03-01 10:00:00"),
                   reading("O1", "Store-001", "2025-03-01T10:00:00")])
    assert r.count() == 2
    assert silver_sales_readings(s, r).count() == 2


def test_anomalous_row_without_order_id_gives_null_rates(spark):
    s, r = frames(spark, [sale(None, "Store-009", "2025-03-01 10:00:00")],
                  [reading("X", "Store-009", "2025-03-01 10:00:00", flag="1")])
    base = kpis.prepare_gold_base(silver_sales_readings(s, r))
    trend = kpis.daily_anomaly_trend_by_store(base).first()
    impact = kpis.daily_conversion_impact_by_store(base).first()
    assert (trend["anomaly_count"], trend["total_transactions"], trend["anomaly_rate"]) == (1, 0, None)
    assert (impact["successful_orders"], impact["success_rate"], impact["had_anomaly_day"]) == (-1, None, 1)


def totals(spark, rows):
    return spark.createDataFrame(rows, "order_month timestamp, StoreID int, total_sales double, "
                                       "anomalies bigint")


def test_all_tied_stores_are_high_with_full_sales_score(spark):
    m = dt.datetime(2025, 3, 1)
    t = totals(spark, [(m, 1, 100.0, 0), (m, 2, 100.0, 3), (m, 3, 100.0, 1)])
    tiers = {r["StoreID"]: r["performance_tier"]
             for r in scoring.monthly_store_performance_tiers(t).collect()}
    assert set(tiers.values()) == {"High"}
    norm = scoring.min_max_normalized_kpis(t).collect()
    assert {r["sales_norm"] for r in norm} == {1.0}


def test_store_without_amounts_ranks_last_with_null_score(spark):
    m = dt.datetime(2025, 3, 1)
    t = totals(spark, [(m, 1, 300.0, 0), (m, 2, 100.0, 1), (m, 3, None, 0)])
    tiers = {r["StoreID"]: r["performance_tier"]
             for r in scoring.monthly_store_performance_tiers(t).collect()}
    assert tiers[3] == "Low"
    score = {r["StoreID"]: r["performance_score"]
             for r in scoring.monthly_store_weighted_score(t).collect()}
    assert score[3] is None and score[1] == 0.8


def test_lone_store_scores_full_sales_and_no_anomaly_penalty(spark):
    m = dt.datetime(2025, 4, 1)
    t = totals(spark, [(m, 7, 50.0, 4)])
    row = scoring.monthly_store_weighted_score(t).first()
    tier = scoring.monthly_store_performance_tiers(t).first()
    assert row["performance_score"] == 0.8 and tier["performance_tier"] == "High"


def test_unparsable_time_never_joins(spark):
    s, r = frames(spark, [sale("O1", "Store-001", "03/01/2025 10:00")],
                  [reading("O1", "Store-001", "03/01/2025 10:00")])
    assert silver_sales_readings(s, r).count() == 0
    assert s.where(F.col("OrderTime") == "03/01/2025 10:00").count() == 1
