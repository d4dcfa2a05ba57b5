"""A small worked case through cleaning, the join and all six gold KPIs.

Sales and readings below are made up for the test. O1 arrives twice and has
two readings (fan-out), O2 has no product and a reading sent twice, O3's
reading spells the time with 'T', O4 matches a reading filed under another
order, O5's flag of 2 is not an anomaly, O8's reading is one second off.
"""

from __future__ import annotations

import datetime as dt

import pytest

from storepulse.operators.cleaning import dedup_device_readings, dedup_sale_orders
from storepulse.operators.enrichment import silver_sales_readings
from storepulse.plans.gold import gold_frames
from storepulse.schemas import DEVICE_SCHEMA, SALE_SCHEMA

SALES = [
    ("O1", "C1", "North", "Store-001", "Mobile", 2, 300.0, 600.0, "2024-01-05 10:00:00"),
    ("O1", "C1", "North", "Store-001", "Mobile", 2, 300.0, 600.0, "2024-01-05 10:00:00"),
    ("O2", "C2", "North", "Store-002", None, 1, 400.0, 400.0, "2024-01-05 11:00:00"),
    ("O3", "C3", "South", "Store-003", "Printer", 3, 100.0, 300.0, "2024-01-05 12:00:00"),
    ("O4", "C4", "South", "Store-004", "Smartwatch", 1, 200.0, 200.0, "2024-01-06 09:00:00"),
    ("O5", "C5", "South", "Store-005", "Camera", 1, 100.0, 100.0, "2024-01-06 10:00:00"),
    ("O6", "C6", "North", "Store-006", "Tablet", 1, 50.0, 50.0, "2024-01-06 11:00:00"),
    ("O7", "C1", "North", "Store-001", "Laptop", 1, 900.0, 900.0, "2024-02-01 08:00:00"),
    ("O8", "C2", "North", "Store-002", "Mobile", 1, 70.0, 70.0, "2024-02-01 09:00:00"),
]
READINGS = [
    ("O1", "Store-001", "2024-01-05 10:00:00", "POS", "21.5", "OK", "0", None),
    ("O1", "Store-001", "2024-01-05 10:00:00", "Fridge", "9.0", "FAIL", "1", "Overheat"),
    ("O2", "Store-002", "2024-01-05 11:00:00", "POS", "22.0", None, "0", None),
    ("O2", "Store-002", "2024-01-05 11:00:00", "POS", "22.0", None, "0", None),
    ("O3", "Store-003", "2024-01-05T12:00:00", "POS", "23.0", "FAIL", "1", "Offline"),
    ("X9", "Store-004", "2024-01-06 09:00:00", "POS", "20.0", "OK", None, None),
    ("O5", "Store-005", "2024-01-06 10:00:00", "POS", "20.5", "OK", "2", None),
    ("O6", "Store-006", "2024-01-06 11:00:00", "POS", None, "OK", "0", None),
    ("O7", "Store-001", "2024-02-01 08:00:00", "POS", "21.0", "FAIL", "1", "Offline"),
    ("O8", "Store-002", "2024-02-01 09:00:01", "POS", "21.0", "OK", "0", None),
]
D5, D6, F1 = dt.date(2024, 1, 5), dt.date(2024, 1, 6), dt.date(2024, 2, 1)
JAN, FEB = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)


@pytest.fixture(scope="module")
def frames(spark):
    sales = spark.createDataFrame([s + (None,) * 5 for s in SALES], SALE_SCHEMA)
    readings = spark.createDataFrame(
        [(o, s, t, d, "DEV-1", temp, st, f, a, "1.0") for o, s, t, d, temp, st, f, a in READINGS],
        DEVICE_SCHEMA)
    deduped_sales = dedup_sale_orders(sales)
    deduped_readings = dedup_device_readings(readings)
    silver = silver_sales_readings(deduped_sales, deduped_readings)
    return deduped_sales, deduped_readings, silver, gold_frames(silver)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_cleaning_and_join_counts(frames):
    sales, readings, silver, _ = frames
    assert sales.count() == 8
    assert readings.count() == 9
    assert silver.count() == 8
    assert silver.select("OrderID").distinct().count() == 7
    assert silver.where("AnomalyFlag_Sales = 1").count() == 3


def test_regional_sales(frames):
    g = frames[3]
    assert rows(g["daily_sales_by_region"], "order_date", "Region", "total_sales",
                "total_units_sold", "distinct_orders") == [
        (D5, "North", 1600.0, 5, 2), (D5, "South", 300.0, 3, 1), (D6, "North", 50.0, 1, 1),
        (D6, "South", 300.0, 2, 2), (F1, "North", 900.0, 1, 1)]
    assert rows(g["monthly_sales_by_region"], "order_month", "Region", "total_sales",
                "total_units_sold", "distinct_orders") == [
        (JAN, "North", 1650.0, 6, 3), (JAN, "South", 600.0, 5, 3), (FEB, "North", 900.0, 1, 1)]


def test_anomaly_trend_and_conversion(frames):
    g = frames[3]
    assert rows(g["daily_anomaly_trend_by_store"], "order_date", "StoreID", "anomaly_count",
                "total_transactions", "anomaly_rate") == [
        (D5, 1, 1, 2, 0.5), (D5, 2, 0, 1, 0.0), (D5, 3, 1, 1, 1.0), (D6, 4, 0, 1, 0.0),
        (D6, 5, 0, 1, 0.0), (D6, 6, 0, 1, 0.0), (F1, 1, 1, 1, 1.0)]
    assert rows(g["daily_conversion_impact_by_store"], "order_date", "StoreID",
                "anomaly_orders", "total_orders", "successful_orders", "success_rate",
                "had_anomaly_day") == [
        (D5, 1, 1, 2, 1, 0.5, 1), (D5, 2, 0, 1, 1, 1.0, 0), (D5, 3, 1, 1, 0, 0.0, 1),
        (D6, 4, 0, 1, 1, 1.0, 0), (D6, 5, 0, 1, 1, 1.0, 0), (D6, 6, 0, 1, 1, 1.0, 0),
        (F1, 1, 1, 1, 0, 0.0, 1)]


def test_tiers_and_scores(frames):
    g = frames[3]
    assert rows(g["monthly_store_performance_tiers"], "order_month", "StoreID", "total_sales",
                "performance_tier") == [
        (JAN, 1, 1200.0, "High"), (JAN, 2, 400.0, "High"), (JAN, 3, 300.0, "Medium"),
        (JAN, 4, 200.0, "Medium"), (JAN, 5, 100.0, "Medium"), (JAN, 6, 50.0, "Low"),
        (FEB, 1, 900.0, "High")]
    scores = rows(g["monthly_store_weighted_score"], "order_month", "StoreID", "sales",
                  "anomalies", "performance_score")
    expected = [(JAN, 1, 1200.0, 1, 0.600000), (JAN, 2, 400.0, 0, 0.243478),
                (JAN, 3, 300.0, 1, -0.026087), (JAN, 4, 200.0, 0, 0.104348),
                (JAN, 5, 100.0, 0, 0.034783), (JAN, 6, 50.0, 0, 0.000000),
                (FEB, 1, 900.0, 1, 0.800000)]
    assert [r[:4] for r in scores] == [e[:4] for e in expected]
    for got, want in zip(scores, expected):
        assert got[4] == pytest.approx(want[4], abs=5e-7)
