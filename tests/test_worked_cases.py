"""Audits and analyses on a few rows each, with results worked out by hand.

All sales, readings, messages and registrations below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from storepulse.operators import analytics, quality, registry
from storepulse.schemas import DEVICE_SCHEMA, MESSAGE_SCHEMA, REGISTRY_SCHEMA, SALE_SCHEMA

JAN, FEB, APR = (dt.datetime(2025, m, 1) for m in (1, 2, 4))
D1, D2, D3, D8 = (dt.date(2025, 1, d) for d in (1, 2, 3, 8))


def sale(order, store="Store-001", time="2025-01-01 10:00:00", amount=10.0, product="Mobile", customer="C1"):
    return (order, customer, "North", store, product, 2, amount, amount, time) + (None,) * 5


def reading(store="Store-001", time="2025-01-01 10:00:00", device="DEV-1", temp="20.0", status="OK", flag="0",
            firmware="1.0", kind="POS", order="O1"):
    return (order, store, time, kind, device, temp, status, flag, None, firmware)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def make(spark):
    schemas = {"sales": SALE_SCHEMA, "readings": DEVICE_SCHEMA, "messages": MESSAGE_SCHEMA, "registry": REGISTRY_SCHEMA}
    return lambda kind, data: spark.createDataFrame(data, schemas.get(kind, kind))


def test_message_audits(make):
    broken, fine = bytearray(b'{"OrderID": '), bytearray(b'{"OrderID": "O1"}')
    messages = make("messages", [(1, 0, JAN, None, broken), (1, 0, JAN, None, broken), (2, 0, JAN, None, fine), (1, 1, JAN, None, fine)])
    assert [r[:2] for r in rows(quality.malformed_message_quarantine(messages))] == [(1, 0)]
    assert rows(quality.message_redelivery_audit(messages)) == [(0, 1, 2)]


def test_conflicting_versions_of_an_order(make):
    sales = make("sales", [sale("O1"), sale("O1"), sale("O1", amount=11.0), sale("O2"), sale("O2"), sale(None), sale(None, amount=1.0)])
    assert rows(quality.conflicting_order_duplicates(sales)) == [("O1", 3, 2)]


def test_readings_without_a_sale(make):
    readings = make("readings", [reading(), reading(time="2025-01-01 10:00:01"), reading(time="soon"), reading(store=None)])
    found = quality.orphan_device_readings(make("sales", [sale("O1")]), readings)
    assert rows(found.select("StoreID", "OrderTime", "reason")) == [
        ("Store-001", "2025-01-01 10:00:01", "no_sale"), ("Store-001", "soon", "bad_time"), (None, "2025-01-01 10:00:00", "no_sale")]


def test_spellings_and_unreadable_times(make):
    sales = make("sales", [sale("O1"), sale("O2", store="Store-002", time="01/02/2025"), sale("O3", time="01/02/2025"), sale("O4", store="x")])
    readings = make("readings", [reading(store="Store-1", time="soon"), reading(time=None)])
    assert rows(quality.store_id_spelling_conflicts(sales, readings)) == [(1, 2, ["Store-001", "Store-1"])]
    assert rows(quality.order_time_parse_failures(sales, readings)) == [("readings", "soon", 1), ("sales", "01/02/2025", 2)]


def test_late_messages_are_later_than_an_hour(make, spark):
    parsed = spark.sql("""select 0 as hub_partition, seq_no, 'O1' as OrderID, '2025-01-01T10:00:00Z' as OrderTime,
        timestamp_seconds(unix_seconds(timestamp'2025-01-01 10:00:00Z') + delay) as enqueued_at
        from values (1L, 3600), (2L, 3601), (2L, 3601) as t(seq_no, delay)""")
    assert rows(quality.late_sale_messages(parsed).select("seq_no", "delay_seconds")) == [(2, 3601)]


def test_stage_counts(make):
    sales, readings = make("sales", [sale("O1"), sale("O2")]), make("readings", [reading()])
    silver = make("OrderID string, AnomalyFlag_Sales int", [("O1", 1), ("O1", 0), (None, 1)])
    assert rows(quality.silver_stage_counts(sales.union(sales), sales, readings.union(readings), readings, silver)) == [(4, 2, 2, 1, 3, 1, 2)]


def test_readings_against_the_registry(make):
    # In service in January 2025, between 0 and 25 degrees, with firmware 1.0.
    known = make("registry", [(7, "DEV-1", "Store-001", "POS", "M", "1.0", JAN, FEB, 0.0, 25.0, JAN)])
    readings = make("readings", [
        reading(time="2025-01-02 10:00:00"), reading(time="2025-01-02 11:00:00", temp="25.5", firmware="2.0"),
        reading(time="2025-01-03 10:00:00", temp="25.0"), reading(time="2025-02-01 00:00:00", temp="99"), reading(device="DEV-9")])
    assert rows(registry.unregistered_device_readings(readings, known)) == [("DEV-1", 1, False), ("DEV-9", 1, True)]
    assert rows(registry.device_out_of_range_readings(readings, known)) == [("DEV-1", D2, 2, 1)]
    assert rows(registry.registry_firmware_drift(readings, known)) == [("DEV-1", 7, "1.0", "2.0", 1)]


def test_device_statistics(make):
    readings = make("readings", [reading(temp="10"), reading(temp="20", status="FAIL", flag="1"), reading(temp="n/a", status="OFFLINE"),
                                 reading(time="soon", temp="90", firmware="2.0", flag="1.0")])
    assert rows(analytics.firmware_anomaly_rates(readings)) == [("1.0", "POS", 3, 1, 1 / 3), ("2.0", "POS", 1, 1, 1.0)]
    assert rows(analytics.store_daily_device_health(readings)) == [(1, D1, 3, 2, 1)]
    assert rows(analytics.device_type_temperature_stats(readings)) == [(D1, "POS", 2, 10.0, 20.0, 15.0)]


def test_temperature_outliers(make):
    readings = make("readings", [reading(temp="20")] * 20 + [reading(temp="100", device="HOT")] + [reading(temp="5", kind="Fridge")] * 3)
    [(kind, device, _, _, temperature, z)] = rows(analytics.temperature_zscore_anomalies(readings))
    assert (kind, device, temperature) == ("POS", "HOT", 100.0) and z == pytest.approx(20 ** 0.5)


def test_monthly_rollup_and_anomaly_types(make):
    base = make("order_month timestamp, Region string, SalesAmount double, Quantity int, OrderID string, StoreID int, AnomalyFlag_Sales int, AnomalyType string",
                [(JAN, "North", 10.0, 1, "O1", 1, 1, "Heat"), (JAN, "North", 10.0, 1, "O1", 2, 1, "Heat"), (JAN, None, 5.0, 2, "O2", 1, 0, "Heat"), (FEB, "North", 1.0, 1, "O3", 1, 1, None)])
    assert rows(analytics.region_month_rollup(base)) == sorted([
        ("month_region", JAN, "North", 20.0, 2, 1), ("month_region", JAN, None, 5.0, 2, 1), ("month_region", FEB, "North", 1.0, 1, 1),
        ("month", JAN, None, 25.0, 4, 2), ("month", FEB, None, 1.0, 1, 1), ("all", None, None, 26.0, 5, 3)], key=str)
    assert rows(analytics.anomaly_type_monthly_counts(base)) == sorted([(JAN, "Heat", 2, 2), (FEB, None, 1, 1)], key=str)


def test_tier_changes_count_only_after_the_month_before(make):
    tiers = make("order_month timestamp, StoreID int, performance_tier string", [(JAN, 1, "High"), (FEB, 1, "Low"), (APR, 1, "High"), (FEB, 2, "Low")])
    assert rows(analytics.store_tier_transitions(tiers)) == [(FEB, 1, "High", "Low", True)]


def test_trailing_week_spans_calendar_days(make):
    daily = make("order_date date, Region string, total_sales double, distinct_orders long", [(D1, "North", 1.0, 1), (D2, "North", 2.0, 1), (D8, "North", 4.0, 3), (D8, "South", 8.0, 1)])
    assert rows(analytics.rolling_sales_by_region(daily)) == sorted([(D1, "North", 1.0, 1), (D2, "North", 3.0, 2), (D8, "North", 6.0, 4), (D8, "South", 8.0, 1)], key=str)


def test_monthly_sales_by_category_and_customer(make):
    sales = make("sales", [sale("O1"), sale("O2", product="Laptop", customer=None), sale("O3", product="Kettle"), sale("O4", time="soon")])
    assert rows(analytics.product_category_monthly_sales(sales)) == sorted([(JAN, "Electronics", 2, 20.0, 4), (JAN, None, 1, 10.0, 2)], key=str)
    assert rows(analytics.customer_monthly_spend(sales)) == [("C1", JAN, 2, 20.0, 4)]


def test_longest_run_of_anomaly_days(make):
    impact = make("order_date date, StoreID int, had_anomaly_day int", [(D1, 1, 1), (D2, 1, 1), (D3, 1, 0), (D8, 1, 1), (D1, 2, 1), (D3, 2, 1), (D3, None, 1)])
    assert rows(analytics.store_failure_streaks(impact)) == [(1, 2, D1, D2), (2, 1, D1, D1)]


def test_best_stores_and_regional_shares(make):
    totals = make("order_month timestamp, StoreID int, total_sales double", [(JAN, 1, 9.0), (JAN, 2, 5.0), (JAN, 3, 5.0), (JAN, 4, 1.0), (JAN, 5, None)])
    assert rows(analytics.top_stores_by_month(totals, 2)) == [(JAN, 1, 9.0, 1), (JAN, 2, 5.0, 2), (JAN, 3, 5.0, 2)]
    monthly = make("order_month timestamp, Region string, total_sales double", [(JAN, "North", 3.0), (JAN, None, 1.0), (FEB, "North", 0.0)])
    assert rows(analytics.region_sales_share(monthly)) == sorted([(JAN, "North", 3.0, 0.75), (JAN, None, 1.0, 0.25), (FEB, "North", 0.0, None)], key=str)
