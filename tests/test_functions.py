"""Column rules: time parsing, grains, store codes, categories, flags, temperatures, bodies."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storepulse.functions import (
    anomaly_flag,
    body_defect,
    day_grain,
    hour_grain,
    month_grain,
    normalize_store_id,
    numeric_temperature,
    parse_order_time,
    parse_sale_body,
    product_category,
)


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


UTC = dt.timezone.utc


def instant(*args):
    return dt.datetime(*args)


@pytest.mark.parametrize("text, expected", [
    ("2025-03-01 10:00:00", instant(2025, 3, 1, 10)),
    ("2025-03-01T10:00:00", instant(2025, 3, 1, 10)),
    (" 2025-03-01 10:00:00", instant(2025, 3, 1, 10)),
    ("2025-03-01 10:00:00 ", instant(2025, 3, 1, 10)),
    ("\t2025-03-01 10:00:00\n", instant(2025, 3, 1, 10)),
    ("2025-03-01 10:00:00.123", instant(2025, 3, 1, 10, 0, 0, 123000)),
    ("2025-03-01 10:00:00.123456", instant(2025, 3, 1, 10, 0, 0, 123456)),
    ("2025-03-01T10:00:00Z", instant(2025, 3, 1, 10)),
    ("2025-03-01T12:00:00+02:00", instant(2025, 3, 1, 10)),
    ("2025-03-01 10:00", instant(2025, 3, 1, 10)),
    ("2025-03-01", instant(2025, 3, 1)),
    ("03/01/2025 10:00", None),
    ("T2025-03-01 10:00:00", None),
    ("2025-13-01 10:00:00", None),
    ("2025-02-30 10:00:00", None),
    ("2025-03-01 10:00:00.1234567", None),
    ("", None),
    (None, None),
])
def test_parse_order_time(spark, text, expected):
    assert one_column(spark, [text], parse_order_time) == [expected]


def test_parse_order_time_ignores_session_time_zone(spark):
    values = ["2025-03-01 10:00:00", "2025-03-01", "2025-03-31T23:30:00-01:00"]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(v,) for v in values], "v string")
        got = [r[0] for r in df.select(F.unix_seconds(parse_order_time("v"))).collect()]
        grains = df.select(day_grain(parse_order_time("v")),
                           F.unix_seconds(month_grain(parse_order_time("v")))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1740823200, 1740787200, 1743467400]
    assert [tuple(r) for r in grains] == [
        (dt.date(2025, 3, 1), 1740787200), (dt.date(2025, 3, 1), 1740787200),
        (dt.date(2025, 4, 1), 1743465600)]


def test_grains(spark):
    df = spark.createDataFrame([(instant(2025, 11, 28, 23, 59, 59),)], "t timestamp")
    row = df.select(day_grain("t"), month_grain("t"), hour_grain("t")).first()
    assert tuple(row) == (dt.date(2025, 11, 28), instant(2025, 11, 1), instant(2025, 11, 28, 23))


@pytest.mark.parametrize("code, expected", [
    ("Store-001", 1), ("Store-1", 1), (" Store-001", 1), ("Store-001 ", 1),
    ("Store-Store-7", 7), ("Store-001\t", 1), ("store-001", None), ("STORE-001", None), ("Store-x", None),
    ("Store-1.0", None), ("Store-99999999999", None), (None, None),
])
def test_normalize_store_id(spark, code, expected):
    assert one_column(spark, [code], normalize_store_id) == [expected]


@pytest.mark.parametrize("product, expected", [
    ("Mobile", "Electronics"), ("Laptop", "Electronics"), ("Tablet", "Electronics"),
    ("Printer", "Peripherals"), ("Smartwatch", "Wearables"), ("mobile", None),
    (" Mobile", None), ("Mobile ", None), ("Camera", None), ("Unknown", None),
    ("x" * 5000, None), (None, None),
])
def test_product_category(spark, product, expected):
    assert one_column(spark, [product], product_category) == [expected]


@pytest.mark.parametrize("flag, expected", [
    ("1", 1), ("01", 1), ("1.0", 1), (" 1 ", 1), ("1\r\n", 1), ("0", 0), ("2", 0), ("1.9", 0),
    ("true", 0), ("", 0), (None, 0), ("1e0", 0),
])
def test_anomaly_flag(spark, flag, expected):
    assert one_column(spark, [flag], anomaly_flag) == [expected]


@pytest.mark.parametrize("text, expected", [
    ("21.5", 21.5), (" 21.5 ", 21.5), ("-16.5", -16.5), ("999.9", 999.9), ("30", 30.0),
    ("21,5", None), ("n/a", None), ("NaN", None), ("", None), ("Infinity", None),
    ("1e3", None), (None, None),
])
def test_numeric_temperature(spark, text, expected):
    assert one_column(spark, [text], numeric_temperature) == [expected]


# Message bodies below are made up for the test.
BODIES = [
    '{"OrderID":"SO-1","Quantity":2,"SalesAmount":3,"OrderTime":"2025-03-01 10:00:00"}',
    '{"OrderID":"SO-2","Quantity":"2","SalesAmount":3.5}',
    '{"orderId":"SO-3","Quantity":1}',
    '{"OrderID":"SO-4","Channel":"web","Product":null}',
    '{bad', '', '   ', '{"OrderID": "SO-5", "Quantity": 1, "Sal', '[1,2]', '"text"', '42',
    '{"OrderID":"SO-6"} trailing', '\n\t ', '\n{"OrderID":"SO-7"}\n', "{'OrderID':'SO-8'}",
]


def test_parse_sale_body(spark):
    df = spark.createDataFrame([(b,) for b in BODIES], "b string")
    rows = df.select(parse_sale_body("b").alias("s"), body_defect("b").alias("d")).select(
        "s.OrderID", "s.Quantity", "s.SalesAmount", "s.Product", "d").collect()
    got = [tuple(r) for r in rows]
    assert got[0] == ("SO-1", 2, 3.0, None, None)
    assert got[1] == ("SO-2", None, 3.5, None, None)
    assert got[2] == (None, 1, None, None, None)
    assert got[3] == ("SO-4", None, None, None, None)
    assert got[4] == (None, None, None, None, "invalid_json")
    assert got[5] == (None, None, None, None, "empty")
    assert got[6] == (None, None, None, None, "empty")
    for row in got[7:12]:
        assert row == (None, None, None, None, "invalid_json")
    assert got[12] == (None, None, None, None, "empty")
    assert got[13] == ("SO-7", None, None, None, None)
    assert got[14] == (None, None, None, None, "invalid_json")
