"""Streaming jobs: stream equals batch, and stops and restarts neither lose nor repeat."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from storepulse.catalog import Lakehouse
from storepulse.functions import hour_grain, parse_order_time
from storepulse.operators.cleaning import dedup_device_readings, dedup_sale_orders
from storepulse.operators.timelines import first_sales
from storepulse.sources.messages import parse_sale_messages
from storepulse.sources.raw import RawSources
from storepulse.streaming.aggregates import stream_sales_by_region_hour
from storepulse.streaming.dedup import stream_dedup_orders
from storepulse.streaming.ingest import land_sale_stream
from storepulse.streaming.upsert import stream_silver_upsert
from tests.compare import diff_rows
from tests.conftest import data_dir


def collect(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def lake(spark, scratch_dir):
    return Lakehouse(root=f"{scratch_dir}/lake", prefix=f"s{abs(hash(scratch_dir)) % 10**8}")


@pytest.fixture()
def arriving(spark, scratch_dir):
    """Messages split into three files that 'arrive' one after another."""
    raw = RawSources(spark, data_dir("sf0.001")).hub_messages()
    landing = f"{scratch_dir}/landing"
    parts = [raw.where(F.col("hub_partition") % 3 == i) for i in range(3)]

    def deliver(i):
        parts[i].coalesce(1).write.mode("append").parquet(landing)

    def stream():
        return spark.readStream.schema(raw.schema).parquet(landing)

    return raw, deliver, stream


def test_land_sale_stream_equals_batch_parse_across_restarts(spark, lake, arriving):
    raw, deliver, stream = arriving
    for i in range(3):
        deliver(i)
        land_sale_stream(spark, stream(), lake)
    out = land_sale_stream(spark, stream(), lake)
    assert diff_rows(collect(out), collect(parse_sale_messages(raw))) == []


def test_stream_dedup_lands_each_order_once(spark, lake, arriving):
    raw, deliver, stream = arriving
    for i in range(3):
        deliver(i)
        stream_dedup_orders(spark, stream(), lake)
    out = stream_dedup_orders(spark, stream(), lake)
    batch = dedup_sale_orders(parse_sale_messages(raw))
    assert out.count() == batch.count()
    assert diff_rows(collect(out.select("OrderID")), collect(batch.select("OrderID"))) == []


def test_stream_hourly_sales_count_each_order_once(spark, lake, arriving):
    raw, deliver, stream = arriving
    for i in (2, 0, 1):
        deliver(i)
        last = collect(stream_sales_by_region_hour(spark, stream(), lake))
    again = collect(stream_sales_by_region_hour(spark, stream(), lake))
    assert diff_rows(again, last) == []
    at = parse_order_time("OrderTime")
    batch = (first_sales(raw).withColumn("at", at).where("at is not null")
             .groupBy(hour_grain("at").alias("window_start"), "Region").agg(F.count("*"), F.sum("SalesAmount")))
    assert diff_rows(again, collect(batch)) == []


def test_hours_follow_an_order_that_moves(spark, lake, scratch_dir):
    # Made-up sales: order a is first known for a day that it then leaves.
    def deliver(*sales):
        rows = [(0, seq, dt.datetime(2026, 1, 9, seq), bytearray(json.dumps({"OrderID": o, "OrderTime": t, "SalesAmount": x}).encode()))
                for seq, o, t, x in sales]
        spark.createDataFrame(rows, "hub_partition int, seq_no long, enqueued_at timestamp, body binary").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/bus")
        stream = spark.readStream.schema(spark.read.parquet(f"{scratch_dir}/bus").schema).parquet(f"{scratch_dir}/bus")
        return sorted((r[0].isoformat(), *r[1:]) for r in collect(stream_sales_by_region_hour(spark, stream, lake)))

    assert deliver((5, "a", "2026-01-01 10:59:59", 1.0), (6, None, "none", 1.0)) == [("2026-01-01T10:00:00", None, 1, 1.0)]
    assert deliver((4, "a", "2026-01-02 10:00:00", None), (7, None, "2026-01-03", 1.0)) == [("2026-01-02T10:00:00", None, 1, None)]
    assert deliver((3, None, "2026-01-03", 2.0), (8, "a", "2026-01-01", 9.0)) == [
        ("2026-01-02T10:00:00", None, 1, None), ("2026-01-03T00:00:00", None, 1, 2.0)]


def test_stream_silver_upsert_keeps_one_version_per_order(spark, lake, arriving):
    raw, deliver, stream = arriving
    readings = RawSources(spark, data_dir("sf0.001")).device_export()
    deduped = dedup_device_readings(readings)
    for i in range(3):
        deliver(i)
        stream_silver_upsert(spark, stream(), deduped, lake)
    again = collect(stream_silver_upsert(spark, stream(), deduped, lake))
    out = stream_silver_upsert(spark, stream(), deduped, lake)
    per_order = out.groupBy("OrderID").agg(F.countDistinct("SalesAmount", "OrderTime").alias("v"))
    assert per_order.where(F.col("v") > 1).count() == 0
    assert diff_rows(again, collect(out)) == []


def test_restart_after_the_catalog_forgot_the_table(spark, lake, arriving):
    raw, deliver, stream = arriving
    deliver(0)
    stream_sales_by_region_hour(spark, stream(), lake)
    first = collect(stream_sales_by_region_hour(spark, stream(), lake))
    # A new session without a persistent metastore sees the files but no table.
    spark.sql(f"DROP TABLE {lake.name('gold', 'sales_by_region_hour')}")
    deliver(1)
    deliver(2)
    final = collect(stream_sales_by_region_hour(spark, stream(), lake))
    assert sum(r[2] for r in final) > sum(r[2] for r in first)
    keys = {(r[0], r[1]) for r in first}
    assert keys <= {(r[0], r[1]) for r in final}


def test_generic_message_stream_reader(spark, lake, scratch_dir):
    from storepulse.sources.messages import read_message_stream
    raw = RawSources(spark, data_dir("sf0.001")).hub_messages()
    folder = f"{scratch_dir}/bus"
    raw.write.mode("overwrite").parquet(folder)
    stream = read_message_stream(spark, "parquet", {"path": folder}, keep=["seq_no"],
                                 schema=raw.schema)
    assert stream.isStreaming and stream.columns == ["seq_no", "body"]
    landed = land_sale_stream(spark, stream.select("body"), lake)
    assert diff_rows(collect(landed), collect(parse_sale_messages(raw))) == []
