"""Jobs don't disturb each other's tables, and stored tables outlive a session."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from storepulse import jobs
from storepulse.plans.backfill import monthly_backfill
from storepulse.sources.tables import merge_by_key, overwrite_merge_schema, save_table
from storepulse.streaming.upsert import stream_silver_upsert
from tests.conftest import data_dir
from tests.test_tables import lake


def test_a_result_stays_readable_after_other_jobs_and_its_own_rerun(spark):
    folder = data_dir("sf0.001")
    first = jobs.build_bronze_layer(spark, folder)
    jobs.land_registry_snapshot(spark, folder)
    second = jobs.build_bronze_layer(spark, folder)
    assert sorted(first.collect()) == sorted(second.collect())


def test_jobs_run_at_the_same_time(spark):
    folder = data_dir("sf0.001")
    together = [jobs.build_bronze_layer, jobs.land_registry_snapshot, jobs.reset_layer_table, jobs.gold_table_preview]
    with ThreadPoolExecutor(len(together)) as pool:
        counts = list(pool.map(lambda job: job(spark, folder).count(), together))
    assert counts == [job(spark, folder).count() for job in together]


def test_tables_that_the_catalog_forgot_keep_their_rows(spark, lake):
    name, location = lake.name("bronze", "kept"), lake.location("bronze", "kept")
    save_table(spark.createDataFrame([(1, 1, "a"), (2, 1, "b")], "k int, v int, old string"), name, location)
    spark.sql(f"DROP TABLE {name}")
    newer = spark.createDataFrame([(2, 2, "c")], "k int, v int, old string")
    assert sorted(map(tuple, merge_by_key(spark, newer, name, location, "k", "v").collect())) == [(1, 1, "a"), (2, 2, "c")]
    spark.sql(f"DROP TABLE {name}")
    merged = overwrite_merge_schema(spark, spark.createDataFrame([(3, 1)], "k int, fresh int"), name, location)
    assert merged.columns == ["k", "v", "old", "fresh"]


def test_backfill_picks_up_changed_sales_and_resumes(spark, scratch_dir):
    job = jobs.Job(spark, data_dir("sf0.001"))
    silver = job.silver().cache()
    paths = (f"{scratch_dir}/table", f"{scratch_dir}/progress", f"{scratch_dir}/work")
    total = lambda frame: round(frame.agg(F.sum("total_sales")).first()[0], 2)
    first = total(monthly_backfill(spark, silver, *paths))
    doubled = silver.withColumn("SalesAmount", F.col("SalesAmount") * 2)
    assert total(monthly_backfill(spark, doubled, *paths)) == round(2 * first, 2)
    # A stopped run has logged some months and no end.
    months = [r[0] for r in spark.read.parquet(paths[0]).select("month_key").distinct().orderBy("month_key").collect()]
    spark.createDataFrame([(2, months[0])], "run int, month_key int").write.mode("append").parquet(paths[1])
    resumed = monthly_backfill(spark, silver, *paths)
    assert first < total(resumed) < 2 * first


def test_an_order_whose_new_version_matches_nothing_disappears(spark, lake, scratch_dir):
    # Messages and readings are made up for the test.
    readings = spark.createDataFrame(
        [("o1", "Store-001", "2025-03-01 10:00:00", "POS", "POS-1", "20", "OK", "0", None, "1")],
        "OrderID string, StoreID string, OrderTime string, DeviceType string, DeviceID string, Temperature string, "
        "DeviceStatus string, AnomalyFlag string, AnomalyType string, FirmwareVersion string")
    body = '{{"OrderID":"o1","StoreID":"Store-001","OrderTime":"{}","SalesAmount":5.0}}'
    for hour, rows in (("10", 1), ("11", 0), ("10", 1)):
        message = spark.createDataFrame([(bytearray(body.format(f"2025-03-01 {hour}:00:00"), "utf-8"),)], "body binary")
        message.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/bus")
        stream = spark.readStream.schema("body binary").parquet(f"{scratch_dir}/bus")
        assert stream_silver_upsert(spark, stream, readings, lake).count() == rows
        assert stream_silver_upsert(spark, stream, readings, lake).count() == rows
