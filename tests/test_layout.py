"""Layouts: partition pruning, Z-order clustering that keeps rows, layout profiles."""

from __future__ import annotations

from pyspark.sql import functions as F

from storepulse import jobs
from storepulse.catalog import Lakehouse
from storepulse.operators.layout import partition_pruned_read, write_partitioned, zorder_cluster, zorder_key
from storepulse.sources.tables import save_table
from tests.conftest import data_dir


def test_pruned_read_touches_only_its_partition(spark):
    folder = data_dir("sf0.001")
    copy = jobs.partition_silver_by_region_date(spark, folder)
    region, day = copy.where(F.col("Region") == "North").select("Region", "order_date").first()
    name = Lakehouse.for_source(spark, folder, "partition_silver_by_region_date").name("silver", "iot_cleaned_zorder")
    df = partition_pruned_read(spark, name, region, day)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    files = df.inputFiles()
    assert files and all(f"order_date={day.isoformat()}" in f and "Region=North" in f
                         for f in files)
    want = copy.where((F.col("Region") == region) & (F.col("order_date") == day)).count()
    assert df.count() == want > 0


def test_layout_profile_counts_rows_per_partition(spark):
    profile = jobs.table_layout_profile(spark, data_dir("sf0.001"))
    silver = jobs.silver_sales_readings(spark, data_dir("sf0.001"))
    assert profile.agg(F.sum("row_count")).first()[0] == silver.count()
    assert profile.where((F.col("file_count") < 1) | (F.col("total_bytes") < 1)).count() == 0
    assert profile.count() == silver.select("Region", F.to_date("OrderTime")).distinct().count()


def files_covering(spark, name, column, value):
    stats = (spark.table(name).groupBy(F.col("_metadata.file_path").alias("f"))
             .agg(F.min(column).alias("lo"), F.max(column).alias("hi")))
    return stats.where((F.col("lo") <= value) & (F.col("hi") >= value)).count()


def test_zorder_keeps_rows_and_narrows_file_ranges(spark, scratch_dir):
    lake = Lakehouse(root=f"{scratch_dir}/lake", prefix=f"z{abs(hash(scratch_dir)) % 10**8}")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {lake.namespace('silver')}")
    name = lake.name("silver", "clustered")
    cats = F.element_at(F.array(*[F.lit(c) for c in ["Electronics", "Peripherals", "Wearables"]]),
                        (F.col("id") % 3 + 1).cast("int"))
    rows = (spark.range(20000)
            .select(F.lit("North").alias("Region"), F.lit("2025-03-01").cast("date").alias("order_date"),
                    ((F.col("id") * 7919) % 200).cast("int").alias("StoreID"),
                    F.when(F.col("id") % 10 == 0, F.lit(None)).otherwise(cats).alias("ProductCategory"),
                    F.col("id").alias("seq"))
            .repartition(8))
    save_table(rows, name, lake.location("silver", "clustered"), partition_by=["Region", "order_date"])
    before = [files_covering(spark, name, "StoreID", v) for v in (5, 77, 150)]
    content = sorted(tuple(r) for r in spark.table(name).collect())
    zorder_cluster(spark, name, ["Region", "order_date"], ["StoreID", "ProductCategory"],
                   lake.location("silver", "clustered"))
    after = [files_covering(spark, name, "StoreID", v) for v in (5, 77, 150)]
    assert sorted(tuple(r) for r in spark.table(name).collect()) == content
    assert all(a <= b for a, b in zip(after, before))
    assert sum(after) < sum(before)


def test_zorder_key_tells_texts_with_a_long_common_start_apart(spark):
    rows = spark.range(64).select(F.format_string("a long common start %02d", "id").alias("text"))
    keys = [r[0] for r in rows.orderBy("text").select(zorder_key(rows, ["text"])).collect()]
    assert keys == sorted(keys) and len(set(keys)) > 32


def test_zorder_key_searches_its_bounds_and_counts_them_right(spark):
    rows = spark.range(1000).select(F.when(F.col("id") % 10 > 0, F.col("id") % 300).alias("n"))
    key = zorder_key(rows, ["n"])
    keyed = rows.select("n", key.alias("key")).distinct()
    # A single column's key is the number of bounds up to the value; NULL comes last.
    keys = [r["key"] for r in keyed.orderBy(F.col("n").asc_nulls_last()).collect()]
    assert keys == sorted(keys) and keys[-1] == 256 and keys[-2] == max(keys[:-1]) <= 255
    assert len(set(keys)) > 200
    assert "filter(" not in keyed._jdf.queryExecution().optimizedPlan().toString()


def test_a_partitioned_write_computes_its_rows_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(value):
        computed.add(1)
        return value

    rows = spark.range(1000).select(counted("id").alias("id"), (F.col("id") % 3).alias("part"))
    write_partitioned(rows, "computed_once", str(tmp_path), ["part"], ["id"])
    assert spark.table("computed_once").count() == 1000
    assert computed.value == 1000
    spark.sql("DROP TABLE computed_once")
