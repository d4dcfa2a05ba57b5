"""Rebuild a monthly table one month at a time, resumably."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions import month_grain
from storepulse.operators.kpis import monthly_sales_by_region, prepare_gold_base
from storepulse.sources.tables import path_exists


def _month_key(col):
    return (F.year(col) * 100 + F.month(col)).cast("int")


def monthly_backfill(spark: SparkSession, silver: DataFrame, table_path: str,
                     progress_path: str, scratch: str) -> DataFrame:
    """Rebuild monthly regional sales month by month, replacing one month per step.

    The table is partitioned by month and each step overwrites only its month's
    partition. After each step the month is logged; a run that was stopped continues
    after the months it has logged, while a run after a finished one starts afresh
    and so picks up changed sales. Only the list of months reaches the driver. The
    columns the steps need are written once, partitioned by month, so a step reads
    one month.
    """
    logged = ([r.asDict() for r in spark.read.parquet(progress_path).collect()]
              if path_exists(spark, progress_path) else [])
    run = max((r["run"] for r in logged), default=0)
    if any(r["run"] == run and r["month_key"] is None for r in logged):
        run += 1
    done = {r["month_key"] for r in logged if r["run"] == run}

    def log(month_key: int | None) -> None:
        (spark.createDataFrame([(run, month_key)], "run int, month_key int").coalesce(1)
         .write.mode("append").parquet(progress_path))

    staged = f"{scratch}/run-{uuid.uuid4().hex}"
    base = prepare_gold_base(silver).select(
        "OrderID", "Region", "SalesAmount", "Quantity", "OrderTime", "order_month")
    (base.where(F.col("order_month").isNotNull()).withColumn("month_key", _month_key("order_month"))
     .repartition("month_key", F.pmod(F.xxhash64("OrderID"), F.lit(16))).write.partitionBy("month_key").parquet(staged))
    by_month = T.StructType([*base.schema.fields, T.StructField("month_key", T.IntegerType())])
    base = spark.read.schema(by_month).parquet(staged)
    months = [r["month_key"] for r in base.select("month_key").distinct().orderBy("month_key").collect()]
    for month in months:
        if month not in done:
            rows = monthly_sales_by_region(base.where(F.col("month_key") == month))
            (rows.withColumn("month_key", F.lit(month)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("month_key").parquet(table_path))
            log(month)
    log(None)
    if not months:
        return monthly_sales_by_region(base)
    return spark.read.parquet(table_path).where(F.col("month_key").isin(months)).select(
        month_grain("order_month").alias("order_month"), "Region", "total_sales",
        "total_units_sold", "distinct_orders")
