"""Bring silver and gold up to date with new messages and readings, month by month.

All tables are split by the month of the order time. An update writes the months that it
changes to folders of its own, and a log then names these as the current ones. So files of
other months stay as they are, readers never see half an update, and one that was stopped
leaves no trace.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.catalog import Lakehouse
from storepulse.functions import day_grain, parse_order_time
from storepulse.operators.cleaning import DEVICE_KEY, SALE_FILLS, SALE_KEY, dedup_device_readings, fill_missing, rows_before_known, same_key
from storepulse.operators.enrichment import silver_sales_readings
from storepulse.operators.timelines import DELIVERY, first_sales
from storepulse.plans.gold import gold_frames
from storepulse.plans.silver import SILVER_TABLE
from storepulse.sources.tables import materialize, path_exists

#: The month of rows whose order time can't be parsed.
NO_MONTH = 0
#: Tasks that write a month of sales, readings or silver rows.
MONTH_TASKS = 16
LOG_SCHEMA = "month_key int, version long"


def month_key(day: Column | str) -> Column:
    """A date's month as a number like 202508."""
    return F.coalesce((F.year(day) * 100 + F.month(day)).cast("int"), F.lit(NO_MONTH))


class MonthlyTables:
    """The tables of one lakehouse that are updated by month."""

    def __init__(self, spark: SparkSession, lake: Lakehouse):
        self.spark = spark
        self.root = f"{lake.root}/monthly"
        self.log = f"{self.root}/_updates"

    def current(self) -> DataFrame:
        """The update (`version`) that last wrote each month; a row for each month."""
        if not path_exists(self.spark, self.log):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log).groupBy("month_key").agg(F.max("version").alias("version"))

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """A table's current rows, with their month_key. The schema is needed before the first update."""
        folder = f"{self.root}/{table}"
        reader = self.spark.read
        if schema is not None:
            whole = T.StructType([*schema.fields, T.StructField("version", T.LongType()), T.StructField("month_key", T.IntegerType())])
            if not path_exists(self.spark, folder):
                return self.spark.createDataFrame([], whole).drop("version")
            reader = reader.schema(whole)
        # The log has a row for each month.
        return reader.parquet(folder).join(F.broadcast(self.current()), ["month_key", "version"], "left_semi").drop("version")

    def write(self, frame: DataFrame, table: str, version: int, spread_by: str | None = None) -> DataFrame:
        """Write rows with a month_key for an update, and return them as stored. A month is
        written by one task, or by MONTH_TASKS if its rows are spread by a column."""
        folder = f"{self.root}/{table}/version={version}"
        lane = [F.pmod(F.xxhash64(spread_by), F.lit(MONTH_TASKS))] if spread_by else []
        frame.repartition("month_key", *lane).write.partitionBy("month_key").parquet(folder)
        by_month = T.StructType([*(f for f in frame.schema.fields if f.name != "month_key"), T.StructField("month_key", T.IntegerType())])
        return self.spark.read.schema(by_month).parquet(folder)

    def publish(self, months: list[int], version: int) -> None:
        """Make an update the current one for its months, in all tables at once."""
        self.spark.createDataFrame([(m, version) for m in months], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log)


def update_layers(spark: SparkSession, messages: DataFrame, readings: DataFrame, lake: Lakehouse) -> list[int]:
    """Add messages and readings to silver and the six gold tables; returns the months rewritten.

    Of an order's messages the first by enqueue time counts, and of readings with one key
    the smallest row, whichever update brought them. An update finds the orders and readings
    that it changes by their keys, and rewrites only the months that these are in or were
    in. The same update once more changes nothing. The first update builds the tables.
    """
    tables, version = MonthlyTables(spark, lake), time.time_ns()
    sales = fill_missing(first_sales(messages), SALE_FILLS).withColumn("month_key", month_key(day_grain(parse_order_time("OrderTime"))))
    kept = dedup_device_readings(readings).withColumn("month_key", month_key(day_grain(parse_order_time("OrderTime"))))
    rest = [c for c in readings.columns if c not in DEVICE_KEY]
    sides = {"sales": (sales, SALE_KEY, DELIVERY), "readings": (kept, DEVICE_KEY, rest)}

    known = {name: tables.read(name, frame.drop("month_key").schema) for name, (frame, _, _) in sides.items()}
    changed = {
        name: materialize(rows_before_known(frame, known[name], keys, order, "month_key"), lake.scratch("incremental"))
        for name, (frame, keys, order) in sides.items()
    }
    touched = reduce(DataFrame.union, (c.select(m) for c in changed.values() for m in ("month_key", "known_month_key")))
    months = sorted(r[0] for r in touched.where("month_key is not null").distinct().collect())
    if not months:
        return []

    current = {}
    for name, (frame, keys, _) in sides.items():
        new = changed[name].drop("known_month_key")
        replaced = changed[name].where("known_month_key is not null").select(*(F.col(k).alias(f"known_{k}") for k in keys))
        before = known[name].where(F.col("month_key").isin(months))
        stays = before.join(replaced, same_key(before, replaced, keys), "left_anti")
        current[name] = tables.write(stays.select(*frame.columns).unionByName(new), name, version, "OrderTime")

    silver = silver_sales_readings(current["sales"], current["readings"])
    silver = tables.write(silver.withColumn("month_key", month_key(day_grain("OrderTime"))), SILVER_TABLE, version, "OrderTime")
    for name, frame in gold_frames(silver.drop("month_key")).items():
        day = F.col("order_date") if "order_date" in frame.columns else day_grain("order_month")
        tables.write(frame.withColumn("month_key", month_key(day)), name, version)
    tables.publish(months, version)
    return months


def current_table(spark: SparkSession, lake: Lakehouse, table: str) -> DataFrame:
    """Silver or one of the gold tables after the last update."""
    return MonthlyTables(spark, lake).read(table).drop("month_key")
