"""Streaming aggregations: hourly regional sales and store anomaly alerts.

Neither drops late input, so neither uses a watermark. Results are merged into
day-partitioned tables, so a micro-batch rewrites only the days it touched,
never the whole result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.catalog import Lakehouse, create_layers
from storepulse.functions import (
    anomaly_flag,
    day_grain,
    hour_grain,
    normalize_store_id,
    parse_order_time,
)
from storepulse.operators.cleaning import rows_before_known
from storepulse.operators.timelines import DELIVERY, FIRST_SALES_SQL, first_sales
from storepulse.schemas import DEVICE_COLUMNS
from storepulse.sources.tables import (
    ensure_registered, fresh_table, materialize, path_exists, replace_partitions, upsert_partitions,
)
from storepulse.streaming.runner import run_available

HOURLY_TABLE = "sales_by_region_hour"
CHOICE_SCHEMA = (
    "OrderID string, enqueued_at timestamp, hub_partition int, seq_no long, Region string, SalesAmount double, "
    "window_start timestamp, gone boolean, window_day date, batch_id long"
)
#: The day of sales without a parsable time.
NO_DAY = dt.date(1900, 1, 1)
ALERT_TABLE = "store_anomaly_alerts"
ALERT_MIN_ANOMALIES = 3


def _merge_into(lake: Lakehouse, layer: str, table: str, keys: list[str], scratch: str):
    name = lake.name(layer, table)
    location = lake.location(layer, table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch comes from stateful operators; it is computed once and
        # kept, so the merge's several reads of it never re-run the state update.
        rows = materialize(batch.withColumn("window_day", day_grain("window_start")),
                           f"{scratch}/{batch_id}")
        upsert_partitions(rows, name, location, keys, ["window_day"], f"{scratch}/{batch_id}")
    return merge


def stream_sales_by_region_hour(spark: SparkSession, messages: DataFrame, lake: Lakehouse) -> DataFrame:
    """Hourly sale count and amount per region from the stream, each OrderID once.

    The first message of an order by enqueue time counts, even if it arrives after others.
    Each batch is reduced to one message for each order and compared with those chosen
    before. What changes is stored by day, and an order that leaves a day leaves a mark
    there. Then the hours of the days touched are counted anew from that day's choices. A
    batch that is repeated after a stop writes the same again.
    """
    create_layers(spark, lake, ("gold",))
    name, location = lake.name("gold", HOURLY_TABLE), lake.location("gold", HOURLY_TABLE)
    folder, scratch = f"{lake.root}/gold/_chosen_sales", lake.scratch("stream_sales_by_region_hour")

    def chosen(until: int) -> DataFrame:
        """The choices of all batches before one."""
        if not path_exists(spark, folder):
            return spark.createDataFrame([], CHOICE_SCHEMA)
        return spark.read.schema(CHOICE_SCHEMA).parquet(folder).where(F.col("batch_id") < until)

    def merge(batch: DataFrame, batch_id: int) -> None:
        at = parse_order_time("OrderTime")
        sales = first_sales(batch).select(
            "OrderID", *DELIVERY, "Region", "SalesAmount", hour_grain(at).alias("window_start"),
            F.coalesce(day_grain(at), F.lit(NO_DAY)).alias("window_day"),
        )
        # Choices only move to earlier messages, so the earliest one is the last.
        known = chosen(batch_id).where("not gone").groupBy("OrderID").agg(F.min(F.struct(*DELIVERY, "window_day")).alias("first")).select("OrderID", "first.*")
        changed = materialize(rows_before_known(sales, known, ["OrderID"], DELIVERY, "window_day"), scratch)
        left = changed.where("known_window_day <> window_day").select("OrderID", F.col("known_window_day").alias("window_day"), F.lit(True).alias("gone"))
        rows = changed.drop("known_window_day").withColumn("gone", F.lit(False)).unionByName(left, allowMissingColumns=True)
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).repartition("window_day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("window_day", "batch_id").parquet(folder))

        days = rows.select("window_day").where(F.col("window_day") != F.lit(NO_DAY)).distinct()
        state = F.max(F.struct("batch_id", "gone", "window_start", "Region", "SalesAmount")).alias("state")
        current = chosen(batch_id + 1).join(days, "window_day", "left_semi").groupBy("window_day", "OrderID").agg(state).select("window_day", "state.*")
        # A day that all orders have left keeps a row without sales, which replaces its earlier ones.
        hourly = current.groupBy("window_day", "window_start", "Region").agg(F.count_if(~F.col("gone")).alias("sales_count"), F.sum("SalesAmount").alias("total_sales"))
        replace_partitions(hourly.select("window_start", "Region", "sales_count", "total_sales", "window_day"), name, location, ["window_day"])

    run_available(messages.writeStream.foreachBatch(merge), lake.stream_checkpoint("stream_sales_by_region_hour"))
    if not ensure_registered(spark, name, location, lake.fmt):
        return spark.createDataFrame([], "window_start timestamp, Region string, sales_count bigint, total_sales double")
    return fresh_table(spark, name).where("sales_count > 0").select("window_start", "Region", "sales_count", "total_sales")


def stream_store_anomaly_alerts(spark: SparkSession, readings: DataFrame, lake: Lakehouse,
                                threshold: int = ALERT_MIN_ANOMALIES) -> DataFrame:
    """One alert per store hour with at least ``threshold`` anomalous readings.

    Only flagged readings with a parsable time and a store reach the state,
    and exact repeats of a record count once (deduplication over all columns,
    applied after that filter so the seen-record state stays small).
    """
    create_layers(spark, lake, ("gold",))
    flagged = (readings.where(anomaly_flag("AnomalyFlag") == 1)
               .withColumn("_t", parse_order_time("OrderTime"))
               .withColumn("StoreID_norm", normalize_store_id("StoreID"))
               .where(F.col("_t").isNotNull() & F.col("StoreID_norm").isNotNull())
               .dropDuplicates(DEVICE_COLUMNS))
    counts = (flagged.groupBy("StoreID_norm", hour_grain("_t").alias("window_start"))
              .agg(F.count(F.lit(1)).alias("anomalies")))
    merge = _merge_into(lake, "gold", ALERT_TABLE, ["StoreID_norm", "window_start"],
                        lake.scratch("stream_store_anomaly_alerts"))

    def alerts_only(batch: DataFrame, batch_id: int) -> None:
        merge(batch.where(F.col("anomalies") >= threshold), batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(alerts_only)
    run_available(writer, lake.stream_checkpoint("stream_store_anomaly_alerts"))
    name = lake.name("gold", ALERT_TABLE)
    if not ensure_registered(spark, name, lake.location("gold", ALERT_TABLE), lake.fmt):
        return spark.createDataFrame(
            [], "StoreID_norm int, window_start timestamp, anomalies bigint")
    return fresh_table(spark, name).select("StoreID_norm", "window_start", "anomalies")


# Reference SQL (DuckDB).
SALES_BY_REGION_HOUR_SQL = f"""
SELECT date_trunc('hour', t) AS window_start, Region, COUNT(*) AS sales_count, SUM(SalesAmount) AS total_sales
FROM ({FIRST_SALES_SQL}) WHERE t IS NOT NULL GROUP BY 1, 2"""
