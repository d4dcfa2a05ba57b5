"""Alerts for devices that stop reporting.

What a device has sent is kept as spans without a silence in them. Readings only ever
widen or join spans, so late ones correct what was stored, repeated ones and repeated
batches change nothing, and a device takes one row for each silence, however much it sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.catalog import Lakehouse, create_layers
from storepulse.functions import parse_order_time
from storepulse.sources.tables import current_folder, ensure_registered, fresh_table, save_table
from storepulse.streaming.runner import run_available

SPAN_TABLE, ALERT_TABLE = "device_reporting_spans", "silent_device_alerts"
SPAN_SCHEMA = "DeviceID string, first timestamp, last timestamp"
SILENT_HOURS = 168


def reading_spans(readings: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """Each device's first and last reading in every period of ``hours`` hours, between
    which it can't have been silent. Readings without a parsable time are left out."""
    at = readings.select("DeviceID", parse_order_time("OrderTime").alias("at")).where("at is not null")
    period = F.floor(F.unix_seconds("at") / (hours * 3600))
    return at.groupBy("DeviceID", period.alias("period")).agg(F.min("at").alias("first"), F.max("at").alias("last")).drop("period")


def join_spans(spans: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """Spans of a device that overlap or follow each other within ``hours`` hours as one."""
    in_order = Window.partitionBy("DeviceID").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    silent = F.coalesce(F.col("first") > reached + F.make_dt_interval(hours=F.lit(hours)), F.lit(False))
    numbered = spans.withColumn("silent", silent.cast("int")).withColumn("span", F.sum("silent").over(in_order))
    return numbered.groupBy("DeviceID", "span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("span")


def silences(spans: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """An alert for each end of a joined span that the device's next one, or else the latest
    reading of all devices, follows by more than ``hours`` hours."""
    resumed = F.lead("first").over(Window.partitionBy("DeviceID").orderBy("first"))
    alert_at = F.col("last") + F.make_dt_interval(hours=F.lit(hours))
    latest = spans.agg(F.max("last")).scalar()
    ends = spans.select("DeviceID", F.col("last").alias("last_reading_at"), alert_at.alias("alert_at"), resumed.alias("resumed_at"))
    return ends.where(F.col("resumed_at").isNotNull() | (F.col("alert_at") < latest))


def stream_silent_device_alerts(spark: SparkSession, readings: DataFrame, lake: Lakehouse, hours: int = SILENT_HOURS) -> DataFrame:
    """Keep the table of silences current with a stream of readings, in any order.

    Each batch joins its spans to the stored ones and then writes all alerts anew from these,
    so that one is raised, resolved or withdrawn for devices that the batch has no row of.
    """
    create_layers(spark, lake, ("silver", "gold"))
    spans_name, spans_at = lake.name("silver", SPAN_TABLE), lake.location("silver", SPAN_TABLE)
    alerts_name, alerts_at = lake.name("gold", ALERT_TABLE), lake.location("gold", ALERT_TABLE)

    def stored_spans(session: SparkSession) -> DataFrame:
        return session.read.schema(SPAN_SCHEMA).format(lake.fmt).load(current_folder(session, spans_at))

    def merge(batch: DataFrame, batch_id: int) -> None:
        session, spans = batch.sparkSession, reading_spans(batch, hours)
        if ensure_registered(session, spans_name, spans_at, lake.fmt):
            spans = spans.unionByName(stored_spans(session))
        save_table(join_spans(spans, hours), spans_name, spans_at, lake.fmt)
        save_table(silences(stored_spans(session), hours), alerts_name, alerts_at, lake.fmt)

    run_available(readings.writeStream.foreachBatch(merge), lake.stream_checkpoint("stream_silent_device_alerts"))
    if not ensure_registered(spark, alerts_name, alerts_at, lake.fmt):
        return silences(spark.createDataFrame([], SPAN_SCHEMA), hours)
    return fresh_table(spark, alerts_name)


# Reference SQL (DuckDB).
SILENT_DEVICE_ALERTS_SQL = """
SELECT DeviceID, t AS last_reading_at, t + INTERVAL 168 HOUR AS alert_at, next AS resumed_at
FROM (SELECT *, lead(t) OVER (PARTITION BY DeviceID ORDER BY t) AS next, max(t) OVER () AS latest
      FROM (SELECT DISTINCT DeviceID, sp_parse_time(OrderTime) AS t FROM readings) WHERE t IS NOT NULL)
WHERE coalesce(next, latest) > t + INTERVAL 168 HOUR"""
