"""Runnable jobs: each takes a session and the folder holding the raw inputs
(``hub_messages``, ``device_readings`` and ``device_registry`` as Parquet) and
returns a DataFrame. Jobs that publish a table write it under the session's
warehouse folder (see ``Lakehouse.for_source``) and return it as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.catalog import Lakehouse, create_layers, reset_layer_table as reset_table
from storepulse.functions import (
    anomaly_flag as anomaly_flag_col,
    day_grain,
    month_grain,
    normalize_store_id as normalize_store_id_col,
    parse_order_time as parse_order_time_col,
    product_category as product_category_col,
)
from storepulse.operators import (
    analytics,
    cleaning,
    customers,
    enrichment,
    kpis,
    layout,
    models,
    quality,
    registry,
    scoring,
    timelines,
)
from storepulse.plans import backfill, bronze, gold, refresh, silver
from storepulse.schemas import SALE_COLUMNS, SILVER_COLUMNS
from storepulse.sources.messages import parse_sale_messages as parse_messages
from storepulse.sources.raw import RawSources
from storepulse.sources.tables import save_table
from storepulse.streaming import aggregates, dedup, ingest, silence, upsert

PREVIEW_ROWS = 5
PRUNED_READ_REGION = "North"
PRUNED_READ_DATE = dt.date(2025, 11, 28)
QUARANTINE_TABLE = "quarantined_messages"


class Job:
    """Inputs of a raw source folder, and the tables of the one job named."""

    def __init__(self, spark: SparkSession, source_dir: str, name: str = "shared"):
        self.spark = spark
        # A message that repeats a field name is still an object; its last value counts.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        self.raw = RawSources(spark, source_dir)
        self.lake = Lakehouse.for_source(spark, source_dir, name)

    def sales(self, *fields: str) -> DataFrame:
        """The parsed messages with the named fields only, or with all if none is named."""
        return parse_messages(self.raw.hub_messages(), fields=fields or SALE_COLUMNS)

    def deduped_sales(self) -> DataFrame:
        return cleaning.dedup_sale_orders(self.sales())

    def readings(self) -> DataFrame:
        return self.raw.device_export()

    def deduped_readings(self) -> DataFrame:
        return cleaning.dedup_device_readings(self.readings())

    def silver(self) -> DataFrame:
        return silver.silver_from_sources(self.sales(), self.readings())

    def base(self) -> DataFrame:
        return kpis.prepare_gold_base(self.silver())

    def store_totals(self) -> DataFrame:
        return kpis.store_monthly_totals(self.base())

    def publish(self, frame: DataFrame, layer: str, table: str,
                partition_by: list[str] | None = None) -> DataFrame:
        create_layers(self.spark, self.lake, (layer,))
        name = self.lake.name(layer, table)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        save_table(frame, name, self.lake.location(layer, table), self.lake.fmt, partition_by)
        return self.spark.table(name)


# Landing and layers ------------------------------------------------------

def land_sale_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir, "land_sale_stream")
    return ingest.land_sale_stream(spark, j.raw.hub_message_stream(), j.lake)


def land_registry_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The registry Parquet stands for the warehouse table read by ``read_jdbc_table``."""
    j = Job(spark, source_dir, "land_registry_snapshot")
    return bronze.land_registry_snapshot(spark, j.raw.device_registry(), j.lake)


def build_bronze_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir, "build_bronze_layer")
    return bronze.build_bronze_layer(spark, j.readings(), j.raw.hub_message_stream(),
                                     j.raw.device_registry(), j.lake)


def build_silver_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir, "build_silver_layer")
    bronze.build_bronze_layer(spark, j.readings(), j.raw.hub_message_stream(),
                              j.raw.device_registry(), j.lake)
    return silver.build_silver_layer(spark, j.lake).silver


def build_gold_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir, "build_gold_layer")
    bronze.build_bronze_layer(spark, j.readings(), j.raw.hub_message_stream(),
                              j.raw.device_registry(), j.lake)
    stored = silver.build_silver_table(spark, j.lake)
    return gold.build_gold_layer(spark, stored.select(*SILVER_COLUMNS), j.lake)


def refresh_all_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir, "refresh_all_layers")
    return refresh.refresh_all_layers(spark, j.readings(), j.raw.hub_message_stream(),
                                      j.raw.device_registry(), j.lake)


def reset_layer_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reset the bronze registry copy and reload it from the registry."""
    j = Job(spark, source_dir, "reset_layer_table")
    reset_table(spark, j.lake, "bronze", bronze.REGISTRY_TABLE)
    return bronze.land_registry_snapshot(spark, j.raw.device_registry(), j.lake)


def gold_table_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir, "gold_table_preview")
    table = gold.write_gold_table(spark, kpis.daily_sales_by_region(j.base()),
                                  "daily_sales_by_region", j.lake)
    return preview_rows(table, PREVIEW_ROWS, ["order_date", "Region"])


def preview_rows(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """``n`` rows of a table for a quick look; ordered by ``order_by`` when a
    repeatable preview is wanted (Spark then keeps a top-n per task)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


# Cleaning and silver ------------------------------------------------------

def parse_sale_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return Job(spark, source_dir).sales()


def fill_missing_device_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.fill_missing_device_status(Job(spark, source_dir).readings())


def dedup_sale_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return Job(spark, source_dir).deduped_sales()


def dedup_device_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return Job(spark, source_dir).deduped_readings()


def parse_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir)
    raw = (j.sales().select("OrderTime")
           .unionByName(j.raw.device_readings().select("OrderTime"))
           .where(F.col("OrderTime").isNotNull()).distinct())
    return raw.select(F.col("OrderTime").alias("order_time_raw"),
                      parse_order_time_col("OrderTime").alias("order_time"))


def join_sales_devices(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir)
    return enrichment.join_sales_devices(j.deduped_sales(), j.deduped_readings())


def silver_sales_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    return Job(spark, source_dir).silver()


def anomaly_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    flags = Job(spark, source_dir).raw.device_readings().select("AnomalyFlag").distinct()
    return flags.select("AnomalyFlag", anomaly_flag_col("AnomalyFlag").alias("AnomalyFlag_Sales"))


def normalize_store_id(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir)
    codes = (j.sales().select("StoreID").unionByName(j.raw.device_readings().select("StoreID"))
             .where(F.col("StoreID").isNotNull()).distinct())
    return codes.select("StoreID", normalize_store_id_col("StoreID").alias("StoreID_norm"))


def product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    products = cleaning.fill_missing(Job(spark, source_dir).sales(), cleaning.SALE_FILLS)
    return products.select("Product").distinct().select(
        "Product", product_category_col("Product").alias("ProductCategory"))


def order_time_grains(spark: SparkSession, source_dir: str) -> DataFrame:
    t = (Job(spark, source_dir).sales().select(parse_order_time_col("OrderTime").alias("OrderTime"))
         .where(F.col("OrderTime").isNotNull()).distinct())
    return t.select("OrderTime", day_grain("OrderTime").alias("order_date"),
                    month_grain("OrderTime").alias("order_month"))


def prepare_gold_base(spark: SparkSession, source_dir: str) -> DataFrame:
    return Job(spark, source_dir).base()


# Gold KPIs and scores ------------------------------------------------------

def _gold(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    j = Job(spark, source_dir, table)
    return gold.write_gold_table(spark, gold.gold_frames(j.silver())[table], table, j.lake)


def daily_sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir, "daily_sales_by_region")


def monthly_sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir, "monthly_sales_by_region")


def daily_anomaly_trend_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir, "daily_anomaly_trend_by_store")


def daily_conversion_impact_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir, "daily_conversion_impact_by_store")


def monthly_store_performance_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir, "monthly_store_performance_tiers")


def monthly_store_weighted_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return _gold(spark, source_dir, "monthly_store_weighted_score")


def store_monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return Job(spark, source_dir).store_totals()


def store_percent_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.store_percent_rank(Job(spark, source_dir).store_totals())


def store_monthly_min_max(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.store_monthly_min_max(Job(spark, source_dir).store_totals())


def min_max_normalized_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.min_max_normalized_kpis(Job(spark, source_dir).store_totals())


# Layouts ---------------------------------------------------------------------

def _region_date_copy(j: Job) -> str:
    name = j.lake.name("silver", silver.ZORDER_COPY)
    create_layers(j.spark, j.lake, ("silver",))
    layout.partition_silver_by_region_date(j.silver(), name,
                                           j.lake.location("silver", silver.ZORDER_COPY), j.lake.fmt)
    return name


def partition_silver_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir, "partition_silver_by_region")
    create_layers(spark, j.lake, ("silver",))
    name = j.lake.name("silver", silver.REGION_COPY)
    layout.partition_silver_by_region(j.silver(), name,
                                      j.lake.location("silver", silver.REGION_COPY), j.lake.fmt)
    return spark.table(name).select(*SILVER_COLUMNS)


def partition_silver_by_region_date(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir, "partition_silver_by_region_date")
    name = _region_date_copy(j)
    return spark.table(name).select(*_REGION_DATE_COLUMNS)


_REGION_DATE_COLUMNS = ["StoreID", *[c for c in SILVER_COLUMNS if c != "StoreID_norm"], "order_date"]


def zorder_cluster_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir, "zorder_cluster_silver")
    name = _region_date_copy(j)
    layout.zorder_cluster(spark, name, silver.ZORDER_PARTITIONS, silver.ZORDER_CLUSTER,
                          j.lake.location("silver", silver.ZORDER_COPY), j.lake.fmt)
    return spark.table(name).select(*_REGION_DATE_COLUMNS)


def table_layout_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir, "table_layout_profile")
    return layout.table_layout_profile(spark, _region_date_copy(j))


def partition_pruned_read(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir, "partition_pruned_read")
    name = _region_date_copy(j)
    return layout.partition_pruned_read(spark, name, PRUNED_READ_REGION, PRUNED_READ_DATE).select(
        *_REGION_DATE_COLUMNS)


# Data quality ------------------------------------------------------------------

def malformed_message_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir, "malformed_message_quarantine")
    return j.publish(quality.malformed_message_quarantine(j.raw.hub_messages()), "bronze",
                     QUARANTINE_TABLE)


def message_redelivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.message_redelivery_audit(Job(spark, source_dir).raw.hub_messages())


def conflicting_order_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.conflicting_order_duplicates(Job(spark, source_dir).sales())


def unmatched_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir)
    return quality.unmatched_sales(j.deduped_sales(), j.deduped_readings())


def orphan_device_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir)
    return quality.orphan_device_readings(j.deduped_sales(), j.deduped_readings())


def store_id_spelling_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir)
    return quality.store_id_spelling_conflicts(j.sales(), j.raw.device_readings())


def order_time_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir)
    return quality.order_time_parse_failures(j.sales(), j.raw.device_readings())


def unregistered_device_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir)
    return registry.unregistered_device_readings(j.readings(), j.raw.device_registry())


def late_sale_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir)
    parsed = parse_messages(j.raw.hub_messages(), keep=["hub_partition", "seq_no", "enqueued_at"])
    return quality.late_sale_messages(parsed).select(
        "hub_partition", "seq_no", "OrderID", "OrderTime", "enqueued_at", "delay_seconds")


def silver_stage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir)
    return quality.silver_stage_counts(j.raw.hub_messages(), j.deduped_sales(),
                                       j.raw.device_readings(), j.deduped_readings(), j.silver())


def daily_to_monthly_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    base = Job(spark, source_dir).base()
    return quality.daily_to_monthly_reconciliation(kpis.daily_sales_by_region(base),
                                                   kpis.monthly_sales_by_region(base))


# Analyses ------------------------------------------------------------------------

def region_month_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.region_month_rollup(Job(spark, source_dir).base())


def store_tier_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    tiers = scoring.monthly_store_performance_tiers(Job(spark, source_dir).store_totals())
    return analytics.store_tier_transitions(tiers)


def rolling_7day_sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.rolling_sales_by_region(kpis.daily_sales_by_region(Job(spark, source_dir).base()))


def product_category_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_category_monthly_sales(Job(spark, source_dir).deduped_sales())


def customer_monthly_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_monthly_spend(Job(spark, source_dir).deduped_sales())


def device_type_temperature_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.device_type_temperature_stats(Job(spark, source_dir).deduped_readings())


def anomaly_type_monthly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.anomaly_type_monthly_counts(Job(spark, source_dir).base())


def store_failure_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    impact = kpis.daily_conversion_impact_by_store(Job(spark, source_dir).base())
    return analytics.store_failure_streaks(impact)


def device_out_of_range_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir)
    return registry.device_out_of_range_readings(j.deduped_readings(), j.raw.device_registry())


def top_stores_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_stores_by_month(Job(spark, source_dir).store_totals())


def region_sales_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.region_sales_share(kpis.monthly_sales_by_region(Job(spark, source_dir).base()))


def approx_distinct_orders_by_region_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_orders(Job(spark, source_dir).base())


def approx_store_sales_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_store_sales_percentiles(Job(spark, source_dir).store_totals())


def temperature_zscore_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.temperature_zscore_anomalies(Job(spark, source_dir).deduped_readings())


def store_daily_device_health(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.store_daily_device_health(Job(spark, source_dir).deduped_readings())


def monthly_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir, "monthly_backfill")
    return backfill.monthly_backfill(
        spark, j.silver(), j.lake.location("gold", "monthly_sales_by_region_backfill"),
        j.lake.location("gold", "_monthly_backfill_progress"), j.lake.scratch("monthly_backfill"))


# Streaming ---------------------------------------------------------------------------

def stream_dedup_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir, "stream_dedup_orders")
    return dedup.stream_dedup_orders(spark, j.raw.hub_message_stream(), j.lake)


def stream_sales_by_region_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir, "stream_sales_by_region_hour")
    return aggregates.stream_sales_by_region_hour(spark, j.raw.hub_message_stream(), j.lake)


def stream_store_anomaly_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir, "stream_store_anomaly_alerts")
    return aggregates.stream_store_anomaly_alerts(spark, j.raw.device_export_stream(), j.lake)


def stream_silent_device_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir, "stream_silent_device_alerts")
    return silence.stream_silent_device_alerts(spark, j.raw.device_export_stream(), j.lake)


def stream_silver_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir, "stream_silver_upsert")
    return upsert.stream_silver_upsert(spark, j.raw.hub_message_stream(), j.deduped_readings(), j.lake)


def firmware_anomaly_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.firmware_anomaly_rates(Job(spark, source_dir).deduped_readings())


def registry_firmware_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir)
    return registry.registry_firmware_drift(j.deduped_readings(), j.raw.device_registry())


def device_state_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir)
    return timelines.device_state_at_sale(j.raw.hub_messages(), j.readings())


def device_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    return timelines.device_incidents(Job(spark, source_dir).readings())


def incident_sales_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir)
    return timelines.incident_sales_impact(j.raw.hub_messages(), j.readings())


def month_close_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    return timelines.month_close_restatements(Job(spark, source_dir).raw.hub_messages())


def message_field_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.message_field_drift(Job(spark, source_dir).raw.hub_messages())


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_cohort_retention(Job(spark, source_dir).sales("CustomerID", "OrderTime"))


def customer_reach_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores one sketch for each day and region and answers every period from these."""
    j = Job(spark, source_dir, "customer_reach_by_period")
    return customers.customer_reach_by_period(j.publish(customers.daily_customer_sketches(j.sales()), "gold", "daily_customer_sketches"))


def customer_purchase_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    j = Job(spark, source_dir, "customer_purchase_sequences")
    return customers.customer_purchase_sequences(timelines.first_sales(j.raw.hub_messages()), j.lake.scratch("purchase_histories"))


# Learned and forecast analyses ------------------------------------------------------------

def store_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.store_kmeans_segments(Job(spark, source_dir).base())


def anomaly_flag_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.anomaly_flag_classifier(Job(spark, source_dir).deduped_readings())


def store_daily_sales_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    daily = models.store_daily_sales(Job(spark, source_dir).deduped_sales())
    return models.store_daily_sales_forecast(daily)
