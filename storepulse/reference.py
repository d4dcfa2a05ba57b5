"""Reference SQL for DuckDB, stating what each query returns.

The tables are views named ``hub_messages``, ``device_readings`` and
``device_registry``. Each statement is one WITH query: the shared CTEs
(parsing, deduplication, silver, gold base, scores, registry) followed by the
query's own SELECT; DuckDB evaluates only the CTEs a statement uses. Column
rules written once as templates (``sp_parse_time(x)`` and friends) are
expanded inline, so every statement runs on its own. Timestamps are naive UTC.
"""

from __future__ import annotations

import re

from storepulse.functions.parsing import SQL_FUNCTIONS
from storepulse.operators import analytics, cleaning, customers, enrichment, kpis, quality, registry, scoring, timelines
from storepulse.sources.messages import PARSED_MESSAGES_SQL
from storepulse.streaming import aggregates, silence

SHARED_CTES = [PARSED_MESSAGES_SQL, cleaning.DEDUP_SQL, enrichment.SILVER_ROWS_SQL,
               kpis.GOLD_BASE_SQL, scoring.RANKED_SQL, registry.REGISTRY_SQL]

# Region and date copies of silver as they read back (an empty Region reads as NULL).
REGION_COPY_SQL = """
SELECT OrderID, CustomerID, StoreID_norm, ProductCategory, NULLIF(Region, '') AS Region,
       Quantity, UnitPrice, SalesAmount, OrderTime, DeviceType, Temperature, DeviceStatus,
       AnomalyFlag_Sales, AnomalyType
FROM silver"""
REGION_DATE_COPY_SQL = """
SELECT StoreID_norm AS StoreID, OrderID, CustomerID, ProductCategory,
       NULLIF(Region, '') AS Region, Quantity, UnitPrice, SalesAmount, OrderTime, DeviceType,
       Temperature, DeviceStatus, AnomalyFlag_Sales, AnomalyType, sp_date(OrderTime) AS order_date
FROM silver"""
PARTITION_PRUNED_READ_SQL = REGION_DATE_COPY_SQL + """
WHERE Region = 'North' AND sp_date(OrderTime) = DATE '2025-11-28'"""
PARSE_ORDER_TIME_SQL = """
SELECT raw AS order_time_raw, sp_parse_time(raw) AS order_time
FROM (SELECT DISTINCT OrderTime AS raw
      FROM (SELECT OrderTime FROM sales UNION ALL SELECT OrderTime FROM device_readings)
      WHERE OrderTime IS NOT NULL)"""
ANOMALY_FLAG_SQL = """
SELECT AnomalyFlag, sp_flag(AnomalyFlag) AS AnomalyFlag_Sales
FROM (SELECT DISTINCT AnomalyFlag FROM device_readings)"""
NORMALIZE_STORE_ID_SQL = """
SELECT StoreID, sp_store_norm(StoreID) AS StoreID_norm
FROM (SELECT DISTINCT StoreID
      FROM (SELECT StoreID FROM sales UNION ALL SELECT StoreID FROM device_readings)
      WHERE StoreID IS NOT NULL)"""
PRODUCT_CATEGORY_SQL = """
SELECT Product, sp_category(Product) AS ProductCategory
FROM (SELECT DISTINCT Product FROM filled_sales)"""
ORDER_TIME_GRAINS_SQL = """
SELECT t AS OrderTime, sp_date(t) AS order_date, sp_month(t) AS order_month
FROM (SELECT DISTINCT sp_parse_time(OrderTime) AS t FROM sales)
WHERE t IS NOT NULL"""
BRONZE_COUNTS_SQL = """
SELECT 'adls_ingested_iot' AS table_name, COUNT(*) AS row_count FROM device_readings
UNION ALL SELECT 'iot_telemetry', COUNT(*) FROM hub_messages
UNION ALL SELECT 'iot_syn', COUNT(*) FROM device_registry"""
GOLD_COUNTS_SQL = """
SELECT 'daily_sales_by_region' AS table_name, COUNT(*) AS row_count FROM daily
UNION ALL SELECT 'monthly_sales_by_region', COUNT(*) FROM monthly
UNION ALL SELECT 'daily_anomaly_trend_by_store', COUNT(*) FROM store_days
UNION ALL SELECT 'daily_conversion_impact_by_store', COUNT(*) FROM store_days
UNION ALL SELECT 'monthly_store_performance_tiers', COUNT(*) FROM store_totals
UNION ALL SELECT 'monthly_store_weighted_score', COUNT(*) FROM store_totals"""
REFRESH_COUNTS_SQL = f"""
SELECT 'bronze' AS layer, * FROM ({BRONZE_COUNTS_SQL})
UNION ALL SELECT 'silver', 'iot_cleaned', COUNT(*) FROM silver
UNION ALL SELECT 'silver', 'iot_cleaned_partitionbyregion', COUNT(*) FROM silver
UNION ALL SELECT 'silver', 'iot_cleaned_zorder', COUNT(*) FROM silver
UNION ALL SELECT 'gold' AS layer, * FROM ({GOLD_COUNTS_SQL})"""
STORE_ANOMALY_ALERTS_SQL = """
SELECT sp_store_norm(StoreID) AS StoreID_norm, date_trunc('hour', t) AS window_start,
       COUNT(*) AS anomalies
FROM (SELECT DISTINCT *, sp_parse_time(OrderTime) AS t FROM readings
      WHERE sp_flag(AnomalyFlag) = 1)
WHERE t IS NOT NULL AND sp_store_norm(StoreID) IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) >= 3"""

QUERY_SQL = {
    "land_sale_stream": "SELECT * FROM sales",
    "land_registry_snapshot": "SELECT * FROM reg",
    "build_bronze_layer": BRONZE_COUNTS_SQL,
    "build_silver_layer": "SELECT * FROM silver",
    "build_gold_layer": GOLD_COUNTS_SQL,
    "refresh_all_layers": REFRESH_COUNTS_SQL,
    "parse_sale_messages": "SELECT * FROM sales",
    "fill_missing_device_status": "SELECT * FROM filled_readings",
    "dedup_sale_orders": "SELECT * FROM deduped_sales",
    "dedup_device_readings": "SELECT * FROM deduped_readings",
    "parse_order_time": PARSE_ORDER_TIME_SQL,
    "join_sales_devices": enrichment.JOIN_SALES_DEVICES_SQL,
    "silver_sales_readings": "SELECT * FROM silver",
    "anomaly_flag": ANOMALY_FLAG_SQL,
    "normalize_store_id": NORMALIZE_STORE_ID_SQL,
    "product_category": PRODUCT_CATEGORY_SQL,
    "order_time_grains": ORDER_TIME_GRAINS_SQL,
    "daily_sales_by_region": kpis.DAILY_SALES_BY_REGION_SQL,
    "monthly_sales_by_region": kpis.MONTHLY_SALES_BY_REGION_SQL,
    "daily_anomaly_trend_by_store": kpis.DAILY_ANOMALY_TREND_BY_STORE_SQL,
    "daily_conversion_impact_by_store": kpis.DAILY_CONVERSION_IMPACT_BY_STORE_SQL,
    "store_monthly_totals": kpis.STORE_MONTHLY_TOTALS_SQL,
    "store_percent_rank": scoring.STORE_PERCENT_RANK_SQL,
    "monthly_store_performance_tiers": scoring.MONTHLY_STORE_PERFORMANCE_TIERS_SQL,
    "store_monthly_min_max": scoring.STORE_MONTHLY_MIN_MAX_SQL,
    "min_max_normalized_kpis": scoring.MIN_MAX_NORMALIZED_KPIS_SQL,
    "monthly_store_weighted_score": scoring.MONTHLY_STORE_WEIGHTED_SCORE_SQL,
    "partition_silver_by_region": REGION_COPY_SQL,
    "partition_silver_by_region_date": REGION_DATE_COPY_SQL,
    "zorder_cluster_silver": REGION_DATE_COPY_SQL,
    "reset_layer_table": "SELECT * FROM reg",
    "prepare_gold_base": kpis.PREPARE_GOLD_BASE_SQL,
    "partition_pruned_read": PARTITION_PRUNED_READ_SQL,
    "malformed_message_quarantine": quality.MALFORMED_MESSAGE_QUARANTINE_SQL,
    "message_redelivery_audit": quality.MESSAGE_REDELIVERY_AUDIT_SQL,
    "conflicting_order_duplicates": quality.CONFLICTING_ORDER_DUPLICATES_SQL,
    "unmatched_sales": quality.UNMATCHED_SALES_SQL,
    "orphan_device_readings": quality.ORPHAN_DEVICE_READINGS_SQL,
    "store_id_spelling_conflicts": quality.STORE_ID_SPELLING_CONFLICTS_SQL,
    "order_time_parse_failures": quality.ORDER_TIME_PARSE_FAILURES_SQL,
    "unregistered_device_readings": registry.UNREGISTERED_DEVICE_READINGS_SQL,
    "late_sale_messages": quality.LATE_SALE_MESSAGES_SQL,
    "silver_stage_counts": quality.SILVER_STAGE_COUNTS_SQL,
    "daily_to_monthly_reconciliation": quality.DAILY_TO_MONTHLY_RECONCILIATION_SQL,
    "region_month_rollup": analytics.REGION_MONTH_ROLLUP_SQL,
    "store_tier_transitions": analytics.STORE_TIER_TRANSITIONS_SQL,
    "rolling_7day_sales_by_region": analytics.ROLLING_7DAY_SALES_BY_REGION_SQL,
    "product_category_monthly_sales": analytics.PRODUCT_CATEGORY_MONTHLY_SALES_SQL,
    "customer_monthly_spend": analytics.CUSTOMER_MONTHLY_SPEND_SQL,
    "device_type_temperature_stats": analytics.DEVICE_TYPE_TEMPERATURE_STATS_SQL,
    "anomaly_type_monthly_counts": analytics.ANOMALY_TYPE_MONTHLY_COUNTS_SQL,
    "store_failure_streaks": analytics.STORE_FAILURE_STREAKS_SQL,
    "device_out_of_range_readings": registry.DEVICE_OUT_OF_RANGE_READINGS_SQL,
    "top_stores_by_month": analytics.TOP_STORES_BY_MONTH_SQL,
    "region_sales_share": analytics.REGION_SALES_SHARE_SQL,
    "stream_store_anomaly_alerts": STORE_ANOMALY_ALERTS_SQL,
    "stream_sales_by_region_hour": aggregates.SALES_BY_REGION_HOUR_SQL,
    "stream_silent_device_alerts": silence.SILENT_DEVICE_ALERTS_SQL,
    "stream_silver_upsert": "SELECT * FROM silver",
    "monthly_backfill": kpis.MONTHLY_SALES_BY_REGION_SQL,
    "temperature_zscore_anomalies": analytics.TEMPERATURE_ZSCORE_ANOMALIES_SQL,
    "store_daily_device_health": analytics.STORE_DAILY_DEVICE_HEALTH_SQL,
    "firmware_anomaly_rates": analytics.FIRMWARE_ANOMALY_RATES_SQL,
    "message_field_drift": quality.MESSAGE_FIELD_DRIFT_SQL,
    "device_state_at_sale": timelines.DEVICE_STATE_AT_SALE_SQL,
    "device_incidents": timelines.DEVICE_INCIDENTS_SQL,
    "incident_sales_impact": timelines.INCIDENT_SALES_IMPACT_SQL,
    "month_close_restatements": timelines.MONTH_CLOSE_RESTATEMENTS_SQL,
    "customer_cohort_retention": customers.CUSTOMER_COHORT_RETENTION_SQL,
    "registry_firmware_drift": registry.REGISTRY_FIRMWARE_DRIFT_SQL,
}

_CALL = re.compile(r"\b(sp_[a-z_]+)\(([^()]*)\)")


def expand_functions(sql: str) -> str:
    """Replace each ``sp_name(arg)`` with its SQL template."""
    while True:
        new = _CALL.sub(lambda m: SQL_FUNCTIONS[m.group(1)].format(x=m.group(2)), sql)
        if new == sql:
            return new
        sql = new


def statement(select: str) -> str:
    """One runnable statement: the shared CTEs, then ``select``."""
    ctes = ",".join(block.rstrip() for block in SHARED_CTES)
    return expand_functions(f"WITH {ctes}\n{select.strip()}")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB statement."""
    return {name: statement(sql) for name, sql in QUERY_SQL.items()}
