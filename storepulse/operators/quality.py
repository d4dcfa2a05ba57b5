"""Data-quality audits: where rows are malformed, repeated, unmatched or late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import body_defect, decode_body, json_object, normalize_store_id, parse_order_time
from storepulse.operators.cleaning import dedup_by_key
from storepulse.schemas import DEVICE_COLUMNS, SALE_COLUMNS, SALE_SCHEMA

DELIVERY_KEY = ["hub_partition", "seq_no"]
LATE_AFTER_SECONDS = 3600


def malformed_message_quarantine(messages: DataFrame) -> DataFrame:
    """Deliveries whose body is not one JSON object, with the reason, one row per delivery."""
    flagged = messages.select(*DELIVERY_KEY, "enqueued_at",
                              body_defect(decode_body("body")).alias("reason"))
    bad = flagged.where(F.col("reason").isNotNull())
    return dedup_by_key(bad, DELIVERY_KEY).select("seq_no", "hub_partition", "enqueued_at", "reason")


def message_redelivery_audit(messages: DataFrame) -> DataFrame:
    """Deliveries (hub_partition, seq_no) present in more than one row."""
    return (messages.groupBy(*DELIVERY_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def message_field_drift(messages: DataFrame) -> DataFrame:
    """Each field name and JSON type that deliveries hold, and whether the sale schema takes it.

    A delivery counts once however often it arrived, and a body that repeats a name counts
    with the last value. Only top-level fields of bodies that are JSON objects count.
    """
    bodies = messages.dropDuplicates(DELIVERY_KEY).select("enqueued_at", json_object(decode_body("body")).alias("sale"))
    fields = bodies.lateralJoin(messages.sparkSession.tvf.variant_explode(F.col("sale").outer()))
    found = F.schema_of_variant("value")
    json_type = (
        F.when(found == "STRING", "string").when(found == "BOOLEAN", "boolean").when(found == "VOID", "null")
        .when(found.startswith("OBJECT"), "object").when(found.startswith("ARRAY"), "array").otherwise("number")
    )
    texts = [f.name for f in SALE_SCHEMA.fields if f.dataType.simpleString() == "string"]
    numbers = [f.name for f in SALE_SCHEMA.fields if f.name not in texts]
    name, kind = F.col("field_name"), F.col("json_type")
    expected = (name.isin(texts) & kind.isin("string", "null")) | (name.isin(numbers) & kind.isin("number", "null"))
    return (
        fields.groupBy(F.col("key").alias("field_name"), json_type.alias("json_type"))
        .agg(F.count(F.lit(1)).alias("messages"), F.min("enqueued_at").alias("first_seen"), F.max("enqueued_at").alias("last_seen"))
        .withColumn("expected", expected)
    )


def conflicting_order_duplicates(sales: DataFrame) -> DataFrame:
    """OrderIDs sent in at least two distinct versions of the 14 fields.

    Versions are compared as whole rows with NULL equal to NULL (one struct per
    row), so two spellings of one OrderTime are two versions.
    """
    version = F.struct(*[F.col(c) for c in SALE_COLUMNS])
    return (sales.where(F.col("OrderID").isNotNull())
            .groupBy("OrderID")
            .agg(F.count(F.lit(1)).alias("message_count"),
                 F.count_distinct(version).alias("distinct_versions"))
            .where(F.col("distinct_versions") >= 2))


def _join_keys(df: DataFrame) -> DataFrame:
    return df.select("StoreID", parse_order_time("OrderTime").alias("_t")).where(
        F.col("StoreID").isNotNull() & F.col("_t").isNotNull()).distinct()


def unmatched_sales(sales: DataFrame, readings: DataFrame) -> DataFrame:
    """Deduplicated sales that no reading matches on StoreID text and parsed time.

    An anti join against the distinct (store, instant) keys of the readings,
    which is all the silver join compares.
    """
    s = sales.withColumn("_t", parse_order_time("OrderTime"))
    missing = s.join(_join_keys(readings), ["StoreID", "_t"], "left_anti")
    reason = (F.when(F.col("_t").isNull(), F.lit("bad_time"))
              .when(F.col("StoreID").isNull(), F.lit("no_store"))
              .otherwise(F.lit("no_reading")))
    return missing.select("OrderID", "StoreID", "OrderTime", reason.alias("reason"))


def orphan_device_readings(sales: DataFrame, readings: DataFrame) -> DataFrame:
    """Deduplicated readings that match no sale on StoreID text and parsed time."""
    r = readings.withColumn("_t", parse_order_time("OrderTime"))
    missing = r.join(_join_keys(sales), ["StoreID", "_t"], "left_anti")
    reason = F.when(F.col("_t").isNull(), F.lit("bad_time")).otherwise(F.lit("no_sale"))
    return missing.select(*DEVICE_COLUMNS, reason.alias("reason"))


def store_id_spelling_conflicts(sale_stores: DataFrame, reading_stores: DataFrame) -> DataFrame:
    """Stores whose code is spelled in more than one way across both inputs.

    Each input is reduced to its distinct raw codes first, so the grouped
    list holds one entry per distinct spelling, never per row.
    """
    codes = (sale_stores.select("StoreID").unionByName(reading_stores.select("StoreID"))
             .where(F.col("StoreID").isNotNull()).distinct())
    normalized = codes.withColumn("StoreID_norm", normalize_store_id("StoreID")).where(
        F.col("StoreID_norm").isNotNull())
    return (normalized.groupBy("StoreID_norm")
            .agg(F.count(F.lit(1)).alias("spelling_count"),
                 F.sort_array(F.collect_list("StoreID")).alias("spellings"))
            .where(F.col("spelling_count") >= 2))


def order_time_parse_failures(sale_times: DataFrame, reading_times: DataFrame) -> DataFrame:
    """Per source and raw text, rows whose non-NULL OrderTime does not parse."""
    both = (sale_times.select(F.lit("sales").alias("source"), F.col("OrderTime").alias("raw"))
            .unionByName(reading_times.select(F.lit("readings").alias("source"),
                                              F.col("OrderTime").alias("raw"))))
    failed = both.where(F.col("raw").isNotNull() & parse_order_time("raw").isNull())
    return failed.groupBy("source", F.col("raw").alias("order_time_raw")).agg(
        F.count(F.lit(1)).alias("row_count"))


def late_sale_messages(parsed: DataFrame, threshold_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Deliveries enqueued more than ``threshold_seconds`` after their sale.

    ``parsed`` holds the envelope (hub_partition, seq_no, enqueued_at) beside
    the parsed fields. Copies of one delivery give one row.
    """
    t = parsed.select(*DELIVERY_KEY, "OrderID", parse_order_time("OrderTime").alias("OrderTime"),
                      "enqueued_at")
    delay_us = F.unix_micros("enqueued_at") - F.unix_micros("OrderTime")
    late = t.where(F.col("OrderTime").isNotNull() & (delay_us > F.lit(threshold_seconds * 1_000_000)))
    late = late.withColumn("delay_seconds", F.floor(delay_us / F.lit(1_000_000)).cast("long"))
    return dedup_by_key(late, DELIVERY_KEY)


def silver_stage_counts(raw_messages: DataFrame, deduped_sales: DataFrame,
                        raw_readings: DataFrame, deduped_readings: DataFrame,
                        silver: DataFrame) -> DataFrame:
    """Row counts from raw input to silver, one row.

    Each stage is reduced to (metric, value) rows by a global aggregate; the
    union is pivoted into one row, so all counts come from one job.
    """
    def count_of(df: DataFrame, metric: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(metric).alias("metric"), "value")

    silver_counts = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_distinct("OrderID").alias("silver_distinct_orders"),
        F.coalesce(F.sum(F.col("AnomalyFlag_Sales").cast("long")), F.lit(0)).alias("silver_anomalies"),
    )
    silver_long = silver_counts.select(F.explode(F.create_map(
        F.lit("silver_rows"), F.col("silver_rows"),
        F.lit("silver_distinct_orders"), F.col("silver_distinct_orders"),
        F.lit("silver_anomalies"), F.col("silver_anomalies"))).alias("metric", "value"))
    metrics = ["raw_messages", "deduped_sales", "raw_readings", "deduped_readings",
               "silver_rows", "silver_distinct_orders", "silver_anomalies"]
    long = (count_of(raw_messages, "raw_messages")
            .unionByName(count_of(deduped_sales, "deduped_sales"))
            .unionByName(count_of(raw_readings, "raw_readings"))
            .unionByName(count_of(deduped_readings, "deduped_readings"))
            .unionByName(silver_long))
    wide = long.groupBy().pivot("metric", metrics).agg(F.first("value"))
    return wide.select(*[F.col(m).cast("long").alias(m) for m in metrics])


def daily_to_monthly_reconciliation(daily: DataFrame, monthly: DataFrame,
                                    tolerance: float = 1e-9) -> DataFrame:
    """Daily regional sales summed per month beside the monthly figures.

    ``matches`` is true when the sales agree within a relative ``tolerance``
    and units and order counts are equal (NULL Region matches NULL).
    """
    from storepulse.functions import month_grain  # local: keeps the module's imports short

    rolled = (daily.withColumn("order_month", month_grain(
                  F.timestamp_seconds(F.unix_date("order_date").cast("long") * 86400)))
              .groupBy("order_month", "Region")
              .agg(F.sum("total_sales").alias("daily_sales"),
                   F.sum("total_units_sold").alias("daily_units"),
                   F.sum("distinct_orders").alias("daily_orders")))
    m = monthly.alias("m")
    d = rolled.alias("d")
    joined = m.join(d, (F.col("m.order_month") == F.col("d.order_month"))
                    & F.col("m.Region").eqNullSafe(F.col("d.Region")), "left")
    ds, ms = F.col("d.daily_sales"), F.col("m.total_sales")
    sales_ok = (ds.isNull() & ms.isNull()) | (
        ds.isNotNull() & ms.isNotNull()
        & (F.abs(ds - ms) <= F.lit(tolerance) * F.greatest(F.abs(ds), F.abs(ms))))
    matches = (sales_ok
               & F.col("d.daily_units").eqNullSafe(F.col("m.total_units_sold"))
               & F.col("d.daily_orders").eqNullSafe(F.col("m.distinct_orders")))
    return joined.select(
        F.col("m.order_month").alias("order_month"), F.col("m.Region").alias("Region"),
        ds.alias("daily_sales"), ms.alias("monthly_sales"),
        F.col("d.daily_units").alias("daily_units"),
        F.col("m.total_units_sold").alias("monthly_units"),
        F.col("d.daily_orders").alias("daily_orders"),
        F.col("m.distinct_orders").alias("monthly_orders"),
        F.coalesce(matches, F.lit(False)).alias("matches"),
    )


# Reference SQL (DuckDB) over the CTEs of messages, deduplication and silver.
MALFORMED_MESSAGE_QUARANTINE_SQL = """
SELECT DISTINCT seq_no, hub_partition, enqueued_at, defect AS reason
FROM parsed_messages WHERE defect IS NOT NULL"""
MESSAGE_REDELIVERY_AUDIT_SQL = """
SELECT hub_partition, seq_no, COUNT(*) AS copies
FROM hub_messages GROUP BY hub_partition, seq_no HAVING COUNT(*) > 1"""
CONFLICTING_ORDER_DUPLICATES_SQL = """
SELECT c.OrderID, c.message_count, v.distinct_versions
FROM (SELECT OrderID, COUNT(*) AS message_count FROM sales
      WHERE OrderID IS NOT NULL GROUP BY OrderID) c
JOIN (SELECT OrderID, COUNT(*) AS distinct_versions
      FROM (SELECT DISTINCT * FROM sales WHERE OrderID IS NOT NULL) GROUP BY OrderID) v
  ON c.OrderID = v.OrderID
WHERE v.distinct_versions >= 2"""
UNMATCHED_SALES_SQL = """
SELECT s.OrderID, s.StoreID, s.OrderTime,
       CASE WHEN sp_parse_time(s.OrderTime) IS NULL THEN 'bad_time'
            WHEN s.StoreID IS NULL THEN 'no_store' ELSE 'no_reading' END AS reason
FROM deduped_sales s
WHERE NOT EXISTS (SELECT 1 FROM deduped_readings r WHERE r.StoreID = s.StoreID
                  AND sp_parse_time(r.OrderTime) = sp_parse_time(s.OrderTime))"""
ORPHAN_DEVICE_READINGS_SQL = """
SELECT r.*, CASE WHEN sp_parse_time(r.OrderTime) IS NULL THEN 'bad_time' ELSE 'no_sale' END
         AS reason
FROM deduped_readings r
WHERE NOT EXISTS (SELECT 1 FROM deduped_sales s WHERE r.StoreID = s.StoreID
                  AND sp_parse_time(r.OrderTime) = sp_parse_time(s.OrderTime))"""
STORE_ID_SPELLING_CONFLICTS_SQL = """
SELECT StoreID_norm, COUNT(*) AS spelling_count, list_sort(list(StoreID)) AS spellings
FROM (SELECT DISTINCT StoreID, sp_store_norm(StoreID) AS StoreID_norm
      FROM (SELECT StoreID FROM sales UNION ALL SELECT StoreID FROM device_readings)
      WHERE StoreID IS NOT NULL)
WHERE StoreID_norm IS NOT NULL
GROUP BY StoreID_norm HAVING COUNT(*) >= 2"""
ORDER_TIME_PARSE_FAILURES_SQL = """
SELECT source, raw AS order_time_raw, COUNT(*) AS row_count
FROM (SELECT 'sales' AS source, OrderTime AS raw FROM sales
      UNION ALL SELECT 'readings' AS source, OrderTime AS raw FROM device_readings)
WHERE raw IS NOT NULL AND sp_parse_time(raw) IS NULL
GROUP BY source, raw"""
LATE_SALE_MESSAGES_SQL = """
SELECT DISTINCT hub_partition, seq_no, OrderID, t AS OrderTime, enqueued_at,
       CAST((epoch_us(enqueued_at) - epoch_us(t)) // 1000000 AS BIGINT) AS delay_seconds
FROM (SELECT *, sp_parse_time(OrderTime) AS t FROM parsed_messages)
WHERE t IS NOT NULL AND epoch_us(enqueued_at) - epoch_us(t) > 3600000000"""
SILVER_STAGE_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM hub_messages) AS raw_messages,
       (SELECT COUNT(*) FROM deduped_sales) AS deduped_sales,
       (SELECT COUNT(*) FROM device_readings) AS raw_readings,
       (SELECT COUNT(*) FROM deduped_readings) AS deduped_readings,
       (SELECT COUNT(*) FROM silver) AS silver_rows,
       (SELECT COUNT(DISTINCT OrderID) FROM silver) AS silver_distinct_orders,
       (SELECT CAST(coalesce(SUM(AnomalyFlag_Sales), 0) AS BIGINT) FROM silver)
         AS silver_anomalies"""
DAILY_TO_MONTHLY_RECONCILIATION_SQL = """
SELECT m.order_month, m.Region, d.daily_sales, m.total_sales AS monthly_sales,
       d.daily_units, m.total_units_sold AS monthly_units, d.daily_orders,
       m.distinct_orders AS monthly_orders,
       coalesce(((d.daily_sales IS NULL AND m.total_sales IS NULL)
                 OR (d.daily_sales IS NOT NULL AND m.total_sales IS NOT NULL
                     AND abs(d.daily_sales - m.total_sales)
                         <= 1e-9 * greatest(abs(d.daily_sales), abs(m.total_sales))))
                AND d.daily_units IS NOT DISTINCT FROM m.total_units_sold
                AND d.daily_orders IS NOT DISTINCT FROM m.distinct_orders, false) AS matches
FROM monthly m
LEFT JOIN (SELECT CAST(date_trunc('month', order_date) AS TIMESTAMP) AS order_month, Region,
                  SUM(total_sales) AS daily_sales, CAST(SUM(total_units_sold) AS BIGINT)
                    AS daily_units,
                  CAST(SUM(distinct_orders) AS BIGINT) AS daily_orders
           FROM daily GROUP BY 1, 2) d
  ON m.order_month = d.order_month AND m.Region IS NOT DISTINCT FROM d.Region"""

MESSAGE_FIELD_DRIFT_SQL = """
SELECT field_name, json_type, COUNT(*) AS messages, min(enqueued_at) AS first_seen, max(enqueued_at) AS last_seen,
       CASE WHEN field_name IN ('Quantity', 'UnitPrice', 'SalesAmount', 'Temperature', 'AnomalyFlag')
            THEN json_type IN ('number', 'null')
            WHEN field_name IN ('OrderID', 'CustomerID', 'Region', 'StoreID', 'Product', 'OrderTime',
                                'DeviceType', 'DeviceStatus', 'AnomalyType')
            THEN json_type IN ('string', 'null') ELSE false END AS expected
FROM (SELECT enqueued_at, f.key AS field_name,
             CASE f.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                         WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
             row_number() OVER (PARTITION BY hub_partition, seq_no, f.key ORDER BY f.id DESC) AS rn
      FROM (SELECT DISTINCT hub_partition, seq_no, enqueued_at, j FROM msg_ok WHERE ok) m, json_each(m.j) f)
WHERE rn = 1 GROUP BY field_name, json_type"""
