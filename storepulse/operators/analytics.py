"""Further analyses over silver, gold and the cleaned inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import (
    anomaly_flag,
    day_grain,
    month_grain,
    month_index,
    normalize_store_id,
    numeric_temperature,
    parse_order_time,
    product_category,
)

TOP_STORES = 10
ROLLING_DAYS = 7
ZSCORE_LIMIT = 3.0
FAILING_STATUSES = ["FAIL", "OFFLINE"]


def region_month_rollup(base: DataFrame) -> DataFrame:
    """Sales by (month, region), month subtotals and a grand total in one result.

    One ROLLUP; ``level`` comes from the grouping id, so a NULL Region group
    is told apart from a subtotal. Distinct orders are counted at each level.
    """
    rolled = base.rollup("order_month", "Region").agg(
        F.sum("SalesAmount").alias("total_sales"),
        F.sum(F.col("Quantity").cast("long")).alias("total_units_sold"),
        F.count_distinct("OrderID").alias("distinct_orders"),
        F.grouping_id().alias("_gid"),
    )
    level = (F.when(F.col("_gid") == 0, F.lit("month_region"))
             .when(F.col("_gid") == 1, F.lit("month")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "order_month", "Region", "total_sales",
                         "total_units_sold", "distinct_orders")


def store_tier_transitions(tiers: DataFrame) -> DataFrame:
    """Each store's tier beside its tier in the calendar month just before.

    A window per store (one row per month it appears in) gives the previous
    row; it counts only when it is exactly one month earlier.
    """
    w = Window.partitionBy("StoreID").orderBy("_m")
    t = tiers.withColumn("_m", month_index("order_month"))
    t = t.select("order_month", "StoreID", "performance_tier", "_m",
                 F.lag("performance_tier").over(w).alias("previous_tier"),
                 F.lag("_m").over(w).alias("_prev_m"))
    return t.where(F.col("_prev_m") == F.col("_m") - 1).select(
        "order_month", "StoreID", "previous_tier", "performance_tier",
        (F.col("previous_tier") != F.col("performance_tier")).alias("changed"))


def rolling_sales_by_region(daily: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Trailing ``days``-day sales and orders per region for each day with sales.

    A range frame over the day number, so missing days add nothing and the
    window spans calendar days, not rows.
    """
    w = (Window.partitionBy("Region").orderBy(F.col("_day"))
         .rangeBetween(-(days - 1), 0))
    d = daily.withColumn("_day", F.unix_date("order_date"))
    return d.select("order_date", "Region",
                    F.sum("total_sales").over(w).alias("trailing_sales"),
                    F.sum("distinct_orders").over(w).alias("trailing_orders"))


def product_category_monthly_sales(sales: DataFrame) -> DataFrame:
    """Monthly sales per product category over deduplicated sales (no fan-out)."""
    t = sales.withColumn("_t", parse_order_time("OrderTime")).where(F.col("_t").isNotNull())
    return t.groupBy(month_grain("_t").alias("order_month"),
                     product_category("Product").alias("ProductCategory")).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("SalesAmount").alias("total_sales"),
        F.sum(F.col("Quantity").cast("long")).alias("total_units"))


def customer_monthly_spend(sales: DataFrame) -> DataFrame:
    """Monthly order count, spend and units per customer (guests left out)."""
    t = sales.withColumn("_t", parse_order_time("OrderTime")).where(
        F.col("_t").isNotNull() & F.col("CustomerID").isNotNull())
    return t.groupBy("CustomerID", month_grain("_t").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("SalesAmount").alias("total_spend"),
        F.sum(F.col("Quantity").cast("long")).alias("total_units"))


def _counted_temperatures(readings: DataFrame) -> DataFrame:
    return readings.withColumn("_temp", numeric_temperature("Temperature")).where(
        F.col("_temp").isNotNull())


def device_type_temperature_stats(readings: DataFrame) -> DataFrame:
    """Daily temperature count, min, max and mean per device type."""
    t = _counted_temperatures(readings).withColumn("_t", parse_order_time("OrderTime")).where(
        F.col("_t").isNotNull())
    return t.groupBy(day_grain("_t").alias("order_date"), "DeviceType").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("_temp").alias("min_temp"),
        F.max("_temp").alias("max_temp"),
        F.avg("_temp").alias("avg_temp"))


def anomaly_type_monthly_counts(base: DataFrame) -> DataFrame:
    """Monthly anomalous silver rows and affected stores per raw anomaly type."""
    store = "StoreID" if "StoreID" in base.columns else "StoreID_norm"
    return (base.where(F.col("AnomalyFlag_Sales") == 1)
            .groupBy("order_month", "AnomalyType")
            .agg(F.count(F.lit(1)).alias("anomaly_rows"),
                 F.count_distinct(store).alias("stores")))


def store_failure_streaks(impact: DataFrame) -> DataFrame:
    """Longest run of consecutive anomaly days per store (earliest on ties).

    Gaps and islands: day number minus the row number within the store is
    constant along a run of consecutive days.
    """
    days = impact.where((F.col("had_anomaly_day") == 1) & F.col("StoreID").isNotNull()).select(
        "StoreID", "order_date").distinct()
    w = Window.partitionBy("StoreID").orderBy("order_date")
    runs = (days.withColumn("_run", F.unix_date("order_date") - F.row_number().over(w))
            .groupBy("StoreID", "_run")
            .agg(F.count(F.lit(1)).cast("int").alias("length"),
                 F.min("order_date").alias("start"), F.max("order_date").alias("end")))
    best = runs.groupBy("StoreID").agg(F.max_by(
        F.struct("length", "start", "end"),
        F.struct(F.col("length"), (-F.unix_date("start")).alias("_earliest"))).alias("b"))
    return best.select("StoreID", F.col("b.length").alias("longest_streak"),
                       F.col("b.start").alias("streak_start"), F.col("b.end").alias("streak_end"))


def top_stores_by_month(totals: DataFrame, k: int = TOP_STORES) -> DataFrame:
    """The ``k`` best-selling stores per month, stores tied at the cut-off included.

    ``rank() <= k`` lets Spark cut each month's rows to the top before the
    shuffle (a window group limit), so only those rows are exchanged.
    """
    w = Window.partitionBy("order_month").orderBy(F.col("total_sales").desc())
    ranked = totals.where(F.col("total_sales").isNotNull()).select(
        "order_month", "StoreID", "total_sales", F.rank().over(w).alias("sales_rank"))
    return ranked.where(F.col("sales_rank") <= k)


def region_sales_share(monthly: DataFrame) -> DataFrame:
    """Each region's share of its month's total sales."""
    w = Window.partitionBy("order_month")
    month_total = F.sum("total_sales").over(w)
    return monthly.select("order_month", "Region", "total_sales",
                          F.try_divide(F.col("total_sales"), month_total).alias("share"))


def approx_distinct_orders(base: DataFrame, grain: str = "order_date",
                           rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct orders per (grain, Region).

    A fixed-size sketch per group replaces the exact distinct's extra shuffle
    of (group, OrderID) pairs; ``rsd`` is the relative standard error.
    """
    return base.groupBy(grain, "Region").agg(
        F.approx_count_distinct("OrderID", rsd).alias("approx_distinct_orders"))


def approx_store_sales_percentiles(totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 20th, 50th and 80th percentiles of store monthly sales per month."""
    p = F.percentile_approx("total_sales", [0.2, 0.5, 0.8], accuracy)
    return (totals.where(F.col("total_sales").isNotNull()).groupBy("order_month").agg(p.alias("_p"))
            .select("order_month", F.col("_p")[0].alias("p20"), F.col("_p")[1].alias("p50"),
                    F.col("_p")[2].alias("p80")))


def temperature_zscore_anomalies(readings: DataFrame, limit: float = ZSCORE_LIMIT) -> DataFrame:
    """Readings more than ``limit`` population standard deviations from their type's mean.

    Statistics come from a grouped aggregate (one row per device type) that is
    joined back, not from a window or a shuffle join on
    the type, so a type with a third of all readings is never gathered into
    one task.
    """
    t = _counted_temperatures(readings)
    stats = t.groupBy("DeviceType").agg(
        F.avg("_temp").alias("_mean"), F.stddev_pop("_temp").alias("_sd"))
    joined = t.alias("t").join(stats.alias("s"),
                               F.col("t.DeviceType").eqNullSafe(F.col("s.DeviceType")), "inner")
    z = F.try_divide(F.col("_temp") - F.col("_mean"), F.col("_sd"))
    return (joined.where((F.col("_sd") > 0)
                         & (F.abs(F.col("_temp") - F.col("_mean")) > F.lit(limit) * F.col("_sd")))
            .select(F.col("t.DeviceType").alias("DeviceType"), "DeviceID", "OrderID", "OrderTime",
                    F.col("_temp").alias("temperature"), z.alias("z")))


def firmware_anomaly_rates(readings: DataFrame) -> DataFrame:
    """Per (FirmwareVersion, DeviceType): readings, flagged anomalies and their share.

    Points at firmware releases whose devices flag anomalies more often.
    """
    return (readings.groupBy("FirmwareVersion", "DeviceType")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(anomaly_flag("AnomalyFlag") == 1).alias("flagged"))
            .withColumn("flag_rate", F.try_divide(F.col("flagged").cast("double"),
                                                  F.col("readings").cast("double"))))


def store_daily_device_health(readings: DataFrame) -> DataFrame:
    """Per store and day, from readings alone: readings, failing statuses, flagged anomalies."""
    t = readings.withColumn("_t", parse_order_time("OrderTime")).where(F.col("_t").isNotNull())
    return t.groupBy(normalize_store_id("StoreID").alias("StoreID_norm"),
                     day_grain("_t").alias("order_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("DeviceStatus").isin(*FAILING_STATUSES)).alias("failing"),
        F.count_if(anomaly_flag("AnomalyFlag") == 1).alias("flagged"))


# Reference SQL (DuckDB) over the shared CTEs (base, daily, monthly,
# store_totals, tiers, deduped_sales, deduped_readings).
REGION_MONTH_ROLLUP_SQL = """
SELECT CASE GROUPING(order_month, Region) WHEN 0 THEN 'month_region' WHEN 1 THEN 'month'
            ELSE 'all' END AS level,
       order_month, Region, SUM(SalesAmount) AS total_sales,
       CAST(SUM(Quantity) AS BIGINT) AS total_units_sold,
       COUNT(DISTINCT OrderID) AS distinct_orders
FROM base GROUP BY ROLLUP (order_month, Region)"""
STORE_TIER_TRANSITIONS_SQL = """
SELECT order_month, StoreID, previous_tier, performance_tier,
       previous_tier <> performance_tier AS changed
FROM (SELECT *, LAG(performance_tier) OVER w AS previous_tier, LAG(order_month) OVER w AS prev_m
      FROM tiers WINDOW w AS (PARTITION BY StoreID ORDER BY order_month))
WHERE prev_m = order_month - INTERVAL 1 MONTH"""
ROLLING_7DAY_SALES_BY_REGION_SQL = """
SELECT order_date, Region, SUM(total_sales) OVER w AS trailing_sales,
       CAST(SUM(distinct_orders) OVER w AS BIGINT) AS trailing_orders
FROM daily
WINDOW w AS (PARTITION BY Region ORDER BY order_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""
PRODUCT_CATEGORY_MONTHLY_SALES_SQL = """
SELECT sp_month(t) AS order_month, sp_category(Product) AS ProductCategory,
       COUNT(*) AS sales_count, SUM(SalesAmount) AS total_sales,
       CAST(SUM(Quantity) AS BIGINT) AS total_units
FROM (SELECT *, sp_parse_time(OrderTime) AS t FROM deduped_sales)
WHERE t IS NOT NULL GROUP BY 1, 2"""
CUSTOMER_MONTHLY_SPEND_SQL = """
SELECT CustomerID, sp_month(t) AS order_month, COUNT(*) AS orders,
       SUM(SalesAmount) AS total_spend, CAST(SUM(Quantity) AS BIGINT) AS total_units
FROM (SELECT *, sp_parse_time(OrderTime) AS t FROM deduped_sales)
WHERE t IS NOT NULL AND CustomerID IS NOT NULL GROUP BY 1, 2"""
DEVICE_TYPE_TEMPERATURE_STATS_SQL = """
SELECT sp_date(t) AS order_date, DeviceType, COUNT(*) AS readings, MIN(temp) AS min_temp,
       MAX(temp) AS max_temp, AVG(temp) AS avg_temp
FROM (SELECT *, sp_parse_time(OrderTime) AS t, sp_temperature(Temperature) AS temp
      FROM deduped_readings)
WHERE t IS NOT NULL AND temp IS NOT NULL GROUP BY 1, 2"""
ANOMALY_TYPE_MONTHLY_COUNTS_SQL = """
SELECT order_month, AnomalyType, COUNT(*) AS anomaly_rows, COUNT(DISTINCT StoreID) AS stores
FROM base WHERE AnomalyFlag_Sales = 1 GROUP BY 1, 2"""
STORE_FAILURE_STREAKS_SQL = """
SELECT StoreID, CAST(len AS INTEGER) AS longest_streak, s AS streak_start, e AS streak_end
FROM (SELECT *, row_number() OVER (PARTITION BY StoreID ORDER BY len DESC, s) AS rn
      FROM (SELECT StoreID, grp, COUNT(*) AS len, MIN(order_date) AS s, MAX(order_date) AS e
            FROM (SELECT *, order_date - CAST(row_number() OVER (PARTITION BY StoreID
                                                  ORDER BY order_date) AS INTEGER) AS grp
                  FROM (SELECT DISTINCT StoreID, order_date FROM store_days
                        WHERE anomaly_count > 0 AND StoreID IS NOT NULL))
            GROUP BY StoreID, grp))
WHERE rn = 1"""
TOP_STORES_BY_MONTH_SQL = """
SELECT * FROM (SELECT order_month, StoreID, total_sales,
                      CAST(RANK() OVER (PARTITION BY order_month ORDER BY total_sales DESC)
                           AS INTEGER) AS sales_rank
               FROM store_totals WHERE total_sales IS NOT NULL)
WHERE sales_rank <= 10"""
REGION_SALES_SHARE_SQL = """
SELECT order_month, Region, total_sales,
       total_sales / NULLIF(SUM(total_sales) OVER (PARTITION BY order_month), 0) AS share
FROM monthly"""
TEMPERATURE_ZSCORE_ANOMALIES_SQL = """
SELECT t.DeviceType, t.DeviceID, t.OrderID, t.OrderTime, t.temp_c AS temperature,
       (t.temp_c - st.m) / st.sd AS z
FROM (SELECT *, sp_temperature(Temperature) AS temp_c FROM deduped_readings
      WHERE sp_temperature(Temperature) IS NOT NULL) t
JOIN (SELECT DeviceType, AVG(temp) AS m, STDDEV_POP(temp) AS sd
      FROM (SELECT DeviceType, sp_temperature(Temperature) AS temp FROM deduped_readings)
      WHERE temp IS NOT NULL GROUP BY DeviceType) st
  ON t.DeviceType IS NOT DISTINCT FROM st.DeviceType
WHERE st.sd > 0 AND abs(t.temp_c - st.m) > 3 * st.sd"""
STORE_DAILY_DEVICE_HEALTH_SQL = """
SELECT sp_store_norm(StoreID) AS StoreID_norm, sp_date(t) AS order_date, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE DeviceStatus IN ('FAIL', 'OFFLINE')) AS failing,
       COUNT(*) FILTER (WHERE sp_flag(AnomalyFlag) = 1) AS flagged
FROM (SELECT *, sp_parse_time(OrderTime) AS t FROM deduped_readings)
WHERE t IS NOT NULL GROUP BY 1, 2"""
FIRMWARE_ANOMALY_RATES_SQL = """
SELECT FirmwareVersion, DeviceType, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE sp_flag(AnomalyFlag) = 1) AS flagged,
       CAST(COUNT(*) FILTER (WHERE sp_flag(AnomalyFlag) = 1) AS DOUBLE) / COUNT(*) AS flag_rate
FROM deduped_readings GROUP BY 1, 2"""
