"""Gold KPIs: regional sales, store anomaly trend, conversion impact and
monthly store totals.

A silver row is one (sale, reading) pair, so a sale's amount and units count
once per matching reading; only the distinct order counts are immune to
that fan-out. Every KPI is a grouped aggregation with a map-side partial
step, so hot groups (the flagship store, the largest region) are combined
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions import day_grain, month_grain, parse_order_time

# Variant column names and the standard name each is renamed to.
STANDARD_NAMES = {"sales_amount": "SalesAmount", "StoreID_norm": "StoreID"}


def standardize_column_names(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename each variant to its standard name only if the variant exists and the
    standard name does not (names compared case-sensitively)."""
    renames = STANDARD_NAMES if renames is None else renames
    todo = {old: new for old, new in renames.items()
            if old in df.columns and new not in df.columns}
    return df.withColumnsRenamed(todo) if todo else df


def _as_timestamp(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return parse_order_time(F.col(name))
    if isinstance(dtype, T.TimestampType):
        return F.col(name)
    return F.col(name).try_cast("timestamp")


def prepare_gold_base(silver: DataFrame) -> DataFrame:
    """Standardize names, coerce types (bad values become NULL) and add the
    UTC day and month grains. Applying it twice changes nothing."""
    df = standardize_column_names(silver)
    ts = _as_timestamp(df, "OrderTime")
    df = df.withColumns({
        "OrderTime": ts,
        "SalesAmount": F.col("SalesAmount").try_cast("double"),
        "Quantity": F.col("Quantity").try_cast("int"),
    })
    return df.withColumns({
        "order_date": day_grain("OrderTime"),
        "order_month": month_grain("OrderTime"),
    })


def _sales_measures():
    return [
        F.sum("SalesAmount").alias("total_sales"),
        F.sum(F.col("Quantity").cast("long")).alias("total_units_sold"),
        F.count_distinct("OrderID").alias("distinct_orders"),
    ]


def sales_by_region(base: DataFrame, grain: str) -> DataFrame:
    """Sales, units and distinct orders per (grain, Region); Region is raw text."""
    return base.groupBy(grain, "Region").agg(*_sales_measures())


def daily_sales_by_region(base: DataFrame) -> DataFrame:
    return sales_by_region(base, "order_date")


def monthly_sales_by_region(base: DataFrame) -> DataFrame:
    return sales_by_region(base, "order_month")


def store_day_anomalies(base: DataFrame) -> DataFrame:
    """Per (order_date, StoreID): flagged rows and rows with an OrderID.

    Shared by the anomaly trend and the conversion impact, so both read one
    aggregate. The flag is 0/1 and never NULL, so its sum is the count of
    anomalous rows.
    """
    return base.groupBy("order_date", "StoreID").agg(
        F.sum(F.col("AnomalyFlag_Sales").cast("long")).alias("anomaly_count"),
        F.count("OrderID").alias("total_transactions"),
    )


def daily_anomaly_trend_by_store(base: DataFrame, day_totals: DataFrame | None = None) -> DataFrame:
    """Daily anomaly count and rate per store; the rate is NULL when no row has an OrderID."""
    t = store_day_anomalies(base) if day_totals is None else day_totals
    return t.select(
        "order_date", "StoreID", "anomaly_count", "total_transactions",
        F.try_divide(F.col("anomaly_count").cast("double"),
                     F.col("total_transactions").cast("double")).alias("anomaly_rate"),
    )


def daily_conversion_impact_by_store(base: DataFrame,
                                     day_totals: DataFrame | None = None) -> DataFrame:
    """Daily share of orders per store not hit by an anomaly, and whether any was."""
    t = store_day_anomalies(base) if day_totals is None else day_totals
    successful = F.col("total_transactions") - F.col("anomaly_count")
    return t.select(
        "order_date", "StoreID",
        F.col("anomaly_count").alias("anomaly_orders"),
        F.col("total_transactions").alias("total_orders"),
        successful.alias("successful_orders"),
        F.try_divide(successful.cast("double"),
                     F.col("total_transactions").cast("double")).alias("success_rate"),
        F.when(F.col("anomaly_count") > 0, F.lit(1)).otherwise(F.lit(0)).alias("had_anomaly_day"),
    )


def store_monthly_totals(base: DataFrame) -> DataFrame:
    """Per (order_month, StoreID): total sales and anomalies, shared by tiers and scores."""
    return base.groupBy("order_month", "StoreID").agg(
        F.sum("SalesAmount").alias("total_sales"),
        F.sum(F.col("AnomalyFlag_Sales").cast("long")).alias("anomalies"),
    )


# Reference SQL (DuckDB): the gold base and its shared aggregates as CTEs,
# then one statement per KPI.
GOLD_BASE_SQL = r"""
base AS (
  SELECT OrderID, CustomerID, StoreID_norm AS StoreID, ProductCategory, Region, Quantity,
         UnitPrice, SalesAmount, OrderTime, DeviceType, Temperature, DeviceStatus,
         AnomalyFlag_Sales, AnomalyType, sp_date(OrderTime) AS order_date,
         sp_month(OrderTime) AS order_month
  FROM silver
),
daily AS (
  SELECT order_date, Region, SUM(SalesAmount) AS total_sales,
         CAST(SUM(Quantity) AS BIGINT) AS total_units_sold,
         COUNT(DISTINCT OrderID) AS distinct_orders
  FROM base GROUP BY order_date, Region
),
monthly AS (
  SELECT order_month, Region, SUM(SalesAmount) AS total_sales,
         CAST(SUM(Quantity) AS BIGINT) AS total_units_sold,
         COUNT(DISTINCT OrderID) AS distinct_orders
  FROM base GROUP BY order_month, Region
),
store_days AS (
  SELECT order_date, StoreID, CAST(SUM(AnomalyFlag_Sales) AS BIGINT) AS anomaly_count,
         COUNT(OrderID) AS total_transactions
  FROM base GROUP BY order_date, StoreID
),
store_totals AS (
  SELECT order_month, StoreID, SUM(SalesAmount) AS total_sales,
         CAST(SUM(AnomalyFlag_Sales) AS BIGINT) AS anomalies
  FROM base GROUP BY order_month, StoreID
)"""

PREPARE_GOLD_BASE_SQL = "SELECT * FROM base"
DAILY_SALES_BY_REGION_SQL = "SELECT * FROM daily"
MONTHLY_SALES_BY_REGION_SQL = "SELECT * FROM monthly"
STORE_MONTHLY_TOTALS_SQL = "SELECT * FROM store_totals"
DAILY_ANOMALY_TREND_BY_STORE_SQL = """
SELECT order_date, StoreID, anomaly_count, total_transactions,
       CAST(anomaly_count AS DOUBLE) / NULLIF(total_transactions, 0) AS anomaly_rate
FROM store_days"""
DAILY_CONVERSION_IMPACT_BY_STORE_SQL = """
SELECT order_date, StoreID, anomaly_count AS anomaly_orders, total_transactions AS total_orders,
       total_transactions - anomaly_count AS successful_orders,
       CAST(total_transactions - anomaly_count AS DOUBLE) / NULLIF(total_transactions, 0)
         AS success_rate,
       CASE WHEN anomaly_count > 0 THEN 1 ELSE 0 END AS had_anomaly_day
FROM store_days"""
