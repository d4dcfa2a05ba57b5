"""Store tiers and weighted scores within each month.

All windows run over ``store_monthly_totals``: one row per store and month,
so a month's partition holds as many rows as there are stores, however much
raw data there is. The aggregation always comes before the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tier cut-offs on the sales percent rank (both inclusive) and score weights.
HIGH_CUTOFF = 0.2
MEDIUM_CUTOFF = 0.8
SALES_WEIGHT = 0.8
ANOMALY_WEIGHT = 0.2


def store_percent_rank(totals: DataFrame) -> DataFrame:
    """(rank - 1) / (stores - 1) by sales, best first, within each month.

    Ties share a value, NULL totals rank after all others and a lone store gets 0.
    """
    w = Window.partitionBy("order_month").orderBy(F.col("total_sales").desc_nulls_last())
    return totals.select("order_month", "StoreID", "total_sales",
                         F.percent_rank().over(w).alias("percent_rank"))


def monthly_store_performance_tiers(totals: DataFrame, high: float = HIGH_CUTOFF,
                                    medium: float = MEDIUM_CUTOFF) -> DataFrame:
    """'High' if the percent rank is <= high, 'Medium' if <= medium, else 'Low'."""
    ranked = store_percent_rank(totals)
    tier = (F.when(F.col("percent_rank") <= F.lit(high), F.lit("High"))
            .when(F.col("percent_rank") <= F.lit(medium), F.lit("Medium"))
            .otherwise(F.lit("Low")))
    return ranked.select("order_month", "StoreID", "total_sales", tier.alias("performance_tier"))


def store_monthly_min_max(totals: DataFrame) -> DataFrame:
    """Each month's smallest and largest sales and anomalies on every store row.

    The four aggregates share one unordered window, hence one exchange.
    """
    w = Window.partitionBy("order_month")
    return totals.select(
        "order_month", "StoreID",
        F.col("total_sales").alias("sales"), "anomalies",
        F.min("total_sales").over(w).alias("min_sales"),
        F.max("total_sales").over(w).alias("max_sales"),
        F.min("anomalies").over(w).alias("min_anomalies"),
        F.max("anomalies").over(w).alias("max_anomalies"),
    )


def _scaled(x, lo, hi, if_constant: float):
    return (F.when(hi == lo, F.lit(if_constant))
            .otherwise(F.try_divide((x - lo).cast("double"), (hi - lo).cast("double"))))


def min_max_normalized_kpis(totals: DataFrame) -> DataFrame:
    """Sales and anomalies scaled to the month's range.

    The equality test comes first: a month whose stores all tie gives 1.0 for
    sales (even a NULL one) and 0.0 for anomalies.
    """
    mm = store_monthly_min_max(totals)
    return mm.select(
        "order_month", "StoreID", "sales", "anomalies",
        _scaled(F.col("sales"), F.col("min_sales"), F.col("max_sales"), 1.0).alias("sales_norm"),
        _scaled(F.col("anomalies"), F.col("min_anomalies"), F.col("max_anomalies"), 0.0
                ).alias("anomalies_norm"),
    )


def monthly_store_weighted_score(totals: DataFrame, w_sales: float = SALES_WEIGHT,
                                 w_anomalies: float = ANOMALY_WEIGHT) -> DataFrame:
    """performance_score = w_sales * sales_norm - w_anomalies * anomalies_norm, unrounded."""
    norm = min_max_normalized_kpis(totals)
    score = F.lit(w_sales) * F.col("sales_norm") - F.lit(w_anomalies) * F.col("anomalies_norm")
    return norm.select("order_month", "StoreID", "sales", "anomalies",
                       score.alias("performance_score"))


# Reference SQL (DuckDB) over the store_totals CTE.
RANKED_SQL = r"""
ranked AS (
  SELECT order_month, StoreID, total_sales,
         PERCENT_RANK() OVER (PARTITION BY order_month ORDER BY total_sales DESC NULLS LAST)
           AS percent_rank
  FROM store_totals
),
tiers AS (
  SELECT order_month, StoreID, total_sales,
         CASE WHEN percent_rank <= 0.2 THEN 'High' WHEN percent_rank <= 0.8 THEN 'Medium'
              ELSE 'Low' END AS performance_tier
  FROM ranked
),
min_max AS (
  SELECT order_month, StoreID, total_sales AS sales, anomalies,
         MIN(total_sales) OVER w AS min_sales, MAX(total_sales) OVER w AS max_sales,
         MIN(anomalies) OVER w AS min_anomalies, MAX(anomalies) OVER w AS max_anomalies
  FROM store_totals WINDOW w AS (PARTITION BY order_month)
),
normalized AS (
  SELECT order_month, StoreID, sales, anomalies,
         CASE WHEN max_sales = min_sales THEN 1.0::DOUBLE
              ELSE (sales - min_sales) / NULLIF(max_sales - min_sales, 0) END AS sales_norm,
         CASE WHEN max_anomalies = min_anomalies THEN 0.0::DOUBLE
              ELSE CAST(anomalies - min_anomalies AS DOUBLE)
                   / NULLIF(max_anomalies - min_anomalies, 0) END AS anomalies_norm
  FROM min_max
)"""

STORE_PERCENT_RANK_SQL = "SELECT * FROM ranked"
MONTHLY_STORE_PERFORMANCE_TIERS_SQL = "SELECT * FROM tiers"
STORE_MONTHLY_MIN_MAX_SQL = "SELECT * FROM min_max"
MIN_MAX_NORMALIZED_KPIS_SQL = "SELECT * FROM normalized"
MONTHLY_STORE_WEIGHTED_SCORE_SQL = """
SELECT order_month, StoreID, sales, anomalies,
       0.8::DOUBLE * sales_norm - 0.2::DOUBLE * anomalies_norm AS performance_score
FROM normalized"""
