"""Gold: the six KPI tables computed from silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.catalog import Lakehouse, create_layers
from storepulse.operators import kpis, scoring
from storepulse.plans.bronze import table_row_counts
from storepulse.sources.tables import save_table

GOLD_TABLES = [
    "daily_sales_by_region",
    "monthly_sales_by_region",
    "daily_anomaly_trend_by_store",
    "daily_conversion_impact_by_store",
    "monthly_store_performance_tiers",
    "monthly_store_weighted_score",
]


def gold_frames(silver: DataFrame, day_totals: DataFrame | None = None,
                month_totals: DataFrame | None = None) -> dict[str, DataFrame]:
    """The six KPI frames. Two are built on the store-day totals and two on the
    store-month totals, which are computed from silver unless they are given."""
    base = kpis.prepare_gold_base(silver)
    day_totals = day_totals or kpis.store_day_anomalies(base)
    month_totals = month_totals or kpis.store_monthly_totals(base)
    return {
        "daily_sales_by_region": kpis.daily_sales_by_region(base),
        "monthly_sales_by_region": kpis.monthly_sales_by_region(base),
        "daily_anomaly_trend_by_store": kpis.daily_anomaly_trend_by_store(base, day_totals),
        "daily_conversion_impact_by_store":
            kpis.daily_conversion_impact_by_store(base, day_totals),
        "monthly_store_performance_tiers": scoring.monthly_store_performance_tiers(month_totals),
        "monthly_store_weighted_score": scoring.monthly_store_weighted_score(month_totals),
    }


def write_gold_table(spark: SparkSession, frame: DataFrame, table: str, lake: Lakehouse) -> DataFrame:
    """Replace one gold table and return it as stored."""
    create_layers(spark, lake, ("gold",))
    name = lake.name("gold", table)
    save_table(frame, name, lake.location("gold", table), lake.fmt)
    return spark.table(name)


def build_gold_layer(spark: SparkSession, silver: DataFrame, lake: Lakehouse) -> DataFrame:
    """Write all six gold tables from ``silver`` and return their row counts.

    The store totals are stored first, so silver is read once for each of them.
    """
    base = kpis.prepare_gold_base(silver)
    day_totals = write_gold_table(spark, kpis.store_day_anomalies(base), "store_day_totals", lake)
    month_totals = write_gold_table(spark, kpis.store_monthly_totals(base), "store_month_totals", lake)
    for table, frame in gold_frames(silver, day_totals, month_totals).items():
        write_gold_table(spark, frame, table, lake)
    return table_row_counts(spark, {t: lake.name("gold", t) for t in GOLD_TABLES})
