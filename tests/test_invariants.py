"""Laws that hold whatever the data: idempotence, partition independence, totals, ranges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storepulse.jobs import Job
from storepulse.operators import cleaning, kpis, quality, scoring
from tests.compare import diff_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def job(spark):
    return Job(spark, data_dir("odd"))


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_dedup_is_idempotent(job):
    once = cleaning.dedup_sale_orders(job.sales())
    twice = cleaning.dedup_sale_orders(once)
    assert diff_rows(collect(once), collect(twice)) == []
    readings = cleaning.dedup_device_readings(job.readings())
    assert diff_rows(collect(readings), collect(cleaning.dedup_device_readings(readings))) == []


def test_dedup_does_not_depend_on_partitioning(job):
    sales = job.sales()
    a = cleaning.dedup_sale_orders(sales.repartition(7))
    b = cleaning.dedup_sale_orders(sales.repartition(3, "Region").sortWithinPartitions(F.rand(1)))
    assert diff_rows(collect(a), collect(b)) == []
    assert a.count() == sales.select("OrderID").distinct().count()


def test_daily_totals_add_up_to_monthly(job):
    base = job.base()
    rec = quality.daily_to_monthly_reconciliation(kpis.daily_sales_by_region(base),
                                                  kpis.monthly_sales_by_region(base))
    assert rec.where(~F.col("matches")).count() == 0


def test_scores_and_normalized_values_stay_in_range(job):
    totals = job.store_totals()
    norm = scoring.min_max_normalized_kpis(totals)
    bad = norm.where((F.col("sales_norm") < 0) | (F.col("sales_norm") > 1)
                     | (F.col("anomalies_norm") < 0) | (F.col("anomalies_norm") > 1))
    assert bad.count() == 0
    score = scoring.monthly_store_weighted_score(totals)
    assert score.where((F.col("performance_score") < -0.2 - 1e-12)
                       | (F.col("performance_score") > 0.8 + 1e-12)).count() == 0


def test_success_rate_complements_anomaly_rate(job):
    base = job.base()
    trend = kpis.daily_anomaly_trend_by_store(base)
    impact = kpis.daily_conversion_impact_by_store(base)
    joined = trend.join(impact, ["order_date", "StoreID"]).where(F.col("total_orders") > 0)
    off = joined.where(F.abs(F.col("success_rate") - (1 - F.col("anomaly_rate"))) > 1e-12)
    assert off.count() == 0


def test_unmatched_sales_complete_the_join(job):
    sales, readings = job.deduped_sales(), job.deduped_readings()
    matched = job.silver().select("OrderID").distinct().count()
    unmatched = quality.unmatched_sales(sales, readings).count()
    assert matched + unmatched == sales.count()


def test_tiers_follow_percent_rank(job):
    ranked = scoring.store_percent_rank(job.store_totals())
    tiers = scoring.monthly_store_performance_tiers(job.store_totals())
    both = ranked.join(tiers, ["order_month", "StoreID", "total_sales"], "inner")
    wrong = both.where(
        ((F.col("percent_rank") <= 0.2) & (F.col("performance_tier") != "High"))
        | ((F.col("percent_rank") > 0.8) & (F.col("performance_tier") != "Low")))
    assert wrong.count() == 0


@pytest.mark.parametrize("name", ["silver_stage_counts", "daily_conversion_impact_by_store",
                                  "monthly_store_weighted_score", "order_time_parse_failures"])
def test_results_do_not_depend_on_ansi_mode(spark, name):
    from storepulse import jobs
    folder = data_dir("odd")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    results = {}
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            results[ansi] = collect(getattr(jobs, name)(spark, folder))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert diff_rows(results["true"], results["false"]) == []
