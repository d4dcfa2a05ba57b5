"""Approximate queries against exact answers, and the preview's row law."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from storepulse import jobs
from storepulse.jobs import Job
from storepulse.operators import analytics, kpis
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def job(spark):
    return Job(spark, data_dir("sf0.01"))


def test_approx_distinct_orders_error_bounds(job):
    base = job.base()
    exact = kpis.daily_sales_by_region(base).select("order_date", "Region", "distinct_orders")
    approx = analytics.approx_distinct_orders(base)
    both = exact.join(approx, [exact.order_date.eqNullSafe(approx.order_date),
                               exact.Region.eqNullSafe(approx.Region)]).collect()
    assert len(both) == exact.count() == approx.count()
    errors = [(r["approx_distinct_orders"] - r["distinct_orders"]) / r["distinct_orders"]
              for r in both if r["distinct_orders"]]
    assert math.sqrt(sum(e * e for e in errors) / len(errors)) <= 0.02
    assert max(abs(e) for e in errors) <= 0.10


def test_approx_percentiles_stay_within_one_percent_of_position(job):
    totals = job.store_totals()
    approx = {r["order_month"]: r for r in analytics.approx_store_sales_percentiles(totals).collect()}
    values = {}
    for r in totals.where(F.col("total_sales").isNotNull()).collect():
        values.setdefault(r["order_month"], []).append(r["total_sales"])
    assert approx.keys() == values.keys()
    for month, vs in values.items():
        vs.sort()
        n = len(vs)
        slack = math.ceil(0.01 * n)
        for q, col in [(0.2, "p20"), (0.5, "p50"), (0.8, "p80")]:
            want = max(1, math.ceil(q * n))
            got = approx[month][col]
            positions = [i + 1 for i, v in enumerate(vs) if v == got]
            assert positions, f"{col} of {month} is not one of the month's totals"
            assert min(abs(p - want) for p in positions) <= slack


def test_preview_rows_come_from_the_table(spark):
    folder = data_dir("sf0.001")
    preview = [tuple(r) for r in jobs.gold_table_preview(spark, folder).collect()]
    table = [tuple(r) for r in jobs.daily_sales_by_region(spark, folder).collect()]
    assert len(preview) == min(5, len(table))
    assert all(preview.count(r) <= table.count(r) for r in preview)
