"""Learned analyses: segment structure, held-out classifier quality, a brute-force forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storepulse.jobs import Job
from storepulse.operators import models
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def job(spark):
    return Job(spark, data_dir("sf0.01"))


def test_segments_cover_each_store_once_in_sales_order(job):
    seg = models.store_kmeans_segments(job.base()).collect()
    stores = [r["StoreID"] for r in seg]
    assert len(stores) == len(set(stores)) == job.base().where(
        F.col("StoreID").isNotNull()).select("StoreID").distinct().count()
    assert {r["segment"] for r in seg} <= set(range(models.SEGMENTS))
    means = {}
    for r in seg:
        means.setdefault(r["segment"], []).append(r["avg_monthly_sales"])
    levels = [sum(v) / len(v) for _, v in sorted(means.items())]
    assert levels == sorted(levels)


def test_classifier_beats_the_majority_class_on_held_out_readings(job):
    scored = models.anomaly_flag_classifier(job.deduped_readings())
    total = job.deduped_readings().count()
    assert scored.count() == total
    scored = scored.where("not is_train")
    rows = scored.select("label", "prediction").collect()
    assert 0.1 * total < len(rows) < 0.3 * total
    accuracy = sum(r["label"] == r["prediction"] for r in rows) / len(rows)
    positives = sum(r["label"] for r in rows) / len(rows)
    assert accuracy >= max(positives, 1 - positives)
    assert models.classifier_auc(scored) > 0.75


def test_forecast_equals_a_brute_force_weekday_profile(spark):
    # Daily sales below are made up for the test: store 1 sells on some days of
    # three weeks, store 2 on a single day.
    start = dt.date(2025, 3, 3)
    days = [(1, start + dt.timedelta(days=i), float(10 + i)) for i in range(0, 21, 2)]
    days.append((2, dt.date(2025, 3, 5), 7.5))
    daily = spark.createDataFrame(days, "StoreID int, order_date date, sales double")
    got = {(r[0], r[1]): r[2] for r in
           models.store_daily_sales_forecast(daily, days=10).collect()}
    expected = {}
    for store in (1, 2):
        mine = [d for d in days if d[0] == store]
        last = max(d[1] for d in mine)
        first = min(d[1] for d in mine)
        span = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        for i in range(1, 11):
            day = last + dt.timedelta(days=i)
            same = [d[2] for d in mine if d[1].weekday() == day.weekday()]
            times = sum(d.weekday() == day.weekday() for d in span)
            expected[(store, day)] = sum(same) / max(1, times)
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key] == pytest.approx(value)
