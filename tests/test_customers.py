"""Customers reached and what they buy in turn, against exact counts and brute force.

All sales of the small cases are made up for the test.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from storepulse import jobs
from storepulse.functions import day_grain, parse_order_time
from storepulse.operators.customers import customer_purchase_sequences, customer_reach_by_period, daily_customer_sketches
from tests.conftest import data_dir

SALES = "OrderID string, CustomerID string, Region string, Product string, OrderTime string"


def test_reach_is_close_to_the_exact_count(spark):
    folder = data_dir("sf0.01")
    got = {r[:4]: r.approx_customers for r in jobs.customer_reach_by_period(spark, folder).collect()}
    sales = jobs.Job(spark, folder).sales().select("CustomerID", "Region", day_grain(parse_order_time("OrderTime")).alias("day"))
    exact = defaultdict(set)
    for customer, region, day in sales.dropna(subset=["CustomerID", "day"]).distinct().collect():
        for period, start in (("month", day.replace(day=1)), ("quarter", day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1)), ("year", day.replace(month=1, day=1))):
            exact[period, start, "region", region].add(customer)
            exact[period, start, "all", None].add(customer)
    assert got.keys() == exact.keys()
    errors = [got[k] / len(exact[k]) - 1 for k in exact]
    assert math.sqrt(sum(e * e for e in errors) / len(errors)) <= 0.02
    assert max(map(abs, errors)) <= 0.1


def test_reach_of_odd_rows(spark):
    day, later = "2025-05-31 10:00:00", "2025-06-01T00:00:00Z"
    rows = [("1", "", None, "A", day), ("1", "", None, "A", day), ("2", "a", "North", "A", day), ("3", "a", "South", "A", later), ("4", None, "West", "A", day), ("5", "b", "West", "A", "soon")]
    sales = spark.createDataFrame(rows, SALES)
    got = {(r.period, str(r.period_start), r.level, r.Region): r.approx_customers for r in customer_reach_by_period(daily_customer_sketches(sales)).collect()}
    assert got["month", "2025-05-01", "region", None] == 1
    assert got["month", "2025-05-01", "all", None] == got["quarter", "2025-04-01", "all", None] == got["year", "2025-01-01", "all", None] == 2
    assert len(got) == 3 + 2 + 4 + 4
    assert customer_reach_by_period(daily_customer_sketches(sales.limit(0))).count() == 0


def followed(instants: dict[str, set[str]]) -> set[tuple[str, ...]]:
    """All sequences of two or more products bought at ever later instants."""
    times = sorted(instants)
    return {s for n in range(2, len(times) + 1) for chosen in itertools.combinations(times, n) for s in itertools.product(*(instants[t] for t in chosen))}


def test_purchase_sequences_match_brute_force(spark, scratch_dir):
    rows = [(f"{c}-{i}", f"C{c}", "North", "ABC"[(c * i + c // 3) % 3], f"2025-01-{1 + i * (c % 4) % 6:02d} 10:00:00") for c in range(40) for i in range(5)]
    rows += [(None, "C1", "x", "Z", rows[0][4]), ("o", None, "x", "Z", rows[0][4]), ("p", "C1", "x", None, rows[0][4]), ("q", "new", "x", "Z", "soon")]
    got = customer_purchase_sequences(spark.createDataFrame(rows, SALES), scratch_dir, percent=10).collect()
    bought = defaultdict(lambda: defaultdict(set))
    for order, customer, _, product, time in rows[:200]:
        bought[customer][time].add(product)
    counts = Counter(s for instants in bought.values() for s in followed(instants))
    assert {tuple(r.products): (r.customers, r.support) for r in got} == {s: (n, n / 40) for s, n in counts.items() if n >= 4}
    assert len(got) == sum(n >= 4 for n in counts.values()) > 10
    assert customer_purchase_sequences(spark.createDataFrame([], SALES), scratch_dir).count() == 0
