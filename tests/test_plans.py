"""Plan shape: built-in expressions only, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from storepulse import jobs
from tests.conftest import data_dir

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF"]
PAIR_NODES = ["CartesianProduct", "BroadcastNestedLoopJoin"]
QUERIES = ["silver_sales_readings", "prepare_gold_base", "store_monthly_totals",
           "monthly_store_weighted_score", "unmatched_sales", "orphan_device_readings",
           "device_out_of_range_readings", "unregistered_device_readings",
           "temperature_zscore_anomalies", "region_month_rollup", "store_failure_streaks",
           "silver_stage_counts", "late_sale_messages"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_and_no_pairs(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in PYTHON_NODES + PAIR_NODES:
        assert node not in plan, f"{name} plans {node}"


def test_message_scan_reads_only_the_body(spark):
    plan = plan_of(jobs.dedup_sale_orders(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<body:binary>" in plan


def test_grouped_kpis_aggregate_before_the_shuffle(spark):
    plan = plan_of(jobs.store_monthly_totals(spark, data_dir("sf0.001")))
    assert "partial_sum" in plan


def test_late_messages_are_parsed_once(spark):
    assert plan_of(jobs.late_sale_messages(spark, data_dir("sf0.001"))).count("parseJson") == 1


def test_cohorts_parse_messages_once(spark):
    assert plan_of(jobs.customer_cohort_retention(spark, data_dir("sf0.001"))).count("parseJson") == 1


def test_cohorts_take_two_fields_and_parse_each_time_once(spark):
    plan = plan_of(jobs.customer_cohort_retention(spark, data_dir("sf0.001")))
    assert plan.count("schemaOfVariant(") == 2
    assert plan.count("try_cast(") == 1


def test_device_states_sort_only_the_needed_sale_fields(spark):
    plan = plan_of(jobs.device_state_at_sale(spark, data_dir("sf0.001")))
    reduced = [line for line in plan.splitlines() if "partial_min(struct(enqueued_at" in line]
    assert reduced and not any("CustomerID" in line for line in reduced)
