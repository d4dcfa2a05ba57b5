"""The full refresh: twelve tables, and a rerun over unchanged input changes nothing."""

from __future__ import annotations

from storepulse import jobs
from storepulse.catalog import Lakehouse
from tests.compare import diff_rows
from tests.conftest import data_dir


def test_refresh_twice_changes_nothing(spark):
    folder = data_dir("sf0.001")
    first = sorted(tuple(r) for r in jobs.refresh_all_layers(spark, folder).collect())
    lake = Lakehouse.for_source(spark, folder, "refresh_all_layers")
    silver = [tuple(r) for r in spark.table(lake.name("silver", "iot_cleaned")).collect()]
    second = sorted(tuple(r) for r in jobs.refresh_all_layers(spark, folder).collect())
    assert first == second
    assert len(first) == 12
    counts = {(layer, name): n for layer, name, n in second}
    messages = spark.read.parquet(f"{folder}/hub_messages.parquet").count()
    assert counts[("bronze", "iot_telemetry")] == messages
    again = [tuple(r) for r in spark.table(lake.name("silver", "iot_cleaned")).collect()]
    assert diff_rows(again, silver) == []
    assert counts[("silver", "iot_cleaned_zorder")] == counts[("silver", "iot_cleaned")]
