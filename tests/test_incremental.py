"""Updates by month against a whole rebuild. The sales and readings are made up for the test."""

import datetime as dt
import json
import pathlib

from storepulse.catalog import Lakehouse
from storepulse.operators.cleaning import SALE_FILLS, dedup_device_readings, fill_missing
from storepulse.operators.enrichment import silver_sales_readings
from storepulse.operators.timelines import first_sales
from storepulse.plans.gold import GOLD_TABLES, gold_frames
from storepulse.plans.incremental import current_table, update_layers
from storepulse.plans.silver import SILVER_TABLE
from storepulse.schemas import DEVICE_COLUMNS
from tests.compare import diff_rows

MESSAGE_SCHEMA = "hub_partition int, seq_no long, enqueued_at timestamp, body binary"


def message(seq, enqueued, order, at, amount=10.0, region="North"):
    sale = {"OrderID": order, "StoreID": "Store-001", "Region": region, "OrderTime": at, "Quantity": 1, "SalesAmount": amount}
    return 0, seq, dt.datetime.fromisoformat(enqueued + "+00:00"), bytearray(json.dumps(sale).encode())


def reading(order, at, kind="POS", store="Store-001", flag="0"):
    row = {"OrderID": order, "StoreID": store, "OrderTime": at, "DeviceType": kind, "AnomalyFlag": flag}
    return tuple(row.get(c) for c in DEVICE_COLUMNS)


FIRST = (
    [message(1, "2026-05-02T00:00:00", "a", "2026-05-01 10:00:00"), message(2, "2026-06-03T00:00:00", "b", "2026-06-01 10:00:00"),
     message(3, "2026-07-03T00:00:00", "c", "2026-07-01 10:00:00", 7.5, None), message(4, "2026-07-04T00:00:00", None, "no time")],
    [reading("a", "2026-05-01 10:00:00"), reading("b", "2026-06-01T10:00:00Z", flag="1"), reading("c", "2026-07-01 10:00:00"),
     reading(None, None)],
)
# Order b was first sent for April, which leaves June without sales; c has another reading.
SECOND = (
    [message(5, "2026-06-02T00:00:00", "b", "2026-04-30 23:59:59", 3.0), message(6, "2026-08-02T00:00:00", "a", "2026-08-01 00:00:00", 99.0)],
    [reading("b", "2026-04-30 23:59:59", "Kiosk"), reading("c", "2026-07-01 10:00:00", "Fridge", flag="1"), reading("c", "2026-07-01 10:00:00", store="Store-000")],
)


def frames(spark, *arrivals):
    messages = spark.createDataFrame([m for a in arrivals for m in a[0]], MESSAGE_SCHEMA)
    return messages, spark.createDataFrame([r for a in arrivals for r in a[1]], ", ".join(f"{c} string" for c in DEVICE_COLUMNS))


def files(lake):
    return {str(p): p.stat().st_mtime_ns for p in pathlib.Path(lake.root, "monthly").rglob("*.parquet") if p.is_file()}


def test_updates_equal_a_rebuild_and_leave_other_months(spark, scratch_dir):
    lake = Lakehouse(root=f"{scratch_dir}/lake", prefix="incremental")
    assert update_layers(spark, *frames(spark, FIRST), lake) == [0, 202605, 202606, 202607]
    before = files(lake)
    assert update_layers(spark, *frames(spark, SECOND), lake) == [202604, 202606, 202607]
    after = files(lake)
    assert before.items() <= after.items()
    assert not any("month_key=202605" in path for path in after.keys() - before.keys())

    messages, readings = frames(spark, FIRST, SECOND)
    silver = silver_sales_readings(fill_missing(first_sales(messages), SALE_FILLS), dedup_device_readings(readings))
    assert silver.count() == 3
    for table, expected in {SILVER_TABLE: silver, **gold_frames(silver)}.items():
        found = current_table(spark, lake, table)
        assert diff_rows([tuple(r) for r in found.select(*expected.columns).collect()], [tuple(r) for r in expected.collect()]) == [], table

    assert update_layers(spark, *frames(spark, SECOND), lake) == []
    assert files(lake) == after
    assert len(GOLD_TABLES) == 6


def test_no_input(spark, scratch_dir):
    lake = Lakehouse(root=f"{scratch_dir}/lake", prefix="incremental_none")
    messages, readings = frames(spark, FIRST)
    assert update_layers(spark, messages.limit(0), readings.limit(0), lake) == []
