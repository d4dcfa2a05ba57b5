"""Silent devices from files in any order. All readings are made up for the test."""

from __future__ import annotations

import itertools

from storepulse.catalog import Lakehouse
from storepulse.streaming.silence import stream_silent_device_alerts

SCHEMA = "DeviceID string, OrderTime string"
FILES = [
    [("a", "2025-01-01 00:00:00"), ("a", "2025-01-20 00:00:00"), ("b", "2025-01-01 00:00:00"), ("b", "soon"), (None, "2025-01-01")],
    [("a", "2025-01-08 00:00:00"), ("b", "2025-01-08 00:00:01"), ("a", "2025-01-01T00:00:00Z")],
    [("a", "2025-01-14 00:00:00"), ("c", "2025-01-25 00:00:00"), ("c", None)],
]
#: Exactly 168 hours are no silence yet, one second more is one.
EXPECTED = {("b", "01-01", "01-08"), ("b", "01-08", None), (None, "01-01", None)}


def test_files_in_any_order_with_restarts(spark, scratch_dir):
    for n, order in enumerate(itertools.permutations(range(3))):
        folder = f"{scratch_dir}/{n}"
        lake = Lakehouse(root=f"{folder}/lake", prefix=f"q{n}{abs(hash(scratch_dir)) % 10**8}")
        for i in (*order, order[0]):
            spark.createDataFrame(FILES[i], SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/files")
            alerts = stream_silent_device_alerts(spark, spark.readStream.schema(SCHEMA).parquet(f"{folder}/files"), lake)
        day = lambda t: t and f"{t:%m-%d}"
        got = [(r.DeviceID, day(r.last_reading_at), day(r.resumed_at)) for r in alerts.collect()]
        assert len(got) == len(EXPECTED) and set(got) == EXPECTED
