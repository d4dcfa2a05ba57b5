"""The registry's history over snapshots. All registrations are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from storepulse.catalog import Lakehouse
from storepulse.plans.history import SnapshotOrderError, add_registry_snapshot
from storepulse.schemas import REGISTRY_SCHEMA

T1, T2, T3 = (dt.datetime(2025, m, 1, tzinfo=dt.timezone.utc) for m in (1, 2, 3))


def test_states_follow_the_snapshots(spark, scratch_dir):
    lake = Lakehouse(root=f"{scratch_dir}/lake", prefix=f"h{abs(hash(scratch_dir)) % 10**8}")

    def load(taken_at, firmware):
        rows = [(key, f"D{key}", "S", "POS", "M", f, T1, None, float("nan"), None, T1) for key, f in firmware.items()]
        history = add_registry_snapshot(spark, spark.createDataFrame(rows, REGISTRY_SCHEMA), taken_at, lake)
        at = lambda t: t and t.astimezone(dt.timezone.utc).month
        return sorted((r.device_key, r.firmware or "", at(r.valid_from), at(r.valid_to)) for r in history.collect())

    assert load(T1, {1: None, 2: "a", 3: "a"}) == [(1, "", 1, None), (2, "a", 1, None), (3, "a", 1, None)]
    second = [(1, "", 1, None), (2, "a", 1, 2), (2, "b", 2, None), (3, "a", 1, 2), (4, "a", 2, None)]
    assert load(T2, {1: None, 2: "b", 4: "a"}) == second
    assert load(T2, {1: None, 2: "b", 4: "a"}) == second
    with pytest.raises(SnapshotOrderError):
        load(T1, {1: None})
    # A registration that comes back starts a new state.
    assert load(T3, {3: "a"}) == sorted([(1, "", 1, 3), (2, "a", 1, 2), (2, "b", 2, 3), (3, "a", 1, 2), (3, "a", 3, None), (4, "a", 2, 3)])
