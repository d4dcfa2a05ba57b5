"""Table sinks: overwrite with a schema check, schema merge and replace, key merges."""

from __future__ import annotations

import datetime as dt

import pytest

from storepulse.catalog import Lakehouse, reset_layer_table
from storepulse.sources.tables import (
    SchemaMismatchError,
    merge_by_key,
    overwrite_merge_schema,
    overwrite_replace_schema,
    overwrite_table,
    save_table,
    upsert_partitions,
)


@pytest.fixture()
def lake(spark, scratch_dir):
    lake = Lakehouse(root=f"{scratch_dir}/lake", prefix=f"t{abs(hash(scratch_dir)) % 10**8}")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {lake.namespace('bronze')}")
    return lake


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_overwrite_table_replaces_rows_and_refuses_other_schemas(spark, lake):
    name, loc = lake.name("bronze", "t1"), lake.location("bronze", "t1")
    save_table(spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string"), name, loc)
    new = spark.createDataFrame([(3, "c")], "k bigint, v string")
    assert rows(overwrite_table(spark, new, name, loc)) == [(3, "c")]
    assert rows(overwrite_table(spark, new, name, loc)) == [(3, "c")]
    for other in ["k bigint, w string", "v string, k bigint", "k int, v string"]:
        frame = spark.createDataFrame([], other)
        with pytest.raises(SchemaMismatchError):
            overwrite_table(spark, frame, name, loc)
    assert rows(spark.table(name)) == [(3, "c")]


def test_overwrite_merge_schema_keeps_old_columns(spark, lake):
    name, loc = lake.name("bronze", "t2"), lake.location("bronze", "t2")
    save_table(spark.createDataFrame([(1, "b1")], "a bigint, b string"), name, loc)
    frame = spark.createDataFrame([(2, "c2"), (3, "c3")], "a bigint, c string")
    out = overwrite_merge_schema(spark, frame, name, loc)
    assert out.columns == ["a", "b", "c"]
    assert rows(out) == [(2, None, "c2"), (3, None, "c3")]


def test_overwrite_merge_schema_without_a_table_writes_the_frame(spark, lake):
    name, loc = lake.name("bronze", "t2b"), lake.location("bronze", "t2b")
    frame = spark.createDataFrame([(2, "c2")], "a bigint, c string")
    assert rows(overwrite_merge_schema(spark, frame, name, loc)) == [(2, "c2")]


def test_overwrite_replace_schema_changes_columns_and_partitioning(spark, lake):
    name, loc = lake.name("bronze", "t3"), lake.location("bronze", "t3")
    save_table(spark.createDataFrame([(1, "x", "m")], "k bigint, t string, old string"), name, loc)
    frame = spark.createDataFrame([(5, "POS"), (6, "Kiosk")], "k bigint, t string")
    out = overwrite_replace_schema(spark, frame, name, loc, partition_by=["t"])
    assert sorted(out.columns) == ["k", "t"]
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    assert parts == ["t"]
    assert rows(out.select("k", "t")) == [(5, "POS"), (6, "Kiosk")]


def test_merge_by_key_updates_newer_and_inserts_new(spark, lake):
    name, loc = lake.name("bronze", "t4"), lake.location("bronze", "t4")
    d1, d2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    save_table(spark.createDataFrame([(1, "old", d1), (2, "keep", d2), (9, "extra", d1)],
                                     "k bigint, v string, u timestamp"), name, loc)
    source = spark.createDataFrame([(1, "new", d2), (2, "stale", d1), (3, "ins", d1)],
                                   "k bigint, v string, u timestamp")
    out = merge_by_key(spark, source, name, loc, "k", "u")
    want = [(1, "new", d2), (2, "keep", d2), (3, "ins", d1), (9, "extra", d1)]
    assert rows(out) == want
    assert rows(merge_by_key(spark, source, name, loc, "k", "u")) == want


def test_upsert_partitions_replaces_keys_in_touched_partitions(spark, lake):
    name, loc = lake.name("bronze", "t5"), lake.location("bronze", "t5")
    first = spark.createDataFrame([("a", None, 1, 1), ("b", "x", 2, 1), ("c", "y", 3, 2)],
                                  "k string, r string, v int, p int")
    upsert_partitions(first, name, loc, ["k", "r"], ["p"], f"{lake.root}/s1")
    second = spark.createDataFrame([("a", None, 10, 1), ("d", "z", 4, 2)],
                                   "k string, r string, v int, p int")
    upsert_partitions(second, name, loc, ["k", "r"], ["p"], f"{lake.root}/s2")
    upsert_partitions(second, name, loc, ["k", "r"], ["p"], f"{lake.root}/s3")
    assert rows(spark.table(name)) == [("a", None, 10, 1), ("b", "x", 2, 1), ("c", "y", 3, 2),
                                       ("d", "z", 4, 2)]


def test_reset_layer_table_creates_namespace_and_drops_table(spark, lake):
    name = lake.name("silver", "t6")
    reset_layer_table(spark, lake, "silver", "t6")
    save_table(spark.createDataFrame([(1,)], "a int"), name, lake.location("silver", "t6"))
    assert spark.catalog.tableExists(name)
    reset_layer_table(spark, lake, "silver", "t6")
    assert not spark.catalog.tableExists(name)
