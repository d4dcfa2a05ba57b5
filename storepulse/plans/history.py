"""The history of the device registry, kept across snapshots that replace each other."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.catalog import Lakehouse, create_layers
from storepulse.schemas import REGISTRY_COLUMNS, REGISTRY_SCHEMA
from storepulse.sources.tables import current_folder, ensure_registered, save_table

HISTORY_TABLE = "device_registry_history"
HISTORY_SCHEMA = T.StructType([
    *REGISTRY_SCHEMA.fields, T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
])


class SnapshotOrderError(ValueError):
    """A snapshot is older than one that the history already has."""


def start_history(spark: SparkSession, lake: Lakehouse) -> None:
    """Make the history an empty table."""
    create_layers(spark, lake, ("silver",))
    save_table(spark.createDataFrame([], HISTORY_SCHEMA), lake.name("silver", HISTORY_TABLE), lake.location("silver", HISTORY_TABLE), lake.fmt)


def add_registry_snapshot(spark: SparkSession, snapshot: DataFrame, taken_at: dt.datetime, lake: Lakehouse) -> DataFrame:
    """Add a snapshot of the registry, one row for each device_key, to the stored history.

    A state is valid from the first snapshot that shows it until the next one where the row
    differs in any column or is missing; NULLs are equal. Only current states are compared.
    The latest snapshot may be loaded again, which changes nothing; an older one is an error.
    """
    name, location = lake.name("silver", HISTORY_TABLE), lake.location("silver", HISTORY_TABLE)
    if not ensure_registered(spark, name, location, lake.fmt):
        start_history(spark, lake)
    history = spark.read.schema(HISTORY_SCHEMA).format(lake.fmt).load(current_folder(spark, location))
    taken = F.lit(taken_at)
    if not history.where(F.greatest("valid_from", "valid_to") > taken).isEmpty():
        raise SnapshotOrderError(f"{name} has a snapshot later than {taken_at}")

    old, new = history.where("valid_to is null").alias("old"), snapshot.select(*REGISTRY_COLUMNS).alias("new")
    same = reduce(Column.__and__, (F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in REGISTRY_COLUMNS))
    until = F.when(~same, taken).alias("valid_to")
    known = F.struct(*(f"old.{c}" for c in REGISTRY_COLUMNS), "old.valid_from", until)
    begun = F.struct(*(f"new.{c}" for c in REGISTRY_COLUMNS), taken.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"))
    states = F.array(F.when(F.col("old.device_key").isNotNull(), known), F.when(F.col("new.device_key").isNotNull() & ~same, begun))
    current = old.join(new, F.col("old.device_key") == F.col("new.device_key"), "full_outer").select(F.explode(states).alias("state"))
    updated = history.where("valid_to is not null").unionByName(current.where("state is not null").select("state.*"))
    save_table(updated, name, location, lake.fmt)
    return spark.table(name)
