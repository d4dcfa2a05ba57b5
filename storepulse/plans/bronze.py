"""Bronze: land the raw sources unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.catalog import Lakehouse, create_layers
from storepulse.sources.tables import save_table
from storepulse.streaming.ingest import land_sale_stream

DEVICE_TABLE = "adls_ingested_iot"
SALES_TABLE = "iot_telemetry"
REGISTRY_TABLE = "iot_syn"


def land_device_export(spark: SparkSession, export: DataFrame, lake: Lakehouse) -> DataFrame:
    """Replace the bronze device table with the latest export, rows unchanged."""
    create_layers(spark, lake, ("bronze",))
    name = lake.name("bronze", DEVICE_TABLE)
    save_table(export, name, lake.location("bronze", DEVICE_TABLE), lake.fmt)
    return spark.table(name)


def land_registry_snapshot(spark: SparkSession, snapshot: DataFrame, lake: Lakehouse) -> DataFrame:
    """Replace the bronze registry copy with a snapshot (e.g. ``read_jdbc_table``)."""
    create_layers(spark, lake, ("bronze",))
    name = lake.name("bronze", REGISTRY_TABLE)
    save_table(snapshot, name, lake.location("bronze", REGISTRY_TABLE), lake.fmt)
    return spark.table(name)


def table_row_counts(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """(table_name, row_count) for each ``{label: qualified name}``, as one job."""
    frames = [spark.table(q).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(label).alias("table_name"), "row_count")
              for label, q in names.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def build_bronze_layer(spark: SparkSession, export: DataFrame, message_stream: DataFrame,
                       snapshot: DataFrame, lake: Lakehouse) -> DataFrame:
    """Land the device export, the sale stream and the registry snapshot.

    The two snapshots are replaced; the stream appends only messages its
    checkpoint has not seen, so a rerun over unchanged input changes nothing.
    Returns each bronze table's row count.
    """
    create_layers(spark, lake, ("bronze",))
    land_device_export(spark, export, lake)
    land_sale_stream(spark, message_stream, lake)
    land_registry_snapshot(spark, snapshot, lake)
    return table_row_counts(spark, {t: lake.name("bronze", t)
                                    for t in (DEVICE_TABLE, SALES_TABLE, REGISTRY_TABLE)})
