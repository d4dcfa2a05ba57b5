"""Silver: clean, deduplicate and join, then write two re-laid-out copies."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storepulse.catalog import Lakehouse, create_layers
from storepulse.operators.cleaning import dedup_device_readings, dedup_sale_orders
from storepulse.operators.enrichment import silver_sales_readings
from storepulse.operators.layout import (
    partition_silver_by_region,
    region_date_frame,
    table_layout_profile,
    write_zordered,
)
from storepulse.plans.bronze import DEVICE_TABLE, SALES_TABLE
from storepulse.schemas import SILVER_COLUMNS
from storepulse.sources.tables import overwrite_merge_schema, save_table

SILVER_TABLE = "iot_cleaned"
REGION_COPY = "iot_cleaned_partitionbyregion"
ZORDER_COPY = "iot_cleaned_zorder"
LAYOUT_SUFFIX = "_layout"
ZORDER_PARTITIONS = ["Region", "order_date"]
ZORDER_CLUSTER = ["StoreID", "ProductCategory"]


@dataclass
class SilverBuild:
    silver: DataFrame
    profiles: dict[str, DataFrame]


def silver_from_sources(sales: DataFrame, readings: DataFrame) -> DataFrame:
    """Fill, deduplicate (before any time parsing), parse, join and derive."""
    return silver_sales_readings(dedup_sale_orders(sales), dedup_device_readings(readings))


def build_silver_table(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Write ``iot_cleaned`` from the bronze tables (schema merge) and return it as stored."""
    create_layers(spark, lake, ("silver",))
    sales = spark.table(lake.name("bronze", SALES_TABLE))
    readings = spark.table(lake.name("bronze", DEVICE_TABLE))
    name = lake.name("silver", SILVER_TABLE)
    overwrite_merge_schema(spark, silver_from_sources(sales, readings), name,
                           lake.location("silver", SILVER_TABLE), lake.fmt)
    return spark.table(name)


def build_silver_layer(spark: SparkSession, lake: Lakehouse) -> SilverBuild:
    """Build silver from the bronze tables and write its copies.

    ``iot_cleaned`` keeps any existing columns (schema merge); the region copy
    and the region-and-day copy (Z-ordered on store and category) replace
    rows, schema and partitioning. The rows, files and bytes of each copy's
    partitions are stored as a table beside it. Both copies are written from the stored
    silver table, so the join runs once.
    """
    stored = build_silver_table(spark, lake)
    name = lake.name("silver", SILVER_TABLE)
    partition_silver_by_region(stored, lake.name("silver", REGION_COPY),
                               lake.location("silver", REGION_COPY), lake.fmt)
    write_zordered(region_date_frame(stored), lake.name("silver", ZORDER_COPY),
                   lake.location("silver", ZORDER_COPY), ZORDER_PARTITIONS, ZORDER_CLUSTER,
                   lake.fmt)
    profiles = {}
    for copy in (REGION_COPY, ZORDER_COPY):
        report = f"{copy}{LAYOUT_SUFFIX}"
        save_table(table_layout_profile(spark, lake.name("silver", copy)), lake.name("silver", report),
                   lake.location("silver", report), lake.fmt)
        profiles[copy] = spark.table(lake.name("silver", report))
    return SilverBuild(silver=spark.table(name).select(*SILVER_COLUMNS), profiles=profiles)
