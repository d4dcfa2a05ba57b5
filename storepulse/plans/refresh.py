"""Refresh every layer from the raw sources, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.catalog import Lakehouse
from storepulse.plans.bronze import build_bronze_layer
from storepulse.plans.gold import build_gold_layer
from storepulse.plans.silver import REGION_COPY, SILVER_TABLE, ZORDER_COPY, build_silver_layer
from storepulse.plans.bronze import table_row_counts


def refresh_all_layers(spark: SparkSession, export: DataFrame, message_stream: DataFrame,
                       snapshot: DataFrame, lake: Lakehouse) -> DataFrame:
    """Bronze, then silver and its copies, then gold; (layer, table_name, row_count).

    Rerunning on unchanged input leaves every table unchanged: snapshots and
    derived tables are replaced with equal rows and the stream adds nothing.
    """
    bronze = build_bronze_layer(spark, export, message_stream, snapshot, lake)
    built = build_silver_layer(spark, lake)
    silver = table_row_counts(spark, {t: lake.name("silver", t)
                                      for t in (SILVER_TABLE, REGION_COPY, ZORDER_COPY)})
    gold = build_gold_layer(spark, built.silver, lake)
    return (bronze.select(F.lit("bronze").alias("layer"), "table_name", "row_count")
            .unionByName(silver.select(F.lit("silver").alias("layer"), "table_name", "row_count"))
            .unionByName(gold.select(F.lit("gold").alias("layer"), "table_name", "row_count")))
