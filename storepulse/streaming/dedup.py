"""Deduplicating the sale stream by OrderID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.catalog import Lakehouse, create_layers
from storepulse.operators.cleaning import SALE_FILLS, SALE_KEY, fill_missing
from storepulse.sources.messages import parse_sale_messages
from storepulse.sources.tables import fresh_table
from storepulse.streaming.runner import run_available

DEDUP_TABLE = "sale_orders_once"


def stream_dedup_orders(spark: SparkSession, messages: DataFrame, lake: Lakehouse) -> DataFrame:
    """Append each new OrderID's first parsed version once; later copies never land.

    Redeliveries and resends may come at any later time, so the seen keys are
    kept without a watermark, in the checkpointed state store (RocksDB in the
    session defaults, which keeps that state on local disk rather than the heap).
    All NULL OrderIDs count as one key.
    """
    create_layers(spark, lake, ("silver",))
    name = lake.name("silver", DEDUP_TABLE)
    once = fill_missing(parse_sale_messages(messages), SALE_FILLS).dropDuplicates(SALE_KEY)
    writer = (once.writeStream.format(lake.fmt).outputMode("append")
              .option("path", lake.location("silver", DEDUP_TABLE)))
    run_available(writer, lake.stream_checkpoint("stream_dedup_orders"), table=name)
    return fresh_table(spark, name)
