"""Landing the sale message stream in bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.catalog import Lakehouse, create_layers
from storepulse.sources.messages import parse_sale_messages
from storepulse.sources.tables import fresh_table
from storepulse.streaming.runner import run_available

SALES_TABLE = "iot_telemetry"


def land_sale_stream(spark: SparkSession, messages: DataFrame, lake: Lakehouse) -> DataFrame:
    """Append one parsed bronze row per message (re-reads kept) and return the table.

    Stateless: decode, parse against the 14-field schema, flatten, append.
    The file sink's commit log and the checkpoint make the append exactly
    once, so stopping and restarting gives the rows of one uninterrupted run.
    """
    create_layers(spark, lake, ("bronze",))
    name = lake.name("bronze", SALES_TABLE)
    writer = (parse_sale_messages(messages).writeStream.format(lake.fmt)
              .outputMode("append").option("path", lake.location("bronze", SALES_TABLE)))
    run_available(writer, lake.stream_checkpoint("land_sale_stream"), table=name)
    return fresh_table(spark, name)
