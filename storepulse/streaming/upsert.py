"""Keeping silver current from the sale stream by merging micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.catalog import Lakehouse
from storepulse.operators.cleaning import dedup_sale_orders
from storepulse.operators.enrichment import silver_sales_readings
from storepulse.schemas import SILVER_COLUMNS
from storepulse.sources.messages import parse_sale_messages
from storepulse.sources.tables import materialize, path_exists
from storepulse.streaming.runner import run_available

UPSERT_TABLE = "iot_cleaned_live"


def stream_silver_upsert(spark: SparkSession, messages: DataFrame, readings: DataFrame,
                         lake: Lakehouse) -> DataFrame:
    """Keep silver current by OrderID: the rows of an order are those of its last batch.

    Per batch: parse, fill and deduplicate the batch's sales, join them to the
    deduplicated static readings, and write the rows to the batch's own partition.
    An order without a matching reading leaves a row that only names it, so that its
    earlier rows no longer count. A batch writes nothing but its own rows, and a
    replayed batch replaces them, so a restart adds and removes nothing.
    """
    location = lake.location("silver", UPSERT_TABLE)
    scratch = lake.scratch("stream_silver_upsert")
    # The static side is computed once, not once per micro-batch.
    readings = materialize(readings, f"{scratch}/readings")

    def write(batch: DataFrame, batch_id: int) -> None:
        sales = materialize(dedup_sale_orders(batch), f"{scratch}/{batch_id}")
        rows = silver_sales_readings(sales, readings).withColumn("matched", F.lit(True))
        named = sales.select("OrderID", F.lit(False).alias("matched"))
        (rows.unionByName(named, allowMissingColumns=True).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.format(lake.fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").save(location))

    writer = parse_sale_messages(messages).writeStream.outputMode("append").foreachBatch(write)
    run_available(writer, lake.stream_checkpoint("stream_silver_upsert"))
    if not path_exists(spark, location):
        return silver_sales_readings(dedup_sale_orders(parse_sale_messages(
            spark.createDataFrame([], messages.schema))), readings).select(*SILVER_COLUMNS)
    stored = spark.read.format(lake.fmt).load(location)
    last = stored.groupBy(F.col("OrderID").alias("order")).agg(F.max("batch_id").alias("last"))
    current = F.col("OrderID").eqNullSafe(F.col("order")) & (F.col("batch_id") == F.col("last"))
    return stored.where("matched").join(last, current, "left_semi").select(*SILVER_COLUMNS)
