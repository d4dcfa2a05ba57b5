"""Physical layouts of silver: partitioned copies, Z-order clustering inside
partitions, and a profile of what a write produced.

Writes range-partition the rows on the partition columns plus a finer key
before writing, so each task writes a contiguous slice of partitions (few,
large files) and a partition that holds a third of the rows is split across
tasks by the finer key instead of landing in one task.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions import day_grain
from storepulse.operators.kpis import standardize_column_names
from storepulse.sources.tables import MAX_RECORDS_PER_FILE, save_table, table_location

# Bits of each column's ordinal in the Z-order key; 2**bits quantile buckets.
ZORDER_BITS = 8


def write_tasks(df: DataFrame) -> int:
    """A task for each full data file, and at least as many as the session shuffles with."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
               math.ceil(df.count() / MAX_RECORDS_PER_FILE))


def write_partitioned(df: DataFrame, name: str, location: str, partition_by: list[str],
                      spread_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_by``; rows are range-partitioned on
    the partition columns then ``spread_by`` and sorted within each task.

    Rows are counted, sampled for the ranges and written, so they are kept on the
    executors' disks meanwhile and computed once."""
    order = [*partition_by, *spread_by]
    rows = df.persist(StorageLevel.DISK_ONLY)
    try:
        laid_out = rows.repartitionByRange(write_tasks(rows), *order).sortWithinPartitions(*order)
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")
        save_table(laid_out, name, location, fmt, partition_by)
    finally:
        rows.unpersist()


def partition_silver_by_region(silver: DataFrame, name: str, location: str,
                               fmt: str = "parquet") -> None:
    """Copy silver partitioned by Region, replacing rows, schema and partitioning."""
    write_partitioned(silver, name, location, ["Region"], ["OrderTime", "OrderID"], fmt)


def region_date_frame(silver: DataFrame) -> DataFrame:
    """Silver with StoreID_norm renamed StoreID (if no StoreID exists) and
    order_date (UTC date of OrderTime) added if missing."""
    df = standardize_column_names(silver, {"StoreID_norm": "StoreID"})
    if "order_date" not in df.columns:
        df = df.withColumn("order_date", day_grain("OrderTime"))
    return df


def partition_silver_by_region_date(silver: DataFrame, name: str, location: str,
                                    fmt: str = "parquet") -> None:
    """Copy silver partitioned by Region and order_date."""
    write_partitioned(region_date_frame(silver), name, location, ["Region", "order_date"],
                      ["StoreID", "OrderTime"], fmt)


def _order_preserving_number(c, dtype: T.DataType):
    """A number whose order follows the column's order."""
    if isinstance(dtype, (T.DateType,)):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c).cast("double")
    return c.cast("double")


def _text_bounds(df: DataFrame, column: str, buckets: int) -> list[str]:
    """The first value of each of at most ``buckets`` ranges of a text column's
    distinct values, without the lowest range."""
    ranges = (df.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
              .repartitionByRange(buckets, "value").withColumn("range", F.spark_partition_id()))
    firsts = ranges.groupBy("range").agg(F.min("value").alias("first")).select("first").collect()
    return sorted((row["first"] for row in firsts), key=lambda text: text.encode())[1:]


def _bounds_up_to(value, bounds: list, bits: int):
    """How many of the sorted ``bounds``, fewer than 2**bits, are not above ``value``; by
    binary search, as this runs for every row."""
    if not bounds:
        return F.lit(0)
    listed = F.array(*[F.lit(b) for b in bounds])

    def search(found, step):
        return F.when(F.get(listed, found + step - 1) <= value, found + step).otherwise(found)

    return F.aggregate(F.array(*[F.lit(2 ** b) for b in reversed(range(bits))]), F.lit(0), search)


def zorder_key(df: DataFrame, columns: list[str], bits: int = ZORDER_BITS):
    """A Z-order (bit-interleaved) key over ``columns``.

    Each column becomes an ordinal: the number of boundaries (2**bits - 1 at
    most, the only thing that reaches the driver) up to the value. They are
    approximate quantiles, or for text the starts of even ranges of its distinct
    values. NULL gets its own ordinal after all values. The ordinals' bits are interleaved, so rows close
    in every column are close in the key.
    """
    buckets = 2 ** bits
    probs = [i / buckets for i in range(1, buckets)]
    texts = [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    values = {c: F.col(c) if c in texts else _order_preserving_number(F.col(c), df.schema[c].dataType)
              for c in columns}
    bounds = {c: _text_bounds(df, c, buckets) for c in texts}
    if len(texts) < len(columns):
        quantiles = df.select(*[F.percentile_approx(values[c], probs, 1000).alias(c)
                                for c in columns if c not in texts]).first().asDict()
        bounds |= {c: sorted(set(found or [])) for c, found in quantiles.items()}
    ordinals = []
    for c in columns:
        rank = _bounds_up_to(values[c], bounds[c], bits)
        ordinals.append(F.when(F.col(c).isNull(), F.lit(buckets)).otherwise(rank).cast("long"))
    width = bits + 1
    key = F.lit(0).cast("long")
    for bit in range(width):
        for i, ordinal in enumerate(ordinals):
            picked = F.shiftleft(F.shiftright(ordinal, bit).bitwiseAND(F.lit(1)),
                                 bit * len(ordinals) + i)
            key = key.bitwiseOR(picked)
    return key


def zordered(df: DataFrame, partition_by: list[str], cluster_by: list[str]) -> DataFrame:
    """Rows range-partitioned by (partition columns, Z key of ``cluster_by``) and
    sorted the same way; the key itself is dropped again."""
    cols = df.columns
    keyed = df.withColumn("_z", zorder_key(df, cluster_by))
    order = [*partition_by, "_z"]
    return keyed.repartitionByRange(write_tasks(df), *order).sortWithinPartitions(*order).select(*cols)


def write_zordered(df: DataFrame, name: str, location: str, partition_by: list[str],
                   cluster_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_by`` and Z-ordered on ``cluster_by``
    inside each partition, replacing the table's rows, schema and partitioning."""
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")
    save_table(zordered(df, partition_by, cluster_by), name, location, fmt, partition_by)


def zorder_cluster(spark: SparkSession, name: str, partition_by: list[str],
                   cluster_by: list[str], location: str, fmt: str = "parquet") -> DataFrame:
    """Rewrite a partitioned table so rows inside each partition follow the
    Z-order of ``cluster_by``; rows and partitions do not change.

    The table's rows are range-partitioned by (partition columns, Z key) and
    sorted the same way; that order survives the partitioned write, so each
    file covers a narrow range of every clustering column and readers skip
    files by their min/max statistics. The rows are written beside the files
    they come from.
    """
    rows = spark.read.format(fmt).schema(spark.table(name).schema).load(table_location(spark, name))
    save_table(zordered(rows, partition_by, cluster_by), name, location, fmt, partition_by)
    return spark.table(name)


def table_layout_profile(spark: SparkSession, name: str) -> DataFrame:
    """Rows, data files and bytes per partition of a written table.

    The partition columns come from the catalog's column list. Only the
    hidden file metadata is read (no data columns), aggregated first per file
    and then per partition.
    """
    columns = spark.catalog.listColumns(name)
    parts = [c.name for c in columns if c.isPartition]
    t = spark.table(name)
    per_file = t.select(*parts, F.col("_metadata.file_path").alias("file"),
                        F.col("_metadata.file_size").alias("size")) \
        .groupBy(*parts, "file").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size"))
    return per_file.groupBy(*parts).agg(
        F.sum("rows").alias("row_count"),
        F.count("file").alias("file_count"),
        F.sum("size").alias("total_bytes"),
    )


def partition_pruned_read(spark: SparkSession, name: str, region: str, order_date) -> DataFrame:
    """One region's rows for one day; both filters hit partition columns, so
    only that partition's files are listed and read."""
    return spark.table(name).where(
        (F.col("Region") == F.lit(region)) & (F.col("order_date") == F.lit(order_date).cast("date")))
