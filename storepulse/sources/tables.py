"""Writing catalog tables: overwrite, schema merge and replace, partition
replacement and key-based merge, all on plain Parquet tables.

Each overwrite goes to a new folder under the table's location, and the catalog
then points there. A frame read from the table before keeps its files."""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.session import ensure_checkpoint_dir


class SchemaMismatchError(ValueError):
    """A frame's columns or types differ from the table it should overwrite."""


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def current_folder(spark: SparkSession, location: str) -> str | None:
    """The folder of the last finished overwrite under ``location``; ``location``
    itself for a table that is only appended to; None if there is neither."""
    if not path_exists(spark, location):
        return None
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())
    versions = [n for n in names if n.startswith(VERSION_PREFIX)]
    finished = [n for n in versions if path_exists(spark, f"{location}/{n}/_SUCCESS")]
    if finished:
        return f"{location}/{finished[-1]}"
    return None if versions else location


def ensure_registered(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> bool:
    """Register an existing table folder under ``name`` if the catalog does not know it.

    A session catalog without a persistent metastore forgets tables between
    sessions while their files (and a stream's checkpoint) remain; merging into
    such a table must start from its stored rows, not replace them. Returns
    whether the table exists afterwards.
    """
    if table_exists(spark, name):
        return True
    folder = current_folder(spark, location)
    if folder is None:
        return False
    spark.catalog.createTable(name, path=folder, source=fmt)
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    return True


def fresh_table(spark: SparkSession, name: str) -> DataFrame:
    """A table as stored now; drops any file listing cached before another session
    (such as a streaming micro-batch) rewrote it."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


# Rows per data file at most; a task holding a large partition writes several
# files of bounded size instead of one huge file.
MAX_RECORDS_PER_FILE = 5_000_000
# Folders of a table's overwrites are named by this and their time, so they sort by age.
VERSION_PREFIX = "version-"


def save_table(df: DataFrame, name: str, location: str, fmt: str = "parquet",
               partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as an external table in a new folder under ``location``; overwrite
    replaces rows, schema and partitioning. Earlier folders stay for their readers."""
    folder = f"{location}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = (df.write.format(fmt).mode(mode).option("path", folder)
              .option("maxRecordsPerFile", str(MAX_RECORDS_PER_FILE)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def overwrite_table(spark: SparkSession, df: DataFrame, name: str, location: str,
                    fmt: str = "parquet") -> DataFrame:
    """Replace all rows of a table with ``df``, which must have the same schema.

    Column names, order and types must match the existing table; otherwise a
    ``SchemaMismatchError`` is raised and the table is left as it was. A table
    that does not exist yet is created.
    """
    if ensure_registered(spark, name, location, fmt):
        current = _shape(spark.table(name).schema)
        incoming = _shape(df.schema)
        if current != incoming:
            raise SchemaMismatchError(
                f"{name} has columns {current}, the frame has {incoming}")
    save_table(df, name, location, fmt)
    return spark.table(name)


def overwrite_merge_schema(spark: SparkSession, df: DataFrame, name: str, location: str,
                           fmt: str = "parquet") -> DataFrame:
    """Replace a table's rows; its schema becomes the old columns plus the frame's new ones.

    Old columns absent from the frame are NULL in every new row. Only the old
    schema is read, so the write never reads the files it replaces.
    """
    if ensure_registered(spark, name, location, fmt):
        old = spark.table(name).schema
        empty = spark.createDataFrame([], old)
        df = empty.unionByName(df, allowMissingColumns=True)
    save_table(df, name, location, fmt)
    return spark.table(name)


def overwrite_replace_schema(spark: SparkSession, df: DataFrame, name: str, location: str,
                             partition_by: list[str] | None = None,
                             fmt: str = "parquet") -> DataFrame:
    """Replace a table's rows, schema and partitioning with the frame's."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    save_table(df, name, location, fmt, partition_by)
    return spark.table(name)


def insert_replacing_partitions(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Write ``df`` into an existing partitioned table, replacing only the partitions
    it holds. The mode is an option of this write, so it affects no other query."""
    spark = df.sparkSession
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    (df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).save(table_location(spark, name)))
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return next(r["data_type"] for r in rows if r["col_name"] == "Location")


def replace_partitions(df: DataFrame, name: str, location: str, partition_by: list[str],
                       fmt: str = "parquet") -> None:
    """Write ``df`` into a partitioned table, replacing only the partitions it holds."""
    spark = df.sparkSession
    if ensure_registered(spark, name, location, fmt):
        insert_replacing_partitions(df.select(*spark.table(name).columns), name)
    else:
        save_table(df, name, location, fmt, partition_by)


def materialize(df: DataFrame, fallback_dir: str) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint.

    Used before writing over a table the frame was computed from: the rows
    are first stored in the session's checkpoint folder (``fallback_dir`` is
    set only when the session names none), so the overwrite never reads the
    files it deletes and a lost executor does not lose them either.
    """
    ensure_checkpoint_dir(df.sparkSession, fallback_dir)
    return df.checkpoint(eager=True)


def merge_by_key(spark: SparkSession, source: DataFrame, name: str, location: str,
                 key: str, version: str, fmt: str = "parquet") -> DataFrame:
    """Upsert ``source`` into a table by ``key``.

    A source row replaces the target row of its key when its ``version`` is
    later, and is inserted when the key is new; target rows missing from the
    source stay. Merging the same snapshot again changes nothing. The merge is
    one full outer join on the key (a shuffle of both sides, no broadcast of
    either), written beside the rows it was made from.
    """
    if not ensure_registered(spark, name, location, fmt):
        save_table(source, name, location, fmt)
        return spark.table(name)
    target = spark.read.format(fmt).load(current_folder(spark, location))
    cols = target.columns
    s = source.select(*cols).alias("s")
    t = target.alias("t")
    joined = s.join(t, F.col(f"s.{key}") == F.col(f"t.{key}"), "full_outer")
    take_source = (F.col(f"t.{key}").isNull()
                   | (F.col(f"s.{key}").isNotNull()
                      & (F.col(f"s.{version}") > F.col(f"t.{version}"))))
    merged = joined.select(*[
        F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in cols])
    save_table(merged, name, location, fmt)
    return spark.table(name)


def upsert_partitions(batch: DataFrame, name: str, location: str, keys: list[str],
                      partition_by: list[str], scratch: str, fmt: str = "parquet") -> None:
    """Merge ``batch`` into a partitioned table by ``keys`` (NULL matches NULL).

    A key must always fall into the same partition. Only the partitions the batch
    touches are read, rewritten and swapped in (dynamic partition overwrite);
    the rewritten rows are checkpointed first because the write replaces the
    files they were read from. Replaying a batch gives the same table.
    Partition columns must not be NULL.
    """
    spark = batch.sparkSession
    if not ensure_registered(spark, name, location, fmt):
        save_table(batch, name, location, fmt, partition_by, mode="overwrite")
        return
    spark.catalog.refreshTable(name)
    table = spark.table(name)
    batch = batch.select(*table.columns)
    existing = table.join(batch.select(*partition_by).distinct(), partition_by, "left_semi").select(*table.columns)
    replaced = batch.select(*keys).distinct()
    same_key = reduce(Column.__and__, (existing[k].eqNullSafe(replaced[k]) for k in keys))
    kept = existing.join(replaced, same_key, "left_anti")
    merged = materialize(kept.unionByName(batch).select(*table.columns), scratch)
    insert_replacing_partitions(merged, name, fmt)
