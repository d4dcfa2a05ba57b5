"""Reading the raw inputs of the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions import blank_to_null
from storepulse.schemas import DEVICE_COLUMNS


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def parquet_stream_path(folder: str, name: str) -> str:
    """Path for a file stream over ``<folder>/<name>.parquet``.

    A file stream source needs a folder or a glob; the one-character class
    turns a single file into a glob that matches just that file.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def read_device_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a headered device CSV export: names from the header, every column a string."""
    return (spark.read.format("csv")
            .option("header", "true")
            .option("inferSchema", "false")
            .option("multiLine", "false")
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .load(path))


def write_device_export(df: DataFrame, path: str) -> None:
    """Write device rows as a headered CSV export that ``read_device_export`` reads back
    unchanged (surrounding spaces kept, NULL as an empty field)."""
    (df.write.mode("overwrite").option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def device_export_frame(readings: DataFrame) -> DataFrame:
    """The device columns as a CSV export holds them: strings, an empty field read as NULL."""
    return readings.select(*[blank_to_null(F.col(c).cast("string")).alias(c)
                             for c in DEVICE_COLUMNS])


class RawSources:
    """The three raw inputs found as Parquet files in one folder.

    ``hub_messages`` stands for the message bus, ``device_readings`` for the
    device CSV export and ``device_registry`` for the warehouse table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def hub_messages(self) -> DataFrame:
        return read_parquet_table(self.spark, self.folder, "hub_messages")

    def hub_message_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        schema = read_parquet_table(self.spark, self.folder, "hub_messages").schema
        reader = self.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(parquet_stream_path(self.folder, "hub_messages"))

    def device_readings(self) -> DataFrame:
        """Device readings exactly as stored (empty strings kept)."""
        return read_parquet_table(self.spark, self.folder, "device_readings")

    def device_export(self) -> DataFrame:
        """Device readings as the CSV export delivers them (empty fields are NULL)."""
        return device_export_frame(self.device_readings())

    def device_export_stream(self) -> DataFrame:
        schema = read_parquet_table(self.spark, self.folder, "device_readings").schema
        stream = self.spark.readStream.schema(schema).parquet(
            parquet_stream_path(self.folder, "device_readings"))
        return device_export_frame(stream)

    def device_registry(self) -> DataFrame:
        return read_parquet_table(self.spark, self.folder, "device_registry")
