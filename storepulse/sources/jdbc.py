"""Reading a warehouse table over JDBC in parallel key ranges."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcSource:
    """Connection settings of a warehouse table; nothing here is hard-coded."""

    url: str
    table: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def properties(self) -> dict[str, str]:
        props = dict(self.options)
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver:
            props["driver"] = self.driver
        return props


def key_bounds(spark: SparkSession, source: JdbcSource, key: str) -> tuple[int, int] | None:
    """Smallest and largest key, computed by the database (one row comes back)."""
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {source.table}) bounds"
    row = spark.read.jdbc(source.url, query, properties=source.properties()).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_jdbc_table(spark: SparkSession, source: JdbcSource, partition_column: str,
                    num_partitions: int, lower: int | None = None,
                    upper: int | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read a whole table split into ``num_partitions`` ranges of an integer key.

    Spark's range split leaves the first and last ranges open (and sends NULL
    keys to the first), so every row is read exactly once whatever bounds are
    given; the bounds only balance the ranges. Missing bounds are asked from
    the database.
    """
    if lower is None or upper is None:
        bounds = key_bounds(spark, source, partition_column)
        lower, upper = bounds if bounds else (0, 0)
    props = {**source.properties(), "fetchsize": str(fetch_size)}
    return spark.read.jdbc(source.url, source.table, column=partition_column,
                           lowerBound=lower, upperBound=max(upper, lower + 1),
                           numPartitions=num_partitions, properties=props)
