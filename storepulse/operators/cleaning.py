"""Filling missing values and deduplicating sales and device readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values that replace NULL before deduplication, per side.
SALE_FILLS = {"Product": "Unknown"}
DEVICE_FILLS = {"DeviceStatus": "UNKNOWN"}

SALE_KEY = ["OrderID"]
DEVICE_KEY = ["OrderID", "DeviceType", "OrderTime"]


def fill_missing(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Replace NULL (and only NULL) in the given columns with their defaults."""
    return df.fillna(defaults)


def dedup_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key; NULL key values count as equal.

    The survivor is the smallest row (all other columns compared in column
    order, NULLs first), so the result does not depend on partitioning or
    input order. It is one aggregation with a map-side partial step: each
    task reduces its rows to one per key before the shuffle, so a key that
    holds a third of the data never reaches one task as a third of the data.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    survivor = F.min(F.struct(*[F.col(c) for c in rest])).alias("_row")
    out = df.groupBy(*keys).agg(survivor)
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in rest]
                      ).select(*df.columns)


def same_key(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Equal keys, NULL with NULL, where the right side's have the prefix ``known_``."""
    return reduce(Column.__and__, (left[k].eqNullSafe(right[f"known_{k}"]) for k in keys))


def rows_before_known(new: DataFrame, known: DataFrame, keys: list[str], order: list[str], place: str) -> DataFrame:
    """New rows whose key isn't known, or whose ``order`` columns come before the known row's.

    ``known_<place>`` tells where the known row lies that a new one replaces; NULL if none.
    """
    known = known.select(*(F.col(c).alias(f"known_{c}") for c in [*keys, *order, place]))
    comes_first = F.struct(*order) < F.struct(*(F.col(f"known_{c}").alias(c) for c in order))
    joined = new.join(known, same_key(new, known, keys), "left").where(F.col(f"known_{place}").isNull() | comes_first)
    return joined.select(*new.columns, f"known_{place}")


def dedup_sale_orders(sales: DataFrame) -> DataFrame:
    """One sale per OrderID after a missing Product is filled with 'Unknown'.

    Runs on the raw OrderTime text, before any time parsing.
    """
    return dedup_by_key(fill_missing(sales, SALE_FILLS), SALE_KEY)


def fill_missing_device_status(readings: DataFrame) -> DataFrame:
    """A missing DeviceStatus becomes 'UNKNOWN'; every other value stays."""
    return fill_missing(readings, DEVICE_FILLS)


def dedup_device_readings(readings: DataFrame) -> DataFrame:
    """One reading per (OrderID, DeviceType, raw OrderTime text), after the status fill.

    StoreID is not part of the key. Two spellings of one instant are different
    keys and both survive.
    """
    return dedup_by_key(fill_missing_device_status(readings), DEVICE_KEY)


# Reference SQL (DuckDB): device export with empty fields as NULL, the fills,
# and the deduplications keeping the smallest row (columns in order, NULLs first).
DEDUP_SQL = r"""
readings AS (
  SELECT NULLIF(OrderID, '') AS OrderID, NULLIF(StoreID, '') AS StoreID,
         NULLIF(OrderTime, '') AS OrderTime, NULLIF(DeviceType, '') AS DeviceType,
         NULLIF(DeviceID, '') AS DeviceID, NULLIF(Temperature, '') AS Temperature,
         NULLIF(DeviceStatus, '') AS DeviceStatus, NULLIF(AnomalyFlag, '') AS AnomalyFlag,
         NULLIF(AnomalyType, '') AS AnomalyType, NULLIF(FirmwareVersion, '') AS FirmwareVersion
  FROM device_readings
),
filled_readings AS (
  SELECT OrderID, StoreID, OrderTime, DeviceType, DeviceID, Temperature,
         coalesce(DeviceStatus, 'UNKNOWN') AS DeviceStatus, AnomalyFlag, AnomalyType,
         FirmwareVersion
  FROM readings
),
deduped_readings AS (
  SELECT OrderID, StoreID, OrderTime, DeviceType, DeviceID, Temperature, DeviceStatus,
         AnomalyFlag, AnomalyType, FirmwareVersion
  FROM (SELECT *, row_number() OVER (
          PARTITION BY OrderID, DeviceType, OrderTime
          ORDER BY StoreID NULLS FIRST, DeviceID NULLS FIRST, Temperature NULLS FIRST,
                   DeviceStatus NULLS FIRST, AnomalyFlag NULLS FIRST, AnomalyType NULLS FIRST,
                   FirmwareVersion NULLS FIRST) AS rn
        FROM filled_readings)
  WHERE rn = 1
),
filled_sales AS (
  SELECT OrderID, CustomerID, Region, StoreID, coalesce(Product, 'Unknown') AS Product,
         Quantity, UnitPrice, SalesAmount, OrderTime, DeviceType, Temperature, DeviceStatus,
         AnomalyFlag, AnomalyType
  FROM sales
),
deduped_sales AS (
  SELECT OrderID, CustomerID, Region, StoreID, Product, Quantity, UnitPrice, SalesAmount,
         OrderTime, DeviceType, Temperature, DeviceStatus, AnomalyFlag, AnomalyType
  FROM (SELECT *, row_number() OVER (
          PARTITION BY OrderID
          ORDER BY CustomerID NULLS FIRST, Region NULLS FIRST, StoreID NULLS FIRST,
                   Product NULLS FIRST, Quantity NULLS FIRST, UnitPrice NULLS FIRST,
                   SalesAmount NULLS FIRST, OrderTime NULLS FIRST, DeviceType NULLS FIRST,
                   Temperature NULLS FIRST, DeviceStatus NULLS FIRST, AnomalyFlag NULLS FIRST,
                   AnomalyType NULLS FIRST) AS rn
        FROM filled_sales)
  WHERE rn = 1
)"""
