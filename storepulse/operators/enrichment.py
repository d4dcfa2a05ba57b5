"""Joining sales with device readings and building the silver rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import (
    anomaly_flag,
    normalize_store_id,
    parse_order_time,
    product_category,
)
from storepulse.schemas import SILVER_COLUMNS


def _pairs(sales: DataFrame, readings: DataFrame) -> DataFrame:
    """Inner equi-join on exact StoreID text and equal parsed OrderTime.

    Both keys are plain columns, so Spark plans a shuffle (or, by AQE's
    runtime size check, broadcast) hash/sort-merge join and infers the
    not-NULL filters itself. The hot store spreads over many keys because
    the time is part of the key.
    """
    s = sales.withColumn("_t", parse_order_time("OrderTime")).alias("s")
    r = readings.withColumn("_t", parse_order_time("OrderTime")).alias("r")
    return s.join(r, (F.col("s.StoreID") == F.col("r.StoreID")) & (F.col("s._t") == F.col("r._t")),
                  "inner")


def join_sales_devices(sales: DataFrame, readings: DataFrame) -> DataFrame:
    """Each deduplicated sale paired with every reading of its store at the same instant.

    OrderID is not compared, so a reading filed under another order still
    joins; a sale with k readings gives k rows.
    """
    return _pairs(sales, readings).select(
        F.col("s.OrderID").alias("sale_order_id"),
        F.col("r.OrderID").alias("reading_order_id"),
        F.col("s.StoreID").alias("StoreID"),
        F.col("s._t").alias("OrderTime"),
        F.col("r.DeviceType").alias("DeviceType"),
        F.col("r.DeviceID").alias("DeviceID"),
    )


def silver_sales_readings(sales: DataFrame, readings: DataFrame) -> DataFrame:
    """The silver rows: one per (sale, matching reading) pair, fan-out kept.

    Sale facts come from the sale, device facts from the reading; the store
    is normalized after the join (so 'Store-001' and 'Store-1' never join but
    both become store 1), the product is mapped to its category and the
    reading's flag to 0/1.
    """
    out = _pairs(sales, readings).select(
        F.col("s.OrderID").alias("OrderID"),
        F.col("s.CustomerID").alias("CustomerID"),
        normalize_store_id(F.col("s.StoreID")).alias("StoreID_norm"),
        product_category(F.col("s.Product")).alias("ProductCategory"),
        F.col("s.Region").alias("Region"),
        F.col("s.Quantity").alias("Quantity"),
        F.col("s.UnitPrice").alias("UnitPrice"),
        F.col("s.SalesAmount").alias("SalesAmount"),
        F.col("s._t").alias("OrderTime"),
        F.col("r.DeviceType").alias("DeviceType"),
        F.col("r.Temperature").alias("Temperature"),
        F.col("r.DeviceStatus").alias("DeviceStatus"),
        anomaly_flag(F.col("r.AnomalyFlag")).alias("AnomalyFlag_Sales"),
        F.col("r.AnomalyType").alias("AnomalyType"),
    )
    return out.select(*SILVER_COLUMNS)


# Reference SQL (DuckDB): the join pairs and the silver rows.
SILVER_ROWS_SQL = r"""
pairs AS (
  SELECT s.OrderID AS s_OrderID, s.CustomerID AS s_CustomerID, s.Region AS s_Region,
         s.StoreID AS s_StoreID, s.Product AS s_Product, s.Quantity AS s_Quantity,
         s.UnitPrice AS s_UnitPrice, s.SalesAmount AS s_SalesAmount, s.t AS t,
         r.OrderID AS r_OrderID, r.DeviceType AS r_DeviceType, r.DeviceID AS r_DeviceID,
         r.Temperature AS r_Temperature, r.DeviceStatus AS r_DeviceStatus,
         r.AnomalyFlag AS r_AnomalyFlag, r.AnomalyType AS r_AnomalyType
  FROM (SELECT *, sp_parse_time(OrderTime) AS t FROM deduped_sales) s
  JOIN (SELECT *, sp_parse_time(OrderTime) AS t FROM deduped_readings) r
    ON s.StoreID = r.StoreID AND s.t = r.t
),
silver AS (
  SELECT s_OrderID AS OrderID, s_CustomerID AS CustomerID, sp_store_norm(s_StoreID) AS StoreID_norm,
         sp_category(s_Product) AS ProductCategory, s_Region AS Region, s_Quantity AS Quantity,
         s_UnitPrice AS UnitPrice, s_SalesAmount AS SalesAmount, t AS OrderTime,
         r_DeviceType AS DeviceType, r_Temperature AS Temperature, r_DeviceStatus AS DeviceStatus,
         sp_flag(r_AnomalyFlag) AS AnomalyFlag_Sales, r_AnomalyType AS AnomalyType
  FROM pairs
)"""

JOIN_SALES_DEVICES_SQL = """
SELECT s_OrderID AS sale_order_id, r_OrderID AS reading_order_id, s_StoreID AS StoreID,
       t AS OrderTime, r_DeviceType AS DeviceType, r_DeviceID AS DeviceID
FROM pairs"""
