"""Schemas of the raw inputs and of the silver table."""

from pyspark.sql import types as T

# The fixed schema of one sale message body. Field names are case-sensitive.
SALE_SCHEMA = T.StructType([
    T.StructField("OrderID", T.StringType()),
    T.StructField("CustomerID", T.StringType()),
    T.StructField("Region", T.StringType()),
    T.StructField("StoreID", T.StringType()),
    T.StructField("Product", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("SalesAmount", T.DoubleType()),
    T.StructField("OrderTime", T.StringType()),
    T.StructField("DeviceType", T.StringType()),
    T.StructField("Temperature", T.DoubleType()),
    T.StructField("DeviceStatus", T.StringType()),
    T.StructField("AnomalyFlag", T.IntegerType()),
    T.StructField("AnomalyType", T.StringType()),
])
SALE_COLUMNS = [f.name for f in SALE_SCHEMA.fields]

# Envelope of a message as delivered by the bus.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("hub_partition", T.IntegerType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("body", T.BinaryType()),
])

# Columns of the device CSV export; every one is a string.
DEVICE_COLUMNS = [
    "OrderID", "StoreID", "OrderTime", "DeviceType", "DeviceID",
    "Temperature", "DeviceStatus", "AnomalyFlag", "AnomalyType", "FirmwareVersion",
]
DEVICE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in DEVICE_COLUMNS])

# The warehouse table of device registrations.
REGISTRY_SCHEMA = T.StructType([
    T.StructField("device_key", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("store_code", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("firmware", T.StringType()),
    T.StructField("installed_at", T.TimestampType()),
    T.StructField("retired_at", T.TimestampType()),
    T.StructField("temp_low_c", T.DoubleType()),
    T.StructField("temp_high_c", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])
REGISTRY_COLUMNS = [f.name for f in REGISTRY_SCHEMA.fields]

# One silver row: a sale paired with one matching device reading.
SILVER_COLUMNS = [
    "OrderID", "CustomerID", "StoreID_norm", "ProductCategory", "Region",
    "Quantity", "UnitPrice", "SalesAmount", "OrderTime", "DeviceType",
    "Temperature", "DeviceStatus", "AnomalyFlag_Sales", "AnomalyType",
]
