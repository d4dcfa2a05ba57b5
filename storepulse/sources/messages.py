"""Sale messages: decoding bodies into the fixed sale schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions import decode_body, typed_sale, untyped_sale
from storepulse.schemas import SALE_COLUMNS


def read_message_stream(spark, fmt: str, options: dict[str, str],
                        body_column: str = "body", keep: list[str] | None = None,
                        schema=None) -> DataFrame:
    """Subscribe to a message source and return its envelope with a binary ``body``.

    ``fmt`` and ``options`` name any Structured Streaming source (a message bus
    connector, a file stream); ``body_column`` is the source's payload column
    (``value`` for Kafka-style sources). No offsets or rate limits are set here;
    pass them in ``options`` when the source needs them. File sources need
    ``schema``; bus connectors bring their own.
    """
    reader = spark.readStream.format(fmt).options(**options)
    raw = (reader.schema(schema) if schema is not None else reader).load()
    return raw.select(*(keep or []), F.col(body_column).cast("binary").alias("body"))


def parse_sale_messages(messages: DataFrame, keep: list[str] | None = None,
                        fields: Sequence[str] = SALE_COLUMNS) -> DataFrame:
    """One row per message with the sale ``fields`` parsed from its body, by default all 14.

    Works on a batch or a streaming frame. ``keep`` names envelope columns to
    carry along (e.g. ``hub_partition``, ``seq_no``); by default the envelope
    is dropped. The body is parsed once; the struct is then flattened. Spark moves
    filters on the fields below a plain column and would parse the body again for
    each mention of a field; it leaves them above an exploded one. Nor does it drop unused
    fields below that, so name the fields where few are needed.
    """
    keep = keep or []
    parsed = messages.select(*keep, untyped_sale(decode_body("body"), fields).alias("_sale"))
    parsed = parsed.select(*keep, F.explode(F.array(typed_sale("_sale", fields))).alias("_sale"))
    return parsed.select(*keep, *[F.col(f"_sale.{c}").alias(c) for c in fields])


# Reference SQL (DuckDB) for the parsed messages, as CTEs over hub_messages:
# a field takes its value only when the JSON type fits the schema.
PARSED_MESSAGES_SQL = r"""
msg_text AS (
  SELECT seq_no, hub_partition, timezone('UTC', enqueued_at) AS enqueued_at,
         trim(decode(body), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS txt
  FROM hub_messages
),
msg_ok AS (
  SELECT seq_no, hub_partition, enqueued_at, txt, ok, CASE WHEN ok THEN txt ELSE '{}' END AS j
  FROM (SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false)
                  AS ok
        FROM msg_text)
),
parsed_messages AS (
  SELECT seq_no, hub_partition, enqueued_at,
    CASE WHEN ok THEN json_extract_string(j, '$.OrderID') END AS OrderID,
    CASE WHEN ok THEN json_extract_string(j, '$.CustomerID') END AS CustomerID,
    CASE WHEN ok THEN json_extract_string(j, '$.Region') END AS Region,
    CASE WHEN ok THEN json_extract_string(j, '$.StoreID') END AS StoreID,
    CASE WHEN ok THEN json_extract_string(j, '$.Product') END AS Product,
    CASE WHEN ok AND json_type(j, '$.Quantity') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract(j, '$.Quantity') AS INTEGER) END AS Quantity,
    CASE WHEN ok AND json_type(j, '$.UnitPrice') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract(j, '$.UnitPrice') AS DOUBLE) END AS UnitPrice,
    CASE WHEN ok AND json_type(j, '$.SalesAmount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract(j, '$.SalesAmount') AS DOUBLE) END AS SalesAmount,
    CASE WHEN ok THEN json_extract_string(j, '$.OrderTime') END AS OrderTime,
    CASE WHEN ok THEN json_extract_string(j, '$.DeviceType') END AS DeviceType,
    CASE WHEN ok AND json_type(j, '$.Temperature') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract(j, '$.Temperature') AS DOUBLE) END AS Temperature,
    CASE WHEN ok THEN json_extract_string(j, '$.DeviceStatus') END AS DeviceStatus,
    CASE WHEN ok AND json_type(j, '$.AnomalyFlag') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract(j, '$.AnomalyFlag') AS INTEGER) END AS AnomalyFlag,
    CASE WHEN ok THEN json_extract_string(j, '$.AnomalyType') END AS AnomalyType,
    CASE WHEN txt IS NULL OR txt = '' THEN 'empty' WHEN NOT ok THEN 'invalid_json' END AS defect
  FROM msg_ok
),
sales AS (
  SELECT OrderID, CustomerID, Region, StoreID, Product, Quantity, UnitPrice, SalesAmount,
         OrderTime, DeviceType, Temperature, DeviceStatus, AnomalyFlag, AnomalyType
  FROM parsed_messages
)"""
