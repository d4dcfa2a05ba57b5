"""Column-level helpers. Each returns a ``Column`` built from Spark built-ins,
so it runs inside whole-stage code generation with no Python in the hot path."""

from storepulse.functions.parsing import (
    body_defect,
    day_grain,
    decode_body,
    hour_grain,
    is_json_object,
    json_object,
    month_grain,
    month_index,
    parse_order_time,
    parse_sale_body,
    typed_sale,
    untyped_sale,
)
from storepulse.functions.normalize import (
    PRODUCT_CATEGORIES,
    anomaly_flag,
    blank_to_null,
    normalize_store_id,
    numeric_temperature,
    product_category,
)

__all__ = [
    "PRODUCT_CATEGORIES", "anomaly_flag", "blank_to_null", "body_defect",
    "day_grain", "decode_body", "hour_grain", "is_json_object", "json_object", "month_grain",
    "month_index", "normalize_store_id", "numeric_temperature", "parse_order_time",
    "parse_sale_body", "product_category", "typed_sale", "untyped_sale",
]
