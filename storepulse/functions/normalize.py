"""Normalizing store codes, products, anomaly flags and temperatures."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.parsing import strip_space

# Product names and the category each belongs to; any other name has none.
PRODUCT_CATEGORIES = {
    "Mobile": "Electronics",
    "Laptop": "Electronics",
    "Tablet": "Electronics",
    "Printer": "Peripherals",
    "Smartwatch": "Wearables",
}

# A plain decimal number: optional sign, digits with an optional dot-separated
# fraction. No exponent, no comma, no words such as 'NaN' or 'true'.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """An empty string becomes NULL, as an empty CSV field does."""
    c = _col(c)
    return F.when(c != "", c)


def normalize_store_id(store: Column | str) -> Column:
    """'Store-001' -> 1: drop every 'Store-' (case-sensitive) and read a 32-bit integer.

    Surrounding white space is ignored; anything else gives NULL, never an error.
    """
    digits = strip_space(F.regexp_replace(_col(store), "Store-", ""))
    return F.when(digits.rlike(r"^[+-]?\d+$"), digits.try_cast("int"))


def product_category(product: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Category of an exact, case-sensitive product name; NULL for any other name.

    The mapping is a literal map expression, folded into the plan as a constant.
    """
    mapping = PRODUCT_CATEGORIES if mapping is None else mapping
    lookup = F.create_map(*[F.lit(x) for x in chain(*mapping.items())])
    return lookup[_col(product)]


def anomaly_flag(flag: Column | str) -> Column:
    """1 when the raw flag text is a decimal number equal to 1 ('1', '01', '1.0'), else 0."""
    t = strip_space(_col(flag).cast("string"))
    is_one = t.rlike(DECIMAL_PATTERN) & (t.try_cast("decimal(38,18)") == F.lit(1))
    return F.when(is_one, F.lit(1)).otherwise(F.lit(0))


def numeric_temperature(text: Column | str) -> Column:
    """Temperature text as a double when it is a finite dot-decimal number, else NULL."""
    t = strip_space(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
