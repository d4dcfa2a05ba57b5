"""Decoding message bodies and parsing order times."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.schemas import SALE_COLUMNS, SALE_SCHEMA

# ISO-8601 date or date-time: a space or 'T' between date and time, optional
# seconds with up to six fraction digits, optional zone 'Z' or '+hh:mm'.
ORDER_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?$"
)
DATE_ONLY_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
MINUTES_ONLY_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?$"
ZONED_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"


# Characters counted as surrounding white space: space, tab, line feed,
# vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Text without leading and trailing white space."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def decode_body(body: Column | str) -> Column:
    """Binary message payload as UTF-8 text."""
    return _col(body).cast("string")


def _in_array(text: Column) -> Column:
    """The text as the only element of a JSON array, as a variant; NULL if that is no JSON.

    Spark's JSON functions ignore what follows the first value of a text. Inside an
    array that is an error, unless the text closes the array itself.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def _is_one_value(text: Column) -> Column:
    """False if more follows the first value of a text that ``_in_array`` accepts:
    a comma or a closing bracket, which are errors after the value of an object's field.

    Nothing follows an object whose text has its first closing brace at the end, which
    spares most texts the second parse."""
    ends_at_first_brace = text.startswith("{") & (F.instr(text, "}") == F.length(text))
    return ends_at_first_brace | F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()


def is_json_object(text: Column | str) -> Column:
    """True when the text is one JSON object: not empty, truncated, a bare value, an
    array, or an object with anything but white space after it.

    The strict JSON parser behind ``try_parse_json`` decides validity, so
    single-quoted names or NaN literals do not pass.
    """
    t = strip_space(text)
    return t.startswith("{") & t.endswith("}") & _is_one_value(t) & _in_array(t).isNotNull()


def json_object(text: Column | str) -> Column:
    """The text's JSON object as a variant; NULL where ``is_json_object`` is false."""
    t = strip_space(text)
    return F.when(t.startswith("{") & _is_one_value(t), F.try_variant_get(_in_array(t), "$[0]", "variant"))


def body_defect(text: Column | str) -> Column:
    """Why a body cannot be parsed: 'empty', 'invalid_json', or NULL for a JSON object."""
    t = _col(text)
    return (F.when(t.isNull() | (strip_space(t) == ""), F.lit("empty"))
            .when(~is_json_object(t), F.lit("invalid_json")))


# The JSON types that a field of each SQL type takes.
JSON_TYPES = {"string": ("STRING",), "int": ("BIGINT",), "double": ("DECIMAL", "BIGINT", "DOUBLE")}


def untyped_sale(text: Column | str, names: Sequence[str] = SALE_COLUMNS) -> Column:
    """The named sale fields of a body, by default all 14, as a struct of JSON values of any type.

    NULL if the body is not a single JSON object. Names match case-sensitively and
    unknown fields are ignored.
    """
    t = strip_space(text)
    values = "struct<" + ", ".join(f"{name}: variant" for name in names) + ">"
    # Other values than objects can't become a struct.
    return F.when(_is_one_value(t), F.try_variant_get(_in_array(t), "$[0]", values))


def typed_sale(sale: Column | str, names: Sequence[str] = SALE_COLUMNS) -> Column:
    """The named fields of an ``untyped_sale`` with the types of the sale schema.

    A missing field, JSON null or a value of another JSON type (a number for a text, a
    quoted number) makes that field alone NULL; without a sale all fields are.
    """
    def field(name: str, kind: str) -> Column:
        value = _col(sale)[name]
        found = F.schema_of_variant(value)
        fits = reduce(Column.__or__, (found.startswith(t) for t in JSON_TYPES[kind]))
        return F.when(fits, F.try_variant_get(value, "$", kind))

    return F.struct(*(field(name, SALE_SCHEMA[name].dataType.simpleString()).alias(name) for name in names))


def parse_sale_body(text: Column | str) -> Column:
    """A body's sale, typed. Spark computes the untyped sale for each field anew here;
    for many rows compute it in a step of its own, as ``parse_sale_messages`` does."""
    return typed_sale(untyped_sale(text))


def parse_order_time(text: Column | str) -> Column:
    """Parse raw order-time text into a timestamp; NULL when it is not ISO-8601.

    Surrounding white space is ignored, a value without a zone is UTC and a
    date alone is midnight. The result does not depend on the session time
    zone: a zone-less value gets an explicit 'Z' before the cast, and invalid
    calendar values (month 13, February 30) give NULL, never an error.
    """
    t = strip_space(text)
    with_seconds = F.when(
        t.rlike(MINUTES_ONLY_PATTERN),
        F.concat(F.substring(t, 1, 16), F.lit(":00"), F.substring(t, 17, 6)),
    ).otherwise(t)
    explicit = (F.when(t.rlike(DATE_ONLY_PATTERN), F.concat(t, F.lit("T00:00:00Z")))
                .when(t.rlike(ZONED_PATTERN), with_seconds)
                .otherwise(F.concat(with_seconds, F.lit("Z"))))
    return F.when(t.rlike(ORDER_TIME_PATTERN), explicit.try_cast("timestamp"))


def day_grain(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def month_grain(ts: Column | str) -> Column:
    """Midnight UTC on the first day of the instant's month, as a timestamp."""
    first = F.trunc(day_grain(ts), "month")
    return F.timestamp_seconds(F.unix_date(first).cast("long") * 86400)


def hour_grain(ts: Column | str) -> Column:
    """Start of the UTC hour holding the instant, as a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)


def month_index(ts: Column | str) -> Column:
    """Months since year 0 of the instant's UTC month; consecutive months differ by 1."""
    d = day_grain(ts)
    return F.year(d) * 12 + F.month(d) - 1


# Reference SQL (DuckDB) for the column rules of this package, as templates
# over one argument: {x} is the argument, {t} the argument without
# surrounding white space. Timestamps are naive UTC.
SQL_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_SQL_TEMPLATES = {
    "sp_parse_time": (
        r"(CASE WHEN regexp_full_match({t}, "
        r"'\d{{4}}-\d{{2}}-\d{{2}}([T ]\d{{2}}:\d{{2}}(:\d{{2}}(\.\d{{1,6}})?)?(Z|[+-]\d{{2}}:\d{{2}})?)?') "
        r"THEN CASE WHEN regexp_matches({t}, '(Z|[+-]\d{{2}}:\d{{2}})$') "
        r"THEN timezone('UTC', TRY_CAST({t} AS TIMESTAMPTZ)) "
        r"ELSE TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END END)"),
    "sp_store_norm": (
        r"(CASE WHEN regexp_full_match(trim(replace({x}, 'Store-', ''), {space}), '[+-]?\d+') "
        r"THEN TRY_CAST(trim(replace({x}, 'Store-', ''), {space}) AS INTEGER) END)"),
    "sp_category": (
        "(CASE {x} WHEN 'Mobile' THEN 'Electronics' WHEN 'Laptop' THEN 'Electronics' "
        "WHEN 'Tablet' THEN 'Electronics' WHEN 'Printer' THEN 'Peripherals' "
        "WHEN 'Smartwatch' THEN 'Wearables' END)"),
    "sp_flag": (
        r"(CASE WHEN regexp_full_match({t}, '[+-]?(\d+(\.\d*)?|\.\d+)') "
        r"AND TRY_CAST({t} AS DECIMAL(38, 18)) = 1 THEN 1 ELSE 0 END)"),
    "sp_temperature": (
        r"(CASE WHEN regexp_full_match({t}, '[+-]?(\d+(\.\d*)?|\.\d+)') "
        r"THEN TRY_CAST({t} AS DOUBLE) END)"),
    "sp_date": "CAST({x} AS DATE)",
    "sp_month": "date_trunc('month', {x})",
}


class _Template:
    def __init__(self, text: str):
        self.text = text

    def format(self, x: str) -> str:
        return self.text.format(x=x, t=f"trim({x}, {SQL_SPACE})", space=SQL_SPACE)


SQL_FUNCTIONS = {name: _Template(text) for name, text in _SQL_TEMPLATES.items()}
