"""JSON validity and typed field access.

Validity follows Spark's ``try_parse_json``: one complete JSON value, with
duplicate keys within an object, NaN and Infinity rejected, empty or blank text
rejected, and text after a complete value ignored.  Binary bodies must also be
valid UTF-8.

Typed getters are strict: a field of the wrong JSON type gives null instead of
being coerced (a string "12" is not an integer, ``true`` is not a number).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def parse_text(text: Column) -> Column:
    """Variant of a JSON text, or null when it is not valid JSON."""
    return F.try_parse_json(text)


def parse_bytes(body: Column) -> Column:
    """Variant of UTF-8 JSON bytes, or null when not valid UTF-8 or not valid JSON."""
    return F.when(F.is_valid_utf8(body), F.try_parse_json(body.cast("string")))


def is_valid_text(text: Column) -> Column:
    """True when the text holds one complete JSON value; false for null text."""
    return F.coalesce(F.try_parse_json(text).isNotNull(), F.lit(False))


def is_valid_bytes(body: Column) -> Column:
    """True when the bytes are UTF-8 holding one complete JSON value; false for null."""
    return F.coalesce(parse_bytes(body).isNotNull(), F.lit(False))


def kind(v: Column) -> Column:
    """Coarse Spark type name of a variant value: BIGINT, DECIMAL, STRING, OBJECT ...

    A JSON null gives VOID and a missing value gives null.
    """
    return F.split(F.schema_of_variant(v), r"[<(]").getItem(0)


def field(v: Column, name: str) -> Column:
    """The variant at top-level key ``name`` (null when absent or not an object)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def as_array(v: Column) -> Column:
    """Elements of a JSON array as ``array<variant>``; null when not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_object(v: Column) -> Column:
    """Fields of a JSON object as ``map<string, variant>``; null when not an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def is_object(v: Column) -> Column:
    return as_object(v).isNotNull()


def json_int(v: Column) -> Column:
    """A JSON integer as bigint; null for any other type or out of range."""
    return F.when(kind(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def json_number(v: Column) -> Column:
    """Any JSON number as double; null for other types."""
    return F.when(kind(v).isin(*NUMBER_KINDS), F.try_variant_get(v, "$", "double"))


def json_string(v: Column) -> Column:
    """A JSON string, decoded; null for JSON null, absence or other types."""
    return F.when(kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def json_bool(v: Column) -> Column:
    return F.when(kind(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))


def json_type_name(v: Column) -> Column:
    """JSON type of a non-null value: array, boolean, number, object or string."""
    k = kind(v)
    return (
        F.when(k == "OBJECT", F.lit("object"))
        .when(k == "ARRAY", F.lit("array"))
        .when(k == "STRING", F.lit("string"))
        .when(k == "BOOLEAN", F.lit("boolean"))
        .when(k.isin(*NUMBER_KINDS), F.lit("number"))
    )


#: JSON text in pieces: strings, numbers, and all that stands between them.
JSON_PIECES = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.eE+-]*|[^"0-9-]+'


def number_value(number: Column) -> Column:
    """A JSON number's text as its significant digits and a power of ten, the same for equal values."""
    whole, part = F.regexp_extract(number, "^-?([0-9]+)", 1), F.regexp_extract(number, "[.]([0-9]+)", 1)
    power = F.coalesce(F.regexp_extract(number, "[eE][+]?(-?[0-9]+)", 1).try_cast("long"), F.lit(0))
    digits = F.ltrim(F.concat(whole, part), F.lit("0"))
    value = F.rtrim(digits, F.lit("0"))
    power = power - F.length(part) + F.length(digits) - F.length(value)
    sign = F.when(number.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return F.when(value == "", F.lit("0")).otherwise(F.concat(sign, value, F.lit("e"), power.cast("string")))


def canonical(v: Column) -> Column:
    """Text of a value that ignores key order, spacing and number formatting, at every depth.

    The variant's JSON text has its keys in order and no spacing; numbers are
    then replaced by their exact values, without rounding.
    """
    pieces = F.regexp_extract_all(F.to_json(v), F.lit(JSON_PIECES), F.lit(0))
    return F.array_join(F.transform(pieces, lambda p: F.when(p.rlike("^[0-9-]"), number_value(p)).otherwise(p)), "")
