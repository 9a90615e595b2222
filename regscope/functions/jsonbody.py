"""Decoding logged JSON bodies with Spark's VARIANT type.

``object_members`` parses a body once into ``map<string, variant>``: NULL
unless the body is a JSON object, members in the order they were written.
The other helpers classify and render single variant values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _whole(body: Column, kind: str) -> Column:
    """The body as ``kind``, NULL unless it is one valid JSON value with nothing after it.

    The parser stops at the end of the first value, so the body is read as a
    member of an object, whose last member shows that all of it was valid.
    Further members would fit there as well, but not into an array.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    read = F.from_json(F.concat(F.lit('{"v":'), body, F.lit(',"end":1}')), f"struct<v:{kind},end:int>", strict)
    alone = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", strict)
    return F.when((read["end"] == 1) & (F.size(alone) == 1), read["v"])


def object_members(body: Column) -> Column:
    """map<string, variant> of a JSON object body, else NULL."""
    return _whole(body, "map<string,variant>")


def parsed(body: Column) -> Column:
    """The body as one variant, NULL when it is not valid JSON."""
    return _whole(body, "variant")


def variant_type(value: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, OBJECT<..>, ARRAY<..>, VOID for null."""
    return F.schema_of_variant(value)


def is_json_string(value: Column) -> Column:
    return variant_type(value) == "STRING"


def is_json_null(value: Column) -> Column:
    return F.is_variant_null(value)


def as_text(value: Column) -> Column:
    """A string member as decoded; any other non-null value as its JSON text."""
    return (F.when(value.isNull() | is_json_null(value), F.lit(None).cast("string"))
            .when(is_json_string(value), value.cast("string"))
            .otherwise(F.to_json(value)))


def as_integer(value: Column) -> Column:
    """A JSON integer, or a string of an optional '-' and digits, as BIGINT; else NULL."""
    vtype = variant_type(value)
    text = F.when(vtype == "STRING", value.cast("string"))
    integral = vtype.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    return (F.when(integral, F.try_variant_get(value, "$", "bigint"))
            .when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint")))
