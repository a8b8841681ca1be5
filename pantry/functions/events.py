"""Strict extraction of fields from the JSON event payload.

Reports, ingest and streams read payloads the same way: the text must be exactly
one JSON object.  Malformed, empty or NULL text, text after the object, a second
object and single-quoted keys all give NULL.  Keys are matched case-sensitively, a
repeated key is allowed, and a number comes back as it is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pantry.functions.text import col_

# Key of an object set after the payload; it is read last only if the payload ends where its text does.
_AFTER = "__after_payload"
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def payload_objects(details: str | Column, keys: tuple[str, ...] = ("event", "recipe_id")) -> Column:
    """The payload's ``keys`` as the first of two objects, the second being our own end mark."""
    text = F.concat(F.lit("["), col_(details), F.lit(f',{{"{_AFTER}":"1"}}]'))
    fields = ",".join(f"{key}:string" for key in (*keys, _AFTER))
    return F.from_json(text, f"array<struct<{fields}>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def is_one_object(objects: str | Column) -> Column:
    """Whether :func:`payload_objects` found exactly one JSON object before the end mark."""
    objects = col_(objects)
    return F.coalesce((F.size(objects) == 2) & objects[0].isNotNull() & (objects[1][_AFTER] == "1"), F.lit(False))


def payload_field(objects: str | Column, details: str | Column, key: str) -> Column:
    """Field ``key`` as text, NULL unless the payload is one object.

    The parser rewrites fractions and exponents (1.50 as 1.5).  Those come from the text
    itself: the first number written under the key that has the parsed value.
    """
    value = F.when(is_one_object(objects), col_(objects)[0][key])
    written = F.regexp_extract_all(col_(details), F.lit(rf'"{key}"\s*:\s*({_NUMBER})'), F.lit(1))
    place = F.array_position(written.try_cast("array<double>"), value.try_cast("double"))
    # Most values are names and whole numbers, told apart without a regular expression.
    fraction = (value < ":") & (value.contains(".") | value.contains("e") | value.contains("E"))
    rewritten = (value.isin("0", "Infinity", "-Infinity")
                 | (fraction & value.rlike(r"^-?[0-9]+(\.[0-9]|[eE])")))
    return F.when(rewritten, F.coalesce(F.get(written, (place - 1).cast("int")), value)).otherwise(value)


def with_fields(parsed: DataFrame, columns: list[str], *fields: Column) -> DataFrame:
    """``columns`` and the named ``fields`` computed from a column of :func:`payload_objects`.

    The fields come out of a generator with one row, as Spark would otherwise move filters
    on them below the parsing and read the text again for every mention of a field.
    """
    return parsed.select(*columns, F.inline(F.array(F.struct(*fields))))
