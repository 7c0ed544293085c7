"""Lenient readers for the JSON-in-a-string columns of the catalog exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def is_array_text(text: Column) -> Column:
    return F.coalesce(F.ltrim(text).startswith("["), F.lit(False))


def json_names(text: Column) -> Column:
    """Ordered ``name`` fields of a JSON array of objects.

    Single-quoted (Python-literal) JSON is accepted; unparsable, non-array
    or empty text gives an empty list, and null names are left out.
    """
    parsed = F.from_json(text, "array<struct<name:string>>")
    names = F.filter(F.transform(parsed, lambda s: s["name"]), lambda n: n.isNotNull())
    return F.when(is_array_text(text) & parsed.isNotNull(), names).otherwise(empty_strings())


def first_director(crew: Column) -> Column:
    """Name of the first crew entry whose job is exactly ``Director``, else ''."""
    parsed = F.from_json(crew, "array<struct<job:string,name:string>>")
    directors = F.filter(parsed, lambda c: c["job"] == F.lit("Director"))
    return F.coalesce(F.when(is_array_text(crew), F.get(directors, 0)["name"]), F.lit(""))


NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def is_json_number(value: Column) -> Column:
    """True when a VARIANT value holds a JSON number."""
    return F.coalesce(F.schema_of_variant(value).rlike(NUMERIC_VARIANT), F.lit(False))


def is_json_object(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def is_json_array(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith("ARRAY"), F.lit(False))
