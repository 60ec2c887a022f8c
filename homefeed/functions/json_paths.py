"""Nested JSON access over Spark's VARIANT type.

Bodies are parsed once with ``try_parse_json`` into VARIANT, and every field is then read with
``try_variant_get``, a native expression that walks the binary encoding without re-parsing.
VARIANT also tells an absent key from an explicit JSON null, which the required-key rule needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_body(c: Column | str) -> Column:
    """Parse JSON text to VARIANT; NULL when it is not valid JSON."""
    return F.try_parse_json(_col(c))


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object."""
    return F.try_variant_get(v, "$", "struct<status:variant>").isNotNull()


def key_present(v: Column, path: str) -> Column:
    """True when the path exists, even if its value is an explicit JSON null."""
    return F.try_variant_get(v, path, "variant").isNotNull()


def json_string(v: Column, path: str) -> Column:
    """A JSON string as is, or a number as its text; NULL when missing or null."""
    return F.try_variant_get(v, path, "string")


def json_double(v: Column, path: str) -> Column:
    """A JSON number as DOUBLE; NULL for missing, null or non-numeric values such as ``"2+"``."""
    node = F.try_variant_get(v, path, "variant")
    return F.when(
        F.schema_of_variant(node).rlike(_NUMERIC_TYPES), F.try_variant_get(node, "$", "double")
    )


def json_string_array(v: Column, path: str) -> Column:
    """A JSON array as ARRAY<STRING>, order and repeats kept; empty stays empty, null is NULL."""
    return F.try_variant_get(v, path, "array<string>")


def json_array(v: Column, path: str) -> Column:
    """A JSON array as ARRAY<VARIANT>; NULL when the path is missing or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def json_text(v: Column, path: str) -> Column:
    """A JSON string as is; NULL for anything else, numbers included."""
    node = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(node, "$", "string"))


def reports_status(v: Column, status: int) -> Column:
    """Whether a body is an object with this status, as a number of that value or as exactly its digits in text."""
    return is_object(v) & F.coalesce(json_double(v, "$.status") == status, json_text(v, "$.status") == str(status), F.lit(False))


def read_field(v: Column, path: str, kind: str) -> Column:
    """Read a listing field of the given kind (``string``, ``double``, ``array<string>``)."""
    if kind == "string":
        return json_string(v, path)
    if kind == "double":
        return json_double(v, path)
    if kind == "array<string>":
        return json_string_array(v, path)
    raise ValueError(f"unknown field kind {kind!r}")
