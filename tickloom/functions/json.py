"""JSON helpers over Spark's VARIANT type.

VARIANT keeps each JSON value's own type, so a rule can tell a number from
numeric text, an absent key from a key holding null, and ``T`` from ``t``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
_NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def parse_variant(text: Column) -> Column:
    """JSON text to VARIANT; NULL when the text is not valid JSON."""
    return F.try_parse_json(text)


def field(v: Column, key: str) -> Column:
    """The VARIANT value of one key; SQL NULL when the key is absent, a variant
    null when the key holds JSON null."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def type_name(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(type_name(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(type_name(v).startswith("ARRAY"), F.lit(False))


def is_json_number(v: Column) -> Column:
    t = type_name(v)
    return F.coalesce(t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def is_json_string(v: Column) -> Column:
    return F.coalesce(type_name(v) == "STRING", F.lit(False))


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def text_at(v: Column, path: str) -> Column:
    """The text of the value at a path such as ``data.k``: a string itself, anything else as JSON.

    NULL when it is absent or JSON null.  Far cheaper than a VARIANT of its own, which
    ``field`` has to build."""
    return F.try_variant_get(v, f"$.{path}", "string")


def number_from_text(text: Column, v: Column, path: str) -> Column:
    """What ``number_or_numeric_text`` gives for the value at ``path``, of which ``text`` is the text."""
    # Only a number too large for a double has another text, "Infinity", which a string can hold too.
    too_large = text.endswith("Infinity") & (type_name(field(v, path)) == "DOUBLE")
    return F.when(text.rlike(DECIMAL_TEXT) | too_large, text.try_cast("double"))


def number_or_numeric_text(v: Column) -> Column:
    """A double from a JSON number or from text holding a decimal number; NULL
    for anything else (booleans, objects, non-numeric text, null, absent)."""
    # A cast alone would also take text such as "NaN", "Infinity" or "1.5d".
    decimal = is_json_string(v) & as_string(v).rlike(DECIMAL_TEXT)
    return F.when(is_json_number(v) | decimal, F.try_variant_get(v, "$", "double"))


def is_integral_text(text: Column) -> Column:
    return F.coalesce(text.rlike(r"^\s*[+-]?\d+\s*$"), F.lit(False))


def fields_once(row: Column) -> Column:
    """The fields of a struct as columns, with the struct worked out exactly once per row (see ``pinned``)."""
    return F.inline(F.array(row))


def pinned(df: DataFrame, keep: list[str], derived: dict) -> DataFrame:
    """Select ``keep`` plus ``derived`` columns, evaluated exactly once per row.

    Catalyst pushes later filters through projections by substituting each
    column with its defining expression, so a filter on a decoded field would
    re-parse the frame's JSON once per reference.  Emitting the decoded fields
    from a one-element ``inline`` makes them generator output, which filters
    cannot be pushed beneath."""
    computed = df.select(*keep, *[c.alias(name) for name, c in derived.items()])
    row = F.struct(*[F.col(name) for name in derived])
    return computed.select(*keep, fields_once(row))
