"""Schema documents as Spark variants.

A document is valid when its text, with surrounding white space and one
leading byte-order mark removed, parses as one JSON object. YAML, markup,
arrays, scalars and truncated text are not documents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(doc: Column) -> Column:
    """Strip surrounding white space and one leading U+FEFF."""
    stripped = F.regexp_replace(doc, r"\A\s*\x{FEFF}?\s*", "")
    return F.regexp_replace(stripped, r"\s+\z", "")


def vget(v: Column, path: str, type_: str | None = None) -> Column:
    """A value at a JSON path; null when absent (or not castable to ``type_``)."""
    if type_ is None:
        return F.try_variant_get(v, path, "variant")
    return F.try_variant_get(v, path, type_)


def has_key(v: Column, key: str) -> Column:
    """True when the object has the key, even with a JSON null value."""
    return vget(v, f"$.{key}").isNotNull()


def is_object(v: Column) -> Column:
    """True for a JSON object; only the first character of its text form is looked at."""
    return F.coalesce(F.to_json(v).startswith("{"), F.lit(False))


def is_json_false_or_null(v: Column) -> Column:
    """True when a present value is JSON null or the boolean false.

    Only values that cast to a boolean (booleans and some scalars) are
    printed, so a large object is never serialized here.
    """
    castable = vget(v, "$", "boolean").isNotNull()
    return F.is_variant_null(v) | (castable & (F.when(castable, F.to_json(v)) == F.lit("false")))


def json_text(v: Column) -> Column:
    """Strings as their content, other JSON values compact, JSON null as null."""
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(F.schema_of_variant(v) == "STRING", vget(v, "$", "string"))
        .otherwise(F.to_json(v))
    )
