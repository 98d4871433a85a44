"""Uuid text handling as column expressions.

Uuids travel as text. Two spellings name the same uuid when they differ only
in letter case, one enclosing pair of braces, or hyphen placement; everything
else (white space, wrong length, other characters) is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case 8-4-4-4-12 hexadecimal with hyphens, the canonical spelling.
CANONICAL_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_HEX32 = r"\A[0-9a-fA-F]{32}\z"
_BRACED = r"\A\{(.*)\}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uuid_digits(c: Column | str) -> Column:
    """The text with one enclosing pair of braces and all hyphens removed."""
    unbraced = F.regexp_replace(_col(c), _BRACED, "$1")
    return F.replace(unbraced, F.lit("-"), F.lit(""))


def normalize_uuid(c: Column | str) -> Column:
    """Canonical lower-case uuid, or null when the text is null or malformed."""
    digits = uuid_digits(c)
    low = F.lower(digits)
    canonical = F.concat_ws(
        "-",
        F.substring(low, 1, 8),
        F.substring(low, 9, 4),
        F.substring(low, 13, 4),
        F.substring(low, 17, 4),
        F.substring(low, 21, 12),
    )
    # Nearly all references are canonical already; one look tells.
    return F.when(is_canonical_uuid(c), _col(c)).otherwise(F.when(digits.rlike(_HEX32), canonical))


def is_canonical_uuid(c: Column | str) -> Column:
    """True when the text is already the canonical spelling."""
    return _col(c).rlike(CANONICAL_PATTERN)


def uuid_class(c: Column | str) -> Column:
    """One of null, canonical, fixable or malformed."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(is_canonical_uuid(c), F.lit("canonical"))
        .when(normalize_uuid(c).isNotNull(), F.lit("fixable"))
        .otherwise(F.lit("malformed"))
    )
