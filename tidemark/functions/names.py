"""Normalization of environment names, modes and database locations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modes a migration request may ask for; a missing mode means schema.
MODES = ("schema", "full", "content")
DEFAULT_MODE = "schema"


def trimmed(c: Column) -> Column:
    """Text without white space of any kind around it."""
    return F.regexp_replace(c, r"\A\s+|\s+\z", "")


def env_name(c: Column) -> Column:
    """Environment names compare trimmed and lower-cased."""
    return F.lower(trimmed(c))


def request_mode(c: Column) -> Column:
    """Trimmed, lower-cased mode; null means schema."""
    return F.coalesce(F.lower(trimmed(c)), F.lit(DEFAULT_MODE))


def location_key(c: Column) -> Column:
    """Database locations compare lower-cased without trailing slashes."""
    return F.regexp_replace(F.lower(c), r"/+\z", "")
