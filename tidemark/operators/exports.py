"""Table-of-contents listings of data exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EXPORT_KEY = ("project_id", "env", "run_id")
# Entry lines: "<id>; <oid> <oid> TABLE DATA public <name> <owner>"; the name may be quoted.
_TABLE_DATA = r"\A\S+ \S+ \S+ TABLE DATA public (.+) \S+\z"
_QUOTED = r'\A"(.*)"\z'


def table_data_entries(listing: DataFrame) -> DataFrame:
    """The TABLE DATA entries of listings, with the table each one loads."""
    words = F.split(F.col("line"), " ")
    entries = listing.filter(
        ~F.col("line").startswith(";")
        & (F.get(words, 3) == F.lit("TABLE"))
        & (F.get(words, 4) == F.lit("DATA"))
    )
    name = F.regexp_extract(F.col("line"), _TABLE_DATA, 1)
    return entries.select(*EXPORT_KEY, "entry_no", F.regexp_replace(name, _QUOTED, "$1").alias("table_name"))


def export_manifest(listing: DataFrame) -> DataFrame:
    """Distinct tables per export, ranked by name; an empty export gives one null row."""
    per_name = table_data_entries(listing).groupBy(*EXPORT_KEY, "table_name").agg(F.count(F.lit(1)).alias("entries"))
    ranked = per_name.withColumn(
        "position", F.dense_rank().over(Window.partitionBy(*EXPORT_KEY).orderBy("table_name")).cast("int")
    )
    exports = listing.select(*EXPORT_KEY).distinct()
    empty = exports.join(per_name.select(*EXPORT_KEY).distinct(), list(EXPORT_KEY), "left_anti").select(
        *EXPORT_KEY,
        F.lit(None).cast("string").alias("table_name"),
        F.lit(0).cast("long").alias("entries"),
        F.lit(None).cast("int").alias("position"),
    )
    return ranked.select(*EXPORT_KEY, "table_name", "entries", "position").unionByName(empty)
