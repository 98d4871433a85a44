"""URL filters over time: each capture is judged by the block-list entries in force when it was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Copies of each list row that spread a frequent host's captures over as many tasks.
SALTS = 16


def host_of(url: Column) -> Column:
    """Host of a URL in lower case, without user, port and closing dot; empty if it has none."""
    authority = F.regexp_extract(F.coalesce(url, F.lit("")), r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#\\]*)", 1)
    return F.lower(F.regexp_replace(authority, r"^.*@|:\d*$|\.(?=:\d*$|$)", ""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries (domain, category, listed, since) into intervals (domain, category, valid_from, valid_to).

    An entry holds from its date until the next entry of its domain and
    category; only those with ``listed`` true give an interval, and one still
    in force has no end. Of several entries at one instant, listing wins.
    Entries without domain, category or date are void.
    """
    known = (
        entries.select(F.lower(F.trim("domain")).alias("domain"), "category", "since", F.coalesce("listed", F.lit(False)).alias("listed"))
        .where(F.col("domain").isNotNull() & (F.col("domain") != "") & F.col("category").isNotNull() & F.col("since").isNotNull())
        .groupBy("domain", "category", "since")
        .agg(F.max("listed").alias("listed"))
    )
    order = Window.partitionBy("domain", "category").orderBy("since")
    return (
        known.withColumn("valid_to", F.lead("since").over(order))
        .where("listed")
        .select("domain", "category", F.col("since").alias("valid_from"), "valid_to")
    )


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every row of ``captures`` (page_id, url, fetched_at) by the entries active at its fetch time.

    An entry covers its domain and all hosts below it. The list is first joined
    to the distinct hosts, so the captures need one join on their host, as of
    their fetch time; captures of one host are spread over several tasks.

    Returns page_id, url, host, fetched_at, categories (those in force, sorted)
    and blocked. A capture without host or fetch time is not blocked. Repeated
    rows are judged each, empty tables are allowed, and further columns are
    ignored.
    """
    rows = captures.select("page_id", "url", host_of(F.col("url")).alias("host"), "fetched_at")
    labels = F.split("host", r"\.")
    above = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    )
    by_host = (
        rows.select("host").where("host != ''").distinct()
        .select("host", F.explode(above).alias("domain"))
        .join(validity_intervals(entries), "domain")
        .groupBy("host")
        .agg(F.collect_list(F.struct("category", "valid_from", "valid_to")).alias("listed"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    active = F.filter(
        "listed",
        lambda x: (x["valid_from"] <= F.col("fetched_at"))
        & (x["valid_to"].isNull() | (F.col("fetched_at") < x["valid_to"])),
    )
    names = F.array_sort(F.array_distinct(F.transform(F.coalesce(active, F.array()), lambda x: x["category"])))
    salt = F.pmod(F.xxhash64("page_id", "fetched_at"), F.lit(SALTS)).cast("int")
    return (
        rows.withColumn("salt", salt)
        .join(by_host, ["host", "salt"], "left")
        .select("page_id", "url", "host", "fetched_at", names.alias("categories"))
        .withColumn("blocked", F.size("categories") > 0)
    )
