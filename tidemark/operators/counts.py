"""Row counts per environment, identity counters and table scans."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.policy import protected_names
from tidemark.sources.fleet import ENV_COLUMNS, STORED_TABLES, Fleet

ENV = list(ENV_COLUMNS)


def counts_per_env(df: DataFrame, name: str = "rows") -> DataFrame:
    """Rows per (project_id, env), repeats included."""
    return df.groupBy(*ENV).agg(F.count(F.lit(1)).alias(name))


def select_tables(names: Iterable[str] | None = None, exclude: Iterable[str] | None = None) -> list[str]:
    """Stored tables read by an allow-list and a deny-list, names matched exactly.

    By default every stored table is included and the content-mode protected
    names are excluded.
    """
    chosen = list(STORED_TABLES) if names is None else list(names)
    deny = set(protected_names("content") if exclude is None else exclude)
    return [n for n in chosen if n in STORED_TABLES and n not in deny]


def read_tables(fleet: Fleet, names: Iterable[str] | None = None, exclude: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Lazily scan the chosen stored tables of every environment."""
    return {n: fleet.stored(n) for n in select_tables(names, exclude)}


def table_row_counts(envs: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per environment and table with its row count, 0 when empty.

    Each table is aggregated to one row per environment first, so the join
    with the environment list only moves small aggregates.
    """
    envs = envs.select(*ENV).distinct()
    parts = []
    for name, df in tables.items():
        counted = envs.join(counts_per_env(df), ENV, "left")
        parts.append(counted.select(*ENV, F.lit(name).alias("table_name"), F.coalesce("rows", F.lit(0)).alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_counts(envs: DataFrame, users: DataFrame, settings: DataFrame, files: DataFrame) -> DataFrame:
    """Users, settings and files per environment, the figures a migration checks."""
    out = envs.select(*ENV).distinct()
    for name, df in (("users", users), ("settings", settings), ("files", files)):
        out = out.join(counts_per_env(df, name), ENV, "left").withColumn(name, F.coalesce(name, F.lit(0)))
    return out.select(*ENV, "users", "settings", "files")


def next_identity(envs: DataFrame, tables: Mapping[str, DataFrame], key: str = "id") -> DataFrame:
    """The next identity value per environment and table: max(id) + 1, or 1."""
    envs = envs.select(*ENV).distinct()
    parts = []
    for name, df in tables.items():
        top = df.groupBy(*ENV).agg(F.max(key).alias("_max"))
        parts.append(
            envs.join(top, ENV, "left").select(
                *ENV, F.lit(name).alias("table_name"), (F.coalesce("_max", F.lit(0)) + 1).cast("long").alias("next_id")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def body_length_quantiles(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 99th percentile of body length (code points) per environment.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    sketches map-side, so a huge environment costs no more memory than a
    small one; its rank error is at most 1/accuracy.
    """
    length = F.char_length(F.col("body"))
    return posts.groupBy(*ENV).agg(
        F.count("body").alias("bodies"),
        F.percentile_approx(length, 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx(length, 0.99, accuracy).cast("double").alias("p99"),
    )
