"""Loading rows into a target: appends, tolerant loads and key conflicts.

Nothing here checks keys the way a database would; instead each rule is a
column expression and every key conflict is resolved by an aggregation
that combines map-side, so a key repeated a billion times costs one
partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.joins import join_small
from tidemark.functions.uuids import normalize_uuid
from tidemark.operators.policy import USER_REF_COLUMNS


def bulk_load(posts: DataFrame, source_env: str = "staging", target_env: str = "prod") -> DataFrame:
    """The target table after appending the source's rows by column name.

    Only projects with source rows take part. Keys are not checked, so ids
    may repeat; other projects and environments are not in the output.
    """
    incoming = posts.filter(F.col("env") == source_env)
    projects = incoming.select("project_id").distinct()
    existing = join_small(posts.filter(F.col("env") == target_env), projects, "project_id", "left_semi")
    loaded = incoming.withColumn("env", F.lit(target_env))
    return existing.unionByName(loaded).select(*posts.columns)


@dataclass(frozen=True)
class TargetDefinition:
    """The constraints a target table declares for a load."""

    not_null: tuple[str, ...] = ("id", "status")
    key: tuple[str, ...] = ("id",)
    numeric: dict | None = None
    uuid_columns: tuple[str, ...] = USER_REF_COLUMNS

    def numeric_columns(self) -> dict[str, tuple[int, int]]:
        return self.numeric if self.numeric is not None else {"price": (12, 2)}


def fits_numeric(c: Column, precision: int, scale: int) -> Column:
    """True when a number, rounded half away from zero, fits numeric(precision, scale)."""
    rounded = F.round(c.cast("double"), scale)
    return F.abs(rounded) < F.lit(10.0 ** (precision - scale))


def judge_rows(df: DataFrame, target: TargetDefinition = TargetDefinition()) -> DataFrame:
    """Add ``reason``: null_violation, invalid_value, or null for a valid row."""
    nulls = F.lit(False)
    for c in target.not_null:
        nulls = nulls | F.col(c).isNull()
    invalid = F.lit(False)
    for c, (p, s) in target.numeric_columns().items():
        invalid = invalid | (F.col(c).isNotNull() & ~fits_numeric(F.col(c), p, s))
    for c in target.uuid_columns:
        invalid = invalid | (F.col(c).isNotNull() & normalize_uuid(F.col(c)).isNull())
    reason = F.when(nulls, F.lit("null_violation")).when(invalid, F.lit("invalid_value"))
    return df.withColumn("reason", reason)


def tolerant_load(incoming: DataFrame, target: TargetDefinition = TargetDefinition(),
                  group: Sequence[str] = ("project_id",)) -> tuple[DataFrame, DataFrame]:
    """Split incoming rows into accepted rows and rejects with their reason.

    Null and invalid values are rejected first; of the valid rows each key
    within ``group`` is accepted once and the other copies are duplicate_key
    rejects. Accepted rows carry canonical uuids.
    """
    judged = judge_rows(incoming, target)
    from tidemark.operators.transfer import first_per_key

    valid = judged.filter(F.col("reason").isNull()).drop("reason")
    key = list(group) + list(target.key)
    chosen = first_per_key(valid, key)
    accepted = chosen.withColumns({c: normalize_uuid(F.col(c)) for c in target.uuid_columns})
    bad = judged.filter(F.col("reason").isNotNull())
    duplicates = valid.exceptAll(chosen).withColumn("reason", F.lit("duplicate_key"))
    return accepted, bad.unionByName(duplicates)


def tolerant_load_counts(incoming: DataFrame, target: TargetDefinition = TargetDefinition(),
                         threshold: int = 0, group: Sequence[str] = ("project_id",)) -> DataFrame:
    """Per group: incoming, accepted, duplicate_key, invalid_value, null_violation, failed.

    Counting needs no row-level dedupe: valid rows are first reduced to one
    row per key with its copy count.
    """
    group = list(group)
    judged = judge_rows(incoming, target)
    per_key = judged.groupBy(*group, "reason", *target.key).agg(F.count(F.lit(1)).alias("n"))
    reason = F.col("reason")
    counts = per_key.groupBy(*group).agg(
        F.sum("n").alias("incoming"),
        F.count_if(reason.isNull()).alias("accepted"),
        F.coalesce(F.sum(F.when(reason.isNull(), F.col("n") - 1)), F.lit(0)).alias("duplicate_key"),
        F.coalesce(F.sum(F.when(reason == "invalid_value", F.col("n"))), F.lit(0)).alias("invalid_value"),
        F.coalesce(F.sum(F.when(reason == "null_violation", F.col("n"))), F.lit(0)).alias("null_violation"),
    )
    return counts.select(
        *group, "incoming", "accepted", "duplicate_key", "invalid_value", "null_violation",
        ((F.col("null_violation") + F.col("invalid_value")) > threshold).alias("failed"),
    )


def skip_duplicates(incoming: DataFrame, existing: DataFrame, key: Sequence[str] = ("id",),
                    group: Sequence[str] = ("project_id",)) -> DataFrame:
    """The target's rows plus incoming rows whose key is new; existing rows win.

    Of incoming rows sharing a new key one loads. Null keys never conflict.
    """
    cols = list(group) + list(key)
    from tidemark.operators.transfer import first_per_key

    fresh = incoming.join(existing.select(*cols).distinct(), cols, "left_anti")
    return existing.unionByName(first_per_key(fresh, cols))


def skip_duplicates_counts(incoming: DataFrame, existing: DataFrame, key: str = "id",
                           group: Sequence[str] = ("project_id",)) -> DataFrame:
    """Per group: incoming, loaded, skipped_existing, skipped_repeat."""
    group = list(group)
    per_key = incoming.groupBy(*group, key).agg(F.count(F.lit(1)).alias("n"))
    known = existing.filter(F.col(key).isNotNull()).select(*group, key).distinct().withColumn("_exists", F.lit(True))
    flagged = per_key.join(known, group + [key], "left")
    n = F.col("n")
    is_null = F.col(key).isNull()
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    counts = flagged.groupBy(*group).agg(
        F.sum(n).alias("incoming"),
        F.coalesce(F.sum(F.when(exists, n)), F.lit(0)).alias("skipped_existing"),
        F.coalesce(F.sum(F.when(~exists & ~is_null, n - 1)), F.lit(0)).alias("skipped_repeat"),
    )
    return counts.select(
        *group, "incoming",
        (F.col("incoming") - F.col("skipped_existing") - F.col("skipped_repeat")).alias("loaded"),
        "skipped_existing", "skipped_repeat",
    )


def duplicate_keys(df: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """Keys occurring more than once per environment, with copies and distinct versions.

    Distinct rows are counted by grouping on every column (null equals null),
    so exact repeats collapse map-side before the shuffle.
    """
    env = ["project_id", "env"]
    per_version = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_version.groupBy(*env, key).agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.filter(F.col("copies") > 1).select(
        *env, F.lit(table_name).alias("table_name"), F.col(key).alias("id"), "copies", "versions"
    )
