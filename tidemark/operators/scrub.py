"""Scrubbing environment-specific user references from content rows, or pointing them at the same people elsewhere."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.joins import join_small
from tidemark.functions.names import trimmed
from tidemark.functions.uuids import normalize_uuid
from tidemark.operators.policy import USER_REF_COLUMNS


def scrub_user_refs(df: DataFrame, columns: Sequence[str] = USER_REF_COLUMNS) -> DataFrame:
    """Null every user reference column the table has; all else stays as it is.

    A user uuid names a user of the source environment, so even valid
    references are removed. Columns the table lacks are skipped, so tables
    with only one of the columns are scrubbed too. Column order and types
    are kept.
    """
    present = {c: df.schema[c].dataType for c in columns if c in df.columns}
    return df.withColumns({c: F.lit(None).cast(t) for c, t in present.items()})


def user_ref_counts(df: DataFrame, columns: Sequence[str] = USER_REF_COLUMNS) -> DataFrame:
    """Per environment: rows, rows with each reference, rows a scrub changes."""
    a, b = (F.col(c).isNotNull() for c in columns)
    return df.groupBy("project_id", "env").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(a).alias("with_created"),
        F.count_if(b).alias("with_updated"),
        F.count_if(a | b).alias("affected"),
    )


def matching_accounts(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """The target account (``account``) of every user reference (``ref``) that the pair's source may hold.

    Target users stand for themselves. A source user stands for the one target
    user with the same email. Emails compare trimmed and without letter case,
    and empty ones match nobody.
    """
    def side(name: str) -> DataFrame:
        at = pairs.select("project_id", F.col(f"{name}_env").alias("env"))
        email = F.lower(trimmed(F.col("email")))
        return join_small(users, at, ["project_id", "env"]).select(
            "project_id", normalize_uuid("id").alias("ref"), F.when(email != "", email).alias("email")).where("ref is not null")

    source, target = side("source"), side("target")
    own = target.select("project_id", "ref").distinct()
    strangers = source.join(own, ["project_id", "ref"], "left_anti").where("email is not null")
    # The least and the greatest account of an email are the same if there is just one.
    held = target.where("email is not null").groupBy("project_id", "email").agg(F.min("ref").alias("least"), F.max("ref").alias("greatest"))
    same = strangers.join(held, ["project_id", "email"]).groupBy("project_id", "ref").agg(
        F.min("least").alias("account"), F.max("greatest").alias("greatest")).where("account = greatest")
    return own.withColumn("account", F.col("ref")).unionByName(same.select("project_id", "ref", "account"))


def remap_user_refs(posts: DataFrame, accounts: DataFrame, columns: Sequence[str] = USER_REF_COLUMNS) -> DataFrame:
    """Posts whose user references name the matching accounts, or nobody where there is none. All else stays."""
    out = posts
    for c in columns:
        match = accounts.select("project_id", F.col("ref").alias("_ref"), F.col("account").alias("_account"))
        out = join_small(out.withColumn("_ref", normalize_uuid(c)), match, ["project_id", "_ref"], "left").withColumn(
            c, F.col("_account")).drop("_ref", "_account")
    return out.select(*posts.columns)
