"""What a promotion would add to, change in or destroy of the target's content, without moving a row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.joins import join_small

# Columns that say where a row lies or who touched it, not what it holds.
NOT_CONTENT = ("project_id", "env", "user_created", "user_updated", "uploaded_by")
CONTENT_TABLES = ("posts", "posts_translations", "sys_files")


def _digest(values: Column) -> Column:
    """A digest of a set of texts or nulls that doesn't depend on their order."""
    return F.sha2(F.to_json(F.array_sort(values)), 256)


def _of_pairs(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows of the pairs' two environments, told apart by ``incoming``."""
    sides = pairs.select("project_id", F.explode(F.array(
        F.struct(F.col("source_env").alias("env"), F.lit(True).alias("incoming")),
        F.struct(F.col("target_env").alias("env"), F.lit(False).alias("incoming")))).alias("s")).select("project_id", "s.*")
    return join_small(df, sides, ["project_id", "env"])


def _table_diff(df: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
    """Keys of one table whose content differs between the two environments.

    Rows shrink to one hash per column before they are shuffled, and exact
    copies are added up on the way, so the texts themselves never move.
    """
    compared = sorted(c for c in df.columns if c not in (*NOT_CONTENT, "id"))
    key = ["project_id", "id", "incoming"]
    hashed = _of_pairs(df, pairs).select(*key, *[
        F.when(F.col(c).isNotNull(), F.md5(F.col(c).cast("string").cast("binary"))).alias(c) for c in compared])
    versions = hashed.groupBy(*key, *compared).agg(F.count(F.lit(1)).alias("copies"))
    # A null is a value of its own here, while a set of values leaves nulls out.
    shown = [F.coalesce(F.col(c), F.lit("null")).alias(c) for c in compared]
    row = F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("null")) for c in compared])
    sides = versions.select(*key, row.alias("_row"), *shown).groupBy(*key).agg(
        *[_digest(F.collect_set(c)).alias(c) for c in ("_row", *compared)])

    def side(incoming: bool, prefix: str) -> DataFrame:
        return sides.where(F.col("incoming") == incoming).select(
            "project_id", F.col("id").alias(f"{prefix}_id"), *[F.col(c).alias(f"{prefix}_{c}") for c in ("_row", *compared)])

    new, old = side(True, "new").withColumnRenamed("project_id", "new_project"), side(False, "old")
    both = new.join(old, (F.col("new_project") == F.col("project_id")) & F.col("new_id").eqNullSafe(F.col("old_id")), "full_outer")
    change = F.when(F.col("project_id").isNull(), "add").when(F.col("new_project").isNull(), "remove").when(
        F.col("new__row") != F.col("old__row"), "alter")
    differs = F.concat_ws(" ", *[F.when(F.col(f"new_{c}") != F.col(f"old_{c}"), F.lit(c)) for c in compared])
    return both.withColumn("change", change).where("change is not null").select(
        F.coalesce("project_id", "new_project").alias("project_id"), F.lit(name).alias("table_name"),
        F.coalesce("new_id", "old_id").cast("string").alias("row_id"), "change",
        F.when(F.col("change") == "alter", differs).alias("differs"))


def content_diff(pairs: DataFrame, tables: Mapping[str, DataFrame], names: Sequence[str] = CONTENT_TABLES) -> DataFrame:
    """Every post, translation and file that a promotion would add, alter or remove.

    An id's content is the set of its distinct rows, so copies don't matter but
    further versions do. ``differs`` names the columns whose sets of values differ.
    """
    return reduce(DataFrame.unionByName, [_table_diff(tables[n], pairs, n) for n in names])


def edit_time() -> Column:
    """When a post's row was last touched. A missing update doesn't count."""
    return F.greatest("date_created", "date_updated")


def last_edits(pairs: DataFrame, posts: DataFrame) -> DataFrame:
    """Per post id of either side, its last edit on both and how many rows each holds."""
    return _of_pairs(posts.select("project_id", "env", "id", edit_time().alias("edited")), pairs).groupBy("project_id", "id").agg(
        F.max(F.when(~F.col("incoming"), F.col("edited"))).alias("prod_edited"),
        F.max(F.when(F.col("incoming"), F.col("edited"))).alias("staging_edited"),
        F.count_if(~F.col("incoming")).alias("held"), F.count_if("incoming").alias("known"))


def lost_edits(pairs: DataFrame, posts: DataFrame) -> DataFrame:
    """Target posts edited after the source's copy, or unknown to the source: what a promotion would destroy."""
    last = last_edits(pairs, posts)
    lost = (F.col("known") == 0) | (F.col("prod_edited") > F.col("staging_edited"))
    return last.where((F.col("held") > 0) & lost).select("project_id", "id", "prod_edited", "staging_edited")


def assets_to_copy(pairs: DataFrame, files: DataFrame) -> DataFrame:
    """Stored files that the source's rows name and the target's storage lacks or may hold with other content."""
    asset = ["project_id", "storage", "filename_disk"]
    sides = _of_pairs(files.select(*asset, "env", "filesize"), pairs).groupBy(*asset).agg(
        F.count_if("incoming").alias("wanted"), F.count_if(~F.col("incoming")).alias("held"),
        F.count_if(F.col("incoming") & F.col("filesize").isNull()).alias("unsized"),
        F.collect_set(F.when(F.col("incoming"), F.col("filesize"))).alias("new_sizes"),
        F.collect_set(F.when(~F.col("incoming"), F.col("filesize"))).alias("old_sizes"))
    changed = (F.col("unsized") > 0) | (F.size(F.array_except("new_sizes", "old_sizes")) > 0)
    state = F.when(F.col("held") == 0, "missing").when(changed, "changed")
    return sides.where("wanted > 0").withColumn("state", state).where("state is not null").select(
        *asset, "state", F.array_max("new_sizes").alias("filesize"))
