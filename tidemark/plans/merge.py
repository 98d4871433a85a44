"""Merging the source's newer posts into a target that people go on editing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import compare, counts, transfer
from tidemark.operators.scrub import scrub_user_refs
from tidemark.plans import promotion
from tidemark.plans.selective import PROJECT, files_to_add
from tidemark.session import materialize
from tidemark.sources import sinks


def renumber_taken(incoming: DataFrame, held: DataFrame, above: DataFrame) -> DataFrame:
    """Incoming rows with ids that neither ``held`` nor another incoming row has.

    The first row of a free id keeps it. Others are numbered on from ``above``,
    each project's greatest id (``top``), without gaps: rows within their part
    of the table first, then the parts by their counts, so no task sees a
    whole project.
    """
    rows = materialize(incoming.withColumn("_n", F.monotonically_increasing_id()))
    first = rows.groupBy(*PROJECT, "id").agg(F.min("_n").alias("_first"))
    free = first.join(held.select(*PROJECT, "id").distinct(), [*PROJECT, "id"], "left_anti").select(F.col("_first").alias("_n"))
    kept = rows.join(free, "_n", "left_semi").select(*incoming.columns)
    # The upper bits of the number tell which task wrote the row.
    clashing = rows.join(free, "_n", "left_anti").withColumn("_part", F.shiftright("_n", 33))
    before = Window.partitionBy(*PROJECT).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = clashing.groupBy(*PROJECT, "_part").agg(F.count(F.lit(1)).alias("_rows")).withColumn(
        "_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    place = F.row_number().over(Window.partitionBy(*PROJECT, "_part").orderBy("_n"))
    numbered = clashing.withColumn("_place", place).join(parts, [*PROJECT, "_part"]).join(above, PROJECT)
    return kept.unionByName(numbered.withColumn("id", F.col("top") + F.col("_before") + F.col("_place")).select(*incoming.columns))


def merge_content(spark: SparkSession, pairs: DataFrame, tables: dict[str, DataFrame], dest: str) -> DataFrame:
    """Give each target the last edited version of every post of either side, with that version's translations.

    A post comes from the source if the target lacks it or the source's last
    edit is later. It replaces the target's rows of that id, loses its user
    references, and brings its translations and the files they show. All else
    in the target stays. The target is backed up first, and the new tables of
    all projects count once their marker is there. Returns each post's origin,
    its last edit and how many distinct translations it has there.
    """
    targets = materialize(pairs.select("project_id", F.col("target_env").alias("env")))
    promotion.backup_tables(spark, tables, targets, f"{dest}/backup")
    names = ("posts", "posts_translations", "sys_files")
    source = {n: transfer.as_target(transfer.side_rows(pairs, tables[n], "source", PROJECT)) for n in names}
    own = {n: transfer.side_rows(pairs, tables[n], "target", PROJECT).drop("_te") for n in names}

    newer = (F.col("held") == 0) | ((F.col("known") > 0) & (F.col("staging_edited") > F.col("prod_edited")))
    merged = materialize(compare.last_edits(pairs, tables["posts"]).select(
        *PROJECT, "id", F.when(newer, "staging").otherwise("prod").alias("origin"),
        F.when(newer, F.col("staging_edited")).otherwise(F.col("prod_edited")).alias("last_edit")))
    taken = merged.where("origin = 'staging'").select(*PROJECT, "id", "last_edit")
    latest = source["posts"].join(taken, [*PROJECT, "id"]).where(compare.edit_time().eqNullSafe(F.col("last_edit")))
    posts = scrub_user_refs(transfer.first_per_key(latest.select(*source["posts"].columns), [*PROJECT, "id"]))

    of_taken = taken.select(*PROJECT, F.col("id").alias("posts_id"))
    by_post, columns = [*PROJECT, "posts_id"], tables["posts_translations"].columns
    shown = materialize(source["posts_translations"].join(of_taken, by_post, "left_semi").select(*columns).distinct())
    staying = own["posts_translations"].join(of_taken, by_post, "left_anti").select(*columns)
    used = own["posts_translations"].select(*PROJECT, "id").unionByName(source["posts_translations"].select(*PROJECT, "id"))
    translations = renumber_taken(shown, staying, used.groupBy(*PROJECT).agg(F.max("id").alias("top")))
    files = transfer.first_per_key(files_to_add(shown, source["sys_files"], own["sys_files"]), [*PROJECT, "id"])

    after = {
        "posts": own["posts"].join(taken, [*PROJECT, "id"], "left_anti").select(*posts.columns).unionByName(posts),
        "posts_translations": staying.unionByName(translations),
        "sys_files": own["sys_files"].unionByName(files.select(*own["sys_files"].columns)),
    }
    written = sinks.write_tables(after, f"{dest}/tables")
    loaded = {n: spark.read.schema(after[n].schema).parquet(written[n]) for n in ("posts", "posts_translations")}
    sinks.write_table(counts.next_identity(targets, loaded), f"{dest}/tables/_identity")
    sinks.write_marker(spark, f"{dest}/tables/_PUBLISHED.json", {"mode": "merge"})

    kept = own["posts_translations"].join(of_taken, by_post, "left_anti").select(*columns)
    distinct = kept.select(*by_post, sinks.row_digest(kept).alias("row")).distinct().groupBy(*by_post).count().unionByName(
        shown.groupBy(*by_post).count()).withColumnRenamed("posts_id", "id")
    return merged.join(distinct, [*PROJECT, "id"], "left").select(
        *PROJECT, "id", "origin", "last_edit", F.coalesce("count", F.lit(0)).alias("translations"))
