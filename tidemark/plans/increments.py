"""Incremental backups: what changed since a full backup, and restores of either state."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.joins import join_small
from tidemark.plans import promotion
from tidemark.plans.promotion import ENV, Backup
from tidemark.session import in_parallel, materialize
from tidemark.sources import sinks

# Copies of a row that one step of a restore writes out at a time.
COPIES_AT_ONCE = 4096


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Digests of rows that ``after`` has more (positive ``surplus``) or fewer copies of than ``before``, per environment.

    Rows shrink to a digest, and equal ones are added up, before anything is shuffled.
    """
    sides = [df.select(*ENV, sinks.row_digest(df).alias("digest"), F.lit(n).alias("n")) for df, n in ((after, 1), (before, -1))]
    return sides[0].unionByName(sides[1]).groupBy(*ENV, "digest").agg(F.sum("n").alias("surplus")).where("surplus != 0")


def _one_of_each(rows: DataFrame, changes: DataFrame, copies: Column) -> DataFrame:
    """One row per changed digest, with its number of copies."""
    marked = join_small(rows.withColumn("digest", sinks.row_digest(rows)), changes.select(*ENV, "digest", copies.alias("copies")),
                        [*ENV, "digest"])
    return marked.dropDuplicates([*ENV, "digest"]).select(*rows.columns, "copies")


def _written_out(rows: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` says, in blocks so that a row with very many stays cheap to hold."""
    size = F.lit(COPIES_AT_ONCE)
    blocks = rows.where("copies > 0").withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("copies") - 1) / size))))
    here = F.least(size, F.col("copies") - F.col("_block") * size)
    return blocks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), here))).drop("copies", "_block", "_copy")


def incremental_backup(spark: SparkSession, full: Backup, tables: Mapping[str, DataFrame], envs: DataFrame, dest: str) -> Backup:
    """Store what the environments' tables have gained and lost since the full backup, then a manifest.

    Each changed row is stored once with its number of copies. The full backup isn't touched.
    """
    def parts(name: str) -> dict[str, DataFrame]:
        before, after = full.tables(spark)[name], promotion.env_rows(tables[name], envs)
        changes = materialize(row_changes(before, after))
        return {f"{name}/added": _one_of_each(after, changes.where("surplus > 0"), F.col("surplus")),
                f"{name}/removed": _one_of_each(before, changes.where("surplus < 0"), -F.col("surplus"))}

    written = {}
    for tables_written in in_parallel([lambda n=n: sinks.write_tables(parts(n), dest) for n in tables]):
        written.update(tables_written)
    manifest = sinks.manifest(envs, {n: spark.read.parquet(p) for n, p in written.items()})
    sinks.write_table(manifest, f"{dest}/_manifest")
    sinks.write_marker(spark, f"{dest}/_INCREMENT.json", {"full": full.path, "parts": sorted(written)})
    return Backup(dest, spark.read.parquet(f"{dest}/_manifest"))


def _checked_parts(spark: SparkSession, increment: Backup, full: Backup) -> dict[str, DataFrame]:
    """The increment's parts, once it is known to be whole and to belong to the full backup."""
    marker = sinks.read_marker(spark, f"{increment.path}/_INCREMENT.json")
    if marker is None or marker["full"] != full.path:
        raise RuntimeError(f"no complete increment of {full.path} at {increment.path}")
    parts = {n: spark.read.parquet(f"{increment.path}/{n}") for n in marker["parts"]}
    found = sinks.manifest(increment.manifest, parts)
    if not promotion.multiset_mismatch(increment.manifest, found, ENV).isEmpty():
        raise RuntimeError(f"the increment at {increment.path} does not match its manifest")
    return parts


def restore_increment(spark: SparkSession, full: Backup, increment: Backup, dest: str) -> dict[str, DataFrame]:
    """Write the state that the increment recorded: the full backup without removed rows and with added ones."""
    if not promotion.verify_backup(spark, full).isEmpty():
        raise RuntimeError(f"backup at {full.path} does not match its manifest")
    parts, held = _checked_parts(spark, increment, full), full.tables(spark)

    def state(name: str) -> DataFrame:
        rows, removed = held[name], parts[f"{name}/removed"]
        columns = rows.columns
        gone = removed.select(*ENV, sinks.row_digest(removed.select(*columns)).alias("digest"), F.col("copies").alias("gone"))
        marked = join_small(rows.withColumn("digest", sinks.row_digest(rows)), materialize(gone), [*ENV, "digest"], "left")
        touched = marked.where("gone is not null")
        left = touched.groupBy(*ENV, "digest", "gone").agg(F.count(F.lit(1)).alias("had")).select(
            *ENV, "digest", (F.col("had") - F.col("gone")).alias("left"))
        some = removed.withColumn("digest", sinks.row_digest(removed.select(*columns))).join(left.where("left > 0"), [*ENV, "digest"])
        again = some.select(*columns, F.col("left").alias("copies")).unionByName(parts[f"{name}/added"].select(*columns, "copies"))
        return marked.where("gone is null").select(*columns).unionByName(_written_out(again).select(*columns))

    written = sinks.write_tables({n: state(n) for n in held}, dest)
    sinks.write_marker(spark, f"{dest}/_PUBLISHED.json", {"restored_from": [full.path, increment.path]})
    return {n: spark.read.schema(held[n].schema).parquet(p) for n, p in written.items()}


def back_up_change(spark: SparkSession, tables: Mapping[str, DataFrame], envs: DataFrame,
                   change: Callable[[dict[str, DataFrame]], dict[str, DataFrame]], dest: str) -> DataFrame:
    """Back the environments up, change them, store the increment, and restore both states to compare them.

    ``change`` takes the environments' tables and returns their new state.
    Returns per project and table the rows afterwards, those the increment
    records, and whether both restored states are exact.
    """
    envs = materialize(envs)
    given = {n: promotion.env_rows(df, envs) for n, df in tables.items()}
    full = promotion.backup_tables(spark, tables, envs, f"{dest}/full")
    new = sinks.write_tables(change(given), f"{dest}/changed")
    changed = {n: spark.read.schema(given[n].schema).parquet(p) for n, p in new.items()}
    increment = incremental_backup(spark, full, changed, envs, f"{dest}/increment")
    later = restore_increment(spark, full, increment, f"{dest}/restored/later")
    earlier = promotion.restore_backup(spark, full, f"{dest}/restored/earlier")

    def table(name: str) -> DataFrame:
        wrong = row_changes(changed[name], later[name]).unionByName(row_changes(given[name], earlier[name]))
        figures = [promotion.count_by(changed[name], ENV, "rows"), wrong.select(*ENV).distinct().withColumn("wrong", F.lit(True))]
        figures += [spark.read.parquet(f"{increment.path}/{name}/{part}").groupBy(*ENV).agg(F.sum("copies").alias(part))
                    for part in ("added", "removed")]
        out = reduce(lambda a, b: a.join(b, ENV, "left"), figures, envs.select(*ENV))
        return out.select("project_id", F.lit(name).alias("table_name"),
                          *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "added", "removed")],
                          F.col("wrong").isNull().alias("identical"))

    return reduce(DataFrame.unionByName, [table(n) for n in tables])
