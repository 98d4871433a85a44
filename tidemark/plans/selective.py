"""Promotions and restores of a part: chosen posts with what they need, or one environment alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.names import trimmed
from tidemark.functions.uuids import normalize_uuid
from tidemark.operators import transfer
from tidemark.operators.scrub import scrub_user_refs
from tidemark.plans import promotion
from tidemark.session import in_parallel, materialize
from tidemark.sources import sinks

PROJECT = ["project_id"]


def _once(rows: DataFrame) -> DataFrame:
    return materialize(transfer.first_per_key(transfer.as_target(rows), [*PROJECT, "id"]))


def files_to_add(shown: DataFrame, source_files: DataFrame, own_files: DataFrame) -> DataFrame:
    """The source's files that these translations show and the target lacks."""
    images = shown.select("project_id", normalize_uuid("image").alias("uuid")).where("uuid is not null").distinct()
    held = own_files.select("project_id", normalize_uuid("id").alias("uuid")).distinct()
    return source_files.withColumn("uuid", normalize_uuid("id")).join(images, [*PROJECT, "uuid"], "left_semi").join(
        held, [*PROJECT, "uuid"], "left_anti").select(*source_files.columns)


def selective_transfer(spark: SparkSession, pairs: DataFrame, tables: dict[str, DataFrame], dest: str,
                       chosen: Column | None = None) -> DataFrame:
    """Move the source's posts that meet ``chosen`` to the target, with their translations and the files these show.

    By default published posts move.

    Moved posts and translations replace the target's rows with the same id;
    files only fill gaps. Everything else in the target stays. It is backed up
    first, and the new tables of all projects count once their marker is there.
    Returns per project and table the ids added and replaced, and the rows afterwards.
    """
    if chosen is None:
        chosen = F.lower(trimmed(F.col("status"))) == "published"
    targets = materialize(pairs.select("project_id", F.col("target_env").alias("env")))
    promotion.backup_tables(spark, tables, targets, f"{dest}/backup")
    source = {n: transfer.side_rows(pairs, tables[n], "source", PROJECT) for n in ("posts", "posts_translations", "sys_files")}
    own = {n: transfer.side_rows(pairs, tables[n], "target", PROJECT).drop("_te") for n in source}
    posts = scrub_user_refs(_once(source["posts"].where(chosen)))
    ids = posts.select("project_id", F.col("id").alias("posts_id"))
    shown = materialize(source["posts_translations"].join(ids, [*PROJECT, "posts_id"], "left_semi").select(*source["posts_translations"].columns))
    files = files_to_add(shown, source["sys_files"], own["sys_files"])
    moved = {"posts": posts, "posts_translations": _once(shown), "sys_files": _once(files)}
    after = {n: own[n].join(moved[n].select(*PROJECT, "id"), [*PROJECT, "id"], "left_anti").select(*tables[n].columns)
             .unionByName(moved[n].select(*tables[n].columns)) for n in moved}
    written = sinks.write_tables(after, f"{dest}/tables")
    sinks.write_marker(spark, f"{dest}/tables/_PUBLISHED.json", {"mode": "selective"})

    def figures(name: str) -> DataFrame:
        known = own[name].select(*PROJECT, "id").distinct().withColumn("known", F.lit(True))
        counts = moved[name].join(known, [*PROJECT, "id"], "left").groupBy(*PROJECT).agg(
            F.count_if(F.col("known").isNull()).alias("added"), F.count_if("known").alias("replaced"))
        rows = promotion.count_by(spark.read.schema(tables[name].schema).parquet(written[name]), PROJECT, "rows_after")
        out = pairs.select(*PROJECT).join(counts, PROJECT, "left").join(rows, PROJECT, "left")
        return out.select("project_id", F.lit(name).alias("table_name"),
                          *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("added", "replaced", "rows_after")])

    return reduce(DataFrame.unionByName, [figures(n) for n in moved])


def restore_environment(spark: SparkSession, backup: promotion.Backup, project_id: int, env: str, dest: str) -> dict[str, DataFrame]:
    """One environment's tables from a backup of many, checked against the manifest.

    Backups are laid out by environment, so only that environment's part is read.
    """
    here = (F.col("project_id") == project_id) & (F.col("env") == env)
    stored = {n: df.where(here) for n, df in backup.tables(spark).items()}
    one = spark.createDataFrame([(project_id, env)], "project_id long, env string")
    found = {r.table_name: (r.rows, r.checksum) for r in sinks.manifest(one, stored).collect()}
    expected = {r.table_name: (r.rows, r.checksum) for r in backup.manifest.where(here).collect()}
    if found != expected:
        raise RuntimeError(f"the backup of project {project_id}, {env} does not match its manifest")
    written = sinks.write_tables(stored, dest)
    sinks.write_marker(spark, f"{dest}/_PUBLISHED.json", {"restored_from": backup.path})
    return {n: spark.read.schema(stored[n].schema).parquet(p) for n, p in written.items()}


def undo_one_migration(spark: SparkSession, registry: DataFrame, tables: dict[str, DataFrame], dest: str,
                       env_key: str | None = None, target_env: str = "prod") -> DataFrame:
    """Refresh every target from staging, then take one of them back to its backup.

    ``env_key`` names the environment, by default the first one. Returns the
    target's rows per project and table at the end, and for the restored one
    whether they are exactly those from before.
    """
    targets = materialize(registry.where(F.col("env") == target_env).select("env_key", "project_id", "env"))
    named = targets if env_key is None else targets.where(F.col("env_key") == env_key)
    chosen = named.orderBy("env_key").first()
    backup = promotion.backup_tables(spark, tables, targets.select("project_id", "env"), f"{dest}/backup")
    pairs = materialize(transfer.registry_pairs(registry, target_env=target_env))
    migrated = sinks.write_tables(transfer.refresh_tables(pairs, tables, PROJECT), f"{dest}/migrated")
    restored = {} if chosen is None else restore_environment(spark, backup, chosen.project_id, chosen.env, f"{dest}/restored")

    def table(name: str) -> DataFrame:
        given = backup.manifest.where(F.col("table_name") == name).select("project_id", F.col("rows").alias("given"))
        after = pairs.select(*PROJECT).join(promotion.count_by(spark.read.parquet(migrated[name]), PROJECT, "n"), PROJECT, "left")
        after = after.select("project_id", F.coalesce("n", F.lit(0)).alias("after"))
        here = F.col("project_id") == F.lit(chosen.project_id)
        original = tables[name].where(here & (F.col("env") == chosen.env))
        same = promotion.multiset_mismatch(original, restored[name], PROJECT).isEmpty()
        count = restored[name].count()
        return given.join(after, PROJECT, "left").select(
            "project_id", F.lit(name).alias("table_name"), here.alias("restored"),
            F.when(here, F.lit(count)).otherwise(F.coalesce("after", "given")).cast("long").alias("rows"),
            F.when(here, F.lit(same)).alias("identical"))

    if chosen is None:
        return spark.createDataFrame([], "project_id long, table_name string, restored boolean, rows long, identical boolean")
    return reduce(DataFrame.unionByName, in_parallel([lambda n=n: table(n) for n in tables]))
