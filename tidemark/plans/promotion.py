"""Backups, exports, restores and content promotions across the fleet.

Every function here writes: it takes a fresh destination folder, writes
tables there with ``mode('error')`` and writes the manifest last. Results
are computed from what was written, so a result row vouches for storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.joins import join_small, small_size
from tidemark.functions.uuids import normalize_uuid
from tidemark.operators.policy import protected_names
from tidemark.operators.transfer import content_load, replace_tables
from tidemark.session import materialize
from tidemark.sources import sinks
from tidemark.sources.fleet import STORED_TABLES, Fleet

ENV = ["project_id", "env"]


def env_rows(df: DataFrame, envs: DataFrame, size: int | None = None) -> DataFrame:
    """Rows of the given environments; the environment list is broadcast after a size check."""
    return join_small(df, envs.select(*ENV).distinct(), ENV, "left_semi", size=small_size(envs) if size is None else size)


@dataclass(frozen=True)
class Backup:
    path: str
    manifest: DataFrame

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        return sinks.read_tables_at(spark, self.path, STORED_TABLES)


def backup_tables(spark: SparkSession, tables: Mapping[str, DataFrame], envs: DataFrame, dest: str) -> Backup:
    """Copy every table of the environments, protected ones too, then the manifest.

    The manifest is computed from the written copy and written last, with a
    marker that names it; a backup without the marker does not exist.
    """
    # Rows lie sorted by environment, so one environment can be read back without the others.
    written = sinks.write_tables({n: env_rows(df, envs).sortWithinPartitions(*ENV) for n, df in tables.items()}, dest)
    copy = {n: spark.read.schema(tables[n].schema).parquet(p) for n, p in written.items()}
    manifest = sinks.manifest(envs, copy)
    sinks.write_table(manifest, f"{dest}/_manifest")
    sinks.write_marker(spark, f"{dest}/_BACKUP.json", {"tables": sorted(written)})
    return Backup(dest, spark.read.parquet(f"{dest}/_manifest"))


def backup_once(spark: SparkSession, tables: Mapping[str, DataFrame], envs: DataFrame, dest: str) -> Backup:
    """The complete backup under ``dest``, made now unless an earlier run finished it.

    Each attempt has a folder of its own and the marker names the one that was
    finished, so a run that stopped while copying can start again.
    """
    marker = f"{dest}/_CURRENT.json"
    done = sinks.read_marker(spark, marker)
    if done is not None:
        return Backup(done["path"], spark.read.parquet(f"{done['path']}/_manifest"))
    backup = backup_tables(spark, tables, envs, f"{dest}/attempt-{uuid.uuid4().hex}")
    sinks.write_marker(spark, marker, {"path": backup.path})
    return backup


def empty_backups(backup: Backup) -> DataFrame:
    """Environments whose backup holds no rows at all; their migration must not run."""
    return backup.manifest.groupBy(*ENV).agg(F.sum("rows").alias("rows")).filter(F.col("rows") == 0).select(*ENV)


def verify_backup(spark: SparkSession, backup: Backup) -> DataFrame:
    """Environments and tables where the stored copy disagrees with the manifest."""
    if sinks.read_marker(spark, f"{backup.path}/_BACKUP.json") is None:
        raise RuntimeError(f"no complete backup at {backup.path}")
    envs = backup.manifest.select(*ENV).distinct()
    current = sinks.manifest(envs, backup.tables(spark))
    keys = ENV + ["table_name"]
    joined = backup.manifest.alias("m").join(current.alias("c"), keys, "full_outer")
    same = F.col("m.rows").eqNullSafe(F.col("c.rows")) & F.col("m.checksum").eqNullSafe(F.col("c.checksum"))
    return joined.filter(~same).select(*keys)


def restore_backup(spark: SparkSession, backup: Backup, dest: str) -> dict[str, DataFrame]:
    """Write the backed-up tables as the environments' new state, after checking them."""
    bad = verify_backup(spark, backup)
    if not bad.isEmpty():
        raise RuntimeError(f"backup at {backup.path} does not match its manifest")
    written = sinks.write_tables(backup.tables(spark), dest)
    sinks.write_marker(spark, f"{dest}/_PUBLISHED.json", {"restored_from": backup.path})
    return {n: spark.read.parquet(p) for n, p in written.items()}


def export_tables(spark: SparkSession, tables: Mapping[str, DataFrame], envs: DataFrame, dest: str,
                  with_schema: bool) -> DataFrame:
    """Write the chosen tables of the environments and a manifest per environment and table."""
    written = sinks.write_tables({n: env_rows(df, envs) for n, df in tables.items()}, dest)
    copy = {n: spark.read.parquet(p) for n, p in written.items()}
    manifest = sinks.manifest(envs, copy).withColumn("with_schema", F.lit(with_schema))
    if with_schema:
        schemas = spark.createDataFrame([(n, copy[n].schema.json()) for n in copy], "table_name string, schema_json string")
        manifest = manifest.join(F.broadcast(schemas), "table_name", "left")
    sinks.write_table(manifest, f"{dest}/_manifest")
    sinks.write_marker(spark, f"{dest}/_EXPORT.json", {"tables": sorted(written), "with_schema": with_schema})
    return spark.read.parquet(f"{dest}/_manifest")


def export_content(spark: SparkSession, fleet: Fleet, envs: DataFrame, dest: str, mode: str = "full") -> DataFrame:
    """Export the unprotected stored tables: rows only (full) or with definitions (content)."""
    protected = set(protected_names(mode))
    tables = {n: df for n, df in fleet.stored_tables().items() if n not in protected}
    return export_tables(spark, tables, envs, dest, with_schema=(mode == "content"))


def empty_exports(manifest: DataFrame) -> DataFrame:
    return manifest.groupBy(*ENV).agg(F.sum("rows").alias("rows")).filter(F.col("rows") == 0).select(*ENV)


def export_protected(spark: SparkSession, fleet: Fleet, envs: DataFrame, dest: str) -> DataFrame:
    """Export the target's protected rows (users and settings) as the before image."""
    protected = set(protected_names("content"))
    tables = {n: df for n, df in fleet.stored_tables().items() if n in protected}
    return export_tables(spark, tables, envs, dest, with_schema=False)


def multiset_mismatch(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key groups whose rows differ between ``a`` and ``b``, multiplicities included."""
    b = b.select(*a.columns)
    diff = a.exceptAll(b).unionByName(b.exceptAll(a))
    return diff.select(*keys).distinct()


def protected_changes(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], keys: Sequence[str],
                      names: Sequence[str] = ("sys_users", "sys_settings")) -> DataFrame:
    """Key groups whose protected rows differ between before and after, as multisets."""
    keys = list(keys)
    parts = [multiset_mismatch(before[n], after[n], keys) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def changed_environments(copy: str, tables: Mapping[str, DataFrame], envs: DataFrame) -> DataFrame:
    """Environments whose rows differ from the copy written before, by count and checksum."""
    keys = [*ENV, "table_name"]
    written = {n: df.sparkSession.read.schema(df.schema).parquet(f"{copy}/{n}") for n, df in tables.items()}
    then = sinks.manifest(envs, written).select(*keys, "rows", "checksum")
    now = sinks.manifest(envs, tables).select(*keys, F.col("rows").alias("rows_now"), F.col("checksum").alias("checksum_now"))
    return then.join(now, keys).where("rows != rows_now or checksum != checksum_now").select(*ENV).distinct()


def publish(spark: SparkSession, staged: str, pairs: DataFrame, mode: str) -> None:
    """Make staged tables count for the listed pairs, and for no others. The marker comes last."""
    sinks.write_table(pairs, f"{staged}/_pairs")
    sinks.write_marker(spark, f"{staged}/_PUBLISHED.json", {"mode": mode})


@dataclass
class ContentPromotion:
    """A content-mode promotion of many pairs: tables, rejects and where they went."""

    pair_cols: list[str]
    tables: dict[str, DataFrame]
    rejects: DataFrame
    counts: DataFrame
    backup: Backup | None = None
    before: str | None = None
    staged: str | None = None


def content_promotion(spark: SparkSession, fleet: Fleet, pairs: DataFrame, pair_cols: Sequence[str],
                      work: str, threshold: int = 0, tolerant: bool = True) -> ContentPromotion:
    """Back up each target, keep its protected rows, replace the rest from the source.

    With ``tolerant`` rows are judged on the way in and the pair fails when
    null and invalid rejects exceed ``threshold``. Without it every source
    row loads, each id once. A pair also fails when its backup is empty or
    its staged users or settings differ from the before image. Failed pairs
    publish nothing.
    """
    pair_cols = list(pair_cols)
    pairs = materialize(pairs)
    targets = materialize(pairs.select("project_id", F.col("target_env").alias("env")).distinct())
    # A backup that a stopped run finished is kept: a new one could hold the changed state.
    backup = backup_once(spark, fleet.stored_tables(), targets, f"{work}/backup")
    work = f"{work}/attempt-{uuid.uuid4().hex}"
    export_protected(spark, fleet, targets, f"{work}/before")
    if tolerant:
        tables, rejects = content_load(pairs, fleet.stored_tables(), pair_cols)
    else:
        tables = replace_tables(pairs, fleet.stored_tables(), pair_cols)
        rejects = None
    reason = F.col("reason")
    if rejects is not None:
        per = rejects.groupBy(*pair_cols).agg(
            F.count(F.lit(1)).alias("rejects"),
            F.count_if(reason.isin("null_violation", "invalid_value")).alias("hard_rejects"),
        )
    else:
        per = pairs.select(*pair_cols).withColumn("rejects", F.lit(0)).withColumn("hard_rejects", F.lit(0))
    empty = empty_backups(backup).select("project_id", F.col("env").alias("target_env"), F.lit(True).alias("_empty"))
    counts = pairs.join(per, pair_cols, "left").join(empty, ["project_id", "target_env"], "left").select(
        *pair_cols, *[c for c in ("project_id", "source_env", "target_env") if c not in pair_cols],
        F.coalesce("rejects", F.lit(0)).alias("rejects"),
        (F.coalesce("hard_rejects", F.lit(0)) > threshold).alias("over_threshold"),
        F.coalesce("_empty", F.lit(False)).alias("empty_backup"),
    )
    counts = materialize(counts.withColumn("failed", F.col("over_threshold") | F.col("empty_backup")))
    going = counts.filter(~F.col("failed"))
    ok = going.select(*pair_cols)
    staged = f"{work}/staged"
    sinks.write_tables({n: join_small(df, ok, pair_cols, "left_semi") for n, df in tables.items()}, staged)
    if rejects is not None:
        sinks.write_table(rejects, f"{work}/rejects")
    owners = going.select(*pair_cols, *[c for c in ("project_id",) if c not in pair_cols], F.col("target_env").alias("env"))
    kept = {n: spark.read.parquet(f"{staged}/{n}") for n in protected_names("content") if n in tables}
    before = {n: spark.read.parquet(f"{work}/before/{n}").join(owners, ENV).select(*df.columns) for n, df in kept.items()}
    changed = protected_changes(before, kept, pair_cols).withColumn("_changed", F.lit(True))
    counts = materialize(counts.join(changed, pair_cols, "left").withColumn(
        "failed", F.col("failed") | F.coalesce("_changed", F.lit(False))).drop("_changed"))
    publish(spark, staged, counts.filter(~F.col("failed")).select(*pair_cols), "content")
    return ContentPromotion(pair_cols, tables, rejects, counts, backup, f"{work}/before", staged)


def working_images(translations: DataFrame, files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key group, translation rows whose normalized image names one of its files."""
    keys = list(keys)
    t = translations.groupBy(*keys, normalize_uuid(F.col("image")).alias("_u")).agg(F.count(F.lit(1)).alias("_n"))
    f = files.select(*keys, normalize_uuid(F.col("id")).alias("_u")).filter(F.col("_u").isNotNull()).distinct()
    return t.join(f, keys + ["_u"]).groupBy(*keys).agg(F.sum("_n").alias("working"))


def count_by(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_ids(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.countDistinct("id").alias(name))
