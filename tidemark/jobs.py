"""Fleet jobs: each reads a fleet root and returns one result DataFrame.

Every job takes ``(spark, root)``, where ``root`` holds one Parquet dataset
per fleet table, and runs over every project and environment at once.
Jobs that publish tables write under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.joins import join_small
from tidemark.operators import counts, exports, loadlog, loads, refs, requests, schema_diff, scrub, snapshots
from tidemark.sources.fleet import Fleet
from tidemark.session import apply_defaults, materialize, work_root


def _fleet(spark: SparkSession, root: str) -> Fleet:
    apply_defaults(spark)
    work_root(spark)
    return Fleet(spark, root)


# Requests and registry.

def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return requests.validate_requests(f.requests, f.registry)


def env_location_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return requests.env_location_conflicts(_fleet(spark, root).registry)


# Load logs and export listings.

def classify_load_errors(spark: SparkSession, root: str) -> DataFrame:
    return loadlog.classify_load_errors(_fleet(spark, root).load_log)


def load_error_sample(spark: SparkSession, root: str) -> DataFrame:
    return loadlog.load_error_sample(_fleet(spark, root).load_log)


def constraint_violation_counts(spark: SparkSession, root: str) -> DataFrame:
    return loadlog.constraint_violation_counts(_fleet(spark, root).load_log)


def load_health_rollup(spark: SparkSession, root: str) -> DataFrame:
    return loadlog.load_health_rollup(_fleet(spark, root).load_log)


def export_manifest(spark: SparkSession, root: str) -> DataFrame:
    return exports.export_manifest(_fleet(spark, root).archive_listing)


def emptied_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tables that a past load cleared, and whether it filled them again."""
    f = _fleet(spark, root)
    return loadlog.emptied_tables(f.archive_listing, f.load_log)


# Counts and scans.

def read_tables(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return counts.table_row_counts(f.registry, counts.read_tables(f))


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return counts.row_counts(f.registry, f.users, f.settings, f.files)


def reset_identity(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return counts.next_identity(f.registry, {"posts": f.posts, "posts_translations": f.translations})


# References.

def normalize_uuid(spark: SparkSession, root: str) -> DataFrame:
    return refs.normalize_image(_fleet(spark, root).translations)


def uuid_format_profile(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return refs.uuid_format_profile(f.posts, f.translations, f.files)


def working_refs(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return refs.working_refs(f.translations, f.files)


def ref_breakdown(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return refs.ref_breakdown(f.translations, f.files)


def dangling_refs(spark: SparkSession, root: str) -> DataFrame:
    return refs.dangling_refs(_fleet(spark, root).stored_tables())


def full_mode_broken_images(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return refs.full_mode_broken_images(f.translations, f.files)


def missing_authors(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return refs.missing_authors(f.posts, f.users)


def approx_distinct_refs(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return refs.approx_distinct_refs(f.posts, f.translations)


# Scrubbing.

def scrub_user_refs(spark: SparkSession, root: str) -> DataFrame:
    """Write the scrubbed posts and return them; the rows that had a reference are counted on the way."""
    from pyspark.sql import Observation

    from tidemark.session import new_run_dir
    from tidemark.sources import sinks

    posts = _fleet(spark, root).posts
    seen = Observation("scrubbed")
    counted = posts.observe(seen, F.count_if(F.col("user_created").isNotNull() | F.col("user_updated").isNotNull())
                            .alias("affected"))
    dest = new_run_dir(spark, "scrubbed")
    scrub.scrub_user_refs(counted).write.mode("error").parquet(f"{dest}/posts")
    sinks.write_marker(spark, f"{dest}/_SCRUB.json", {"rows_with_reference": seen.get["affected"]})
    return spark.read.parquet(f"{dest}/posts")


def user_ref_counts(spark: SparkSession, root: str) -> DataFrame:
    return scrub.user_ref_counts(_fleet(spark, root).posts)


def remap_user_refs(spark: SparkSession, root: str) -> DataFrame:
    """Write staging's posts for prod with every author pointed at their account there; return the new references."""
    from tidemark.operators import transfer
    from tidemark.session import new_run_dir

    f = _fleet(spark, root)
    pairs = _pairs(f)
    incoming = transfer.side_rows(pairs, f.posts, "source", ["project_id"]).drop("_te")
    dest = new_run_dir(spark, "remapped")
    scrub.remap_user_refs(incoming, materialize(scrub.matching_accounts(pairs, f.users))).write.mode("error").parquet(dest)
    return spark.read.schema(f.posts.schema).parquet(dest).select("project_id", "id", "user_created", "user_updated")


# Loads.

def bulk_load(spark: SparkSession, root: str) -> DataFrame:
    """Write prod's posts with staging's appended to a new folder, then return that table."""
    from tidemark.session import new_run_dir

    dest = new_run_dir(spark, "bulk-load")
    loads.bulk_load(_fleet(spark, root).posts).write.mode("error").parquet(dest)
    return spark.read.parquet(dest)


def tolerant_load(spark: SparkSession, root: str) -> DataFrame:
    """Load staging's posts into an empty prod posts table: write accepted rows and rejects, count per project.

    The accepted rows of failing projects are written too, and marked by
    the counts; publishing them is the caller's decision.
    """
    from tidemark.session import new_run_dir
    from tidemark.sources import sinks

    incoming = _fleet(spark, root).posts.filter(F.col("env") == "staging")
    accepted, rejects = loads.tolerant_load(incoming)
    dest = new_run_dir(spark, "tolerant-load")
    sinks.write_tables({"accepted": accepted.withColumn("env", F.lit("prod")), "rejects": rejects}, dest)
    return loads.tolerant_load_counts(incoming)


def skip_duplicates(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.session import new_run_dir

    posts = _fleet(spark, root).posts
    incoming = posts.filter(F.col("env") == "staging")
    projects = incoming.select("project_id").distinct()
    existing = join_small(posts.filter(F.col("env") == "prod"), projects, "project_id", "left_semi")
    new_prod = loads.skip_duplicates(incoming.withColumn("env", F.lit("prod")), existing)
    new_prod.write.mode("error").parquet(new_run_dir(spark, "skip-duplicates"))
    return loads.skip_duplicates_counts(incoming, existing)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return loads.duplicate_keys(f.posts, "posts").unionByName(
        loads.duplicate_keys(f.translations, "posts_translations")
    )


# Snapshots and schemas.

def validate_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.validate_snapshots(_fleet(spark, root).snapshots)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.latest_snapshot(_fleet(spark, root).snapshots)


def snapshot_collections(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.snapshot_collections(snapshots.usable_documents(_fleet(spark, root).snapshots))


def snapshot_fields(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.snapshot_fields(snapshots.usable_documents(_fleet(spark, root).snapshots))


def snapshot_relations(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.snapshot_relations(snapshots.usable_documents(_fleet(spark, root).snapshots))


def snapshot_health(spark: SparkSession, root: str) -> DataFrame:
    f = _fleet(spark, root)
    return snapshots.snapshot_health(f.registry, f.snapshots)


def schema_diff_job(spark: SparkSession, root: str) -> DataFrame:
    return schema_diff.schema_diff(_fleet(spark, root).snapshots)


def diff_summary(spark: SparkSession, root: str) -> DataFrame:
    return schema_diff.diff_summary(_fleet(spark, root).snapshots)


def fleet_diff_summary(spark: SparkSession, root: str) -> DataFrame:
    return schema_diff.fleet_diff_summary(_fleet(spark, root).snapshots)


def snapshot_drift_history(spark: SparkSession, root: str) -> DataFrame:
    return schema_diff.snapshot_drift_history(_fleet(spark, root).snapshots)


def identical_schema_groups(spark: SparkSession, root: str) -> DataFrame:
    return schema_diff.identical_schema_groups(_fleet(spark, root).snapshots)


def apply_schema(spark: SparkSession, root: str, allow_drop: bool = False) -> DataFrame:
    """Conform prod's posts to staging's schema: per field the action and the values that cannot convert.

    Pairs without a failing value get their conformed rows written to a new
    folder (withheld columns kept); a pair with any failing value is left
    untouched.
    """
    from tidemark.operators import conform
    from tidemark.operators.schema_diff import FleetSchemas
    from tidemark.session import new_run_dir

    f = _fleet(spark, root)
    fleet = FleetSchemas(f.snapshots)
    key = ["project_id"]
    pairs = materialize(fleet.pairs.withColumn("target_env", F.lit("prod")))
    plan = materialize(conform.apply_schema_plan(fleet.frames, pairs, f.posts, key, allow_drop))
    failed = plan.where("failing > 0").select(*key).distinct()
    rules = conform.definition_rules(fleet.frames, pairs.join(failed, key, "left_anti"), key, "posts", F.lit(not allow_drop))
    forms = materialize(rules.select(*key, conform.column_forms(f.posts.schema, F.col("_rules")).alias("_forms")))
    rows = join_small(f.posts.where("env = 'prod'"), forms, key)
    conformed = rows.select(*[
        F.col(c.name) if c.name in ("id", "project_id", "env") else conform.conformed_value(c.name, c.dataType, F.col("_forms"))
        for c in f.posts.schema])
    conformed.write.mode("error").parquet(new_run_dir(spark, "conformed"))
    return plan.select("project_id", "field", "action", "failing")


def withheld_drops(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import conform

    f = _fleet(spark, root)
    return conform.withheld_drops(f.snapshots, f.posts, f.translations)


def classify_tables(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import scope

    return scope.classify_tables(_fleet(spark, root).snapshots)


def find_user_refs(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import scope

    return scope.find_user_refs(_fleet(spark, root).snapshots)


def reference_closure(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.operators import closure
    from tidemark.session import work_root

    work_root(spark)
    return closure.reference_closure(_fleet(spark, root).snapshots)


def load_order(spark: SparkSession, root: str) -> DataFrame:
    """The wave in which each collection loads when foreign-key checks stay on."""
    from tidemark.operators import load_order as order

    return order.load_order(_fleet(spark, root).snapshots)


def approx_body_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return counts.body_length_quantiles(_fleet(spark, root).posts)


# Promotions: these jobs write under the session's work folder.

def _pairs(f: Fleet) -> DataFrame:
    from tidemark.operators.transfer import registry_pairs
    from tidemark.session import work_root

    work_root(f.spark)
    return materialize(registry_pairs(f.registry))


def _envs(f: Fleet, env: str) -> DataFrame:
    return f.registry.filter(F.col("env") == env).select("project_id", "env")


def refresh_tables(spark: SparkSession, root: str) -> DataFrame:
    """Full-mode refresh of prod from staging, per project and stored table."""
    from tidemark.operators import conform, transfer
    from tidemark.operators.schema_diff import FleetSchemas
    from tidemark.plans.promotion import count_by
    from tidemark.session import new_run_dir
    from tidemark.sources import sinks

    f = _fleet(spark, root)
    pairs = _pairs(f)
    new = transfer.refresh_tables(pairs, f.stored_tables(), ["project_id"])
    # Prod keeps its own definition, so that is the form loaded rows take.
    schemas = FleetSchemas(f.snapshots)
    own = schemas.latest.join(pairs, "project_id").where(F.col("env") == F.col("target_env")).select(
        "project_id", F.col("snapshot_id").alias("source_snapshot"), F.col("snapshot_id").alias("target_snapshot"))
    loaded = {n: new[n] for n in transfer.exported_tables(new, "full")}
    new.update(conform.conform_loaded(loaded, schemas.frames, materialize(own), ["project_id"]))
    dest = new_run_dir(spark, "refresh")
    written = sinks.write_tables(new, dest)
    sinks.write_marker(spark, f"{dest}/_PUBLISHED.json", {"mode": "full"})
    parts = []
    for name, df in f.stored_tables().items():
        before = count_by(transfer.side_rows(pairs, df, "target", ["project_id"]), ["project_id"], "rows_before")
        after = count_by(spark.read.parquet(written[name]), ["project_id"], "rows_after")
        part = pairs.select("project_id").join(before, "project_id", "left").join(after, "project_id", "left")
        parts.append(part.select("project_id", F.lit(name).alias("table_name"),
                                 F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
                                 F.coalesce("rows_after", F.lit(0)).alias("rows_after")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replace_tables(spark: SparkSession, root: str) -> DataFrame:
    """Content-mode replace of prod from staging: the fate and row count of every table."""
    from tidemark.operators import conform, scope, transfer
    from tidemark.operators.policy import protected_names
    from tidemark.operators.schema_diff import FleetSchemas
    from tidemark.plans.promotion import count_by
    from tidemark.session import new_run_dir
    from tidemark.sources import sinks

    f = _fleet(spark, root)
    pairs = _pairs(f)
    fleet_schemas = FleetSchemas(f.snapshots)
    # Sides come from each environment's current snapshot; a side without one has only system tables.
    latest = fleet_schemas.latest
    snap = pairs.join(latest.filter(F.col("env") == "staging").select("project_id", F.col("snapshot_id").alias("source_snapshot")),
                      "project_id", "left").join(
        latest.filter(F.col("env") == "prod").select("project_id", F.col("snapshot_id").alias("target_snapshot")),
        "project_id", "left")
    fleet_schemas.pairs = snap
    src = scope.side_tables(fleet_schemas, "source_snapshot").withColumn("_s", F.lit(True))
    tgt = scope.side_tables(fleet_schemas, "target_snapshot").withColumn("_t", F.lit(True))
    both = src.join(tgt, ["project_id", "collection"], "full_outer")
    protected = list(protected_names("content"))
    action = (
        F.when(F.col("collection").isin(*protected), F.lit("kept"))
        .when(F.col("_s") & F.col("_t"), F.lit("replaced"))
        .when(F.col("_s"), F.lit("created"))
        .otherwise(F.lit("dropped"))
    )
    actions = both.select("project_id", F.col("collection").alias("table_name"), action.alias("action"))
    new = transfer.replace_tables(pairs, f.stored_tables(), ["project_id"])
    recreated = {n: new[n] for n in transfer.exported_tables(new, "content")}
    new.update(conform.conform_loaded(recreated, fleet_schemas.frames, materialize(snap), ["project_id"]))
    dest = new_run_dir(spark, "replace")
    # The new target keeps staging's relations; any relation left pointing at a dropped table goes too.
    dropped = actions.filter(F.col("action") == "dropped").select("project_id", F.col("table_name").alias("_dropped"))
    relations = fleet_schemas.frames.relations.join(
        snap.select("project_id", F.col("source_snapshot").alias("snapshot_id")), ["project_id", "snapshot_id"])
    relations = relations.join(dropped, (relations["project_id"] == dropped["project_id"])
                               & (relations["related_collection"] == dropped["_dropped"]), "left_anti")
    written = sinks.write_tables({**new, "_relations": relations}, dest)
    sinks.write_marker(spark, f"{dest}/_PUBLISHED.json", {"mode": "content"})
    counts = None
    for name in new:
        if name.startswith("_"):
            continue
        c = count_by(spark.read.parquet(written[name]), ["project_id"], "_rows").withColumn("table_name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    out = actions.join(counts, ["project_id", "table_name"], "left")
    stored = F.col("table_name").isin(*new.keys())
    rows_after = F.when(~stored, F.lit(None)).when(F.col("action") == "dropped", F.lit(0)).otherwise(
        F.coalesce("_rows", F.lit(0)))
    return out.select("project_id", "table_name", "action", rows_after.cast("long").alias("rows_after"))


def backup_tables(spark: SparkSession, root: str, target_env: str = "prod") -> DataFrame:
    from tidemark.plans import promotion
    from tidemark.session import new_run_dir

    f = _fleet(spark, root)
    backup = promotion.backup_tables(spark, f.stored_tables(), _envs(f, target_env), new_run_dir(spark, "backup"))
    return backup.manifest.select("project_id", "env", "table_name", "rows", "bytes", "checksum")


def restore_backup(spark: SparkSession, root: str, target_env: str = "prod") -> DataFrame:
    """Back up prod, replace its content, restore it, and compare with the original rows."""
    from tidemark.operators import transfer
    from tidemark.plans import promotion
    from tidemark.session import new_run_dir
    from tidemark.sources import sinks

    f = _fleet(spark, root)
    envs = _envs(f, target_env)
    work = new_run_dir(spark, "restore")
    backup = promotion.backup_tables(spark, f.stored_tables(), envs, f"{work}/backup")
    changed = transfer.replace_tables(_pairs(f), f.stored_tables(), ["project_id"])
    sinks.write_tables(changed, f"{work}/migrated")
    restored = promotion.restore_backup(spark, backup, f"{work}/restored")
    parts = []
    for name, df in f.stored_tables().items():
        original = promotion.env_rows(df, envs)
        mismatched = promotion.multiset_mismatch(original, restored[name], ["project_id"]).withColumn("_bad", F.lit(True))
        man = backup.manifest.filter(F.col("table_name") == name).select("project_id", F.col("rows").alias("backed_up"))
        got = promotion.count_by(restored[name], ["project_id"], "restored")
        part = man.join(got, "project_id", "left").join(mismatched, "project_id", "left")
        parts.append(part.select("project_id", F.lit(name).alias("table_name"), "backed_up",
                                 F.coalesce("restored", F.lit(0)).alias("restored"),
                                 F.coalesce(~F.col("_bad"), F.lit(True)).alias("identical")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_content(spark: SparkSession, root: str, source_env: str = "staging", mode: str = "full") -> DataFrame:
    from tidemark.plans import promotion
    from tidemark.session import new_run_dir

    f = _fleet(spark, root)
    manifest = promotion.export_content(spark, f, _envs(f, source_env), new_run_dir(spark, "export"), mode)
    return manifest.select("project_id", "table_name", "rows", "with_schema")


def export_protected(spark: SparkSession, root: str, target_env: str = "prod") -> DataFrame:
    from tidemark.plans import promotion
    from tidemark.session import new_run_dir

    f = _fleet(spark, root)
    manifest = promotion.export_protected(spark, f, _envs(f, target_env), new_run_dir(spark, "protected"))
    return manifest.select("project_id", "table_name", "rows")


def render_inserts(spark: SparkSession, root: str) -> DataFrame:
    from tidemark.session import new_run_dir
    from tidemark.sources import inserts

    statements = inserts.insert_statements(_fleet(spark, root).posts)
    inserts.write_statements(statements, new_run_dir(spark, "inserts"))
    return statements


def _content_promotion(spark: SparkSession, f: Fleet, tolerant: bool):
    from tidemark.plans import promotion
    from tidemark.session import new_run_dir

    return promotion.content_promotion(spark, f, _pairs(f), ["project_id"], new_run_dir(spark, "content"),
                                       tolerant=tolerant)


def validate_preserved(spark: SparkSession, root: str) -> DataFrame:
    """Migrate staging into prod in content mode, then compare prod's users and settings."""
    from tidemark.plans import promotion

    f = _fleet(spark, root)
    run = _content_promotion(spark, f, tolerant=True)
    published = run.counts.filter(~F.col("failed")).select("project_id")
    parts = {}
    for name in ("sys_users", "sys_settings"):
        before = spark.read.parquet(f"{run.before}/{name}")
        staged = spark.read.parquet(f"{run.staged}/{name}")
        # Failed pairs published nothing, so their target still holds the before rows.
        unpublished = before.join(published, "project_id", "left_anti")
        after = staged.unionByName(unpublished)
        bad = promotion.multiset_mismatch(before, after, ["project_id"]).withColumn("_bad", F.lit(True))
        parts[name] = (promotion.count_by(after, ["project_id"], "n"), bad)
    out = run.counts.select("project_id")
    for name, alias in (("sys_users", "users"), ("sys_settings", "settings")):
        n, bad = parts[name]
        out = out.join(n.withColumnRenamed("n", alias), "project_id", "left").join(
            bad.withColumnRenamed("_bad", f"_{alias}_bad"), "project_id", "left")
    users, settings = F.coalesce("users", F.lit(0)), F.coalesce("settings", F.lit(0))
    severity = F.when(users == 0, F.lit("critical")).when(settings == 0, F.lit("warning")).otherwise(F.lit("ok"))
    return out.select(
        "project_id", users.alias("users"), settings.alias("settings"),
        F.coalesce(~F.col("_users_bad"), F.lit(True)).alias("users_unchanged"),
        F.coalesce(~F.col("_settings_bad"), F.lit(True)).alias("settings_unchanged"),
        severity.alias("severity"),
    )


def migration_report(spark: SparkSession, root: str) -> DataFrame:
    """One summary per content migration of staging into prod, as if it completes."""
    from tidemark.plans import promotion

    f = _fleet(spark, root)
    run = _content_promotion(spark, f, tolerant=False)
    key = ["project_id"]
    t = run.tables
    out = run.counts.select("project_id")
    out = out.join(promotion.count_by(t["sys_users"], key, "users"), key, "left")
    out = out.join(promotion.count_by(t["sys_settings"], key, "settings"), key, "left")
    out = out.join(promotion.distinct_ids(t["sys_files"], key, "files"), key, "left")
    out = out.join(promotion.working_images(t["posts_translations"], t["sys_files"], key), key, "left")
    return out.select(
        "project_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("users", "settings", "files", "working")],
        F.lit(run.backup.path).alias("backup"),
    )


def dangling_ref_counts(spark: SparkSession, root: str) -> DataFrame:
    return refs.dangling_ref_counts(_fleet(spark, root).stored_tables())


def reject_reasons(spark: SparkSession, root: str) -> DataFrame:
    """What would keep rows of staging out of prod in a content migration, per project and table."""
    from tidemark.operators import transfer

    f = _fleet(spark, root)
    return transfer.reject_reasons(_pairs(f), f.stored_tables(), ["project_id"])


# Previews of a promotion.

def content_diff(spark: SparkSession, root: str) -> DataFrame:
    """Every post, translation and file that staging would add to, change in or remove from prod."""
    from tidemark.operators import compare

    f = _fleet(spark, root)
    return compare.content_diff(_pairs(f), f.stored_tables())


def lost_edits(spark: SparkSession, root: str) -> DataFrame:
    """Work on prod's posts that promoting staging would destroy."""
    from tidemark.operators import compare

    f = _fleet(spark, root)
    return compare.lost_edits(_pairs(f), f.posts)


def assets_to_copy(spark: SparkSession, root: str) -> DataFrame:
    """Stored files to copy from staging's storage to prod's after a content migration."""
    from tidemark.operators import compare

    f = _fleet(spark, root)
    return compare.assets_to_copy(_pairs(f), f.files)


# Partial promotions.

def selective_transfer(spark: SparkSession, root: str) -> DataFrame:
    """Move staging's published posts to prod with their translations and files."""
    from tidemark.plans import selective
    from tidemark.session import new_run_dir

    f = _fleet(spark, root)
    return selective.selective_transfer(spark, _pairs(f), f.stored_tables(), new_run_dir(spark, "selective"))


def restore_environment(spark: SparkSession, root: str, env_key: str | None = None) -> DataFrame:
    """Undo the refresh of one prod environment while all others keep theirs."""
    from tidemark.plans import selective
    from tidemark.session import new_run_dir

    f = _fleet(spark, root)
    return selective.undo_one_migration(spark, f.registry, f.stored_tables(), new_run_dir(spark, "undo"), env_key)


def merge_content(spark: SparkSession, root: str) -> DataFrame:
    """Bring staging's newer posts into prod and keep what was edited there since."""
    from tidemark.plans import merge
    from tidemark.session import new_run_dir

    f = _fleet(spark, root)
    return merge.merge_content(spark, _pairs(f), f.stored_tables(), new_run_dir(spark, "merge"))


def incremental_backup(spark: SparkSession, root: str) -> DataFrame:
    """Back up prod, scrub its posts' user references, and store only that change."""
    from tidemark.plans import increments
    from tidemark.session import new_run_dir

    def scrubbed(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {**tables, "posts": scrub.scrub_user_refs(tables["posts"])}

    f = _fleet(spark, root)
    return increments.back_up_change(spark, f.stored_tables(), _envs(f, "prod"), scrubbed, new_run_dir(spark, "increments"))
