"""The three migration modes, the request queue, its restart and its replay.

Requests run in batches, whatever their number and modes: every step joins the
request frame with the fleet's tables, so the work grows with the data, not with
a driver loop. A batch backs its targets up, decides per request, and stages the
new tables in a folder of its own. Commits of the ledger then publish them, each
target's tables at once. Tables that a migration leaves to the target are not
copied; they stay where they are.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemark.functions.joins import join_small, small_size
from tidemark.functions.uuids import normalize_uuid
from tidemark.operators import conform, transfer
from tidemark.operators.loads import judge_rows
from tidemark.operators.policy import SYSTEM_PREFIX, USER_REF_COLUMNS, protected_names
from tidemark.operators.requests import judge_requests, normalize_requests
from tidemark.operators.schema_diff import RELATION_ATTRS, _side, diff_pairs
from tidemark.operators.snapshots import FIELD_ATTRS, SchemaFrames, latest_snapshot, parsed_once
from tidemark.plans import promotion
from tidemark.plans.ledger import REWRITTEN, SUCCESS, Ledger
from tidemark.session import apply_defaults, in_parallel, materialize, new_run_dir, work_root
from tidemark.sources import sinks
from tidemark.sources.fleet import Fleet

KEY = ["request_id"]
REQUEST = ["request_id", "project_id", "source_env", "target_env", "mode", "allow_drop", "requested_at"]
LOADED_TABLES = ("posts", "posts_translations", "sys_files")
REJECT_SCHEMA = "request_id long, table_name string, id string, reason string, copies long, row string"


@dataclass(frozen=True)
class Environments:
    """What every environment holds at one moment: its tables and its current definition."""

    tables: dict[str, DataFrame]
    frames: SchemaFrames
    latest: DataFrame

    @classmethod
    def given(cls, fleet: Fleet) -> Environments:
        parsed = parsed_once(fleet.snapshots)
        latest = materialize(latest_snapshot(fleet.snapshots, parsed).select("project_id", "env", "snapshot_id"))
        # Migrations start from current definitions; older documents aren't taken apart.
        frames = SchemaFrames(fleet.snapshots, parsed.join(F.broadcast(latest.select("snapshot_id")), "snapshot_id", "left_semi"))
        return cls(fleet.stored_tables(), frames, latest)


def judged_requests(fleet: Fleet) -> DataFrame:
    return judge_requests(normalize_requests(fleet.requests), fleet.registry)


def accepted_requests(judged: DataFrame, mode: str | None = None) -> DataFrame:
    """Requests with verdict ok, of one mode or of all, each with its turn among those for the same target."""
    order = Window.partitionBy("project_id", "target_env").orderBy("requested_at", "request_id")
    ok = judged.where((F.col("verdict") == "ok") & (F.lit(mode is None) | (F.col("mode") == mode)))
    return ok.select(*REQUEST).withColumn("turn", F.row_number().over(order))


def _with_snapshots(reqs: DataFrame, latest: DataFrame) -> DataFrame:
    s = latest.select("project_id", F.col("env").alias("source_env"), F.col("snapshot_id").alias("source_snapshot"))
    t = latest.select("project_id", F.col("env").alias("target_env"), F.col("snapshot_id").alias("target_snapshot"))
    return reqs.join(s, ["project_id", "source_env"], "left").join(t, ["project_id", "target_env"], "left")


def schema_plan(now: Environments, pairs: DataFrame, size: int) -> DataFrame:
    """Per request of the schema and full modes: changes, withheld drops, cast failures and the status they lead to."""
    pairs = pairs.where("mode != 'content'")
    has_pair = F.col("source_snapshot").isNotNull() & F.col("target_snapshot").isNotNull()
    both = pairs.where(has_pair)
    diff = diff_pairs(now.frames, both, KEY)
    changes = diff.join(both.select(*KEY, "allow_drop"), KEY).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if((F.col("change") == "drop") & ~F.col("allow_drop")).alias("withheld"),
    )
    target_rows = transfer.side_rows(both, now.tables["posts"], "target", KEY, size).drop("_te")
    failures = conform.cast_failures(now.frames, both, target_rows, KEY, size=size).groupBy(*KEY).agg(F.sum("failing").alias("failing"))
    plan = pairs.join(changes, KEY, "left").join(failures, KEY, "left")
    status = (
        F.when(~has_pair, "failed").when(F.col("changes").isNull(), "unchanged")
        .when(F.col("failing") > 0, "failed").otherwise("applied")
    )
    return plan.select(*KEY, F.when(has_pair, F.coalesce("changes", F.lit(0))).alias("changes"),
                       F.when(has_pair, F.coalesce("withheld", F.lit(0))).alias("withheld"), status.alias("schema_status"))


def _load(pairs: DataFrame, size: int, name: str, df: DataFrame, rules: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """The new rows of one stored table for every request that rewrites it, and the rows left out.

    Schema mode conforms the target's own rows. The other modes take the
    source's, each id once; content mode also turns away rows without an id or
    with malformed references. Rows whose id occurs once, nearly all, are never
    shuffled; a first pass over the ids alone finds the others.
    """
    key, columns = [*KEY, "id"], df.columns
    own = F.col("mode") == "schema"
    pairs = pairs.select(*KEY, "mode", F.col("project_id").alias("_p"), F.when(own, F.col("target_env")).otherwise(
        F.col("source_env")).alias("_from"), F.col("target_env").alias("_te"))
    if rules is not None:
        forms = conform.column_forms(df.schema, F.col("_rules")).alias("_forms")
        pairs = materialize(pairs.join(rules, KEY, "left").select(*pairs.columns, forms))
    here = (F.col("project_id") == F.col("_p")) & (F.col("env") == F.col("_from"))
    sources = pairs.where(~own).select("_p", "_from").distinct()
    ids = join_small(df.select("project_id", "env", "id"), sources, here, "left_semi", size=size)
    repeated = materialize(ids.where("id is not null").groupBy("project_id", "env", "id").count().where("count > 1"))
    marks = repeated.select("project_id", "env", "id", F.lit(True).alias("_repeated"))
    marked = join_small(df, marks, ["project_id", "env", "id"], "left", size=small_size(repeated)).select(*columns, "_repeated")
    rows = judge_rows(join_small(marked, pairs, here, size=size).withColumn("env", F.col("_te")), transfer.TABLE_RULES[name])
    rows = rows.withColumn("reason", F.when(F.col("mode") == "content", F.col("reason")))
    special = F.col("reason").isNotNull() | (F.col("_repeated").isNotNull() & ~own)
    rest = [c for c in columns if c != "id"]
    # Exact copies are added up before the shuffle; then the least version of each id is loaded.
    versions = materialize(rows.where(special).groupBy(*key, *rest, "reason").agg(F.count(F.lit(1)).alias("copies")))
    version = F.struct(*rest)
    valid = versions.where("reason is null")
    chosen = valid.groupBy(*key).agg(F.min(version).alias("_row"))
    loaded = join_small(chosen.select(*key, "_row.*"), pairs, KEY, size=size)
    left = valid.join(chosen, key).withColumn("copies", F.col("copies") - version.eqNullSafe(F.col("_row")).cast("int"))
    rejects = versions.where("reason is not null").unionByName(
        left.where("copies > 0").drop("_row").withColumn("reason", F.lit("duplicate_key")))
    rejects = rejects.select(*KEY, F.lit(name).alias("table_name"), F.col("id").cast("string").alias("id"), "reason", "copies",
                             F.to_json(F.struct(*columns)).alias("row"))
    kept = [*columns, *KEY, "mode", *(["_forms"] if rules is not None else [])]
    out = rows.where(~special).select(*kept).unionByName(loaded.select(*kept))
    references = transfer.TABLE_RULES[name].uuid_columns
    out = out.withColumns({c: F.when(F.col("mode") == "content", normalize_uuid(c)).otherwise(F.col(c)) for c in references})
    if rules is not None:
        fixed = {"id", "project_id", "env"}
        out = out.select(*KEY, "mode", *[
            F.col(f.name) if f.name in fixed else conform.conformed_value(f.name, f.dataType, F.col("_forms"))
            for f in df.schema])
    if name == "posts":
        out = out.withColumns({c: F.when(F.col("mode") != "full", F.col(c)) for c in USER_REF_COLUMNS})
    return out.select(*KEY, *columns), rejects


def _rows_held(now: Environments, pairs: DataFrame, size: int) -> DataFrame:
    """Per environment that the requests name, the rows of each of its tables."""
    envs = pairs.select("project_id", F.explode(F.array("source_env", "target_env")).alias("env")).distinct()
    counts = [
        join_small(df.select("project_id", "env"), envs, ["project_id", "env"], "left_semi", size=2 * size)
        .groupBy("project_id", "env").count().withColumn("name", F.lit(name))
        for name, df in now.tables.items()
    ]
    return materialize(reduce(DataFrame.unionByName, counts).groupBy("project_id", "env").agg(
        F.sum("count").alias("total"),
        *[F.coalesce(F.sum(F.when(F.col("name") == name, F.col("count"))), F.lit(0)).alias(name) for name in now.tables]))


def _decide(now: Environments, pairs: DataFrame, size: int) -> DataFrame:
    """Each request with its plan, its target's row counts, and ``failed`` as far as known before the load."""
    held, planned = in_parallel([lambda: _rows_held(now, pairs, size), lambda: materialize(schema_plan(now, pairs, size))])
    exported = held.select("project_id", F.col("env").alias("source_env"),
                           (F.col("posts") + F.col("posts_translations")).alias("exported"))
    target = held.select("project_id", F.col("env").alias("target_env"), "total", "sys_users", "sys_settings", "sys_files")
    plan = pairs.join(planned, KEY, "left").join(exported, ["project_id", "source_env"], "left").join(
        target, ["project_id", "target_env"], "left")
    # An empty backup or export stops a migration; an unchanged schema needs neither.
    empty = F.coalesce("total", F.lit(0)) == 0
    changing = F.coalesce(F.col("schema_status") != "unchanged", F.lit(True))
    failed = (
        F.when(F.col("mode") == "schema", (F.col("schema_status") == "failed") | (changing & empty))
        .when(F.col("mode") == "full", (F.col("schema_status") == "failed") | empty | (F.coalesce("exported", F.lit(0)) == 0))
        .otherwise(empty)
    )
    return materialize(plan.withColumn("failed", failed))


def _images(now: Environments, going: DataFrame, staged: dict[str, DataFrame], size: int) -> DataFrame:
    """Per request, loaded image references that name a file the target has afterwards, and those that don't."""
    refs = staged["posts_translations"].where("image is not null").groupBy(*KEY, normalize_uuid("image").alias("uuid")).count()
    kept = transfer.side_rows(going.where("mode = 'full'"), now.tables["sys_files"].select("project_id", "env", "id"), "target", KEY, size)
    files = kept.select(*KEY, "id").unionByName(staged["sys_files"].select(*KEY, "id"))
    files = files.select(*KEY, normalize_uuid("id").alias("uuid")).where("uuid is not null").distinct().withColumn("found", F.lit(True))
    return refs.join(files, [*KEY, "uuid"], "left").groupBy(*KEY).agg(
        F.sum(F.when(F.col("found"), F.col("count"))).alias("working"),
        F.sum(F.when(F.col("found").isNull(), F.col("count"))).alias("dangling"))


def _definitions(frames: SchemaFrames, going: DataFrame) -> dict[str, DataFrame]:
    """The schemas that targets have once their migration succeeds, numbered by the negated request.

    The source's definition replaces the target's, but for system tables,
    content mode's protected tables, and what a withheld drop keeps. Relations
    to tables that are gone go with them.
    """
    done = going.where("source_snapshot is not null and target_snapshot is not null")
    content = F.col("mode") == "content"
    protected = F.when(content, F.col("collection").isin(*protected_names("content"))).otherwise(
        F.col("collection").startswith(SYSTEM_PREFIX))
    by = [*KEY, "project_id", "target_env", "mode", "allow_drop"]
    kinds = {"collections": (["collection"], []), "fields": (["collection", "field"], ["ordinal", *FIELD_ATTRS]),
             "relations": (["collection", "field"], list(RELATION_ATTRS))}
    out = {}
    for kind, (entry, attrs) in kinds.items():
        frame = getattr(frames, kind)
        source = _side(frame, done, by, "source_snapshot", [*entry, *attrs]).where(~protected)
        target = _side(frame, done, by, "target_snapshot", [*entry, *attrs])
        kept = target.where(protected | (~content & ~F.col("allow_drop"))).join(source.select(*KEY, *entry), [*KEY, *entry], "left_anti")
        out[kind] = source.unionByName(kept.select(*source.columns))
    before = _side(frames.collections, done, by, "target_snapshot", ["collection"]).select(*KEY, "collection")
    gone = before.join(out["collections"], [*KEY, "collection"], "left_anti").withColumnRenamed("collection", "related_collection")
    out["relations"] = out["relations"].join(gone, [*KEY, "related_collection"], "left_anti")
    return {kind: df.select((-F.col("request_id")).alias("snapshot_id"), "project_id", F.col("target_env").alias("env"),
                            *kinds[kind][0], *kinds[kind][1]) for kind, df in out.items()}


def run_batch(spark: SparkSession, now: Environments, reqs: DataFrame, dest: str, threshold: int = 0) -> None:
    """Judge every request on ``now`` and write what it would change: new tables, definitions, rejects, outcomes.

    Nothing here changes a target; a commit does. Content mode fails when rows
    without an id or with malformed values exceed ``threshold``.
    """
    pairs = materialize(_with_snapshots(reqs, now.latest))
    size, modes = small_size(pairs), {r.mode for r in pairs.select("mode").distinct().collect()}
    plan = _decide(now, pairs, size)
    content, not_failed = F.col("mode") == "content", ~F.col("failed")
    # Content mode is judged by its rejects, so it loads in any case.
    going = plan.where(content | (not_failed & ((F.col("mode") == "full") | (F.col("schema_status") == "applied"))))
    own = going.where("mode != 'schema'").select("project_id", F.col("target_env").alias("env")).distinct()
    guarded = {n: promotion.env_rows(now.tables[n], own, size) for n in ("sys_users", "sys_settings")}

    def stage(name: str) -> None:
        mine = going.where(F.col("mode").isin(*[m for m, names in REWRITTEN.items() if name in names]))
        rules = None
        if not name.startswith(SYSTEM_PREFIX):
            keep = (F.col("mode") == "schema") & ~F.col("allow_drop")
            rules = conform.definition_rules(now.frames, mine, KEY, name, keep)
        new, rejects = _load(mine, size, name, now.tables[name], rules)
        sinks.write_tables({name: new, f"rejects/{name}": rejects}, dest)

    names = [n for n in LOADED_TABLES if any(n in REWRITTEN[m] for m in modes)]
    definitions = {f"definitions/{kind}": df for kind, df in _definitions(now.frames, going).items()}
    # Users and settings are exported as they are before the migration, which has to leave them alone.
    in_parallel([*[lambda n=n: stage(n) for n in names], lambda: sinks.write_tables(guarded, f"{dest}/before"),
                 lambda: sinks.write_tables(definitions, dest)])
    new_row = {n: StructType([StructField("request_id", LongType()), *now.tables[n].schema]) for n in LOADED_TABLES}
    staged = {n: spark.read.schema(new_row[n]).parquet(f"{dest}/{n}") if n in names else spark.createDataFrame([], new_row[n])
              for n in LOADED_TABLES}
    rejected = spark.read.schema(REJECT_SCHEMA).parquet(*[f"{dest}/rejects/{n}" for n in names])
    refused = rejected.groupBy(*KEY).agg(
        F.sum("copies").alias("rejects"), F.sum(F.when(F.col("reason") != "duplicate_key", F.col("copies"))).alias("refused"))
    counts = [df.groupBy(*KEY).agg(F.count(F.lit(1)).alias(n), *([F.max("id").alias(f"last_{n}")] if n in ("posts", "posts_translations") else []))
              for n, df in staged.items()]
    out = reduce(lambda a, b: a.join(b, KEY, "left"), [plan.withColumnRenamed("sys_files", "own_files"), *counts, refused, _images(now, going, staged, size)])
    # Users and settings have to be what they were when the migration began.
    changed = promotion.changed_environments(f"{dest}/before", guarded, own).select(
        "project_id", F.col("env").alias("target_env"), F.lit(True).alias("changed"))
    out = out.join(changed, ["project_id", "target_env"], "left")
    failed = F.col("failed") | F.coalesce("changed", F.lit(False)) | (content & (F.coalesce("refused", F.lit(0)) > threshold))
    status = F.when(failed, "failed").when(F.col("mode") == "schema", F.col("schema_status")).otherwise("done")
    shown = content | ((F.col("mode") == "full") & ~failed)

    def figure(c):
        return F.when(shown, F.coalesce(c, F.lit(0))).cast("long")

    outcomes = out.select(
        *REQUEST, "turn", status.alias("status"), F.col("changes").cast("long").alias("changes"),
        F.col("withheld").cast("long").alias("withheld"), figure("posts").alias("posts"),
        figure("posts_translations").alias("translations"), figure("sys_users").alias("users"),
        figure("sys_settings").alias("settings"), figure(F.when(content, F.col("sys_files")).otherwise(F.col("own_files"))).alias("files"),
        figure("working").alias("working"), figure("dangling").alias("dangling"), figure("rejects").alias("rejects"),
        # New rows get ids above all loaded ones; the counters switch together with the tables.
        *[F.when(status.isin("applied", "done") & F.col(n).isNotNull(), F.coalesce(f"last_{n}", F.lit(0)) + 1).alias(f"next_{n}_id")
          for n in ("posts", "posts_translations")],
        "source_snapshot", "target_snapshot",
    )
    sinks.write_table(outcomes, f"{dest}/outcomes")


def batch_once(spark: SparkSession, now: Environments, reqs: DataFrame, work: str) -> str:
    """The folder of a finished batch under ``work``: that of an earlier run if there is one, else a new one."""
    marker = f"{work}/_BATCH.json"
    finished = sinks.read_marker(spark, marker)
    if finished is None:
        finished = {"path": f"{work}/attempt-{uuid.uuid4().hex}"}
        run_batch(spark, now, reqs, finished["path"])
        sinks.write_marker(spark, marker, finished)
    return finished["path"]


def _backup(spark: SparkSession, now: Environments, reqs: DataFrame, work: str) -> promotion.Backup:
    """Every target's tables before any change. A backup that a stopped run finished is kept."""
    targets = materialize(reqs.select("project_id", F.col("target_env").alias("env")).distinct())
    return promotion.backup_once(spark, now.tables, targets, f"{work}/backup")


def run_mode(spark: SparkSession, fleet: Fleet, mode: str, work: str) -> DataFrame:
    """Run all requests of one mode, each judged on the given tables, and publish them. Returns their outcomes."""
    return _published(spark, fleet, materialize(accepted_requests(judged_requests(fleet), mode)), work)


class StopRequested(RuntimeError):
    """Raised to stop a queue run between two commits, as a lost driver would."""


def _published(spark: SparkSession, fleet: Fleet, reqs: DataFrame, work: str, stop_after: int | None = None) -> DataFrame:
    """Compute one batch and commit it turn by turn, so that requests for one target take effect in their order."""
    now = Environments.given(fleet)
    _backup(spark, now, reqs, work)
    batch = batch_once(spark, now, reqs, work)
    ledger = Ledger(spark, f"{work}/ledger")
    turns = reqs.agg(F.max("turn")).first()[0] or 0
    for turn in range(len(ledger.commits()) + 1, turns + 1):
        ledger.commit(turn - 1, batch, turn)
        if turn == stop_after:
            raise StopRequested(f"stopped after {turn} commit(s)")
    return spark.read.parquet(f"{batch}/outcomes")


def run_queue(spark: SparkSession, fleet: Fleet, work: str, stop_after: int | None = None) -> DataFrame:
    """Judge every request, run the good ones, and record each outcome durably.

    A run over the same ``work`` folder goes on where a stopped one ended:
    its backup and staged tables are taken as they are, and what it published
    is not published again.
    """
    judged = materialize(judged_requests(fleet))
    outcomes = _published(spark, fleet, materialize(accepted_requests(judged)), work, stop_after)
    out = judged.join(outcomes.select(*KEY, "status"), KEY, "left")
    status = F.when(F.col("verdict") != "ok", "rejected").otherwise(F.col("status"))
    return out.select("request_id", "project_id", "mode", "verdict", status.alias("status"))


def next_wave(pending: DataFrame) -> DataFrame:
    """Requests that no earlier pending one stands in the way of.

    A request waits for earlier ones that write its source or its target, or
    that still have to read its target. Only the first writer and reader of
    each environment matter, so the work is linear in the queue.
    """
    place = F.struct("requested_at", "request_id")
    writers = pending.groupBy("project_id", F.col("target_env").alias("env")).agg(F.min(place).alias("writer"))
    readers = pending.groupBy("project_id", F.col("source_env").alias("env")).agg(F.min(place).alias("reader"))
    of_source = writers.select("project_id", F.col("env").alias("source_env"), F.col("writer").alias("source_writer"))
    of_target = writers.select("project_id", F.col("env").alias("target_env"), "writer")
    reads = readers.select("project_id", F.col("env").alias("target_env"), "reader")
    out = pending.join(of_source, ["project_id", "source_env"], "left").join(of_target, ["project_id", "target_env"]).join(
        reads, ["project_id", "target_env"], "left")
    free = reduce(lambda a, b: a & b, [F.coalesce(place <= F.col(c), F.lit(True)) for c in ("source_writer", "writer", "reader")])
    return out.where(free).select(*pending.columns)


def _after(now: Environments, batch: str) -> Environments:
    """All environments' definitions once a batch is committed."""
    spark = now.latest.sparkSession
    frames = object.__new__(SchemaFrames)
    frames.parsed = now.frames.parsed
    kinds = ("collections", "fields", "relations")
    done = spark.read.parquet(f"{batch}/outcomes").where(
        "status in ('applied', 'done') and source_snapshot is not null and target_snapshot is not null")
    moved = done.select("project_id", F.col("target_env").alias("env"), (-F.col("request_id")).alias("snapshot_id"))

    def grown(kind: str) -> DataFrame:
        old = getattr(now.frames, kind)
        return materialize(old.unionByName(spark.read.schema(old.schema).parquet(f"{batch}/definitions/{kind}")))

    *new, latest = in_parallel([*[lambda k=k: grown(k) for k in kinds], lambda: materialize(
        now.latest.join(F.broadcast(moved), ["project_id", "env"], "left_anti").unionByName(moved))])
    for kind, frame in zip(kinds, new, strict=True):
        setattr(frames, kind, frame)
    return Environments(now.tables, frames, latest)


def queue_waves(pending: DataFrame) -> list[DataFrame]:
    """All waves of a queue in their order, numbered as turns. What a migration comes to doesn't change them."""
    waves = []
    while not pending.isEmpty():
        waves.append(materialize(next_wave(pending).withColumn("turn", F.lit(len(waves)))))
        pending = materialize(pending.join(waves[-1], KEY, "left_anti"))
    return waves


def _kept_for_later(given: dict[str, DataFrame], waves: list[DataFrame]) -> dict[str, DataFrame]:
    """The given rows that waves after the first can read, stored by the last wave that names their environment.

    Later waves are short, so they would otherwise read the whole fleet for a few environments.
    """
    spark, env = waves[0].sparkSession, ["project_id", "env"]
    named = reduce(DataFrame.unionByName, waves).select("project_id", "turn", F.explode(F.array("source_env", "target_env")).alias("env"))
    last = materialize(named.groupBy(*env).agg(F.max("turn").alias("_last")).where("_last > 0"))
    size, dest = small_size(last), new_run_dir(spark, "later")

    def keep(name: str, df: DataFrame) -> DataFrame:
        rows = join_small(df, last, env, size=size).select(*df.columns, "_last")
        rows.write.mode("error").partitionBy("_last").parquet(f"{dest}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{dest}/{name}")

    return dict(zip(given, in_parallel([lambda n=n, df=df: keep(n, df) for n, df in given.items()]), strict=True))


def replay_queue(spark: SparkSession, fleet: Fleet, work: str) -> Ledger:
    """Run the queue in order, each migration on what earlier ones left.

    Requests that don't depend on each other run together in a wave, so there
    are as many waves as the longest chain of dependent requests. Each wave is
    one commit; a restarted run takes finished waves as they are.
    """
    requests = materialize(accepted_requests(judged_requests(fleet)))
    now, waves = in_parallel([lambda: Environments.given(fleet), lambda: queue_waves(requests)])
    given = dict(now.tables)
    _backup(spark, now, requests, work)
    ledger = Ledger(spark, f"{work}/ledger")
    committed = len(ledger.commits())
    later = _kept_for_later(given, waves) if len(waves) > max(committed, 1) else {}
    for wave, ready in enumerate(waves):
        if wave >= committed:
            tables = given
            if wave:
                envs = ready.select("project_id", F.explode(F.array("source_env", "target_env")).alias("env"))
                still = {n: df.where(F.col("_last") >= wave).select(*given[n].columns) for n, df in later.items()}
                tables = ledger.current_tables(still, envs)
            batch = batch_once(spark, replace(now, tables=tables), ready, f"{work}/wave-{wave}")
            ledger.commit(wave, batch, wave)
        if wave + 1 < len(waves):
            now = _after(now, ledger.commits()[wave]["batch"])
    return ledger


def typed_table(frames: SchemaFrames, snapshot_id: int, name: str, rows: DataFrame) -> DataFrame:
    """One environment's rows of a table with the columns, order and types that its definition declares.

    All environments share a table's folder, so stored columns have the fleet's
    types; their values already fit the declared ones.
    """
    declared = frames.fields.where((F.col("snapshot_id") == snapshot_id) & (F.col("collection") == name)).orderBy("ordinal")
    spec = [(f.field, conform.spark_type(f.data_type, f.numeric_precision, f.numeric_scale), f.default_value)
            for f in declared.collect()]
    return conform.conform(rows, spec, [])


def stale_targets(judged: DataFrame, records: DataFrame, as_of=None) -> DataFrame:
    """Per target with a good request, when its last successful promotion was requested and how long ago.

    ``as_of`` is a timestamp, by default that of the newest request; later
    requests don't count.
    """
    newest = judged.agg(F.max("requested_at")).first()[0] if as_of is None else as_of
    moment = F.lit(newest).cast("timestamp")
    asked = judged.where((F.col("verdict") == "ok") & (F.col("requested_at") <= moment))
    success = F.when(F.col("status").isin(*SUCCESS), F.col("requested_at"))
    last = asked.join(records.select(*KEY, "status"), KEY, "left").groupBy("project_id", F.col("target_env").alias("env")).agg(
        F.max(success).alias("last_success"))
    age = F.floor((F.unix_micros(moment) - F.unix_micros("last_success")) / 1_000_000).cast("long")
    return last.select("project_id", "env", "last_success", age.alias("age_seconds"))


# Jobs of (spark, root).

def _fleet(spark: SparkSession, root: str) -> Fleet:
    apply_defaults(spark)
    work_root(spark)
    return Fleet(spark, root)


def migrate_schema_job(spark: SparkSession, root: str) -> DataFrame:
    """Schema mode for every request that asks for it: changes to the target's schema, and drops held back."""
    out = run_mode(spark, _fleet(spark, root), "schema", new_run_dir(spark, "schema"))
    return out.select("request_id", "project_id", "source_env", "target_env", "status", "changes", "withheld")


def migrate_full_job(spark: SparkSession, root: str) -> DataFrame:
    """Full mode for every request that asks for it: what the target holds afterwards."""
    out = run_mode(spark, _fleet(spark, root), "full", new_run_dir(spark, "full"))
    return out.select("request_id", "project_id", "status", "posts", "translations", "users", "settings", "files",
                      "working", "dangling")


def migrate_content_job(spark: SparkSession, root: str) -> DataFrame:
    """Content mode for every request that asks for it: kept, loaded and rejected rows."""
    out = run_mode(spark, _fleet(spark, root), "content", new_run_dir(spark, "content"))
    return out.select("request_id", "project_id", "status", "users", "settings", "files", "working", "rejects")


def run_migration_queue_job(spark: SparkSession, root: str) -> DataFrame:
    return run_queue(spark, _fleet(spark, root), new_run_dir(spark, "queue"))


def resume_migration_job(spark: SparkSession, root: str, stop_after: int = 1) -> DataFrame:
    """Stop a queue run after ``stop_after`` commits, then restart it on the same folder."""
    f = _fleet(spark, root)
    work = new_run_dir(spark, "queue")
    try:
        run_queue(spark, f, work, stop_after=stop_after)
    except StopRequested:
        pass
    return run_queue(spark, f, work)


def replay_queue_job(spark: SparkSession, root: str) -> DataFrame:
    """Every environment's tables after the whole queue ran in order: rows, and the request that last wrote them."""
    from tidemark.operators.counts import table_row_counts

    f = _fleet(spark, root)
    ledger = replay_queue(spark, f, new_run_dir(spark, "replay"))
    rows = table_row_counts(f.registry, ledger.current_tables(f.stored_tables()))
    versions = ledger.versions()
    if versions is None:
        return rows.withColumn("request_id", F.lit(None).cast("long"))
    return rows.join(versions.drop("batch"), ["project_id", "env", "table_name"], "left")


def stale_targets_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the queue, then read from its records how long ago each target last had a successful promotion."""
    f = _fleet(spark, root)
    work = new_run_dir(spark, "queue")
    run_queue(spark, f, work)
    records = Ledger(spark, f"{work}/ledger").records()
    judged = materialize(judged_requests(f))
    return stale_targets(judged, judged.select(*KEY, F.lit(None).cast("string").alias("status")) if records is None else records)


def promotion_readiness_job(spark: SparkSession, root: str) -> DataFrame:
    """One go/no-go line per project for promoting staging to prod."""
    from tidemark.operators import loads, refs, requests, schema_diff

    f = _fleet(spark, root)
    pairs = transfer.registry_pairs(f.registry).select("project_id")
    summary = schema_diff.diff_summary(f.snapshots).select("project_id", F.col("total").alias("schema_changes"))
    casts = conform.apply_schema(f.snapshots, f.posts).groupBy("project_id").agg(F.sum("failing").alias("cast_failures"))
    tl = loads.tolerant_load_counts(f.posts.filter(F.col("env") == "staging")).select(
        "project_id", (F.col("null_violation") + F.col("invalid_value")).alias("rejects"))
    authors = refs.missing_authors(f.posts, f.users).groupBy("project_id").agg(F.count(F.lit(1)).alias("missing_authors"))
    broken = refs.full_mode_broken_images(f.translations, f.files).select(
        "project_id", (F.col("dangling") + F.col("malformed")).alias("broken_images"))
    conflicts = requests.env_location_conflicts(f.registry).filter(
        (F.col("env_a") == "prod") & (F.col("env_b") == "staging")).select("project_id", F.lit(True).alias("same_location"))
    out = pairs
    for part in (summary, casts, tl, authors, broken, conflicts):
        out = out.join(part, "project_id", "left")
    figures = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("cast_failures", "rejects", "missing_authors", "broken_images")}
    out = out.withColumns(figures).withColumn("same_location", F.coalesce("same_location", F.lit(False)))
    ready = (F.col("schema_changes").isNotNull() & (F.col("cast_failures") == 0) & (F.col("rejects") == 0)
             & ~F.col("same_location"))
    return out.select("project_id", F.col("schema_changes").cast("long").alias("schema_changes"), "cast_failures",
                      "rejects", "missing_authors", "broken_images", "same_location", ready.alias("ready"))
