"""Continuous versions of the load, queue and audit jobs.

Each job reads its table as a file stream, checkpoints to the shared work
folder and can be stopped and restarted at any point. Batch outputs are
written by ``foreachBatch`` under a folder keyed by the batch id with a
marker written last, so a batch replayed after a restart is skipped, never
counted twice. Results are read back from those folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.uuids import normalize_uuid
from tidemark.operators import loadlog, loads, requests
from tidemark.operators.compare import edit_time
from tidemark.operators.scrub import scrub_user_refs
from tidemark.operators.transfer import first_per_key
from tidemark.session import apply_defaults, materialize, new_run_dir
from tidemark.sources import sinks
from tidemark.sources.fleet import Fleet


def table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A fleet table read as a stream of its files; a batch takes all new ones unless ``files_per_batch`` limits it."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    # A glob lets the stream source take a dataset stored as one file as well as a folder of files.
    pattern = f"{root.rstrip('/')}/{{{name}.parquet}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def batch_writer(out: str, handle: Callable[[DataFrame, int, str], None]):
    """A ``foreachBatch`` function that runs each batch id once.

    ``handle`` writes the batch's output under the folder it is given; the
    marker that makes the folder count is written after it returns.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marker = f"{out}/batch={batch_id}/_DONE.json"
        if sinks.read_marker(spark, marker) is not None:
            return
        folder = f"{out}/batch={batch_id}/attempt-{uuid.uuid4().hex}"
        handle(batch, batch_id, folder)
        sinks.write_marker(spark, marker, {"path": folder})

    return run


def batch_outputs(spark: SparkSession, out: str, name: str, schema) -> DataFrame:
    """Union of one output of every completed batch, with its batch id."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    paths = []
    if fs.exists(path):
        for status in fs.listStatus(path):
            folder = status.getPath().toString()
            marker = sinks.read_marker(spark, f"{folder}/_DONE.json")
            if marker is not None:
                batch_id = int(folder.rsplit("batch=", 1)[1])
                paths.append((batch_id, f"{marker['path']}/{name}"))
    frames = [spark.read.schema(schema).parquet(p).withColumn("_batch", F.lit(b)) for b, p in paths
              if sinks.path_exists(spark, p)]
    if not frames:
        return spark.createDataFrame([], schema).withColumn("_batch", F.lit(0).cast("long"))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def batch_ids(spark: SparkSession, out: str, kind: str, marker: str) -> list[int]:
    """Numbers of the finished folders ``<kind>=<number>`` under ``out``: those with their marker."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{out}/{kind}=*/{marker}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(s.getPath().getParent().getName().removeprefix(f"{kind}=")) for s in found or [])


def run_available(query_builder, checkpoint: str) -> None:
    """Process everything that has arrived, then stop; restarts resume from the checkpoint."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def latest_per_key(updates: DataFrame, key: list[str]) -> DataFrame:
    """Each key's row from the newest batch that updated it."""
    w = Window.partitionBy(*key).orderBy(F.col("_batch").desc())
    return updates.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r", "_batch")


# Load errors.

def stream_load_errors(spark: SparkSession, lines: DataFrame, work: str) -> DataFrame:
    """Per-run error counts kept current as log lines arrive."""
    line = F.col("line")
    running = lines.groupBy(*loadlog.RUN_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(loadlog.is_error(line)).alias("errors"),
        F.count_if(loadlog.is_duplicate(line)).alias("duplicates"),
    )
    out = f"{work}/updates"

    def handle(batch: DataFrame, _batch_id: int, folder: str) -> None:
        batch.write.mode("error").parquet(f"{folder}/runs")

    run_available(running.writeStream.outputMode("update").foreachBatch(batch_writer(out, handle)), f"{work}/checkpoint")
    current = latest_per_key(batch_outputs(spark, out, "runs", running.schema), list(loadlog.RUN_KEY))
    return current.select(
        *loadlog.RUN_KEY, "lines", "errors", "duplicates",
        (F.col("errors") - F.col("duplicates")).alias("other"),
        loadlog.run_status(F.col("errors"), F.col("duplicates")).alias("status"),
    )


# Request queue.

def stream_request_queue(spark: SparkSession, reqs: DataFrame, registry: DataFrame, work: str) -> DataFrame:
    """Distinct requests with their copy counts and verdicts as requests arrive.

    The per-request state remembers every id seen, so a copy redelivered much
    later only raises the copy count.
    """
    normalized = normalize_requests_stream(reqs)
    out = f"{work}/updates"

    def handle(batch: DataFrame, _batch_id: int, folder: str) -> None:
        batch.write.mode("error").parquet(f"{folder}/requests")

    run_available(normalized.writeStream.outputMode("update").foreachBatch(batch_writer(out, handle)),
                  f"{work}/checkpoint")
    current = latest_per_key(batch_outputs(spark, out, "requests", normalized.schema), ["request_id"])
    return requests.judge_requests(current, registry).select(*requests.REQUEST_COLUMNS)


def normalize_requests_stream(reqs: DataFrame) -> DataFrame:
    return requests.normalize_requests(reqs)


# Tolerant load.

def stream_tolerant_load(spark: SparkSession, incoming: DataFrame, work: str,
                         target: loads.TargetDefinition = loads.TargetDefinition(), threshold: int = 0,
                         target_env: str = "prod") -> DataFrame:
    """Accepted rows and rejects appended as rows arrive; accepted keys live in the stream's state.

    One query judges every row and gives it a ``load_id``. A second one reads
    those rows and drops repeated keys of valid ones, so Spark's state store
    remembers every accepted key across batches and restarts; it appends the
    first row of each key to the target, as one of ``target_env`` with
    canonical uuids. What was judged but not accepted is a reject. Rejects are
    told by their ``load_id``, so none is written again after a restart.
    """
    judged = loads.judge_rows(incoming, target).withColumn("load_id", F.expr("uuid()"))
    run_available(judged.writeStream.format("parquet").option("path", f"{work}/judged"), f"{work}/checkpoint-judged")
    valid = spark.readStream.schema(judged.schema).parquet(f"{work}/judged").where("reason is null").drop("reason")
    accepted = valid.dropDuplicates(["project_id", *target.key]).withColumns(
        {"env": F.lit(target_env), **{c: normalize_uuid(c) for c in target.uuid_columns}})
    run_available(accepted.writeStream.format("parquet").option("path", f"{work}/target"), f"{work}/checkpoint-target")
    judged_rows = spark.read.schema(judged.schema).parquet(f"{work}/judged")
    target_rows = spark.read.schema(accepted.schema).parquet(f"{work}/target")
    rejects = judged_rows.join(target_rows.select("load_id"), "load_id", "left_anti").select(*judged.columns).withColumn(
        "reason", F.coalesce("reason", F.lit("duplicate_key")))
    if sinks.path_exists(spark, f"{work}/rejects"):
        known = spark.read.schema(rejects.schema).parquet(f"{work}/rejects").select("load_id")
        rejects = rejects.join(known, "load_id", "left_anti").select(*judged.columns)
    rejects.write.mode("append").parquet(f"{work}/rejects")
    counts = judged_rows.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("incoming"),
        F.count_if(F.col("reason") == "invalid_value").alias("invalid_value"),
        F.count_if(F.col("reason") == "null_violation").alias("null_violation"),
        F.count_if(F.col("reason").isNull()).alias("_valid"),
    ).join(target_rows.groupBy("project_id").agg(F.count(F.lit(1)).alias("accepted")), "project_id", "left")
    counts = counts.fillna(0, subset=["accepted"])
    return counts.select(
        "project_id", "incoming", "accepted", (F.col("_valid") - F.col("accepted")).alias("duplicate_key"),
        "invalid_value", "null_violation",
        ((F.col("null_violation") + F.col("invalid_value")) > threshold).alias("failed"),
    )


# Current posts.

POST_KEY = ["project_id", "env", "id"]


def latest_versions(versions: DataFrame) -> DataFrame:
    """The last edited version of every post, whole; among equal edit times the one with the greatest title.

    A first pass finds each post's last edit and title, and how many versions
    share them. Only those that do are compared whole.
    """
    rank = F.struct(edit_time().alias("edited"), "title")
    last = versions.select(*POST_KEY, rank.alias("_rank")).groupBy(*POST_KEY).agg(F.max("_rank").alias("_last"))
    held = versions.withColumn("_rank", rank).join(last, POST_KEY).where(F.col("_rank").eqNullSafe(F.col("_last")))
    return first_per_key(held.select(*versions.columns), POST_KEY)


def stream_current_posts(spark: SparkSession, versions: DataFrame, work: str) -> DataFrame:
    """Keep a current copy of all posts from versions that arrive repeated, late and out of order.

    Every batch leaves its latest versions. They are then merged with the copy
    of the run before, which is read as it was: the new copy has a folder of
    its own, and counts once the marker with its last batch is there. A run
    that stops at any point is made up for by the next one.
    """
    out = f"{work}/batches"

    def handle(batch: DataFrame, _batch_id: int, folder: str) -> None:
        latest_versions(materialize(batch)).write.mode("error").parquet(f"{folder}/versions")

    run_available(versions.writeStream.foreachBatch(batch_writer(out, handle)), f"{work}/checkpoint")
    copies = batch_ids(spark, f"{work}/current", "copy", "_CURRENT.json")
    before = sinks.read_marker(spark, f"{work}/current/copy={max(copies)}/_CURRENT.json") if copies else None
    arrived = [b for b in batch_ids(spark, out, "batch", "_DONE.json") if before is None or b > before["batch"]]
    if arrived:
        folders = [f"{sinks.read_marker(spark, f'{out}/batch={b}/_DONE.json')['path']}/versions" for b in arrived]
        folders += [] if before is None else [before["path"]]
        # Numbered after its last batch, so a copy never takes the place of another one.
        home = f"{work}/current/copy={max(arrived)}"
        path = f"{home}/attempt-{uuid.uuid4().hex}"
        latest_versions(spark.read.schema(versions.schema).parquet(*folders)).write.mode("error").parquet(path)
        before = {"batch": max(arrived), "path": path}
        sinks.write_marker(spark, f"{home}/_CURRENT.json", before)
    if before is None:
        return spark.createDataFrame([], versions.schema)
    return spark.read.schema(versions.schema).parquet(before["path"])


# Scrub while loading.

def stream_scrub_load(spark: SparkSession, rows: DataFrame, work: str) -> DataFrame:
    """Scrubbed rows appended to the target through the exactly-once file sink."""
    target = f"{work}/target"
    q = scrub_user_refs(rows).writeStream.format("parquet").option("path", target)
    run_available(q, f"{work}/checkpoint")
    return spark.read.schema(rows.schema).parquet(target)


# Dangling images.

def stream_dangling_refs(spark: SparkSession, translations: DataFrame, files: DataFrame, work: str) -> DataFrame:
    """Translation rows whose image names no file of their environment, flagged on arrival."""
    keys = files.select("project_id", "env", normalize_uuid(F.col("id")).alias("_key")).filter(
        F.col("_key").isNotNull()).distinct()
    arriving = translations.filter(F.col("image").isNotNull()).select(
        "project_id", "env", F.col("id").alias("row_id"), F.col("image").alias("value"),
        normalize_uuid(F.col("image")).alias("_key"))
    flagged = arriving.join(keys, ["project_id", "env", "_key"], "left_anti").select(
        "project_id", "env", F.lit("posts_translations").alias("table_name"), F.lit("image").alias("column_name"),
        "row_id", "value")
    target = f"{work}/target"
    run_available(flagged.writeStream.format("parquet").option("path", target), f"{work}/checkpoint")
    return spark.read.parquet(target)


# Jobs of (spark, root).

def _setup(spark: SparkSession, root: str, kind: str) -> tuple[Fleet, str]:
    apply_defaults(spark)
    return Fleet(spark, root), new_run_dir(spark, kind)


def stream_load_errors_job(spark: SparkSession, root: str) -> DataFrame:
    _, work = _setup(spark, root, "stream-load-errors")
    return stream_load_errors(spark, table_stream(spark, root, "load_log"), work)


def stream_request_queue_job(spark: SparkSession, root: str) -> DataFrame:
    f, work = _setup(spark, root, "stream-requests")
    return stream_request_queue(spark, table_stream(spark, root, "migration_requests"), f.registry, work)


def stream_tolerant_load_job(spark: SparkSession, root: str) -> DataFrame:
    _, work = _setup(spark, root, "stream-tolerant-load")
    staging = table_stream(spark, root, "cms_posts").filter(F.col("env") == "staging")
    return stream_tolerant_load(spark, staging, work)


def stream_current_posts_job(spark: SparkSession, root: str) -> DataFrame:
    """The title and edit time of every post's current version."""
    _, work = _setup(spark, root, "stream-current-posts")
    current = stream_current_posts(spark, table_stream(spark, root, "cms_posts"), work)
    return current.select(*POST_KEY, "title", edit_time().alias("edited"))


def stream_scrub_load_job(spark: SparkSession, root: str) -> DataFrame:
    _, work = _setup(spark, root, "stream-scrub")
    return stream_scrub_load(spark, table_stream(spark, root, "cms_posts"), work)


def stream_dangling_refs_job(spark: SparkSession, root: str) -> DataFrame:
    f, work = _setup(spark, root, "stream-dangling")
    return stream_dangling_refs(spark, table_stream(spark, root, "cms_post_translations"), f.files, work)
