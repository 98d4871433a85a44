"""Session defaults and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Settings every job relies on: UTC timestamps and runtime re-planning.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app_name: str = "tidemark", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the package defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin the settings the operators depend on for correct results."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, backups and staged tables.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session
    without one gets a fresh private folder, so tests can run anywhere.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="tidemark-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the work root, unique to this call."""
    return f"{work_root(spark).rstrip('/')}/{kind}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, kind: str = "frames") -> DataFrame:
    """Write a frame once to a new folder under the work root and read it back.

    This cuts lineage like a reliable checkpoint, but in one job: a
    checkpoint computes its input a second time to write it out, unless the
    input is cached first.
    """
    path = new_run_dir(df.sparkSession, kind)
    df.write.mode("error").parquet(path)
    # The schema is known, so no file has to be opened to find it.
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Independent steps that run side by side; each is one or more Spark jobs.
PARALLEL_STEPS = 6


def in_parallel(steps: Sequence[Callable[[], T]]) -> list[T]:
    """Results of independent steps, submitted together so that small jobs don't wait for each other."""
    with ThreadPoolExecutor(max_workers=PARALLEL_STEPS) as pool:
        return [f.result() for f in [pool.submit(step) for step in steps]]
