"""Writing tables out: backups, exports, manifests and SQL text.

Every write goes to a folder that did not exist before (mode ``error``),
so no job ever overwrites a path that is being read. Manifests are written
last and are computed from the written copy, so a manifest vouches for
what is really on storage.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ENV = ["project_id", "env"]
JSON_OPTS = {"ignoreNullFields": "false"}


def row_json(df: DataFrame) -> Column:
    """A row's text form, nulls included, for sizes and checksums."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTS)


def row_digest(df: DataFrame) -> Column:
    """A digest of a row's values that is equal for equal rows only, times to the microsecond and nulls included."""
    exact = {**JSON_OPTS, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), exact), 256)


def table_fingerprint(df: DataFrame, keys: list[str] = ENV) -> DataFrame:
    """Rows, bytes and an order-free checksum per key group.

    The checksum is the sum of 64-bit row hashes as decimal(38,0), so it is
    the same for any order or partitioning of the same rows and combines
    map-side.
    """
    text = row_json(df)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.octet_length(text)).cast("long").alias("bytes"),
        F.sum(F.xxhash64(text).cast("decimal(38,0)")).cast("string").alias("checksum"),
    )


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("error").parquet(path)


# Tables written side by side; each write is its own Spark job.
WRITE_THREADS = 5


def write_tables(tables: Mapping[str, DataFrame], dest: str) -> dict[str, str]:
    """Write each table to ``dest/<name>``; returns the paths written.

    The writes are independent jobs, submitted from a small thread pool so
    the cluster works on all tables at once instead of one after another.
    """
    paths = {name: f"{dest}/{name}" for name in tables}
    with ThreadPoolExecutor(max_workers=max(1, min(WRITE_THREADS, len(paths)))) as pool:
        for f in [pool.submit(write_table, df, paths[name]) for name, df in tables.items()]:
            f.result()
    return paths


def manifest(envs: DataFrame, tables: Mapping[str, DataFrame], keys: list[str] = ENV) -> DataFrame:
    """One row per environment and table with rows, bytes and checksum; 0 rows when empty."""
    envs = envs.select(*keys).distinct()
    parts = []
    for name, df in tables.items():
        fp = envs.join(table_fingerprint(df, keys), keys, "left")
        parts.append(fp.select(
            *keys, F.lit(name).alias("table_name"),
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
            F.coalesce("checksum", F.lit("0")).alias("checksum"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_tables_at(spark: SparkSession, dest: str, names) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(f"{dest}/{n}") for n in names}


def write_marker(spark: SparkSession, path: str, payload: dict) -> None:
    """Write a small JSON marker file through Spark's file system layer.

    Markers are written last; their presence is what makes a folder count.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    out = fs.create(p, False)
    try:
        out.write(bytearray(json.dumps(payload, sort_keys=True, default=str).encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> dict | None:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        stream.close()
    return json.loads("\n".join(lines))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))
