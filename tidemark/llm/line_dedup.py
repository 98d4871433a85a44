"""Removal of lines that many documents share, against levelled sorted runs of line keys.

A corpus arrives in batches. Each batch merge-joins its line keys with the runs
that earlier batches left, drops those on which the runs have the last word, and
adds the others as a run of its own. Runs of one level are merged into one of the
next level once there are enough of them, so a batch meets few runs however many
came before. Everything is DataFrame functions; no text passes through Python.
"""

from __future__ import annotations

import string
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_run_dir

WHITE_SPACE = " \t\n\x0b\f\r"
# Shorter lines, and lines that fewer documents hold, always stay.
LEAST_POINTS = 20
LEAST_DOCUMENTS = 3
# Runs of one level that are merged into a run of the next.
FANOUT = 3
# One query's documents come in so many batches.
BATCHES = 4
# A key is common if it makes up more than one part in so many of all entries; there are fewer such keys than that.
COMMON = 10_000
KEY = ["key", "check"]


def line_text(line: Column) -> Column:
    """A line as it is compared: no white space around it, A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def lines_of(text: str = "text") -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def _hashed(rows: DataFrame, least_points: int) -> DataFrame:
    """Two hashes of each ``line`` that is long enough, in place of its text."""
    rows = rows.where(F.char_length("line") >= least_points)
    hashes = {"key": F.xxhash64("line"), "check": F.xxhash64(F.lit("check"), "line")}
    return rows.withColumns(hashes).drop("line")


class LineRuns:
    """Line keys of a growing corpus: how many documents hold each, and the largest id among them.

    A run is a table bucketed and sorted by key, so joining it shuffles only
    the new batch. The files lie in a folder of their own under the session's
    work folder; the catalog names them until ``close``.
    """

    def __init__(self, spark: SparkSession, least_points: int = LEAST_POINTS, least_documents: int = LEAST_DOCUMENTS,
                 fanout: int = FANOUT):
        self.spark, self.fanout = spark, fanout
        self.least_points, self.least_documents = least_points, least_documents
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = [[]]
        self.folder = new_run_dir(spark, "line-runs")

    def add(self, docs: DataFrame) -> None:
        """Add the lines of a batch (doc_id, text)."""
        # A line that a document repeats counts once.
        lines = docs.select("doc_id", F.explode(F.array_distinct(F.transform(lines_of(), line_text))).alias("line"))
        held = _hashed(lines, self.least_points).groupBy(*KEY).agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("holder"))
        for name in (name for level in self.levels for name in level):
            held = self._news(held, name)
        self.levels[0].append(self._write(held))
        self._compact()

    def _news(self, held: DataFrame, run: str) -> DataFrame:
        """Leave out entries that can't change a verdict: the run has more documents, and a larger id."""
        known = self.spark.table(run).where(F.col("documents") >= self.least_documents).hint("merge").alias("known")
        new = held.alias("new")
        covered = [F.col(f"new.{k}") == F.col(f"known.{k}") for k in KEY]
        covered += [F.col(f"known.{c}") >= F.col(f"new.{c}") for c in ("documents", "holder")]
        return new.join(known, reduce(Column.__and__, covered), "left_anti")

    def _write(self, entries: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (entries.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        return name

    def _merged(self, names: list[str]) -> DataFrame:
        # Read as plain files: a union of bucketed scans can miss that equal keys lie in several of them.
        schema = self.spark.table(names[0]).schema
        runs = reduce(DataFrame.unionByName, [self.spark.read.schema(schema).parquet(f"{self.folder}/{name}") for name in names])
        return runs.groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.max("holder").alias("holder"))

    def _compact(self) -> None:
        for depth, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                if depth + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[depth + 1].append(self._write(self._merged(level)))
                self._forget(level)
                self.levels[depth] = []

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def shared(self) -> DataFrame:
        """Keys that enough documents hold, written once: key, check, documents, holder."""
        names = [name for level in self.levels for name in level]
        path = f"{self.folder}/shared-{uuid.uuid4().hex}"
        self._merged(names).where(F.col("documents") >= self.least_documents).write.mode("error").parquet(path)
        return self.spark.read.parquet(path)

    def close(self) -> None:
        """Take the runs out of the catalog."""
        self._forget([name for level in self.levels for name in level])
        self.levels = [[]]


def _dropped_lines(docs: DataFrame, shared: DataFrame, least_points: int) -> DataFrame:
    """Per document, the numbers of the lines that go.

    Common keys are few by definition, so their verdicts go to every task; a
    line in a third of all documents is never gathered in one place.
    """
    entries = shared.agg(F.sum("documents")).first()[0] or 0
    is_common = F.col("documents") * COMMON > entries
    common = shared.where(is_common).select(*KEY, F.col("holder").alias("common_holder"), F.lit(True).alias("is_common"))
    rare = shared.where(~is_common).select(*KEY, "holder", F.lit(True).alias("is_shared"))
    lines = docs.select(*ROW, F.posexplode(F.transform(lines_of(), line_text)).alias("number", "line"))
    lines = _hashed(lines, least_points)
    lines = lines.join(F.broadcast(common), KEY, "left")
    lines = lines.where("is_common is null or not (common_holder <=> doc_id)")
    # Lines already judged need no second key; their row's hash spreads them.
    spread = F.when(F.col("is_common"), F.xxhash64(*ROW, "number")).otherwise(F.col("key"))
    lines = lines.withColumn("key", spread).join(rare, KEY, "left")
    goes = F.col("is_common") | (F.col("is_shared") & ~F.col("holder").eqNullSafe(F.col("doc_id")))
    return lines.where(goes).groupBy(*ROW).agg(F.array_sort(F.collect_set("number")).alias("dropped"))


ROW = ["doc_id", "text_key"]


def drop_shared_lines(docs: DataFrame, batches: int = BATCHES, least_points: int = LEAST_POINTS,
                      least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Drop every line that ``least_documents`` hold, but in the document with the largest id among them.

    Lines compare without white space around them and with A-Z lowered. Returns
    doc_id, the text that is left, n_lines before and n_dropped.

    A null or empty text is one empty line. Each row counts as a document; rows
    with equal ids keep or lose a line together, and a null id is smaller than
    any other. An empty table gives an empty result. Further columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    runs = LineRuns(spark, least_points, least_documents)
    # The largest ids come first, so later batches meet verdicts that hold.
    parts = [k / batches for k in range(1, batches)]
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", parts, 1000)).first()[0] or []), reverse=True)
    doc_id = F.col("doc_id")
    upper = [None, *cuts]
    for above, below in zip(upper, [*cuts, None], strict=True):
        batch = docs
        if above is not None:
            batch = batch.where(doc_id <= above if below is not None else (doc_id <= above) | doc_id.isNull())
        if below is not None:
            batch = batch.where(doc_id > below)
        runs.add(batch)
    shared = runs.shared()
    runs.close()
    text_key = F.xxhash64("text")
    keyed = docs.withColumn("text_key", text_key)
    dropped = _dropped_lines(keyed, shared, least_points).select(F.col("doc_id").alias("d"), F.col("text_key").alias("t"), "dropped")
    out = keyed.join(dropped, keyed["doc_id"].eqNullSafe(dropped["d"]) & (keyed["text_key"] == dropped["t"]), "left")
    lines = lines_of()
    edges = F.concat(F.array(F.lit(-1)), F.col("dropped"), F.array(F.size(lines)))
    # What lies between two dropped lines stays as a whole, so the work is one pass over the lines.
    kept = F.flatten(F.transform(F.sequence(F.lit(1), F.size(edges) - 1),
                                 lambda k: F.slice(F.col("lines"), F.get(F.col("edges"), k - 1) + 2,
                                                   F.get(F.col("edges"), k) - F.get(F.col("edges"), k - 1) - 1)))
    out = out.select("doc_id", "text", "dropped", lines.alias("lines"), edges.alias("edges"))
    text = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    return out.select("doc_id", text.alias("text"), F.size("lines").cast("long").alias("n_lines"),
                      F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what is left."""
    kept = drop_shared_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
