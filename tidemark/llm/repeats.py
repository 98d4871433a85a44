"""Exact removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.batches import ragged, slices, small_batches, texts
from tidemark.llm.key_filter import probably_in
from tidemark.llm.near_duplicates import mix
from tidemark.session import materialize

# Bytes of a string that may occur only once.
LENGTH = 200
# Bytes of the sample within each string by which equal strings find each other.
SAMPLE = 96
# Bytes of text that a task searches at a time; its arrays take about a hundred times as much.
SLICE = 1 << 19
# Places within a slice fit into this many bits.
PLACE_BITS = np.uint64(31)

_draw = np.random.default_rng(11)
LETTERS = _draw.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0xD1342543DE82EF95
INVERSE = pow(BASE, -1, 1 << 64)


class Hashes:
    """64-bit hashes of any substrings of some bytes, from one running sum."""

    powers = np.ones((2, 1), np.uint64)

    def __init__(self, data: np.ndarray):
        if Hashes.powers.shape[1] <= len(data):
            steps = np.ones((2, len(data) + 1), np.uint64)
            steps[0, 1:], steps[1, 1:] = BASE, INVERSE
            Hashes.powers = np.multiply.accumulate(steps, axis=1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(LETTERS[data] * Hashes.powers[0, : len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[stops] - self.sums[starts]) * Hashes.powers[1][starts])


def find_runs(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut all strings of LENGTH bytes within texts into runs that share their least sample.

    ``data`` holds texts of the given lengths, one after the other. The sample
    is the SAMPLE bytes with the least hash in a string, the leftmost of
    equals, so equal strings have equal samples at equal places, wherever they
    stand. Returns for each run its text, first string, number of strings, hash
    of the sample, and hash of all bytes that its strings cover.
    """
    count = len(data) - LENGTH + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    hashes = Hashes(data)
    samples = hashes.of(slice(0, len(data) - SAMPLE + 1), slice(SAMPLE, None))
    ranked = samples >> PLACE_BITS << PLACE_BITS | np.arange(len(samples), dtype=np.uint64)
    width = LENGTH - SAMPLE + 1
    padded = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()[width - 1 :][:count]
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:count]
    least = (np.minimum(ahead, behind) & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(lengths)), lengths)[:count]
    stops = np.cumsum(lengths)
    whole = np.arange(count) + LENGTH <= stops[text]
    begins = whole.copy()
    begins[1:] &= ~whole[:-1] | (least[1:] != least[:-1])
    starts = np.flatnonzero(begins)
    before = np.concatenate([[0], np.cumsum(whole)])
    size = before[np.append(starts[1:], count)] - before[starts] if len(starts) else starts
    owner = text[starts]
    covered = hashes.of(starts, starts + size - 1 + LENGTH)
    return owner, starts - (stops - lengths)[owner], size, samples[least[starts]], covered


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", SLICE):
        whole = texts(batch, "text")
        owner, start, size, sample, covered = find_runs(
            np.frombuffer(b"".join(whole), np.uint8), np.array([len(text) for text in whole], np.int64)
        )
        keys = np.asarray(batch.column("text_key"))
        # Of runs found again within the slice one goes on for all; the others are settled and need to meet no one.
        _, first, which, times = np.unique(covered, return_index=True, return_inverse=True, return_counts=True)
        settled = np.ones(len(covered), bool)
        settled[first] = False
        sample = np.where(settled, mix(covered + np.arange(len(covered), dtype=covered.dtype)), sample)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sample.view(np.int64)), pa.array(covered.view(np.int64)), pa.array(keys[owner]),
             pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)),
             pa.array(np.where(settled, 1, times[which])), pa.array(settled)],
            ["sample", "covered", "text_key", "start", "size", "times", "settled"],
        )


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per string of the runs in question, by the hash of its bytes."""
    for batch in batches:
        for row in batch.to_pylist():
            hashes = Hashes(np.frombuffer(row["text"].encode(), np.uint8))
            starts, sizes, asked = (np.array([run[k] for run in row["runs"]]) for k in ("start", "size", "asked"))
            places = ragged(starts.astype(np.int64), sizes.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.of(places, places + LENGTH).view(np.int64)), pa.array(np.full(len(places), row["text_key"])),
                 pa.array(places.astype(np.int32)), pa.array(np.repeat(asked, sizes))],
                ["string", "text_key", "start", "asked"],
            )


def repeated_strings(rows: DataFrame) -> DataFrame:
    """Runs of strings in ``rows`` (text_key, text) that occur more than once: text_key and an array of (start, size).

    Runs with equal samples meet. If all bytes of a run are found again, so are
    its strings. Runs that share a sample and differ around it, as at the edge of
    a copied passage, are settled string by string; of equal ones only one
    takes part.
    """
    found = rows.select("text_key", "text").mapInArrow(
        _runs, "sample long, covered long, text_key long, start int, size int, times long, settled boolean"
    )
    same, near = Window.partitionBy("sample", "covered"), Window.partitionBy("sample")
    met = materialize(
        found.repartition("sample")
        .withColumn("equal", F.sum("times").over(same))
        .withColumn("first", F.min(F.struct("text_key", "start")).over(same))
        .withColumn("all", F.sum("times").over(near))
        .where("all > 1 or settled")
        .select(
            "text_key", "start", "size", (F.col("settled") | (F.col("equal") > 1)).alias("repeated"),
            (~F.col("settled") & (F.col("equal") < F.col("all")) & (F.col("first") == F.struct("text_key", "start"))).alias("open"),
        )
        .distinct()
    )
    questions = materialize(
        met.where("open").groupBy("text_key")
        .agg(F.collect_list(F.struct("start", "size", (~F.col("repeated")).alias("asked"))).alias("runs"))
    )
    again = (
        probably_in(rows, F.col("text_key"), questions.select("text_key"))[0]
        .groupBy("text_key").agg(F.any_value("text").alias("text"))
        .join(questions, "text_key")
    )
    strings = again.mapInArrow(_strings, "string long, text_key long, start int, asked boolean")
    answers = (
        strings.withColumn("times", F.count("*").over(Window.partitionBy("string")))
        .where("asked and times > 1")
        .select("text_key", "start", F.lit(1).alias("size"))
    )
    return materialize(
        met.where("repeated").select("text_key", "start", "size").unionAll(answers)
        .groupBy("text_key").agg(F.collect_list(F.struct("start", "size")).alias("repeats"))
    )


def removed_spans(repeats: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal ranges of bytes that the repeated strings cover, in order."""
    spans: list[tuple[int, int]] = []
    for start, stop in sorted((run["start"], run["start"] + run["size"] - 1 + LENGTH) for run in repeats or ()):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(stop, spans[-1][1]))
        else:
            spans.append((start, stop))
    return spans


def cut(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The bytes outside of the spans."""
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def with_repeats(docs: DataFrame) -> DataFrame:
    """Add to ``docs`` (with a column text) an array ``repeats`` of its repeated strings, null if it has none.

    A string of 200 bytes is repeated if it starts anywhere else too, in the
    same text or in another; strings never cross texts. Texts without
    repeats, as far as a small filter can tell, aren't shuffled.

    Null and short texts have no repeats, equal rows repeat each other, an
    empty table gives an empty result, and all columns of ``docs`` are kept but
    for ``text_key`` and ``repeats``, which are replaced.
    """
    small_batches(docs.sparkSession)
    rows = docs.drop("text_key", "repeats").withColumn("text_key", F.xxhash64("text"))
    repeats = repeated_strings(rows.where("text is not null"))
    listed, others = probably_in(rows, F.col("text_key"), repeats.select("text_key"))
    touched = listed.join(repeats, "text_key", "left").select(*rows.columns, "repeats")
    return touched.unionAll(others.withColumn("repeats", F.lit(None).cast(touched.schema["repeats"].dataType))).drop("text_key")


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Count and cut the repeated bytes of ``docs`` (doc_id, text) and checksum the rest. Rows as in ``with_repeats``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            whole = texts(batch, "text")
            spans = [removed_spans(repeats) for repeats in batch.column("repeats").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(data) for data in whole], pa.int64()),
                 pa.array([sum(b - a for a, b in x) for x in spans], pa.int64()), pa.array([len(x) for x in spans], pa.int64()),
                 pa.array([sha256(cut(data, x)).hexdigest() for data, x in zip(whole, spans, strict=True)], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    return with_repeats(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs``, with all its columns, without the repeated bytes of its texts; ``n_chars`` follows if it is there.

    A character of which only a part is repeated goes as a whole. Null texts stay null.
    """
    own_names = docs.columns
    # Columns named like those that the search adds step aside meanwhile.
    docs = docs.withColumnsRenamed({name: f"own {name}" for name in ("text_key", "repeats")})
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            spans = [removed_spans(repeats) for repeats in batch.column("repeats").to_pylist()]
            kept = [
                text if text is None or not x else cut(text.encode(), x).decode(errors="ignore")
                for text, x in zip(batch.column("text").to_pylist(), spans, strict=True)
            ]
            columns = {name: batch.column(name) for name in names}
            columns["text"] = pa.array(kept, pa.string())
            if "n_chars" in columns:
                lengths = [None if text is None else len(text) for text in kept]
                columns["n_chars"] = pa.array(lengths, columns["n_chars"].type)
            yield pa.RecordBatch.from_pydict(columns)

    return with_repeats(docs).mapInArrow(run, docs.schema).toDF(*own_names)


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's bytes that lie in repeated strings, and a checksum of the others."""
    return repeat_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"))
