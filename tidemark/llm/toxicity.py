"""Toxicity scores from a small convolutional text classifier over hashed word embeddings."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import words as text_words
from tidemark.llm.batches import slices, texts

BUCKETS = 1 << 16
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
# A word is embedded as the sum of vectors for itself and for its first letters, which inflected forms share.
PREFIXES = (4, 5)
# At most this many labelled documents of each class are read for training.
TRAINING_ROWS = 2000
THRESHOLD = 0.7

# Frequent function words by which a text's language is told, for the thresholds.
FUNCTION_WORDS = {
    "en": "the of and to is that was for with this are it as by from",
    "de": "der die und das ist nicht den von zu mit dem ein eine auf für",
    "fr": "le les des et est une dans pour qui du au par sur pas ce",
    "es": "el los las que y del una por con para se su al lo como",
}
LANGUAGES = {word.encode(): k for k, words in enumerate(FUNCTION_WORDS.values(), 1) for word in words.split()}
EDGES = re.compile(r"^[\W_]+|[\W_]+$")

SCHEMA = "doc_id long, held_out boolean, score double, predicted int"


def _codes(words: list[bytes]) -> list[list[int]]:
    """Hash buckets of each word and of its first letters, then its language or 0."""
    out = []
    for raw in words:
        word = EDGES.sub("", raw.decode().lower())
        parts = [word, *(f"{word[:n]}*" if len(word) > n else word for n in PREFIXES)]
        out.append([crc32(part.encode()) % BUCKETS for part in parts] + [LANGUAGES.get(word.encode(), 0)])
    return out


@dataclass
class Words:
    """Texts as rows of distinct words: buckets and language by word, the word at each place, and each text's range."""

    buckets: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    language: np.ndarray


def read_words(whole: list[bytes], lexicon: text_words.WordCodes) -> Words:
    """Look up the words of whole texts. Two blanks after each text keep filters from reaching into the next."""
    read = text_words.find_words(whole, text_words.alphabet(text_words.WHITE_SPACE))
    found = lexicon.look_up(read)
    present, where = np.unique(found, return_inverse=True)
    codes = lexicon.codes.reshape(-1, len(PREFIXES) + 2)[present]
    counts = np.diff(read.first)
    gap = max(WIDTHS) - 1
    starts = np.cumsum(counts + gap) - counts - gap
    places = np.full(int((counts + gap).sum()) + 1, len(present))
    owner = read.owners()
    places[np.arange(len(found)) + owner * gap] = where
    votes = np.bincount(owner * 5 + codes[where, -1], minlength=5 * len(whole)).reshape(-1, 5)
    votes[:, 0] = 0
    return Words(codes[:, :-1], places, starts, starts + counts, votes.argmax(axis=1))


class Classifier:
    """Filters of several widths over word embeddings, their greatest response in the text, and a logistic output."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.vectors = draw.normal(0, 0.02, (BUCKETS, SIZE)).astype(np.float32)
        self.filters = {w: draw.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.output = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)
        self.bias = np.float32(-2)
        self.thresholds = np.zeros(5)

    def pool(self, words: Words, with_places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Greatest response of each filter in each text and, if asked for, the places where it occurs, per width."""
        embedded = np.vstack([self.vectors[words.buckets].sum(axis=1), np.zeros((1, SIZE), np.float32)])
        pooled, where = [], []
        # Every other segment is a text; those between are blanks.
        cuts = np.column_stack([words.starts, words.ends]).ravel()
        empty = words.starts == words.ends
        for width, weights in self.filters.items():
            by_word = [embedded @ part for part in weights]
            response = by_word[0][words.places]
            for k in range(1, width):
                response[:-k] += by_word[k][words.places[k:]]
            best = np.maximum.reduceat(response, cuts)[::2]
            best[empty] = 0
            pooled.append(np.maximum(best, 0))
            if with_places:
                where.append(self._peaks(response, words))
        return np.hstack(pooled), where

    def logits(self, words: Words) -> np.ndarray:
        if not len(words.starts):
            return np.zeros(0)
        return self.pool(words)[0] @ self.output + self.bias

    def fit(self, words: Words, toxic: np.ndarray, epochs: int = 60, rate: float = 0.02) -> None:
        """Train on whole texts by Adam. The first component of each vector starts as its bucket's log-odds."""
        self._start_from_odds(words, toxic)
        used = np.unique(words.buckets)
        weight = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
        parameters = [self.output, *self.filters.values()]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in [*parameters, self.vectors[used]]]
        bias_moments = [0.0, 0.0]
        for step in range(1, epochs + 1):
            pooled, peaks = self.pool(words, with_places=True)
            logit = pooled @ self.output + self.bias
            error = ((1 / (1 + np.exp(-logit)) - toxic) * weight).astype(np.float32)
            gradients = [pooled.T @ error]
            by_vector = np.zeros_like(self.vectors)
            back = error[:, None] * self.output * (pooled > 0)
            for k, (width, peak) in enumerate(zip(WIDTHS, peaks, strict=True)):
                share = back[:, k * FILTERS : (k + 1) * FILTERS]
                gradient = np.zeros_like(self.filters[width])
                for j in range(width):
                    word = words.places[np.minimum(peak + j, len(words.places) - 1)]
                    real = word < len(words.buckets)
                    buckets = words.buckets[np.where(real, word, 0)]
                    vectors = self.vectors[buckets].sum(axis=2) * real[..., None]
                    gradient[j] = np.einsum("df,dfs->sf", share, vectors)
                    flow = np.einsum("df,sf->dfs", share * real, self.filters[width][j])
                    for part in range(buckets.shape[-1]):
                        np.add.at(by_vector, buckets[..., part].ravel(), flow.reshape(-1, SIZE))
                gradients.append(gradient)
            trained = self.vectors[used]
            for p, g, (m, v) in zip([*parameters, trained], [*gradients, by_vector[used]], moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
            self.vectors[used] = trained
            slope = float(error.sum())
            bias_moments = [0.9 * bias_moments[0] + 0.1 * slope, 0.99 * bias_moments[1] + 0.01 * slope**2]
            self.bias -= np.float32(
                rate * bias_moments[0] / (1 - 0.9**step) / (np.sqrt(bias_moments[1] / (1 - 0.99**step)) + 1e-7)
            )

    def _peaks(self, response: np.ndarray, words: Words) -> np.ndarray:
        """Where each filter responds most in each text."""
        peak = np.empty((len(words.starts), FILTERS), np.int64)
        for d, (a, b) in enumerate(zip(words.starts, words.ends, strict=True)):
            peak[d] = a + response[a:b].argmax(axis=0) if b > a else a
        return peak

    def _start_from_odds(self, words: Words, toxic: np.ndarray) -> None:
        owner = np.repeat(np.arange(len(toxic)), words.ends - words.starts)
        real = words.places[words.places < len(words.buckets)]
        share = toxic.mean()
        for part in range(words.buckets.shape[1]):
            seen = np.unique(owner * BUCKETS + words.buckets[real, part])
            bucket, of = seen % BUCKETS, toxic[seen // BUCKETS]
            total = np.bincount(bucket, minlength=BUCKETS)
            odds = (np.bincount(bucket, weights=of, minlength=BUCKETS) + 5 * share) / (total + 5) / max(share, 1e-9)
            mine = total > 0
            self.vectors[mine, 0] = np.log(np.maximum(odds[mine], 1e-3))
        self.filters[1][0, 0, 0] = 1.0
        self.output[0] = 1.0

    def calibrate(self, words: Words, toxic: np.ndarray) -> None:
        """Per language, the logit that best separates the classes; a language with few toxic texts takes that of all."""
        logit = self.logits(words)
        self.thresholds[:] = _best_cut(logit, toxic)
        for language in range(1, 5):
            mine = words.language == language
            if toxic[mine].sum() >= 20 and (~toxic[mine]).sum() >= 20:
                self.thresholds[language] = _best_cut(logit[mine], toxic[mine])

    def scores(self, words: Words) -> np.ndarray:
        """Scores from 0 to 1, at THRESHOLD where the language's cut lies."""
        shifted = self.logits(words) - self.thresholds[words.language] + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30)))


def _best_cut(logit: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap at which the fewest texts fall on the wrong side, each class weighing the same."""
    if not toxic.any() or toxic.all():
        return 0.0
    order = np.argsort(logit)
    ranked, value = toxic[order], logit[order]
    missed = np.concatenate([[0], np.cumsum(ranked)]) / ranked.sum()
    blamed = 1 - np.concatenate([[0], np.cumsum(~ranked)]) / (~ranked).sum()
    cut = int(np.argmin(missed + 3 * blamed))
    value = np.concatenate([[value[0] - 1], value, [value[-1] + 1]])
    return float(value[cut] + value[cut + 1]) / 2


def train_classifier(docs: DataFrame, known: DataFrame, rows: int = TRAINING_ROWS) -> Classifier:
    """Fit a classifier on at most ``rows`` documents (doc_id, text) of each class in ``known`` (doc_id, toxic).

    The sample is the rows with the least hash of doc_id, so it is the same
    every time. It is chosen by ids alone, and only its texts are read. Rows
    that share an id count once. Four fifths train the filters and the rest set
    the thresholds. Without any row, every text scores alike.
    """
    present = known.where("toxic in (0, 1)").join(docs.select("doc_id"), "doc_id", "left_semi")
    present = present.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).withColumn("key", F.xxhash64("doc_id"))
    chosen = [r for label in (0, 1) for r in present.where(F.col("toxic") == label).orderBy("key").limit(rows).collect()]
    ids = docs.sparkSession.createDataFrame(chosen, "doc_id long, toxic int, key long")
    sample = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(ids), "doc_id").groupBy("toxic", "key").agg(
        F.coalesce(F.max("text"), F.lit("")).alias("text")).collect()
    sample.sort(key=lambda r: (r.toxic, r.key))
    classifier = Classifier()
    lexicon = text_words.WordCodes(_codes)
    aside = np.array([r.key % 5 == 0 for r in sample], bool)
    toxic = np.array([r.toxic == 1 for r in sample], bool)
    if toxic.any() and not toxic.all():
        for part, use in ((~aside, classifier.fit), (aside, classifier.calibrate)):
            if toxic[part].any() and not toxic[part].all():
                use(read_words([sample[k].text.encode() for k in np.flatnonzero(part)], lexicon), toxic[part])
    return classifier


def held_out(doc_id: str = "doc_id"):
    """Rows that no classifier learns from: a third by the checksum of the id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def score_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) from 0 to 1; only the text counts.

    A null or empty text scores by the bias alone, which is low. Repeated rows
    are scored each, null ids stay null, an empty table gives an empty result,
    and further columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = text_words.WordCodes(_codes)
        for batch in slices(batches, "text"):
            score = classifier.scores(read_words(texts(batch, "text"), lexicon)).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(score),
                 pa.array((score >= THRESHOLD).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text", held_out().alias("held_out")).mapInArrow(run, SCHEMA)


def keep_civil(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the classifier doesn't call toxic.

    Null and empty texts stay, since they score low. An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = text_words.WordCodes(_codes)
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(classifier.scores(read_words(texts(batch, "text"), lexicon)) < THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def classifier_for(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Train on the labelled documents that aren't held out."""
    known = labels.select(F.col("doc_id"), "toxic").where(~held_out())
    return train_classifier(docs, known)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score and verdict for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_toxicity(docs, classifier_for(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))
