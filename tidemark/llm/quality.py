"""Quality rules: word statistics, and how well a public vocabulary fits a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.batches import slices, texts, tokenizer_file
from tidemark.llm.words import WHITE_SPACE, WordCodes, alphabet, find_words

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Rejection bands by language: characters per token at least, share of byte-fallback tokens at most, entropy of the
# text's tokens at least, as a share of the greatest entropy that as many tokens can have, tokens per word at most, and
# share of the most frequent token at most. The limits lie just outside of what labelled good prose has. Entropy falls
# with a text's length, so its limit leaves room for texts longer than those measured.
BANDS = {
    "en": (1.6, 0.1, 0.30, 3.3, 0.14),
    "de": (1.6, 0.1, 0.30, 3.4, 0.14),
    "fr": (1.5, 0.1, 0.30, 3.6, 0.14),
    "es": (1.6, 0.1, 0.30, 3.5, 0.14),
}
# Scripts that the vocabulary covers letter by letter, or only by bytes, need a band of their own. Some don't part words.
OTHER_LANGUAGES = (0.25, 0.95, 0.25, np.inf, 0.5)
# Tokens that don't count as a text's most frequent one: many short sentences are no table.
SENTENCE_MARKS = [".", ","]

# White space, and the bytes of UTF-8 that only continue a character.
NOT_COUNTED = WHITE_SPACE + bytes(range(0x80, 0xC0))

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, chars_per_token double, byte_share double, entropy double, tokens_per_word double,"
    " top_token_share double, symbols_per_word double, kept boolean"
)


def repeated_words(numbers: np.ndarray, document: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Which words lie in a window of ``window`` words that occurs twice or more in the same document."""
    inside = np.zeros(len(numbers), bool)
    count = len(numbers) - window + 1
    if count < 2:
        return inside
    # One 64-bit value per window. Values are mixed, so that two different windows of a text hardly ever agree.
    spread = (numbers.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    spread ^= spread >> np.uint64(29)
    value = document[:count].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for k in range(window):
        value = (value ^ spread[k : k + count]) * np.uint64(0xBF58476D1CE4E5B9)
        value ^= value >> np.uint64(31)
    usable = np.flatnonzero(document[:count] == document[window - 1 :])
    order = usable[np.argsort(value[usable])]
    same = value[order][1:] == value[order][:-1]
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    edge = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(edge, order[twice], 1)
    np.add.at(edge, order[twice] + window, -1)
    return np.cumsum(edge[:-1]) > 0


def token_spread(
    tokens: np.ndarray, document: np.ndarray, documents: int, counted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """How each document's tokens spread over the vocabulary.

    First their entropy over the greatest that as many tokens can have, 1 below
    two tokens. Then the share of the most frequent token among those that
    ``counted``, with a flag for each of the vocabulary, admits.
    """
    total = np.bincount(document, minlength=documents)
    pair = np.sort(document * len(counted) + tokens)
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    times = np.diff(first, append=len(pair))
    owner, token = np.divmod(pair[first], len(counted))
    spread = np.bincount(owner, weights=times * np.log(times), minlength=documents)
    with np.errstate(divide="ignore", invalid="ignore"):
        entropy = 1 - spread / (total * np.log(total))
    most = np.zeros(documents, np.int64)
    np.maximum.at(most, owner, times * counted[token])
    return np.where(total > 1, entropy, 1.0), most / np.maximum(1, total)


def _judged(
    batches: Iterator[pa.RecordBatch], model_file: str, bands: dict
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Slices of the rows, each with its measures."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    vocabulary = model.get_piece_size()
    by_bytes = np.array([model.is_byte(i) or model.is_unknown(i) for i in range(vocabulary)])
    counted = np.ones(vocabulary, bool)
    counted[[model.piece_to_id(start + mark) for mark in SENTENCE_MARKS for start in ("", "\u2581")]] = False
    lexicon = WordCodes(lambda words: model.encode([w.decode() for w in words], num_threads=1))
    letters = alphabet(WHITE_SPACE)
    other = np.ones(256, bool)
    other[list(SYMBOLS)] = False
    drop = bytes(np.flatnonzero(other).astype(np.uint8))
    for batch in slices(batches, "text"):
        whole = texts(batch, "text")
        words = find_words(whole, letters)
        n_words, document = np.diff(words.first), words.owners()
        found = lexicon.look_up(words)
        repeated = np.bincount(document, weights=repeated_words(found, document), minlength=len(whole)).astype(np.int64)
        tokens = lexicon.codes_of(found).astype(np.int64)
        of_token = np.repeat(document, lexicon.lengths[found])
        n_tokens = np.maximum(1, np.bincount(of_token, minlength=len(whole)))
        chars = np.array([len(text.translate(None, NOT_COUNTED)) for text in whole], np.int64)
        symbols = np.array([len(text.translate(None, drop)) for text in whole], np.int64)
        lines = [[line for line in text.split(b"\n") if line.strip()] for text in whole]
        doubled = np.array([len(x) - len(set(x)) for x in lines], np.int64)
        fertility = chars / n_tokens
        byte_share = np.bincount(of_token, weights=by_bytes[tokens], minlength=len(whole)) / n_tokens
        entropy, top_share = token_spread(tokens, of_token, len(whole), counted)
        per_word = n_tokens / np.maximum(1, n_words)
        failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
        band = np.array([bands.get(lang, OTHER_LANGUAGES) for lang in batch.column("lang").to_pylist()]).reshape(-1, 5)
        fits = (fertility >= band[:, 0]) & (byte_share <= band[:, 1]) & (entropy >= band[:, 2])
        fits &= (per_word <= band[:, 3]) & (top_share <= band[:, 4])
        yield batch, pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), *map(pa.array, (
                n_words, chars, symbols, doubled, repeated, failed, fertility, byte_share, entropy,
                per_word, top_share, symbols / np.maximum(1, n_words), ~failed & fits,
            ))],
            names=[field.split()[0] for field in SCHEMA.split(", ")],
        )


def measure_quality(docs: DataFrame, model_file: str | None = None, bands: dict | None = None) -> DataFrame:
    """Judge every document of ``docs`` (doc_id, text, lang) by its words and by a public vocabulary.

    A word is a run of anything but ASCII white space. A text fails the base
    rules with fewer than 20 words, or when more than 30 % of its words lie in
    8-word windows that it repeats. The others are kept if characters per
    token, the share of byte-fallback tokens, the entropy of the tokens, tokens
    per word and the share of the most frequent token lie within the band of
    their language. Words with runs of symbols have too many tokens, and in
    tables the separator is too frequent. Full stops and commas don't count there.

    A null or empty text has no words and fails. A null or unknown language
    gets the widest band. Repeated rows are judged one by one, an empty table
    gives an empty result, and further columns are ignored.
    """
    model_file, bands = model_file or tokenizer_file("piece_bpe_32k.model"), bands or BANDS
    return docs.select(F.col("doc_id").cast("long"), "text", "lang").mapInArrow(
        lambda batches: (measures for _, measures in _judged(batches, model_file, bands)), SCHEMA
    )


def keep_good(docs: DataFrame, model_file: str | None = None, bands: dict | None = None) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``measure_quality`` keeps."""
    model_file, bands = model_file or tokenizer_file("piece_bpe_32k.model"), bands or BANDS
    return docs.mapInArrow(
        lambda batches: (batch.filter(measures.column("kept")) for batch, measures in _judged(batches, model_file, bands)),
        docs.schema,
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word statistics, vocabulary fit and verdict of every document."""
    return measure_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
