"""Quality rules against a plain count over each text."""

from __future__ import annotations

import re

from tidemark.llm import quality


def plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    places: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_word_statistics_match_a_plain_count(odd_documents, odd_texts):
    rows = quality.measure_quality(odd_documents).collect()
    assert len(rows) == len(odd_texts)
    found = sorted((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows)
    assert found == sorted(map(plain, odd_texts))
    assert not any(r.kept and r.base_failed for r in rows)


def test_prose_is_kept_and_symbol_soup_is_not(spark):
    prose = "The committee met on Tuesday and agreed that the new bridge should open before winter, weather permitting."
    rows = [(1, f"{prose} Nobody objected to the plan.", "en"), (2, "".join(f"a{i}%%% b$$$ c### " for i in range(20)), "en")]
    kept = {r.doc_id: r.kept for r in quality.measure_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert kept == {1: True, 2: False}


def test_symbol_riddled_words_and_tables_are_dropped(spark):
    """Texts made up for the test: the same words plain, each with symbols after it, and as cells of a table."""
    words = {
        "en": "people often wonder whether longer evenings make better readers although nobody measured that properly before"
              " yesterday when several libraries finally published their numbers for every season",
        "de": "viele Leute fragen sich ob lange Abende bessere Leser machen obwohl das bisher niemand richtig gemessen hat"
              " bis gestern mehrere Büchereien endlich ihre Zahlen für jede Jahreszeit nannten",
    }
    rows = []
    for lang, text in words.items():
        plain = text.split()
        marked = " ".join(word + "#$%&*"[k % 5] * 3 + "$#&%*"[k % 5] * 3 for k, word in enumerate(plain))
        rows += [(f"{lang} prose", f"{text}.", lang), (f"{lang} symbols", marked, lang), (f"{lang} table", " | ".join(plain), lang)]
    frame = spark.createDataFrame([(k, *row[1:]) for k, row in enumerate(rows)], "doc_id long, text string, lang string")
    found = {rows[r.doc_id][0]: r for r in quality.measure_quality(frame).collect()}
    assert not any(r.base_failed for r in found.values())
    assert {name for name, r in found.items() if r.kept} == {"en prose", "de prose"}


def test_empty_table(odd_documents):
    assert quality.measure_quality(odd_documents.limit(0)).count() == 0
