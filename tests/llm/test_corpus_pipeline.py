"""The pipeline on documents made up for the test: what each stage drops, and what it must keep."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import prose


def test_repeated_rows_keep_their_text_once(spark):
    """Rows delivered twice, copies without ids, and one id on two texts: each text is left once, and whole."""
    rng = random.Random(13)
    twice, nameless, copied, one, two = (prose(rng, 80) for _ in range(5))
    rows = [(1, twice), (1, twice), (1, twice), (None, nameless), (None, nameless), (None, copied), (7, copied), (8, copied),
            (9, one), (9, two), (10, two), (11, ""), (11, "")]
    docs = spark.createDataFrame([(k, text, "en", "src", len(text)) for k, text in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    after = [(r.doc_id, r.text) for r in corpus_pipeline.cut_repeats(spark, kept.cache(), "").collect() if r.text]
    assert sorted(after, key=str) == sorted([(1, twice), (None, nameless), (7, copied), (9, one), (9, two)], key=str)


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)
    good = [prose(rng, 150) for _ in range(260)]
    passage = prose(rng, 70)
    texts = {k: text for k, text in enumerate(good)}
    for k in range(0, 120, 2):
        texts[k] += " dunderhead dunderheads"
    texts |= {300: None, 301: "", 302: "too short", 303: good[1], 304: good[3] + " end", 305: "x%%% $$$y ### z&& " * 40,
              306: f"{prose(rng, 90)} {passage}", 307: f"{prose(rng, 90)} {passage}", None: prose(rng, 99)}
    rows = [(k, text, "en", "src", len(text or "")) for k, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, 1, int(k < 120 and k % 2 == 0)) for k in range(260)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept, after = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).cache()
        assert kept.columns == docs.columns
        after[name] = {r.doc_id: r for r in kept.collect()}
    assert after["quality"].keys() == texts.keys() - {300, 301, 302, 305}
    toxic = set(range(0, 120, 2))
    assert len(after["toxicity"].keys() & toxic) <= 2 and len(after["quality"].keys() - after["toxicity"].keys() - toxic) <= 2
    assert after["toxicity"].keys() - after["near_duplicates"].keys() == {303, 304}
    assert after["repeats"].keys() == after["near_duplicates"].keys()
    assert passage[20:-20] not in after["repeats"][306].text + after["repeats"][307].text
    assert after["repeats"][306].n_chars == len(after["repeats"][306].text)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == after["repeats"].keys()
