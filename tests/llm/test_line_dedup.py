"""Shared lines against a plain count over small made-up documents."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from tidemark.llm import line_dedup

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line: str) -> str:
    return line.strip(" \t\n\x0b\f\r").translate(LOWER)


def plain(rows):
    holders = defaultdict(list)
    for row, (i, text) in enumerate(rows):
        for k in {key(x) for x in (text or "").split("\n")}:
            holders[k].append(-1 if i is None else i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == (-1 if i is None else i)]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


FOOTER = "All rights reserved, see the Terms of Use"


def test_equals_plain_count(spark, odd_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    # Made-up pages: a common footer in several spellings, a line in two documents only, repeats within one document.
    rows += [(100 + i, f"own line number {i} of the page\n {FOOTER.upper() if i % 2 else FOOTER}\r\nshort\n") for i in range(30)]
    rows += [(200, "a line that is in two documents"), (201, "a line that is in two documents"),
             (202, f"{FOOTER}\n{FOOTER}\nin between these\n{FOOTER}"), (203, "ÉCOLE PRIMAIRE DE LA VILLE\n" * 3),
             (204, "École primaire de la ville"), (205, "ÉCOLE primaire de la ville"), (206, "école primaire de la ville")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit(1)).withColumn("line", F.lit("x"))
    assert ordered(line_dedup.drop_shared_lines(docs).collect()) == ordered(plain(rows))


def test_batches_in_any_order_agree(spark):
    rows = [(i, f"{FOOTER}\nline {i % 7} that several documents share") for i in range(60)]
    runs = line_dedup.LineRuns(spark, fanout=2)
    for part in (rows[40:], rows[:20], rows[20:40], rows[:0]):
        runs.add(spark.createDataFrame(part, "doc_id long, text string"))
    found = {r.holder for r in runs.shared().collect()}
    assert len(runs.levels) > 1
    runs.close()
    assert found == {53, 54, 55, 56, 57, 58, 59}


def test_a_line_in_every_document_spreads(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(FOOTER).alias("text"))
    kept = line_dedup.drop_shared_lines(docs)
    assert kept.where("n_dropped = 0").select("doc_id").collect() == [(2999,)]


def test_empty_table(odd_documents):
    assert line_dedup.drop_shared_lines(odd_documents.limit(0)).count() == 0
