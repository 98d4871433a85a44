"""Top-k search against all products."""

from __future__ import annotations

import math
import random

from tidemark.llm import vector_search


def test_matches_all_products(spark):
    rng = random.Random(5)
    rows = [(k, [round(rng.gauss(0, 1), 1) for _ in range(6)], 1) for k in range(400)]
    rows += [(400, None, 1), (401, [], 1), (402, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (403, [math.nan] * 6, 1),
             (404, [math.inf] * 6, 1), (405, [9.0, 9.0], 1), (450, [9.0, 8.0], 1), (500, rows[0][1], 1), (None, rows[0][1], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    sound = {k: [math.floor(256 * float(x)) for x in e] for k, e in
             ((r.vec_id, r.embedding) for r in frame.collect())
             if k is not None and e and all(x is not None and math.isfinite(x) for x in e)}
    expected = []
    for q in (k for k in sound if k % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(sound[q], v, strict=True)), k) for k, v in sound.items()
                        if k != q and len(v) == len(sound[q]))
        expected += [(q, n, k, -s) for n, (s, k) in enumerate(scores[:5], 1)]
    found = vector_search.nearest(frame, frame.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert vector_search.nearest(frame.limit(0), frame.limit(0)).count() == 0
