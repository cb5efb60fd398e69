"""Importance resampling against a plain count of made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np

from murmur.llm import resampling


def features(text):
    words = "".join(c.lower() if c.isascii() and c.isalnum() or c > "\x7f" else " " for c in text or "").split(" ")
    words = [w for w in words if w]
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
    return len(words), Counter(crc32(f.encode()) % resampling.BUCKETS for f in words + pairs)


def test_draw_equals_a_plain_count(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)] + ["é", "Don't", "A-Z"]
    texts = [None, "", "one", *(" ".join(rng.choices(words, k=rng.choice([5, 19, 20, 60, 400]))) for _ in range(150)), "w1 w2 " * 400_000]
    target = ["w1 w2 w3 " * 30, None, "w5 w6"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, weight string")
    weighed = resampling.weigh(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    got = {r.doc_id: r for r in resampling.draw(weighed).collect()}

    found = [features(t) for t in texts]
    s, t = sum((c for _, c in found), Counter()), sum((features(x)[1] for x in target), Counter())
    n_s, n_t = s.total() + resampling.BUCKETS, t.total() + resampling.BUCKETS
    rows = []
    for i, (n_words, counts) in enumerate(found):
        gains = sum(n * math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b, n in counts.items())
        weight = gains // counts.total() if counts else 0
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n_words, counts.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    long_enough = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k for k, r in enumerate(long_enough[: 25 * len(long_enough) // 100], 1)}
    assert [(i, got[i].n_words, got[i].n_features, got[i].weight, got[i].score) for i in range(len(texts))] == rows
    assert {i: r["rank"] for i, r in got.items() if r["rank"] is not None} == rank
    assert got[5].weight_ == "own"


def test_bit_planes_give_the_exact_sum():
    rng = np.random.default_rng(0)
    counts, gains = rng.integers(0, 5000, (9, resampling.BUCKETS)), rng.integers(-400_000, 400_000, resampling.BUCKETS)
    assert (resampling.gain_sums(counts, resampling.planes(gains, resampling.GAIN_BITS)) == counts @ gains).all()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.draw(resampling.weigh(none, none)).count() == 0
    few = spark.createDataFrame([(None, "w " * 30), (1, None), (1, None)], "doc_id long, text string")
    assert [r["rank"] for r in resampling.draw(resampling.weigh(few, none)).collect()] == [None] * 3
