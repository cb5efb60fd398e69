"""Spelling variants against a comparison of all pairs of made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from murmur.llm import spelling


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts):
    around = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, others in around.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 10 * counts[w] else None
    rows = []
    for w, n in counts.items():
        root = w
        while form[root] is not None:
            root = form[root]
        rows.append((w, form[w], root, n, len(around[w]), counts.get(form[w])))
    return sorted(rows)


def made_up_words(seed):
    rng = random.Random(seed)
    counts = {}
    for _ in range(25):
        word = "".join(rng.choice("abà") for _ in range(rng.randint(7, 9)))
        for _ in range(12):
            at, new = rng.randrange(len(word)), rng.choice(["", "a", "ÿz", "é", "Ç"])
            counts[word[:at] + new + word[at + 1 :]] = rng.choice([2, 5, 20, 300, 4000])
    return counts | {"z" * 300: 5, "z" * 299: 50, "z" * 301: 2}


@pytest.mark.parametrize("filter_words", [spelling.FILTER_WORDS, 60])
def test_variants_equal_those_of_all_pairs(spark, filter_words):
    counts = made_up_words(filter_words)
    df = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted(map(tuple, spelling.variants(df, filter_words=filter_words).collect())) == expected(counts)
    assert spelling.variants(df.limit(0)).count() == 0


def test_words_are_counted_as_read(spark):
    rng = random.Random(1)
    words = ["Straßenbahn", "élégance", "ÉLÉGANCE", "something", "short", "x×÷yzabc", "don't", "under_scored", "naïvely2"]
    texts = [None, "", *(" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(200))]
    texts.append("something " * 300_000)
    want = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{i}:{run}".encode())
            want[run if h % 31 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.word: r.n for r in spelling.vocabulary(df).collect()} == {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}
