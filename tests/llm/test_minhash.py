"""Near-duplicates by MinHash against plain set comparison on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from murmur.llm import minhash
from tests.llm.test_neighbours import groups


def texts(n, seed):
    """Edited copies of a few texts, and odd rows."""
    rng = random.Random(seed)
    bases = [[f"w{rng.randrange(3000)}" for _ in range(80)] for _ in range(4)]
    out = [None, "", " \n", "one", "ONE", "two words", "Two  words", "two words two words", "a b a b a"]
    while len(out) < n:
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 9)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(9)}"
        out.append(" ".join(words))
    return out


def expected(texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append(set(zip(words, words[1:], strict=False)) or {tuple(words)} - {()})
    near = lambda i, j: bool(sets[i]) and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, groups(len(texts), near), strict=True))]


@pytest.mark.parametrize("max_shingles,max_band", [(minhash.MAX_SHINGLES, minhash.MAX_BAND), (40_000, 20)])
def test_groups_equal_those_of_whole_sets(spark, monkeypatch, max_shingles, max_band):
    monkeypatch.setattr(minhash, "MAX_SHINGLES", max_shingles)
    monkeypatch.setattr(minhash, "MAX_BAND", max_band)
    rows = texts(250, max_band)
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(rows)], "doc_id long, text string, component_id int")
    assert sorted(map(tuple, minhash.near_duplicates(df).collect())) == expected(rows)
    assert minhash.near_duplicates(df.limit(0)).count() == 0


def test_rows_without_an_id_or_with_the_same_one(spark):
    df = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "x y z"), (None, "p q"), (None, None)], "doc_id long, text string")
    got = sorted(map(tuple, minhash.near_duplicates(df).collect()), key=repr)
    assert got == sorted([(None, 2, 7), (7, 2, 7), (7, 2, 7), (None, 1, None), (None, 0, None)], key=repr)


def test_sketches_tell_similar_sets_apart():
    rng = np.random.default_rng(3)
    common = rng.integers(0, 1 << 63, 900, np.uint64)
    limit = minhash.most_differing_bits()

    def differing(n_own):
        """Bits that differ for two sets with 900 common shingles and so many of their own."""
        sets = [np.concatenate([common, rng.integers(0, 1 << 63, n_own, np.uint64)]) for _ in range(2)]
        a, b = minhash.odd_sketches(np.array([minhash.samples(s) for s in sets]))
        return int(np.bitwise_count(a ^ b).sum())

    assert all(differing(100) <= limit for _ in range(20))  # they overlap by 82 %
    assert all(differing(900) > limit for _ in range(20))  # by 33 %
