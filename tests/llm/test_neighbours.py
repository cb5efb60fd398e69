"""Near-duplicates, links and nearest vectors against brute force on made-up rows."""

from __future__ import annotations

import random
import time

import numpy as np
import xxhash
from pyspark.sql import functions as F

from murmur.llm import simhash, topk


def groups(n, near):
    """The smallest index reachable from each, by plain search."""
    root = list(range(n))
    for i in range(n):
        for j in range(i):
            if near(i, j):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return root


def test_tree_finds_all_links():
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(5)]
    prints = list({rng.choice(centres) ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 4))) & (1 << 64) - 1 for _ in range(300)})
    assert simhash.linked(prints) == groups(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)


def test_links_hold_when_shards_are_split(spark):
    rng = random.Random(2)
    centre = rng.getrandbits(63)
    prints = list({centre ^ sum({1 << rng.randrange(63) for _ in range(rng.randint(0, 5))}) for _ in range(150)})
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    found = simhash.components(simhash.links(df, max_tree=20)).collect()
    root = {r.node: r.root for r in found}
    want = groups(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    got = [root.get(p, p) for p in prints]
    assert len(set(zip(got, want, strict=True))) == len(set(got)) == len(set(want))


def test_long_chains_are_one_component(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in simhash.components(edges).collect()} == {0}
    assert simhash.components(edges.limit(0)).count() == 0


def test_near_duplicates_of_odd_rows(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = " ".join(rng.choice(words) for _ in range(600))
    texts = [base, base.upper(), base + " end", None, "", " \n", "one", "ONE", "two words", " ".join(reversed(base.split()))]
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, component_id long")
    rows = sorted(simhash.near_duplicates(df).collect(), key=lambda r: r.doc_id)
    assert [r.component_id for r in rows] == [0, 0, 0, 3, 3, 3, 6, 6, 8, 9]
    assert rows[3].fingerprint == 0
    assert rows[6].fingerprint & (1 << 64) - 1 == xxhash.xxh64_intdigest(b"one", 42)
    kept = simhash.one_of_each(df.union(df.where("doc_id = 9")))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 6, 8, 9] and kept.columns == df.columns


def test_ids_that_repeat_with_other_texts(spark):
    df = spark.createDataFrame([(1, "some text a b c"), (5, "some text a b c"), (5, "quite another one with words"), (None, "x")], "doc_id long, text string")
    kept = sorted(map(tuple, simhash.one_of_each(df).collect()), key=repr)
    assert kept == [(1, "some text a b c"), (5, "quite another one with words"), (None, "x")]
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(df).collect()}
    assert groups == {(1, 1), (5, 1), (5, 5), (None, None)}


def test_long_texts_are_read_in_pieces():
    words = [f"w{i % 1000}" for i in range(900_000)]
    text = " ".join(words).encode()
    hashes = np.array([xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)], np.uint64)
    bits = sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))
    assert simhash.fingerprints([text, b"", b"a b"]).view(np.uint64).tolist() == [bits, 0, xxhash.xxh64_intdigest(b"a b", 42)]


def test_many_fingerprints_that_share_bits(spark):
    rng = np.random.default_rng(9)
    prints = np.unique(rng.integers(0, 1 << 47, 100_000, np.int64) << 16 | 12345)
    near = prints[:50] ^ (1 << 40) ^ (1 << 3)
    df = spark.createDataFrame([(int(p),) for p in [*prints, *near]], "fingerprint long").distinct()
    started = time.perf_counter()
    found = {frozenset(r) for r in simhash.links(df).distinct().collect()}
    assert {frozenset(map(int, p)) for p in zip(prints[:50], near, strict=True)} <= found
    assert time.perf_counter() - started < 60


def test_nearest_equal_a_full_sort(spark):
    rng = np.random.default_rng(4)
    vectors = [[float(x) for x in rng.integers(-3, 3, 4) / 4] for _ in range(300)]
    vectors += [None, [None, 1.0, 1.0, 1.0], [float("nan")] * 4, [float("inf")] * 4, []]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = topk.nearest(df, F.col("vec_id") % 10 == 0, k=5, block=7).collect()
    m = np.floor(np.array(vectors[:300]) * 256).astype(int)
    want = []
    for q in range(0, 300, 10):
        scores = m @ m[q]
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-scores[i], i))[:5]
        want += [(q, k, i, scores[i]) for k, i in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want
    assert topk.nearest(df.limit(0), F.lit(True)).count() == 0


def test_vectors_that_repeat_an_id_count_one_by_one(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (3, [1.0, 1.0]), (3, [1.0, 1.0]), (4, [0.0, 0.5]), (5, [9.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, topk.nearest(df, F.col("vec_id") == 0, k=2, scale=2).collect()))
    assert got == [(0, 1, 3, 4), (0, 1, 3, 4), (0, 2, 3, 4), (0, 2, 3, 4)]
    assert topk.nearest(df, F.col("vec_id") == 5).count() == 0
