"""Text rules against Python's re on real rows, fixed cases and random text."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from murmur.functions import patterns as P
from murmur.functions import text as T


def run(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    rows = df.select("i", fn(F.col("t")).alias("o")).orderBy("i").collect()
    return [r.o for r in rows]


FIXED = [
    ("See WWW.Example.com, bob@mail.org, www.example.com", "domains", ["www.example.com", "mail.org"]),
    ("ação", "fold", "acao"),
    ("straße", "fold", "strae"),
    ("ﬁm\U0001F600", "fold", "fim"),
    ("very very very good", "collapse", "very good"),
    ("thank you thank you", "collapse", "thank you"),
    ("go going", "collapse", "go going"),
    ("gpt-4 costs 3.14", "punct", "gpt4 costs 314"),
    ("temos 2 gatos mp3 b2b", "numbers", "temos  gatos mp3 b2b"),
]


def test_strip_links_leaves_words(spark):
    out = run(spark, ["x https://a.io/p y bob@mail.org z a.io"], T.strip_links)[0]
    assert out.split() == ["x", "y", "z"]


def test_word_count_cases(spark):
    values = [None, "", " a b c ", "a b c d", "a b\tc\r\nd\x1ce"]
    assert run(spark, values, T.word_count) == [0, 0, 3, 4, 5]


def test_repeat_of_five_thousand_words(spark):
    assert run(spark, [" ".join(["word"] * 5000)], T.collapse_repeats) == ["word"]


ALPHABET = ["a", "b", "ab", " ", "  ", "\n", "\t", " ", ".", ",", "-", "1", "22", "é", "ß", "_", "x.io", "@", "www.", "http://"]


# Small alphabet with whitespace of several kinds, punctuation, an accented
# letter and multi-character pieces, so that repeats, boundaries and
# newlines inside phrases occur often.
REPEAT_PIECES = ["a", "b", "c", " ", " ", "\t", "\n", "\xa0", "!", "_", "é", "1", "ab", "a b", " a"]


def test_emails_match_python_re_and_stay_linear():
    from murmur.functions.cleaning import strip_emails

    rng = random.Random(5)
    pieces = ["a", "b1", ".", "-", "_", "%", "@", "@", " ", "é", ".io", ".com", "x.co"]
    for _ in range(50_000):
        s = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 12)))
        assert strip_emails(s) == re.sub(P.PY_EMAIL, "", s), repr(s)
    started = time.perf_counter()
    for long in ("a-" * 200_000 + "@", "a-" * 200_000 + "@ x", "a@" * 200_000, "x@" + "a." * 200_000):
        assert strip_emails(long) == long
    assert time.perf_counter() - started < 4
