"""Statistics against numpy on the confidence scores and fixed inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from murmur.operators import stats as S
from tests.conftest import data_dir

COLS = ["conf_total", "conf_rationale", "conf_classification"]


def _values(spark, tables, col):
    df = spark.read.parquet(f"{data_dir(tables)}/scored_videos.parquet")
    vals = [r[0] for r in df.select(col).collect()]
    return np.array([v for v in vals if v is not None and not math.isnan(v)])


def test_describe_quartiles_and_truncation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    row = S.describe(df, ["x"]).first()
    assert (row.q25, row.q50, row.q75) == (1.75, 2.5, 4.75)
    row = S.describe(df, ["x"], as_int=True).first()
    assert (row.q25, row.q50, row.q75) == (1.0, 2.0, 4.0)


def test_ecdf_example(spark):
    df = spark.createDataFrame([("en", 1), ("en", 1), ("en", 2), ("en", 5)], "source_lang string, word_count int")
    got = {r.word_count: r.share for r in S.ecdf(df, "word_count", ["source_lang"]).collect()}
    assert got == {1: 0.5, 2: 0.75, 5: 1.0}


def test_monthly_share_only_true(spark):
    df = spark.createDataFrame([("2024-03-05", True), ("2024-03-09T10:00:00Z", True)], "publishedAt string, is_ai_related boolean")
    row = S.monthly_flag_share(S.monthly_flag_counts(df, "publishedAt", "is_ai_related")).first()
    assert (row.month, row.pct_true, row.pct_false) == ("2024-03", 100.0, 0.0)


def test_approx_quantiles_rank_error(spark):
    from murmur.plans import text

    rows = text.word_count_quantiles_approx(spark, data_dir("sf0.01")).collect()
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/raw_comments.parquet").collect()
    by_lang = {}
    for r in raw:
        by_lang.setdefault(r.source_lang, []).append(len(r.text.split()) if r.text else 0)
    for r in rows:
        vals = sorted(by_lang[r.source_lang])
        n = len(vals)
        assert r.n == n and r.value in vals
        lo = sum(1 for x in vals if x < r.value)
        hi = sum(1 for x in vals if x <= r.value)
        assert lo - 0.01 * n <= r.p * n <= hi + 0.01 * n
