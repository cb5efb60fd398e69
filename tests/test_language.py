"""The language detector meets its accuracy floor on held-out samples."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from murmur.plans import corpus
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_held_out_accuracy(spark, tables):
    rows = {r.lang: r for r in corpus.language_detector_accuracy(spark, data_dir(tables)).collect()}
    n = sum(r.n for r in rows.values())
    correct = sum(r.correct for r in rows.values())
    assert correct / n >= 0.9
    assert rows["en"].accuracy >= 0.8 and rows["pt"].accuracy >= 0.8


def test_every_comment_gets_one_row(spark):
    out = corpus.detect_language(spark, data_dir("odd"))
    raw = spark.read.parquet(f"{data_dir('odd')}/raw_comments.parquet")
    assert out.count() == raw.count()
    assert out.filter(F.col("detected_language").isNotNull()).select("detected_language").distinct().count() <= 5
