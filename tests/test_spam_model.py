"""The learned spam score: ranking of held-out comments, and the saved scorer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from murmur.plans import screening, spam_model
from murmur.session import new_work_dir
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_scores_of_all_comments(spark, tables):
    folder = data_dir(tables)
    got = spam_model.learn_spam_screen(spark, folder).cache()
    raw = spark.read.parquet(f"{folder}/raw_comments.parquet")
    assert got.count() == screening.screened_rows(spark, folder).count()
    assert got.where("spam_score is null or not spam_score between 0 and 1").isEmpty()
    held = {r.comment_id for r in raw.where("line_no % 5 = 0").select("comment_id").collect()}
    assert all(r.held_out == (r.comment_id in held) for r in got.collect())
    texts = got.join(raw, ["source_file", "line_no", "comment_id"]).groupBy("text").agg(F.count_distinct("spam_score").alias("n"))
    assert texts.where("n > 1").isEmpty()


def test_held_out_spam_ranks_higher(spark):
    folder = data_dir("sf0.01")
    verdicts = screening.latest_replies(spark.read.parquet(f"{folder}/screening_replies.parquet"))
    labelled = screening.attach_verdicts(verdicts).select("comment_id", "is_spam")
    rows = spam_model.learn_spam_screen(spark, folder).where("held_out").join(labelled, "comment_id").select("is_spam", "spam_score").toPandas()
    ranks, spam = rows.spam_score.rank(), rows.is_spam
    n, m = spam.sum(), (~spam).sum()
    assert (ranks[spam].sum() - n * (n + 1) / 2) / (n * m) > 0.6


def test_saved_scorer_scores_new_comments(spark):
    # Comments made up for the test.
    rows = [("buy followers at cheap.example", True), ("what a nice song", False)] * 20
    path = new_work_dir(spark, "test-scorer")
    spam_model.train_scorer(spark.createDataFrame(rows, "text string, is_spam boolean"), path)
    new = spark.createDataFrame([("cheap followers",), ("nice video",)], "text string")
    spam, fine = (r.spam_score for r in spam_model.score_spam(new, path).collect())
    assert spam > 0.5 > fine
