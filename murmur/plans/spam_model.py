"""A spam score learned from the screening model's earlier verdicts.

Asking a language model about every comment is dear. A logistic regression over
hashed words learns its verdicts instead: each task sums the gradients of its
rows, and only these sums meet. The fitted scorer is saved, so that new comments
are scored without training or model calls.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.verdicts import spam_verdict
from murmur.operators.selection import filter_min_words
from murmur.plans.common import KEY, comments, table
from murmur.plans.screening import latest_replies
from murmur.session import new_work_dir, stored

# Words, and single signs between them, which links and offers are full of.
TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"
WORD_BUCKETS = 1 << 15
HELD_OUT_MODULUS = 5


def train_scorer(labelled: DataFrame, path: str) -> None:
    """Fit a scorer to ``text`` and ``is_spam`` and save it under ``path``."""
    stages = [
        RegexTokenizer(inputCol="text", outputCol="_tokens", pattern=TOKEN, gaps=False),
        HashingTF(inputCol="_tokens", outputCol="_counts", numFeatures=WORD_BUCKETS, binary=True),
        LogisticRegression(featuresCol="_counts", labelCol="_label", regParam=0.01, maxIter=25, probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_predicted"),
    ]
    rows = labelled.select("text", F.col("is_spam").cast("double").alias("_label"))
    Pipeline(stages=stages).fit(rows).write().save(path)


def score_spam(df: DataFrame, path: str) -> DataFrame:
    """Add ``spam_score`` (0 to 1) by a saved scorer; it depends on ``text`` alone."""
    scored = PipelineModel.load(path).transform(df)
    return scored.select(*df.columns, vector_to_array("_probability")[1].alias("spam_score"))


def labelled_comments(raw: DataFrame, replies: DataFrame) -> DataFrame:
    """Comments that pass the word filter, with ``held_out`` and ``is_spam``,
    which is null for comments that were never screened.

    All rows of a comment are held out together, so that no copy of a held-out
    comment is learned from.
    """
    held = raw.groupBy("comment_id").agg(F.max(F.col("line_no") % HELD_OUT_MODULUS == 0).alias("held_out"))
    verdicts = latest_replies(replies).select("comment_id", spam_verdict("reply").alias("is_spam"))
    rows = filter_min_words(raw).select(*KEY, "comment_id", "text")
    return rows.join(held, "comment_id").join(verdicts, "comment_id", "left")


def learn_spam_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the screened comments that aren't held out, and score all."""
    rows = stored(labelled_comments(comments(spark, tables_dir), table(spark, tables_dir, "screening_replies")), "spam-rows")
    path = new_work_dir(spark, "spam-scorer")
    learned = rows.where("is_spam is not null and not held_out")
    if learned.select("is_spam").distinct().count() < 2:  # nothing to tell apart
        return rows.select(*KEY, "comment_id", "held_out", F.lit(0.5).alias("spam_score"))
    train_scorer(learned, path)
    return score_spam(rows, path).select(*KEY, "comment_id", "held_out", "spam_score")
