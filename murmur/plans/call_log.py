"""What the log of labelling calls still tells: the labels of every comment, and
how far two models agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions.verdicts import language_verdict
from murmur.operators.labels import LABEL_COLUMNS, unpack_labels
from murmur.operators.selection import dedupe_first
from murmur.plans.common import comments, table
from murmur.plans.screening import latest_replies
from murmur.session import new_work_dir, stored

COMMENT = ("video_id", "text", "like_count", "published_at")


def mentions(calls: DataFrame) -> DataFrame:
    """Every comment of every call with its labels and ``at``, which orders the
    mentions of a comment in time. Null ids are left out."""
    found = unpack_labels(calls, keep=("call_id", "model", "created_at")).where("comment_id is not null")
    return found.withColumn("at", F.struct("created_at", "call_id", "pos"))


def latest_labels(calls: DataFrame) -> DataFrame:
    """One row per comment: the labels of its latest usable mention, or else of
    its latest one."""
    order = F.struct((F.col("parse_status") == "ok").alias("ok"), "at")
    last = mentions(calls).groupBy("comment_id").agg(F.max_by(F.struct(*LABEL_COLUMNS), order).alias("labels"))
    return last.select("comment_id", "labels.*")


def rebuilt_labels(calls: DataFrame, raw: DataFrame, replies: DataFrame) -> DataFrame:
    """Labelled comments as the labelling job saves them, from the log alone.
    Comments that are no longer in ``raw`` keep their labels."""
    rows = dedupe_first(raw, "comment_id").select("comment_id", *COMMENT)
    joined = latest_labels(calls).join(rows, "comment_id", "left").join(latest_replies(replies), "comment_id", "left")
    return joined.select("comment_id", *COMMENT, language_verdict("reply").alias("detected_lang"), *LABEL_COLUMNS)


def rebuild_labels_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rebuilt labels as a table that later labelling runs can go on from."""
    path = new_work_dir(spark, "rebuilt-labels")
    logs = (table(spark, tables_dir, "label_replies"), comments(spark, tables_dir), table(spark, tables_dir, "screening_replies"))
    rebuilt_labels(*logs).write.parquet(path)
    return spark.read.parquet(path)


def model_agreement(calls: DataFrame) -> DataFrame:
    """For each two models, how often they agree on the comments both have
    labelled: on the AI flag, and on topics as the shared part of all they name."""
    topics = F.array_distinct(F.array_compact("topics"))
    labels = F.max_by(F.struct("is_ai_related", topics.alias("topics")), "at")
    last = mentions(calls).where("parse_status = 'ok'").groupBy("model", "comment_id").agg(labels.alias("labels"))
    last = stored(last, "model-labels")
    a, b = (last.select("comment_id", F.col("model").alias(f"model_{x}"), F.col("labels").alias(x)) for x in "ab")
    named = F.size(F.array_union("a.topics", "b.topics"))
    overlap = F.when(named == 0, 1.0).otherwise(F.size(F.array_intersect("a.topics", "b.topics")) / F.greatest(named, F.lit(1)))
    return (
        a.join(b, "comment_id")
        .where("model_a < model_b")
        .groupBy("model_a", "model_b")
        .agg(
            F.count(F.lit(1)).alias("n_comments"),
            F.count_if("a.is_ai_related").alias("n_ai_a"),
            F.count_if("b.is_ai_related").alias("n_ai_b"),
            F.avg((F.col("a.is_ai_related") == F.col("b.is_ai_related")).cast("double")).alias("ai_agreement"),
            F.avg(overlap).alias("topic_overlap"),
        )
    )


def compare_label_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of the models in the call log."""
    return model_agreement(table(spark, tables_dir, "label_replies"))
