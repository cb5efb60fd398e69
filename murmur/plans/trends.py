"""Reports across videos, channels and time, and corpora from several sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import text as T
from murmur.functions.dates import month_of
from murmur.operators import stats as S
from murmur.operators.selection import filter_min_words, union_tables
from murmur.plans.common import comments, spread, table
from murmur.plans.exports import read_comment_exports
from murmur.plans.screening import screen
from murmur.plans.selection import catalog


def spam_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domains in the comments that the screening flags as spam, ranked by the
    number of such comments."""
    screened = screen(filter_min_words(spread(comments(spark, tables_dir))), table(spark, tables_dir, "screening_replies"))
    found = screened.where("is_spam").select(F.explode(T.extract_domains(T.lower("text"))).alias("domain"))
    counts = found.groupBy("domain").agg(F.count(F.lit(1)).alias("n_comments"))
    return S.dense_rank_desc(counts, "n_comments").select("domain", "n_comments", "rank")


def topic_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled comments per publication month and topic, with their share of the month."""
    rows = table(spark, tables_dir, "comment_labels").select(month_of("published_at").alias("month"), "topics").where("month is not null")
    totals = rows.groupBy("month").agg(F.count(F.lit(1)).alias("total"))
    topics = rows.select("month", F.explode(F.array_distinct("topics")).alias("topic")).where("topic is not null")
    counts = topics.groupBy("month", "topic").agg(F.count(F.lit(1)).alias("n_comments"))
    return counts.join(totals, "month").select("month", "topic", "n_comments", (F.col("n_comments") / F.col("total")).alias("share"))


def channel_ai_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled comments per channel and the share that is AI-related. Comments
    whose video has no channel share one row without a channel."""
    channels = table(spark, tables_dir, "video_channels").select("video_id", "channel_id")
    by_video = table(spark, tables_dir, "comment_labels").groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_ai_related")).alias("ai")
    )
    by_channel = by_video.join(channels, "video_id", "left").groupBy("channel_id").agg(F.sum("n").alias("n_comments"), F.sum("ai").alias("n_ai"))
    titles = (
        catalog(table(spark, tables_dir, "video_meta"))
        .join(channels, "video_id")
        .groupBy("channel_id")
        .agg(F.min("channel_title").alias("channel_title"))
    )
    return by_channel.join(titles, "channel_id", "left").select(
        "channel_id", "channel_title", "n_comments", "n_ai", (F.col("n_ai") / F.col("n_comments")).alias("ai_share")
    )


def label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each labelled comment, whether its AI flag equals its video's. Videos
    whose scores contradict each other have no flag."""
    flags = table(spark, tables_dir, "scored_videos").groupBy("video_id").agg(
        F.min("is_ai_related").alias("low"), F.max("is_ai_related").alias("high")
    )
    flags = flags.select("video_id", F.when(F.col("low") == F.col("high"), F.col("low")).alias("group_flag"))
    labels = table(spark, tables_dir, "comment_labels").select("comment_id", "video_id", F.col("is_ai_related").alias("comment_flag"))
    joined = labels.join(flags, "video_id", "left")
    return joined.select("comment_id", "video_id", "comment_flag", "group_flag", (F.col("comment_flag") == F.col("group_flag")).alias("agrees"))


def keyword_video_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many videos have labelled comments with each lower-cased keyword."""
    rows = table(spark, tables_dir, "comment_labels").select("video_id", F.explode("keywords").alias("keyword")).where("keyword is not null")
    pairs = rows.select(F.lower("keyword").alias("keyword"), "video_id").distinct()
    return pairs.groupBy("keyword").agg(F.count("video_id").alias("n_videos"))


def combine_comment_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped comments and comments of the export files in one table, matched by
    column name. Nothing is merged; a column that one source lacks is null."""
    scraped = comments(spark, tables_dir).select(
        "comment_id", "video_id", "author_name", "text", "like_count", "published_at", "source_lang", "source_file", "line_no"
    )
    return union_tables(scraped, read_comment_exports(spark, tables_dir).withColumnRenamed("file_name", "source_file"))


# Reference SQL (DuckDB).
LABEL_AGREEMENT_SQL = """
WITH flags AS (
  SELECT video_id, CASE WHEN count(DISTINCT is_ai_related) = 1 THEN bool_or(is_ai_related) END AS group_flag
  FROM scored_videos GROUP BY video_id
)
SELECT l.comment_id, l.video_id, l.is_ai_related AS comment_flag, f.group_flag, l.is_ai_related = f.group_flag AS agrees
FROM comment_labels l LEFT JOIN flags f USING (video_id)
"""
KEYWORD_VIDEO_SPREAD_SQL = """
SELECT lower(k) AS keyword, count(DISTINCT video_id) AS n_videos
FROM (SELECT video_id, unnest(keywords) AS k FROM comment_labels) WHERE k IS NOT NULL GROUP BY lower(k)
"""
CHANNEL_AI_SHARE_SQL = """
SELECT c.channel_id, count(*) AS n_comments, count(*) FILTER (WHERE is_ai_related) AS n_ai,
       count(*) FILTER (WHERE is_ai_related) / count(*) AS ai_share
FROM comment_labels l LEFT JOIN video_channels c USING (video_id) GROUP BY c.channel_id
"""
