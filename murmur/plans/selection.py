"""Selection queries: top comments, first rows, dedupe, resume set, packs.

Input order of comments is the export's: Portuguese file rows first, then
file name, then line. The pack order is video, likes (descending, nulls
last), then input order, which is a total order because (file, line) is
unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import prompts as PR
from murmur.operators.ordering import input_order, input_order_struct
from murmur.operators.packing import gather_packs, pack_rows
from murmur.operators.selection import (
    dedupe_first,
    filter_language,
    filter_min_words,
    first_groups,
    keep_groups,
    pending,
    top_per_group,
)
from murmur.plans.common import KEY, comments, table

TOP_K = 10
PACK_SIZE = 5


def pack_order() -> list[Column]:
    return [F.asc("video_id"), F.desc_nulls_last("like_count"), *input_order()]


def top_comments(df: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_per_group(df, "video_id", "like_count", k)


def top_comments_per_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most-liked comments of each video, ranked 1..10."""
    top = top_comments(comments(spark, tables_dir))
    return top.select(*KEY, "video_id", F.col("rank").cast("int"), "comment_id", "like_count")


def dedupe_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comment id, the first in input order, with its copy count."""
    df = comments(spark, tables_dir).select(
        "comment_id", "video_id", "text", "like_count", "published_at", "source_lang", "source_file", "line_no"
    )
    return dedupe_first(df, "comment_id", count_col="n_copies")


def catalog(video_meta: DataFrame) -> DataFrame:
    """One metadata row per video: Portuguese file rows win, then file, line."""
    cols = ["video_id", "title", "channel_title", "published_at", "view_count", "source_lang", "source_file", "line_no"]
    first = dedupe_first(video_meta.select(*cols), "video_id")
    return first.select("video_id", "title", "channel_title", "published_at", "view_count", "source_lang")


def video_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The video metadata catalog, one row per video."""
    return catalog(table(spark, tables_dir, "video_meta"))


def attach_metadata(labels: DataFrame, videos: DataFrame) -> DataFrame:
    """Labelled comments with title and channel; unknown videos get nulls."""
    return labels.join(videos.select("video_id", "title", "channel_title"), "video_id", "left")


def attach_video_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled comment with its video's title and channel."""
    labels = table(spark, tables_dir, "comment_labels").select("comment_id", "video_id", "like_count", "is_ai_related")
    out = attach_metadata(labels, video_catalog(spark, tables_dir))
    return out.select("comment_id", "video_id", "like_count", "is_ai_related", "title", "channel_title")


def first_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments of the first ten distinct videos in input order."""
    df = comments(spark, tables_dir)
    chosen = first_groups(df, "video_id", 10, order=input_order_struct())
    return keep_groups(df.select(*KEY, "video_id"), chosen, "video_id").select(
        *KEY, "video_id", F.col("group_rank").cast("int")
    )


def pending_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top comments per video not yet in the saved labels (taken after top-k)."""
    top = top_comments(comments(spark, tables_dir))
    return pending(top, table(spark, tables_dir, "comment_labels"))


def pending_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resume set: top-liked comments per video not yet labelled."""
    return pending_rows(spark, tables_dir).select(*KEY, "comment_id", "video_id", "like_count")


def packed_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pack_rows(pending_rows(spark, tables_dir), pack_order(), PACK_SIZE)


def prompt_packs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending comments cut into packs of five, with each member's position."""
    return packed_pending(spark, tables_dir).select(*KEY, "pack_id", "pos", "comment_id")


def classification_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user message of each pack of pending comments."""
    packs = gather_packs(packed_pending(spark, tables_dir), ["text"])
    return packs.select(
        "pack_id",
        F.size("members").cast("int").alias("n_members"),
        PR.numbered_comments("members").alias("user_message"),
    )


def language_subset(spark: SparkSession, tables_dir: str, lang: str = "pt") -> DataFrame:
    """Labelled comments whose detected language is ``lang``."""
    df = table(spark, tables_dir, "comment_labels")
    return filter_language(df, lang, "detected_lang").select("comment_id", "video_id", "detected_lang", "is_ai_related")


def ai_share_top_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per video, among its ten most-liked comments of more than three words,
    how many are labelled and how many of those are AI-related."""
    top = top_comments(filter_min_words(comments(spark, tables_dir)))
    labels = table(spark, tables_dir, "comment_labels").groupBy("comment_id").agg(
        F.max(F.col("is_ai_related").cast("int")).alias("_ai")
    )
    joined = top.select("video_id", "comment_id").join(labels, "comment_id", "left")
    agg = joined.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_top"),
        F.count("_ai").alias("n_labelled"),
        F.count_if(F.col("_ai") == 1).alias("n_ai"),
    )
    return agg.withColumn("ai_share", F.try_divide(F.col("n_ai"), F.col("n_labelled")).cast("double"))


# Reference SQL (DuckDB). Input order: pt rows first, then file, then line.
INPUT_ORDER_SQL = "(source_lang <> 'pt'), source_file, line_no"

TOP_COMMENTS_PER_VIDEO_SQL = f"""
SELECT source_file, line_no, video_id, CAST(rank AS INTEGER) AS rank, comment_id, like_count FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY like_count DESC NULLS LAST, {INPUT_ORDER_SQL}) AS rank
  FROM raw_comments WHERE video_id IS NOT NULL
) WHERE rank <= 10
"""

DEDUPE_COMMENTS_SQL = f"""
SELECT comment_id, video_id, text, like_count, published_at, source_lang, source_file, line_no, n_copies FROM (
  SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY {INPUT_ORDER_SQL}) AS k,
         count(*) OVER (PARTITION BY comment_id) AS n_copies
  FROM raw_comments
) WHERE k = 1
"""

VIDEO_CATALOG_SQL = f"""
SELECT video_id, title, channel_title, published_at, view_count, source_lang FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY {INPUT_ORDER_SQL}) AS k FROM video_meta
) WHERE k = 1
"""

ATTACH_VIDEO_METADATA_SQL = f"""
WITH cat AS ({VIDEO_CATALOG_SQL})
SELECT l.comment_id, l.video_id, l.like_count, l.is_ai_related, c.title, c.channel_title
FROM comment_labels l LEFT JOIN cat c ON l.video_id = c.video_id
"""

FIRST_VIDEOS_SQL = f"""
WITH firsts AS (
  SELECT video_id, min(struct_pack(l := CAST(source_lang <> 'pt' AS INTEGER), f := source_file, n := line_no)) AS first_seen
  FROM raw_comments WHERE video_id IS NOT NULL GROUP BY video_id
),
chosen AS (SELECT video_id, CAST(row_number() OVER (ORDER BY first_seen) AS INTEGER) AS group_rank
           FROM firsts ORDER BY first_seen LIMIT 10)
SELECT r.source_file, r.line_no, r.video_id, c.group_rank FROM raw_comments r JOIN chosen c ON r.video_id = c.video_id
"""

_PENDING_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY like_count DESC NULLS LAST, {INPUT_ORDER_SQL}) AS rank
  FROM raw_comments WHERE video_id IS NOT NULL
) t WHERE rank <= 10 AND comment_id NOT IN (SELECT comment_id FROM comment_labels WHERE comment_id IS NOT NULL)
"""

PENDING_COMMENTS_SQL = f"SELECT source_file, line_no, comment_id, video_id, like_count FROM ({_PENDING_ROWS_SQL})"

_PACKED_SQL = f"""
SELECT *, row_number() OVER (ORDER BY video_id, like_count DESC NULLS LAST, {INPUT_ORDER_SQL}) - 1 AS i
FROM ({_PENDING_ROWS_SQL})
"""

PROMPT_PACKS_SQL = f"""
SELECT source_file, line_no, CAST(i // 5 AS BIGINT) AS pack_id, CAST(i % 5 + 1 AS INTEGER) AS pos, comment_id
FROM ({_PACKED_SQL})
"""

CLASSIFICATION_PROMPTS_SQL = f"""
SELECT CAST(i // 5 AS BIGINT) AS pack_id, CAST(count(*) AS INTEGER) AS n_members,
       'Comments:' || string_agg(chr(10) || CAST(i % 5 + 1 AS VARCHAR) || '. "' || coalesce(text, 'None') || '"', '' ORDER BY i)
         AS user_message
FROM ({_PACKED_SQL}) GROUP BY i // 5
"""

LANGUAGE_SUBSET_SQL = """
SELECT comment_id, video_id, detected_lang, is_ai_related FROM comment_labels WHERE detected_lang = 'pt'
"""

AI_SHARE_TOP_COMMENTS_SQL = f"""
WITH words AS (
  SELECT *, len(regexp_extract_all(coalesce(text, ''), '[^\\x{{09}}-\\x{{0D}}\\x{{1C}}-\\x{{20}}\\x{{85}}\\p{{Z}}]+')) AS wc
  FROM raw_comments
),
top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY like_count DESC NULLS LAST, {INPUT_ORDER_SQL}) AS rank
    FROM words WHERE wc > 3 AND video_id IS NOT NULL
  ) WHERE rank <= 10
),
lab AS (SELECT comment_id, max(CAST(is_ai_related AS INTEGER)) AS ai FROM comment_labels GROUP BY comment_id)
SELECT t.video_id, count(*) AS n_top, count(l.ai) AS n_labelled, count(*) FILTER (WHERE l.ai = 1) AS n_ai,
       CASE WHEN count(l.ai) > 0 THEN count(*) FILTER (WHERE l.ai = 1) / count(l.ai) END AS ai_share
FROM top t LEFT JOIN lab l ON t.comment_id = l.comment_id GROUP BY t.video_id
"""
