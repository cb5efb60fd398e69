"""Screening: drop short comments, attach spam and language verdicts, drop spam.

The verdicts come from a screening model's free-text replies. With a replay
table of earlier replies (``screening_replies``) a comment's reply is its
latest one (ties to the greatest reply text); a comment without one reads
as an empty reply. With a live backend, each comment that passes the word
filter gets one screening prompt and the reply is parsed the same way.

The whole screening is one narrow pass over the comments plus one join with
the replies, which are first reduced to one row per comment (combined
map-side, so a comment with many re-runs does not skew the join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from murmur.functions import prompts as PR
from murmur.functions.text import word_count
from murmur.functions.verdicts import language_verdict, spam_verdict
from murmur.operators import stats as S
from murmur.operators.inference import SCREENING_BACKEND, BackendSpec, generate
from murmur.operators.reply_store import with_replies
from murmur.operators.selection import filter_min_words
from murmur.plans.common import KEY, comments, spread, table
from murmur.session import new_work_dir
from murmur.sources.exports import EXPORT_FIELDS, read_files
from murmur.sources.sinks import write_clean

CLEAN_COLUMNS = (
    "comment_id",
    "video_id",
    "text",
    "like_count",
    "published_at",
    "detected_lang",
    "source_lang",
    "source_file",
    "line_no",
)
CLEAN_SCHEMA = StructType(
    [
        StructField("comment_id", StringType()),
        StructField("video_id", StringType()),
        StructField("text", StringType()),
        StructField("like_count", LongType()),
        StructField("published_at", StringType()),
        StructField("detected_lang", StringType()),
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("source_lang", StringType()),
    ]
)
SCREENING_MAX_TOKENS = 64


def latest_replies(replies: DataFrame) -> DataFrame:
    """One reply per comment: the latest, ties to the greatest reply text."""
    last = F.max(F.struct(F.col("created_at"), F.col("reply")))
    return replies.groupBy("comment_id").agg(last.alias("_l")).select("comment_id", F.col("_l.reply").alias("reply"))


def attach_verdicts(df: DataFrame, reply: str = "reply") -> DataFrame:
    """Add ``is_spam`` and ``detected_lang`` from a reply column."""
    return df.withColumn("is_spam", spam_verdict(reply)).withColumn("detected_lang", language_verdict(reply))


def screen(candidates: DataFrame, replies: DataFrame | None = None, backend: BackendSpec | None = None) -> DataFrame:
    """Verdicts for every row of ``candidates`` (already word-filtered).

    Give either a replay table of replies or a live backend.
    """
    if replies is not None:
        joined = candidates.join(latest_replies(replies), "comment_id", "left")
        return attach_verdicts(joined)
    if backend is None:
        raise ValueError("screening needs a replay table of replies or a model backend")
    answers = generate(
        candidates.withColumn("user_message", PR.screening_user_message("text")),
        backend,
        PR.SCREENING_SYSTEM_PROMPT,
        "user_message",
        candidates.columns,
        SCREENING_MAX_TOKENS,
        answer_prefix=PR.SCREENING_ANSWER_PREFIX,
    )
    return attach_verdicts(answers)


def preprocess(comments_df: DataFrame, replies: DataFrame | None = None, backend: BackendSpec | None = None) -> DataFrame:
    """Clean comments: more than three words and not spam.

    Repeated comment rows are judged and kept separately; all columns but the
    verdicts are copied unchanged.
    """
    candidates = filter_min_words(spread(comments_df))
    screened = screen(candidates, replies, backend)
    return screened.filter(~F.col("is_spam")).select(*CLEAN_COLUMNS)


def run_preprocessing(
    spark: SparkSession,
    comments_df: DataFrame,
    output_path: str,
    replies: DataFrame | None = None,
    backend: BackendSpec | None = None,
) -> DataFrame:
    """Screen and write clean comments as Parquet partitioned by source
    language; returns the written dataset."""
    write_clean(preprocess(comments_df, replies, backend), output_path)
    return spark.read.schema(CLEAN_SCHEMA).parquet(output_path).select(*CLEAN_COLUMNS)


def preprocess_files(
    spark: SparkSession,
    sources: list[tuple[str, str]],
    output_path: str,
    replies: DataFrame | None = None,
    backend: BackendSpec | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Screen the comments of export files, given as (path, language).

    Records with more fields than the header are left out, and written to
    ``quarantine_path`` if one is given. Returns the written clean comments;
    ``source_file`` and ``line_no`` say where each record starts.
    """
    records = read_files(spark, sources)
    fits = F.col("n_fields") <= len(EXPORT_FIELDS)
    if quarantine_path:
        records.where(~fits).write.mode("errorifexists").parquet(quarantine_path)
    kept = records.where(fits).drop("n_fields").withColumnRenamed("file_name", "source_file")
    return run_preprocessing(spark, kept, output_path, replies, backend)


def preprocess_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean comments, replayed from the recorded screening replies and
    written under the checkpoint folder split by source language."""
    out = new_work_dir(spark, "clean-comments")
    return run_preprocessing(spark, comments(spark, tables_dir), out, replies=table(spark, tables_dir, "screening_replies"))


def clean_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean comments without writing them (the plan of the screening job)."""
    return preprocess(comments(spark, tables_dir), replies=table(spark, tables_dir, "screening_replies"))


def screening_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The screening prompt's user message for each comment passing the filter."""
    df = filter_min_words(comments(spark, tables_dir))
    return df.select(*KEY, "comment_id", PR.screening_user_message("text").alias("user_message"))


def spam_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spam flag of every recorded screening reply."""
    df = table(spark, tables_dir, "screening_replies")
    return df.select("comment_id", "created_at", "reply", spam_verdict("reply").alias("is_spam"))


def language_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language code of every recorded screening reply."""
    df = table(spark, tables_dir, "screening_replies")
    return df.select("comment_id", "created_at", "reply", language_verdict("reply").alias("detected_lang"))


def screened_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments passing the word filter, with verdicts from the latest reply."""
    return screen(filter_min_words(comments(spark, tables_dir)), replies=table(spark, tables_dir, "screening_replies"))


def screen_with_store(comments_df: DataFrame, store_path: str, backend: BackendSpec = SCREENING_BACKEND) -> DataFrame:
    """Verdicts for comments of more than three words, each with the model's
    ``reply``. Replies are kept under ``store_path``, and only prompts that it
    doesn't have are sent."""
    rows = filter_min_words(comments_df).withColumn("user_message", PR.screening_user_message("text"))
    prompt = (PR.SCREENING_SYSTEM_PROMPT, "user_message", SCREENING_MAX_TOKENS, PR.SCREENING_ANSWER_PREFIX)
    return attach_verdicts(with_replies(rows, store_path, backend, *prompt)).drop("user_message")


def screen_with_reply_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screen all comments with a live model, starting with an empty store."""
    rows = comments(spark, tables_dir).select(*KEY, "comment_id", "text")
    return screen_with_store(rows, new_work_dir(spark, "reply-store")).drop("text")


def retention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept and dropped by the word filter and by the spam screen."""
    rows = comments(spark, tables_dir).select("comment_id", (word_count("text") > 3).alias("long_enough"))
    screened = screen(rows, replies=table(spark, tables_dir, "screening_replies"))
    return S.retention(screened, {"min_words": F.col("long_enough"), "not_spam": ~F.col("is_spam")})


def spam_rate_by_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screened comments and spam verdicts per video."""
    df = screened_rows(spark, tables_dir).filter(F.col("video_id").isNotNull())
    agg = df.groupBy("video_id").agg(F.count(F.lit(1)).alias("n_screened"), F.count_if("is_spam").alias("n_spam"))
    return agg.withColumn("spam_share", F.col("n_spam") / F.col("n_screened"))


def language_mix_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export search language against the screening model's language verdict."""
    df = screened_rows(spark, tables_dir)
    counts = df.groupBy("source_lang", "detected_lang").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("source_lang"))
    return counts.select("source_lang", "detected_lang", "n", (F.col("n") / total).alias("share"))


# Reference SQL (DuckDB). Python's whitespace as a class, for trimming.
_WS = "[\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\p{Z}]"
_NORMALIZED_REPLY_SQL = f"lower(regexp_replace(coalesce(reply, ''), '^{_WS}+|{_WS}+$', '', 'g'))"
_IS_SPAM_SQL = """(
  contains(r, 'final judgment: spam') OR contains(r, 'contains a scam') OR contains(r, 'is an advertisement')
  OR contains(r, 'spam: yes')
  OR (contains(r, 'is spam') AND NOT contains(r, 'is not spam'))
  OR ((contains(r, ' yes') OR contains(r, 'yes,')) AND contains(r, 'spam') AND NOT contains(r, 'not spam'))
)"""
_LANG_SQL = f"""CASE
  WHEN contains(r, 'english') THEN 'en'
  WHEN contains(r, 'portuguese') OR contains(r, 'português') THEN 'pt'
  WHEN contains(r, 'spanish') OR contains(r, 'español') THEN 'es'
  WHEN regexp_extract(r, 'language:{_WS}*([\\p{{L}}\\p{{N}}_]+)', 1) <> ''
    THEN substring(regexp_extract(r, 'language:{_WS}*([\\p{{L}}\\p{{N}}_]+)', 1), 1, 2)
  ELSE 'unknown'
END"""
_WORDS_SQL = f"len(regexp_extract_all(coalesce(text, ''), '[^\\x{{09}}-\\x{{0D}}\\x{{1C}}-\\x{{20}}\\x{{85}}\\p{{Z}}]+'))"

SPAM_VERDICTS_SQL = f"""
SELECT comment_id, created_at, reply, {_IS_SPAM_SQL} AS is_spam
FROM (SELECT *, {_NORMALIZED_REPLY_SQL} AS r FROM screening_replies)
"""

LANGUAGE_VERDICTS_SQL = f"""
SELECT comment_id, created_at, reply, {_LANG_SQL} AS detected_lang
FROM (SELECT *, {_NORMALIZED_REPLY_SQL} AS r FROM screening_replies)
"""

_SCREENED_SQL = f"""
WITH latest AS (
  SELECT comment_id, arg_max_null(reply, struct_pack(t := created_at, r := coalesce(reply, ''))) AS reply
  FROM screening_replies GROUP BY comment_id
),
cand AS (SELECT * FROM raw_comments WHERE {_WORDS_SQL} > 3),
joined AS (
  SELECT c.*, {_NORMALIZED_REPLY_SQL.replace('reply', 'l.reply')} AS r
  FROM cand c LEFT JOIN latest l ON c.comment_id = l.comment_id
)
SELECT *, {_IS_SPAM_SQL} AS is_spam, {_LANG_SQL} AS detected_lang FROM joined
"""

PREPROCESS_COMMENTS_SQL = f"""
SELECT comment_id, video_id, text, like_count, published_at, detected_lang, source_lang, source_file, line_no
FROM ({_SCREENED_SQL}) WHERE NOT is_spam
"""

SCREENING_PROMPTS_SQL = f"""
SELECT source_file, line_no, comment_id, 'Analyze: "' || substring(replace(text, chr(10), ' '), 1, 400) || '"' AS user_message
FROM raw_comments WHERE {_WORDS_SQL} > 3
"""

RETENTION_COUNTS_SQL = f"""
SELECT 'min_words' AS stage, count(*) AS total, count(*) FILTER (WHERE {_WORDS_SQL} > 3) AS kept,
       count(*) - count(*) FILTER (WHERE {_WORDS_SQL} > 3) AS dropped,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {_WORDS_SQL} > 3) / count(*) END AS kept_share
FROM raw_comments
UNION ALL
SELECT 'not_spam', count(*), count(*) FILTER (WHERE NOT is_spam), count(*) FILTER (WHERE is_spam),
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE NOT is_spam) / count(*) END
FROM ({_SCREENED_SQL})
"""

SPAM_RATE_BY_VIDEO_SQL = f"""
SELECT video_id, count(*) AS n_screened, count(*) FILTER (WHERE is_spam) AS n_spam,
       count(*) FILTER (WHERE is_spam) / count(*) AS spam_share
FROM ({_SCREENED_SQL}) WHERE video_id IS NOT NULL GROUP BY video_id
"""

LANGUAGE_MIX_BY_SOURCE_SQL = f"""
SELECT source_lang, detected_lang, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY source_lang) AS share
FROM ({_SCREENED_SQL}) GROUP BY source_lang, detected_lang
"""
