"""Per-comment text queries: word counts, cleaning steps, normalisation.

Each cleaning step works on the lower-cased comment text and keeps null as
null. Text work is spread over the cluster before it starts, since a comment
table often arrives as few large Parquet splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import text as T
from murmur.functions.dates import month_of
from murmur.operators import normalize as N
from murmur.operators import stats as S
from murmur.operators.selection import filter_min_words
from murmur.plans.common import KEY, comments, spread, table


def _step(spark: SparkSession, tables_dir: str, fn, out: str) -> DataFrame:
    df = spread(comments(spark, tables_dir).select(*KEY, "text"))
    return df.select(*KEY, fn(T.lower("text")).alias(out))


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per comment (null, empty and blank text count 0)."""
    df = comments(spark, tables_dir)
    return df.select(*KEY, T.word_count("text").alias("word_count"))


def min_word_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments with more than three words, the cheap pre-model filter."""
    df = comments(spark, tables_dir)
    return filter_min_words(df, count_col="word_count").select(*KEY, "comment_id", "word_count")


def extract_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct domain-like strings per comment, first seen first."""
    return _step(spark, tables_dir, T.extract_domains, "domains")


def strip_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments with URLs, e-mail addresses and bare domains deleted."""
    return _step(spark, tables_dir, T.strip_links, "stripped")


def fold_ascii(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments folded to ASCII through NFKD."""
    return _step(spark, tables_dir, T.fold_ascii, "folded")


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments with everything but ASCII letters, digits and whitespace deleted."""
    return _step(spark, tables_dir, T.strip_punctuation, "stripped")


def strip_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments with stand-alone numbers deleted."""
    return _step(spark, tables_dir, T.strip_numbers, "stripped")


def collapse_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments with immediately repeated words or phrases reduced to one copy."""
    return _step(spark, tables_dir, T.collapse_repeats, "collapsed")


def _replaced(spark: SparkSession, tables_dir: str, out: str, changes: DataFrame) -> DataFrame:
    df = _step(spark, tables_dir, T.tokens, out)
    return N.replace_words(df, out, changes).withColumn(out, T.join_tokens(out))


def remove_stopwords_en(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments without English stopwords, order and repeats kept."""
    return _replaced(spark, tables_dir, "filtered", N.stopwords_of(table(spark, tables_dir, "stopwords"), "en"))


def remove_stopwords_pt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments without Portuguese stopwords; negations and vocês are kept."""
    return _replaced(spark, tables_dir, "filtered", N.stopwords_of(table(spark, tables_dir, "stopwords"), "pt"))


def lemmatize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment tokens replaced by their noun lemma from the lexicon."""
    return _replaced(spark, tables_dir, "lemmatized", N.lemmas_of(table(spark, tables_dir, "lemma_lexicon")))


def normalize_full_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English comments normalised with a lexicon that their own vocabulary completes."""
    df = spread(comments(spark, tables_dir).where(F.col("source_lang") == "en").select(*KEY, "text"))
    out = N.normalize_with_own_words(df, table(spark, tables_dir, "stopwords"), table(spark, tables_dir, "lemma_lexicon"))
    return out.select(*KEY, "normalized_text")


def normalize_comments_en(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English-normalised text and extracted domains of every comment."""
    df = spread(comments(spark, tables_dir).select(*KEY, "text"))
    out = N.normalize_en(df, table(spark, tables_dir, "stopwords"), table(spark, tables_dir, "lemma_lexicon"))
    return out.select(*KEY, "normalized_text", "extracted_domains")


def normalize_comments_pt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portuguese-normalised text and extracted domains of every comment."""
    df = spread(comments(spark, tables_dir).select(*KEY, "text"))
    out = N.normalize_pt(df, table(spark, tables_dir, "stopwords"))
    return out.select(*KEY, "normalized_text", "extracted_domains")


def length_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comment normalised by its file's language, with word counts."""
    df = spread(comments(spark, tables_dir).select(*KEY, "source_lang", "text"))
    out = N.normalize_by_language(df, table(spark, tables_dir, "stopwords"), table(spark, tables_dir, "lemma_lexicon"))
    return N.with_length_metrics(out)


def length_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and normalised word counts and their difference per comment."""
    return length_rows(spark, tables_dir).select(
        *KEY, "source_lang", "word_count", "word_count_regular", "word_count_delta"
    )


def describe_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-count statistics per source language; English truncated to integers."""
    cols = ["word_count", "word_count_regular", "word_count_delta"]
    rows = length_rows(spark, tables_dir).select("source_lang", *cols).cache()
    en = S.describe(rows.filter(F.col("source_lang") == "en"), cols, ["source_lang"], as_int=True)
    other = S.describe(rows.filter(F.col("source_lang") != "en"), cols, ["source_lang"])
    return en.unionByName(other)


def word_count_ecdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of comments at or below each normalised word count, per language."""
    rows = length_rows(spark, tables_dir).select("source_lang", "word_count")
    return S.ecdf(rows, "word_count", ["source_lang"])


def word_count_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate raw word-count quantiles per source language."""
    df = comments(spark, tables_dir).select("source_lang", T.word_count("text").alias("wc"))
    out = S.approx_quantiles(df, "wc", ["source_lang"], [0.25, 0.5, 0.75, 0.9, 0.99])
    return out.select("source_lang", "p", "n", F.col("value").cast("int").alias("value"))


def publish_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication month of each comment, null when the time is unparsable."""
    df = comments(spark, tables_dir)
    return df.select(*KEY, month_of("published_at").alias("month"))


def monthly_comment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments and distinct comment ids per month and source language."""
    df = comments(spark, tables_dir).select(month_of("published_at").alias("month"), "source_lang", "comment_id")
    return (
        df.filter(F.col("month").isNotNull())
        .groupBy("month", "source_lang")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("comment_id").alias("n_distinct"))
    )


def domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments mentioning each domain, ranked by frequency (ties share a rank)."""
    df = spread(comments(spark, tables_dir).select("text"))
    doms = df.select(F.explode(T.extract_domains(T.lower("text"))).alias("domain"))
    counts = doms.groupBy("domain").agg(F.count(F.lit(1)).alias("n_comments"))
    return S.dense_rank_desc(counts, "n_comments").select("domain", "n_comments", "rank")


# Reference SQL (DuckDB). Words are runs of characters other than Python's
# whitespace (U+0009-U+000D, U+001C-U+0020, U+0085 and category Z).
WORD_COUNT_SQL = "len(regexp_extract_all(coalesce({c}, ''), '[^\\x{{09}}-\\x{{0D}}\\x{{1C}}-\\x{{20}}\\x{{85}}\\p{{Z}}]+'))"

WORD_COUNTS_SQL = f"""
SELECT source_file, line_no, CAST({WORD_COUNT_SQL.format(c="text")} AS INTEGER) AS word_count FROM raw_comments
"""

MIN_WORD_FILTER_SQL = f"""
SELECT source_file, line_no, comment_id, CAST({WORD_COUNT_SQL.format(c="text")} AS INTEGER) AS word_count
FROM raw_comments WHERE {WORD_COUNT_SQL.format(c="text")} > 3
"""


def _month(c: str) -> str:
    from murmur.plans.exploration import MONTH_SQL

    return MONTH_SQL.format(c=c)


PUBLISH_MONTH_SQL = f"SELECT source_file, line_no, {_month('published_at')} AS month FROM raw_comments"

MONTHLY_COMMENT_COUNTS_SQL = f"""
WITH m AS (SELECT {_month('published_at')} AS month, source_lang, comment_id FROM raw_comments)
SELECT month, source_lang, count(*) AS n, count(DISTINCT comment_id) AS n_distinct
FROM m WHERE month IS NOT NULL GROUP BY month, source_lang
"""
