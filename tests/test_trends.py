"""Trend reports against SQL and small tables with known answers."""

from __future__ import annotations

import pytest

from murmur.plans import text, trends
from murmur.plans.exports import read_comment_exports
from tests.compare import duck, spark_rows, sql_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (trends.label_agreement, trends.LABEL_AGREEMENT_SQL),
        (trends.keyword_video_spread, trends.KEYWORD_VIDEO_SPREAD_SQL),
        (lambda s, d: trends.channel_ai_share(s, d).drop("channel_title"), trends.CHANNEL_AI_SHARE_SQL),
    ],
)
def test_query_matches_sql(spark, tables, query, sql):
    df = query(spark, data_dir(tables))
    assert spark_rows(df) == sql_rows(duck(data_dir(tables)), sql, df.columns)


def test_spam_domains_never_exceed_all_domains(spark):
    every = {r.domain: r.n_comments for r in text.domain_counts(spark, data_dir("sf0.01")).collect()}
    spam = trends.spam_domains(spark, data_dir("sf0.01")).collect()
    assert spam and all(r.n_comments <= every[r.domain] for r in spam)


def test_combined_sources_keep_every_row(spark):
    tables = data_dir("odd")
    both = trends.combine_comment_sources(spark, tables)
    scraped = spark.read.parquet(f"{tables}/raw_comments.parquet").count()
    assert both.count() == scraped + read_comment_exports(spark, tables).count()


def test_topic_shares_follow_the_months_rows(spark, tmp_path):
    rows = [("2024-01-05", ["a", "a", "b"]), ("2024-01-31T23:30:00-02:00", ["a"]), ("2024-01-07 10:00", None), ("soon", ["a"])]
    spark.createDataFrame(rows, "published_at string, topics array<string>").write.parquet(str(tmp_path / "comment_labels.parquet"))
    got = {(r.month, r.topic): (r.n_comments, r.share) for r in trends.topic_monthly_trend(spark, str(tmp_path)).collect()}
    assert got == {("2024-01", "a"): (1, 0.5), ("2024-01", "b"): (1, 0.5), ("2024-02", "a"): (1, 1.0)}
