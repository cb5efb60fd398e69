"""Summary queries against plain Python over the same rows."""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
import pytest

from murmur.functions import patterns as P
from murmur.operators import stats as S
from murmur.operators.inference import SCREENING_BACKEND
from murmur.operators.selection import filter_min_words
from murmur.plans import corpus, reporting, screening, text, trends
from murmur.plans.exports import read_comment_exports
from tests.compare import spark_rows
from tests.conftest import data_dir


def stored_rows(tables: str, name: str) -> list[dict]:
    rows = pd.read_parquet(f"{data_dir(tables)}/{name}.parquet", dtype_backend="pyarrow")
    return rows.astype(object).where(rows.notna(), None).to_dict("records")


def ranked(counts: Counter) -> set[tuple]:
    places = {n: i for i, n in enumerate(sorted(set(counts.values()), reverse=True), 1)}
    return {(key, n, places[n]) for key, n in counts.items()}


def domains(value: str | None) -> set[str]:
    return set(re.findall(P.PY_DOMAIN, (value or "").lower()))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_domain_counts(spark, tables):
    every = Counter(d for r in stored_rows(tables, "raw_comments") for d in domains(r["text"]))
    assert {tuple(r) for r in text.domain_counts(spark, data_dir(tables)).collect()} == ranked(every)
    screened = screening.screened_rows(spark, data_dir(tables)).where("is_spam").select("text").collect()
    spam = Counter(d for r in screened for d in domains(r.text))
    assert {tuple(r) for r in trends.spam_domains(spark, data_dir(tables)).collect()} == ranked(spam)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_report_summary(spark, tables):
    shown: dict[str, list] = {}
    for r in stored_rows(tables, "comment_labels"):
        if r["video_id"] is not None and (r["video_id"] in shown or len(shown) < 10):
            shown.setdefault(r["video_id"], []).append(r["is_ai_related"])
    expected = {(i, video, len(flags), flags.count(True)) for i, (video, flags) in enumerate(shown.items(), 1)}
    assert {tuple(r) for r in reporting.report_summary(spark, data_dir(tables)).collect()} == expected


def test_word_count_summaries(spark):
    folder = data_dir("sf0.001")
    rows = text.length_metrics(spark, folder).toPandas()
    found = {(r["source_lang"], r["column"]): r for r in text.describe_word_counts(spark, folder).collect()}
    assert len(found) == 3 * rows.source_lang.nunique()
    for (lang, column), r in found.items():
        want = rows[rows.source_lang == lang][column].describe()
        for name, value in zip(["count", "mean", "std", "min", "q25", "q50", "q75", "max"], want, strict=True):
            assert r[name] == (int(value) if lang == "en" else pytest.approx(value))
    for r in text.word_count_ecdf(spark, folder).collect():
        counts = rows[rows.source_lang == r["source_lang"]].word_count
        assert (r["n"], r["share"]) == ((counts == r["word_count"]).sum(), pytest.approx((counts <= r["word_count"]).mean()))


def test_language_retention(spark):
    folder = data_dir("sf0.001")
    languages = {(r["source_file"], r["line_no"]): r["source_lang"] for r in stored_rows("sf0.001", "raw_comments")}
    total = Counter(languages.values())
    detected = corpus.detect_language(spark, folder).collect()
    kept = Counter(r.detected_language for r in detected if languages[r.source_file, r.line_no] == r.detected_language)
    expected = {(lang, n, kept[lang], n - kept[lang], kept[lang] / n) for lang, n in total.items()}
    assert {tuple(r) for r in corpus.language_retention(spark, folder).collect()} == expected


def test_combined_sources_keep_all_values(spark):
    folder = data_dir("odd")
    columns = ["comment_id", "video_id", "text", "like_count", "published_at", "source_lang", "source_file", "line_no"]
    scraped = spark.read.parquet(f"{folder}/raw_comments.parquet").select("author_name", *columns)
    exported = read_comment_exports(spark, folder).withColumnRenamed("file_name", "source_file").selectExpr("null AS author_name", *columns)
    both = trends.combine_comment_sources(spark, folder).select("author_name", *columns)
    assert spark_rows(both) == sorted(spark_rows(scraped) + spark_rows(exported), key=repr)


def test_stages_count_what_the_ones_before_keep(spark):
    rows = spark.createDataFrame([(1, True), (2, False), (3, None), (4, True)], "n int, good boolean")
    got = S.retention(rows, {"large": rows.n > 1, "good": rows.good, "none": rows.n > 9}).collect()
    assert [tuple(r) for r in got] == [("large", 4, 3, 1, 0.75), ("good", 3, 1, 2, 1 / 3), ("none", 1, 0, 1, 0.0)]
    assert [tuple(r) for r in S.retention(rows.where("n > 9"), {"large": rows.n > 1}).collect()] == [("large", 0, 0, 0, None)]


def test_live_screening_keeps_all_columns(spark):
    comments = filter_min_words(spark.read.parquet(f"{data_dir('odd')}/raw_comments.parquet"))
    live = screening.screen(comments, backend=SCREENING_BACKEND)
    assert spark_rows(live.select(comments.columns)) == spark_rows(comments)
    kept = screening.screen_with_reply_store(spark, data_dir("odd")).select("source_file", "line_no", "is_spam", "detected_lang")
    assert spark_rows(live.select(kept.columns)) == spark_rows(kept)
