"""Corpus preparation, length metrics and labels of groups against known values."""

from __future__ import annotations

import pytest

from murmur.functions import cleaning
from murmur.plans import corpus, labelling, text
from tests.conftest import data_dir


def words(value):
    return len((value or "").split())


@pytest.mark.parametrize("lang", ["en", "pt"])
def test_corpus_keeps_what_is_detected_and_normalises_it(spark, lang):
    folder = data_dir("sf0.001")
    got = {(r.source_file, r.line_no): r for r in corpus.prepare_corpus(spark, folder, lang).collect()}
    detected = corpus.detect_language(spark, folder).where(f"detected_language = '{lang}'").select("source_file", "line_no").collect()
    normal = text.normalize_comments_en if lang == "en" else text.normalize_comments_pt
    expected = {(r.source_file, r.line_no): r for r in normal(spark, folder).collect()}
    files = {f"{r.source_file}" for r in spark.read.parquet(f"{folder}/raw_comments.parquet").where(f"source_lang = '{lang}'").select("source_file").distinct().collect()}
    assert set(got) == {tuple(r) for r in detected if r.source_file in files}
    for key, row in got.items():
        assert (row.normalized_text, row.extracted_domains) == expected[key][2:]
        assert row.word_count == words(row.normalized_text) and row.word_count_regular == words(row.text)
        assert row.word_count_delta == row.word_count_regular - row.word_count


def test_language_is_detected_once(spark):
    plan = corpus.prepare_corpus_pt(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("detect(text") == 1


def test_group_labels(spark):
    # Comments made up for the test.
    rows = [("v1", f"robots write code {i}", i, "pt", "f", i) for i in range(12)] + [("v2", "gato", None, "en", "g", 1), (None, "robots", 5, "en", "g", 2)]
    df = spark.createDataFrame(rows, "video_id string, text string, like_count long, source_lang string, source_file string, line_no long")
    got = {r.video_id: r for r in labelling.classify_groups(df).collect()}
    assert set(got) == {"v1", "v2"}
    assert got["v1"].n_comments == 10 and got["v1"].is_ai_related and "robots" in got["v1"].topics and "robots" in got["v1"].keywords
    assert got["v2"].n_comments == 1 and not got["v2"].is_ai_related and got["v2"].raw_output is None


def test_corpus_reads_each_text_once(spark):
    """Detecting, cleaning and counting share one pass over the texts."""
    for prepare in (corpus.prepare_corpus_pt, corpus.prepare_corpus_en):
        plan = prepare(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1
