"""Transcripts longer than the model's context, repeated ones, and reruns."""

from __future__ import annotations

import random

from murmur.functions import transcripts as T
from murmur.operators.inference import BackendSpec
from murmur.plans import transcripts
from murmur.session import new_work_dir
from tests.conftest import data_dir


def _never():
    raise RuntimeError("the model must not be loaded")


class Talkative:
    """Answers made up for the test: some fields are missing or of the wrong type."""

    def generate(self, prompts, max_tokens):
        return ['{"summary": 5, "topics": "war", "keywords": [1.50, "a"], "conf_total": 1.5, "conf_rationale": 0.25}' if "good" in p[-1]["content"] else "no idea " * 50 for p in prompts]


def test_last_window_changes_the_labels(spark):
    filler = "the weather is fine today " * 100
    df = spark.createDataFrame([(1, filler), (2, filler + "robots"), (3, filler + "robots"), (4, " \n"), (5, None)], "doc_id long, text string")
    path = new_work_dir(spark, "test-transcripts")
    got = {r.doc_id: r for r in transcripts.classify_transcripts(spark, df, path, window_chars=500, overlap_chars=50).collect()}
    assert set(got) == {1, 2, 3}
    assert not got[1].is_ai_related and got[2].is_ai_related and "robots" in got[2].topics
    assert got[2][1:] == got[3][1:] and got[2].raw_output is None
    again = transcripts.classify_transcripts(spark, df, path, BackendSpec(_never, "never"))
    assert again.count() == 3


def test_windows_cover_the_text(spark):
    for n in (1, 99, 100, 101, 190, 191, 1000):
        text = "".join(chr(97 + i % 26) for i in range(n))
        rows = transcripts.windows(spark.createDataFrame([("k", text)], "key string, text string"), 100, 10).orderBy("nth").collect()
        assert rows[0].window + "".join(r.window[10:] for r in rows[1:]) == text


def test_missing_and_wrong_fields(spark):
    df = spark.createDataFrame([(1, "good"), (2, "bad")], "doc_id long, text string")
    path = new_work_dir(spark, "test-transcripts")
    got = {r.doc_id: r for r in transcripts.classify_transcripts(spark, df, path, BackendSpec(Talkative, "talkative")).collect()}
    assert tuple(got[1])[1:] == (None, [], ["1.50", "a"], False, None, 0.25, None, None)
    assert tuple(got[2])[1:] == (None, [], [], False, None, None, None, ("no idea " * 50)[:200])


def test_order_of_windows_does_not_matter():
    rng = random.Random(1)
    windows = [(i, None if i == 3 else {"summary": f"s{i}", "topics": [f"t{i % 3}", "war"], "keywords": [f"k{i}"], "is_ai_related": i == 5} | dict.fromkeys(T.SCORES, i / 10)) for i in range(6)]
    first = T.merge(windows)
    assert first["topics"][0] == "war" and first["summary"] == "s0 s1 s2 s4 s5" and first["is_ai_related"]
    for _ in range(20):
        rng.shuffle(windows)
        assert T.merge(windows) == first
    assert T.merge([(0, None)]) is None


def test_every_document_with_text_has_labels(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").where("trim(text) != ''")
    assert transcripts.label_documents(spark, data_dir("odd")).count() == docs.count()
