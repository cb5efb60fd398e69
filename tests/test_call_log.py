"""Labels rebuilt from the call log, and agreement of models, against plain loops."""

from __future__ import annotations

import pytest

from murmur.operators.labels import unpack_labels
from murmur.plans import call_log, selection
from murmur.plans.labelling import read_results
from tests.conftest import data_dir


def logged(spark, tables):
    calls = spark.read.parquet(f"{data_dir(tables)}/label_replies.parquet")
    return [r for r in unpack_labels(calls, keep=("call_id", "model", "created_at")).collect() if r.comment_id is not None]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_latest_usable_labels_win(spark, tables):
    best = {}
    for r in sorted(logged(spark, tables), key=lambda r: (r.parse_status == "ok", r.created_at, r.call_id, r.pos)):
        best[r.comment_id] = r
    known = {r.comment_id: r for r in selection.dedupe_comments(spark, data_dir(tables)).collect()}
    got = call_log.rebuild_labels_from_log(spark, data_dir(tables)).collect()
    assert len(got) == len(best)
    for r in got:
        want = best[r.comment_id]
        assert (r.keywords, r.topics, r.is_ai_related, r.raw_output, r.parse_status) == (want.keywords, want.topics, want.is_ai_related, want.raw_output, want.parse_status)
        row = known.get(r.comment_id)
        assert r.video_id == (row.video_id if row else None) and r.detected_lang


def test_labelling_goes_on_from_rebuilt_labels(spark, tmp_path):
    path = str(tmp_path / "labels")
    call_log.rebuild_labels_from_log(spark, data_dir("odd")).write.parquet(path)
    assert read_results(spark, path).where("comment_id is not null").count() > 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_agreement_equals_a_plain_loop(spark, tables):
    last = {}
    for r in sorted(logged(spark, tables), key=lambda r: (r.created_at, r.call_id, r.pos)):
        if r.parse_status == "ok":
            last[r.model, r.comment_id] = (r.is_ai_related, {t for t in r.topics if t is not None})
    pairs = {}
    for (model, comment), a in last.items():
        for other in {m for m, _ in last}:
            if model < other and (other, comment) in last:
                pairs.setdefault((model, other), []).append((a, last[other, comment]))
    got = {(r.model_a, r.model_b): r for r in call_log.compare_label_models(spark, data_dir(tables)).collect()}
    assert set(got) == set(pairs)
    for key, both in pairs.items():
        r, n = got[key], len(both)
        assert (r.n_comments, r.n_ai_a, r.n_ai_b) == (n, sum(a[0] for a, _ in both), sum(b[0] for _, b in both))
        assert r.ai_agreement == pytest.approx(sum(a[0] == b[0] for a, b in both) / n)
        overlap = sum(len(a[1] & b[1]) / len(a[1] | b[1]) if a[1] | b[1] else 1 for a, b in both) / n
        assert r.topic_overlap == pytest.approx(overlap)
