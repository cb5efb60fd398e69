"""Packing, resumable classification and the no-model-load rule."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from murmur.operators.inference import PROMPTS_AT_ONCE, BackendSpec, generate
from murmur.operators.packing import pack_rows
from murmur.plans.labelling import classify, read_results
from murmur.plans.selection import pack_order
from murmur.session import new_work_dir

CLEAN = (
    "comment_id string, video_id string, text string, like_count bigint, published_at string, "
    "detected_lang string, source_lang string, source_file string, line_no bigint"
)


def clean_rows(spark, per_video):
    rows = []
    line = 0
    for video, n, likes in per_video:
        for i in range(n):
            line += 1
            like = likes if likes is not None else i
            rows.append((f"{video}-c{i}", video, f"comment {i} about ai models", like, None, "en", "pt", "f.csv", line))
    return spark.createDataFrame(rows, CLEAN)


def test_packs_cross_videos(spark):
    df = clean_rows(spark, [("va", 3, None), ("vb", 4, None)])
    packs = pack_rows(df, pack_order(), 5).collect()
    sizes = {}
    for r in packs:
        sizes.setdefault(r.pack_id, set()).add(r.video_id)
    assert sorted(len([p for p in packs if p.pack_id == k]) for k in sizes) == [2, 5]
    assert sizes[0] == {"va", "vb"}


def test_pack_positions_cover_every_row_once(spark):
    df = clean_rows(spark, [(f"v{i:03d}", 1 + i % 7, None) for i in range(60)]).repartition(5)
    packs = pack_rows(df, pack_order(), 5, slices=4).collect()
    index = sorted(r.pack_id * 5 + r.pos - 1 for r in packs)
    assert index == list(range(df.count()))
    ordered = sorted(packs, key=lambda r: (r.video_id, -r.like_count, r.line_no))
    assert [r.pack_id * 5 + r.pos - 1 for r in ordered] == list(range(len(ordered)))


def test_ties_keep_input_order(spark):
    df = clean_rows(spark, [("va", 12, 7)])
    results = new_work_dir(spark, "test-results")
    classify(spark, df, results)
    got = sorted(r.line_no for r in read_results(spark, results).collect())
    assert got == list(range(1, 11))


def _exploding():
    raise RuntimeError("model must not be loaded")


def test_resume_saves_each_row_once_and_loads_no_model_when_done(spark):
    df = clean_rows(spark, [("va", 12, None), ("vb", 3, None), ("vc", 9, None)])
    results = new_work_dir(spark, "test-results")
    first = classify(spark, df, results, slice_packs=1, max_slices=1)
    assert first.slices_done == 1 and first.slices > 1
    after_first = read_results(spark, results).count()
    assert after_first == 5
    second = classify(spark, df, results, slice_packs=1)
    assert second.pending_rows == 10 + 3 + 9 - 5
    rows = read_results(spark, results).collect()
    ids = [r.comment_id for r in rows]
    assert len(ids) == len(set(ids)) == 22
    assert "va-c0" not in ids and "va-c1" not in ids
    third = classify(spark, df, results, backend=BackendSpec(_exploding, "exploding"))
    assert third.pending_rows == 0


def test_results_without_comment_id_are_an_error(spark):
    results = new_work_dir(spark, "test-results")
    spark.createDataFrame([(1,)], "x int").write.parquet(results)
    df = clean_rows(spark, [("va", 2, None)])
    with pytest.raises(ValueError):
        classify(spark, df, results)
    run = classify(spark, df, results, overwrite=True)
    assert run.pending_rows == 2


def test_failed_replies_are_saved_not_retried(spark):
    df = clean_rows(spark, [("va", 3, None)])
    results = new_work_dir(spark, "test-results")
    run = classify(spark, df, results, backend=BackendSpec(_prose_backend, "prose"))
    out = read_results(spark, results).collect()
    assert run.pending_rows == 3 and {r.parse_status for r in out} == {"failed"}
    assert all(r.raw_output == "I cannot label these." for r in out)
    again = classify(spark, df, results, backend=BackendSpec(_exploding, "exploding"))
    assert again.pending_rows == 0


class _Prose:
    def generate(self, prompts, max_tokens):
        return ["I cannot label these." for _ in prompts]


def _prose_backend():
    return _Prose()


def test_row_limit_applies_before_top_k(spark):
    df = clean_rows(spark, [("va", 12, None)])
    results = new_work_dir(spark, "test-results")
    classify(spark, df, results, row_limit=4)
    assert sorted(r.line_no for r in read_results(spark, results).collect()) == [1, 2, 3, 4]
    assert read_results(spark, results).filter(F.col("parse_status") != "ok").count() == 0


def test_resume_labels_both_copies_of_a_repeated_comment(spark):
    rows = [
        (f"v-c{i}", "v", f"comment {i} about ai models", 100 - i, None, "en", "pt", "f.csv", i + 1)
        for i in range(8)
    ]
    # The same comment exported twice: the copy has another row key and fewer likes.
    rows.append(("v-c0", "v", "comment 0 about ai models", 50, None, "en", "en", "g.csv", 1))
    df = spark.createDataFrame(rows, CLEAN)

    unbroken = new_work_dir(spark, "test-results")
    classify(spark, df, unbroken, slice_packs=1)
    want = sorted((r.comment_id, r.source_file, r.line_no) for r in read_results(spark, unbroken).collect())

    resumed = new_work_dir(spark, "test-results")
    first = classify(spark, df, resumed, slice_packs=1, max_slices=1)
    assert first.slices_done == 1 and first.slices == 2
    second = classify(spark, df, resumed, slice_packs=1)
    assert second.run_id == first.run_id and second.pending_rows == 4
    got = sorted((r.comment_id, r.source_file, r.line_no) for r in read_results(spark, resumed).collect())
    assert got == want and len(got) == 9
    third = classify(spark, df, resumed, backend=BackendSpec(_exploding, "exploding"))
    assert third.pending_rows == 0 and third.run_id != first.run_id


def test_overwrite_saves_each_comment_once(spark):
    # Results of an older format without comment ids lie in the same folder.
    results = new_work_dir(spark, "legacy-results")
    spark.createDataFrame([("old label",)], "summary string").write.parquet(results)
    df = clean_rows(spark, [("va", 10, None)])
    classify(spark, df, results, overwrite=True)
    classify(spark, df, results, overwrite=True)
    saved = read_results(spark, results, overwrite=True)
    assert saved.count() == saved.select("comment_id").distinct().count() == 10


def test_sampled_candidates_stay_separate(spark):
    from murmur.operators.selection import sample_rows

    df = spark.range(5).selectExpr("id", "'same' AS title")
    assert sample_rows(df, ["id"], 10).count() == 5
    assert sample_rows(df, ["id"], 3, 1).collect() == sample_rows(df.repartition(4), ["id"], 3, 1).collect()


class CallSizes:
    """Replies with the number of prompts in the call."""

    def generate(self, prompts, max_tokens):
        return [str(len(prompts))] * len(prompts)


def test_model_gets_a_bounded_number_of_prompts_at_once(spark):
    df = spark.range(2 * PROMPTS_AT_ONCE + 5).withColumn("ask", F.col("id").cast("string"))
    rows = generate(df, BackendSpec(CallSizes, "call-sizes"), "system", "ask", ["id"], 8, partitions=1).collect()
    assert sorted(r.id for r in rows) == list(range(2 * PROMPTS_AT_ONCE + 5))
    assert {int(r.reply) for r in rows} == {PROMPTS_AT_ONCE, 5}
