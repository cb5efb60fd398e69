"""The streaming screening job ends with the batch screening's rows, also
when it is stopped and restarted between files."""

from __future__ import annotations

import os

from murmur.plans.screening import preprocess
from murmur.plans.selection import top_comments_per_video
from murmur.session import new_work_dir
from murmur.streaming.screening import read_screened, start_screening
from murmur.streaming.top_comments import read_top_comments, start_top_comments, top_comments_stream
from tests.conftest import data_dir

KEY = ("source_file", "line_no")


def test_restart_neither_loses_nor_repeats(spark):
    raw = spark.read.parquet(f"{data_dir('odd')}/raw_comments.parquet")
    replies = spark.read.parquet(f"{data_dir('odd')}/screening_replies.parquet")
    work = new_work_dir(spark, "test-stream")
    src, out, ckpt = (os.path.join(work, p) for p in ("in", "out", "ckpt"))
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=5)
    parts[0].write.parquet(os.path.join(src, "batch0"))
    q = start_screening(spark, os.path.join(src, "*"), raw.schema, replies, out, ckpt, files_per_trigger=1)
    q.awaitTermination()
    first = read_screened(spark, out).count()
    parts[1].write.parquet(os.path.join(src, "batch1"))
    parts[2].write.parquet(os.path.join(src, "batch2"))
    q = start_screening(spark, os.path.join(src, "*"), raw.schema, replies, out, ckpt, files_per_trigger=1)
    q.awaitTermination()
    q = start_screening(spark, os.path.join(src, "*"), raw.schema, replies, out, ckpt)
    q.awaitTermination()
    got = sorted((tuple(r) for r in read_screened(spark, out).collect()), key=repr)
    want = sorted((tuple(r) for r in preprocess(raw, replies).collect()), key=repr)
    assert 0 < first < len(want)
    assert got == want


def test_top_comments_of_a_stream(spark):
    """Batches in any order, a restart after each, and one pass give the batch result."""
    folder = data_dir("sf0.001")
    raw = spark.read.parquet(f"{folder}/raw_comments.parquet")
    want = sorted(map(tuple, top_comments_per_video(spark, folder).collect()))
    assert sorted(map(tuple, top_comments_stream(spark, folder).collect())) == want

    work = new_work_dir(spark, "test-stream")
    src, out, ckpt = (os.path.join(work, p) for p in ("in", "out", "ckpt"))
    for i, part in enumerate(raw.randomSplit([1.0, 1.0, 1.0], seed=3)):
        part.coalesce(1).write.parquet(os.path.join(src, f"batch{i}"))
        stream = spark.readStream.schema(raw.schema).parquet(os.path.join(src, "*"))
        start_top_comments(stream, out, ckpt).awaitTermination()
    assert sorted(map(tuple, read_top_comments(spark, out).collect())) == want
