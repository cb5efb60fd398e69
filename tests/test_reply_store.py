"""A model is asked once for each distinct prompt, over all runs."""

from __future__ import annotations

import glob
import os
import uuid

from pyspark.sql import functions as F

from murmur.operators.inference import BackendSpec
from murmur.plans import screening
from murmur.session import new_work_dir
from tests.conftest import data_dir


def counting(folder: str, key: str = "counting") -> BackendSpec:
    """A backend that writes down every prompt that it gets."""

    class Counting:
        def generate(self, prompts, max_tokens):
            for messages in prompts:
                with open(os.path.join(folder, uuid.uuid4().hex), "w", encoding="utf-8") as out:
                    out.write(messages[1]["content"])
            return [f"SPAM: No, LANGUAGE: English {len(m[1]['content'])}" for m in prompts]

    return BackendSpec(Counting, key + folder)


def test_each_prompt_is_sent_once(spark, tmp_path):
    # Comments made up for the test: two pairs give equal prompts, other differences count.
    texts = ["one two three four", "one two\nthree four", "a b c d " * 60 + "x", "a b c d " * 60 + "y", "One two three four", "one two three  four", "too short", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    path, spec = new_work_dir(spark, "test-store"), counting(str(tmp_path))
    first = {r.id: r.reply for r in screening.screen_with_store(df.limit(5), path, spec).collect()}
    assert len(os.listdir(tmp_path)) == 3 and first[0] == first[1] and first[2] == first[3]
    second = {r.id: r.reply for r in screening.screen_with_store(df, path, spec).collect()}
    assert len(os.listdir(tmp_path)) == 4 and set(second) == set(range(6)) and first.items() <= second.items()
    sent = [open(f, encoding="utf-8").read() for f in glob.glob(f"{tmp_path}/*")]
    assert len(set(sent)) == len(sent)
    assert screening.screen_with_store(df.where("id > 5"), new_work_dir(spark, "test-store"), spec).count() == 0


def test_every_comment_has_a_verdict(spark):
    got = screening.screen_with_reply_store(spark, data_dir("odd"))
    assert got.count() == screening.screening_prompts(spark, data_dir("odd")).count()
    assert got.where(F.col("reply").isNull() | F.col("is_spam").isNull()).isEmpty()
