"""Repairing saved labels, and versions that are switched in one step."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from murmur.operators.inference import BackendSpec
from murmur.plans import repair
from murmur.session import new_work_dir
from murmur.sources import versions
from tests.conftest import data_dir

SCHEMA = (
    "comment_id string, video_id string, text string, keywords array<string>, topics array<string>, "
    "is_ai_related boolean, is_ai_generated_content boolean, raw_output string"
)
# Saved labels made up for the test: c1 failed twice, c2 has a good and a failed row, c3 is good.
ROWS = [
    ("c1", "v1", "robots take jobs", [], [], False, False, "sorry"),
    ("c1", "v1", "robots take jobs", [], [], False, False, ""),
    ("c2", "v1", "nice song", ["song"], None, None, False, None),
    ("c2", "v2", "nice song", [], [], False, False, "no"),
    ("c3", "v2", None, None, ["x"], True, None, None),
]


def _never():
    raise RuntimeError("the model must not be loaded")


class Refusing:
    def generate(self, prompts, max_tokens):
        return ["I can't do that. " * 20 for _ in prompts]


def test_failed_rows_take_new_labels(spark):
    rows = repair.relabel_failed(spark.createDataFrame(ROWS, SCHEMA)).collect()
    assert len(rows) == 5
    good = [tuple(r)[:8] for r in rows if not r.retried]
    assert sorted(good) == sorted(r for r in ROWS if r[-1] is None)
    first, second = [r for r in rows if r.comment_id == "c1"]
    assert first.keywords == second.keywords and "robots" in first.keywords
    assert first.is_ai_related and first.raw_output is None


def test_second_unusable_reply_is_kept_in_part(spark):
    rows = repair.relabel_failed(spark.createDataFrame(ROWS, SCHEMA), BackendSpec(Refusing, "refusing")).where("retried").collect()
    assert {r.raw_output for r in rows} == {("I can't do that. " * 20)[:200]}
    assert all(r.keywords == [] and r.is_ai_related is False for r in rows)


def test_nothing_failed_loads_no_model(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).where("raw_output is null")
    rows = repair.relabel_failed(df, BackendSpec(_never, "never")).collect()
    assert len(rows) == 2 and not any(r.retried for r in rows)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_other_rows_stay(spark, tables):
    before = spark.read.parquet(f"{data_dir(tables)}/comment_labels.parquet")
    after = repair.retry_failed_labels(spark, data_dir(tables))
    columns = [c for c in after.columns if c != "retried"]
    assert after.count() == before.count()
    assert after.where("retried").count() == before.where("raw_output is not null").count()
    kept, had = after.where("not retried").select(columns), before.where("raw_output is null").select(columns)
    assert kept.exceptAll(had).isEmpty() and had.exceptAll(kept).isEmpty()
    differing = after.where("retried").groupBy("comment_id").agg(F.count_distinct(F.struct(*columns[2:])).alias("n"))
    assert differing.where("n > 1").isEmpty()


def test_job_that_ends_before_the_switch_loses_nothing(spark):
    path = new_work_dir(spark, "test-versions")
    assert versions.read_current(spark, path) is None
    versions.publish(spark.range(10), path)
    written = versions.write_version(spark.range(3), path)  # ends here: the version isn't in force
    assert versions.read_current(spark, path).count() == 10
    versions.switch_to(spark, path, written)
    assert versions.read_current(spark, path).count() == 3
