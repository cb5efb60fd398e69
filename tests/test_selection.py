"""First rows by position, joined tables, watch links and the report's file."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from murmur.operators import selection
from murmur.session import new_work_dir
from murmur.sources.sinks import write_report


@pytest.mark.parametrize("n", [1, 37, 1000, 10_000])
def test_many_first_rows_are_picked_by_position(spark, monkeypatch, n):
    rows = [("pt" if i % 3 else "en", f"f{i % 2}", i) for i in range(1000)]
    df = spark.createDataFrame(rows, "source_lang string, source_file string, line_no long").repartition(5)
    gathered = {tuple(r) for r in selection.first_rows(df, n).collect()}
    monkeypatch.setattr(selection, "ONE_TASK_ROWS", 10)
    assert {tuple(r) for r in selection.first_rows(df, n).collect()} == gathered
    assert gathered == set(sorted(rows, key=lambda r: (r[0] != "pt", r[1], r[2]))[:n])


def test_joined_tables_keep_values_and_fill_gaps(spark):
    a, b = spark.createDataFrame([(1, "x")], "i int, s string"), spark.createDataFrame([("y", 2.5)], "s string, d double")
    got = selection.union_tables(a, b, source_col="part").orderBy("part").collect()
    assert [r.asDict() for r in got] == [{"i": 1, "s": "x", "part": 0, "d": None}, {"i": None, "s": "y", "part": 1, "d": 2.5}]


def test_report_file_is_in_rank_order(spark):
    path = new_work_dir(spark, "test-report")
    sections = spark.range(20).select(F.col("id").alias("group_rank"), F.concat(F.lit("<p>"), F.col("id"), F.lit("</p>")).alias("html"))
    write_report(sections.repartition(4), path)
    assert [r.value for r in spark.read.text(path).collect()] == [f"<p>{i}</p>" for i in range(20)]
