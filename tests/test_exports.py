"""Export CSV assembly against Python's csv module on the real lines, and
the edge cases: a quoted newline, a short record, an over-long record."""

from __future__ import annotations

import csv
import io
import random
import re

import pytest
from pyspark.sql import functions as F

from murmur.plans import screening
from murmur.session import new_work_dir
from murmur.sources.exports import EXPORT_FIELDS, assemble_records, parse_records, quarantine, read_exports, read_files
from tests.conftest import data_dir


def _lines(spark, tables):
    return spark.read.parquet(f"{data_dir(tables)}/comment_export_lines.parquet")


def test_edge_records(spark):
    # Export lines made up for the test.
    text = [
        "video_id,comment_id,text,like_count,published_at",
        'v1,c1,"line one',
        'line two",3,2024-01-01T00:00:00Z',
        "v2,c2,short",
        "v3,c3,too,many,fields,here",
        "v4,c4,one extra empty,1,2024-01-01,",
        'v5,c5,"say ""hi""",1.2K,2024-01-02',
    ]
    lines = spark.createDataFrame(
        [("export_pt_000.csv", i + 1, t) for i, t in enumerate(text)], "file_name string, line_no bigint, line string"
    )
    kept = {r.line_no: r for r in read_exports(lines).collect()}
    skipped = {r.line_no: r.n_fields for r in quarantine(lines).collect()}
    assert kept[2].text == "line one\nline two" and kept[2].like_count == 3
    assert kept[4].text == "short" and kept[4].like_count is None and kept[4].published_at is None
    assert skipped == {5: 6, 6: 6}
    assert kept[7].text == 'say "hi"' and kept[7].like_count is None
    assert set(kept) == {2, 4, 7}


HEADER = ",".join(EXPORT_FIELDS)


def random_records(rng: random.Random, n: int) -> list[str]:
    """CSV records made up for the test: quoted fields with any text, and
    unquoted ones with lone quotes inside."""
    records = []
    for _ in range(n):
        fields = []
        for _ in range(rng.randint(1, 6)):
            text = "".join(rng.choice(['a', 'b', '"', ",", "\n", " "]) for _ in range(rng.randint(0, 5)))
            plain = text.replace(",", "").replace("\n", "").lstrip('"')
            fields.append(plain if rng.random() < 0.5 else '"' + text.replace('"', '""') + '"')
        records.append(",".join(fields))
    return records


@pytest.mark.parametrize("block_lines", [1, 3, 1000])
def test_quotes_inside_fields_and_small_blocks(spark, block_lines):
    rng = random.Random(block_lines)
    files, expected = [], {}
    for k in range(15):
        text = "\n".join([HEADER, *random_records(rng, 12)])
        files += [(f"export_pt_{k:03}.csv", i + 1, line) for i, line in enumerate(text.split("\n"))]
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r][1:]
        expected[f"export_pt_{k:03}.csv"] = [[v or None for v in (r + [""] * 5)[:3]] + [len(r)] for r in rows]
    lines = spark.createDataFrame(files, "file_name string, line_no bigint, line string")
    got = {}
    for r in parse_records(assemble_records(lines, block_lines=block_lines)).orderBy("file_name", "line_no").collect():
        got.setdefault(r.file_name, []).append([r.video_id, r.comment_id, r.text, r.n_fields])
    assert got == expected


def test_files_give_the_same_rows_in_one_split_or_many(spark):
    # Comments made up for the test. A record may lie across splits.
    folder = new_work_dir(spark, "test-exports")
    rows = [f'v{i},c{i},"comment {i} says ""hi"",\nand more\r\nat the end",{i},2024-01-01' for i in range(300)]
    text = spark.createDataFrame([("\n".join([HEADER, *rows, "v,c,one,too,many,fields"]),)], "value string")
    text.coalesce(1).write.text(folder)
    sources = [(folder, "pt"), (folder + "-missing", "en")]
    whole = read_files(spark, sources).orderBy("line_no").collect()
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1000")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 5
        split = read_files(spark, sources).orderBy("line_no").collect()
    finally:
        spark.conf.set(setting, before)
    assert split == whole and len(whole) == 301
    assert whole[7].text == 'comment 7 says "hi",\nand more\r\nat the end' and whole[7].like_count == 7 and whole[7].source_lang == "pt"
    assert whole[7].line_no == 2 + 3 * 7 and whole[300].n_fields == 6


def test_screening_of_files(spark):
    folder = new_work_dir(spark, "test-exports")
    # Comments made up for the test.
    lines = [HEADER, "v1,c1,this is a long comment\r,5,2024-01-01", "v1,c2,too short,1,", 'v1,c3,"buy cheap things at once",,2024-01-01', "a,b,c,d,e,f"]
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(folder + "/in")
    replies = spark.createDataFrame([("c3", "SPAM: Yes", "m"), ("c1", "SPAM: No, LANGUAGE: English", "m")], "comment_id string, reply string, model string")
    replies = replies.withColumn("created_at", F.current_timestamp())
    clean = screening.preprocess_files(spark, [(folder + "/in", "en")], folder + "/clean", replies=replies, quarantine_path=folder + "/left-out")
    assert [(r.comment_id, r.text, r.like_count, r.detected_lang, r.source_lang) for r in clean.collect()] == [("c1", "this is a long comment\r", 5, "en", "en")]
    assert spark.read.parquet(folder + "/left-out").count() == 1


def test_only_records_over_several_blocks_are_shuffled_again(spark):
    # Export lines made up for the test: the second record reaches over three blocks.
    text = [HEADER, 'v1,c1,"a', "b", "c", "d", 'e",1,x', "v2,c2,f,2,x", 'v3,c3,"g', 'h",3,x']
    lines = spark.createDataFrame([("export_en_000.csv", i, t) for i, t in enumerate(text, 1)], "file_name string, line_no bigint, line string")
    records = assemble_records(lines, block_lines=2)
    assert {r.line_no: r.record for r in records.collect()} == {1: HEADER, 2: 'v1,c1,"a\nb\nc\nd\ne",1,x', 7: text[6], 8: 'v3,c3,"g\nh",3,x'}
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    by_record = re.split(r"Aggregate \[file#\d+, record_line#\d+L\]", plan)[1]
    assert "AND _parted" in by_record.split("Aggregate [")[0]
