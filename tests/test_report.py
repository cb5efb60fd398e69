"""The per-video report on small tables made up for the test."""

from __future__ import annotations

import html

from murmur.operators.report import report_sections, report_table
from murmur.plans.reporting import generate_report
from murmur.session import new_work_dir

LABELS = (
    "_file string, _row long, video_id string, text string, like_count long, is_ai_related boolean, "
    "topics array<string>, keywords array<string>"
)


def test_report_orders_comments_and_escapes_text(spark):
    odd = """<b>"Tom" & 'Ann'</b>"""
    labels = spark.createDataFrame(
        [
            ("a", 0, "v2", "few likes", 1, False, ["x<y"], None),
            ("a", 1, "v1", odd, None, None, None, []),
            ("a", 2, "v2", "no count", None, True, [], ["k", "k"]),
            ("b", 0, "v2", "tie, later file", 1, None, None, None),
            ("b", 1, "v2", "most likes", 9, True, None, None),
            ("b", 2, "v3", "beyond the limit", 5, True, None, None),
            ("b", 3, "v1", None, 0, True, None, None),
        ],
        LABELS,
    )
    catalog = spark.createDataFrame([("v2", odd, "channel")], "video_id string, title string, channel_title string")
    first, second = report_sections(report_table(labels, catalog, 2)).orderBy("group_rank").collect()

    assert (first.video_id, first.title, first.channel_title) == ("v2", odd, "channel")
    assert [c.text for c in first.comments] == ["most likes", "few likes", "tie, later file", "no count"]
    assert first.comments[3].keywords == ["k", "k"] and first.comments[0].topics is None
    assert html.escape(odd) in first.html and odd not in first.html and "x&lt;y" in first.html
    assert first.html.count("<tr") == 4

    assert (second.video_id, second.title, second.channel_title) == ("v1", None, None)
    assert [c.text for c in second.comments] == [None, odd]
    assert html.escape(odd) in second.html and second.html.count("<tr") == 2


def test_report_of_no_labels_is_empty(spark):
    catalog = spark.createDataFrame([], "video_id string, title string, channel_title string")
    assert report_sections(report_table(spark.createDataFrame([], LABELS), catalog)).count() == 0


def test_written_sections_do_not_carry_their_comments(spark):
    labels = spark.createDataFrame([("a", 0, "v1", "text", 1, True, ["t"], ["k"])], LABELS)
    columns = "video_id string, title string, channel_title string, published_at string, view_count long, source_lang string, source_file string, line_no long"
    meta = spark.createDataFrame([("v1", "title", "channel", None, None, "pt", "f", 1)], columns)
    path = new_work_dir(spark, "report-test")
    sections = generate_report(labels, meta, path)
    assert sections.columns == ["group_rank", "video_id", "title", "channel_title", "html"]
    assert "\n".join(r.value for r in spark.read.text(path).collect()) == sections.first().html
