"""The per-video report of labelled comments.

Videos are the first ten distinct video ids of the labelled results in
stored order; metadata comes from the video catalog (Portuguese file first).
The sections are written as one ordered text output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.operators.report import report_sections, report_table as build_report_table
from murmur.plans.common import ordered, table
from murmur.plans.selection import catalog
from murmur.session import new_work_dir, stored
from murmur.sources.sinks import write_report

REPORT_VIDEOS = 10


def report_rows(spark: SparkSession, tables_dir: str, n: int = REPORT_VIDEOS) -> DataFrame:
    labels = ordered(spark, tables_dir, "comment_labels")
    return build_report_table(labels, catalog(table(spark, tables_dir, "video_meta")), n)


def report_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reported video with its labelled comments by likes."""
    return report_rows(spark, tables_dir)


def report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments and AI-related comments shown for each reported video."""
    rows = report_rows(spark, tables_dir)
    return rows.select(
        "group_rank",
        "video_id",
        F.size("comments").cast("bigint").alias("n_comments"),
        F.size(F.filter("comments", lambda c: c["is_ai_related"] == F.lit(True))).cast("bigint").alias("n_ai"),
    )


def generate_report(labels: DataFrame, video_meta: DataFrame, output_path: str, n: int = REPORT_VIDEOS) -> DataFrame:
    """Build the report sections and write them in rank order as text.

    The finished sections are stored without the comments that they render, so
    that a much-discussed video's comments are not read a second time.
    """
    sections = stored(report_sections(build_report_table(labels, catalog(video_meta), n)).drop("comments"), "report-sections")
    write_report(sections, output_path)
    return sections


def comment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report sections, also written as one ordered text file."""
    out = new_work_dir(spark, "comment-report")
    sections = generate_report(ordered(spark, tables_dir, "comment_labels"), table(spark, tables_dir, "video_meta"), out)
    return sections.select("group_rank", "video_id", "title", "channel_title", "html")
