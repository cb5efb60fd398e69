"""Reading the comment exports from their raw CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.plans.common import table
from murmur.sources.exports import quarantine, read_exports


def read_comment_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export records with at most the header's five fields, typed and tagged
    with the file's search language."""
    out = read_exports(table(spark, tables_dir, "comment_export_lines"))
    return out.select(
        "file_name", "line_no", "video_id", "comment_id", "text", "like_count", "published_at", "source_lang"
    )


def export_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export records skipped for having more fields than the header."""
    return quarantine(table(spark, tables_dir, "comment_export_lines"))
