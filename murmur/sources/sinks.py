"""Writers for clean comments, labelling results and the report.

Writers never delete: a clean-comments folder must not exist yet, results
are appended, and the report is written to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_clean(df: DataFrame, path: str, partition_col: str = "source_lang") -> None:
    """Write clean comments as Parquet, one folder per source language."""
    df.write.mode("errorifexists").partitionBy(partition_col).parquet(path)


def append_results(df: DataFrame, path: str) -> None:
    """Append one finished slice of results as its own Parquet commit."""
    df.write.mode("append").parquet(path)


def write_report(sections: DataFrame, path: str, order_col: str = "group_rank", html_col: str = "html") -> None:
    """Write the report sections as one text file, in rank order.

    The sections are one row per reported video, a small bounded number, so
    they are brought into one partition for a single ordered file.
    """
    sections.repartition(1).sortWithinPartitions(order_col).select(F.col(html_col)).write.mode("errorifexists").text(path)
