"""Shared loading helpers for the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.sources.tables import read_ordered, read_table

KEY = ("source_file", "line_no")


def comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw comments as exported: one row per export record."""
    return read_table(spark, tables_dir, "raw_comments")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def ordered(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_ordered(spark, tables_dir, name)


PARTITIONS_SETTING = "spark.murmur.textPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows out over as many partitions as the session setting
    ``spark.murmur.textPartitions`` says, before CPU-heavy text work.

    Leave it unset for tables of many splits, whose texts would be shuffled for
    nothing. Set it where one small file feeds many cores.
    """
    partitions = df.sparkSession.conf.get(PARTITIONS_SETTING, None)
    return df if partitions is None or df.isStreaming else df.repartition(int(partitions))
