"""Reading the input tables.

Tables are Parquet datasets named ``<name>.parquet`` inside one folder. Row
order matters to several operators (first row wins, ties keep input order),
so readers can expose the stored position of each row from Spark's file
metadata instead of relying on scan order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; a missing table stops the job with Spark's error."""
    return spark.read.parquet(table_path(tables_dir, name))


def with_stored_order(df: DataFrame, file_col: str = "_file", row_col: str = "_row") -> DataFrame:
    """Add the stored position of each row: file path and row index in it."""
    return df.withColumn(file_col, F.col("_metadata.file_path")).withColumn(row_col, F.col("_metadata.row_index"))


def read_ordered(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table with its stored order as ``_file`` and ``_row``."""
    return with_stored_order(read_table(spark, tables_dir, name))
