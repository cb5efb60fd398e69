"""Tables with versions: a new one is written beside the old one and then takes
its place in one step.

Each version is a folder of its own. A small log names the versions in order,
and readers take the last one named. A version enters the log only when all its
rows are written, so a job that ends early leaves the old version in force.
Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "number long, version string"


def _last(spark: SparkSession, path: str):
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{path}/log").orderBy(F.desc("number"), F.desc("version")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The version in force, or None if there is none yet."""
    last = _last(spark, path)
    return None if last is None else spark.read.parquet(f"{path}/{last.version}")


def write_version(table: DataFrame, path: str) -> str:
    """Write a version without putting it in force; returns its name."""
    version = f"version-{uuid.uuid4().hex}"
    table.write.parquet(f"{path}/{version}")
    return version


def switch_to(spark: SparkSession, path: str, version: str) -> None:
    """Put a written version in force. The log entry is a single file, which a
    store shows whole or not at all."""
    last = _last(spark, path)
    entry = [(last.number + 1 if last else 1, version)]
    spark.createDataFrame(entry, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/log")


def publish(table: DataFrame, path: str) -> DataFrame:
    """Write a table as a new version, put it in force and return it."""
    spark = table.sparkSession
    switch_to(spark, path, write_version(table, path))
    return read_current(spark, path)
