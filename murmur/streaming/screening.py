"""Screen comments as they arrive and append clean rows.

Comment files are read as a stream. The screening replies are reduced to one
per comment and stored when the query starts; every micro-batch joins that
table (a stream-static left join). Screening is stateless per row, so each batch's
clean rows are appended to a Parquet table partitioned by source language.
The file sink and the checkpoint make the output exactly-once: stopping and
restarting the query at any point neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from murmur.operators.selection import filter_min_words
from murmur.plans.screening import CLEAN_COLUMNS, CLEAN_SCHEMA, attach_verdicts, latest_replies
from murmur.session import new_work_dir, stored


def screening_stream(stream: DataFrame, replies: DataFrame) -> DataFrame:
    """The clean rows of a stream of comment rows."""
    latest = stored(latest_replies(replies), "latest-replies")
    screened = attach_verdicts(filter_min_words(stream).join(latest, "comment_id", "left"))
    return screened.filter(~F.col("is_spam")).select(*CLEAN_COLUMNS)


def start_screening(
    spark: SparkSession,
    source: str,
    schema: StructType,
    replies: DataFrame,
    output_path: str,
    checkpoint_path: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the screening query over Parquet comment files under ``source``.

    ``source`` is a folder or a glob of Parquet files. With ``available_now``
    the query processes what is there and stops.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source)
    clean = screening_stream(stream, replies)
    writer = (
        clean.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .partitionBy("source_lang")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_screened(spark: SparkSession, output_path: str) -> DataFrame:
    """The clean rows written so far by the screening query."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(output_path).select(*CLEAN_COLUMNS)


def screen_comments_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Screen the comment table as a stream until it is consumed; the result
    equals the batch screening."""
    source = os.path.join(tables_dir, "raw_comments.parque[t]")
    schema = spark.read.parquet(os.path.join(tables_dir, "raw_comments.parquet")).schema
    replies = spark.read.parquet(os.path.join(tables_dir, "screening_replies.parquet"))
    work = new_work_dir(spark, "screen-stream")
    out, ckpt = os.path.join(work, "clean"), os.path.join(work, "checkpoint")
    query = start_screening(spark, source, schema, replies, out, ckpt)
    query.awaitTermination()
    return read_screened(spark, out)
