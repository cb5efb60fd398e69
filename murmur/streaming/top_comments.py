"""Each video's most-liked comments, kept up to date while comments arrive.

The stream holds ten rows of state for each video, so a comment can enter them
however late it comes. Every batch first drops, where its rows are, comments that
ten others of the same video beat; a video with a large share of all comments
therefore sends few rows to the task that holds its state.

Changed videos are appended to a table with the number of the batch. Readers take
each video's last batch, also while the stream runs. A batch that is written
again after a failure has the same rows and changes nothing.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from murmur.plans.common import KEY
from murmur.plans.selection import TOP_K
from murmur.session import new_work_dir
from murmur.sources.tables import read_table, table_path

# Columns in the order that ranks comments: likes first (null ones last), then input order.
ORDER = ["no_likes", "minus_likes", "not_pt", "source_file", "line_no", "comment_id"]
ROW = "video_id string, no_likes int, minus_likes long, not_pt int, source_file string, line_no long, comment_id string"
TOP = f"{ROW}, rank int"


def ranked_columns(stream: DataFrame) -> DataFrame:
    return stream.where("video_id is not null").select(
        "video_id",
        F.col("like_count").isNull().cast("int").alias("no_likes"),
        F.coalesce(-F.col("like_count"), F.lit(0)).alias("minus_likes"),
        (F.col("source_lang") != "pt").cast("int").alias("not_pt"),
        "source_file",
        "line_no",
        "comment_id",
    )


def top_comments(stream: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best comments of every video that a batch changes."""

    def best_here(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.sort_values(ORDER).groupby("video_id", sort=False).head(k)

    def keep(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = json.loads(state.get[0]) if state.exists else []
        rows = before + [list(r) for batch in batches for r in batch[ORDER].astype(object).itertuples(index=False)]
        top = sorted(rows)[:k]
        if top != before:
            state.update((json.dumps(top),))
            out = pd.DataFrame(top, columns=ORDER)
            out.insert(0, "video_id", key[0])
            yield out.assign(rank=range(1, len(top) + 1))

    return (
        ranked_columns(stream)
        .mapInPandas(best_here, ROW)
        .groupBy("video_id")
        .applyInPandasWithState(keep, TOP, "top string", "update", GroupStateTimeout.NoTimeout)
    )


def start_top_comments(stream: DataFrame, output_path: str, checkpoint_path: str, k: int = TOP_K) -> StreamingQuery:
    """Process what is there and stop; a later start goes on from the checkpoint."""

    def append(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(output_path)

    writer = top_comments(stream, k).writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
    return writer.foreachBatch(append).trigger(availableNow=True).start()


def read_top_comments(spark: SparkSession, output_path: str) -> DataFrame:
    """The current best comments of every video."""
    rows = spark.read.schema(f"{TOP}, batch long").parquet(output_path)
    last = rows.groupBy("video_id").agg(F.max("batch").alias("batch"))
    current = rows.join(last, ["video_id", "batch"]).dropDuplicates(["video_id", "rank"])
    likes = F.when(F.col("no_likes") == 0, -F.col("minus_likes"))
    return current.select(*KEY, "video_id", "rank", "comment_id", likes.alias("like_count"))


def top_comments_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comment table read as a stream until it is consumed."""
    schema = read_table(spark, tables_dir, "raw_comments").schema
    # A stream reads folders or patterns; this one matches the table, be it a file or a folder.
    stream = spark.readStream.schema(schema).parquet(table_path(tables_dir, "raw_comments")[:-1] + "[t]")
    work = new_work_dir(spark, "top-comments")
    out = os.path.join(work, "top")
    start_top_comments(stream, out, os.path.join(work, "checkpoint")).awaitTermination()
    return read_top_comments(spark, out)
