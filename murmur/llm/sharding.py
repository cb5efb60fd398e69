"""Cut a collection into contiguous shards of nearly equal byte size.

Rows are ordered by id over many slices. Each slice has a total; the prefix
sums of these totals, one number per slice, give every row its place in the
byte stream of the whole collection. The stream is cut at equal targets. Only
ids and sizes are shuffled, never the texts, and no task sees all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.session import stored
from murmur.sources.tables import read_table

ROW_OVERHEAD = 16
SHARDS = 40


def balanced_shards(docs: DataFrame, n_shards: int, row_overhead: int = ROW_OVERHEAD) -> DataFrame:
    """Assign every row to one of ``n_shards`` shards in ``doc_id`` order.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus
    ``row_overhead``; a null text has none), ``text_crc32``, ``shard`` and
    ``slot``, the row's place in its shard from 0. A row belongs to the shard
    that holds its middle byte, so a shard misses its target by less than the
    largest row. Rows without an id come first; equal rows are interchangeable.
    """
    spark = docs.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sizes = stored(
        docs.select("doc_id", (F.length(text) + F.lit(row_overhead)).cast("long").alias("size"), F.crc32(text).alias("text_crc32")),
        "row-sizes",
    )
    # Stored with its slice number: a range shuffle that ran twice could draw other borders.
    sliced = stored(sizes.repartitionByRange(slices, "doc_id").withColumn("_slice", F.spark_partition_id()), "row-slices")

    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy("_slice").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    offsets = totals.select(
        "_slice",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(Window.partitionBy()).alias("_total"),
    )
    in_order = Window.partitionBy("_slice").orderBy("doc_id", "text_crc32", "size")
    running = in_order.rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        sliced.withColumn("_end", F.sum("size").over(running))
        .withColumn("_row", F.row_number().over(in_order))
        .join(F.broadcast(offsets), "_slice")
        .withColumn("_middle", 2 * (F.col("_bytes_before") + F.col("_end")) - F.col("size"))
        .withColumn("shard", F.expr(f"_middle * {n_shards} div (2 * _total)").cast("int"))
        .withColumn("_place", F.col("_rows_before") + F.col("_row") - 1)
        .select("doc_id", "size", "text_crc32", "shard", "_place")
    )
    placed = stored(placed, "row-places")
    firsts = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_place") - F.col("_first")).alias("slot")
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign all documents to forty shards of nearly equal size."""
    shards = balanced_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
