"""Input order and distributed positions.

Comment exports have no row index of their own: a row's place is its file's
search language (Portuguese first), then the file, then the line. Operators
that pick "the first" row or break ties by input order use these columns.

``global_positions`` numbers the rows of a DataFrame in a total order without
moving them all into one task: the rows are range-partitioned on the order and
stored, each partition counts its rows, a prefix sum over the per-partition counts
(one row per partition, so its size is bounded by the partition count) gives
each partition's offset, and a row's position is its offset plus its place in
the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.session import stored

PT_FIRST = "_pt_last"


def input_order(lang_col: str = "source_lang", file_col: str = "source_file", line_col: str = "line_no") -> list[Column]:
    """Sort keys of input order: pt rows first, then file, then line."""
    return [
        F.asc((F.col(lang_col) != F.lit("pt")).cast("int")),
        F.asc(F.col(file_col)),
        F.asc(F.col(line_col)),
    ]


def input_order_struct(lang_col: str = "source_lang", file_col: str = "source_file", line_col: str = "line_no") -> Column:
    """Input order as one comparable struct (smaller comes first)."""
    return F.struct(
        F.coalesce((F.col(lang_col) != F.lit("pt")).cast("int"), F.lit(1)).alias("lang_rank"),
        F.col(file_col).alias("file"),
        F.col(line_col).alias("line"),
    )


def running_totals(df: DataFrame, groups: list[str], order: str, amount: str, slices: int | None = None) -> DataFrame:
    """Add ``_cum``, the sum of ``amount`` up to and including each row of its
    group in the given order, and ``_total``, the sum over the whole group.

    The rows are range-partitioned and stored, so a large group is spread over
    many tasks. Only one total for each partition and group is summed centrally.
    """
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(n, *groups, order).withColumn("_slice", F.spark_partition_id()), "ordered-values")
    sums = ranged.groupBy(*groups, "_slice").agg(F.sum(amount).alias("_sum"))
    in_group = Window.partitionBy(*groups)
    before = in_group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *groups, "_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"), F.sum("_sum").over(in_group).alias("_total")
    )
    here = Window.partitionBy(*groups, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumn("_here", F.sum(amount).over(here))
    joined = summed.join(offsets, [*groups, "_slice"])
    return joined.withColumn("_cum", F.col("_before") + F.col("_here")).drop("_slice", "_before", "_here")


def global_positions(
    df: DataFrame,
    order: list[Column],
    position_col: str = "position",
    slices: int | None = None,
) -> DataFrame:
    """Add a 0-based position in the given total order.

    ``order`` must be a total order (unique keys), so that every recomputation
    gives the same numbering. ``slices`` defaults to the session's shuffle
    partition count.
    """
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id())
    # Rows and counts must come from the same range shuffle: one that runs again may draw other borders.
    ranged = stored(ranged, "ordered-rows")
    ranged = ranged.withColumn("_slice", F.shiftright(F.col("_mid"), 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = ranged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_slice",
        (F.sum("_n").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    out = ranged.join(F.broadcast(offsets), "_slice")
    return out.withColumn(position_col, F.col("_offset") + F.col("_local")).drop("_mid", "_slice", "_local", "_offset")
