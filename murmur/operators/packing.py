"""Cut ordered rows into fixed-size prompt packs.

The i-th row (from 0) of the total order goes to pack ``i div size`` at
position ``i mod size + 1``. Packs are consecutive runs of the order, so they
cross group boundaries and only the last one may be short. Positions come
from ``global_positions``, which never gathers the rows into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.operators.ordering import global_positions


def pack_rows(
    df: DataFrame,
    order: Sequence[Column],
    size: int = 5,
    pack_col: str = "pack_id",
    pos_col: str = "pos",
    slices: int | None = None,
) -> DataFrame:
    """Add ``pack_id`` and 1-based ``pos`` to each row."""
    out = global_positions(df, list(order), "_i", slices=slices)
    return (
        out.withColumn(pack_col, F.floor(F.col("_i") / F.lit(size)).cast("bigint"))
        .withColumn(pos_col, (F.col("_i") % F.lit(size) + 1).cast("int"))
        .drop("_i")
    )


def gather_packs(df: DataFrame, member_cols: Sequence[str], pack_col: str = "pack_id", pos_col: str = "pos") -> DataFrame:
    """One row per pack with its members, in position order, as an array of
    structs. A pack holds at most the pack size of rows, so the grouping is
    bounded."""
    member = F.struct(F.col(pos_col).alias(pos_col), *[F.col(c) for c in member_cols])
    return df.groupBy(pack_col).agg(F.array_sort(F.collect_list(member)).alias("members"))
