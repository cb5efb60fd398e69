"""Row selection: word filter, top-k per group, first rows, dedupe, resume.

All of these work per key with map-side partial work where Spark can do it:
top-k per group uses a window with a row limit, which Spark plans as a
partial limit before the shuffle, so a video holding a large share of all
rows sends at most k rows per input partition; "first row per key" is a
``min`` aggregate over an order struct, which combines map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.text import word_count
from murmur.operators.ordering import global_positions, input_order, input_order_struct

ONE_TASK_ROWS = 100_000


def filter_min_words(df: DataFrame, text: str = "text", more_than: int = 3, count_col: str | None = None) -> DataFrame:
    """Keep rows whose text has strictly more than ``more_than`` words."""
    wc = word_count(text)
    if count_col:
        return df.withColumn(count_col, wc).filter(F.col(count_col) > more_than)
    return df.filter(wc > more_than)


def top_per_group(
    df: DataFrame,
    group: str = "video_id",
    score: str = "like_count",
    k: int = 10,
    order: Sequence[Column] | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """The k highest-scoring rows of each group, ranked 1..k.

    Nulls in the score come last and ties keep input order. Rows with a null
    group are dropped.
    """
    tie = list(order) if order is not None else input_order()
    w = Window.partitionBy(group).orderBy(F.desc_nulls_last(score), *tie)
    return (
        df.filter(F.col(group).isNotNull())
        .withColumn(rank_col, F.row_number().over(w))
        .filter(F.col(rank_col) <= k)
    )


def first_rows(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """The first n rows in input order; n <= 0 keeps all rows.

    Up to ``ONE_TASK_ROWS`` rows are gathered in one task. More are picked by
    their position, where they lie. ``order`` must tell all rows apart.
    """
    if n <= 0:
        return df
    keys = list(order) if order is not None else input_order()
    if n <= ONE_TASK_ROWS:
        return df.orderBy(*keys).limit(n)
    return global_positions(df, keys, "_position").where(F.col("_position") < n).drop("_position")


def dedupe_first(
    df: DataFrame,
    key: str,
    order: Column | None = None,
    count_col: str | None = None,
) -> DataFrame:
    """One row per key: its first row in ``order`` (default input order).

    All columns of that row are kept as they are, nulls included. With
    ``count_col`` the number of rows per key is added.
    """
    o = order if order is not None else input_order_struct()
    cols = [c for c in df.columns]
    aggs = [F.min(F.struct(o.alias("_o"), F.struct(*[F.col(c) for c in cols]).alias("_row"))).alias("_first")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(key).agg(*aggs)
    select = [F.col(f"_first._row.{c}").alias(c) for c in cols]
    if count_col:
        select.append(F.col(count_col))
    return out.select(*select)


def first_groups(
    df: DataFrame,
    key: str = "video_id",
    n: int = 10,
    order: Column | None = None,
    rank_col: str = "group_rank",
) -> DataFrame:
    """The first n distinct non-null keys in order of appearance, ranked 1..n.

    The result has at most n rows, so it is safe to broadcast.
    """
    o = order if order is not None else input_order_struct()
    firsts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(o).alias("_first"))
    top = firsts.orderBy("_first").limit(n)
    w = Window.orderBy("_first")
    return top.select(key, F.row_number().over(w).alias(rank_col))


def keep_groups(df: DataFrame, groups: DataFrame, on: str = "video_id") -> DataFrame:
    """Keep rows whose key is in ``groups``; ``groups`` must be small (it is
    broadcast), as the output of ``first_groups`` is."""
    return df.join(F.broadcast(groups), on, "inner")


def pending(df: DataFrame, done: DataFrame | None, key: str = "comment_id") -> DataFrame:
    """Rows whose key is not among the done keys (resume set).

    Null keys never match, so they stay pending. With no done table
    everything is pending.
    """
    if done is None:
        return df
    done_keys = done.select(F.col(key).alias("_done_key")).filter(F.col("_done_key").isNotNull())
    return df.join(done_keys, df[key] == done_keys["_done_key"], "left_anti")


def sample_rows(df: DataFrame, keys: Sequence[str], n: int = 10, seed: int = 0) -> DataFrame:
    """A seeded uniform sample of min(n, count) rows without replacement.

    ``keys`` tell the rows apart. Each row gets a pseudo-random rank from a
    hash of the seed and its keys; the n smallest win, so equal seeds give
    equal samples, and rows with equal contents stay separate candidates.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in keys])
    return df.withColumn("_draw", h).orderBy("_draw", *keys).limit(n).drop("_draw")


def filter_language(df: DataFrame, lang: str, col: str = "detected_language") -> DataFrame:
    """Rows whose language equals ``lang`` exactly; null never matches."""
    return df.filter(F.col(col) == F.lit(lang))


def filter_flagged(df: DataFrame, flag: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows whose flag is true (null is not true), projected to ``cols``."""
    out = df.filter(F.col(flag) == F.lit(True))
    return out.select(*cols) if cols else out


def union_tables(*dfs: DataFrame, source_col: str | None = None) -> DataFrame:
    """Append tables by column name, filling missing columns with null."""
    out = None
    for i, d in enumerate(dfs):
        if source_col:
            d = d.withColumn(source_col, F.lit(i))
        out = d if out is None else out.unionByName(d, allowMissingColumns=True)
    return out
