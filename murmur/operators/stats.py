"""Summary statistics over label and score tables.

Shares, top items, describe tables, correlation, histograms, kernel
densities, monthly counts and ECDFs, each as one or a few aggregations. The
exact quantiles are computed from a frequency table (value, count) per
group, so repeated values are combined map-side; the table is then ranked in
ranges of values, so one group's distinct values need not fit into one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.functions.dates import month_of
from murmur.operators.ordering import running_totals


def clean_double(c: Column) -> Column:
    """NaN as null."""
    return F.when(~F.isnan(c), c)


def label_share(df: DataFrame, col: str) -> DataFrame:
    """Percentage of rows per non-null value, largest first."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    return counts.select(col, (F.lit(100.0) * F.col("_n") / total).alias("pct")).orderBy(F.desc("pct"), col)


def top_items(
    df: DataFrame,
    list_col: str,
    k: int,
    item_col: str = "item",
    lower: bool = False,
    order: Sequence[str] = ("_file", "_row"),
) -> DataFrame:
    """The k most frequent elements of a list column, ranked 1..k.

    Every element counts once, repeats within a row included; null lists add
    nothing. Equal counts are ordered by first appearance (stored row, then
    element position).
    """
    ex = df.select(*order, F.posexplode(list_col).alias("_pos", "_item"))
    item = F.lower(F.col("_item")) if lower else F.col("_item")
    ex = ex.select(item.alias(item_col), F.struct(*[F.col(o) for o in order], F.col("_pos")).alias("_first"))
    counts = ex.groupBy(item_col).agg(F.count(F.lit(1)).alias("n"), F.min("_first").alias("_first"))
    top = counts.orderBy(F.desc("n"), F.asc("_first")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("_first"))
    return top.select(item_col, "n", F.row_number().over(w).alias("rank"))


def long_values(df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` into (group..., column, value) with NaN as null."""
    out = df.select(*group_cols, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        list(group_cols), list(cols), "column", "value"
    )
    return out.withColumn("value", clean_double(F.col("value")))


def quantiles(values: DataFrame, group_cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation at position p x (n - 1).

    ``values`` has the group columns and ``value``; nulls are ignored.
    """
    g = list(group_cols)
    freq = values.filter(F.col("value").isNotNull()).groupBy(*g, "value").agg(F.count(F.lit(1)).alias("_c"))
    freq = running_totals(freq, g, "value", "_c").withColumn("_prev", F.col("_cum") - F.col("_c")).withColumnRenamed("_total", "_n")
    aggs = []
    for i, p in enumerate(probs):
        h = F.lit(p) * (F.col("_n") - 1)
        lo = F.floor(h)
        hi = F.ceil(h)
        aggs.append(F.min(F.when((F.col("_prev") <= lo) & (lo < F.col("_cum")), F.col("value"))).alias(f"_lo{i}"))
        aggs.append(F.min(F.when((F.col("_prev") <= hi) & (hi < F.col("_cum")), F.col("value"))).alias(f"_hi{i}"))
        aggs.append(F.first(h - lo).alias(f"_f{i}"))
    out = freq.groupBy(*g).agg(*aggs)
    return out.select(
        *g,
        *[
            (F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}")
            for i in range(len(probs))
        ],
    )


def describe(df: DataFrame, cols: Sequence[str], group_cols: Sequence[str] = (), as_int: bool = False) -> DataFrame:
    """count, mean, std (sample), min, q25, q50, q75, max per column."""
    g = list(group_cols)
    values = long_values(df, cols, g)
    basic = values.groupBy(*g, "column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    qs = quantiles(values, [*g, "column"], [0.25, 0.5, 0.75]).select(
        *g, "column", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75")
    )
    out = basic.join(qs, [*g, "column"], "left")
    out = out.withColumn("std", F.when(F.col("count") >= 2, F.col("std")))
    stats = ["mean", "std", "min", "q25", "q50", "q75", "max"]
    if as_int:
        out = out.select(*g, "column", "count", *[_truncate(F.col(s)).alias(s) for s in stats])
    return out.select(*g, "column", "count", *stats)


def _truncate(c: Column) -> Column:
    """Truncate toward zero, keeping the double type."""
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("double")


def correlation(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r and pair count for every ordered pair of ``cols``.

    Each pair uses the rows where both values are present and not NaN. r is
    null with fewer than 2 rows or a constant column.
    """
    clean = df.select(*[clean_double(F.col(c).cast("double")).alias(c) for c in cols])
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [
            F.count_if(both).alias(f"n{i}"),
            F.regr_sxy(F.col(a), F.col(b)).alias(f"sxy{i}"),
            F.regr_sxx(F.col(a), F.col(b)).alias(f"sxx{i}"),
            F.regr_syy(F.col(a), F.col(b)).alias(f"syy{i}"),
        ]
    stats = clean.agg(*aggs)
    rows = []
    for i, (a, b) in enumerate(pairs):
        n = F.col(f"n{i}")
        sxx, syy, sxy = F.col(f"sxx{i}"), F.col(f"syy{i}"), F.col(f"sxy{i}")
        ok = (n >= 2) & (sxx > 0) & (syy > 0)
        r = F.when(ok, F.lit(1.0) if a == b else sxy / F.sqrt(sxx * syy))
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r"), n.alias("n")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("r"), n.alias("n")))
    return stats.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def bin_layout(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: n, min, max and the automatic equal-width bin count.

    Width is the narrower of Sturges (range / (log2 n + 1)) and
    Freedman-Diaconis (2 IQR n^(-1/3)); with IQR 0, Sturges. One bin when the
    range is 0.
    """
    values = long_values(df, cols)
    basic = values.groupBy("column").agg(
        F.count("value").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    qs = quantiles(values, ["column"], [0.25, 0.75])
    out = basic.join(qs, "column").filter(F.col("n") > 0)
    rng = F.col("hi") - F.col("lo")
    sturges = rng / (F.log2(F.col("n")) + 1)
    iqr = F.col("q1") - F.col("q0")
    fd = F.lit(2.0) * iqr * F.pow(F.col("n"), F.lit(-1.0 / 3.0))
    width = F.when(iqr > 0, F.least(sturges, fd)).otherwise(sturges)
    bins = F.when(rng > 0, F.greatest(F.ceil(rng / width), F.lit(1))).otherwise(F.lit(1)).cast("int")
    return out.select("column", "n", "lo", "hi", bins.alias("bins"))


def _edge(i: Column) -> Column:
    return F.col("lo") + i * (F.col("hi") - F.col("lo")) / F.col("bins")


def histogram(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Equal-width bin counts per column, empty bins included."""
    layout = bin_layout(df, cols)
    values = long_values(df, cols).filter(F.col("value").isNotNull())
    # One row per column: the layout is as small as the column list.
    v = values.join(F.broadcast(layout.select("column", "lo", "hi", "bins")), "column")
    rng = F.col("hi") - F.col("lo")
    raw = F.when(rng > 0, F.floor((F.col("value") - F.col("lo")) * F.col("bins") / rng)).otherwise(F.lit(0))
    idx = F.least(raw, F.col("bins") - 1).cast("int")
    v = v.withColumn("_b", idx)
    v = v.withColumn("_b", F.when(F.col("value") < _edge(F.col("_b")), F.col("_b") - 1).otherwise(F.col("_b")))
    v = v.withColumn(
        "_b",
        F.when((F.col("_b") < F.col("bins") - 1) & (F.col("value") >= _edge(F.col("_b") + 1)), F.col("_b") + 1).otherwise(
            F.col("_b")
        ),
    )
    counts = v.groupBy("column", "_b").agg(F.count(F.lit(1)).alias("n"))
    grid = layout.select("column", "lo", "hi", "bins", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    out = grid.join(counts, (grid["column"] == counts["column"]) & (grid["bin"] == counts["_b"]), "left").select(
        grid["column"],
        grid["bin"],
        F.when(grid["bins"] == 1, grid["lo"]).otherwise(grid["lo"] + grid["bin"] * (grid["hi"] - grid["lo"]) / grid["bins"]).alias("lo"),
        F.when(grid["bin"] == grid["bins"] - 1, grid["hi"]).otherwise(
            grid["lo"] + (grid["bin"] + 1) * (grid["hi"] - grid["lo"]) / grid["bins"]
        ).alias("hi"),
        F.coalesce(counts["n"], F.lit(0)).alias("n"),
    )
    return out


def _kernel_sums(points: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One vector of kernel sums for each column among a task's values."""
    totals: dict[str, np.ndarray] = {}
    steps = np.arange(points)
    for batch in batches:
        names = batch.column("column").to_numpy(zero_copy_only=False)
        value, count, width, low, step = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("value", "_c", "b", "lo", "step"))
        for name in set(names):
            for at in np.array_split(rows := np.flatnonzero(names == name), len(rows) // 4096 + 1):
                x = low[at[:1]] + steps * step[at[:1]]
                kernels = np.exp(-(((x - value[at, None]) / width[at, None]) ** 2) / 2)
                totals[name] = totals.get(name, 0.0) + count[at] @ kernels
    if totals:
        yield pa.RecordBatch.from_pydict({"column": list(totals), "sums": [t.tolist() for t in totals.values()]})


def density(df: DataFrame, cols: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max.

    Bandwidth is Scott's rule, s x n^(-1/5). ``scaled`` is the density times
    n times the histogram bin width, the height drawn over a histogram.
    Each task adds its values up to one vector of grid points, and only these
    vectors are shuffled.
    Columns with fewer than 2 values or zero spread give no rows.
    """
    values = long_values(df, cols).filter(F.col("value").isNotNull())
    stats = values.groupBy("column").agg(
        F.count("value").alias("n"),
        F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    )
    stats = stats.filter((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.withColumn("b", F.col("s") * F.pow(F.col("n"), F.lit(-0.2)))
    layout = bin_layout(df, cols).select("column", "bins")
    stats = stats.join(layout, "column").withColumn("width", (F.col("hi") - F.col("lo")) / F.col("bins"))
    freq = values.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_c"))
    # One row per column.
    shape = stats.select("column", "n", "b", "lo", "width", ((F.col("hi") - F.col("lo")) / F.lit(points - 1)).alias("step"))
    weighed = freq.join(F.broadcast(shape), "column").select("column", "value", "_c", "b", "lo", "step")
    parts = weighed.mapInArrow(partial(_kernel_sums, points), "column string, sums array<double>")
    sums = parts.select("column", F.posexplode("sums").alias("j", "_k")).groupBy("column", "j").agg(F.sum("_k").alias("_k"))
    dens = F.col("_k") / (F.col("n") * F.col("b") * F.lit(math.sqrt(2 * math.pi)))
    return sums.join(F.broadcast(shape), "column").select(
        "column", "j", (F.col("lo") + F.col("j") * F.col("step")).alias("x"), dens.alias("density"),
        (dens * F.col("n") * F.col("width")).alias("scaled"),
    )


def monthly_flag_counts(df: DataFrame, ts_text: str, flag: str) -> DataFrame:
    """Per publication month: rows with the flag false and true."""
    m = df.select(month_of(F.col(ts_text)).alias("month"), F.col(flag).alias("_f"))
    m = m.filter(F.col("month").isNotNull() & F.col("_f").isNotNull())
    return m.groupBy("month").agg(
        F.count_if(~F.col("_f")).alias("n_false"), F.count_if(F.col("_f")).alias("n_true")
    )


def monthly_flag_share(counts: DataFrame) -> DataFrame:
    """Each month's counts as percentages that sum to 100."""
    pct_true = F.lit(100.0) * F.col("n_true") / (F.col("n_false") + F.col("n_true"))
    return counts.select("month", (F.lit(100.0) - pct_true).alias("pct_false"), pct_true.alias("pct_true"))


def ecdf(df: DataFrame, value: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Share of rows at or below each distinct value, per group."""
    g = list(group_cols)
    freq = df.groupBy(*g, value).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*g).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("n").over(Window.partitionBy(*g))
    return freq.select(*g, value, "n", (F.sum("n").over(w) / total).alias("share"))


def approx_quantiles(df: DataFrame, value: str, group_cols: Sequence[str], probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group with rank error below 1 / accuracy.

    Each returned value is an actual value of the group. ``n`` is exact.
    """
    g = list(group_cols)
    agg = df.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, list(probs), accuracy).alias("_q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value"))
    return agg.select(*g, "n", F.explode(pairs).alias("_pv")).select(
        *g, F.col("_pv.p").alias("p"), "n", F.col("_pv.value").alias("value")
    )


def retention(df: DataFrame, stages: dict[str, Column]) -> DataFrame:
    """One row per stage: total rows, kept rows, dropped rows and the kept share.

    A stage's condition decides over the rows that all stages before it keep.
    All stages are counted in one pass.
    """
    left, counts = F.lit(True), [F.count(F.lit(1)).alias("n0")]
    for i, keep in enumerate(stages.values(), 1):
        left = left & keep
        counts.append(F.count_if(left).alias(f"n{i}"))
    rows = [F.struct(F.lit(stage).alias("stage"), F.col(f"n{i}").alias("total"), F.col(f"n{i + 1}").alias("kept")) for i, stage in enumerate(stages)]
    return df.agg(*counts).select(F.inline(F.array(*rows))).select(
        "stage",
        "total",
        "kept",
        (F.col("total") - F.col("kept")).alias("dropped"),
        F.try_divide(F.col("kept"), F.col("total")).cast("double").alias("kept_share"),
    )


def dense_rank_desc(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """Dense rank by ``value`` descending, ties sharing a rank.

    Only the distinct values are ranked in one window; counts of n rows take
    at most about sqrt(2n) distinct values, so that table stays small and is
    joined back by broadcast.
    """
    distinct = df.select(value).distinct()
    ranks = distinct.select(value, F.row_number().over(Window.orderBy(F.desc(value))).cast("int").alias(rank_col))
    return df.join(F.broadcast(ranks), value)
