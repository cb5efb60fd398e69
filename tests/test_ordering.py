"""Positions and packs over many partitions, with columns that later steps drop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from murmur.operators.ordering import global_positions, running_totals
from murmur.operators.packing import pack_rows


@pytest.mark.parametrize("slices", [8, 16])
def test_every_position_is_given_once(spark, slices):
    n = 50_000
    df = spark.range(n).select(F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 50).alias("filler"), "id").repartition(5)
    out = global_positions(df, [F.asc("k")], slices=slices)
    assert out.agg(F.min("position"), F.max("position"), F.countDistinct("position")).first()[:] == (0, n - 1, n)
    packs = pack_rows(df, [F.asc("k")], 5, slices=slices).select("pack_id", "pos").groupBy("pack_id").agg(F.count_distinct("pos").alias("n"))
    assert packs.where("n = 5").count() == n // 5


@pytest.mark.parametrize("slices", [1, 7])
def test_running_totals_over_many_slices(spark, slices):
    df = spark.range(5000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"), (F.col("id") % 5).alias("n"))
    seen = {0: 0, 1: 0, 2: 0}
    for r in running_totals(df, ["g"], "v", "n", slices).orderBy("v").collect():
        seen[r.g] += r.n
        assert r._cum == seen[r.g]
        assert r._total == sum(i % 5 for i in range(r.g, 5000, 3))
