"""Spreading text work over partitions when the session asks for it."""

from __future__ import annotations

from murmur.plans.common import PARTITIONS_SETTING, spread


def test_rows_are_spread_only_as_the_setting_says(spark):
    df = spark.range(100).coalesce(1)
    assert spread(df) is df
    spark.conf.set(PARTITIONS_SETTING, "5")
    try:
        out = spread(df)
        assert out.rdd.getNumPartitions() == 5
        assert sorted(r.id for r in out.collect()) == list(range(100))
    finally:
        spark.conf.unset(PARTITIONS_SETTING)
