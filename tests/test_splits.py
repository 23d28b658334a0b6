"""Ranks, quotas and restructure chains on rows built here."""

import pytest
from pyspark.sql import functions as F

from propspark.operators import revisions, splits


@pytest.mark.parametrize("merge", ["true", "false"])
def test_ranks_with_extra_columns_over_many_partitions(spark, merge):
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge)
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        n = 60_000
        df = spark.range(n).select("id", (F.col("id") % 3).alias("g"), F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 50).alias("extra"))
        ranked = splits.rank_within(df, ["g"], ["key", "id"]).toPandas()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(ranked) == n
    want = ranked.sort_values(["g", "key", "id"]).groupby("g").cumcount()
    assert (ranked["rank"] == want).all()


def test_equal_remainders_tie_by_stratum_name(spark):
    df = spark.createDataFrame([("c", 3), ("a", 3), ("b", 3)], "s string, size bigint")
    got = {r["s"]: r["quota"] for r in splits.largest_remainder_quotas(df, "s", 4).collect()}
    assert got == {"a": 2, "b": 1, "c": 1}


def test_long_restructure_chain_is_one_component(spark):
    chain = spark.createDataFrame([(f"k{i:03d}", f"k{i + 1:03d}") for i in range(150)], "a string, b string")
    labels = revisions.components(chain).collect()
    assert len(labels) == 151 and {r["comp"] for r in labels} == {"k000"}


def test_small_holdouts_shuffle_only_the_first_rows(spark, monkeypatch):
    df = spark.range(500).select(F.col("id").cast("string").alias("k"), F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("s"))
    held = splits.stratified_holdout(df, "k", "s", 50)
    assert "WindowGroupLimit" in held._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(splits, "MAX_FIRST_ROWS", 0)
    ranked = splits.stratified_holdout(df, "k", "s", 50)
    assert held.count() == 50 and sorted(map(str, held.collect())) == sorted(map(str, ranked.collect()))
