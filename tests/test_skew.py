"""split_join equals a plain join when one key holds half of the rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.skew import hot_keys, split_join, with_key_facts


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_split_join_matches_plain_join(spark, how):
    n = 20_000
    big = spark.range(n).select(
        F.when(F.col("id") % 2 == 0, F.lit("HOT")).otherwise(F.format_string("k%05d", F.col("id") % 997))
        .alias("k"), F.col("id").alias("row"))
    small = spark.range(0, 997, 2).select(F.format_string("k%05d", "id").alias("k"),
                                          (F.col("id") * 10).alias("v"))
    small = small.unionByName(spark.range(1).select(F.lit("HOT").alias("k"), F.lit(-1).cast("bigint").alias("v")))
    assert [r.k for r in hot_keys(big, "k").collect()] == ["HOT"]
    got = Counter(tuple(r) for r in split_join(big, small, "k", how).collect())
    want = Counter(tuple(r) for r in big.join(small, "k", how).collect())
    assert got == want


def test_several_small_tables_join_at_once(spark):
    big = spark.createDataFrame([("hot", i) for i in range(50)] + [("a", 50), ("b", 51)], "k string, n int")
    first = spark.createDataFrame([("hot", 1), ("a", 2)], "k string, x int")
    second = spark.createDataFrame([("hot", 3), ("b", 4)], "k string, y int")
    hot = spark.createDataFrame([("hot",)], "k string")
    got = split_join(big, [first, second], "k", "left", hot).select("k", "n", "x", "y").collect()
    assert Counter(map(tuple, got)) == Counter([("hot", i, 1, 3) for i in range(50)] + [("a", 50, 2, None), ("b", 51, None, 4)])


def test_key_facts_match_plain_aggregates(spark):
    rows = spark.createDataFrame([("hot", i) for i in range(50)] + [("a", 50), ("a", 51), ("b", None)], "k string, n int")
    hot = spark.createDataFrame([("hot",)], "k string")
    got = with_key_facts(rows, "k", {"least": F.min("n"), "rows": F.count("*")}, hot).collect()
    assert Counter(map(tuple, got)) == Counter(
        [("hot", i, 0, 50) for i in range(50)] + [("a", 50, 50, 2), ("a", 51, 50, 2), ("b", None, None, 1)])
