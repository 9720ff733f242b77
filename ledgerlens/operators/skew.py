"""Joins that stay balanced when one key holds a large share of the rows.

A placeholder reference such as 'NOREF' can carry a third of all bank rows.
Hashing on it sends all of them to one task. split_join separates such hot
keys first: rows under a hot key meet the other side by broadcast (its rows
for hot keys are few, see below), and only the remaining rows are shuffled.

Hot keys are keys holding at least min_share of the big side's rows. At most
1 / min_share keys can qualify, so the hot-key table is small by construction;
the other side holds at most one row per key, so its hot-key slice is just as
small. Both broadcasts therefore have a proven size bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key holding at least this share of the rows is joined by broadcast.
HOT_SHARE = 0.001


def hot_keys(df: DataFrame, key: str, min_share: float = HOT_SHARE) -> DataFrame:
    """Keys holding at least min_share of df's rows (at most 1 / min_share keys).

    Counts combine on the map side, so a hot key costs one partial row per task.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    return (counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one", "inner")
            .filter(F.col("_n") >= F.col("_total") * F.lit(min_share))
            .select(key))


def split_join(big: DataFrame, small: DataFrame | Sequence[DataFrame], key: str, how: str,
               hot: DataFrame | None = None) -> DataFrame:
    """big JOIN small ON key, with hot keys of big joined by broadcast.

    small must hold at most one row per key. Several small tables are joined one
    after the other, for which big is shuffled once. how is 'inner', 'left',
    'left_semi' or 'left_anti'. hot defaults to hot_keys(big, key).
    """
    if hot is None:
        hot = hot_keys(big, key)
    hot = F.broadcast(hot)
    big_hot = big.join(hot, key, "left_semi")
    big_cold = big.join(hot, key, "left_anti")
    for table in [small] if isinstance(small, DataFrame) else small:
        big_hot = big_hot.join(F.broadcast(table.join(hot, key, "left_semi")), key, how)
        big_cold = big_cold.join(table, key, how)
    return big_cold.unionByName(big_hot)


def with_key_facts(rows: DataFrame, key: str, facts: dict[str, Column], hot: DataFrame | None) -> DataFrame:
    """rows with aggregates over all rows of the same key, for which they are shuffled once.

    Rows of hot keys stay where they are: their aggregates, at most one row per hot key, come by broadcast. With hot
    None all rows are shuffled, and rows is read once.
    """
    by_key = {name: fact.over(Window.partitionBy(key)) for name, fact in facts.items()}
    if hot is None:
        return rows.withColumns(by_key)
    hot = F.broadcast(hot)
    cold = rows.join(hot, key, "left_anti").withColumns(by_key)
    busy = rows.join(hot, key, "left_semi")
    totals = busy.groupBy(key).agg(*[fact.alias(name) for name, fact in facts.items()])
    return cold.unionByName(busy.join(F.broadcast(totals), key))
