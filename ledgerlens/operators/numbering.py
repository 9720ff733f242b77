"""Gap-free global row numbers without funnelling rows through one task.

An unpartitioned row_number() window sends every row to a single task. Here
the rows are range-partitioned and sorted by the requested order, each row
gets its partition index and position inside the partition, and the result is
checkpointed to the shared checkpoint folder so those positions are fixed (the
range boundaries are sampled and could differ if the plan were re-run, for
example after an executor is lost). A per-partition count, one row per
partition, turns positions into global numbers 1, 2, 3, ...
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root

# monotonically_increasing_id keeps the partition index above bit 33.
_POSITION_BITS = 33
# The offsets table has one row per partition; up to this many it is broadcast.
OFFSET_BROADCAST_LIMIT = 1_000_000


def number_rows(df: DataFrame, order: list[Column], name: str = "seq") -> DataFrame:
    """df with a bigint column `name` numbering rows 1..n in `order`.

    `order` must be a total order (ties broken by unique columns) for the
    numbering to be reproducible.
    """
    checkpoint_root(df.sparkSession)
    staged = df.orderBy(*order).withColumn("_rowid", F.monotonically_increasing_id())
    fixed = staged.checkpoint(eager=True)
    part = F.shiftright(F.col("_rowid"), _POSITION_BITS)
    pos = F.col("_rowid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = fixed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: a single-task window over it is bounded
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    if fixed.rdd.getNumPartitions() <= OFFSET_BROADCAST_LIMIT:
        offsets = F.broadcast(offsets)
    numbered = fixed.withColumn("_part", part).join(offsets, "_part", "inner")
    return numbered.withColumn(name, (F.col("_base") + pos + 1).cast("bigint")).drop(
        "_part", "_base", "_rowid")
