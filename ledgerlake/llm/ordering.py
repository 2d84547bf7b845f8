"""Consecutive numbers in a global order, without a single task that sees all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.materialize import materialize

IN_PARTITION_BITS = 33  # monotonically_increasing_id puts the partition above these bits


def numbered(df: DataFrame, by: list[str], name: str) -> DataFrame:
    """``df`` with its position (from 0) in the order of ``by``, a column that ``df`` must not have.

    Rows are range-partitioned and sorted; a partition's rows then count from
    the sum of the sizes of the partitions before it.
    """
    spread = materialize(df.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", IN_PARTITION_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        spread.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))  # one row for each partition
        .select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    )
    inside = F.col("_at").bitwiseAND(F.lit((1 << IN_PARTITION_BITS) - 1))
    return (
        spread.withColumn("_part", part).join(F.broadcast(starts), "_part")
        .withColumn(name, F.col("_start") + inside).drop("_part", "_start", "_at")
    )
