"""Positions in a total order without funnelling rows through one task.

``row_number()`` over a window with no partition sorts everything in a single
task. Instead the rows are range-partitioned and sorted (a distributed sort),
each row takes its index inside its Spark partition, and a small per-partition
count table turns those indexes into global positions. The count table has at
most one row per Spark partition and group; its size is checked before it is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import attach_summary, materialize

_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def ordered_position(df: DataFrame, order: list[Column], group: list[str] | None = None,
                     name: str = "position", start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the row's place (from ``start``) in ``order`` within each ``group``.

    ``order`` must be a total order (end it with a unique column) so that the
    positions are deterministic and survive task retries.
    """
    group = group or []
    keys = [F.col(g) for g in group] + list(order)
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged = ranged.sortWithinPartitions(*keys)
    local = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _SHIFT))
    local = materialize(local)
    counts = local.groupBy("_pid", *group).agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # One row per Spark partition and group; a NULL group is a group like others.
    joined = attach_summary(local, offsets, ["_pid", *group], weight_col="_n", salt_cols=["_idx"]).drop("_n")
    pos = F.col("_idx") - F.col("_first") + F.col("_before") + F.lit(start)
    return joined.withColumn(name, pos.cast("bigint")).drop("_pid", "_idx", "_first", "_before")


def first_rows(df: DataFrame, order: list[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position; ``n = 0`` keeps all rows.

    For ``n > 0`` Spark keeps a bounded top-n per task (``TakeOrderedAndProject``),
    so only ``n`` rows ever meet in one place.
    """
    if n <= 0:
        return ordered_position(df, order, name=name)
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
