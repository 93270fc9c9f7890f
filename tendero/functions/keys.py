"""Dense surrogate keys without a single-task global sort.

Rows are range-partitioned on the ordering columns, numbered within each range
and shifted by the row counts of all earlier ranges (a table with one row per
range). Adaptive execution merges small ranges, so a small input is one range.
The numbered rows are checkpointed first, so the counts and the numbering come
from the same partitioning and keys are the same on every later evaluation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendero.session import checkpoint_dir


def assign_surrogate_keys(df: DataFrame, key_col: str, order_by: Sequence[str],
                          start: DataFrame | int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` = start + 1, start + 2, ... in ``order_by`` order.

    ``start`` is an int or a one-row DataFrame with a single column holding the
    offset (for example the current maximum key). Ordering columns should make
    rows unique, or ties get keys in an unspecified but fixed order.
    ``partitions`` fixes the number of ranges.
    """
    if isinstance(start, DataFrame):
        base = start.select(F.col(start.columns[0]).cast("bigint")).scalar()
    else:
        base = F.lit(int(start)).cast("bigint")
    ordering = [F.col(c).asc_nulls_first() for c in order_by]
    ranged = (df.repartitionByRange(partitions, *ordering) if partitions
              else df.repartitionByRange(*ordering))
    checkpoint_dir(df.sparkSession)
    # The generated id holds the partition above bit 33 and the row's place in it below.
    local = (ranged.sortWithinPartitions(*ordering)
             .withColumn("_id", F.monotonically_increasing_id())
             .withColumn("_range", F.shiftright("_id", 33)).checkpoint())
    sizes = local.groupBy("_range").agg(F.count("*").alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")).alias("_before"))
    place = F.col("_id") - F.shiftleft("_range", 33) + 1
    return (local.join(F.broadcast(offsets), "_range")
            .withColumn(key_col, (base + F.col("_before") + place).cast("bigint"))
            .drop("_range", "_id", "_before"))
