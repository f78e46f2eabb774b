"""Exact positions of a whole table's rows in a sort order, without one task that holds them all.

A plain ``row_number()`` window over everything runs in a single task.  Here
the rows are range-partitioned on the sort keys, each task numbers its rows
locally, and a small table of the partitions' counts turns local numbers into
exact positions.

The numbered rows are checkpointed to the shared checkpoint folder: that
fixes the numbering if a task is retried and cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.session import checkpoint_root

_PID_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_positions(df: DataFrame, order_cols: list, num_partitions: int | None = None) -> DataFrame:
    """Adds ``_pos``, the 1-based position in sort order.

    ``order_cols`` are column names or ascending/descending ``Column``s; rows
    equal on all of them may take their positions in any order.  By default
    there are as many range partitions as the input has splits.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or max(df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    ordered = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
    numbered = ordered.withColumn("_rid", F.monotonically_increasing_id()).checkpoint(eager=True)

    pid = F.shiftright(F.col("_rid"), _PID_SHIFT)
    counts = numbered.groupBy(pid.alias("_pid")).agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # One row per range partition, so it is small whatever the table.
    joined = numbered.withColumn("_pid", pid).join(F.broadcast(counts), "_pid")
    return joined.withColumn("_pos", F.col("_before") + (F.col("_rid") - F.col("_first")) + 1).drop(
        "_rid", "_pid", "_first", "_before"
    )
