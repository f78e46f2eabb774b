"""Rolling mean of the amount over the last rows of the whole, time-ordered clean table.

SQL's ``AVG(amount) OVER (ORDER BY event_time ROWS 500 PRECEDING)`` has no
partition, so Spark would run it in a single task.  Here every row gets its
exact global position (see ``ranking``), rows are cut into fixed-size blocks
of consecutive positions, and each block also receives the last ``preceding``
rows of the block before it.  Within a block a running sum and its value
``preceding + 1`` rows earlier give every frame sum in linear time.  Blocks
are range-partitioned, so the result also comes out in global order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.operators.ranking import with_positions

ORDER = ["event_time", "transaction_id", "amount"]


def rolling_average(clean: DataFrame, preceding: int = 500, block_rows: int = 1_000_000) -> DataFrame:
    """``event_time``, ``transaction_id``, ``amount`` and ``rolling_avg_5`` for every clean row.

    ``rolling_avg_5`` is the mean amount of the row and the ``preceding``
    rows before it (fewer at the start), ordered by event time, transaction
    id and amount.
    """
    if block_rows <= preceding:
        raise ValueError("block_rows must exceed preceding")
    frame = preceding + 1
    pos = with_positions(clean.select(*ORDER), ORDER)
    home = F.floor((F.col("_pos") - 1) / block_rows)
    # The last `preceding` rows of each block are also sent to the next block as its halo;
    # one pass emits both copies.
    tail = F.pmod(F.col("_pos") - 1, F.lit(block_rows)) >= block_rows - preceding
    blocks = F.when(tail, F.array(home, home + 1)).otherwise(F.array(home))
    rows = pos.select(*ORDER, "_pos", home.alias("_home"), F.explode(blocks).alias("_block"))
    rows = rows.withColumn("_halo", F.col("_block") != F.col("_home")).drop("_home").repartitionByRange("_block")
    w = Window.partitionBy("_block").orderBy("_pos")
    running = F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0))
    staged = rows.withColumn("_run", running)
    window_sum = F.col("_run") - F.coalesce(F.lag("_run", frame).over(w), F.lit(0))
    out = staged.withColumn("_win", window_sum).filter(~F.col("_halo"))
    return out.select(
        *ORDER,
        (F.col("_win") / F.least(F.col("_pos"), F.lit(frame))).cast("double").alias("rolling_avg_5"),
    )


# DuckDB statement with the plain (single-partition) window the operator above reproduces.
ROLLING_AVERAGE_SQL = """
SELECT event_time, transaction_id, amount,
       CAST(sum(amount) OVER w AS DOUBLE) / count(*) OVER w AS rolling_avg_5
FROM txn_raw WHERE amount > 0
WINDOW w AS (ORDER BY event_time, transaction_id, amount ROWS BETWEEN 500 PRECEDING AND CURRENT ROW)
"""
