"""Exact nearest-rank percentiles per group, computed from counts of equal values.

``percentile_disc`` would hold every value of a group in one task's memory.
Here equal values are counted first, so a hot value is one row.  The counts
of whole numbers tell which of them hold the wanted ranks, and only the
values between those and the next whole number are put in order.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.timefns import hour_start, seconds_between


def nearest_rank(percent: int, n: Column) -> Column:
    """Position ``ceil(percent / 100 * n)`` in exact integer arithmetic, at least 1."""
    return F.greatest(F.floor((F.lit(percent) * n + 99) / 100).cast("bigint"), F.lit(1))


def exact_percentiles(df: DataFrame, group_col: str, value_col: str, percents: dict[str, int]) -> DataFrame:
    """Per group: ``transaction_count`` and, for each name in ``percents``, the nearest-rank percentile.

    Groups and values must not be null.
    """
    counts = df.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_n")).withColumn("_whole", F.floor(value_col))
    group = Window.partitionBy(group_col)
    wholes = counts.groupBy(group_col, "_whole").agg(F.sum("_n").alias("_in"))
    wholes = wholes.withColumns({"_upto": F.sum("_in").over(group.orderBy("_whole")), "_rows": F.sum("_in").over(group)})
    ranks = {name: nearest_rank(p, F.col("_rows")) for name, p in percents.items()}
    holds = reduce(or_, [(r <= F.col("_upto")) & (r > F.col("_upto") - F.col("_in")) for r in ranks.values()])
    wholes = wholes.where(holds).select(group_col, "_whole", "_rows", (F.col("_upto") - F.col("_in")).alias("_before"))
    inside = F.sum("_n").over(Window.partitionBy(group_col, "_whole").orderBy(value_col))
    placed = counts.join(wholes, [group_col, "_whole"]).withColumn("_pos", F.col("_before") + inside)
    found = [F.min(F.when(F.col("_pos") >= r, F.col(value_col))).alias(name) for name, r in ranks.items()]
    return placed.groupBy(group_col).agg(F.first("_rows").alias("transaction_count"), *found)


def hourly_latency_percentiles(clean: DataFrame) -> DataFrame:
    """Per ``event_hour``: count and the exact nearest-rank p50, p95 and p99 latency in seconds."""
    rows = clean.select(
        hour_start("event_time").alias("event_hour"),
        seconds_between("event_time", "processing_time").alias("latency"),
    )
    p = exact_percentiles(rows, "event_hour", "latency", {"p50": 50, "p95": 95, "p99": 99})
    return p.select(
        "event_hour",
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        *[F.col(c).cast("double").alias(c) for c in ("p50", "p95", "p99")],
    )


# DuckDB statement computing the same nearest-rank percentiles with a plain ranking window.
HOURLY_LATENCY_PERCENTILES_SQL = """
WITH r AS (
  SELECT date_trunc('hour', event_time) AS event_hour,
         (epoch_us(processing_time) - epoch_us(event_time)) / 1e6 AS latency,
         row_number() OVER (PARTITION BY date_trunc('hour', event_time)
                            ORDER BY epoch_us(processing_time) - epoch_us(event_time)) AS pos,
         count(*) OVER (PARTITION BY date_trunc('hour', event_time)) AS n
  FROM txn_raw WHERE amount > 0)
SELECT event_hour, any_value(n) AS transaction_count,
       max(latency) FILTER (WHERE pos = greatest(CAST(ceil(n * 50 / 100.0) AS BIGINT), 1)) AS p50,
       max(latency) FILTER (WHERE pos = greatest(CAST(ceil(n * 95 / 100.0) AS BIGINT), 1)) AS p95,
       max(latency) FILTER (WHERE pos = greatest(CAST(ceil(n * 99 / 100.0) AS BIGINT), 1)) AS p99
FROM r GROUP BY event_hour
"""
