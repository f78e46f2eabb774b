"""Approximate aggregates with stated error bounds and bounded memory per task.

Distinct counts use Spark's DataSketches HLL aggregate (``hll_sketch_agg``),
which keeps exact coupon lists while a group is small and switches to HLL
registers as it grows; percentiles use Spark's Greenwald-Khanna sketch
(``percentile_approx``).  Both merge partial sketches, so no group ever has
to sit whole in one task.  Heavy
users come from Misra-Gries summaries built per partition and merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.timefns import hour_start, seconds_between

# Sketch settings chosen well inside the error each report promises.
DISTINCT_USERS_LG_K = 12  # relative error about 1.6%; promise: within 5% per hour
DISTINCT_IDS_LG_K = 17  # relative error about 0.3%; promise: within 2% overall
PERCENTILE_ACCURACY = 10000  # rank error about n / 10000; promise: n / 100 + 1


def distinct_estimate(col: str, lg_k: int):
    """Estimated number of distinct non-null values of ``col``, rounded to an integer."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))).cast("bigint")


def approx_distinct_users_per_hour(clean: DataFrame, lg_k: int = DISTINCT_USERS_LG_K) -> DataFrame:
    """Per ``event_hour``: exact ``transaction_count`` and estimated distinct non-null users."""
    return clean.groupBy(hour_start("event_time").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        distinct_estimate("user_id", lg_k).alias("distinct_users"),
    )


def approx_distinct_transactions(clean: DataFrame, lg_k: int = DISTINCT_IDS_LG_K) -> DataFrame:
    """One row: exact ``clean_rows`` and estimated distinct transaction ids."""
    return clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        distinct_estimate("transaction_id", lg_k).alias("distinct_transactions"),
    )


def approx_latency_percentiles(clean: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per ``event_hour``: exact count and approximate p50, p95, p99 latency in seconds."""
    lat = seconds_between("event_time", "processing_time").cast("double")
    q = F.percentile_approx(lat, [0.5, 0.95, 0.99], accuracy)
    g = clean.groupBy(hour_start("event_time").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("transaction_count"), q.alias("_q")
    )
    return g.select(
        "event_hour", "transaction_count", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p95", "p99"))]
    )


def approx_median_amount_per_hour(clean: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per ``event_hour``: exact count and an approximate median amount (an amount of that hour)."""
    return clean.groupBy(hour_start("event_time").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.percentile_approx("amount", 0.5, accuracy).cast("decimal(10,2)").alias("median_amount"),
    )


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary with ``counters`` counters.

    Each Arrow batch's exact counts are merged into the summary, which is
    then cut back to ``counters`` entries by subtracting the next-largest
    count.  Each estimate undercounts by at most rows / (counters + 1).
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            batch = pdf["user_id"].dropna().astype("int64").value_counts()
            summary = summary.add(batch, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"user_id": summary.index.astype("int64"), "est_rows": summary.values.astype("int64")})

    return summarize


def approx_heavy_users(clean: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Users with more than ``share`` of the clean rows, with counts within ``error`` of the total.

    Per-partition summaries of ``ceil(1 / error)`` counters are summed; the
    merged estimate undercounts by at most ``error * N``.  A user is
    reported when the estimate reaches ``0.75 * share * N``: every user above
    ``share`` passes, and none below ``share / 2`` can.
    """
    counters = int(round(1 / error))
    summaries = clean.select(F.col("user_id").cast("bigint").alias("user_id")).mapInPandas(
        _misra_gries(counters), "user_id bigint, est_rows bigint"
    )
    merged = summaries.groupBy("user_id").agg(F.sum("est_rows").alias("est_rows"))
    total = clean.agg(F.count(F.lit(1)).alias("_n"))
    return (
        merged.crossJoin(total)
        .filter(F.col("est_rows") >= F.lit(0.75 * share) * F.col("_n"))
        .select("user_id", F.col("est_rows").cast("bigint").alias("est_rows"))
    )
