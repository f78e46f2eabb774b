"""Reports on single payments: retries after a failure, copies of one event, and differences between two stores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.timefns import hour_start, micros, seconds_between, time_then_id
from paylens.schemas import RAW

# What makes two stored rows copies of one event; ids, processing times and the loader's flag may differ.
EVENT_FIELDS = ["transaction_id", "user_id", "amount", "currency", "status", "event_time"]


def next_success_after_failure(clean: DataFrame) -> DataFrame:
    """Each failed payment with the same user's next successful one, if there is any.

    Users are split by hour, so that a very busy one is never gathered into
    one task: a failure looks for a later success within its own hour, and
    takes the first success of the user's later hours (one row per user and
    hour) where there is none.
    """
    status = F.upper(F.trim("status"))
    rows = clean.filter(
        F.col("user_id").isNotNull() & (F.col("user_id") != -1) & status.isin("FAILED", "SUCCESS")
    ).select(
        "id", "user_id", "amount", "event_time", (status == "FAILED").alias("_failed"),
        hour_start("event_time").alias("_hour"),
    )
    success = F.when(~F.col("_failed"), F.struct("event_time", "id"))
    later = Window.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, -1)
    same_hour = F.min(success).over(later.partitionBy("user_id", "_hour"))
    failed = rows.withColumn("_at", micros("event_time")).withColumn("_next", same_hour).filter("_failed")
    order = F.when(~F.col("_failed"), time_then_id("event_time", "id"))
    hours = rows.groupBy("user_id", "_hour").agg(*[F.min_by(c, order).alias(c) for c in ("event_time", "id")])
    first = F.when(F.col("id").isNotNull(), F.struct("event_time", "id"))
    hours = hours.withColumn("_at", micros("_hour")).select(
        "user_id", "_hour", F.min(first).over(later.partitionBy("user_id")).alias("_after")
    )
    found = F.coalesce("_next", "_after")
    return failed.join(hours, ["user_id", "_hour"], "left").select(
        "id", "user_id", "amount", "event_time",
        found["id"].alias("success_id"),
        found["event_time"].alias("success_time"),
        seconds_between(F.col("event_time"), found["event_time"]).cast("double").alias("seconds_to_success"),
    )


def first_copies(raw: DataFrame) -> DataFrame:
    """One row per event, its copy with the earliest processing time (then the smallest id), and their number ``copies``."""
    order = time_then_id("processing_time", "id")
    rest = [c for c in RAW.fieldNames() if c not in EVENT_FIELDS]
    return raw.groupBy(*EVENT_FIELDS).agg(
        *[F.min_by(c, order).alias(c) for c in rest], F.count(F.lit(1)).alias("copies")
    ).select(*RAW.fieldNames(), "copies")


def later_copies(raw: DataFrame, first: DataFrame) -> DataFrame:
    """The rows that ``first_copies`` leaves out, each with the id of the copy kept as ``kept_id``."""
    kept = first.filter("copies > 1").select(F.col("id").alias("kept_id"), *[F.col(c).alias(f"_{c}") for c in EVENT_FIELDS])
    same: Column = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in EVENT_FIELDS])
    return raw.join(kept, same & (F.col("id") != F.col("kept_id"))).select(*RAW.fieldNames(), "kept_id")


def count_differences(topic_rows: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Events that the topic and the store hold a different number of times.

    Times are not compared, since the loader may set them.  Both sides are
    counted in one aggregation, which reduces repeated events before its shuffle.
    """
    event = [c for c in EVENT_FIELDS if c != "event_time"]
    both = topic_rows.select(*event, F.lit(1).alias("_t"), F.lit(0).alias("_s")).unionByName(
        stored_rows.select(*event, F.lit(0).alias("_t"), F.lit(1).alias("_s"))
    )
    counts = both.groupBy(*event).agg(F.sum("_t").alias("topic_count"), F.sum("_s").alias("stored_count"))
    return counts.filter("topic_count != stored_count")


# DuckDB statements over the raw table stating what the reports above return.
NEXT_SUCCESS_AFTER_FAILURE_SQL = """
WITH c AS (SELECT *, upper(trim(status, ' ')) AS s FROM txn_raw WHERE amount > 0 AND user_id <> -1),
     ok AS (SELECT user_id, event_time, min(id) AS id FROM c WHERE s = 'SUCCESS' GROUP BY ALL)
SELECT f.id, f.user_id, f.amount, f.event_time, ok.id AS success_id, ok.event_time AS success_time,
       (epoch_us(ok.event_time) - epoch_us(f.event_time)) / 1e6 AS seconds_to_success
FROM (SELECT * FROM c WHERE s = 'FAILED') f
ASOF LEFT JOIN ok ON f.user_id = ok.user_id AND f.event_time < ok.event_time
"""

REMOVE_REPLAYED_ROWS_SQL = """
SELECT * FROM txn_raw
QUALIFY row_number() OVER (PARTITION BY transaction_id, user_id, amount, currency, status, event_time
                           ORDER BY processing_time, id) = 1
"""
