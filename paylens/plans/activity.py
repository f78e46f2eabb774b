"""Active users over any span of time, from stored summaries of single hours.

Each summary is a sketch of the users of one event hour.  Sketches of the
same or of different hours merge into that of all their users, so a span of
any length is answered without reading transactions again.  New rows add
summaries for their own hours only; rows that are added twice, say by a
run repeated after a failure, change nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.timefns import hour_start, ntz_lit

USERS_LG_K = 14  # relative error about 0.8%, at up to 16 KB an hour; promise: within 5% for every span
HOURS = "event_hour timestamp_ntz, users binary"


def add_hours(clean: DataFrame, folder: str, lg_k: int = USERS_LG_K) -> None:
    """Add summaries of the hours that ``clean`` has rows for; events without a user (null or -1) count for none."""
    user = F.when(F.col("user_id") != -1, F.col("user_id"))
    hours = clean.groupBy(hour_start("event_time").alias("event_hour")).agg(F.hll_sketch_agg(user, lg_k).alias("users"))
    hours.write.mode("append").parquet(folder)


def read_hours(spark: SparkSession, folder: str) -> DataFrame:
    """All summaries in the folder; an hour has one for each time that rows were added to it."""
    return spark.read.schema(HOURS).parquet(folder)


def _estimate(users: str):
    return F.coalesce(F.round(F.hll_sketch_estimate(users)).cast("bigint"), F.lit(0).cast("bigint"))


def users_between(hours: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """One row: the estimated number of users in the event hours from ``start`` to before ``end``."""
    span = hours.filter((F.col("event_hour") >= ntz_lit(start)) & (F.col("event_hour") < ntz_lit(end)))
    return span.agg(F.hll_union_agg("users").alias("users")).select(_estimate("users").alias("active_users"))


def active_users(hours: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Per date from the first to the last summary and per span of days that ends with it: the estimated number of users.

    The sketch of a date is sent to every date whose span includes it, so the
    work follows the number of days, not of transactions.
    """
    each_span = F.explode(F.array(*[F.lit(s) for s in sorted(set(spans))])).alias("span_days")
    days = hours.groupBy(F.to_date("event_hour").alias("day")).agg(F.hll_union_agg("users").alias("users"))
    dates = hours.agg(F.to_date(F.min("event_hour")).alias("lo"), F.to_date(F.max("event_hour")).alias("hi"))
    dates = dates.select(F.explode(F.sequence("lo", "hi")).alias("event_date")).select("event_date", each_span)
    reach = F.sequence("day", F.date_add("day", F.col("span_days") - 1))
    parts = days.select("day", "users", each_span).select(F.explode(reach).alias("event_date"), "span_days", "users")
    found = parts.groupBy("event_date", "span_days").agg(F.hll_union_agg("users").alias("users"))
    return dates.join(found, ["event_date", "span_days"], "left").select("event_date", "span_days", _estimate("users").alias("active_users"))
