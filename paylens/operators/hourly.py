"""Hourly roll-ups of clean transactions.

Every roll-up groups by the zone-less hour of the event time.  Spark plans
them as a partial aggregate before the shuffle and a final one after it, so
only one row per hour and input split crosses the network, whatever the
skew of the data; the hour count itself is small (8,760 a year).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.timefns import hour_start, later_than, minute_bucket_start, seconds_between, ntz_lit
from paylens.operators.clean import LATE_SECONDS


def _exact_mean(total, count):
    """The exact sum as a double divided by the count."""
    return total.cast("double") / count


def hourly_metrics(clean: DataFrame) -> DataFrame:
    """Per hour with clean rows: ``transaction_count``, exact ``total_amount`` and ``avg_amount``.

    ``clean`` holds clean rows with at least ``event_time`` and ``amount``.
    Row order is free.
    """
    g = clean.groupBy(hour_start("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_amount")
    )
    return g.select(
        "hour",
        "transaction_count",
        F.col("total_amount").cast("decimal(20,2)").alias("total_amount"),
        _exact_mean(F.col("total_amount"), F.col("transaction_count")).alias("avg_amount"),
    )


def transactions_per_hour(clean: DataFrame) -> DataFrame:
    """``hour`` and ``transaction_count``, oldest hour first."""
    return (
        clean.groupBy(hour_start("event_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("transaction_count"))
        .orderBy("hour")
    )


def revenue_per_hour(clean: DataFrame) -> DataFrame:
    """``hour`` and the exact ``total_amount`` of all statuses and currencies, oldest first."""
    return (
        clean.groupBy(hour_start("event_time").alias("hour"))
        .agg(F.sum("amount").cast("decimal(20,2)").alias("total_amount"))
        .orderBy("hour")
    )


def hourly_late_metrics(clean: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per ``event_hour``: transactions, exact amount, late transactions and the late share."""
    late = later_than("event_time", "processing_time", late_seconds)
    g = clean.groupBy(hour_start("event_time").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
        F.count_if(late).alias("late_transactions"),
    )
    return g.withColumn("late_ratio", F.col("late_transactions") / F.col("total_transactions"))


def late_event_alerts(clean: DataFrame, threshold: float = 0.25, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Hours whose late share is strictly above ``threshold``."""
    return hourly_late_metrics(clean, late_seconds).filter(F.col("late_ratio") > F.lit(threshold)).select(
        "event_hour", "total_transactions", "late_transactions", "late_ratio"
    )


def hourly_latency_stats(clean: DataFrame) -> DataFrame:
    """Per ``event_hour``: count, mean, min and max latency in seconds, and how many are negative."""
    lat = seconds_between("event_time", "processing_time")
    g = clean.groupBy(hour_start("event_time").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(lat).alias("_lat_sum"),
        F.min(lat).alias("_lat_min"),
        F.max(lat).alias("_lat_max"),
        F.count_if(lat < 0).alias("negative_latency_count"),
    )
    return g.select(
        "event_hour",
        "transaction_count",
        _exact_mean(F.col("_lat_sum"), F.col("transaction_count")).alias("avg_latency"),
        F.col("_lat_min").cast("double").alias("min_latency"),
        F.col("_lat_max").cast("double").alias("max_latency"),
        "negative_latency_count",
    )


def ingest_batch_volume(raw: DataFrame, minutes: int = 5, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Per ``minutes``-long window of processing time: rows stored, clean rows, late rows, worst latency."""
    clean = F.col("amount") > 0
    lat = seconds_between("event_time", "processing_time")
    g = raw.groupBy(minute_bucket_start("processing_time", minutes).alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows_stored"),
        F.count_if(clean).alias("clean_rows"),
        F.count_if(clean & later_than("event_time", "processing_time", late_seconds)).alias("late_rows"),
        F.max(lat).alias("_max_lat"),
    )
    return g.select(
        "window_start", "rows_stored", "clean_rows", "late_rows", F.col("_max_lat").cast("double").alias("max_latency_seconds")
    )


def hours_touched_since(clean: DataFrame, since: dt.datetime) -> DataFrame:
    """Hours that received clean rows stored at or after ``since``, with their full totals.

    ``late_correction`` marks hours that start before the hour of ``since``:
    late events that change an hour already exported.  One aggregation pass
    computes both the new-row count and the totals.
    """
    since_lit = ntz_lit(since)
    g = clean.groupBy(hour_start("event_time").alias("hour")).agg(
        F.count_if(F.col("processing_time") >= since_lit).alias("new_rows"),
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast("decimal(20,2)").alias("total_amount"),
    )
    return g.filter(F.col("new_rows") > 0).select(
        "hour",
        "new_rows",
        (F.col("hour") < hour_start(since_lit)).alias("late_correction"),
        "transaction_count",
        "total_amount",
    )


def hour_series(bounds: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Every hour from ``lo`` to ``hi`` inclusive, from a one-row frame of bounds.

    The series has one row per hour of the span (8,760 a year), so it is
    small whatever the size of the data behind the bounds.
    """
    n = F.floor(seconds_between(F.col(lo), F.col(hi)) / 3600).cast("int")
    return bounds.filter(F.col(lo).isNotNull()).select(
        F.explode(F.sequence(F.lit(0), n)).alias("_i"), F.col(lo).alias("_lo")
    ).select((F.col("_lo") + F.make_dt_interval(F.lit(0), F.col("_i"))).alias("hour"))


def empty_hours(clean: DataFrame) -> DataFrame:
    """Hours between the first and last clean hour that have no clean row, with a zero count."""
    hours = clean.select(hour_start("event_time").alias("hour"))
    present = hours.groupBy("hour").agg(F.count(F.lit(1)).alias("n"))
    bounds = present.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    return (
        hour_series(bounds)
        .join(present, "hour", "left_anti")
        .select("hour", F.lit(0).cast("bigint").alias("transaction_count"))
    )


def hourly_volume_alerts(clean: DataFrame, low: float = 0.5, high: float = 2.0, days: int = 7) -> DataFrame:
    """Hours with unusually few or many transactions, hours without any included.

    An hour is compared with the mean of the same hour on up to ``days`` days
    before; those of the first day have nothing to be compared with.  The
    windows run over one row per hour of the span, not over transactions.
    """
    present = clean.groupBy(hour_start("event_time").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    bounds = present.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    hours = hour_series(bounds).join(present, "hour", "left").select("hour", F.coalesce("n", F.lit(0)).alias("transaction_count"))
    before = Window.partitionBy(F.hour("hour")).orderBy("hour").rowsBetween(-days, -1)
    judged = hours.withColumn("expected_count", F.avg("transaction_count").over(before))
    return judged.filter(
        (F.col("transaction_count") < low * F.col("expected_count"))
        | (F.col("transaction_count") > high * F.col("expected_count"))
    )


def latest_hours(hourly: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest rows of the hourly metrics, newest first (a top-k, no full sort)."""
    return hourly.orderBy(F.desc("hour")).limit(n)


def reconcile_counts(hourly: DataFrame, clean: DataFrame) -> DataFrame:
    """One row: summed hourly counts (null when there are no hours) and the clean row count."""
    h = hourly.agg(F.sum("transaction_count").cast("bigint").alias("hourly_total"))
    c = clean.agg(F.count(F.lit(1)).alias("clean_total"))
    return h.crossJoin(c)


def hourly_metrics_in_range(clean_table: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Hourly metrics for hours in ``[start, end)``.

    ``clean_table`` is the clean table as stored, partitioned by
    ``event_date``: the date predicate prunes partitions at planning time
    and the time predicate is pushed into the Parquet scan.
    """
    s = ntz_lit(start)
    e = ntz_lit(end)
    rows = clean_table.filter(
        (F.col("event_date") >= F.lit(start.date()))
        & (F.col("event_date") <= F.lit((end - dt.timedelta(microseconds=1)).date()))
        & (F.col("event_hour") >= s)
        & (F.col("event_hour") < e)
    )
    return hourly_metrics(rows)




# Delay bands of the lateness report, as (name, lower bound in seconds, upper bound); the
# lower bound is exclusive except for the first band, and "future" holds negative delays.
DELAY_BANDS = (
    ("future", None, 0),
    ("on_time", 0, 120),
    ("late_2_5_min", 120, 300),
    ("late_5_60_min", 300, 3600),
    ("late_over_1_hour", 3600, None),
)


def delay_band(seconds: Column) -> Column:
    """Name of the delay band of a signed delay in seconds (DECIMAL)."""
    out = None
    for name, lo, hi in DELAY_BANDS:
        if lo is None:
            cond = seconds < hi
        elif hi is None:
            cond = seconds > lo
        elif lo == 0:
            cond = (seconds >= lo) & (seconds <= hi)
        else:
            cond = (seconds > lo) & (seconds <= hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def late_delay_bands(clean: DataFrame) -> DataFrame:
    """Clean rows per event hour and delay band: on time (up to 2 min), 2-5 min, 5-60 min, over an hour, future."""
    band = delay_band(seconds_between("event_time", "processing_time"))
    return clean.groupBy(hour_start("event_time").alias("event_hour"), band.alias("delay_band")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("decimal(20,2)").alias("total_amount")
    )


def currency_revenue_per_day(clean: DataFrame) -> DataFrame:
    """Clean revenue per event date and stored currency code, oldest day first; no conversion."""
    return (
        clean.groupBy(F.col("event_time").cast("date").alias("event_date"), "currency")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("decimal(20,2)").alias("total_amount"))
        .orderBy("event_date", "currency")
    )

# DuckDB statements over the raw table stating what the roll-ups above return.
_CLEAN_SQL = "SELECT * FROM txn_raw WHERE amount > 0"
_LATENCY_US_SQL = "(epoch_us(processing_time) - epoch_us(event_time))"

HOURLY_METRICS_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour, count(*) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount
FROM ({_CLEAN_SQL}) GROUP BY 1
"""

TRANSACTIONS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour, count(*) AS transaction_count
FROM ({_CLEAN_SQL}) GROUP BY 1 ORDER BY 1
"""

REVENUE_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM ({_CLEAN_SQL}) GROUP BY 1 ORDER BY 1
"""

HOURLY_LATE_METRICS_SQL = f"""
SELECT date_trunc('hour', event_time) AS event_hour, count(*) AS total_transactions,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount,
       count(*) FILTER (WHERE {_LATENCY_US_SQL} > 120000000) AS late_transactions,
       (count(*) FILTER (WHERE {_LATENCY_US_SQL} > 120000000))::DOUBLE / count(*) AS late_ratio
FROM ({_CLEAN_SQL}) GROUP BY 1
"""

LATE_EVENT_ALERTS_SQL = f"""
SELECT event_hour, total_transactions, late_transactions, late_ratio
FROM ({HOURLY_LATE_METRICS_SQL}) WHERE late_ratio > 0.25
"""

HOURLY_LATENCY_STATS_SQL = f"""
SELECT date_trunc('hour', event_time) AS event_hour, count(*) AS transaction_count,
       sum({_LATENCY_US_SQL})::DOUBLE / 1e6 / count(*) AS avg_latency,
       min({_LATENCY_US_SQL}) / 1e6 AS min_latency, max({_LATENCY_US_SQL}) / 1e6 AS max_latency,
       count(*) FILTER (WHERE {_LATENCY_US_SQL} < 0) AS negative_latency_count
FROM ({_CLEAN_SQL}) GROUP BY 1
"""

INGEST_BATCH_VOLUME_SQL = f"""
SELECT date_trunc('hour', processing_time) + to_minutes(CAST(floor(minute(processing_time) / 5) * 5 AS BIGINT)) AS window_start,
       count(*) AS rows_stored, count(*) FILTER (WHERE amount > 0) AS clean_rows,
       count(*) FILTER (WHERE amount > 0 AND {_LATENCY_US_SQL} > 120000000) AS late_rows,
       max({_LATENCY_US_SQL}) / 1e6 AS max_latency_seconds
FROM txn_raw GROUP BY 1
"""

HOURS_TOUCHED_SINCE_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour,
       count(*) FILTER (WHERE processing_time >= TIMESTAMP '2026-03-20 00:00:00') AS new_rows,
       date_trunc('hour', event_time) < TIMESTAMP '2026-03-20 00:00:00' AS late_correction,
       count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM ({_CLEAN_SQL}) GROUP BY 1
HAVING count(*) FILTER (WHERE processing_time >= TIMESTAMP '2026-03-20 00:00:00') > 0
"""

EMPTY_HOURS_SQL = f"""
WITH h AS (SELECT DISTINCT date_trunc('hour', event_time) AS hour FROM ({_CLEAN_SQL})),
     s AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h)
SELECT s.hour, CAST(0 AS BIGINT) AS transaction_count FROM s WHERE s.hour NOT IN (SELECT hour FROM h)
"""

HOURLY_VOLUME_ALERTS_SQL = f"""
WITH h AS (SELECT hour, transaction_count AS n FROM ({TRANSACTIONS_PER_HOUR_SQL})),
     s AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h),
     f AS (SELECT hour, coalesce(n, 0) AS transaction_count FROM s LEFT JOIN h USING (hour)),
     e AS (SELECT a.hour, a.transaction_count, avg(b.transaction_count) AS expected_count
           FROM f a JOIN f b ON b.hour IN (SELECT a.hour - to_days(d::INTEGER) FROM range(1, 8) t(d)) GROUP BY ALL)
SELECT * FROM e WHERE transaction_count < 0.5 * expected_count OR transaction_count > 2 * expected_count
"""

LATEST_HOURS_SQL = f"SELECT * FROM ({HOURLY_METRICS_SQL}) ORDER BY hour DESC LIMIT 5"

RECONCILE_HOURLY_COUNTS_SQL = f"""
SELECT (SELECT CAST(sum(transaction_count) AS BIGINT) FROM ({HOURLY_METRICS_SQL})) AS hourly_total,
       (SELECT count(*) FROM ({_CLEAN_SQL})) AS clean_total
"""

HOURLY_METRICS_FOR_RANGE_SQL = f"""
SELECT * FROM ({HOURLY_METRICS_SQL})
WHERE hour >= TIMESTAMP '2026-03-10 00:00:00' AND hour < TIMESTAMP '2026-03-13 00:00:00'
"""

LATE_DELAY_BANDS_SQL = f"""
SELECT date_trunc('hour', event_time) AS event_hour,
       CASE WHEN {_LATENCY_US_SQL} < 0 THEN 'future'
            WHEN {_LATENCY_US_SQL} <= 120000000 THEN 'on_time'
            WHEN {_LATENCY_US_SQL} <= 300000000 THEN 'late_2_5_min'
            WHEN {_LATENCY_US_SQL} <= 3600000000 THEN 'late_5_60_min'
            ELSE 'late_over_1_hour' END AS delay_band,
       count(*) AS rows, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM ({_CLEAN_SQL}) GROUP BY 1, 2
"""

CURRENCY_REVENUE_PER_DAY_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_date, currency, count(*) AS rows,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM ({_CLEAN_SQL}) GROUP BY 1, 2 ORDER BY 1, 2
"""
