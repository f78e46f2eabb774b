"""Data-quality checks over the raw and clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.timefns import latency_seconds, later_than, seconds_between, time_then_id
from paylens.operators.clean import LATE_SECONDS, filter_clean

# Delay, in seconds, the loader's own lateness flag is meant to test.
INGEST_LATE_SECONDS = 60


def clean_row_count(clean: DataFrame) -> DataFrame:
    """One row: ``row_count``, the number of clean rows (0 when empty)."""
    return clean.agg(F.count(F.lit(1)).alias("row_count"))


def late_flag(late_seconds: int = LATE_SECONDS):
    """True when processing came strictly more than ``late_seconds`` after the event; never null."""
    return F.coalesce(later_than("event_time", "processing_time", late_seconds), F.lit(False))


def late_event_count(clean: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """One row: ``late_events``; recomputes the delay instead of trusting a stored flag."""
    return clean.agg(F.count_if(late_flag(late_seconds)).alias("late_events"))


def late_breakdown(clean: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """``row_count`` per value of ``is_late`` that occurs."""
    return clean.groupBy(late_flag(late_seconds).alias("is_late")).agg(F.count(F.lit(1)).alias("row_count"))


def late_events_detail(clean: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Every late clean row with its delay in seconds, longest delay first.

    Ties are ordered by transaction id and event time so that the range
    partitioning of the sort can split a large group of equal delays.
    """
    return (
        clean.filter(later_than("event_time", "processing_time", late_seconds))
        .select(
            "transaction_id",
            "event_time",
            "processing_time",
            latency_seconds("event_time", "processing_time").alias("delay_seconds"),
        )
        .orderBy(F.desc("delay_seconds"), "transaction_id", "event_time")
    )


def slowest_transactions(clean_table: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` clean rows with the highest latency (a top-k: no full sort, no single-task gather)."""
    return clean_table.orderBy(
        F.desc("latency_seconds"), F.asc("transaction_id"), F.asc("processing_time")
    ).limit(n)


def duplicate_transaction_ids(raw: DataFrame) -> DataFrame:
    """Transaction ids stored in two or more clean rows.

    ``distinct_versions`` counts distinct (user, amount, currency, status,
    event time) combinations with null equal to null; ``extra_amount`` is
    what the repeats add on top of the first stored row (earliest
    processing time, then smallest id).
    """
    clean = filter_clean(raw)
    version = F.struct("user_id", "amount", "currency", "status", "event_time")
    g = clean.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct(version).alias("distinct_versions"),
        F.sum("amount").alias("_total"),
        F.min_by("amount", time_then_id("processing_time", "id")).alias("_first_amount"),
    )
    return g.filter(F.col("occurrences") >= 2).select(
        "transaction_id",
        "occurrences",
        "distinct_versions",
        (F.col("_total") - F.col("_first_amount")).cast("decimal(20,2)").alias("extra_amount"),
    )


def raw_quality_summary(raw: DataFrame) -> DataFrame:
    """One row of counts over the raw table: what the clean filter drops and what the ingest repaired."""
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("amount") > 0).alias("clean_rows"),
        F.count_if(F.col("amount") <= 0).alias("nonpositive_amount_rows"),
        F.count_if(F.col("event_time") == F.col("processing_time")).alias("repaired_time_rows"),
        F.count_if(F.col("user_id") == -1).alias("missing_user_rows"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_rows"),
        F.count_if(F.col("currency").isNull()).alias("null_currency_rows"),
        F.count_if(F.col("status") == "UNKNOWN").alias("unknown_status_rows"),
        F.count_if(F.col("event_time") > F.col("processing_time")).alias("future_event_rows"),
        F.count_if(F.col("is_late_event").isNull()).alias("late_flag_null_rows"),
    )


def late_flag_mismatch(raw: DataFrame, seconds: int = INGEST_LATE_SECONDS) -> DataFrame:
    """Raw rows whose stored ingest flag disagrees with the true delay being above ``seconds``.

    The loader compared only the whole seconds of the delay, modulo one day,
    so delays of a day and more, and events from the future, are misflagged.
    """
    delay = seconds_between("event_time", "processing_time")
    return (
        raw.filter(F.col("is_late_event").isNotNull())
        .select("id", "transaction_id", delay.alias("_delay"), "is_late_event")
        .withColumn("true_late", F.col("_delay") > seconds)
        .filter(F.col("is_late_event") != F.col("true_late"))
        .select("id", "transaction_id", F.col("_delay").cast("double").alias("delay_seconds"), "is_late_event", "true_late")
    )


def currency_status_mix(clean: DataFrame) -> DataFrame:
    """Clean rows and exact amount per (currency, status) exactly as stored; null is its own value."""
    return clean.groupBy("currency", "status").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("decimal(20,2)").alias("total_amount")
    )


# DuckDB statements over the raw table stating what the checks above return.
_CLEAN_SQL = "SELECT * FROM txn_raw WHERE amount > 0"
_LATENCY_US_SQL = "(epoch_us(processing_time) - epoch_us(event_time))"

CLEAN_ROW_COUNT_SQL = f"SELECT count(*) AS row_count FROM ({_CLEAN_SQL})"

LATE_EVENT_COUNT_SQL = f"SELECT count(*) FILTER (WHERE {_LATENCY_US_SQL} > 120000000) AS late_events FROM ({_CLEAN_SQL})"

LATE_BREAKDOWN_SQL = f"""
SELECT {_LATENCY_US_SQL} > 120000000 AS is_late, count(*) AS row_count FROM ({_CLEAN_SQL}) GROUP BY 1
"""

LATE_EVENTS_DETAIL_SQL = f"""
SELECT transaction_id, event_time, processing_time, {_LATENCY_US_SQL} / 1e6 AS delay_seconds
FROM ({_CLEAN_SQL}) WHERE {_LATENCY_US_SQL} > 120000000 ORDER BY delay_seconds DESC
"""

CLEAN_TABLE_SQL = f"""
SELECT transaction_id, CAST(user_id AS BIGINT) AS user_id, amount, currency, status, event_time, processing_time,
       CAST(event_time AS DATE) AS event_date, date_trunc('hour', event_time) AS event_hour,
       {_LATENCY_US_SQL} / 1e6 AS latency_seconds, {_LATENCY_US_SQL} > 120000000 AS is_late
FROM ({_CLEAN_SQL})
"""

SLOWEST_TRANSACTIONS_SQL = f"""
SELECT * FROM ({CLEAN_TABLE_SQL}) ORDER BY latency_seconds DESC, transaction_id, processing_time LIMIT 5
"""

DUPLICATE_TRANSACTION_IDS_SQL = f"""
SELECT transaction_id, count(*) AS occurrences,
       count(DISTINCT (user_id, amount, currency, status, event_time)) AS distinct_versions,
       CAST(sum(amount) - arg_min(amount, (processing_time, id)) AS DECIMAL(20,2)) AS extra_amount
FROM ({_CLEAN_SQL}) GROUP BY transaction_id HAVING count(*) >= 2
"""

RAW_QUALITY_SUMMARY_SQL = """
SELECT count(*) AS raw_rows, count(*) FILTER (WHERE amount > 0) AS clean_rows,
       count(*) FILTER (WHERE amount <= 0) AS nonpositive_amount_rows,
       count(*) FILTER (WHERE event_time = processing_time) AS repaired_time_rows,
       count(*) FILTER (WHERE user_id = -1) AS missing_user_rows,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user_rows,
       count(*) FILTER (WHERE currency IS NULL) AS null_currency_rows,
       count(*) FILTER (WHERE status = 'UNKNOWN') AS unknown_status_rows,
       count(*) FILTER (WHERE event_time > processing_time) AS future_event_rows,
       count(*) FILTER (WHERE is_late_event IS NULL) AS late_flag_null_rows
FROM txn_raw
"""

LATE_FLAG_MISMATCH_SQL = f"""
SELECT id, transaction_id, {_LATENCY_US_SQL} / 1e6 AS delay_seconds, is_late_event,
       {_LATENCY_US_SQL} > 60000000 AS true_late
FROM txn_raw WHERE is_late_event IS NOT NULL AND is_late_event <> ({_LATENCY_US_SQL} > 60000000)
"""

CURRENCY_STATUS_MIX_SQL = f"""
SELECT currency, status, count(*) AS rows, CAST(sum(amount) AS DECIMAL(20,2)) AS total_amount
FROM ({_CLEAN_SQL}) GROUP BY currency, status
"""
