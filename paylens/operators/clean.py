"""Clean transactions: the raw table filtered to positive amounts, with time buckets and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.timefns import hour_start, later_than, latency_seconds
from paylens.schemas import CLEAN_FIELDS

# Delay, in seconds, above which a clean transaction counts as late.
LATE_SECONDS = 120


def filter_clean(raw: DataFrame) -> DataFrame:
    """Raw rows with an event time and an amount above zero; status and currency are not tested.

    The predicate reaches the Parquet scan as a pushed filter.
    """
    return raw.filter(F.col("event_time").isNotNull() & (F.col("amount") > 0))


def with_time_buckets(df: DataFrame) -> DataFrame:
    """Adds ``event_date`` and the zone-less ``event_hour``."""
    return df.withColumns(
        {"event_date": F.col("event_time").cast("date"), "event_hour": hour_start("event_time")}
    )


def with_latency(df: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Adds ``latency_seconds`` (signed, microsecond precision) and ``is_late`` (never null)."""
    return df.withColumns(
        {
            "latency_seconds": latency_seconds("event_time", "processing_time"),
            "is_late": F.coalesce(later_than("event_time", "processing_time", late_seconds), F.lit(False)),
        }
    )


def clean_transactions(raw: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """The 11-column clean table: one row per raw row with a positive amount.

    Repeated rows and repeated transaction ids all stay; ``user_id`` is
    widened to bigint; the loader's ``is_late_event`` and ``id`` are dropped.
    """
    c = filter_clean(raw).withColumn("user_id", F.col("user_id").cast("bigint"))
    c = with_latency(with_time_buckets(c), late_seconds)
    return c.select(*CLEAN_FIELDS)

