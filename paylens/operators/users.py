"""Per-user spend.  The default user -1 and a null user are groups like any other.

Grouping by user relies on Spark's partial aggregation: a very hot account
is reduced to one row per input split before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def user_spend_totals(clean: DataFrame) -> DataFrame:
    """Per user: clean rows, exact total spent, first and last event time."""
    return clean.groupBy(F.col("user_id").cast("bigint").alias("user_id")).agg(
        F.count(F.lit(1)).alias("nb_transactions"),
        F.sum("amount").cast("decimal(20,2)").alias("total_spent"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def rank_top_users(totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` biggest spenders of a per-user totals table; ties by user id, null last."""
    return totals.orderBy(F.desc("total_spent"), F.asc_nulls_last("user_id")).limit(n).select(
        "user_id", "nb_transactions", "total_spent"
    )


def top_users(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with the largest exact clean spend, with their transaction counts."""
    totals = clean.groupBy(F.col("user_id").cast("bigint").alias("user_id")).agg(
        F.count(F.lit(1)).alias("nb_transactions"),
        F.sum("amount").cast("decimal(20,2)").alias("total_spent"),
    )
    return rank_top_users(totals, n)


# DuckDB statements over the raw table stating what the reports above return.
USER_SPEND_TOTALS_SQL = """
SELECT CAST(user_id AS BIGINT) AS user_id, count(*) AS nb_transactions,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_spent,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM txn_raw WHERE amount > 0 GROUP BY 1
"""

TOP_USERS_SQL = """
SELECT CAST(user_id AS BIGINT) AS user_id, count(*) AS nb_transactions,
       CAST(sum(amount) AS DECIMAL(20,2)) AS total_spent
FROM txn_raw WHERE amount > 0 GROUP BY 1 ORDER BY total_spent DESC, user_id ASC NULLS LAST LIMIT 10
"""
