"""Dashboard documents: the hourly series shaped for a keyed document index, and the panels over it.

A document is keyed by its hour (``doc_id``); later writes replace whole
documents and nothing is ever deleted.  ``metric_docs`` is the log of writes
(one row per write, with an increasing ``seq_no``), and the index is the last
write per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.timefns import iso_micros, iso_seconds, to_ntz, ntz_lit
from paylens.operators.hourly import hour_series
from paylens.schemas import DOCUMENT_FIELDS

INDEX_FIELDS = ["doc_id", "seq_no", "export_time", "hour", "transaction_count", "total_amount", "avg_amount"]


def metric_documents(hourly: DataFrame, now: dt.datetime) -> DataFrame:
    """One document per hourly row: ISO ``doc_id`` and ``hour``, ``export_time`` from ``now``, amounts as doubles."""
    stamp = iso_micros(ntz_lit(now))
    return hourly.select(
        iso_seconds("hour").alias("doc_id"),
        stamp.alias("export_time"),
        iso_seconds("hour").alias("hour"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        F.col("total_amount").cast("double").alias("total_amount"),
        F.col("avg_amount").cast("double").alias("avg_amount"),
    )


def current_index_state(writes: DataFrame) -> DataFrame:
    """The last write (largest ``seq_no``) per ``doc_id``, null fields included.

    ``max_by`` over a struct is a partial aggregate, so repeated log rows and
    a hot key are reduced before the shuffle.
    """
    rest = [c for c in INDEX_FIELDS if c not in ("doc_id", "seq_no")]
    last = writes.groupBy("doc_id").agg(
        F.max("seq_no").alias("seq_no"), F.max_by(F.struct(*rest), "seq_no").alias("_doc")
    )
    return last.select("doc_id", "seq_no", *[F.col("_doc").getField(c).alias(c) for c in rest])


def upsert_documents(index: DataFrame, docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Index after writing ``docs``: each new document replaces the one with its key; others stay.

    The anti join shuffles on the key only; adaptive execution broadcasts
    the new documents when they are few, as they are per export run.
    """
    cols = docs.columns
    kept = index.select(*cols).join(docs.select(key), key, "left_anti")
    return kept.unionByName(docs.select(*cols))


def changed_documents(index: DataFrame, docs: DataFrame, digits: int = 6) -> DataFrame:
    """New documents that are absent from the index or differ in count or amounts.

    Amounts are compared after rounding to ``digits`` decimals; a null
    differs from any number; ``export_time`` is not compared.
    """
    old = index.select(
        "doc_id",
        F.col("transaction_count").alias("_oc"),
        F.col("total_amount").alias("_ot"),
        F.col("avg_amount").alias("_oa"),
        F.lit(True).alias("_seen"),
    )

    def differs(new, oldc):
        return ~F.round(F.col(new), digits).eqNullSafe(F.round(F.col(oldc), digits))

    j = docs.join(old, "doc_id", "left")
    return j.filter(
        F.col("_seen").isNull()
        | ~F.col("transaction_count").eqNullSafe(F.col("_oc"))
        | differs("total_amount", "_ot")
        | differs("avg_amount", "_oa")
    ).select(*DOCUMENT_FIELDS)


def documents_in_export_range(index: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Documents whose ``export_time`` (read as a zone-less timestamp) lies in ``[start, end]``."""
    t = to_ntz("export_time")
    out = index
    if start is not None:
        out = out.filter(t >= ntz_lit(start))
    if end is not None:
        out = out.filter(t <= ntz_lit(end))
    return out


def dashboard_totals(index: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Headline panel: summed amount (non-null documents) and summed transaction count."""
    return documents_in_export_range(index, start, end).agg(
        F.sum("total_amount").alias("total_amount"),
        F.sum("transaction_count").cast("bigint").alias("transaction_count"),
    )


def hourly_histogram(
    writes: DataFrame, value: str, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """One row per hour from the first to the last written hour, gaps included.

    Each hour shows ``value`` from its newest write that has one (latest
    export time, then larger ``seq_no``); hours without such a write are null.
    """
    w = writes.select(
        to_ntz("hour").alias("hour"), to_ntz("export_time").alias("_et"), "seq_no", F.col(value).alias("_v")
    )
    if start is not None:
        w = w.filter(F.col("hour") >= ntz_lit(start))
    if end is not None:
        w = w.filter(F.col("hour") <= ntz_lit(end))
    latest = (
        w.filter(F.col("_v").isNotNull())
        .groupBy("hour")
        .agg(F.max_by("_v", F.struct("_et", "seq_no")).alias(value))
    )
    bounds = w.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    return hour_series(bounds).join(latest, "hour", "left").select("hour", value)


def index_drift(index: DataFrame, hourly: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Hours where the index and freshly computed hourly metrics disagree.

    ``missing_in_index``: only the source has the hour; ``not_in_source``: only
    the index has it; ``different``: counts differ, the indexed total is null,
    or totals differ by ``tolerance`` or more.
    """
    idx = index.select(
        to_ntz("hour").alias("hour"),
        F.col("transaction_count").alias("index_count"),
        F.col("total_amount").alias("index_total"),
        F.lit(True).alias("_in_index"),
    )
    src = hourly.select(
        "hour",
        F.col("transaction_count").alias("source_count"),
        F.col("total_amount").cast("double").alias("source_total"),
        F.lit(True).alias("_in_source"),
    )
    j = idx.join(src, "hour", "full_outer")
    state = (
        F.when(F.col("_in_index").isNull(), F.lit("missing_in_index"))
        .when(F.col("_in_source").isNull(), F.lit("not_in_source"))
        .when(
            (F.col("index_count") != F.col("source_count"))
            | F.col("index_total").isNull()
            | (F.abs(F.col("index_total") - F.col("source_total")) >= tolerance),
            F.lit("different"),
        )
    )
    return j.withColumn("state", state).filter(F.col("state").isNotNull()).select(
        "hour", "state", "index_count", "index_total", "source_count", "source_total"
    )


# DuckDB statements over the raw table and the write log stating what the panels above return.
CURRENT_INDEX_STATE_SQL = """
SELECT doc_id, seq_no, export_time, hour, transaction_count, total_amount, avg_amount FROM metric_docs
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY seq_no DESC) = 1
"""

METRIC_DOCUMENTS_SQL = """
SELECT strftime(date_trunc('hour', event_time), '%Y-%m-%dT%H:%M:%S') AS doc_id,
       '2026-04-01T00:00:00.250000' AS export_time,
       strftime(date_trunc('hour', event_time), '%Y-%m-%dT%H:%M:%S') AS hour,
       count(*) AS transaction_count, CAST(sum(amount) AS DOUBLE) AS total_amount,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount
FROM txn_raw WHERE amount > 0 GROUP BY date_trunc('hour', event_time)
"""

DASHBOARD_TOTALS_SQL = f"""
SELECT sum(total_amount) AS total_amount, CAST(sum(transaction_count) AS BIGINT) AS transaction_count
FROM ({CURRENT_INDEX_STATE_SQL})
"""

DASHBOARD_TIME_RANGE_SQL = f"""
SELECT * FROM ({CURRENT_INDEX_STATE_SQL})
WHERE CAST(export_time AS TIMESTAMP) BETWEEN TIMESTAMP '2026-03-15 00:00:00' AND TIMESTAMP '2026-03-20 00:00:00'
"""


def _histogram_sql(value: str) -> str:
    return f"""
WITH w AS (SELECT CAST(hour AS TIMESTAMP) AS hour, CAST(export_time AS TIMESTAMP) AS et, seq_no, {value} AS v
           FROM metric_docs),
     s AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM w),
     l AS (SELECT hour, arg_max(v, (et, seq_no)) AS v FROM w WHERE v IS NOT NULL GROUP BY hour)
SELECT s.hour, l.v AS {value} FROM s LEFT JOIN l ON s.hour = l.hour
"""


AMOUNT_HISTOGRAM_SQL = _histogram_sql("total_amount")
TRANSACTION_HISTOGRAM_SQL = _histogram_sql("transaction_count")

INDEX_DRIFT_CHECK_SQL = f"""
WITH i AS (SELECT CAST(hour AS TIMESTAMP) AS hour, transaction_count, total_amount FROM ({CURRENT_INDEX_STATE_SQL})),
     s AS (SELECT date_trunc('hour', event_time) AS hour, count(*) AS transaction_count,
                  CAST(sum(amount) AS DOUBLE) AS total_amount FROM txn_raw WHERE amount > 0 GROUP BY 1),
     j AS (SELECT coalesce(i.hour, s.hour) AS hour, i.hour IS NOT NULL AS in_i, s.hour IS NOT NULL AS in_s,
                  i.transaction_count AS index_count, i.total_amount AS index_total,
                  s.transaction_count AS source_count, s.total_amount AS source_total
           FROM i FULL OUTER JOIN s ON i.hour = s.hour)
SELECT hour, CASE WHEN NOT in_i THEN 'missing_in_index' WHEN NOT in_s THEN 'not_in_source' ELSE 'different' END AS state,
       index_count, index_total, source_count, source_total
FROM j WHERE NOT in_i OR NOT in_s OR index_count <> source_count OR index_total IS NULL
   OR abs(index_total - source_total) >= 0.005
"""

EXPORT_CHANGED_DOCUMENTS_SQL = f"""
SELECT n.* FROM ({METRIC_DOCUMENTS_SQL}) n LEFT JOIN ({CURRENT_INDEX_STATE_SQL}) o ON n.doc_id = o.doc_id
WHERE o.doc_id IS NULL OR n.transaction_count IS DISTINCT FROM o.transaction_count
   OR round(n.total_amount, 6) IS DISTINCT FROM round(o.total_amount, 6)
   OR round(n.avg_amount, 6) IS DISTINCT FROM round(o.avg_amount, 6)
"""

EXPORT_HOURLY_DOCUMENTS_SQL = f"""
SELECT doc_id, export_time, hour, transaction_count, total_amount, avg_amount FROM ({CURRENT_INDEX_STATE_SQL})
WHERE doc_id NOT IN (SELECT doc_id FROM ({METRIC_DOCUMENTS_SQL}))
UNION ALL SELECT * FROM ({METRIC_DOCUMENTS_SQL})
"""
