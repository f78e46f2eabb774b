"""Batch jobs: each reads the tables it needs from a folder and returns its report as a DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds ``txn_messages``,
``txn_raw``, ``group_commits`` and ``metric_docs`` as Parquet.  Jobs that
write (ingest, rebuilds, exports) do so into a fresh folder under the
session's checkpoint root and return what they stored.  Keyword arguments
carry each report's parameters.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import schemas
from paylens.functions.timefns import ntz_lit
from paylens.operators import approx, checks, documents, hourly, ingest, payments, percentiles, rolling, topic, users
from paylens.operators.clean import clean_transactions, filter_clean
from paylens.plans import activity, cycles, repairs, retries
from paylens.session import new_work_dir
from paylens.sources import tables
from paylens.sources.store import Store, read_quarantine, read_raw_rows, read_raw_table

# Standard report parameters.
EXPORT_CLOCK = dt.datetime(2026, 4, 1, 0, 0, 0, 250000)
BACKFILL_SINCE = dt.datetime(2026, 3, 20)
RANGE_START, RANGE_END = dt.datetime(2026, 3, 10), dt.datetime(2026, 3, 13)
ERASED_USERS = (1, 1000, 1001)
INDEX_RUNS = (*(dt.datetime(2026, 3, day) for day in (8, 15, 22)), dt.datetime(2026, 4, 1), dt.datetime(2026, 4, 1))
DASHBOARD_START, DASHBOARD_END = dt.datetime(2026, 3, 15), dt.datetime(2026, 3, 20)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return filter_clean(tables.raw(spark, root))


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    """Topic messages whose payloads will be decoded, spread over the cores."""
    return tables.spread(tables.messages(spark, root))


def _hourly(spark: SparkSession, root: str) -> DataFrame:
    return hourly.hourly_metrics(_clean(spark, root))


# --- clean-table reports -------------------------------------------------------------------------


def hourly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of event time: clean transactions, exact total and mean amount."""
    return _hourly(spark, root)


def transactions_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return hourly.transactions_per_hour(_clean(spark, root))


def revenue_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return hourly.revenue_per_hour(_clean(spark, root))


def hourly_late_metrics(spark: SparkSession, root: str) -> DataFrame:
    return hourly.hourly_late_metrics(_clean(spark, root))


def late_event_alerts(spark: SparkSession, root: str, threshold: float = 0.25) -> DataFrame:
    return hourly.late_event_alerts(_clean(spark, root), threshold)


def hourly_latency_stats(spark: SparkSession, root: str) -> DataFrame:
    return hourly.hourly_latency_stats(_clean(spark, root))


def hourly_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return percentiles.hourly_latency_percentiles(_clean(spark, root))


def ingest_batch_volume(spark: SparkSession, root: str) -> DataFrame:
    return hourly.ingest_batch_volume(tables.raw(spark, root))


def late_event_count(spark: SparkSession, root: str) -> DataFrame:
    return checks.late_event_count(_clean(spark, root))


def late_events_detail(spark: SparkSession, root: str) -> DataFrame:
    return checks.late_events_detail(_clean(spark, root))


def clean_row_count(spark: SparkSession, root: str) -> DataFrame:
    return checks.clean_row_count(_clean(spark, root))


def late_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return checks.late_breakdown(_clean(spark, root))


def reconcile_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    return hourly.reconcile_counts(_hourly(spark, root), _clean(spark, root))


def empty_hours(spark: SparkSession, root: str) -> DataFrame:
    return hourly.empty_hours(_clean(spark, root))


def slowest_transactions(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return checks.slowest_transactions(clean_transactions(tables.raw(spark, root)), n)


def latest_hours(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return hourly.latest_hours(_hourly(spark, root), n)


def top_users(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return users.top_users(_clean(spark, root), n)


def user_spend_totals(spark: SparkSession, root: str) -> DataFrame:
    return users.user_spend_totals(_clean(spark, root))


def rolling_average_amount(spark: SparkSession, root: str) -> DataFrame:
    return rolling.rolling_average(_clean(spark, root))


def duplicate_transaction_ids(spark: SparkSession, root: str) -> DataFrame:
    return checks.duplicate_transaction_ids(tables.raw(spark, root))


def raw_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    return checks.raw_quality_summary(tables.raw(spark, root))


def late_flag_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return checks.late_flag_mismatch(tables.raw(spark, root))


def currency_status_mix(spark: SparkSession, root: str) -> DataFrame:
    return checks.currency_status_mix(_clean(spark, root))


def hours_touched_since(spark: SparkSession, root: str, since: dt.datetime = BACKFILL_SINCE) -> DataFrame:
    return hourly.hours_touched_since(_clean(spark, root), since)


def late_delay_bands(spark: SparkSession, root: str) -> DataFrame:
    return hourly.late_delay_bands(_clean(spark, root))


def currency_revenue_per_day(spark: SparkSession, root: str) -> DataFrame:
    return hourly.currency_revenue_per_day(_clean(spark, root))


def approx_distinct_users_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_users_per_hour(_clean(spark, root))


def approx_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_latency_percentiles(_clean(spark, root))


def approx_median_amount_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_median_amount_per_hour(_clean(spark, root))


def approx_heavy_users(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_users(_clean(spark, root))


def approx_distinct_transactions(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_transactions(_clean(spark, root))


# --- stored clean table ----------------------------------------------------------------------------


def rebuild_clean_table(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the clean table from the raw table into a new store and return it as stored."""
    store = Store(new_work_dir(spark, "rebuild-clean"))
    cycles.rebuild_clean(tables.raw(spark, root), store)
    return cycles.read_clean(spark, store)


def hourly_metrics_for_range(
    spark: SparkSession, root: str, start: dt.datetime = RANGE_START, end: dt.datetime = RANGE_END
) -> DataFrame:
    """Hourly metrics for ``[start, end)`` read from the stored clean table, scanning only dates in range."""
    store = Store(new_work_dir(spark, "clean-range"))
    cycles.rebuild_clean(tables.raw(spark, root), store)
    return hourly.hourly_metrics_in_range(cycles.read_clean(spark, store), start, end)


def hourly_volume_alerts(
    spark: SparkSession, root: str, low: float = 0.5, high: float = 2.0, days: int = 7
) -> DataFrame:
    """Hours with unusually few or many transactions for their time of day."""
    return hourly.hourly_volume_alerts(_clean(spark, root), low, high, days)


def next_success_after_failure(spark: SparkSession, root: str) -> DataFrame:
    return payments.next_success_after_failure(_clean(spark, root))


# --- repairs of the raw table ----------------------------------------------------------------------


def remove_replayed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Store the raw table, set the later copies of each event aside and return what stays."""
    store = Store(new_work_dir(spark, "remove-replays"))
    repairs.store_raw_table(tables.raw(spark, root), store)
    repairs.remove_replayed_rows(spark, store)
    return read_raw_table(spark, store)


def anonymize_users(spark: SparkSession, root: str, user_ids: Sequence[int] = ERASED_USERS) -> DataFrame:
    """Store the raw and the clean table, take the listed users out of both and return the raw table."""
    store = Store(new_work_dir(spark, "anonymize"))
    repairs.store_raw_table(tables.raw(spark, root), store)
    cycles.rebuild_clean(read_raw_table(spark, store), store)
    repairs.anonymize_users(spark, store, user_ids)
    return read_raw_table(spark, store)


# --- topic ingest ----------------------------------------------------------------------------------


def decode_payloads(spark: SparkSession, root: str) -> DataFrame:
    return ingest.decode_payloads(_payloads(spark, root))


def _ingest_into_new_store(spark: SparkSession, messages: DataFrame, name: str) -> tuple[Store, dict]:
    store = Store(new_work_dir(spark, name))
    counts = cycles.ingest_batch(spark, messages, store)
    return store, counts


def ingest_messages_batch(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the whole topic dump into a fresh store; return the stored raw rows."""
    store, _ = _ingest_into_new_store(spark, _payloads(spark, root), "ingest")
    return read_raw_rows(spark, store)


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the whole topic dump into a fresh store; return its quarantine."""
    store, _ = _ingest_into_new_store(spark, _payloads(spark, root), "ingest")
    return read_quarantine(spark, store)


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return ingest.reject_reason_counts(ingest.normalize_messages(_payloads(spark, root)))


def ingest_run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts reported by one ingest run over the topic dump into an empty store."""
    _, counts = _ingest_into_new_store(spark, _payloads(spark, root), "ingest")
    return spark.createDataFrame(
        [(counts["messages_read"], counts["rows_stored"], counts["rows_rejected"])],
        "messages_read bigint, rows_stored bigint, rows_rejected bigint",
    )


def ingest_since_group_commit(spark: SparkSession, root: str, group: str = topic.LOADER_GROUP) -> DataFrame:
    """Raw rows of the messages ``group`` has not committed yet."""
    pending = topic.messages_after_commits(_payloads(spark, root), tables.commits(spark, root), group)
    return ingest.accepted_rows(ingest.normalize_messages(pending))


def replay_ingest_from_time(spark: SparkSession, root: str, since: dt.datetime = BACKFILL_SINCE) -> DataFrame:
    """Backfill: ingest every message appended at or after ``since`` into a fresh store."""
    store, _ = _ingest_into_new_store(spark, topic.messages_since(_payloads(spark, root), since), "backfill")
    return read_raw_rows(spark, store)


def topic_hourly_throughput(spark: SparkSession, root: str) -> DataFrame:
    return topic.topic_hourly_throughput(_payloads(spark, root))


def hourly_reject_rate(spark: SparkSession, root: str) -> DataFrame:
    return topic.hourly_reject_rate(ingest.normalize_messages(_payloads(spark, root)))


def reject_reason_samples(spark: SparkSession, root: str) -> DataFrame:
    return topic.reject_reason_samples(ingest.normalize_messages(_payloads(spark, root)))


def payload_field_types(spark: SparkSession, root: str) -> DataFrame:
    return topic.payload_field_types(_payloads(spark, root))


def duplicate_messages(spark: SparkSession, root: str) -> DataFrame:
    return topic.duplicate_messages(tables.messages(spark, root))


def partition_summary(spark: SparkSession, root: str) -> DataFrame:
    return topic.partition_summary(tables.messages(spark, root))


def group_consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    return topic.group_consumer_lag(tables.messages(spark, root), tables.commits(spark, root))


def offset_resets(spark: SparkSession, root: str) -> DataFrame:
    return topic.offset_resets(tables.commits(spark, root))


# --- documents and dashboard -----------------------------------------------------------------------


def _index(spark: SparkSession, root: str) -> DataFrame:
    return documents.current_index_state(tables.metric_docs(spark, root))


def metric_documents(spark: SparkSession, root: str, now: dt.datetime = EXPORT_CLOCK) -> DataFrame:
    return documents.metric_documents(_hourly(spark, root), now)


def current_index_state(spark: SparkSession, root: str) -> DataFrame:
    return _index(spark, root)


def export_hourly_documents(spark: SparkSession, root: str, now: dt.datetime = EXPORT_CLOCK) -> DataFrame:
    """Upsert fresh hourly documents into the index (rebuilt from its write log) and return the new index."""
    store = Store(new_work_dir(spark, "export"))
    cycles.seed_index(_index(spark, root), store)
    cycles.export_documents(spark, documents.metric_documents(_hourly(spark, root), now), store)
    return cycles.read_index(spark, store)


def export_changed_documents(spark: SparkSession, root: str, now: dt.datetime = EXPORT_CLOCK) -> DataFrame:
    return documents.changed_documents(_index(spark, root), documents.metric_documents(_hourly(spark, root), now))


def dashboard_totals(
    spark: SparkSession, root: str, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    return documents.dashboard_totals(_index(spark, root), start, end)


def amount_histogram(
    spark: SparkSession, root: str, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    return documents.hourly_histogram(tables.metric_docs(spark, root), "total_amount", start, end)


def transaction_histogram(
    spark: SparkSession, root: str, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    return documents.hourly_histogram(tables.metric_docs(spark, root), "transaction_count", start, end)


def dashboard_time_range(
    spark: SparkSession, root: str, start: dt.datetime = DASHBOARD_START, end: dt.datetime = DASHBOARD_END
) -> DataFrame:
    return documents.documents_in_export_range(_index(spark, root), start, end)


def index_drift_check(spark: SparkSession, root: str) -> DataFrame:
    return documents.index_drift(_index(spark, root), _hourly(spark, root))


def scheduled_index_writes(
    spark: SparkSession, root: str, run_times: Sequence[dt.datetime] = INDEX_RUNS, fmt: str = "parquet", **options: str
) -> DataFrame:
    """Documents that each run of the scheduled export writes to an index that starts empty.

    A run sees the rows stored before its time, read from files or a database (``fmt`` and its options).
    """
    work, runs = new_work_dir(spark, "index-writes"), []
    for run_no, now in enumerate(run_times, 1):
        rows = tables.read_table(spark, root, tables.RAW, fmt, **options).filter(F.col("processing_time") < ntz_lit(now))
        docs = documents.metric_documents(hourly.hourly_metrics(filter_clean(rows)), now)
        target = f"{work}/index/run_no={run_no}"
        if cycles.export_changes(spark, docs, Store(f"{work}/store"), functools.partial(tables.write_documents, target=target)):
            runs.append(target)
    columns = ["run_no", *schemas.DOCUMENT_FIELDS]
    if not runs:
        return spark.createDataFrame([], schemas.DOCUMENTS).withColumn("run_no", F.lit(0)).select(*columns)
    return spark.read.option("basePath", f"{work}/index").parquet(*runs).select(*columns)


# --- full cycles -------------------------------------------------------------------------------------


def refresh_hourly_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Append the topic's accepted messages to the raw table, rebuild the clean table, return hourly metrics."""
    store = Store(new_work_dir(spark, "refresh"))
    return cycles.refresh_cycle(spark, _payloads(spark, root), store, base_raw=tables.raw(spark, root))


def refresh_and_export_cycle(spark: SparkSession, root: str, now: dt.datetime = EXPORT_CLOCK) -> DataFrame:
    """Refresh, then upsert the hourly documents into the index rebuilt from its write log."""
    store = Store(new_work_dir(spark, "refresh-export"))
    cycles.seed_index(_index(spark, root), store)
    return cycles.refresh_and_export(spark, _payloads(spark, root), store, now, base_raw=tables.raw(spark, root))


def publish_events_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """Replay the raw table as JSON event messages into a folder and return what was written."""
    from paylens.sources import topic_io

    folder = new_work_dir(spark, "publish")
    topic_io.publish_events(tables.raw(spark, root), folder)
    return topic_io.read_published(spark, folder)


# --- users over any span of time ---------------------------------------------------------------------


def active_users(spark: SparkSession, root: str, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Estimated users of each date and the days before it, from stored summaries of the hours."""
    folder = new_work_dir(spark, "user-hours")
    activity.add_hours(_clean(spark, root), folder)
    return activity.active_users(activity.read_hours(spark, folder), spans)


# --- second chances for refused messages --------------------------------------------------------------


def retry_rejected_messages(
    spark: SparkSession, root: str, corrections: Mapping[str, ingest.Correction] = retries.KNOWN_FAULTS
) -> DataFrame:
    """Ingest the topic, then its refused messages again with corrections; returns those accepted by that."""
    store = Store(new_work_dir(spark, "retry"))
    cycles.ingest_batch(spark, _payloads(spark, root), store)
    retries.retry_refused(spark, store, corrections)
    return retries.read_retried(spark, store)
