"""DuckDB SQL, by query name, for the queries whose result plain SQL can state.

Each statement reads the tables under their own names.  They serve as
independent checks of the Spark jobs; the statements live beside the
operators they describe.
"""

from __future__ import annotations

from paylens.operators import checks, documents, hourly, payments, percentiles, rolling, topic, users

SQL: dict[str, str] = {
    "hourly_metrics": hourly.HOURLY_METRICS_SQL,
    "transactions_per_hour": hourly.TRANSACTIONS_PER_HOUR_SQL,
    "revenue_per_hour": hourly.REVENUE_PER_HOUR_SQL,
    "hourly_late_metrics": hourly.HOURLY_LATE_METRICS_SQL,
    "late_event_alerts": hourly.LATE_EVENT_ALERTS_SQL,
    "hourly_latency_stats": hourly.HOURLY_LATENCY_STATS_SQL,
    "ingest_batch_volume": hourly.INGEST_BATCH_VOLUME_SQL,
    "hours_touched_since": hourly.HOURS_TOUCHED_SINCE_SQL,
    "empty_hours": hourly.EMPTY_HOURS_SQL,
    "latest_hours": hourly.LATEST_HOURS_SQL,
    "reconcile_hourly_counts": hourly.RECONCILE_HOURLY_COUNTS_SQL,
    "hourly_metrics_for_range": hourly.HOURLY_METRICS_FOR_RANGE_SQL,
    "late_delay_bands": hourly.LATE_DELAY_BANDS_SQL,
    "hourly_volume_alerts": hourly.HOURLY_VOLUME_ALERTS_SQL,
    "next_success_after_failure": payments.NEXT_SUCCESS_AFTER_FAILURE_SQL,
    "remove_replayed_rows": payments.REMOVE_REPLAYED_ROWS_SQL,
    "currency_revenue_per_day": hourly.CURRENCY_REVENUE_PER_DAY_SQL,
    "hourly_latency_percentiles": percentiles.HOURLY_LATENCY_PERCENTILES_SQL,
    "clean_row_count": checks.CLEAN_ROW_COUNT_SQL,
    "late_event_count": checks.LATE_EVENT_COUNT_SQL,
    "late_breakdown": checks.LATE_BREAKDOWN_SQL,
    "late_events_detail": checks.LATE_EVENTS_DETAIL_SQL,
    "rebuild_clean_table": checks.CLEAN_TABLE_SQL,
    "slowest_transactions": checks.SLOWEST_TRANSACTIONS_SQL,
    "duplicate_transaction_ids": checks.DUPLICATE_TRANSACTION_IDS_SQL,
    "raw_quality_summary": checks.RAW_QUALITY_SUMMARY_SQL,
    "late_flag_mismatch": checks.LATE_FLAG_MISMATCH_SQL,
    "currency_status_mix": checks.CURRENCY_STATUS_MIX_SQL,
    "user_spend_totals": users.USER_SPEND_TOTALS_SQL,
    "top_users": users.TOP_USERS_SQL,
    "rolling_average_amount": rolling.ROLLING_AVERAGE_SQL,
    "current_index_state": documents.CURRENT_INDEX_STATE_SQL,
    "metric_documents": documents.METRIC_DOCUMENTS_SQL,
    "dashboard_totals": documents.DASHBOARD_TOTALS_SQL,
    "dashboard_time_range": documents.DASHBOARD_TIME_RANGE_SQL,
    "amount_histogram": documents.AMOUNT_HISTOGRAM_SQL,
    "transaction_histogram": documents.TRANSACTION_HISTOGRAM_SQL,
    "index_drift_check": documents.INDEX_DRIFT_CHECK_SQL,
    "export_changed_documents": documents.EXPORT_CHANGED_DOCUMENTS_SQL,
    "export_hourly_documents": documents.EXPORT_HOURLY_DOCUMENTS_SQL,
    "partition_summary": topic.PARTITION_SUMMARY_SQL,
    "group_consumer_lag": topic.GROUP_CONSUMER_LAG_SQL,
    "offset_resets": topic.OFFSET_RESETS_SQL,
    "duplicate_messages": topic.DUPLICATE_MESSAGES_SQL,
}
