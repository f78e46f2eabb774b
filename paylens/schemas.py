"""Schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

MESSAGES = T.StructType(
    [
        T.StructField("part_no", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampNTZType()),
        T.StructField("topic", T.StringType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("payload", T.BinaryType()),
    ]
)

RAW = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("processing_time", T.TimestampNTZType()),
        T.StructField("is_late_event", T.BooleanType()),
    ]
)

# Raw columns written by the ingest (the surrogate ``id`` is the store's business).
RAW_FIELDS = ["transaction_id", "user_id", "amount", "currency", "status", "event_time", "processing_time", "is_late_event"]

MESSAGE_KEY = ["topic", "part_no", "msg_offset"]

CLEAN_FIELDS = [
    "transaction_id",
    "user_id",
    "amount",
    "currency",
    "status",
    "event_time",
    "processing_time",
    "event_date",
    "event_hour",
    "latency_seconds",
    "is_late",
]

GROUP_COMMITS = T.StructType(
    [
        T.StructField("commit_id", T.LongType()),
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("part_no", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_time", T.TimestampNTZType()),
        T.StructField("metadata", T.StringType()),
    ]
)

METRIC_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("seq_no", T.LongType()),
        T.StructField("export_time", T.StringType()),
        T.StructField("hour", T.StringType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("avg_amount", T.DoubleType()),
    ]
)

DOCUMENT_FIELDS = ["doc_id", "export_time", "hour", "transaction_count", "total_amount", "avg_amount"]

CLEAN = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("amount", T.DecimalType(10, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("processing_time", T.TimestampNTZType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_hour", T.TimestampNTZType()),
        T.StructField("latency_seconds", T.DoubleType()),
        T.StructField("is_late", T.BooleanType()),
    ]
)

RAW_ROWS = T.StructType([f for f in RAW.fields if f.name != "id"])

KEYED_RAW_ROWS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("part_no", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        *RAW_ROWS.fields,
    ]
)

REJECTS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("part_no", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)

OFFSETS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("part_no", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
    ]
)

DOCUMENTS = T.StructType([f for f in METRIC_DOCS.fields if f.name != "seq_no"])
