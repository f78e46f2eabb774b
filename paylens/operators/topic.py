"""Topic and consumer-group bookkeeping: partitions, offsets, commits and delivery duplicates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions import payload as P
from paylens.functions.timefns import hour_start, ntz_lit
from paylens.operators.ingest import normalize_messages

LOADER_GROUP = "txn-loader"


def partition_summary(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, offset range, offsets missing from it and time range."""
    g = messages.groupBy("topic", "part_no").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.min("broker_time").alias("first_broker_time"),
        F.max("broker_time").alias("last_broker_time"),
    )
    return g.select(
        "topic",
        "part_no",
        "messages",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "first_broker_time",
        "last_broker_time",
    )


def last_commits(commits: DataFrame, group: str | None = None) -> DataFrame:
    """Each (group, topic, partition)'s last commit: latest ``commit_time``, ties by larger ``commit_id``."""
    if group is not None:
        commits = commits.filter(F.col("group_id") == group)
    order = F.struct("commit_time", "commit_id")
    return commits.groupBy("group_id", "topic", "part_no").agg(
        F.max_by("committed_offset", order).alias("committed_offset"),
        F.max(order).getField("commit_time").alias("last_commit_time"),
    )


def group_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per committed (group, topic, partition): committed offset, log end offset and the lag between them."""
    log_end = messages.groupBy("topic", "part_no").agg((F.max("msg_offset") + 1).alias("log_end_offset"))
    last = last_commits(commits)
    return last.join(log_end, ["topic", "part_no"], "left").select(
        "group_id",
        "topic",
        "part_no",
        "committed_offset",
        "log_end_offset",
        (F.col("log_end_offset") - F.col("committed_offset")).alias("lag"),
        "last_commit_time",
    )


def offset_resets(commits: DataFrame) -> DataFrame:
    """Commits whose offset fell below the previous commit of the same group and partition."""
    w = Window.partitionBy("group_id", "topic", "part_no").orderBy("commit_time", "commit_id")
    prev = commits.withColumn("previous_offset", F.lag("committed_offset").over(w))
    return prev.filter(F.col("committed_offset") < F.col("previous_offset")).select(
        "commit_id",
        "group_id",
        "topic",
        "part_no",
        "commit_time",
        "committed_offset",
        "previous_offset",
        (F.col("previous_offset") - F.col("committed_offset")).alias("replayed"),
    )


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Payloads (exact bytes) delivered two or more times on a topic.

    A first aggregation shuffles only a 64-bit hash and the length of each
    payload to find candidate repeats; only those messages carry their
    payload bytes through the exact grouping, which also resolves hash
    collisions.
    """
    keyed = messages.filter(F.col("payload").isNotNull()).withColumns(
        {"_h": F.xxhash64("payload"), "_len": F.octet_length("payload")}
    )
    candidates = (
        keyed.groupBy("topic", "_h", "_len").agg(F.count(F.lit(1)).alias("_c")).filter(F.col("_c") >= 2).drop("_c")
    )
    repeats = keyed.join(candidates, ["topic", "_h", "_len"], "left_semi")
    # The set of partitions per payload is bounded by the topic's partition count,
    # so it is collected in the same aggregate instead of a second distinct pass.
    g = repeats.groupBy("topic", "payload").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.size(F.collect_set("part_no")).cast("bigint").alias("partitions"),
        F.min("broker_time").alias("first_broker_time"),
        F.max("broker_time").alias("last_broker_time"),
    )
    return g.filter(F.col("occurrences") >= 2)


def topic_hourly_throughput(messages: DataFrame) -> DataFrame:
    """Per topic and broker hour: messages, accepted, rejected, payload bytes and the largest payload."""
    return hourly_throughput_rows(normalize_messages(messages)).groupBy("topic", "hour").agg(*throughput_aggs())


def hourly_throughput_rows(normalized: DataFrame) -> DataFrame:
    """Per-message inputs of the throughput report: topic, broker hour, outcome and payload size."""
    return normalized.select(
        "topic",
        hour_start("broker_time").alias("hour"),
        F.col("reason").isNull().alias("_accepted"),
        F.coalesce(F.octet_length("payload"), F.lit(0)).alias("_bytes"),
    )


def throughput_aggs():
    """Aggregates of the throughput report over ``hourly_throughput_rows``."""
    return [
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("_accepted")).alias("accepted"),
        F.count_if(~F.col("_accepted")).alias("rejected"),
        F.sum("_bytes").cast("bigint").alias("payload_bytes"),
        F.max("_bytes").cast("bigint").alias("max_payload_bytes"),
    ]


def hourly_reject_rate(normalized: DataFrame) -> DataFrame:
    """Per topic, broker hour and reject reason: refused messages and their share of the hour's messages.

    One aggregation counts every (hour, outcome) pair, accepted included; the
    hour totals come from a window over those few rows per hour, so the
    payloads are decoded once.
    """
    counts = normalized.groupBy("topic", hour_start("broker_time").alias("hour"), "reason").agg(
        F.count(F.lit(1)).alias("rejected")
    )
    per_hour = Window.partitionBy("topic", "hour")
    return (
        counts.withColumn("messages", F.sum("rejected").over(per_hour))
        .filter(F.col("reason").isNotNull())
        .select("topic", "hour", "reason", "rejected", "messages", (F.col("rejected") / F.col("messages")).alias("reject_share"))
    )


def reject_reason_samples(normalized: DataFrame, per_group: int = 3) -> DataFrame:
    """Up to ``per_group`` example rejected messages per reason and broker hour, for triage.

    The sample is deterministic (smallest hash of the message key).  Spark
    limits each task's rows of a group before the shuffle, so a reason-hour
    with millions of rejects does not meet in one task.
    """
    key = ["topic", "part_no", "msg_offset"]
    rejects = normalized.filter(F.col("reason").isNotNull()).withColumn("hour", hour_start("broker_time"))
    order = Window.partitionBy("reason", "hour").orderBy(F.xxhash64(*key), *key)
    ranked = rejects.withColumn("sample_rank", F.row_number().over(order)).filter(F.col("sample_rank") <= per_group)
    return ranked.select("reason", "hour", "sample_rank", *key, "payload")


def payload_field_types(messages: DataFrame) -> DataFrame:
    """Every top-level field and value type in the payloads: how many messages carry it, since when and until when.

    Payloads that are not one JSON object are left out; of a repeated key, the last value counts.
    """
    parsed = messages.select("topic", "broker_time", P.parse_object(P.payload_text(F.col("payload"))).alias("_obj"))
    backwards = parsed.select("topic", "broker_time", F.reverse(F.map_entries("_obj")).alias("_all"))
    last = F.filter("_all", lambda e, i: F.array_position(F.col("_all.key"), e["key"]) == i + 1)
    fields = backwards.select("topic", "broker_time", F.explode(last).alias("_e"))
    fields = fields.select("topic", "broker_time", F.col("_e.key").alias("field"), F.schema_of_variant("_e.value").alias("_t"))
    value_type = (
        F.when(F.col("_t").startswith("OBJECT"), "object")
        .when(F.col("_t").startswith("ARRAY"), "array")
        .when(F.col("_t") == "STRING", "string")
        .when(F.col("_t") == "BOOLEAN", "boolean")
        .when(F.col("_t").isNull() | (F.col("_t") == "VOID"), "null")
        .otherwise("number")
    )
    return fields.groupBy("topic", "field", value_type.alias("value_type")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("broker_time").alias("first_broker_time"),
        F.max("broker_time").alias("last_broker_time"),
    )


def messages_after_commits(messages: DataFrame, commits: DataFrame, group: str = LOADER_GROUP) -> DataFrame:
    """Messages a consumer of ``group`` would read on restart: from each partition's committed offset on.

    Partitions the group never committed are read from the start.  The last
    commits hold one row per topic partition, a number fixed by the topic's
    configuration and not by the data, so they are broadcast: a busy
    partition is never gathered into one task by a shuffle join.
    """
    last = last_commits(commits, group).select("topic", "part_no", "committed_offset")
    joined = messages.join(F.broadcast(last), ["topic", "part_no"], "left")
    return joined.filter(
        F.col("committed_offset").isNull() | (F.col("msg_offset") >= F.col("committed_offset"))
    ).drop("committed_offset")


def messages_since(messages: DataFrame, since: dt.datetime) -> DataFrame:
    """Messages appended at or after ``since`` in every partition."""
    return messages.filter(F.col("broker_time") >= ntz_lit(since))


# DuckDB statements over the message and commit tables stating what the reports above return.
PARTITION_SUMMARY_SQL = """
SELECT topic, part_no, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
       min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time
FROM txn_messages GROUP BY topic, part_no
"""

GROUP_CONSUMER_LAG_SQL = """
WITH c AS (SELECT * FROM group_commits
           QUALIFY row_number() OVER (PARTITION BY group_id, topic, part_no ORDER BY commit_time DESC, commit_id DESC) = 1),
     e AS (SELECT topic, part_no, max(msg_offset) + 1 AS log_end_offset FROM txn_messages GROUP BY topic, part_no)
SELECT c.group_id, c.topic, c.part_no, c.committed_offset, e.log_end_offset,
       e.log_end_offset - c.committed_offset AS lag, c.commit_time AS last_commit_time
FROM c LEFT JOIN e ON c.topic = e.topic AND c.part_no = e.part_no
"""

OFFSET_RESETS_SQL = """
WITH p AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, part_no
                                                ORDER BY commit_time, commit_id) AS previous_offset
           FROM group_commits)
SELECT commit_id, group_id, topic, part_no, commit_time, committed_offset, previous_offset,
       previous_offset - committed_offset AS replayed
FROM p WHERE committed_offset < previous_offset
"""

DUPLICATE_MESSAGES_SQL = """
SELECT topic, payload, count(*) AS occurrences, count(DISTINCT part_no) AS partitions,
       min(broker_time) AS first_broker_time, max(broker_time) AS last_broker_time
FROM txn_messages WHERE payload IS NOT NULL GROUP BY topic, payload HAVING count(*) >= 2
"""
