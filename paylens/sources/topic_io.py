"""Reading the event topic and publishing events onto it.

With Spark's Kafka connector on the classpath the topic is read and written
directly; otherwise a folder of Parquet files with the same columns (a
dump of the topic) stands in for it.  Both give the message table's
columns: ``part_no``, ``msg_offset``, ``broker_time``, ``topic``,
``msg_key``, ``payload``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import schemas
from paylens.functions.timefns import iso_micros_always


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Kafka source rows as message-table rows; the broker timestamp is taken as UTC wall-clock time."""
    broker_time = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("timestamp").cast("timestamp_ntz"))
    return df.select(
        F.col("partition").alias("part_no"),
        F.col("offset").alias("msg_offset"),
        broker_time.alias("broker_time"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
    )


def read_topic_stream(spark: SparkSession, fmt: str, max_per_batch: int | None = None, **options) -> DataFrame:
    """A streaming DataFrame of topic messages, from the earliest offsets on first start.

    ``fmt="kafka"`` needs ``kafka.bootstrap.servers`` and ``subscribe``;
    ``max_per_batch`` bounds each micro-batch in messages.  Any file format
    reads a folder of dump files (``path``) with ``max_per_batch`` files per
    micro-batch.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        reader = reader.option("startingOffsets", "earliest")
        if max_per_batch:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_batch))
        return from_kafka_columns(reader.options(**options).load())
    path = options.pop("path")
    if max_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_per_batch))
    return reader.schema(schemas.MESSAGES).options(**options).load(path)


def event_messages(raw: DataFrame) -> DataFrame:
    """One unkeyed JSON event message per raw row; nulls are written as JSON null, not dropped."""
    event = F.struct(
        F.col("transaction_id"),
        F.col("user_id"),
        F.col("amount"),
        F.col("currency"),
        F.col("status"),
        iso_micros_always("event_time").alias("event_time"),
    )
    return raw.select(
        "id",
        F.lit(None).cast("binary").alias("msg_key"),
        F.to_json(event, {"ignoreNullFields": "false"}).alias("payload"),
    )


def publish_events(raw: DataFrame, target: str, fmt: str = "parquet", **options) -> None:
    """Write the event messages of ``raw`` to a Kafka topic (``fmt="kafka"``, ``target`` = topic) or a folder."""
    msgs = event_messages(raw)
    if fmt == "kafka":
        msgs.select(F.col("msg_key").alias("key"), F.col("payload").alias("value")).write.format("kafka").option(
            "topic", target
        ).options(**options).save()
    else:
        msgs.write.mode("overwrite").format(fmt).options(**options).save(target)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Messages written by ``publish_events`` to a folder."""
    return spark.read.schema("id bigint, msg_key binary, payload string").parquet(folder)
