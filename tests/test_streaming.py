"""Streaming jobs: late events update old hours, restarts resume from the checkpoint, replays change nothing."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paylens import schemas
from paylens.operators.documents import metric_documents
from paylens.operators.hourly import hourly_metrics
from paylens.plans import cycles
from paylens.session import new_work_dir
from paylens.sources import topic_io
from paylens.sources.store import Store, read_load_rows, read_raw_rows
from paylens.streaming import ingest as SI

T0 = dt.datetime(2026, 3, 10, 10, 0, 0)


def raw_rows(spark, rows):
    # Made-up raw transactions: (id, event_time, processing_time, amount).
    data = [(i, i, 7, Decimal(a), "EUR", "SUCCESS", et, pt, False) for i, et, pt, a in rows]
    return spark.createDataFrame(data, schemas.RAW)


def test_stream_ingest_resumes_and_idles(spark):
    work = new_work_dir(spark, "t-stream-ingest")
    src, store, ckpt = f"{work}/src", Store(f"{work}/store"), f"{work}/ckpt"
    # Made-up messages: two good events, one broken payload, then a later delivery.
    def msgs(rows):
        data = [(0, off, T0, "transactions", None, p.encode()) for off, p in rows]
        return spark.createDataFrame(data, schemas.MESSAGES)

    good = '{"transaction_id": %d, "user_id": 1, "amount": 2.5, "currency": "EUR", "status": "SUCCESS", "event_time": "2026-03-10T09:59:00"}'
    msgs([(1, good % 1), (2, "{bad"), (3, good % 3)]).write.parquet(f"{src}/d1")
    stream = lambda: topic_io.read_topic_stream(spark, "parquet", 1, path=f"{src}/*/part-*.parquet")
    r1 = SI.ingest_available(stream(), store, ckpt)
    assert (r1.messages_read, r1.rows_stored, r1.rows_rejected) == (3, 2, 1)
    msgs([(4, good % 4)]).write.parquet(f"{src}/d2")
    r2 = SI.ingest_available(stream(), store, ckpt)
    assert (r2.messages_read, r2.rows_stored, r2.rows_rejected) == (1, 1, 0)
    r3 = SI.ingest_available(stream(), store, ckpt)
    assert (r3.messages_read, r3.rows_stored, r3.rows_rejected) == (0, 0, 0)
    raw = SI.read_stream_raw(spark, store)
    assert sorted(r.msg_offset for r in raw.collect()) == [1, 3, 4]
    assert SI.read_stream_quarantine(spark, store).filter(F.col("reason") == "malformed").count() == 1


def test_kafka_rows_map_to_message_columns(spark):
    # Made-up rows shaped like Spark's Kafka source output; the session runs in Europe/Paris.
    kafka = spark.createDataFrame(
        [(None, b'{"a": 1}', "transactions", 3, 42, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestampType int",
    ).withColumn("timestamp", F.lit("2026-03-29T00:30:00+00:00").cast("timestamp"))
    row = topic_io.from_kafka_columns(kafka).first()
    assert row.asDict() == {
        "part_no": 3,
        "msg_offset": 42,
        "broker_time": dt.datetime(2026, 3, 29, 0, 30),
        "topic": "transactions",
        "msg_key": None,
        "payload": bytearray(b'{"a": 1}'),
    }


def test_streams_and_batches_share_one_store(spark):
    # Made-up messages.
    def message(i):
        text = f'{{"transaction_id": {i}, "amount": 1.5, "event_time": "2026-03-10T10:00:00"}}'
        return 0, i, T0, "t", None, text.encode()

    work = new_work_dir(spark, "t-one-store")
    store = Store(f"{work}/store")
    for k, ids in enumerate([(1, 2), (3,), (4, 5, 6)]):
        spark.createDataFrame([message(i) for i in ids], schemas.MESSAGES).write.parquet(f"{work}/src{k}")

    def drain(k, checkpoint):
        stream = spark.readStream.schema(schemas.MESSAGES).parquet(f"{work}/src{k}")
        return SI.ingest_available(stream, store, f"{work}/{checkpoint}").rows_stored

    assert (drain(0, "a"), drain(1, "b"), drain(0, "a")) == (2, 1, 0)  # a second stream, then nothing new
    assert cycles.ingest_batch(spark, spark.read.parquet(f"{work}/src2"), store)["rows_stored"] == 3
    partial = store.load_path(SI.batch_load_name("stopped", 0))
    read_load_rows(spark, store).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("outcome").parquet(partial)
    cycles.rebuild_clean(read_raw_rows(spark, store), store)
    assert sorted(r.transaction_id for r in cycles.read_clean(spark, store).collect()) == [1, 2, 3, 4, 5, 6]
    (hour,) = cycles.publish_hourly_view(spark, store).collect()
    assert hour.transaction_count == 6
