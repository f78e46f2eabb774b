"""Streaming ingest: topic messages to the raw table and quarantine, exactly once per message.

The stream source (Kafka, or a folder of topic dump files) tracks consumed
offsets in the query's checkpoint.  Each micro-batch is decoded once and
written in one pass to ``loads/load=<query>-<batch>`` (accepted rows and rejects in
their own outcome folders) with overwrite: a batch replayed after a failure
has the same number and the same input, so it replaces its own files
instead of adding duplicates.
With ``availableNow`` the query drains the backlog in bounded micro-batches
(``maxOffsetsPerTrigger`` / ``maxFilesPerTrigger`` on the source) and stops.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from paylens.operators.ingest import normalize_messages
from paylens.sources.store import Store, raw_rows_of, read_load_rows, rejects_of, write_load
from paylens.sources.tables import spread


def batch_load_name(query: str, batch_id: int) -> str:
    """A load's name: the streaming query's id, kept in its checkpoint, and the micro-batch.

    A replayed micro-batch replaces its own load; another stream, or a new
    checkpoint, replaces none.
    """
    return f"{query}-{batch_id:012d}"


@dataclass
class IngestRun:
    """Counts reported by one run of the stream ingest (summed over its micro-batches)."""

    messages_read: int = 0
    rows_stored: int = 0
    rows_rejected: int = 0
    batches: list[int] = field(default_factory=list)


def ingest_micro_batch(batch: DataFrame, batch_id: int, store: Store) -> dict[str, int]:
    """Write one micro-batch's accepted rows and rejects under its batch number; returns its counts."""
    rows = batch.count()
    if not rows:
        return {"messages_read": 0, "rows_stored": 0, "rows_rejected": 0}
    query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return write_load(normalize_messages(spread(batch, rows)), store.load_path(batch_load_name(query, batch_id)))


def start_ingest(
    messages: DataFrame, store: Store, checkpoint: str, run: IngestRun | None = None, available_now: bool = True
):
    """Start the ingest query over a streaming message DataFrame; returns the ``StreamingQuery``."""
    run = run if run is not None else IngestRun()

    def handle(batch: DataFrame, batch_id: int) -> None:
        c = ingest_micro_batch(batch, batch_id, store)
        run.messages_read += c["messages_read"]
        run.rows_stored += c["rows_stored"]
        run.rows_rejected += c["rows_rejected"]
        run.batches.append(batch_id)

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def ingest_available(messages: DataFrame, store: Store, checkpoint: str) -> IngestRun:
    """Drain the backlog in bounded micro-batches, then stop; returns the run's counts."""
    run = IngestRun()
    query = start_ingest(messages, store, checkpoint, run)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return run


def read_stream_raw(spark: SparkSession, store: Store) -> DataFrame:
    """Raw rows written by the stream ingest, keyed by topic, partition and offset."""
    return raw_rows_of(read_load_rows(spark, store))


def read_stream_quarantine(spark: SparkSession, store: Store) -> DataFrame:
    return rejects_of(read_load_rows(spark, store))
