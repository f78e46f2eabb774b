"""Batch pipeline steps that read and write the transaction store.

* ``ingest_batch``      decode and validate new topic messages, append accepted rows, quarantine the rest
* ``rebuild_clean``     replace the clean table from all raw rows, atomically
* ``refresh_clean``     bring new ingest loads into the clean table, rewriting only the event dates they touch
* ``export_documents``  upsert fresh hourly documents into the index as a new version
* ``scheduled_cycle``   all of this for what has arrived since the last run

The clean table and the index record which loads they hold.  Each step works
on the loads that its table lacks, so a run repeated after a failure
completes what is missing and stores nothing twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import schemas
from paylens.functions.timefns import hour_start, ntz_lit
from paylens.operators import documents as D
from paylens.operators.clean import clean_transactions, filter_clean
from paylens.operators.hourly import hourly_metrics
from paylens.operators.ingest import normalize_messages
from paylens.sources import datetable, versioned
from paylens.sources.store import (
    Load,
    Store,
    advance_offsets,
    committed_load,
    committed_loads,
    last_loads,
    read_offsets,
    read_raw_rows,
    read_raw_table,
    write_load,
)
from paylens.streaming.ingest import ingest_available

HOURLY_VIEW = "hourly_metrics"

# Shuffle partitions that quarters of a day are dealt to: more than a refresh touches as a rule, so that few share one.
QUARTER_PARTITIONS = 200

# Writes documents to a search index outside the store, by key.
Send = Callable[[DataFrame], None]


def pending_messages(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Messages at or after each partition's next offset; partitions never read start at the beginning.

    The offsets table has one row per topic partition (bounded by the topic's
    configuration), so it is broadcast rather than shuffled against the messages.
    """
    j = messages.join(F.broadcast(offsets), ["topic", "part_no"], "left")
    return j.filter(F.col("next_offset").isNull() | (F.col("msg_offset") >= F.col("next_offset"))).drop("next_offset")


def ingest_batch(spark: SparkSession, messages: DataFrame, store: Store) -> dict[str, int]:
    """Ingest the messages not yet consumed; returns messages read, rows stored and rejected.

    The load is written in one pass (see ``store.write_load``) under the next
    load number, then the offsets are committed as that version; a run with
    nothing new writes nothing and reports zeros.
    """
    prev = read_offsets(spark, store)
    fresh = pending_messages(messages, prev)
    if fresh.isEmpty():
        return {"messages_read": 0, "rows_stored": 0, "rows_rejected": 0}
    load = (committed_load(spark, store) or 0) + 1
    counts = write_load(normalize_messages(fresh), store.load_path(load))
    offsets = advance_offsets(prev, fresh.select("topic", "part_no", "msg_offset"))
    versioned.write_version(offsets, store.offsets, load)
    return counts


def clean_layout(clean: DataFrame) -> DataFrame:
    """Bring clean rows of the same quarter of a day together before a date-partitioned write.

    Spark joins small quarters and splits large ones by what was shuffled, so
    a busy day is split over several tasks instead of one and every task
    writes a few date folders.  Rows are time-sorted inside each file so that
    Parquet statistics prune time ranges within a date.  A range partitioning
    would compute all rows once more, to sample them.
    """
    quarters = clean.withColumn("_quarter", F.floor(F.hour("event_time") / 6))
    dealt = quarters.hint("rebalance", QUARTER_PARTITIONS, "event_date", "_quarter").drop("_quarter")
    return dealt.sortWithinPartitions("event_date", "event_time")


def rebuild_clean(raw: DataFrame, store: Store, loads: list[Load] | None = None) -> int:
    """Replace the whole clean table from ``raw``; readers switch to the new version only once it is complete.

    ``loads`` are the ingest loads whose rows ``raw`` includes.
    """
    return datetable.write_full(clean_layout(clean_transactions(raw)), store.clean, last_loads(loads or []))


def read_clean(spark: SparkSession, store: Store) -> DataFrame:
    """The current clean table, columns in their documented order."""
    return datetable.read(spark, store.clean, schemas.CLEAN).select(*schemas.CLEAN_FIELDS)


def _changed_hours(new_raw: DataFrame) -> list[dt.datetime]:
    """Event hours with new clean rows: one value per hour of the span, whatever the number of rows."""
    hours = filter_clean(new_raw).select(hour_start("event_time").alias("hour")).distinct()
    return [r.hour for r in hours.collect()]


def _clean_of_hours(spark: SparkSession, store: Store, hours: list[dt.datetime]) -> DataFrame:
    """Clean rows of all dates that the hours lie on; other dates are not read."""
    return read_clean(spark, store).filter(F.col("event_date").isin({h.date() for h in hours}))


def _fold(spark: SparkSession, new_raw: DataFrame, store: Store, held: dict[str, int]) -> list[dt.datetime]:
    hours = _changed_hours(new_raw)
    if hours:
        rows = _clean_of_hours(spark, store, hours).unionByName(clean_transactions(new_raw))
        datetable.write_dates(clean_layout(rows), store.clean, held)
    return hours


def refresh_clean_dates(
    spark: SparkSession, new_raw: DataFrame, store: Store, source: str, number: int
) -> list[dt.datetime]:
    """Fold raw rows from outside the store into the clean table by rewriting only the event dates they touch.

    ``source`` and ``number`` name the load; a source's loads are numbered in
    the order they are folded in, and one that the table already holds changes
    nothing.  The touched dates are rebuilt as their current rows plus the new
    ones and published together: readers see all of them or none, and the
    other dates stay where they are.  Returns the event hours that got rows.
    """
    held = versioned.loads_held(spark, store.clean)
    if number <= held.get(source, -1):
        return []
    return _fold(spark, new_raw, store, held | {source: number})


def refresh_clean(spark: SparkSession, store: Store) -> list[dt.datetime]:
    """Fold in every ingest load that the clean table lacks, as ``refresh_clean_dates`` does."""
    held = versioned.loads_held(spark, store.clean)
    loads = committed_loads(spark, store, after=held)
    if not loads:
        return []
    return _fold(spark, read_raw_rows(spark, store, keyed=False, loads=loads), store, held | last_loads(loads))


def publish_hourly_view(spark: SparkSession, store: Store, name: str = HOURLY_VIEW) -> DataFrame:
    """Register the hourly metrics of the current clean table under ``name`` and return them."""
    hourly = hourly_metrics(read_clean(spark, store))
    hourly.createOrReplaceTempView(name)
    return spark.table(name)


def seed_index(index: DataFrame, store: Store) -> int | None:
    """Store an existing index (for example rebuilt from its write log) as the first version."""
    if versioned.current_version(index.sparkSession, store.index) is not None:
        return None
    return versioned.write_version(index.select(*schemas.DOCUMENTS.fieldNames()), store.index)


def read_index(spark: SparkSession, store: Store) -> DataFrame:
    return versioned.read_version(spark, store.index, schemas.DOCUMENTS)


def _upsert_index(docs: DataFrame, store: Store, loads: dict[str, int], send: Send | None) -> int | None:
    """Merge documents into the index; they are kept (one row per hour) so that their hours are aggregated once.

    They are sent first: a run that fails in between sends them again, under the same keys.
    """
    docs = docs.select(*schemas.DOCUMENTS.fieldNames()).persist()
    try:
        if docs.isEmpty():
            return None
        if send is not None:
            send(docs)
        return versioned.publish(D.upsert_documents(read_index(docs.sparkSession, store), docs), store.index, loads)
    finally:
        docs.unpersist()


def export_documents(spark: SparkSession, docs: DataFrame, store: Store, send: Send | None = None) -> int | None:
    """Upsert documents into the index as a new version; with no documents nothing is written."""
    return _upsert_index(docs, store, versioned.loads_held(spark, store.index), send)


def export_changes(spark: SparkSession, docs: DataFrame, store: Store, send: Send) -> int | None:
    """Send the documents that the index lacks or holds with other values; the store's index records what was sent."""
    return export_documents(spark, D.changed_documents(read_index(spark, store), docs), store, send)


def export_changed_hours(
    spark: SparkSession,
    store: Store,
    now: dt.datetime,
    send: Send | None = None,
    hours: list[dt.datetime] | None = None,
) -> int | None:
    """Upsert the documents of the hours that the clean table got new rows for since the last export.

    A caller that knows these ``hours`` saves a scan of the loads.
    """
    clean, index = versioned.loads_held(spark, store.clean), versioned.loads_held(spark, store.index)
    loads = [x for x in committed_loads(spark, store, after=index) if x.number <= clean.get(x.source, -1)]
    if hours is None:
        hours = _changed_hours(read_raw_rows(spark, store, keyed=False, loads=loads)) if loads else []
    if not hours:
        return None
    rows = _clean_of_hours(spark, store, hours).filter(F.col("event_hour").isin([ntz_lit(h) for h in hours]))
    return _upsert_index(D.metric_documents(hourly_metrics(rows), now), store, index | last_loads(loads), send)


def refresh_cycle(spark: SparkSession, messages: DataFrame, store: Store, base_raw: DataFrame | None = None) -> DataFrame:
    """Ingest new messages, rebuild the clean table and publish fresh hourly metrics (late arrivals included).

    The clean table is built from an existing base table, if one is given, the
    store's raw table and every later ingest load.
    """
    ingest_batch(spark, messages, store)
    loads = committed_loads(spark, store)
    held = versioned.loads_held(spark, store.raw)
    later = [x for x in loads if x.number > held.get(x.source, -1)]
    raw = read_raw_table(spark, store).drop("id").unionByName(read_raw_rows(spark, store, keyed=False, loads=later))
    if base_raw is not None:
        raw = base_raw.select(*schemas.RAW_FIELDS).unionByName(raw)
    rebuild_clean(raw, store, loads)
    return publish_hourly_view(spark, store)


@dataclass(frozen=True)
class CycleRun:
    """What one run of the scheduled cycle read, stored and changed."""

    messages_read: int
    rows_stored: int
    rows_rejected: int
    dates_changed: int
    hours_changed: int


def scheduled_cycle(
    spark: SparkSession, messages: DataFrame, store: Store, now: dt.datetime, send: Send | None = None
) -> CycleRun:
    """One run of the cycle over a stream of topic messages, to be repeated on the same store.

    Ingests what has arrived since the last run, brings it into the clean
    table and the hourly documents, and publishes the hourly metrics as a
    view.  Changed documents also go to a search index if ``send`` writes to one.  The cost follows the new messages and the dates they touch, not
    the history.
    """
    run = ingest_available(messages, store, store.checkpoint)
    # Unless an earlier run failed in between, the index lacks the same loads as the clean table, and so the same hours.
    in_step = versioned.loads_held(spark, store.clean) == versioned.loads_held(spark, store.index)
    hours = refresh_clean(spark, store)
    export_changed_hours(spark, store, now, send, hours if in_step else None)
    publish_hourly_view(spark, store)
    return CycleRun(
        run.messages_read, run.rows_stored, run.rows_rejected, len({h.date() for h in hours}), len(hours)
    )


def refresh_and_export(
    spark: SparkSession, messages: DataFrame, store: Store, now: dt.datetime, base_raw: DataFrame | None = None
) -> DataFrame:
    """The full cycle: refresh, then upsert the hourly documents into the index; returns the index."""
    hourly = refresh_cycle(spark, messages, store, base_raw)
    export_documents(spark, D.metric_documents(hourly, now), store)
    return read_index(spark, store)
