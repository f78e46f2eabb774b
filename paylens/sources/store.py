"""The transaction store: raw table, quarantine, consumed offsets, clean table and document index.

All parts live under one root folder (shared storage on a cluster):

* ``loads/load=<n>/``       ingest load ``n`` (append-only), one folder per outcome:
  ``outcome=accepted`` holds raw rows, ``outcome=rejected`` refused messages with their reason
* ``offsets/``              versioned: next offset to read per topic partition
* ``ingest-checkpoint/``    checkpoint of the scheduled cycle's stream
* ``raw/``                  versioned raw table with row ids, written by imports and repairs
* ``clean/``                versioned clean table, partitioned by ``event_date``
* ``index/``                versioned document index, one row per ``doc_id``

A load is written in one pass over the decoded messages, partitioned by
outcome, so each payload is parsed once and nothing is cached.  A batch
load writes its rows under the load number it is about to commit and then
commits the offsets as that version, so a load that fails before its
commit is redone under the same number and replaces its own files.
Readers only see loads whose offsets were committed.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens import schemas
from paylens.sources import versioned


@dataclass(frozen=True)
class Store:
    root: str

    @property
    def loads(self) -> str:
        return f"{self.root}/loads"

    @property
    def offsets(self) -> str:
        return f"{self.root}/offsets"

    @property
    def clean(self) -> str:
        return f"{self.root}/clean"

    @property
    def index(self) -> str:
        return f"{self.root}/index"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/ingest-checkpoint"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    def load_path(self, load: int | str) -> str:
        return f"{self.loads}/load={load}"


# The source of the loads that batch ingests write; a stream's loads have its query's id.
BATCH = "batch"
# The source of loads that hold refused messages checked again: those now accepted or refused for another reason.
RETRY = "retry"


@dataclass(frozen=True)
class Load:
    """One committed ingest load; a source numbers its loads upwards."""

    source: str
    number: int
    path: str


def committed_loads(spark: SparkSession, store: Store, after: dict[str, int] | None = None) -> list[Load]:
    """The committed loads, or only those after the given last load of each source.

    A batch load is committed once the offsets have its number, a stream's
    load (named by its query and micro-batch) once it is written completely.
    """
    fs, p, jvm = versioned._fs(spark, store.loads)
    if not fs.exists(p):
        return []
    committed, after, out = committed_load(spark, store) or 0, after or {}, []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not (st.isDirectory() and name.startswith("load=")):
            continue
        source, _, number = name[len("load="):].rpartition("-")
        load = Load(source or BATCH, int(number), f"{store.loads}/{name}")
        if load.number <= after.get(load.source, -1):
            continue
        marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        if load.number <= committed if load.source == BATCH else fs.exists(marker):
            out.append(load)
    return sorted(out, key=lambda load: load.path)


def last_loads(loads: list[Load]) -> dict[str, int]:
    """Per source, the number of its last load in the list."""
    last: dict[str, int] = {}
    for load in loads:
        last[load.source] = max(load.number, last.get(load.source, load.number))
    return last


# One row per message of a load; raw columns are set for accepted rows, payload, reason and processing time for refused ones.
LOAD_SCHEMA = T.StructType(
    [
        *schemas.KEYED_RAW_ROWS.fields[:3],
        T.StructField("payload", T.BinaryType()),
        T.StructField("reason", T.StringType()),
        *schemas.RAW_ROWS.fields,
        T.StructField("outcome", T.StringType()),
    ]
)
ACCEPTED, REJECTED, REPEATED = "accepted", "rejected", "repeated"

# Versions of the raw table: its rows, and those a repair or import set aside.
RAW_TABLE = T.StructType(
    [
        *schemas.RAW.fields,
        T.StructField("kept_id", T.LongType()),
        T.StructField("record", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)
STORED = "stored"

WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int = 8):
    """Let each task write up to so many partition folders side by side, instead of sorting its rows by folder first."""
    old = spark.conf.get(WRITERS)
    spark.conf.set(WRITERS, str(folders))
    try:
        yield
    finally:
        spark.conf.set(WRITERS, old)


def write_load(normalized: DataFrame, path: str) -> dict[str, int]:
    """Write one load of normalized messages in a single pass; returns its counts.

    Messages with a true column ``repeated``, if there is one, are kept aside.
    The counts are observed while the rows are written (metrics of
    successful tasks only), so the decoding runs once and needs no cache.
    """
    repeated = F.col("repeated") if "repeated" in normalized.columns else F.lit(False)
    outcome = F.when(F.col("reason").isNotNull(), REJECTED).when(repeated, REPEATED).otherwise(ACCEPTED)
    rows = normalized.select(
        *schemas.MESSAGE_KEY,
        F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"),
        "reason",
        *[F.col("broker_time").alias(c) if c == "processing_time" else F.col(c) for c in schemas.RAW_FIELDS],
        outcome.alias("outcome"),
    )
    seen = Observation(f"load-{uuid.uuid4().hex}")
    rows = rows.observe(
        seen,
        F.count(F.lit(1)).alias("messages_read"),
        F.count_if(F.col("outcome") == ACCEPTED).alias("rows_stored"),
        F.count_if(F.col("outcome") == REJECTED).alias("rows_rejected"),
    )
    with unsorted_writes(rows.sparkSession):
        rows.write.mode("overwrite").partitionBy("outcome").parquet(path)
    return {k: int(v or 0) for k, v in seen.get.items()}


def read_load_rows(spark: SparkSession, store: Store, loads: list[Load] | None = None) -> DataFrame:
    """All rows of the given loads (default: all committed ones, from batch and stream ingests alike)."""
    loads = committed_loads(spark, store) if loads is None else loads
    if not loads:
        return spark.createDataFrame([], LOAD_SCHEMA)
    return spark.read.schema(LOAD_SCHEMA).option("basePath", store.loads).parquet(*[x.path for x in loads]).drop("load")


def committed_load(spark: SparkSession, store: Store) -> int | None:
    return versioned.current_version(spark, store.offsets)


def raw_rows_of(loads: DataFrame, keyed: bool = True) -> DataFrame:
    rows = loads.filter(F.col("outcome") == ACCEPTED)
    return rows.select(*schemas.KEYED_RAW_ROWS.fieldNames()) if keyed else rows.select(*schemas.RAW_FIELDS)


def rejects_of(loads: DataFrame) -> DataFrame:
    return loads.filter(F.col("outcome") == REJECTED).select(*schemas.REJECTS.fieldNames())


def repeats_of(loads: DataFrame) -> DataFrame:
    """Messages that an ingest recognised as repeats of stored ones, typed like those."""
    return loads.filter(F.col("outcome") == REPEATED).select(*schemas.KEYED_RAW_ROWS.fieldNames())


def read_raw_rows(
    spark: SparkSession, store: Store, keyed: bool = True, loads: list[Load] | None = None
) -> DataFrame:
    """Accepted rows of the given loads, or of all (keyed by topic, partition and offset)."""
    return raw_rows_of(read_load_rows(spark, store, loads), keyed)


def read_raw_table(spark: SparkSession, store: Store) -> DataFrame:
    """The raw table as last imported or repaired, without later ingest loads."""
    rows = versioned.read_version(spark, store.raw, RAW_TABLE)
    return rows.filter(F.col("outcome") == STORED).select(*schemas.RAW.fieldNames())


def read_refused(spark: SparkSession, store: Store) -> DataFrame:
    """Refused messages of all committed loads as they now stand, with their ``broker_time``.

    A message that was checked again has the outcome of the last time; the
    retries hold only messages whose outcome changed, so what is compared by key is small.
    """
    loads = committed_loads(spark, store)
    retries = [x for x in loads if x.source == RETRY]
    fields = [*schemas.REJECTS.fieldNames(), F.col("processing_time").alias("broker_time")]
    refused = read_load_rows(spark, store, [x for x in loads if x.source != RETRY]).filter(F.col("outcome") == REJECTED)
    refused = refused.select(*fields)
    if not retries:
        return refused
    again = [read_load_rows(spark, store, [x]).select(*fields, F.lit(x.number).alias("_load")) for x in retries]
    rows = reduce(DataFrame.unionByName, again)
    last = rows.groupBy(*schemas.MESSAGE_KEY).agg(F.max("_load").alias("_load"))
    still = rows.filter(F.col("reason").isNotNull()).join(last, [*schemas.MESSAGE_KEY, "_load"], "left_semi").drop("_load")
    return refused.join(last, schemas.MESSAGE_KEY, "left_anti").unionByName(still)


def read_quarantine(spark: SparkSession, store: Store) -> DataFrame:
    """Refused messages of all committed loads that no retry has accepted since."""
    return read_refused(spark, store).select(*schemas.REJECTS.fieldNames())


def read_offsets(spark: SparkSession, store: Store) -> DataFrame:
    return versioned.read_version(spark, store.offsets, schemas.OFFSETS)


def advance_offsets(previous: DataFrame, consumed: DataFrame) -> DataFrame:
    """Per topic partition, the next offset after the consumed messages (or the previous one)."""
    new = consumed.groupBy("topic", "part_no").agg((F.max("msg_offset") + 1).alias("next_offset"))
    both = previous.unionByName(new)
    return both.groupBy("topic", "part_no").agg(F.max("next_offset").alias("next_offset"))
