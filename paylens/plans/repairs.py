"""Imports into the store's raw table and repairs of it.

The raw table is versioned, and each change is one new version: the rows
that stay (``outcome=stored``) and those set aside (``removed`` copies,
``refused`` records) are written together and become visible together.
Ingest loads that the table does not hold yet are taken in first.  Older
versions and loads stay on storage until the store's operator deletes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens import schemas
from paylens.operators.payments import first_copies, later_copies
from paylens.plans.cycles import clean_layout, read_clean
from paylens.sources import datetable, versioned
from paylens.sources.store import RAW_TABLE, STORED, Store, committed_loads, last_loads, read_raw_rows, read_raw_table

REMOVED, REFUSED = "removed", "refused"

# Stands for an empty string in a dump, where an empty field is null; too long to be a valid value itself.
EMPTY_TEXT = "\u0001" * 32
TEXT_LIMITS = {"currency": 3, "status": 20}
REQUIRED = ("id", "transaction_id", "amount", "event_time", "processing_time")


def _publish(store: Store, rows: DataFrame, loads: dict[str, int], aside: DataFrame | None = None, why: str = "") -> None:
    out = rows.withColumn("outcome", F.lit(STORED))
    if aside is not None:
        out = out.unionByName(aside.withColumn("outcome", F.lit(why)), allowMissingColumns=True)
    missing = {f.name: F.lit(None).cast(f.dataType) for f in RAW_TABLE if f.name not in out.columns}
    out = out.withColumns(missing) if missing else out
    versioned.publish(out.select(*RAW_TABLE.fieldNames()), store.raw, loads, partition_by=("outcome",))


def store_raw_table(raw: DataFrame, store: Store) -> None:
    """Make ``raw`` the store's raw table, before any ingest."""
    _publish(store, raw, {})


def take_in_loads(spark: SparkSession, store: Store) -> dict[str, int]:
    """Add the ingest loads that the raw table lacks, under new row ids; returns the loads it holds then."""
    held = versioned.loads_held(spark, store.raw)
    loads = committed_loads(spark, store, after=held)
    if loads:
        table = read_raw_table(spark, store)
        last = table.agg(F.max("id")).first()[0] or 0
        new = read_raw_rows(spark, store, keyed=False, loads=loads)
        new = new.withColumn("id", F.lit(last + 1) + F.monotonically_increasing_id())
        held |= last_loads(loads)
        _publish(store, table.unionByName(new), held)
    return held


def read_set_aside(spark: SparkSession, store: Store, outcome: str) -> DataFrame:
    """All rows that repairs removed, or imports refused, over all versions of the raw table."""
    paths = [versioned.version_path(store.raw, v) for v in versioned.committed_versions(spark, store.raw)]
    if not paths:
        return spark.createDataFrame([], RAW_TABLE)
    rows = spark.read.schema(RAW_TABLE).option("basePath", store.raw).parquet(*paths)
    return rows.filter(F.col("outcome") == outcome).drop("outcome", "v")


def remove_replayed_rows(spark: SparkSession, store: Store) -> None:
    """Keep the first stored copy of each event; later copies are set aside with the id of the one kept."""
    held = take_in_loads(spark, store)
    raw = read_raw_table(spark, store)
    first = first_copies(raw)
    _publish(store, first.drop("copies"), held, later_copies(raw, first), REMOVED)


def anonymize_users(spark: SparkSession, store: Store, user_ids: Sequence[int]) -> None:
    """Give the rows of the listed users the id of events without a user, in the raw and the clean table.

    The list may be long, so it is joined.  A run that failed between the two tables can be repeated.
    """
    listed = spark.createDataFrame([(int(u),) for u in set(user_ids)], "user_id bigint").withColumn("_listed", F.lit(True))

    def anonymous(rows: DataFrame) -> DataFrame:
        user = F.when(F.col("_listed"), F.lit(-1)).otherwise(F.col("user_id")).cast(rows.schema["user_id"].dataType)
        return rows.join(listed, "user_id", "left").withColumn("user_id", user).select(*rows.columns)

    held = take_in_loads(spark, store)
    _publish(store, anonymous(read_raw_table(spark, store)), held)
    clean = versioned.loads_held(spark, store.clean)
    datetable.write_full(clean_layout(anonymous(read_clean(spark, store))), store.clean, clean)


def import_dump(spark: SparkSession, path: str, store: Store) -> None:
    """Make a database's CSV dump the store's raw table; records that do not fit the table are set aside whole.

    A dump has one or more files, each with a header line.  Text may hold
    line breaks, so one file is read by one task: large tables are dumped as many files.
    """
    names = schemas.RAW.fieldNames()
    text = T.StructType([T.StructField(c, T.StringType()) for c in [*names, "record"]])
    lines = spark.read.schema(text).csv(
        path, header=True, multiLine=True, quote='"', escape='"', nullValue="", emptyValue=EMPTY_TEXT,
        encoding="UTF-8", mode="PERMISSIVE", columnNameOfCorruptRecord="record",
    )
    given = {c: F.when(F.col(c) == EMPTY_TEXT, F.lit("")).otherwise(F.col(c)) for c in names}
    typed = {f.name: given[f.name].try_cast(f.dataType) for f in schemas.RAW}
    fits = F.col("record").isNull()
    for c in names:
        fits &= typed[c].isNotNull() if c in REQUIRED else typed[c].isNotNull() | F.col(c).isNull()
    for c, limit in TEXT_LIMITS.items():
        fits &= F.col(c).isNull() | (F.length(given[c]) <= limit)
    whole = F.coalesce("record", F.to_json(F.struct(*[given[c].alias(c) for c in names]), {"ignoreNullFields": "false"}))
    # One pass: a record is either typed or kept as text.
    rows = lines.select(
        *[F.when(fits, typed[c]).alias(c) for c in names],
        F.when(~fits, whole).alias("record"),
        F.when(fits, F.lit(STORED)).otherwise(F.lit(REFUSED)).alias("outcome"),
        F.lit(None).cast("bigint").alias("kept_id"),
    )
    versioned.publish(rows.select(*RAW_TABLE.fieldNames()), store.raw, {}, partition_by=("outcome",))
