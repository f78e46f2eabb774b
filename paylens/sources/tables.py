"""Readers for the tables the jobs consume, all taken from a folder given by the caller.

Each table is one dataset named ``<name>.parquet`` in the folder, or has the
name of another format; tables of a database are read over JDBC.
Reads are lazy: Catalyst prunes the columns and pushes the filters of the
query into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens import schemas

MESSAGES, RAW, COMMITS, METRIC_DOCS = "txn_messages", "txn_raw", "group_commits", "metric_docs"

#: Rows that one task decodes at most, give or take: some seconds to half a minute of work.
ROWS_PER_TASK = 250_000

SCHEMAS = {
    MESSAGES: schemas.MESSAGES,
    RAW: schemas.RAW,
    COMMITS: schemas.GROUP_COMMITS,
    METRIC_DOCS: schemas.METRIC_DOCS,
}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def database_options(url: str, name: str, **options: str) -> dict[str, str]:
    """Options to read a table of a database; its times stay without a zone, as they are stored."""
    return {"url": url, "dbtable": name, "preferTimestampNTZ": "true", **options}


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Scan ``<root>/<name>.<fmt>`` with its declared schema (no inference pass).

    With ``fmt="jdbc"``, ``root`` is the database's URL.  Give
    ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``
    to read a large table in several tasks.
    """
    if fmt == "jdbc":
        return spark.read.format(fmt).options(**database_options(root, name, **options)).load()
    reader = spark.read.format(fmt).options(**options)
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.load(table_path(root, name, fmt))


def write_documents(docs: DataFrame, target: str, fmt: str = "parquet", **options: str) -> None:
    """Add documents to a folder, or to a search index through its connector.

    An index replaces documents of the same key if its connector is told the
    key column, as by ``**{"es.mapping.id": "doc_id"}``.
    """
    docs.write.format(fmt).mode("append").options(**options).save(target)


def spread(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Round-robin a batch scan over all cores, and over more tasks if these would get over ``ROWS_PER_TASK`` rows.

    For callers that decode payloads, which is CPU-bound: a file is split by its row groups only, and
    a few large ones would leave most cores idle behind some very long tasks.  A scan
    that already has enough splits is returned unchanged (no shuffle).  Callers that know the
    number of ``rows`` save a count.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    rounds = max(1, -(-(df.count() if rows is None else rows) // (cores * ROWS_PER_TASK)))
    tasks = cores * rounds  # the last round of tasks keeps all cores busy, too
    return df.repartition(tasks) if df.rdd.getNumPartitions() < tasks else df


def messages(spark: SparkSession, root: str) -> DataFrame:
    """The topic dump: one row per stored message."""
    return read_table(spark, root, MESSAGES)


def raw(spark: SparkSession, root: str) -> DataFrame:
    """The stored raw transaction table."""
    return read_table(spark, root, RAW)


def commits(spark: SparkSession, root: str) -> DataFrame:
    """Consumer-group offset commits."""
    return read_table(spark, root, COMMITS)


def metric_docs(spark: SparkSession, root: str) -> DataFrame:
    """The log of exported hourly documents."""
    return read_table(spark, root, METRIC_DOCS)
