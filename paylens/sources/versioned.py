"""Versioned tables: every write is a new folder, published atomically.

A table is a folder of versions ``v=<number>``.  Spark's file committer
moves a job's files into the version folder and only then writes its
``_SUCCESS`` marker, so readers that take the newest version holding that
marker never see a partial table.  Writing a version number again replaces
it, which makes a replayed micro-batch idempotent.  Old versions are kept;
removing them is a retention decision left to the operator of the store.

A version of a table that is built from ingest loads also says which loads
it holds: ``_LOADS`` names, per source, the last one.  It becomes valid
together with the data, so a step that is run again after a failure knows
exactly what is still missing.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_PREFIX = "v="
_WIDTH = 12
_LOADS = "_LOADS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:0{_WIDTH}d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers whose write has completed, in increasing order."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def current_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The newest committed version (below ``before`` when given), or None."""
    versions = [v for v in committed_versions(spark, root) if before is None or v < before]
    return versions[-1] if versions else None


def read_version(spark: SparkSession, root: str, schema: StructType, version: int | None = None) -> DataFrame:
    """The given (default: newest) committed version; an empty table when there is none."""
    v = current_version(spark, root) if version is None else version
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, v)) if schema else spark.read.parquet(version_path(root, v))


def write_version(df: DataFrame, root: str, version: int | None = None, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as a version of the table and return its number (default: the next one)."""
    spark = df.sparkSession
    if version is None:
        cur = current_version(spark, root)
        version = 1 if cur is None else cur + 1
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version_path(root, version))
    return version


def publish(
    df: DataFrame, root: str, loads: dict[str, int], marks: tuple[str, ...] = (), partition_by: tuple[str, ...] = ()
) -> int:
    """Write ``df`` as a new version that holds the given loads; returns its number.

    The number is above that of every folder there, failed writes included.
    ``marks`` are names of empty marker files to put beside the data.
    """
    spark = df.sparkSession
    fs, p, jvm = _fs(spark, root)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    version = max((int(n[len(_PREFIX):]) for n in names if n.startswith(_PREFIX)), default=0) + 1
    path = version_path(root, version)
    for name, text in [(_LOADS, json.dumps(loads)), *((m, "") for m in marks)]:
        out = fs.create(jvm.org.apache.hadoop.fs.Path(path, name))
        out.write(bytearray(text.encode()))
        out.close()
    df.write.mode("append").partitionBy(*partition_by).parquet(path)
    return version


def loads_held(spark: SparkSession, root: str) -> dict[str, int]:
    """Per source, the last load that the table's newest version holds."""
    version = current_version(spark, root)
    if version is None:
        return {}
    fs, p, jvm = _fs(spark, f"{version_path(root, version)}/{_LOADS}")
    if not fs.exists(p):
        return {}
    stream = fs.open(p)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
