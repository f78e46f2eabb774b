"""A date-partitioned table whose rebuilds and partial refreshes are each published atomically.

Every write is a new version folder ``v=<n>/event_date=<d>/...``.  A full
rebuild carries a ``_FULL`` marker, written before its data; a refresh holds
only the dates it rewrites.  A version becomes visible when Spark's committer
writes its ``_SUCCESS`` marker, so readers see either every date of a
refresh or none of them.  Readers take, for each date, the newest committed
version holding it, back to the newest full rebuild; dates a refresh did
not touch stay in the folders that already hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paylens.sources import versioned

DATE_COLUMN = "event_date"


def _committed(spark: SparkSession, root: str) -> list[tuple[int, bool, list[str]]]:
    """(version, is_full, date folder names) of committed versions, newest first."""
    fs, _, jvm = versioned._fs(spark, root)
    out = []
    for v in reversed(versioned.committed_versions(spark, root)):
        vp = jvm.org.apache.hadoop.fs.Path(versioned.version_path(root, v))
        full = fs.exists(jvm.org.apache.hadoop.fs.Path(vp, "_FULL"))
        dates = [
            st.getPath().getName()
            for st in fs.listStatus(vp)
            if st.isDirectory() and st.getPath().getName().startswith(f"{DATE_COLUMN}=")
        ]
        out.append((v, full, dates))
    return out


def write_full(df: DataFrame, root: str, loads: dict[str, int] | None = None) -> int:
    """Publish ``df``, built from the given loads, as the whole table (a new full version)."""
    return versioned.publish(df, root, loads or {}, ("_FULL",), (DATE_COLUMN,))


def write_dates(df: DataFrame, root: str, loads: dict[str, int]) -> int:
    """Publish the complete new content of the dates present in ``df``; other dates are not touched.

    ``loads`` are those that the whole table holds from now on.
    """
    return versioned.publish(df, root, loads, partition_by=(DATE_COLUMN,))


def read(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The current table: each date from the newest committed version holding it, in one scan."""
    owner: dict[str, int] = {}
    for v, full, dates in _committed(spark, root):
        for d in dates:
            owner.setdefault(d, v)
        if full:
            break
    if not owner:
        return spark.createDataFrame([], schema)
    paths = [f"{versioned.version_path(root, v)}/{d}" for d, v in sorted(owner.items())]
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).drop("v")
