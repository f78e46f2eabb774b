"""Steps shared by the corpus operations: cut lineage, and filter documents by a table of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.session import checkpoint_root

#: Ids of at most 16 MB are sent to every executor; more are joined by a shuffle.
SENT_IDS = 2_000_000


def cut(df: DataFrame) -> DataFrame:
    """Write a table to the shared checkpoint folder and go on from there, with no lineage behind it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


#: Column with a number for each row of a table, for tables that repeat ids.
ROW = "_row"


def numbered(documents: DataFrame) -> DataFrame:
    """The documents with a number in ``ROW``, written down so that every later step sees the same numbers."""
    return cut(documents.withColumn(ROW, F.monotonically_increasing_id()))


def without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``numbered`` documents whose number is not in ``ids`` (one bigint column), without the number."""
    ids = cut(ids.toDF("gone").distinct())
    if ids.count() <= SENT_IDS:
        ids = F.broadcast(ids)
    return documents.join(ids, documents[ROW] == ids["gone"], "left_anti").drop(ROW)
