"""A training corpus from raw documents: five stages, each written before the next one reads it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm import contamination, languages, mixing, sharding, simhash
from paylens.llm.tables import ROW, numbered, without
from paylens.session import new_work_dir
from paylens.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are in a language, and note the language found in ``lang``."""
    return languages.identified(docs, languages.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near duplicates; rows count on their own, even if they share an id."""
    rows = numbered(docs)
    found = simhash.near_duplicates(rows.select(F.col(ROW).alias("id"), "text"))
    return without(rows, found.where("id != component").select("id"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    return contamination.decontaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Even out the sources: every document stays, those of small sources are used up to twice."""
    return mixing.mixed(docs, max_repeats=2.0)


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """List each document's shard and its slot there."""
    return sharding.shards_of(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored as Parquet in the session's shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
