"""Mix sources to target weights by temperature, and lay the mix out as passes over each source."""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.tables import cut
from paylens.sources.tables import read_table

SEED = 17
ROWS_PER_BLOCK = 5_000
#: Sources up to this number are sent to every task (a few MB); more are joined by a shuffle.
SENT_SOURCES = 50_000


@dataclass
class Temperature:
    """The exponent of the token shares, the sum of their powers, and the tokens of the whole mix."""

    exponent: float
    scale: float
    budget: float


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _tokens() -> Column:
    """Words, and an end."""
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("bigint") + 1


def _turn(turn: Column) -> Column:
    """A document's place in the permutation of one pass, from 0 up to 1."""
    return F.shiftrightunsigned(F.xxhash64("key", turn, F.lit(SEED)), 11) / F.lit(float(1 << 53))


def solve(sources: DataFrame, max_repeats: float | None = None, entropy: float | None = None, budget: float | None = None) -> Temperature:
    """Find the largest exponent from 0 to 1 that meets the target, for ``sources`` (tokens).

    Weights are token shares to the power of the exponent, normalised: 1
    keeps the corpus as it is, 0 makes all sources equal.  With ``entropy``
    the weights have at least that entropy, as a share of the greatest
    possible; with ``max_repeats`` it is the smallest exponent that repeats no
    source more often.  ``budget`` is the number of tokens to mix, by default
    the least that holds every source once.  Each query over the sources
    takes four steps of the bisection.
    """
    total, count, least, most = sources.agg(F.sum("tokens"), F.count("*"), F.min("tokens"), F.max("tokens")).first()
    if not count:
        return Temperature(1.0, 1.0, 0.0)
    share = F.col("tokens") / F.lit(float(total))

    def whole(a: float, scale: float) -> float:
        return budget or total * (most / total) ** (1 - a) * scale

    def spread(a: float, scale: float, logs: float) -> bool:
        """Whether the weights are as even as asked for, or no source is repeated too often."""
        if entropy is not None:
            return log(scale) - a * logs / scale >= entropy * log(count) - 1e-12
        return whole(a, scale) * (least / total) ** a / scale / least > (max_repeats or 1.0)

    low, high = 0.0, 1.0
    for _ in range(8):
        tried = [low + (high - low) * i / 16 for i in range(17)]
        sums = sources.agg(*(f for a in tried for f in (F.sum(F.pow(share, F.lit(a))), F.sum(F.pow(share, F.lit(a)) * F.log(share))))).first()
        even = [spread(a, sums[2 * i], sums[2 * i + 1]) for i, a in enumerate(tried)]
        if even[-1] or not even[0]:
            low = high = tried[-1] if even[-1] else tried[0]
            break
        last = max(i for i, x in enumerate(even) if x)
        low, high = tried[last], tried[min(last + 1, 16)]
    exponent = low if entropy is not None else high
    scale = sources.agg(F.sum(F.pow(share, F.lit(exponent)))).first()[0]
    return Temperature(exponent, scale, whole(exponent, scale))


def plan(documents: DataFrame, **target: float) -> tuple[DataFrame, DataFrame]:
    """Tokens and permutation keys of the documents, and for each source its weight, budget and passes."""
    rows = cut(documents.select("doc_id", "source", _key().alias("key"), _tokens().alias("n_tokens")))
    sources = cut(rows.groupBy("source").agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n")))
    found, total = solve(sources, **target), sources.agg(F.sum("tokens")).first()[0] or 1
    weight = F.pow(F.col("tokens") / F.lit(float(total)), F.lit(found.exponent)) / F.lit(found.scale)
    sources = sources.withColumn("weight", weight).withColumn("budget", F.round(F.col("weight") * F.lit(found.budget)).cast("bigint"))
    return rows, cut(sources.withColumn("whole", F.floor(F.col("budget") / F.col("tokens"))))


def _with_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join on the source, null with null."""
    sources = sources.withColumnRenamed("source", "of")
    if sources.count() <= SENT_SOURCES:
        sources = F.broadcast(sources)
    return rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of")


def mix(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """The mix as one row for each time that a document is used.

    Each pass takes a source's documents in a new random order, and the last
    one ends where the source's budget is used up.  place runs from 0 to 1:
    in its order every stretch of the mix has the target weights.  Running
    totals are taken in blocks of bounded size, so a source of any size
    spreads over many tasks.
    """
    used = _with_sources(rows, sources).withColumn("turn", F.explode(F.sequence(F.lit(0).cast("bigint"), "whole")))
    used = used.withColumn("order", _turn(F.col("turn"))).withColumn("block", F.floor(F.col("order") * F.ceil(F.col("n") / ROWS_PER_BLOCK)))
    used = used.where("turn < whole or budget > whole * tokens")
    blocks = used.groupBy("source", "turn", "block").agg(F.sum("n_tokens").alias("held"))
    start = F.sum("held").over(Window.partitionBy("source", "turn").orderBy("block")) - F.col("held")
    starts = blocks.select(F.col("source").alias("of"), F.col("turn").alias("t"), F.col("block").alias("b"), start.alias("start"))
    inside = F.sum("n_tokens").over(Window.partitionBy("source", "turn", "block").orderBy("order", "key", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("turn") == F.col("t")) & (F.col("block") == F.col("b"))
    used = used.withColumn("inside", inside).join(starts, same)
    end = F.col("turn") * F.col("tokens") + F.col("start") + F.col("inside")
    return used.withColumn("end", end).where("end <= budget").select(
        "doc_id", "source", "weight", "turn", "order", "n_tokens", ((F.col("end") - F.col("n_tokens")) / F.col("budget")).alias("place")
    )


def mixed(documents: DataFrame, **target: float) -> DataFrame:
    """The documents, with all their columns, each as often as the mix uses it.

    The last pass over a source is told by how far it gets in its order, so
    texts are neither sorted nor joined.
    """
    rows, sources = plan(documents, **target)
    reached = mix(rows, sources).groupBy(F.col("source").alias("from"), "turn").agg(F.max("order").alias("upto"))
    reached = reached.groupBy("from").agg(F.map_from_entries(F.collect_list(F.struct("turn", "upto"))).alias("upto"))
    limits = sources.select("source", "whole").join(reached, F.col("source").eqNullSafe(F.col("from")), "left").drop("from")
    taken = documents.select(F.struct("*").alias("document"), "source", _key().alias("key"))
    taken = _with_sources(taken, cut(limits)).withColumn("turn", F.explode(F.sequence(F.lit(0).cast("bigint"), "whole")))
    kept = (F.col("turn") < F.col("whole")) | (_turn(F.col("turn")) <= F.element_at("upto", F.col("turn")))
    return taken.where(kept).select("document.*")


def source_mix(spark: SparkSession, root: str, max_repeats: float = 2.0) -> DataFrame:
    """The documents in a mix that evens out the sources without using any document more than twice."""
    return mix(*plan(read_table(spark, root, "documents"), max_repeats=max_repeats))
