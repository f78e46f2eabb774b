"""Shards of near-equal size, cut by a k-d tree over document metadata."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.tables import cut
from paylens.sources.tables import read_table

#: Copies of one text stay together unless they hold more than this share of a shard.
WHOLE_SHARE = 0.05
#: A unit's place on an axis: its metadata, then its text's hash, then its part of a large group of copies.
AXIS_BITS, HASH_BITS, PART_BITS = 20, 28, 12
DIGIT_BITS = 12
ROWS_PER_BLOCK = 10_000


def _number(column: str, kind: str) -> Column:
    """An order-preserving number for a value; text goes by its first six bytes."""
    if kind == "string":
        return F.conv(F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 6)), 12, "0"), 16, 10).cast("double")
    return F.col(column).cast("double")


def _medians(units: DataFrame) -> DataFrame:
    """For each node (lo, hi) with more than one shard: the axis to cut and the first place right of the cut.

    The axis is the one along which the node is widest.  Its weighted median
    is found digit by digit, from counts of bytes for each value of a digit,
    so no node's rows meet in one task.  There are fewer nodes than shards,
    and their few numbers are sent to every task.
    """
    axes = len(units.schema["axes"].dataType.fields)
    width = [F.max(f"axes._{i}") - F.min(f"axes._{i}") for i in range(axes)]
    nodes = units.where("hi - lo > 1").groupBy("lo", "hi").agg(F.sum("weight").alias("total"), F.array(*width).alias("width"))
    axis = F.array_position("width", F.array_max("width")).cast("int") - 1
    goal = F.greatest(F.lit(1), F.floor(F.col("total") * F.floor((F.col("hi") - F.col("lo")) / 2) / (F.col("hi") - F.col("lo"))))
    state = nodes.select("lo", axis.alias("axis"), goal.cast("bigint").alias("goal"), F.lit(0).cast("bigint").alias("place"), F.lit(0).cast("bigint").alias("below"))
    held = ["lo", "axis", "goal", "below"]
    for shift in range(AXIS_BITS + HASH_BITS + PART_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        place = _place(axes)
        digits = (
            units.select("lo", "weight", "axes").join(F.broadcast(state), "lo")
            .where(F.shiftright(place, shift + DIGIT_BITS) == F.col("place"))
            .groupBy(*held, F.shiftright(place, shift).alias("place")).agg(F.sum("weight").alias("weight"))
        )
        upto = F.col("below") + F.sum("weight").over(Window.partitionBy("lo").orderBy("place"))
        state = (
            digits.withColumn("upto", upto)
            .where("upto >= goal and upto - weight < goal")
            .select("lo", "axis", "goal", "place", (F.col("upto") - F.col("weight")).alias("below"), "weight")
        )
        if shift:
            state = state.drop("weight")
    after = F.col("below") + F.col("weight") - F.col("goal") <= F.col("goal") - F.col("below")
    return state.select("lo", "axis", (F.col("place") + after.cast("bigint")).alias("right"))


def _place(axes: int) -> Column:
    return F.element_at(F.array(*(F.col(f"axes._{i}") for i in range(axes))), F.col("axis") + 1)


def shard(documents: DataFrame, shards: int, dimensions: list[str]) -> DataFrame:
    """Assign each row of ``documents`` (doc_id, text, and the metadata columns named) to a shard.

    Returns doc_id, size (bytes of the text, plus one), text_crc32, shard and
    slot, which numbers the rows of a shard from 0 without gaps.  The tree is
    cut at weighted medians along its nodes' widest dimension until each leaf
    is one shard of the target size, total / shards.  Copies of a text take
    one place in the tree, that of their least metadata; only groups of
    copies larger than a twentieth of a shard can be divided.  Null text is
    empty, and null metadata comes first.  With fewer texts than shards some
    shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    sized = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
        F.struct(*(_number(c, documents.schema[c].dataType.simpleString()).alias(f"_{i}") for i, c in enumerate(dimensions))).alias("axes"),
        F.monotonically_increasing_id().alias("at"),
    )
    sized = cut(sized)
    axes = range(len(dimensions))
    found = sized.agg(F.sum("size"), F.count("*"), *(f(f"axes._{i}") for i in axes for f in (F.min, F.max))).first()
    whole = max(1, int((found[0] or 0) / shards * WHOLE_SHARE))
    # At most 20 groups a shard are as large as this.
    large = sized.groupBy("key").agg(F.sum("size").alias("of")).where(F.col("of") > whole)
    part = F.when(F.col("of").isNotNull(), F.pmod(F.xxhash64("at"), F.ceil(F.col("of") / whole)))
    sized = sized.join(F.broadcast(large), "key", "left").withColumn("part", F.coalesce(part, F.lit(0)).cast("bigint")).drop("of")

    def axis(i: int) -> Column:
        low, high = found[2 + 2 * i], found[3 + 2 * i]
        share = (F.min(f"axes._{i}") - F.lit(low)) / F.lit((high - low) or 1.0) if low is not None else F.lit(0.0)
        steps = F.floor(F.coalesce(share, F.lit(0.0)) * ((1 << AXIS_BITS) - 1))
        unit = F.shiftrightunsigned("key", 64 - HASH_BITS) * (1 << PART_BITS) + F.col("part") % (1 << PART_BITS)
        return steps.cast("bigint") * (1 << HASH_BITS + PART_BITS) + unit

    units = sized.groupBy("key", "part").agg(F.sum("size").alias("weight"), F.struct(*(axis(i).alias(f"_{i}") for i in axes)).alias("axes"))
    units = cut(units.withColumns({"lo": F.lit(0), "hi": F.lit(shards)}))
    for _ in range(ceil(log2(shards))):
        middle = F.col("lo") + F.floor((F.col("hi") - F.col("lo")) / 2).cast("int")
        right = F.coalesce(_place(len(dimensions)) >= F.col("right"), F.lit(False))
        units = units.join(F.broadcast(_medians(units)), "lo", "left").select(
            "key", "part", "weight", "axes",
            F.when(right, middle).otherwise(F.col("lo")).alias("lo"),
            F.when(F.col("right").isNotNull() & ~right, middle).otherwise(F.col("hi")).alias("hi"),
        )
        units = cut(units)
    placed = sized.join(units.select("key", "part", F.col("lo").alias("shard")), ["key", "part"])
    return _numbered(placed, ceil(found[1] / ROWS_PER_BLOCK) or 1).select("doc_id", "size", "text_crc32", "shard", "slot")


def _numbered(placed: DataFrame, blocks: int) -> DataFrame:
    """Number the rows of each shard: within blocks of bounded size, each starting where the one before ends."""
    placed = cut(placed.withColumn("block", F.pmod(F.xxhash64("at"), F.lit(blocks))))
    sizes = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("at")) - 1
    starts = sizes.select("shard", "block", before.alias("start"))
    return placed.withColumn("place", place).join(starts, ["shard", "block"]).withColumn("slot", F.col("start") + F.col("place"))


def document_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Every document in one of eight shards of near-equal bytes."""
    return shards_of(read_table(spark, root, "documents"), shards)


def shards_of(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Shards of a table like ``documents``, cut by length, source and language."""
    found = shard(documents.select("doc_id", "text", "n_chars", "source", "lang"), shards, ["n_chars", "source", "lang"])
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
