"""Near-duplicate embeddings: cosine links found by 8-bit tile products and settled in double precision."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.graph import components, forest
from paylens.llm.tables import cut
from paylens.sources.tables import read_table

TILE = 2048
LEVELS = 127
#: Components whose products add up exactly in single precision: 127 * 127 * 1024 < 2**24.
EXACT = 1024
#: Rounding of the double-precision cosine and of the error bound itself.
SLACK = 1e-9


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, however large or small their components are."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers, the scale of each, and the length of what rounding changed."""
    scale = np.abs(unit).max(axis=1) / LEVELS
    whole = np.rint(unit / scale[:, None])
    error = np.sqrt(((unit - whole * scale[:, None]) ** 2).sum(axis=1))
    return whole.astype(np.int8), scale, error


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact integer products of 8-bit rows, by single-precision blocks that cannot round."""
    total = np.zeros((len(left), len(right)))
    for i in range(0, left.shape[1], EXACT):
        total += left[:, i : i + EXACT].astype(np.float32) @ right[:, i : i + EXACT].astype(np.float32).T
    return total


def near(left: np.ndarray, right: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of unit vectors with a cosine of ``least`` or more.

    A product of quantised vectors is off by at most the sum of both errors
    plus their product, so only pairs within that of the threshold are
    computed again in double precision.
    """
    (q, s, e), (r, t, f) = quantise(left), quantise(right)
    rough = _products(q, r) * s[:, None] * t[None, :]
    i, j = np.nonzero(rough + (e[:, None] + f[None, :] + e[:, None] * f[None, :] + SLACK) >= least)
    kept = np.empty(len(i), bool)
    for k in range(0, len(i), 1 << 16):
        kept[k : k + (1 << 16)] = np.einsum("ij,ij->i", left[i[k : k + (1 << 16)]], right[j[k : k + (1 << 16)]]) >= least
    return i[kept], j[kept]


def _compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """For two tiles: links of each vector (rows with b null), and links that connect what is connected."""
    for batch in batches:
        for row in range(batch.num_rows):
            tiles = []
            for column in (1, 2):
                items = batch.column(column)[row].values
                ids, copies, vectors = (items.field(k) for k in range(3))
                flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                tiles.append((ids.to_numpy(), copies.to_numpy(), _unit(flat.reshape(len(ids), -1))))
            (a, m, x), (b, n, y) = tiles
            same = batch.column(0)[row].as_py()
            links, left, right = np.zeros(len(a) + len(b), np.int64), [], []
            for k in range(0, len(a), 512):
                i, j = near(x[k : k + 512], y, least)
                i += k
                if same:
                    i, j = i[i != j], j[i != j]
                links[: len(a)] += np.bincount(i, n[j], len(a)).astype(np.int64)
                if not same:
                    links[len(a) :] += np.bincount(j, m[i], len(b)).astype(np.int64)
                i, j = forest(i, j + (0 if same else len(a)), len(links))
                left.append(i)
                right.append(j)
            ids = np.concatenate([a, b])
            i, j = forest(np.concatenate(left), np.concatenate(right), len(ids))
            some = np.flatnonzero(links)
            out = [np.concatenate([ids[some], ids[i]]), np.concatenate([links[some], np.zeros(len(i), np.int64)])]
            other = pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(ids[j])])
            yield pa.record_batch([pa.array(out[0]), pa.array(out[1]), other], ["a", "n", "b"])


def near_duplicates(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """(id, n_links, component, kept) for each row of ``vectors`` (id bigint, label, embedding array).

    Vectors link if their labels are equal and their cosine is ``least`` or
    more.  n_links counts the other vectors linked directly, component is the
    smallest id reachable, and kept tells whether that is the row's own.
    Vectors with a null label, null or non-finite components, no length, or a
    length of zero link with nothing; so do vectors of different dimension.
    Equal vectors are compared once and counted as often as they occur.
    """
    vectors = vectors.select("id", "label", F.col("embedding").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(
        F.col("label").isNotNull() & F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0), F.lit(False)
    )
    alone = vectors.where(~usable).select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component"))
    vectors = vectors.where(usable)
    kinds = cut(vectors.groupBy("label", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    group = ["label", F.size("v").alias("dimension")]
    sizes = kinds.groupBy(*group).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tiles = (
        kinds.select(*group, F.struct("id", "copies", "v").alias("item"))
        .join(sizes, ["label", "dimension"])
        .groupBy("label", "dimension", "tiles", F.pmod(F.xxhash64("item.id"), "tiles").cast("int").alias("tile"))
        .agg(F.collect_list("item").alias("items"))
    )
    tiles = cut(tiles)
    key = ["label", "dimension", "i", "j"]
    # Each pair of tiles is a row of its own, so a label with many vectors spreads over all tasks.
    left = tiles.select("label", "dimension", F.col("tile").alias("i"), F.explode(F.sequence("tile", F.col("tiles") - 1)).alias("j"), F.col("items").alias("x"))
    right = tiles.select("label", "dimension", F.explode(F.sequence(F.lit(0), "tile")).alias("i"), F.col("tile").alias("j"), F.col("items").alias("y"))
    pairs = left.join(right, key).select((F.col("i") == F.col("j")).alias("same"), "x", "y")
    found = cut(pairs.mapInArrow(lambda batches: _compare(batches, least), "a bigint, n bigint, b bigint"))
    counts = found.where("b is null").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    reached = components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "id")
    classes = (
        kinds.join(counts, "id", "left")
        .join(reached, "id", "left")
        .select(
            F.col("label").alias("l"),
            F.col("v").alias("w"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    joined = vectors.join(classes, (F.col("label") == F.col("l")) & (F.col("v") == F.col("w")))
    return joined.select("id", "n_links", "component").union(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component")))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links, group and representative of every stored embedding, compared within its label."""
    found = near_duplicates(read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), "label", "embedding"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")
