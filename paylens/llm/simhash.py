"""Near-duplicate texts by SimHash fingerprints, compared exactly tile by tile."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.graph import components, forest
from paylens.llm.tables import cut
from paylens.llm.words import slices
from paylens.sources.tables import read_table

SEED = 42
LANES = np.uint64(0x0101010101010101)
PARTS = 4
TILE = 4096


def _bit_counts(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """How many of the hashes from each beginning to the next have each bit set, lowest bit first."""
    blocks = np.unique(np.concatenate([begins, np.arange(0, len(hashes), 255)]))
    # Eight sums of one byte each run side by side in a 64-bit word; 255 hashes cannot overflow them.
    counts = np.empty((len(blocks), 8, 8), np.uint8)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, blocks)
        counts[:, :, bit] = lanes.view(np.uint8).reshape(-1, 8)
    return np.add.reduceat(counts.reshape(-1, 64), np.searchsorted(blocks, begins), axis=0, dtype=np.int64)


def _fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    """The fingerprint of each text, as signed 64-bit integers; 0 for a text without words."""
    ones, total = np.zeros((len(texts), 64), np.int64), np.zeros(len(texts), np.int64)
    kept: list[bytes] = []
    for part in slices(texts):
        words = [w for w in bytes(part.text).split()] if len(part.rows) == 1 else None
        if words is None:
            raw = part.text.tobytes()
            words = [raw[a:b] for a, b in zip(part.start.tolist(), part.end.tolist(), strict=True)]
        row = part.row
        if not part.first:  # shingles that begin in the part before
            words, row = kept + words, np.concatenate([np.full(len(kept), part.rows[0]), row])
        if not part.last:
            kept = words[-(width - 1) :] if width > 1 else []
        if not words:
            continue
        joined = zip(*(words[i:] for i in range(width)), strict=False)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, joined), repeat(SEED)), np.uint64)
        whole = row[: len(hashes)] == row[width - 1 :]
        hashes, at = hashes[whole], row[: len(hashes)][whole]
        if len(at):
            begins = np.flatnonzero(np.diff(at, prepend=-1))
            ones[at[begins]] += _bit_counts(hashes, begins)
            total[at[begins]] += np.diff(begins, append=len(at))
        counts = np.bincount(row, minlength=len(texts))
        for short in np.flatnonzero((counts > 0) & (counts < width) & (total == 0)):
            if short != part.rows[-1] or part.last:
                i = int(np.searchsorted(row, short))
                h = xxhash.xxh64_intdigest(b" ".join(words[i : i + counts[short]]), SEED)
                ones[short], total[short] = (h >> np.arange(64, dtype=np.uint64)) & np.uint64(1), 1
    bits = np.packbits(ones * 2 > total[:, None], axis=1, bitorder="little")
    return bits.view("<i8").ravel()


def fingerprints(texts: DataFrame, width: int = 3) -> DataFrame:
    """(id, fingerprint) for each row of ``texts`` (id, text), from its shingles of ``width`` words.

    A bit is 1 if it is set in over half of the shingles' XXH64 hashes (seed
    42), repeats included.  A shorter text is one shingle; null, empty and
    blank texts have fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(_fingerprints(batch.column(1), width))], ["id", "fingerprint"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(run, f"id {kind}, fingerprint bigint")


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links between the owners of two tiles' fingerprints, at most one for each owner and pair of tiles."""
    for batch in batches:
        found: list[np.ndarray] = []
        for row in range(batch.num_rows):
            (fa, oa), (fb, ob) = (
                [batch.column(c)[row].values.field(k).to_numpy(zero_copy_only=False) for k in (0, 1)] for c in (0, 1)
            )
            left, right = [], []
            step = max(1, (1 << 20) // max(1, len(fb)))
            for i in range(0, len(fa), step):
                near = np.bitwise_count((fa[i : i + step, None] ^ fb[None, :]).view(np.uint64)) <= radius
                x, y = np.nonzero(near)
                if len(x) > len(fa) + len(fb):
                    x, y = forest(x + i, y + len(fa), len(fa) + len(fb))
                else:
                    x, y = x + i, y + len(fa)
                left.append(x)
                right.append(y)
            owners = np.concatenate([oa, ob])
            x, y = np.concatenate(left), np.concatenate(right)
            same = owners[x] != owners[y]
            x, y = x[same], y[same]
            if len(x):
                nodes, inverse = np.unique(np.concatenate([owners[x], owners[y]]), return_inverse=True)
                a, b = forest(inverse[: len(x)], inverse[len(x) :], len(nodes))
                found.append(np.stack([nodes[a], nodes[b]]))
        if found:
            a, b = np.concatenate(found, axis=1)
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])


def near_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """(fingerprint, component) for each distinct fingerprint of ``prints`` (id, fingerprint).

    Fingerprints link at ``radius`` or fewer differing bits; component is the
    smallest id reachable.  The comparison is exact.  Distinct fingerprints
    lie in tiles by the population counts of their four quarters.  Those
    counts differ by no more than the bits do, so pairs of tiles whose counts
    differ by more than the radius are never formed.
    """
    quarter = [F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(0xFFFF << 16 * i if i < 3 else -(1 << 48)))) for i in range(PARTS)]
    cell = sum((q.cast("int") * 17**i for i, q in enumerate(quarter)), F.lit(0))
    owners = cut(prints.groupBy("fingerprint").agg(F.min("id").alias("owner")).withColumn("cell", cell))
    sizes = owners.groupBy("cell").agg(F.count("*").alias("n"))
    part = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("n") / TILE)).cast("int")
    tiles = cut(
        owners.join(sizes, "cell")
        .groupBy("cell", part.alias("part"))
        .agg(F.collect_list(F.struct("fingerprint", "owner")).alias("tile"))
    )
    near = [d for d in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, d)) <= radius and d >= (0,) * PARTS]
    quarters = [F.floor(F.col("cell") / 17**i) % 17 for i in range(PARTS)]
    steps = F.array(*(
        F.when(
            F.lit(True) if not any(d) else F.expr(" and ".join(f"floor(cell / {17**i}) % 17 + {s} between 0 and 16" for i, s in enumerate(d))),
            F.col("cell") + sum(s * 17**i for i, s in enumerate(d)),
        )
        for d in near
    ))
    left = tiles.select(F.col("cell").alias("from"), F.col("part").alias("from_part"), F.col("tile").alias("x"), F.explode(steps).alias("cell"))
    pairs = left.where("cell is not null").join(tiles, "cell").where("from != cell or from_part <= part").select("x", F.col("tile").alias("y"))
    links = pairs.mapInArrow(lambda batches: _links(batches, radius), "a bigint, b bigint")
    found = components(links)
    return owners.join(found, owners["owner"] == found["node"], "left").select(
        "fingerprint", F.coalesce("component", "owner").alias("component")
    )


def near_duplicates(texts: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """(id, fingerprint, component) for each row of ``texts`` (id bigint, text).

    component is the smallest id reachable by links between fingerprints that
    differ in ``radius`` bits at most, the row's own included.  Equal
    fingerprints are compared once, whatever the number of rows that share
    them.  Rows with a null id keep a fingerprint and take part in no link
    but by it.  An empty table gives an empty result.
    """
    prints = cut(fingerprints(texts, width))
    return prints.join(near_fingerprints(prints, radius), "fingerprint").select("id", "fingerprint", "component")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents: fingerprint as 16 hex digits, and the smallest doc_id of the group."""
    documents = read_table(spark, root, "documents")
    found = near_duplicates(documents.select(F.col("doc_id").alias("id"), "text"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
