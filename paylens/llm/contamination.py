"""Documents that hold benchmark items, verbatim or paraphrased, by latent semantic retrieval."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.align import common
from paylens.llm.tables import ROW, cut, numbered, without
from paylens.llm.words import MARKS, whole_texts
from paylens.sources.tables import read_table

#: Longer items are compared piece by piece; a passage is two pieces long and they overlap by half.
PIECE = 128
#: Passages are looked up by the rarest words of a piece, so many that a match holds at least this many of them.
SHARED = 3
#: Pieces that share one latent space, which has a dimension for each of them.
GROUP = 256
EXTRA = 10
#: Partial sums that one task adds up.
LANES = 32
COSINE = 0.3
VERBATIM, PARAPHRASE, ANSWER = 0.8, 0.6, 0.8
#: A shorter last sentence, or answer, is checked with the words before it.
SHORTEST_ANSWER = 6
SEED = 3
FOUND = "item_id bigint, whole bigint, piece bigint, cosine double, common double, answer double"


@dataclass
class Piece:
    """Some words of an item; ``whole`` numbers the item, and ``part`` is the piece's share of its words."""

    item: int
    whole: int
    part: float
    words: list[int]
    answer: list[int]


def _words(text: str | None) -> np.ndarray:
    found = [w for _, w, _ in whole_texts(pa.array([text], pa.string()), MARKS)]
    return found[0] if found else np.zeros(0, np.uint64)


def _pieces(benchmark: DataFrame) -> list[Piece]:
    """The items' pieces; the answer is the column of that name, or else the last sentence."""
    found = []
    for whole, row in enumerate(benchmark.collect()):
        values = row.asDict()
        text = values["text"] or ""
        words = _words(text).tolist()
        answer = _words(values.get("answer") or re.split(r"(?<=[.!?\n])\s+", text.strip())[-1]).tolist()
        if len(answer) < SHORTEST_ANSWER:
            answer = words[-SHORTEST_ANSWER:]
        n = -(-len(words) // PIECE)
        cuts = [len(words) * i // n for i in range(n + 1)] if n else [0]
        found += [Piece(values["item_id"], whole, (b - a) / len(words), words[a:b], answer) for a, b in pairwise(cuts)]
    return found


def _frequencies(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many texts each word of the benchmark occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for row, words, _ in whole_texts(batch.column(0), MARKS):
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                hit = vocabulary[at] == words
                once = np.unique(row[hit] * len(vocabulary) + at[hit])
                total += np.bincount(once % len(vocabulary), minlength=len(vocabulary))
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["word", "n"])

    found = texts.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(vocabulary), np.int64)
    total[found["word"].to_numpy()] = found["n"].to_numpy()
    return total


@dataclass
class Lists:
    """Lists of numbers one after the other, each number with a count."""

    begins: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    def of(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all numbers of the lists ``which``: the place in ``which``, the number and its count."""
        low, sizes = self.begins[which], np.diff(self.begins)[which]
        entry = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        return np.repeat(np.arange(len(which)), sizes), self.values[entry], self.counts[entry]


def _lists(owners: np.ndarray, values: np.ndarray, counts: np.ndarray, size: int) -> Lists:
    order = np.argsort(owners, kind="stable")
    return Lists(np.searchsorted(owners[order], np.arange(size + 1)), values[order], counts[order])


def _passages(texts: DataFrame, pieces: list[Piece], vocabulary: np.ndarray, frequencies: np.ndarray) -> DataFrame:
    """(id, group, words): passages that hold enough words of a piece to match it, once for each group of pieces.

    A match has a least number of the piece's words in order, so a passage
    with fewer of them in any order cannot be one; no other is left out.
    """
    length = max(len(p.words) for p in pieces)
    least = np.array([sum(n / len(p.words) < PARAPHRASE for n in range(len(p.words))) for p in pieces])
    shared = np.minimum(SHARED, least)
    owners, held, times, rare = [], [], [], []
    for i, p in enumerate(pieces):
        at, n = np.unique(np.searchsorted(vocabulary, np.array(p.words, np.uint64)), return_counts=True)
        order = np.argsort(frequencies[at], kind="stable")
        at, n = at[order], n[order]
        owners.append(np.full(len(at), i))
        held.append(at)
        times.append(n)
        # All but these words are too few for a match, by the number that it shares of these.
        rare.append(np.cumsum(n) - n < len(p.words) - least[i] + shared[i])
    owner, word, n, some = (np.concatenate(x) for x in (owners, held, times, rare))
    words_of = _lists(owner, word, n, len(pieces))
    pieces_of = _lists(word[some], owner[some], n[some], len(vocabulary))

    def candidates(row: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Where passages begin that can match, each with a group of pieces."""
        at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        hit = np.flatnonzero(vocabulary[at] == words)
        first = np.searchsorted(row, row[hit])
        start = hit - (hit - first) % length
        # Each word lies in the passage that begins with its block and in the one before.
        later = start > first
        known = np.unique(np.concatenate([start, start[later] - length]) * len(vocabulary) + np.concatenate([at[hit], at[hit][later]]))
        start, at = np.divmod(known, len(vocabulary))
        which, piece, n = pieces_of.of(at)
        pairs, of = np.unique(start[which] * len(pieces) + piece, return_inverse=True)
        pairs = pairs[np.bincount(of, n, len(pairs)) >= shared[pairs % len(pieces)]]
        start, piece = np.divmod(pairs, len(pieces))
        which, at, n = words_of.of(piece)
        sought = start[which] * len(vocabulary) + at
        there = known[np.minimum(np.searchsorted(known, sought), len(known) - 1)] == sought if len(known) else sought > 0
        enough = np.bincount(which[there], n[there], len(pairs)) >= least[piece]
        return np.unique(np.stack([start[enough], piece[enough] // GROUP]), axis=1).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, groups, passages = [], [], []
            for row, words, _ in whole_texts(batch.column(1), MARKS):
                for start, group in candidates(row, words).tolist():
                    end = min(start + 2 * length, int(np.searchsorted(row, row[start], "right")))
                    at.append(row[start])
                    groups.append(group)
                    passages.append(words[start:end].view(np.int64))
            if at:
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(at)), pa.array(groups, pa.int64()), pa.array(passages, pa.list_(pa.int64()))], ["id", "group", "words"]
                )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(run, f"id {kind}, group bigint, words array<bigint>")


@dataclass
class Terms:
    """The words of a group of pieces, sorted, and their inverse document frequencies."""

    words: np.ndarray
    weights: np.ndarray

    def matrix(self, passages: list[np.ndarray]) -> np.ndarray:
        """TF-IDF rows of length 1."""
        counts = np.zeros((len(passages), len(self.words)), np.float32)
        for i, p in enumerate(passages):
            at = np.minimum(np.searchsorted(self.words, p), len(self.words) - 1)
            np.add.at(counts[i], at[self.words[at] == p], 1)
        rows = np.log1p(counts) * self.weights
        return rows / np.maximum(np.sqrt((rows * rows).sum(axis=1, keepdims=True)), 1e-9)


def _sum(passages: DataFrame, terms: Terms, product: Callable[[np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """Add up a product of the passages' TF-IDF rows over all tasks, in blocks of 256 of its rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, task = None, TaskContext.get().partitionId()
        for batch in batches:
            words = batch.column(0)
            for i in range(0, len(words), 500):
                rows = product(terms.matrix([w.values.to_numpy().view(np.uint64) for w in words[i : i + 500]]))
                total = rows if total is None else total + rows
        if total is not None:
            blocks = [total[i : i + 256].astype(np.float32).tobytes() for i in range(0, len(total), 256)]
            columns = [pa.array(range(len(blocks)), pa.int64()), pa.array([task] * len(blocks), pa.int64()), pa.array(blocks, pa.binary())]
            yield pa.record_batch(columns, ["block", "lane", "part"])

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(p.as_py(), np.float32).astype(np.float64) for p in parts["part"])
        return pa.table({"block": parts["block"][:1], "lane": parts["lane"][:1], "part": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    schema = "block bigint, lane bigint, part binary"
    sums, lanes = passages.select("words").mapInArrow(partial, schema), passages.rdd.getNumPartitions()
    while lanes > 1:  # no task adds up more than some sums
        sums = sums.withColumn("lane", F.floor(F.col("lane") / LANES)).groupBy("block", "lane").applyInArrow(add, schema)
        lanes = -(-lanes // LANES)
    found = sums.collect()
    joined = b"".join(r.part for r in sorted(found, key=lambda r: r.block))
    return np.frombuffer(joined, np.float32).reshape(shape).astype(np.float64) if joined else np.zeros(shape)


def latent_space(passages: DataFrame, terms: Terms, items: np.ndarray) -> np.ndarray:
    """The leading right singular vectors of the TF-IDF rows of the passages and items, by a randomised SVD.

    One pass multiplies the rows' Gram matrix with random directions, a
    second one finds the singular vectors in the space that they span.
    """
    size = len(terms.words)
    rank = min(len(items) + EXTRA, size)
    random = np.random.default_rng(SEED).normal(size=(size, rank)).astype(np.float32)
    reached = _sum(passages, terms, lambda a: a.T @ (a @ random), (size, rank)) + items.T @ (items @ random)
    basis = np.linalg.qr(reached)[0].astype(np.float32)
    gram = _sum(passages, terms, lambda a: (a @ basis).T @ (a @ basis), (rank, rank)) + (items @ basis).T @ (items @ basis)
    _, vectors = np.linalg.eigh(gram)
    return (basis @ vectors[:, ::-1][:, : len(items)]).astype(np.float32)


def _settle(passages: DataFrame, pieces: list[Piece], terms: Terms, space: np.ndarray, items: np.ndarray, first: int) -> DataFrame:
    """Candidates by cosine in the latent space, settled by common subsequences of words; ``first`` numbers the first piece."""

    def latent(rows: np.ndarray) -> np.ndarray:
        rows = rows @ space
        return rows / np.maximum(np.sqrt((rows * rows).sum(axis=1, keepdims=True)), 1e-9)

    known = latent(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i in range(0, batch.num_rows, 500):
                words = [w.values.to_numpy().view(np.uint64) for w in batch.column(1)[i : i + 500]]
                cosines = latent(terms.matrix(words)) @ known.T
                for p, q in np.argwhere(cosines >= COSINE).tolist():
                    passage, piece = words[p].tolist(), pieces[q]
                    share = len(common(piece.words, passage)) / len(piece.words)
                    if share < PARAPHRASE:
                        continue
                    answer = len(common(piece.answer, passage)) / max(1, len(piece.answer))
                    found.append((i + p, piece.item, piece.whole, first + q, float(cosines[p, q]), share * piece.part, answer))
            if found:
                at, *columns = zip(*found, strict=True)
                yield pa.record_batch([batch.column(0).take(pa.array(at)), *map(pa.array, columns)], ["id", *(c.split()[0] for c in FOUND.split(", "))])

    kind = passages.schema["id"].dataType.simpleString()
    return passages.select("id", "words").mapInArrow(run, f"id {kind}, {FOUND}")


def matches(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a text of ``texts`` (id, text) and an item of ``benchmark`` (item_id, text) that it holds.

    Passages of all texts are searched by cosine in a latent space of TF-IDF
    vectors.  A candidate counts if the item's words occur in the passage in
    the same order, all but a fifth; or all but two fifths, if its answer is
    there too.  Long items are compared in even pieces, whose shares add up.  Returns id, item_id, and the best cosine, common and answer
    shares.  Null and empty texts and items match nothing.  The benchmark is
    held by every task: it is a stated set of queries, not a corpus.
    """
    spark = texts.sparkSession
    schema = f"id {texts.schema['id'].dataType.simpleString()}, item_id bigint, cosine double, common double, answer double"
    pieces = _pieces(benchmark)
    if not pieces:
        return spark.createDataFrame([], schema)
    vocabulary = np.unique(np.array([w for p in pieces for w in p.words], np.uint64))
    counts = _frequencies(texts, vocabulary)
    weights = np.log((texts.count() + 1) / (counts + 1)) + 0.01
    at = [np.unique(np.searchsorted(vocabulary, np.array(p.words, np.uint64))) for p in pieces]
    passages = cut(_passages(texts, pieces, vocabulary, counts))
    found = []
    for group in range(0, len(pieces), GROUP):
        own = pieces[group : group + GROUP]
        used = np.unique(np.concatenate(at[group : group + GROUP]))
        terms = Terms(vocabulary[used], weights[used].astype(np.float32))
        near = passages.where(F.col("group") == group // GROUP)
        items = terms.matrix([np.array(p.words, np.uint64) for p in own])
        found.append(_settle(near, own, terms, latent_space(near, terms, items), items, group))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    best = [F.max(c).alias(c) for c in ("cosine", "common", "answer")]
    pieces_held = every.groupBy("id", "item_id", "whole", "piece").agg(*best)
    held = pieces_held.groupBy("id", "item_id", "whole").agg(F.max("cosine").alias("cosine"), F.sum("common").alias("common"), F.max("answer").alias("answer"))
    # Shares of pieces are rounded before they are added up.
    enough = held.where((F.col("common") >= VERBATIM - 1e-9) | ((F.col("common") >= PARAPHRASE - 1e-9) & (F.col("answer") >= ANSWER)))
    return enough.groupBy("id", "item_id").agg(*best)


def decontaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    rows = numbered(documents)
    return without(rows, matches(rows.select(F.col(ROW).alias("id"), "text"), benchmark).select("id"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Documents and the benchmark items that they hold."""
    documents = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    return matches(documents, read_table(spark, root, "benchmark")).withColumnRenamed("id", "doc_id")
