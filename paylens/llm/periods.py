"""Stretches of words that repeat with a period, and texts with the repeats taken out.

If a stretch of words repeats after ``p`` words, the text holds it twice, ``p``
words apart.  Such a pair that can grow neither to the left nor to the right,
and whose distance is no more than its length, is a run: it needs no further
extension.  The pairs come from the tree of common prefixes of a text's
suffixes, taken from the bottom up: where lists of positions meet, the prefix
ends, and positions with different words to their left cannot grow that way.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.words import AS_WRITTEN, FACTOR, WHITE, whole_texts

#: Words in the shortest run.  One of two periods or more repeats half of that.
LEAST = 12
HALF = LEAST // 2

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
RUNS_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _repeated(words: np.ndarray) -> np.ndarray:
    """Positions from which on ``HALF`` words stand elsewhere too."""
    if len(words) < LEAST:
        return np.zeros(0, np.int64)
    ends = len(words) - HALF + 1
    grams = words[:ends].copy()
    for i in range(1, HALF):
        grams *= np.uint64(FACTOR)
        grams += words[i : ends + i]
    ordered = np.sort(grams)
    twice = np.append(ordered[1:][ordered[1:] == ordered[:-1]], ordered[-1:])
    return np.flatnonzero(twice[np.searchsorted(twice[:-1], grams)] == grams) if len(twice) > 1 else np.zeros(0, np.int64)


def _starts(*keys: np.ndarray) -> np.ndarray:
    """For each place in sorted columns, the first place with the same values."""
    first = np.append(True, np.logical_or.reduce([k[1:] != k[:-1] for k in keys]))
    return np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))


def _suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and how many words each shares with the next one.

    Only positions whose first ``HALF`` words stand elsewhere too are
    listed.  Suffixes are ranked by their first words, twice as many in each
    turn, until all ranks differ.
    """
    n, reach = len(words), HALF
    padded = np.append(words, np.zeros(HALF, np.uint64))
    keys = [padded[i : n + i] for i in range(HALF)]
    order = np.lexsort(keys[::-1])
    group = _starts(*(k[order] for k in keys))
    rank = np.full(n + 1, -1)
    rank[order] = group
    several = np.bincount(group, minlength=n)[group] > 1
    order, group = order[several], group[several]
    levels = [(reach, rank.copy())]
    while len(order):
        follow = rank[np.minimum(order + reach, n)]
        turn = np.lexsort((follow, group))
        order, group, follow = order[turn], group[turn], follow[turn]
        group = group + _starts(group, follow) - _starts(group)
        rank[order] = group
        if (group[1:] != group[:-1]).all():
            break
        reach *= 2
        levels.append((reach, rank.copy()))
    a, b = order[:-1], order[1:]
    shared = np.zeros(len(a), np.int64)
    for reach, ranks in reversed(levels):
        shared += np.where(ranks[np.minimum(a + shared, n)] == ranks[np.minimum(b + shared, n)], reach, 0)
    for _ in range(HALF - 1):
        shared += (shared >= HALF) & (padded[np.minimum(a + shared, n)] == padded[np.minimum(b + shared, n)])
    return order, np.append(shared, 0)


def _meet(a: list[int], b: list[int], depth: int, left: list[int], found: dict[tuple[int, int], int]) -> list[int]:
    """Join two ordered lists of positions whose suffixes share ``depth`` words, no more, and note the runs between them.

    Both ends of a run's pair are neighbours among all places of what they
    share: were there one between them, the run would have a smaller period.
    """
    few, many = (a, b) if len(a) < len(b) else (b, a)
    for x in few:
        k = bisect(many, x)
        for y in many[max(0, k - 1) : k + 1]:
            period = abs(x - y)
            if period <= depth and period + depth >= LEAST and left[x] != left[y]:
                run = min(x, y), period + depth
                found[run] = min(period, found.get(run, period))
    if len(few) < 8:
        for x in few:
            insort(many, x)
    else:
        many += few
        many.sort()
    return many


def find_runs(words: np.ndarray) -> dict[tuple[int, int], int]:
    """The smallest period of each run, by its start and length, in word hashes of which some ``HALF`` recur."""
    found: dict[tuple[int, int], int] = {}
    order, shared = _suffixes(words)
    left = [-1, *words.tolist()]
    waiting: list[tuple[int, list[int]]] = []
    for position, depth in zip(order.tolist(), shared.tolist(), strict=True):
        held = [position]
        while waiting and waiting[-1][0] >= depth:
            level, others = waiting.pop()
            held = _meet(others, held, level, left, found)
        if depth >= HALF:
            waiting.append((depth, held))
    return found


def _collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> tuple[int, bytes]:
    """Number of words, and the words that no run repeats, joined by one space."""
    words = text.split()
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return len(words), b" ".join(compress(words, kept) if runs else words)


def collapse(texts: DataFrame) -> DataFrame:
    """(id, n_words, runs, collapsed) for each row of ``texts`` (id, text).

    runs are the stretches of at least 12 words and two periods that no
    neighbouring word continues, by start (words count from 0) and period,
    each with its smallest period.  collapsed is the text with only the first
    period of every run, its words joined by one space.  Words part at white
    space and keep their case.  Null, empty and blank texts have no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs: list[list[tuple[int, int, int]]] = [[] for _ in range(batch.num_rows)]
            for row, hashes, _ in whole_texts(batch.column(1), WHITE, AS_WRITTEN):
                words = hashes ^ (row.astype(np.uint64) * np.uint64(FACTOR))  # those of different texts are never equal
                chosen = np.isin(row, row[_repeated(words)])
                row = row[chosen]
                for (start, length), period in find_runs(words[chosen]).items() if len(row) else ():
                    runs[row[start]].append((start - int(np.searchsorted(row, row[start])), length, period))
            for found in runs:
                found.sort(key=lambda r: (r[0], r[2]))
            texts = (x.as_buffer().to_pybytes() if x.is_valid else b"" for x in batch.column(1))
            counts, collapsed = zip(*map(_collapsed, texts, runs), strict=True) if runs else ((), ())
            items = pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in found] for found in runs], RUNS_ARROW)
            yield pa.record_batch(
                [batch.column(0), pa.array(counts, pa.int64()), items, pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["id", "n_words", "runs", "collapsed"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", F.col("text").cast("binary")).mapInArrow(run, f"id {kind}, n_words bigint, runs {RUNS}, collapsed string")


def digests(collapsed: DataFrame) -> DataFrame:
    """One row per text of ``collapse``: number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_sort("runs", lambda a, b: F.coalesce(F.nullif(b["length"] - a["length"], F.lit(0)), F.nullif(a["start"] - b["start"], F.lit(0)), a["period"] - b["period"]).cast("int"))[0]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapsed.withColumn("longest", F.when(F.size("runs") > 0, longest)).select(
        "id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
