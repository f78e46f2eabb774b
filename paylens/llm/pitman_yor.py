"""Language-model scores of texts by a hierarchical Pitman-Yor model over bytes.

A text is its words, joined by one space, and an end symbol.  Each byte is
predicted from the five before it.  Every context is a restaurant whose
customers are the symbols seen after it and whose tables are customers of the
context shorter by one byte, its parent.  The seating is sampled by Gibbs
sweeps and the predictive probabilities are averaged over the samples.

Every context of the training texts has its restaurant, so the model grows
with them.  The common ones are fitted together and sent to every task.  The
others are fitted in groups, each with all restaurants below the same rare
context, and their probabilities stay a table that is joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.tables import cut
from paylens.llm.words import Slice, slices
from paylens.sources.tables import read_table

ORDER = 5
END = 255
#: Contexts with this share of all symbols, at most 1,048,576 of each length, are sent to every task.
CONTEXT_SHARE = 2.0**-20
#: Symbols in rare contexts that are fitted together, about.
RARE_CELLS = 200_000
STRENGTH = 1.0
SEED = 1
SWEEPS, BURN_IN = 10, 4
#: Words with this share of all tokens, at most 1,048,576 of them, are sent to every task; the others are joined.
COMMON_SHARE = 2.0**-20
#: Distinct counts that a task holds before it passes them on.
HELD = 2_000_000
#: Bytes of text that are worked on at once, each with some 100 bytes of arrays.
AT_ONCE = 1 << 20
CACHE_BITS = 20


# --- reading -----------------------------------------------------------------------------------


def _stream(part: Slice, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of a slice, which of them are to be predicted, and where each row begins.

    Each row starts with five symbols of context: ends, or ``before`` if the
    slice continues a text.
    """
    size = part.end - part.start
    words = np.bincount(part.row - part.rows[0], minlength=len(part.rows)) if len(part.row) else np.zeros(len(part.rows), int)
    length = np.bincount(part.row - part.rows[0], size + 1, len(part.rows)).astype(np.int64) if len(part.row) else words
    length = ORDER + np.where(words > 0, length, 1)
    begins = np.cumsum(length) - length
    symbols = np.full(int(length.sum()), 32, np.uint8)
    inner = np.cumsum(size) - size
    place = np.arange(int(size.sum())) + np.repeat(np.arange(len(size)), size)  # one separator after each word
    # Rows without words put an end among the words of the others, and every row its context.
    shift = begins + ORDER - np.concatenate([[0], np.cumsum(np.where(words > 0, length - ORDER, 0))[:-1]])
    place += np.repeat(shift[part.row - part.rows[0]], size)
    symbols[place] = part.text[np.arange(len(place)) - np.repeat(inner, size) + np.repeat(part.start, size)]
    predicted = np.ones(len(symbols), bool)
    for i in range(ORDER):
        symbols[begins + i] = END
        predicted[begins + i] = False
    if not part.first:
        symbols[:ORDER] = before
    symbols[begins + length - 1] = END
    if not part.last:
        symbols[-1] = 32
    return symbols, predicted, begins


def _keys(symbols: np.ndarray) -> np.ndarray:
    """Each symbol in the lowest byte, and the ones before it above."""
    key = symbols.astype(np.uint64)
    for back in range(1, ORDER + 1):
        key[back:] |= symbols[:-back].astype(np.uint64) << np.uint64(8 * back)
    return key


def _merge(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sum (key, counts) pairs by key."""
    keys = np.concatenate([k for k, _ in found])
    order = np.argsort(keys)
    keys, counts = keys[order], np.concatenate([c for _, c in found])[order]
    if not len(keys):
        return keys, counts
    begins = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[begins], np.add.reduceat(counts, begins, axis=0)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of byte contexts with their symbol, and of words, in all texts and in training texts."""
    grams: list[tuple[np.ndarray, np.ndarray]] = []
    words: list[tuple[np.ndarray, np.ndarray]] = []

    def rows(found: list, word: bool) -> Iterator[pa.RecordBatch]:
        if found:
            keys, counts = _merge(found)
            for i in range(0, len(keys), 100_000):
                k, c = keys[i : i + 100_000].view(np.int64), counts[i : i + 100_000]
                columns = [pa.array(np.full(len(k), word)), pa.array(k), pa.array(c[:, 0]), pa.array(c[:, 1])]
                yield pa.record_batch(columns, ["word", "key", "n", "trained"])
            found.clear()

    for batch in batches:
        train = batch.column(1).to_numpy(zero_copy_only=False)
        before = np.full(ORDER, END, np.uint8)
        for part in slices(batch.column(0), AT_ONCE):
            keys, all_of = np.unique(part.hashes(), return_counts=True)
            mine, own = np.unique(part.hashes()[train[part.row]], return_counts=True)
            trained = np.zeros(len(keys), np.int64)
            trained[np.searchsorted(keys, mine)] = own
            words.append((keys, np.stack([all_of, trained], axis=1)))
            symbols, predicted, begins = _stream(part, before)
            before = symbols[-ORDER:]
            row = np.repeat(part.rows, np.diff(begins, append=len(symbols)))
            marked = _keys(symbols) << np.uint64(1) | train[row]
            marked, n = np.unique(marked[predicted], return_counts=True)
            grams.append((marked >> np.uint64(1), np.stack([n, n * (marked & np.uint64(1)).astype(np.int64)], axis=1)))
            for found, word in ((grams, False), (words, True)):
                if sum(len(k) for k, _ in found) > HELD:
                    found[:] = [_merge(found)]
                    if len(found[0][0]) > HELD // 2:
                        yield from rows(found, word)
    yield from rows(grams, False)
    yield from rows(words, True)


# --- the model ---------------------------------------------------------------------------------


@dataclass
class Level:
    """Restaurants of one context length: sorted contexts, their sorted dishes, and the averaged seating and tables."""

    contexts: np.ndarray
    cells: np.ndarray
    seated: np.ndarray
    passed: np.ndarray
    tables: np.ndarray


def _find(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(known):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return at, known[at] == keys


def _tables(rng: np.random.Generator, customers: np.ndarray, opening: np.ndarray, discount: float) -> np.ndarray:
    """How many tables the customers of each dish take, seated in turn.

    ``opening`` is the weight of a new table.  The first 16 customers sit down
    one by one, the others in blocks of a quarter of those who sit.
    """
    tables = (customers > 0).astype(np.float64)
    for seated in range(1, 16):
        left = np.flatnonzero(customers > seated)
        weight = opening[left]
        new = rng.random(len(left)) * (seated - discount * tables[left] + weight) < weight
        tables[left[new]] += 1
    seated = 16
    left = np.flatnonzero(customers > seated)
    while len(left):
        block = np.minimum(customers[left] - seated, seated // 4)
        old = seated - discount * tables[left]
        mean = opening[left] * np.log1p(block / (old + opening[left]))
        tables[left] += np.minimum(rng.poisson(mean), block)
        seated += seated // 4
        left = left[customers[left] > seated]
    return tables


def _seat(counts: list[tuple[np.ndarray, np.ndarray]], outside: list[np.ndarray], absent: list[np.ndarray] | None = None) -> list[Level]:
    """Seat the customers.

    ``counts`` has for each context length the sorted (context, symbol) cells
    and how often they occur.  ``outside`` has the chance of a cell's symbol
    in its parent if that is not among these restaurants, or else NaN.
    ``absent`` customers sit in restaurants elsewhere.
    """
    rng = np.random.default_rng(SEED)
    levels, direct, home, inner, up, discounts = [], [], [], [], [], []
    for n, (cells, total) in enumerate(counts):
        contexts, of = np.unique(cells >> np.uint64(8), return_inverse=True)
        levels.append(Level(contexts, cells, np.zeros(len(cells)), np.zeros(len(contexts)), np.zeros(len(cells))))
        direct.append(total - absent[n] if absent else total.astype(np.float64))
        home.append(of)
        inner.append(np.isnan(outside[n]))
        up.append(np.searchsorted(counts[n - 1][0], cells[inner[n]] & np.uint64((1 << 8 * n) - 1)))
        if n:  # who has a restaurant of their own does not go to its parent
            direct[n - 1] -= np.bincount(up[n], total[inner[n]], len(direct[n - 1]))
        ones, twos = (total == 1).sum(), (total == 2).sum()
        discounts.append(min(0.9, max(0.3, ones / max(1, ones + 2 * twos))))
    chance = [np.full(len(c), 1 / 256) for c, _ in counts]
    held = [np.bincount(h, minlength=len(x.contexts)).astype(np.float64) for h, x in zip(home, levels, strict=True)]

    def above(n: int) -> np.ndarray:
        found = outside[n].copy()
        found[inner[n]] = chance[n - 1][up[n]]
        return found

    for sweep in range(SWEEPS):
        customers = [d.copy() for d in direct]
        tables = [np.zeros(0)] * len(levels)
        for n in range(len(levels) - 1, -1, -1):
            opening = (STRENGTH + discounts[n] * held[n][home[n]]) * above(n)
            tables[n] = _tables(rng, customers[n], opening, discounts[n])
            held[n] = np.bincount(home[n], tables[n], len(levels[n].contexts))
            if n:
                customers[n - 1] += np.bincount(up[n], tables[n][inner[n]], len(customers[n - 1]))
        for n, level in enumerate(levels):
            all_of = STRENGTH + np.bincount(home[n], customers[n], len(level.contexts))
            seated = (customers[n] - discounts[n] * tables[n]) / all_of[home[n]]
            passed = (STRENGTH + discounts[n] * held[n]) / all_of
            chance[n] = seated + passed[home[n]] * above(n)
            if sweep >= BURN_IN:
                level.seated += seated / (SWEEPS - BURN_IN)
                level.passed += passed / (SWEEPS - BURN_IN)
                level.tables += tables[n] / (SWEEPS - BURN_IN)
    return levels


def chances(levels: list[Level], keys: np.ndarray, chance: np.ndarray | float = 1 / 256) -> tuple[np.ndarray, np.ndarray]:
    """The averaged probability of each key's symbol in its context, and how many of the context's restaurants are known.

    ``chance`` is what the symbol has outside of these restaurants.
    """
    chance, depth = np.broadcast_to(chance, len(keys)), np.zeros(len(keys), np.int64)
    for n, level in enumerate(levels):
        cells = keys & np.uint64((1 << 8 * (n + 1)) - 1)
        at, opened = _find(level.contexts, cells >> np.uint64(8))
        depth += opened
        if len(level.contexts):
            place, known = _find(level.cells, cells)
            chance = np.where(opened, np.where(known, level.seated[place], 0) + level.passed[at] * chance, chance)
    return chance, depth


def _rare(batches: Iterator[pa.RecordBatch], levels: list[Level], groups: int) -> Iterator[pa.RecordBatch]:
    """The keys in rare contexts; those below the same shortest rare context are in the same group."""
    for batch in batches:
        keys = batch.column(0).to_numpy().view(np.uint64)
        depth = chances(levels, keys)[1]
        some = np.flatnonzero(depth <= ORDER)
        bits = (8 * depth[some]).astype(np.uint64)
        top = (keys[some] >> np.uint64(8)) & ((np.uint64(1) << bits) - np.uint64(1)) | np.uint64(1) << bits
        group = (top * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(groups)
        yield pa.record_batch([pa.array(group.astype(np.int64)), *(c.take(pa.array(some)) for c in batch.columns)], ["group", "key", "trained"])


def _seat_rare(found: pa.Table, levels: list[Level], up: bool) -> pa.Table:
    """Seat a group of rare contexts below the common ones.

    Returns the log10 probability of each key; or with ``up``, for the cells
    of common restaurants, how many of their customers sit in this group
    without a table of their own.
    """
    order = np.argsort(found["key"].to_numpy())
    keys, trained = found["key"].to_numpy()[order].view(np.uint64), found["trained"].to_numpy()[order]
    depth = chances(levels, keys)[1]
    counts, outside = [], []
    for n in range(ORDER + 1):
        below = depth <= n
        cells, first, of = np.unique(keys[below] & np.uint64((1 << 8 * (n + 1)) - 1), return_index=True, return_inverse=True)
        counts.append((cells, np.bincount(of, trained[below], len(cells)).astype(np.int64)))
        outside.append(np.where(depth[below][first] == n, chances(levels, cells)[0], np.nan))
    seated = _seat(counts, outside)
    if not up:
        own = np.log10(chances(seated, keys, chances(levels, keys)[0])[0])
        return pa.table({"length": pa.array(np.full(len(keys), ORDER)), "key": pa.array(keys.view(np.int64)), "value": pa.array(own)})
    rows = []
    for n in range(1, ORDER + 1):
        top = ~np.isnan(outside[n])
        parent = (counts[n][0][top] & np.uint64((1 << 8 * n) - 1)).view(np.int64)
        rows.append((np.full(len(parent), n - 1), parent, (counts[n][1] - seated[n].tables)[top]))
    return pa.table([pa.array(np.concatenate(c)) for c in zip(*rows, strict=True)], ["length", "key", "value"])


def fit(grams: DataFrame) -> tuple[list[Level], DataFrame]:
    """Fit the model to ``grams`` (key, n, trained): counts of symbols with the five before them.

    Returns the restaurants of the common contexts, whose share bounds their
    number whatever the corpus, and the log10 probabilities (key, value) of
    all other keys.  The common ones are seated twice: the second time,
    rare restaurants send them only their tables.
    """
    total = grams.agg(F.sum("n")).first()[0] or 0
    counts = []
    for n in range(ORDER + 1):
        key = F.col("key").bitwiseAND((1 << 8 * (n + 1)) - 1)
        cells = grams.groupBy(key.alias("key")).agg(F.sum("n").alias("n"), F.sum("trained").alias("trained"))
        restaurants = cells.groupBy(F.shiftright("key", 8)).agg(
            F.sum("n").alias("all"), F.collect_list("key").alias("keys"), F.collect_list("trained").alias("ns")
        )
        found = restaurants.where(F.col("all") >= total * CONTEXT_SHARE).select("keys", "ns").toArrow()
        keys, ns = (found[c].combine_chunks().flatten().to_numpy() for c in ("keys", "ns"))
        order = np.argsort(keys)
        counts.append((keys[order].astype(np.uint64), ns[order]))
    outside = [np.full(len(c), np.nan if n else 1 / 256) for n, (c, _) in enumerate(counts)]
    groups = 1 + grams.count() // RARE_CELLS

    def rare(levels: list[Level], up: bool) -> DataFrame:
        shared = grams.sparkSession.sparkContext.broadcast(levels)
        found = grams.select("key", "trained").mapInArrow(lambda b: _rare(b, shared.value, groups), "group bigint, key bigint, trained bigint")
        return found.groupBy("group").applyInArrow(lambda t: _seat_rare(t, shared.value, up), "length bigint, key bigint, value double")

    away = rare(_seat(counts, outside), True).groupBy("length", "key").agg(F.sum("value").alias("value")).toArrow()
    length, key, value = (away[c].to_numpy() for c in ("length", "key", "value"))
    absent = [np.zeros(len(c)) for c, _ in counts]
    for n, (cells, _) in enumerate(counts):
        absent[n][np.searchsorted(cells, key[length == n].astype(np.uint64))] = np.rint(value[length == n])
    levels = _seat(counts, outside, absent)
    return levels, cut(rare(levels, False).select("key", "value"))


# --- scoring -----------------------------------------------------------------------------------

SCORED = "id {}, n_tokens bigint, n_known bigint, base double, score double, words array<bigint>, keys array<bigint>"


def _lists(found: list[tuple[np.ndarray, np.ndarray]], size: int) -> pa.Array:
    """A list for each row from (row, value) pairs in the order of rows."""
    row, value = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, np.uint64))
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=size))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(value.view(np.int64)))


def _score(batches: Iterator[pa.RecordBatch], levels: list[Level], common: np.ndarray, trained: np.ndarray, tokens: int, least: float) -> Iterator[pa.RecordBatch]:
    """Score texts; rare words, and keys in rare contexts, are left out of the scores and listed."""
    cached = np.full(1 << CACHE_BITS, np.uint64(0xFFFFFFFFFFFFFFFF)), np.zeros(1 << CACHE_BITS)
    logs = np.log10((trained + 0.1) / least)
    for batch in batches:
        size = batch.num_rows
        n, known, base, score = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros(size), np.zeros(size)
        rare: list[tuple[np.ndarray, np.ndarray]] = []
        apart: list[tuple[np.ndarray, np.ndarray]] = []
        before = np.full(ORDER, END, np.uint8)
        for part in slices(batch.column(1), AT_ONCE):
            words = part.hashes()
            at, found = _find(common, words)
            n += np.bincount(part.row, minlength=size)
            known += np.bincount(part.row[found & (trained[at] > 0)] if len(common) else part.row[:0], minlength=size)
            if len(common):
                base += np.bincount(part.row[found], logs[at[found]], size)
            rare.append((part.row[~found], words[~found]))
            symbols, predicted, begins = _stream(part, before)
            before = symbols[-ORDER:]
            keys = _keys(symbols)
            slot = ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CACHE_BITS)).astype(np.int64)
            chance, hit = cached[1][slot], cached[0][slot] == keys
            fresh, where = np.unique(keys[~hit], return_inverse=True)
            value, depth = chances(levels, fresh)
            value = np.where(depth > ORDER, np.log10(value), np.nan)
            chance[~hit] = value[where]
            slot = ((fresh * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CACHE_BITS)).astype(np.int64)
            last = np.full(0, 0)
            if len(slot):  # of keys that share a slot, keep one, with its own value
                slot, last = np.unique(slot, return_index=True)
            cached[0][slot], cached[1][slot] = fresh[last], value[last]
            here = ~np.isnan(chance)
            score[part.rows] += np.add.reduceat(np.where(predicted & here, chance, 0), begins)
            other = np.flatnonzero(predicted & ~here)
            apart.append((part.rows[np.searchsorted(begins, other, "right") - 1], keys[other]))
        columns = [
            batch.column(0), pa.array(n + 1), pa.array(known + (tokens > 0)), pa.array(base + np.log10((tokens + 0.1) / least)),
            pa.array(score), _lists(rare, size), _lists(apart, size),
        ]
        yield pa.record_batch(columns, ["id", "n_tokens", "n_known", "base", "score", "words", "keys"])


def score_texts(texts: DataFrame) -> DataFrame:
    """Scores of every row of ``texts`` (id, text, train), learnt from the rows where train is true.

    Returns id, n_tokens (words, and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability under smoothed
    word frequencies), score (log10 probability under the model) and
    perplexity (of a token, under the model).  A null or blank text is an end
    alone.  Without training texts every byte is equally likely.
    """
    spark = texts.sparkSession
    texts = texts.select("id", "text", F.coalesce("train", F.lit(False)).alias("train"))
    counted = texts.select("text", "train").mapInArrow(_count, "word boolean, key bigint, n bigint, trained bigint")
    counts = cut(counted.groupBy("word", "key").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained")))
    levels, apart = fit(counts.where(~F.col("word")).drop("word"))
    words = counts.where("word").select(F.col("key").alias("word"), "n", "trained")
    seen = words.agg(F.sum("n"), F.sum("trained"), F.count_if(F.col("trained") > 0)).first()
    ends = texts.where("train").count()
    tokens, distinct = (seen[1] or 0) + ends, seen[2] + (ends > 0)
    found = words.where(F.col("n") >= (seen[0] or 0) * COMMON_SHARE).toArrow()
    common = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(common)
    shared = spark.sparkContext.broadcast((levels, common[order], found["trained"].to_numpy()[order]))
    least = tokens + 0.1 * (distinct + 1)
    kind = texts.schema["id"].dataType.simpleString()
    # A row number stands for the id, which may be null or repeated.
    scored = cut(
        texts.select("id", "text").mapInArrow(lambda b: _score(b, *shared.value, ends, least), SCORED.format(kind))
        .withColumn("at", F.monotonically_increasing_id())
    )
    n = F.coalesce("trained", F.lit(0))
    rare = scored.select("at", F.explode("words").alias("word")).join(words.where(F.col("n") < (seen[0] or 0) * COMMON_SHARE), "word", "left")
    rare = rare.select("at", F.log10((n + 0.1) / least).alias("base"), (n > 0).cast("int").alias("known"), F.lit(0.0).alias("score"))
    apart = scored.select("at", F.explode("keys").alias("key")).join(apart, "key")
    rare = rare.union(apart.select("at", F.lit(0.0), F.lit(0), "value"))
    rare = rare.groupBy("at").agg(F.sum("base").alias("more"), F.sum("known").alias("also"), F.sum("score").alias("further"))
    scored = scored.join(rare, "at", "left").withColumn("score", F.col("score") + F.coalesce("further", F.lit(0.0)))
    return scored.select(
        "id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("also", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every document under a model learnt from nine tenths of them; the others are held out."""
    documents = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    found = score_texts(documents.select(F.col("doc_id").alias("id"), "text", (~held_out).alias("train")))
    found = found.withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])
