"""Language identification of whole texts, with the spans of each language in mixed texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.words import Slice, slices
from paylens.sources.tables import read_table

UNKNOWN = "und"
FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
#: A word counts for at most this many nats against a language.
WORD_LIMIT = 6.0
SWITCH_PENALTY = 20.0
#: A script belongs to a language that writes at least this share of its words in it.
SCRIPT_SHARE = 0.01
#: Counts of this many languages are held at once while a task reads training texts.
HELD_LANGUAGES = 64

SPANS = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64())]))
LABELS = "lang_pred string, score double, n_words bigint, spans array<struct<lang:string,first_word:bigint,last_word:bigint>>"


@cache
def _scripts() -> tuple[np.ndarray, int]:
    """The script of each letter by code point, from 1 on; 0 for what is no letter."""
    names: dict[str, int] = {}
    found = np.zeros(0x110000, np.uint16)
    for c in range(0x110000):
        if chr(c).isalpha():
            name = unicodedata.name(chr(c), "OTHER").split()[0].partition("-")[0]
            found[c] = names.setdefault(name, len(names) + 1)
    return found, len(names) + 1


def _letters(text: np.ndarray) -> np.ndarray:
    """The script of the letter that begins at each byte, 0 where none does."""
    scripts, _ = _scripts()
    found = scripts[np.where(text < 128, text, 0)]
    lead = np.flatnonzero(text >= 0xC2)
    first = text[lead].astype(np.int64)
    size = 2 + (first >= 0xE0) + (first >= 0xF0)
    code = first & (0x7F >> size)
    for i in (1, 2, 3):
        more = text[np.minimum(lead + i, len(text) - 1)]
        code = np.where(size > i, code << 6 | (more & 0x3F), code)
    found[lead] = scripts[np.minimum(code, 0x10FFFF)]
    return found


def _read(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of each byte of the words, where each word begins in them, and each word's script and letters."""
    size = part.end - part.start
    begins = np.cumsum(size) - size
    place = np.arange(int(size.sum())) - np.repeat(begins, size)
    at = place + np.repeat(part.start, size)
    key = part.text[at].astype(np.uint32)
    for back in (1, 2, 3):
        key |= np.where(place >= back, part.text[at - back], 0).astype(np.uint32) << np.uint32(8 * back)
    features = (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)
    letters = _letters(part.text)[at]
    if not len(begins):
        return features, begins, np.zeros(0, np.uint16), begins
    return features, begins, np.maximum.reduceat(letters, begins), np.add.reduceat((letters > 0).astype(np.int64), begins)


@dataclass
class Model:
    """Log-probabilities of byte 4-grams for each language, and the scripts that each is written in."""

    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, np.ndarray] = {}
    total = FEATURES + _scripts()[1]

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            feature = np.flatnonzero(counts)
            yield pa.record_batch(
                [pa.array([lang] * len(feature), pa.string()), pa.array(feature), pa.array(counts[feature])],
                ["lang", "feature", "n"],
            )
        held.clear()

    for batch in batches:
        codes = batch.column(0).dictionary_encode()
        names, of = codes.dictionary.to_pylist(), codes.indices.to_numpy(zero_copy_only=False)
        for part in slices(batch.column(1)):
            features, begins, script, _ = _read(part)
            word = of[part.row]
            byte = np.repeat(word, np.diff(begins, append=len(features)))
            for i in np.unique(word):
                counts = held.setdefault(names[i], np.zeros(total, np.int64))
                counts[:FEATURES] += np.bincount(features[byte == i], minlength=FEATURES)
                counts[FEATURES:] += np.bincount(script[word == i], minlength=total - FEATURES)
                if len(held) > HELD_LANGUAGES:
                    yield from rows()
    yield from rows()


def fit(texts: DataFrame) -> Model:
    """Learn from every row of ``texts`` (text, lang) whose lang is not null.

    What reaches Spark's driver is bounded by the number of languages: at most
    65,536 counts of hashed 4-grams for each.
    """
    counted = texts.where("lang is not null").select("lang", "text").mapInArrow(_count, "lang string, feature bigint, n bigint")
    found = counted.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    counts = np.zeros((len(languages), FEATURES + _scripts()[1]))
    index = {x: i for i, x in enumerate(languages)}
    counts[[index[x] for x in found["lang"].to_pylist()], found["feature"].to_numpy()] = found["n"].to_numpy()
    grams = counts[:, :FEATURES] + 0.5
    words = counts[:, FEATURES + 1 :]
    scripts = words >= SCRIPT_SHARE * np.maximum(words.sum(axis=1, keepdims=True), 1)
    return Model(
        languages,
        np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32),
        np.concatenate([np.zeros((len(languages), 1), bool), scripts], axis=1),
    )


def _word_scores(model: Model, features: np.ndarray, begins: np.ndarray, script: np.ndarray) -> np.ndarray:
    """Nats of each word for each language (a row for each), 0 for the best of its script's candidates."""
    scores = np.stack([np.add.reduceat(g[features], begins) for g in model.grams]).astype(np.float64)
    candidate = model.scripts[:, script]
    scores = np.where(candidate, scores, -np.inf)
    best = scores.max(axis=0)
    known = np.isfinite(best)
    return np.where(known, np.maximum(scores - np.where(known, best, 0), -WORD_LIMIT), 0.0)


def viterbi(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word (a column of ``scores``), where each change of language costs ``penalty``."""
    total, came = [0.0] * len(scores), []
    for word in scores.T.tolist():
        best = max(total)
        top, least = total.index(best), best - penalty
        came.append([i if t >= least else top for i, t in enumerate(total)])
        total = [max(t, least) + s for t, s in zip(total, word, strict=True)]
    path = np.empty(len(came), np.int64)
    now = total.index(max(total))
    for i in range(len(came) - 1, -1, -1):
        path[i], now = now, came[i][now]
    return path


def _paths(scores: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The language of each word.  Only texts in which a change of language can pay are walked word by word.

    A stretch in another language gains no more over the text's best language
    than the best run of words does.  A path with some changes has at most one
    such stretch more, so none pays if that gain is half a penalty or less.
    """
    begins = np.flatnonzero(np.diff(row, prepend=-1))
    lengths = np.diff(begins, append=len(row))
    best = np.add.reduceat(scores, begins, axis=1).argmax(axis=0)
    path = np.repeat(best, lengths)
    own = scores[path, np.arange(len(row))]
    # A large step down at each new text keeps the running minimum within the text.
    step = np.repeat(np.arange(len(begins)), lengths) * (2 * WORD_LIMIT * (len(row) + 1))
    mixed = np.zeros(len(begins), bool)
    for other in scores:
        gain = np.cumsum(other - own)
        low = np.minimum.accumulate(gain - (other - own) - step)
        mixed |= np.maximum.reduceat(gain - step - low, begins) > SWITCH_PENALTY / 2
    for i in np.flatnonzero(mixed):
        a, b = begins[i], begins[i] + lengths[i]
        path[a:b] = viterbi(scores[:, a:b], SWITCH_PENALTY)
    return path


def _label(model: Model, texts: pa.Array) -> list[pa.Array]:
    letters = np.zeros((len(texts), max(1, len(model.languages))), np.int64)
    words = np.zeros(len(texts), np.int64)
    spans: list[list[np.ndarray]] = []
    for part in slices(texts) if model.languages else ():
        if len(part.row):
            features, begins, script, size = _read(part)
            path = _paths(_word_scores(model, features, begins, script), part.row)
            np.add.at(letters, (part.row, path), size)
            first = np.flatnonzero((np.diff(part.row, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0))
            place = np.arange(len(path)) - np.searchsorted(part.row, part.row) + words[part.row]
            spans.append([part.row[first], path[first], place[first], place[np.append(first[1:], len(path)) - 1]])
            words += np.bincount(part.row, minlength=len(texts))
    row, path, first, last = np.concatenate(spans, axis=1) if spans else np.zeros((4, 0), np.int64)
    total = letters.sum(axis=1)
    kept = total[row] > 0
    names = pa.array([*model.languages, UNKNOWN], pa.string())
    items = pa.StructArray.from_arrays([names.take(pa.array(path[kept])), pa.array(first[kept]), pa.array(last[kept])], fields=list(SPANS.value_type))
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row[kept], minlength=len(texts)))]).astype(np.int32)
    best = np.where(total > 0, letters.argmax(axis=1), len(model.languages))
    return [
        names.take(pa.array(best)),
        pa.array(letters.max(axis=1) / np.maximum(total, 1)),
        pa.array(words),
        pa.ListArray.from_arrays(pa.array(offsets), items),
    ]


def label(texts: DataFrame, model: Model) -> DataFrame:
    """The language of each row of ``texts`` (id, text): lang_pred, score, n_words, spans.

    spans are runs of words (numbered from 0) in one language.  lang_pred is
    the language that most letters of the text stand in, the first by name in
    a tie, and score their share.  Null texts and texts without a letter are
    ``und`` with score 0 and no spans, as is every text if the model has
    learned no language.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(0), *_label(shared.value, batch.column(1))]
            yield pa.record_batch(columns, ["id", "lang_pred", "score", "n_words", "spans"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(run, f"id {kind}, {LABELS}")


def identified(documents: DataFrame, model: Model) -> DataFrame:
    """The documents whose text has a language, with the one found in ``lang``, if there is that column; those labelled ``und`` go.

    If the model has learned no language, every text with a letter stays as it is.
    """
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    text = documents.columns.index("text")
    named = documents.columns.index("lang") if "lang" in documents.columns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = _label(shared.value, batch.column(text))[0]
            if named is not None:
                batch = batch.set_column(named, batch.schema.field(named), lang.cast(batch.schema.field(named).type))
            yield batch.filter(pa.array(lang.to_numpy(zero_copy_only=False) != UNKNOWN))

    return documents.mapInArrow(run, documents.schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a fixed quarter of them is held out of the training."""
    documents = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(documents.where(~held_out))
    found = label(documents.select(F.col("doc_id").alias("id"), "text"), model)
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"), "lang_pred", "score", "n_words", "spans"
    )
