"""Byte-pair encoding of whole texts, and decoding of the token ids.

Some pairs of bytes stand side by side in no token of the vocabulary.  No
merge can reach across such a pair, so a word is cut there, each fragment is
merged on its own, and the ids are joined.  Fragments are short and recur, so
most are looked up instead of merged.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from contextlib import suppress
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paylens.sources.tables import read_table

WORD_END = "</w>"
#: Looked-up words and fragments of one task are forgotten beyond this number.
HELD = 200_000

#: Bytes that byte-level vocabularies write as themselves; the others are written as characters from 256 on.
PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_OF = {chr(b): b for b in PLAIN} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(PLAIN)))}


class Vocabulary:
    """Tokens and merges of a tokenizer file: byte-level BPE whose words end in a mark.

    The file also names how texts are normalised and split into words.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            definition = json.load(file)
        model = definition["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END:
            raise ValueError(f"{path} is no BPE vocabulary with word ends")
        ids: dict[str, int] = model["vocab"]
        self.words = definition["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        steps = Tokenizer.from_file(path)
        self.normalizer, self.splitter = steps.normalizer, steps.pre_tokenizer
        self.special = {token["content"]: token["id"] for token in definition["added_tokens"]}
        self.tokens = [""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        self.inner = [0] * 256
        self.final = [0] * 256
        for char, byte in BYTE_OF.items():
            self.inner[byte], self.final[byte] = ids[char], ids[char + WORD_END]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [ids[a + b] for a, b in model["merges"]]
        #: Pairs of bytes that stand side by side in some token.
        self.joined: set[tuple[int, int]] = set()
        for token in ids:
            held = [BYTE_OF[c] for c in token.removesuffix(WORD_END)]
            self.joined.update(zip(held, held[1:], strict=False))

    @cached_property
    def encoder(self) -> Encoder:
        """One encoder for all tasks of a worker, so that each goes on with the words known so far."""
        return Encoder(self)


class Encoder:
    """Encodes texts with a vocabulary and remembers the words and fragments that it met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.special = re.compile("(" + "|".join(map(re.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.latin = regex.compile(vocabulary.words)
        self.chunks: dict[bytes, bytes] = {}
        self.fragments: dict[tuple[bytes, bool], tuple[int, ...]] = {}

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text, as unsigned 32-bit integers in little-endian order.

        No token holds white space, and normalisation does not reach across
        it, so what stands between white space is encoded on its own.
        """
        held, found = self.chunks, []
        for chunk in text.split():
            ids = held.get(chunk)
            if ids is None:
                if len(held) >= HELD:
                    held.clear()
                ids = held[chunk] = array("I", self._chunk(chunk.decode())).tobytes()
            found.append(ids)
        return b"".join(found)

    def _chunk(self, chunk: str) -> list[int]:
        ids: list[int] = []
        for part in self.special.split(chunk) if self.special and "<" in chunk else [chunk]:
            if part in self.vocabulary.special:
                ids.append(self.vocabulary.special[part])
                continue
            for word in self._words(part):
                ids += self._word(word)
        return ids

    def _words(self, part: str) -> list[bytes]:
        """The words of a text without white space.

        Latin letters need no composing, and all versions of Unicode agree on
        them; the rest goes through the steps that the file names.
        """
        if part and max(part) < "\u0300":
            return [word.encode() for word in self.latin.findall(part.lower())]
        steps = self.vocabulary
        return [bytes(map(BYTE_OF.__getitem__, word)) for word, _ in steps.splitter.pre_tokenize_str(steps.normalizer.normalize_str(part))]

    def _word(self, word: bytes) -> list[int]:
        joined, ids, start = self.vocabulary.joined, [], 0
        for end, pair in enumerate(zip(word, word[1:] + b" ", strict=True), 1):
            if pair in joined and end < len(word):
                continue
            key = word[start:end], end == len(word)
            found = self.fragments.get(key)
            if found is None:
                if len(self.fragments) >= HELD:
                    self.fragments.clear()
                found = self.fragments[key] = tuple(self._merge(*key))
            ids += found
            start = end
        return ids

    def _merge(self, fragment: bytes, final: bool) -> list[int]:
        """Merge the pair of lowest rank wherever it stands, from the left, until no pair can be merged.

        A merged token is part of later merges only, so this order gives what
        single merges give.
        """
        vocabulary = self.vocabulary
        ids = [vocabulary.inner[b] for b in fragment]
        if final:
            ids[-1] = vocabulary.final[fragment[-1]]
        none, rank_of = len(vocabulary.merged), vocabulary.ranks.get
        ranks = list(map(rank_of, zip(ids, ids[1:], strict=False), repeat(none)))
        while ranks and (rank := min(ranks)) < none:
            whole, at = vocabulary.merged[rank], ranks.index(rank)
            if ranks.count(rank) == 1:  # only the pairs beside it change
                ids[at : at + 2] = [whole]
                del ranks[at]
                if at:
                    ranks[at - 1] = rank_of((ids[at - 1], whole), none)
                if at < len(ranks):
                    ranks[at] = rank_of((whole, ids[at + 1]), none)
                continue
            found, start = [], 0
            with suppress(ValueError):  # until the pair is not found again
                while True:
                    at = ranks.index(rank, start)
                    found += [*ids[start:at], whole]
                    start = at + 2
            ids = found + ids[start:]
            ranks = list(map(rank_of, zip(ids, ids[1:], strict=False), repeat(none)))
        return ids


def encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(id, tokens) for each row of ``texts`` (id, text).

    tokens holds the ids as unsigned 32-bit integers in little-endian order,
    as training code maps them into memory.  Special tokens written in a text
    become their ids; none is added.  Null, empty and blank texts have no
    tokens.  The vocabulary is sent to every executor.
    """
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder
        for batch in batches:
            tokens = [encoder.encode(text.as_buffer().to_pybytes() if text.is_valid else b"") for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(tokens, pa.binary())], ["id", "tokens"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", F.col("text").cast("binary")).mapInArrow(run, f"id {kind}, tokens binary")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(id, tokens, text) for each row of ``encoded`` (id, tokens): the tokens as the vocabulary writes them, spaced.

    The vocabulary names no decoder, so word ends and the characters that
    stand for bytes stay as they are.  Null tokens give an empty text.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            ids = (np.frombuffer(x.as_buffer() if x.is_valid else b"", "<u4").tolist() for x in batch.column(1))
            text = pa.array([" ".join(map(token, row)) for row in ids], pa.string())
            yield pa.record_batch([*batch.columns, text], ["id", "tokens", "text"])

    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "tokens").mapInArrow(run, f"id {kind}, tokens binary, text string")


def document_tokens(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    vocabulary = Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    documents = read_table(spark, root, "documents")
    found = decode(encode(documents.select(F.col("doc_id").alias("id"), "text"), vocabulary), vocabulary)
    return found.select(
        F.col("id").alias("doc_id"),
        (F.length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
