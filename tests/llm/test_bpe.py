"""Byte-pair encoding against the tokenizers library on small invented texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from paylens.llm import bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@pytest.fixture(scope="module")
def encoder(path):
    return bpe.Encoder(bpe.Vocabulary(path))


def ids(encoder, text):
    return np.frombuffer(encoder.encode(text.encode()), "<u4").tolist()


# Odd strings made up for the test.
ODD = [
    "", " \t\n", "Hello, World's END", "don't we'll I'M 'some 'tis", "a1b22 x_y", "<|endoftext|>", "x<|startoftext|>Y <|ENDOFTEXT|>",
    "ΟΔΥΣΣΕΥΣ ΣΑΣ", "İstanbul ǅ ß ẞ", "é ́x à́", "x y z　w\x1cq\x85r", "日本語テキスト", "🙂👩‍👩‍👧 ☃", "²³ Ⅷ ①",
    "\x00\x01 \x7f", "a" * 5000, "ab" * 777 + "c", "-" * 999, "...!!??", "ﬁ ﬂ", "각", "한", " x ",
]


@pytest.mark.parametrize("text", ODD)
def test_odd_texts(encoder, library, text):
    assert ids(encoder, text) == library.encode(text, add_special_tokens=False).ids


def test_random_texts(encoder, library):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyzABCXYZ   \n'.,-0123éüßñçЖдяΣσ漢字🙂"
    for _ in range(400):
        text = "".join(rng.choices(letters, k=rng.randrange(1, 300)))
        assert ids(encoder, text) == library.encode(text, add_special_tokens=False).ids


def test_cuts_are_forced(encoder):
    """Whole words merged without cuts give the same ids."""
    rng = random.Random(5)
    for _ in range(300):
        word = bytes(rng.choices(range(256), k=rng.randrange(1, 40)))
        assert encoder._word(word) == encoder._merge(word, True)


def test_merges_use_earlier_tokens_only(encoder):
    made = {}
    for ((left, right), rank), whole in zip(encoder.vocabulary.ranks.items(), encoder.vocabulary.merged, strict=True):
        assert made.get(left, -1) < rank and made.get(right, -1) < rank
        made.setdefault(whole, rank)


def test_tables(spark, path, library):
    vocabulary = bpe.Vocabulary(path)
    rows = [*enumerate(ODD), (None, "no id"), (7, None), (7, "twice")]
    texts = spark.createDataFrame(rows, "id int, text string")
    found = bpe.decode(bpe.encode(texts, vocabulary), vocabulary).collect()
    want = []
    for i, text in rows:
        tokens = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, np.array(tokens, "<u4").tobytes(), library.decode(tokens, skip_special_tokens=False)))
    assert sorted(map(repr, want)) == sorted(repr((r.id, bytes(r.tokens), r.text)) for r in found)
    assert bpe.encode(texts.limit(0), vocabulary).count() == 0
