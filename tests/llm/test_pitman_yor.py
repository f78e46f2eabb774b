"""Language-model scores: exact token counts and base scores, a proper distribution, held-out gain."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from paylens.llm import pitman_yor
from paylens.llm.words import slices
from tests.conftest import data_dir


def words(text):
    lower = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
    return re.findall(rb"[^\x20\x09-\x0D]+", lower)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    parts = ["ba", "do", "ki", "lu", "mer", "né"]
    made = [" ".join("".join(rng.choices(parts, k=rng.randrange(1, 7))) for _ in range(rng.randrange(1, 90))) for _ in range(150)]
    return [None, "", "  ", "New\x0bWORD", *made, made[0], made[0]]


def test_base_scores_and_counts_match_a_plain_count(spark, texts, monkeypatch):
    monkeypatch.setattr(pitman_yor, "COMMON_SHARE", 0.01)  # so that these few words are both common and rare
    rows = [(i, t, i % 5 != 0, 0.0) for i, t in enumerate(texts)]
    got = {r.id: r for r in pitman_yor.score_texts(spark.createDataFrame(rows, "id int, text string, train boolean, score double")).collect()}
    seen = Counter(t for _, text, train, _ in rows if train for t in [*words(text), None])
    least = seen.total() + 0.1 * (len(seen) + 1)
    for i, text, _, _ in rows:
        tokens = [*words(text), None]
        assert got[i].n_tokens == len(tokens)
        assert got[i].n_known == sum(seen[t] > 0 for t in tokens)
        assert got[i].train_tokens == seen.total()
        assert got[i].base_score == pytest.approx(sum(math.log10((seen[t] + 0.1) / least) for t in tokens))


def test_held_out_documents_are_likelier_than_by_word_frequencies(spark):
    held_out = pitman_yor.document_scores(spark, data_dir("sf0.01")).where("held_out").collect()
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def stream(texts, limit):
    before, found = np.full(pitman_yor.ORDER, pitman_yor.END, np.uint8), []
    for part in slices(pa.array(texts), limit):
        symbols, predicted, _ = pitman_yor._stream(part, before)
        before = symbols[-pitman_yor.ORDER :]
        found += pitman_yor._keys(symbols)[predicted].tolist()
    return found


def test_contexts_do_not_depend_on_where_texts_are_cut(texts):
    joined = [b" ".join(words(t)) + b"\xff" for t in texts]
    expected = [int.from_bytes((b"\xff" * 5 + t)[i : i + 6], "big") for t in joined for i in range(len(t))]
    assert stream(texts, 1 << 20) == expected
    assert stream(texts, 40) == expected


def test_probabilities_of_all_symbols_add_up_to_one(spark, texts):
    keys, n = np.unique(stream(texts, 1 << 20), return_counts=True)
    rows = [(k, c, c) for k, c in zip(keys.tolist(), n.tolist(), strict=True)]
    levels, _ = pitman_yor.fit(spark.createDataFrame(rows, "key bigint, n bigint, trained bigint"))
    for context in (keys[len(keys) // 2] >> 8, 0x0102030405, 0xFFFFFFFFFF):
        every = (np.uint64(context) << np.uint64(8)) | np.arange(256, dtype=np.uint64)
        assert pitman_yor.chances(levels, every)[0].sum() == pytest.approx(1)


def test_probabilities_in_rare_contexts_add_up_to_one(spark, texts, monkeypatch):
    monkeypatch.setattr(pitman_yor, "CONTEXT_SHARE", 0.003)
    monkeypatch.setattr(pitman_yor, "RARE_CELLS", 500)
    keys, n = np.unique(stream(texts, 1 << 20), return_counts=True)
    counts = dict(zip(keys.tolist(), n.tolist(), strict=True))
    rare = (b" mer d", b"kidolu")  # the last byte is the symbol
    asked = {int.from_bytes(r[:5], "big") << 8 | i for r in rare for i in range(256)}
    rows = [(k, counts.get(k, 0), counts.get(k, 0)) for k in asked | counts.keys()]
    _, apart = pitman_yor.fit(spark.createDataFrame(rows, "key bigint, n bigint, trained bigint"))
    found = {r.key: 10**r.value for r in apart.collect()}
    for r in rare:
        context = int.from_bytes(r[:5], "big") << 8
        assert sum(found[context | i] for i in range(256)) == pytest.approx(1)
        assert found[context | r[5]] > 1 / 256


def test_scores_hardly_depend_on_which_contexts_are_common(spark, texts, monkeypatch):
    rows = spark.createDataFrame([(i, t, i % 5 != 0) for i, t in enumerate(texts)], "id int, text string, train boolean")

    def scores(share):
        monkeypatch.setattr(pitman_yor, "CONTEXT_SHARE", share)
        return np.array([r.score for r in pitman_yor.score_texts(rows).orderBy("id").collect()])

    together = scores(0.0)
    assert scores(2.0) == pytest.approx(together)  # all apart, in one group
    assert scores(0.002).sum() == pytest.approx(together.sum(), rel=0.02)


def test_tables_follow_the_seating_of_single_customers():
    rng = np.random.default_rng(4)
    customers, opening, discount = 400, 0.8, 0.5

    def seat():
        tables = 1
        for seated in range(1, customers):
            tables += rng.random() * (seated - discount * tables + opening) < opening
        return tables

    plain = np.mean([seat() for _ in range(600)])
    got = pitman_yor._tables(rng, np.full(5000, customers), np.full(5000, opening), discount)
    assert got.mean() == pytest.approx(plain, rel=0.06)


def test_no_texts_and_no_training_texts(spark):
    schema = "id int, text string, train boolean"
    assert pitman_yor.score_texts(spark.createDataFrame([], schema)).count() == 0
    (row,) = pitman_yor.score_texts(spark.createDataFrame([(1, "a b", None)], schema)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert row.score == pytest.approx(-4 * math.log10(256))
