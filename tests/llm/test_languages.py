"""Language identification on small invented texts."""

import random

import numpy as np
import pytest

from paylens.llm import languages

WORDS = {
    "aa": "the of and with that from this they were have which would there".split(),
    "bb": "der die und nicht eine auch werden über für schön größer straße".split(),
    "ru": "это было только когда потому человек время который сказал".split(),
}


def text(rng, lang, n):
    return " ".join(rng.choices(WORDS[lang], k=n))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    rows = [(text(rng, lang, 30), lang) for lang in WORDS for _ in range(20)] + [("ignored words", None), (None, "aa"), ("", "bb")]
    return languages.fit(spark.createDataFrame(rows, "text string, lang string"))


def test_held_out_texts_are_labelled(spark, model):
    rng = random.Random(3)
    rows = [(i, text(rng, lang, rng.randrange(3, 60)), lang) for i, lang in enumerate(list(WORDS) * 30)]
    got = languages.label(spark.createDataFrame(rows, "id int, text string, lang_pred string"), model).collect()
    assert {r.id: r.lang_pred for r in got} == {i: lang for i, _, lang in rows}


def test_mixed_texts_are_labelled_in_spans(spark, model):
    rng = random.Random(4)
    mixed = text(rng, "aa", 40) + "\n" + text(rng, "bb", 20) + " " + text(rng, "ru", 30)
    (row,) = languages.label(spark.createDataFrame([(1, mixed)], "id int, text string"), model).collect()
    assert [tuple(s) for s in row.spans] == [("aa", 0, 39), ("bb", 40, 59), ("ru", 60, 89)]
    assert 0 < row.score < 1 and row.n_words == 90


def test_texts_without_letters_have_no_language(spark, model):
    texts = [None, "", " \n", "123 45!", "× ÷"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    assert {(r.lang_pred, r.score, len(r.spans)) for r in languages.label(df, model).collect()} == {("und", 0.0, 0)}
    kept = languages.identified(df.union(spark.createDataFrame([(9, "the")], "id int, text string")), model)
    assert [r.id for r in kept.collect()] == [9]


def test_without_training_texts_every_language_is_unknown(spark):
    empty = languages.fit(spark.createDataFrame([], "text string, lang string"))
    got = languages.label(spark.createDataFrame([(1, "the")], "id int, text string"), empty).collect()
    assert [(r.lang_pred, r.score) for r in got] == [("und", 0.0)]


def test_paths_are_those_of_the_full_viterbi_walk():
    rng = np.random.default_rng(1)
    row = np.repeat(np.arange(40), rng.integers(1, 80, 40))
    favoured = np.repeat(rng.integers(0, 3, len(row) // 15 + 1), 15)[: len(row)]
    scores = -rng.uniform(0, languages.WORD_LIMIT, (3, len(row)))
    scores[favoured, np.arange(len(row))] *= 0.3
    got = languages._paths(scores, row)
    for i in range(40):
        own, path = scores[:, row == i], got[row == i]
        best = languages.viterbi(own, languages.SWITCH_PENALTY)
        value = [own[p, np.arange(len(p))].sum() - languages.SWITCH_PENALTY * np.count_nonzero(np.diff(p)) for p in (path, best)]
        assert value[0] == pytest.approx(value[1])


def test_a_text_may_begin_in_another_language():
    # Ten words, the first five best in one language, the others in another, and a third one in between.
    scores = np.array([[-2.2] * 10, [0.0] * 5 + [-6.0] * 5, [-6.0] * 5 + [0.0] * 5])
    path = languages._paths(scores, np.zeros(10, np.int64))
    assert path.tolist() == languages.viterbi(scores, languages.SWITCH_PENALTY).tolist() == [1] * 5 + [2] * 5
