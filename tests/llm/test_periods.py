"""Runs of words against a plain statement of what a run is, on small invented texts."""

import hashlib
import random

import pytest

from paylens.llm import periods


def plain_runs(words):
    """Every stretch that some period fills and no neighbour continues, with its smallest period."""
    found = {}
    n = len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            if length >= max(12, 2 * q):
                found.setdefault((i, length), q)
            i = j + 1
    return sorted(((s, length, q) for (s, length), q in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    made = [None, "", " \n\t", "one", "a " * 11, "a " * 12, "a " * 13, "A a " * 9, "ab c " * 6, "x" + " a" * 500 + " y"]
    for _ in range(250):
        letters = "abcde"[: rng.randrange(1, 6)]
        text = rng.choices(letters, k=rng.randrange(1, 60))
        for _ in range(rng.randrange(4)):  # repeat a part
            i, j = sorted(rng.choices(range(len(text) + 1), k=2))
            text[j:j] = text[i:j] * rng.randrange(1, 5)
        made.append(rng.choice([" ", "\n", "  "]).join(text[:600]))
    return made


def test_runs_and_collapsed_texts(spark, texts):
    rows = [*enumerate(texts), (None, "b " * 20), (3, "b " * 20)]
    frame = spark.createDataFrame(rows, "id int, text string").repartition(3)
    got = sorted(((r.id is None, r.id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periods.collapse(frame).collect()), key=repr)
    want = []
    for i, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        want.append((i is None, i, len(words), runs, plain_collapse(words, runs)))
    assert got == sorted(want, key=repr)


def test_digests(spark):
    text = " ".join(["start"] + ["la", "le"] * 8 + ["end"] + ["x"] * 16)
    [row] = periods.digests(periods.collapse(spark.createDataFrame([(1, text)], "id int, text string"))).collect()
    assert row.n_runs == 2
    assert (row.start, row.length, row.period, row.exponent_milli) == (1, 16, 2, 8000)
    assert row.runs_sha256 == hashlib.sha256(b"1,16,2\n18,16,1\n").hexdigest()
    assert row.collapsed_sha256 == hashlib.sha256(b"start la le end x").hexdigest()
    [row] = periods.digests(periods.collapse(spark.createDataFrame([(1, None)], "id int, text string"))).collect()
    assert tuple(row)[1:6] == (0, None, None, None, None) and row.runs_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_table(spark):
    assert periods.collapse(spark.createDataFrame([], "id bigint, text string")).count() == 0
