"""Shards of near-equal bytes and mixes with target weights, on small invented tables."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from paylens.llm import mixing, sharding

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string"


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(4)
    rows = []
    for i in range(900):
        source = "large" if i % 3 == 0 else rng.choice(["b", "c", "é", None])
        text = rng.choice([None, "", "copied text " * 30, " ".join("word" for _ in range(rng.randrange(200)))])
        text = text if i % 9 else f"{i} " * rng.randrange(1, 400)
        rows.append((i, text, rng.choice(["en", "de", None]), source, None if text is None else len(text), "x"))
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.mark.parametrize("shards", [1, 5, 8])
def test_shards_hold_near_equal_bytes_and_number_their_rows(documents, monkeypatch, shards):
    monkeypatch.setattr(sharding, "ROWS_PER_BLOCK", 50)
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    held = defaultdict(list)
    for r in sharding.shards_of(documents, shards).collect():
        assert (r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 1, zlib.crc32(texts[r.doc_id].encode()))
        held[r.shard].append(r)
    assert sorted(held) == list(range(shards))
    assert sorted(r.doc_id for rows in held.values() for r in rows) == sorted(texts)
    for rows in held.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    sizes = [sum(r.size for r in rows) for rows in held.values()]
    assert max(sizes) <= 1.1 * sum(sizes) / shards and min(sizes) >= 0.9 * sum(sizes) / shards


def test_small_groups_of_copies_stay_in_one_shard(spark):
    rows = [(i, f"text {i // 3} " * 5, "en", f"s{i % 7}", 9, "") for i in range(1500)]
    found = sharding.shards_of(spark.createDataFrame(rows, SCHEMA)).groupBy("text_crc32").agg(F.count_distinct("shard").alias("n"))
    assert {r.n for r in found.collect()} == {1}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert sharding.shards_of(empty).count() == 0
    assert mixing.mixed(empty, max_repeats=2.0).count() == 0
    assert mixing.mix(*mixing.plan(empty, max_repeats=2.0)).count() == 0


def test_a_mix_has_its_weights_and_keeps_the_repetition_limit(documents, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_BLOCK", 40)
    rows = mixing.mix(*mixing.plan(documents, max_repeats=3.0)).collect()
    tokens, weights = Counter(), {}
    for r in rows:
        tokens[r.source] += r.n_tokens
        weights[r.source] = r.weight
    assert sum(weights.values()) == pytest.approx(1)
    for source, weight in weights.items():
        assert tokens[source] / tokens.total() == pytest.approx(weight, rel=0.03)
    used = Counter(r.doc_id for r in rows)
    assert set(used) == set(range(900)) and 2 <= max(used.values()) <= 3
    front = Counter()
    for r in rows:
        if r.place < 0.25:
            front[r.source] += r.n_tokens
    assert all(front[s] / front.total() == pytest.approx(w, rel=0.15) for s, w in weights.items())
    again = mixing.mixed(documents, max_repeats=3.0)
    assert again.columns == documents.columns
    assert Counter(r.doc_id for r in again.collect()) == used


def test_a_budget_below_the_tokens_of_a_source_uses_a_part_of_it(documents):
    rows, sources = mixing.plan(documents, budget=400.0)
    assert sources.where("whole = 0 and budget > 0").count() > 0
    used = Counter(r.doc_id for r in mixing.mix(rows, sources).collect())
    assert used and Counter(r.doc_id for r in mixing.mixed(documents, budget=400.0).collect()) == used


def test_the_exponent_meets_an_entropy(spark):
    tokens = [700, 200, 60, 40]
    found = mixing.solve(spark.createDataFrame([(t,) for t in tokens], "tokens bigint"), entropy=0.9)
    powers = [(t / 1000) ** found.exponent for t in tokens]
    entropy = -sum(p / sum(powers) * math.log(p / sum(powers)) for p in powers)
    assert entropy / math.log(4) == pytest.approx(0.9, abs=1e-6)
