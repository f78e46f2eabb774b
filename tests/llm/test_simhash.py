"""SimHash fingerprints and groups against a plain statement of the rules on small invented texts."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from paylens.llm import simhash
from paylens.llm.graph import components
from paylens.llm.words import hash_words, slices


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def groups(ids, links):
    """The smallest id that each id reaches, by repeated merging."""
    low = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = ["the", "Of", "naïve", "x", "straße", "ÉTÉ", "a-b", "42", "word", "LONG" * 9]
    made = [None, "", " \t\n", "one", "two words", "\x0bthree  words\tHERE\n", "nbsp stays one"]
    made += [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 700))) for _ in range(60)]
    for text in made[8:30]:  # near copies: one word changed
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        made.append(" ".join(words))
    return [*made, made[10], made[10], made[3]]


def test_fingerprints_and_groups_match_brute_force(spark, texts):
    rows = [(i * 3 + 1, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id bigint, text string, component string")
    got = {r.id: r for r in simhash.near_duplicates(df).collect()}
    expected = {i: fingerprint(t) for i, t, _ in rows}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == expected
    links = [(a, b) for a, b in combinations(expected, 2) if (expected[a] ^ expected[b]).bit_count() <= 2]
    assert links
    assert {i: r.component for i, r in got.items()} == groups(expected, links)


def test_links_at_the_radius_are_found_and_none_beyond(spark):
    rng = random.Random(9)
    base = [rng.getrandbits(64) for _ in range(120)] + [0, 2**64 - 1]
    prints = list(base)
    for f in base:
        for n in (1, 2, 3):
            prints.append(f ^ sum(1 << b for b in rng.sample(range(64), n)))
    signed = [(i, f - 2**64 if f >= 2**63 else f) for i, f in enumerate(prints)]
    df = spark.createDataFrame(signed, "id bigint, fingerprint bigint")
    got = {r.fingerprint: r.component for r in simhash.near_fingerprints(df).collect()}
    links = [(a, b) for a, b in combinations(range(len(prints)), 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    low = groups(range(len(prints)), links)
    assert got == {f: low[i] for i, f in reversed(signed)}


def test_an_empty_table_gives_an_empty_result(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "id bigint, text string")).count() == 0


def test_components_of_chains_stars_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(300, 400)] + [(5, 5), (None, 3), (9, 8), (8, 9)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(300, 400)]} | {8: 8, 9: 8}


def test_words_of_cut_texts_are_those_of_whole_texts():
    import pyarrow as pa

    texts = ["A b  c", None, "", "word " * 50 + "x" * 300 + " end", "tail\n"]
    whole = next(slices(pa.array(texts)))
    for limit in (7, 64, 1000):
        parts = list(slices(pa.array(texts), limit))
        assert [h for p in parts for h in p.hashes()] == whole.hashes().tolist()
        assert [r for p in parts for r in p.row] == whole.row.tolist()
    assert hash_words([b"a", b"end"]).tolist() == [whole.hashes()[0], whole.hashes()[-2]]


def test_cut_texts_keep_their_fingerprint(monkeypatch, texts):
    import pyarrow as pa

    expected = simhash._fingerprints(pa.array(texts), 3).tolist()
    monkeypatch.setattr(simhash, "slices", lambda t: slices(t, 50))
    assert simhash._fingerprints(pa.array(texts), 3).tolist() == expected
