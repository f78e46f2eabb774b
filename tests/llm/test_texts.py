"""Contamination, licence notices, page texts and archive derivatives on small invented texts."""

import gzip
import hashlib
import json
import random
import time
from collections import Counter

import numpy as np
import pytest

from paylens.llm import contamination, licences, warc
from paylens.llm.align import common


def prose(rng, n):
    parts = ["ba", "do", "ki", "lu", "mer", "nou", "sha", "ti"]
    return " ".join(rng.choice(["the", "of", "and"]) if rng.random() < 0.4 else "".join(rng.choices(parts, k=4)) for _ in range(n))


def test_benchmark_items_are_found_verbatim_and_paraphrased(spark):
    rng = random.Random(1)
    items = [prose(rng, n) + "." for n in (14, 30, 60, 300, 40)]
    changed = items[4].split()
    for i in range(3, 30, 4):  # a quarter of the words replaced, the end kept
        changed[i] = "other"
    texts = [prose(rng, rng.randrange(5, 900)) for _ in range(60)]
    texts[3] += "\n" + items[0].upper() + " " + texts[4]
    texts[7] = texts[8] + " " + items[1].replace(" ", "  ") + " " + items[2]
    texts[9] = items[3]
    texts[11] = texts[12] + " " + " ".join(changed) + " " + texts[13]
    texts += [None, "", texts[9]]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id bigint, text string, item_id int")
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id bigint, text string")
    got = {(r.id, r.item_id) for r in contamination.matches(documents, benchmark).collect()}
    assert got == {(3, 0), (7, 1), (7, 2), (9, 3), (11, 4), (62, 3)}
    kept = contamination.decontaminated(documents.withColumnRenamed("id", "doc_id"), benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(63)) - {3, 7, 9, 11, 62}
    assert contamination.matches(documents, benchmark.where("item_id > 7")).count() == 0
    assert contamination.matches(documents.where("false"), benchmark).count() == 0


def test_paraphrases_without_the_rarest_words_are_found(spark):
    rng = random.Random(5)
    texts, items = [prose(rng, 400) for _ in range(40)], [prose(rng, n) for n in (30, 35, 40, 59) * 5]
    seen = Counter(w for t in texts for w in set(t.split()))
    for i, item in enumerate(items):  # a third of the words replaced, the rarest first, the last six kept
        words = item.split()
        for at in sorted(range(len(words) - 6), key=lambda j: seen[words[j]])[: len(words) // 3]:
            words[at] = f"other{at}"
        texts[i] += " " + " ".join(words) + " " + texts[i + 20]
    documents = spark.createDataFrame([*enumerate(texts)], "id bigint, text string")
    rows = [(i, t, " ".join(t.split()[-6:])) for i, t in enumerate(items)]
    benchmark = spark.createDataFrame(rows, "item_id bigint, text string, answer string")
    got = {(r.id, r.item_id) for r in contamination.matches(documents, benchmark).collect()}
    assert got == {(i, i) for i in range(20)}


def longest(a, b):
    rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            rows[i + 1][j + 1] = rows[i][j] + 1 if x == y else max(rows[i][j + 1], rows[i + 1][j])
    return rows[-1][-1]


def test_common_subsequences_are_longest():
    rng = random.Random(2)
    for _ in range(200):
        a, b = (rng.choices("abcde", k=rng.randrange(15)) for _ in range(2))
        found = common(a, b)
        rest = iter(b)
        assert found == sorted(set(found)) and all(a[i] in rest for i in found)
        assert len(found) == longest(a, b)


def test_licence_notices_are_found_in_lines_paragraphs_and_whole_texts(spark):
    mit = next(t for n, t in licences.NOTICES if n == "MIT" and len(t) > 99)
    words = mit.split()
    texts = [
        "Some text.\nReleased under the MIT licence.\nMore text here.",
        "Some text.\nRELEASED under the  MIT License\nMore text here.",
        "Intro words\n\n" + "\n".join(" ".join(words[i : i + 9]) for i in range(0, len(words), 9)) + "\n\nclass Code: pass",
        "This work is licensed under the GNU General Public License, version 3.\nLicensed under CC BY 4.0.",
        None, "", "one", "the license of the work and the public",
    ]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, licence string")
    got = {(r.id, r.licence): (r.likeness, r.first_word, r.n_words) for r in licences.scan(df).collect()}
    assert got == {(1, "MIT"): (1.0, 2, 5), (2, "MIT"): (1.0, 2, len(words) + 1), (3, "GPL-3.0"): (1.0, 0, 12), (3, "CC-BY-4.0"): (1.0, 12, 6)}


def test_licence_notices_are_found_among_other_words(spark):
    gpl = "This work is licensed under the GNU General Public License, version {}."
    texts = [
        "Released under the MIT License. See LICENSE for details.",
        "A tool by A. Author. " + gpl.format(3) + " Ask for others. " + gpl.format(2) + " The end.",
        "licensed under", "under the MIT License. See", "the license of " * 500,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {(r.id, r.licence): (r.likeness, r.first_word, r.n_words) for r in licences.scan(df).collect()}
    assert got == {(0, "MIT"): (1.0, 0, 5), (1, "GPL-3.0"): (1.0, 5, 12), (1, "GPL-2.0"): (1.0, 20, 12)}


def test_windows_share_as_many_pairs_as_counted_one_by_one():
    rng = np.random.default_rng(3)
    for _ in range(300):
        counts, text = rng.integers(0, 3, 6), rng.integers(0, 8, 40)  # pairs 6 and 7 are unknown
        size, least = int(counts.sum()), float(rng.choice([0.5, 0.8]))
        if not size:
            continue
        known = np.flatnonzero(text < 6)
        shared = [int(np.minimum(np.bincount(text[i : i + size], minlength=8)[:6], counts).sum()) for i in range(40)]
        found = list(licences._windows(known + size, text[known], counts, least))
        assert all(start < size or shared[start - size] == n for start, n in found)
        most = max(shared)
        assert max((n for _, n in found), default=0) == (most if most >= least * size else 0)


def test_standard_notices_and_full_texts_are_found(spark):
    full = {n: t for n, t in licences.TEMPLATES if len(t) > 1000}
    assert {"AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MIT", "MPL-2.0", "Unlicense"} <= full.keys()
    texts = [(n, n, "Copyright 2020 A. Author\n\n" + t) for n, t in full.items()]
    gnu = """/* A tool.
     *
     * This program is free software: you can redistribute it and/or modify
     * it under the terms of the GNU {}General Public License as published by
     * the Free Software Foundation, either version 3 of the License, or
     * (at your option) any later version.
     */
    int main() { return 0; }"""
    texts += [("notice", n, gnu.replace("{}", kind)) for n, kind in (("GPL-3.0", ""), ("LGPL-3.0", "Lesser "), ("AGPL-3.0", "Affero "))]
    texts += [("line", "BSD-2-Clause", "# SPDX-License-Identifier: BSD-2-Clause\nimport os"), ("line", "GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-or-later")]
    df = spark.createDataFrame([(i, t) for i, (_, _, t) in enumerate(texts)], "id int, text string")
    best = {}
    for r in licences.scan(df).collect():
        best[r.id] = max(best.get(r.id, (0, "")), (r.n_words, r.licence))
    assert {i: name for i, (_, name) in best.items()} == {i: name for i, (_, name, _) in enumerate(texts)}


def response(body: bytes, http: str = "Content-Type: text/html; charset=latin-1", more: str = "") -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http}\r\n\r\n".encode() + body
    head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.example/\r\n{more}Content-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


def test_stated_digests_may_be_written_in_several_ways():
    hexadecimal = hashlib.sha256(b"x").hexdigest()
    assert warc.agrees(f"sha-256:{hexadecimal.upper()}", b"x") and warc.agrees(warc.digest(b"x").lower(), b"x")
    assert warc.agrees(f"sha256:{hexadecimal}", b"y") is False
    assert [warc.agrees(d, b"x") for d in (None, "", "crc:1", "x")] == [None] * 4


def test_derived_records_refer_to_their_response_and_can_be_read_again(spark):
    body = "<p>Été</p><nav>Menu</nav>".encode("latin-1")
    packed = gzip.compress(body)
    chunked = b"%x\r\n%s\r\n0\r\n\r\n" % (len(body), body)
    records = [
        response(body, more=f"WARC-Payload-Digest: {warc.digest(body)}\r\n"),
        response(packed, "Content-Encoding: gzip\r\nContent-Type: text/html; charset=latin-1", "WARC-Payload-Digest: sha1:WRONG\r\n"),
        response(chunked, "Transfer-Encoding: chunked\r\nContent-Type: text/html; charset=latin-1"),
        None, b"", b"junk", response(body).replace(b"response", b"request"),
    ]
    df = spark.createDataFrame([(i, r, "x") for i, r in enumerate(records)], "id int, record binary, date string")
    rows = warc.derivatives(df).collect()
    assert sorted((r.id, r.record_type) for r in rows) == [(i, t) for i in range(3) for t in ("conversion", "metadata")]
    assert {r.id: r.digest_matches for r in rows} == {0: True, 1: False, 2: None}
    for r in rows:
        _, stated, block = warc._head(r.record)
        headers = warc._by_name(stated)
        block = block[: int(headers["content-length"])]
        assert r.record == r.record[: -len(block) - 4] + block + b"\r\n\r\n"
        assert headers["warc-refers-to"] == r.refers_to == "<urn:uuid:1>" and headers["warc-block-digest"] == warc.digest(block)
        if r.record_type == "conversion":
            assert block.decode() == "Été\nMenu"
        else:
            assert dict(json.loads(block)["headers"])["Content-Type"].startswith("text/html")


def test_long_items_match_only_texts_that_hold_them(spark):
    rng = random.Random(9)
    words = [f"word{i}" for i in range(3000)]
    items = [(n, " ".join(rng.sample(words, n)) + ".") for n in (129, 130, 200, 257, 400)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    texts = [(n, "before " + text + " after") for n, text in items]
    texts += [(1000 + n, " ".join(text.split()[: n // 2])) for n, text in items]  # half of an item
    texts += [(2000 + n, " ".join(text.split()[-2:])) for n, text in items]
    texts += [(3000, " ".join(rng.choices(words, k=900)))]
    found = contamination.matches(spark.createDataFrame(texts, "id bigint, text string"), benchmark)
    assert sorted((r.id, r.item_id) for r in found.collect()) == [(n, n) for n, _ in items]


def test_odd_headers_of_responses():
    # A made-up response with repeated and broken headers.
    body = b"<p>hi</p>"
    for kind in (b"text/html; charset=idna", b"text/html; charset=undefined", b"text/html; charset=hex"):
        http = b"HTTP/1.1 200 OK\r\nSet-Cookie: a\r\nSet-Cookie: b\r\nContent-Type: " + kind + b"\r\n\r\n" + body
        record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-IP-Address: 1.2.3.4\r\nContent-Length: \xc2\xb2\r\n\r\n" + http
        facts = warc.derived(record)[0]["record"]
        assert facts.count(b"Set-Cookie") == 2 and b"1.2.3.4" in facts
    assert b"\r\n\r\n\r\n\r\n" in warc.derived(record.replace(b"Content-Type", b"Content-Encoding: br\r\nContent-Type"))[1]["record"]
