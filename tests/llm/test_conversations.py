"""Repairs of conversations against a search over all edits, on small invented chats."""

import hashlib
import heapq
import random
import re

import pytest

from paylens.llm import conversations as C


def plain_faults(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        body = re.sub(r"[\x20\x09-\x0D]+", "", text)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def plain_repair(rows, faults):
    """The cheapest edits, then the least by their letters, by trying them in that order."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, roles, lines = heapq.heappop(queue)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(lines)
        end = roles[-1:]
        if (i, end) in done:
            continue
        done.add((i, end))
        following = {"": "su", "s": "u", "u": "a", "a": "u"}[end]
        speaker = {"u": "user", "a": "assistant"}[following[-1]]
        heapq.heappush(queue, (cost + 2, audit + "I", i, roles + speaker[0], (*lines, speaker + ":")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, roles, lines))
            if faults[i] in (None, "truncated"):
                more = faults[i] is not None
                if role[:1] and role[:1] in following:
                    heapq.heappush(queue, (cost + more, audit + "K", i + 1, roles + role[0], (*lines, f"{role}:{text}")))
                heapq.heappush(queue, (cost + 2 + more, audit + "R", i + 1, roles + speaker[0], (*lines, f"{speaker}:{text}")))


def plain_report(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = plain_faults(rows)
    cost, audit, lines = plain_repair(rows, faults)
    turns = [t for t, _, _ in rows if t is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:], strict=False)]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def chats():
    """Invented chats with every kind of fault."""
    rng = random.Random(2)
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, ""]
    texts = ["Hello.", "What is this?", "It is a test!", "cut off", "Fine. ", "", " \n", None, "Über uns.\n"]
    made = {}
    for conv in range(150):
        turns = rng.choices([None, *range(12)], k=rng.randrange(1, 12))
        made[conv] = [(t, rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"Text {rng.random()}.") for t in turns]
    made[None] = [(0, "user", "No id."), (1, "assistant", "None.")]
    made[900] = [(i, ("user", "assistant")[i % 2], f"{i}.") for i in range(40)]
    made[901] = [(i, rng.choice(roles), f"{i}.") for i in range(90)]
    return made


@pytest.mark.parametrize("chunk", [4096, 3])
def test_reports(spark, chats, chunk, monkeypatch):
    monkeypatch.setattr(C, "CHUNK", chunk)
    rows = [(conv, *row) for conv, turns in chats.items() for row in turns]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    names = spark.createDataFrame([(c,) for c in [*chats, 5000]], "conv_id bigint")
    got = {r.conv_id: tuple(r)[1:] for r in C.report(names, frame).collect()}
    want = {conv: plain_report(turns) for conv, turns in chats.items()}
    want[5000] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == want


def test_empty_table_and_other_columns(spark):
    frame = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string, place int, edit string")
    assert C.report(frame, frame).count() == 0
    frame = spark.createDataFrame([(1, 0, "user", "Hi.", 7, "x")], frame.schema)
    assert [r.audit for r in C.report(frame, frame).collect()] == ["KI"]
