"""The Spark ingest agrees, message by message, with a plain-Python statement of its rules."""

import datetime as dt

import pytest

from paylens.operators import ingest
from paylens.sources import tables
from tests import ingest_rules
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_normalize_matches_rules(spark, scale):
    msgs = tables.messages(spark, data_dir(scale))
    got = {
        (r.topic, r.part_no, r.msg_offset): r
        for r in ingest.normalize_messages(msgs).collect()
    }
    source = msgs.select("topic", "part_no", "msg_offset", "broker_time", "payload").collect()
    assert len(got) == len(source)
    bad = []
    for m in source:
        reason, row = ingest_rules.normalize(m.payload, m.broker_time)
        g = got[(m.topic, m.part_no, m.msg_offset)]
        mine = (
            g.transaction_id, g.user_id, g.amount, g.currency, g.status,
            g.event_time, g.processing_time, g.is_late_event,
        )
        if g.reason != reason or (row is not None and mine != row):
            bad.append((bytes(m.payload or b"")[:160], reason, row, g.reason, mine))
    assert not bad, bad[:5]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_decode_matches_rules(spark, scale):
    msgs = tables.messages(spark, data_dir(scale))
    got = {(r.topic, r.part_no, r.msg_offset): r for r in ingest.decode_payloads(msgs).collect()}
    bad = []
    for m in msgs.select("topic", "part_no", "msg_offset", "payload").collect():
        keys, fields = ingest_rules.decode(m.payload)
        g = got[(m.topic, m.part_no, m.msg_offset)]
        mine = [g.transaction_id, g.user_id, g.amount, g.currency, g.status, g.event_time]
        if (g["keys"] if g["keys"] is None else list(g["keys"])) != keys or mine != fields:
            bad.append((bytes(m.payload or b"")[:160], keys, fields, g["keys"], mine))
    assert not bad, bad[:5]


def test_single_event_cases(spark):
    clock = dt.datetime(2026, 1, 1, 12, 0, 0)
    base = '{"transaction_id": 1, "user_id": 7, "amount": 10.0, "currency": "EUR", "status": "SUCCESS", "event_time": "2026-01-01T12:00:00"}'
    cases = [
        base,
        base.replace('"amount": 10.0', '"amount": 1.005'),
        base.replace('"amount": 10.0', '"amount": "3.5"'),
        base.replace('"amount": 10.0', '"amount": 4.328800e2'),
        base.replace('"transaction_id": 1', '"transaction_id": 1.9'),
        base.replace('"transaction_id": 1', '"transaction_id": " 12 "'),
        base.replace('"transaction_id": 1', '"transaction_id": "1.9"'),
        base.replace('"transaction_id": 1', '"transaction_id": true'),
        base.replace('"user_id": 7, ', ""),
        base.replace('"user_id": 7', '"user_id": null'),
        base.replace('"user_id": 7', '"user_id": 2147483648'),
        base.replace('"amount": 10.0', '"amount": NaN'),
        base.replace('"amount": 10.0', '"amount": 100000000'),
        base.replace('"amount": 10.0', '"amount": 99999999.995'),
        base.replace('"currency": "EUR"', '"currency": "EURO"'),
        base.replace('"currency": "EUR"', '"currency": null'),
        base.replace('"currency": "EUR", ', ""),
        base.replace('"status": "SUCCESS"', '"status": 0'),
        base.replace('"status": "SUCCESS"', '"status": false'),
        base.replace('"status": "SUCCESS"', '"status": ""'),
        base.replace('"status": "SUCCESS"', '"status": " PENDING "'),
        base.replace('"status": "SUCCESS"', '"status": "\\u00c9CHOU\\u00c9"'),
        base.replace("2026-01-01T12:00:00", "2026-01-01T11:58:59"),
        base.replace("2026-01-01T12:00:00", "2026-01-01T11:58:59.000001"),
        base.replace("2026-01-01T12:00:00", "2025-12-31T11:59:30"),
        base.replace("2026-01-01T12:00:00", "2026-01-01T12:00:05"),
        base.replace("2026-01-01T12:00:00", "2026-01-01"),
        base.replace("2026-01-01T12:00:00", "2026-01-01 11"),
        base.replace("2026-01-01T12:00:00", "2026-02-30T10:00:00"),
        base.replace("2026-01-01T12:00:00", "2026-01-01T09:00:00Z"),
        base.replace('"2026-01-01T12:00:00"', "1767268800"),
        base + " trailing",
        "{bad",
        "[1]",
        "null",
        "",
        '{"transaction_id": 5, "amount"',
    ]
    # Made-up payloads, one per rule, plus one that is not valid UTF-8.
    payloads = [c.encode("utf-8") for c in cases] + [b'\xff\xfe{"amount": 1}', None]
    rows = [("t", 0, i, clock, None, p) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "topic string, part_no int, msg_offset bigint, broker_time timestamp_ntz, msg_key binary, payload binary")
    got = {r.msg_offset: r for r in ingest.normalize_messages(df).collect()}
    for i, p in enumerate(payloads):
        reason, row = ingest_rules.normalize(p, clock)
        g = got[i]
        assert g.reason == reason, (p, g.reason, reason)
        if row is not None:
            mine = (g.transaction_id, g.user_id, g.amount, g.currency, g.status, g.event_time, g.processing_time, g.is_late_event)
            assert mine == row, (p, mine, row)
