"""Topic reports checked against brute-force Python over the same rows (odd tables)."""

import collections
import datetime as dt

from paylens.plans import jobs
from paylens.sources import tables
from tests import ingest_rules
from tests.conftest import data_dir

ROOT = "odd"


def _messages(spark):
    return tables.messages(spark, data_dir(ROOT)).collect()


def _hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def test_throughput_and_reject_counts(spark):
    msgs = _messages(spark)
    want = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    reasons = collections.Counter()
    for m in msgs:
        reason, _ = ingest_rules.normalize(m.payload, m.broker_time)
        n = len(m.payload) if m.payload is not None else 0
        w = want[(m.topic, _hour(m.broker_time))]
        w[0] += 1
        w[1 if reason is None else 2] += 1
        w[3] += n
        w[4] = max(w[4], n)
        if reason is not None:
            reasons[reason] += 1
    got = {(r.topic, r.hour): [r.messages, r.accepted, r.rejected, r.payload_bytes, r.max_payload_bytes] for r in jobs.topic_hourly_throughput(spark, data_dir(ROOT)).collect()}
    assert got == dict(want)
    counts = {r.reason: r.messages for r in jobs.reject_reason_counts(spark, data_dir(ROOT)).collect()}
    assert counts == dict(reasons)


def test_since_group_commit_and_replay(spark):
    root = data_dir(ROOT)
    msgs = _messages(spark)
    commits = [c for c in tables.commits(spark, root).collect() if c.group_id == "txn-loader"]
    last = {}
    for c in sorted(commits, key=lambda c: (c.commit_time, c.commit_id)):
        last[(c.topic, c.part_no)] = c.committed_offset
    keep = {
        (m.topic, m.part_no, m.msg_offset)
        for m in msgs
        if (m.topic, m.part_no) not in last or m.msg_offset >= last[(m.topic, m.part_no)]
    }
    accepted = {
        (m.topic, m.part_no, m.msg_offset)
        for m in msgs
        if ingest_rules.normalize(m.payload, m.broker_time)[0] is None
    }
    got = {(r.topic, r.part_no, r.msg_offset) for r in jobs.ingest_since_group_commit(spark, root).collect()}
    assert got == keep & accepted
    since = dt.datetime(2026, 3, 20)
    late = {(m.topic, m.part_no, m.msg_offset) for m in msgs if m.broker_time >= since}
    got = {(r.topic, r.part_no, r.msg_offset) for r in jobs.replay_ingest_from_time(spark, root).collect()}
    assert got == late & accepted


def test_run_counts_add_up(spark):
    r = jobs.ingest_run_counts(spark, data_dir(ROOT)).first()
    assert r.messages_read == len(_messages(spark)) == r.rows_stored + r.rows_rejected


def test_reject_samples_are_rejects_and_bounded(spark):
    root = data_dir(ROOT)
    samples = jobs.reject_reason_samples(spark, root).collect()
    rejected = {
        (m.topic, m.part_no, m.msg_offset): ingest_rules.normalize(m.payload, m.broker_time)[0]
        for m in _messages(spark)
    }
    groups = collections.Counter()
    for s in samples:
        assert rejected[(s.topic, s.part_no, s.msg_offset)] == s.reason
        groups[(s.reason, s.hour)] += 1
    assert groups and max(groups.values()) <= 3
    per_group = collections.Counter(
        (reason, _hour(m.broker_time)) for m in _messages(spark)
        if (reason := rejected[(m.topic, m.part_no, m.msg_offset)]) is not None
    )
    assert groups == {g: min(3, n) for g, n in per_group.items()}
