"""What counts as one JSON object, and the text of its fields.  All payloads are made up for the test."""

import datetime as dt
import re

import pytest

from paylens.functions.payload import parse_object
from paylens.operators import ingest

BASE = '"transaction_id": 7, "amount": 2.5'
SCHEMA = "topic string, part_no int, msg_offset bigint, broker_time timestamp_ntz, msg_key binary, payload binary"


@pytest.fixture(scope="module")
def messages(spark):
    def make(payloads):
        rows = [("t", 0, i, dt.datetime(2026, 3, 2, 10), None, p.encode()) for i, p in enumerate(payloads)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


def test_only_exactly_one_object_is_accepted(messages):
    one = "{" + BASE + "}"
    bad = [one + one, one + "," + one, one + " junk}", one + "] junk}", one + "],[" + one, one + ",", "[" + one + "]", "1", ""]
    bad += [one + ',{"end":1}]', one + ',{"end":1}', one + ',{"end":1}]' + one]
    good = [one, " \n" + one + "\t "]
    reasons = [r.reason for r in ingest.normalize_messages(messages(bad + good)).orderBy("msg_offset").collect()]
    assert reasons == ["malformed"] * len(bad) + [None] * len(good)


@pytest.mark.parametrize(
    ("payload", "field", "text"),
    [
        ('{"b": 1, "status": {"b": 1.50, "a" : [2, "}"]}}', "status", '{"b": 1.50, "a" : [2, "}"]}'),
        ('{"x": {"amount": 1.5}, "amount": 1.50}', "amount", "1.50"),
        ('{"amount": 1.50, "x": {"amount": 1.5}}', "amount", "1.50"),
        ('{"amount": 4.328800e2}', "amount", "4.328800e2"),
        ('{"amount": 1, "note": "\\"amount\\": 9.0,", "amount": 2.0}', "amount", "2.0"),
        ('{"amount": NaN}', "amount", "NaN"),
        ('{"status": []}', "status", "[]"),
        ('{"status": "caf\\u00e9 "}', "status", "café "),
        ('{"status": null}', "status", None),
        ('{"user_id": -0, "amount": 1}', "user_id", "-0"),
        ('{"am\\u006fu\\u006Et": 1.50, "x": [[[[1]]]]}', "amount", "1.50"),
        ('{"am\\u006funt": 1.50, "amount": 2.50, "note": "amount"}', "amount", "2.50"),
        ('{"x": ' + "[" * 100 + "]" * 100 + ', "amount": 1.50 , "y": "amount"}', "amount", "1.50"),
        ('{"status":\t' + '{"a": [ 1.50,' * 50 + '"]}"' + "]}" * 50 + " \n}", "status", '{"a": [ 1.50,' * 50 + '"]}"' + "]}" * 50),
        ('{"note": "' + "\\n\\" * 20_000 + '"", "amount": 1.50}', "amount", "1.50"),
        ('{"note": "' + '\\n\\"' * 20_000 + '", "amount": 1.50}', "amount", "1.50"),
    ],
    ids=range(16),
)
def test_fields_keep_their_text(messages, payload, field, text):
    (row,) = ingest.decode_payloads(messages([payload])).collect()
    assert row[field] == text and len(row["keys"]) == len(set(row["keys"])) > 0


def test_wide_and_deep_payloads(messages):
    """Messages with very many fields keep their text, whatever their values are."""
    wide = ", ".join(f'"f{i}": {i}.50' for i in range(20_000))
    deep = ", ".join(f'"g{i}": {"[" * 9}{i}{"]" * 9}' for i in range(2_000))
    payloads = [f'{{{wide}, "transaction_id": 1, "amount": 2.50}}', f'{{"transaction_id": 1, "amount": 2.50, {deep}}}']
    rows = ingest.decode_payloads(messages(payloads)).orderBy("msg_offset").collect()
    assert [(r.amount, len(r["keys"])) for r in rows] == [("2.50", 20_002), ("2.50", 2_002)]
    assert [r.reason for r in ingest.normalize_messages(messages(payloads)).collect()] == [None, None]


def test_malformed_payloads_have_no_fields(messages):
    rows = ingest.decode_payloads(messages(["{" + BASE, "{" + BASE + "} {}"])).drop("topic", "part_no", "msg_offset").collect()
    assert [set(r) for r in rows] == [{None}, {None}]


def test_statuses_and_event_times(messages):
    statuses = ["{}", "[]", '""', "0", "false", "null"]
    payloads = ["{" + BASE + f', "status": {s}' + "}" for s in statuses]
    payloads.append("{" + BASE + ', "event_time": "2026-03-02T09:00:00\\n"}')
    rows = ingest.normalize_messages(messages(payloads)).orderBy("msg_offset").collect()
    assert [r.status for r in rows] == ["{}", "[]", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN"]
    assert rows[-1].event_time == dt.datetime(2026, 3, 2, 10)


def test_conversions_are_small_enough_to_be_compiled(spark, messages, capsys):
    """The virtual machine interprets methods of over 8,000 bytes, which halves the speed of the ingest."""
    ingest.normalize_messages(messages(["{" + BASE + "}"])).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_text_that_closes_the_array_around_it_is_no_object(spark):
    """The texts are made up for the test."""
    texts = ['{"a": 1}', '{"a": [1]}', '{"a": 1},{"end":1}]', '{"a": 1},{"end":1}', '{"a": 1},{"b":', '{"a": "x', '{"a": 1} {"a": 1}', '{"a": "\\', "{"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = rows.select("i", parse_object(rows.t).isNotNull().alias("whole")).orderBy("i").collect()
    assert [r.whole for r in got] == [True, True] + [False] * 7
