"""Refused messages that are ingested again after corrections."""

import datetime as dt

from paylens import schemas
from paylens.plans import cycles, jobs, retries
from paylens.session import new_work_dir
from paylens.sources.store import Store, read_quarantine, read_raw_rows
from tests.compare import assert_same_rows
from tests.conftest import data_dir

# Made-up messages with known producer faults.
LONG = "é" * 25
FAULTY = [
    '{"transaction_id": 1, "amount": 2.5}',
    '{"transaction_id": 2, "amount": 2.5, "user_id": null}',
    '{"transaction_id": 3, "amount": 2.5, "currency": "EURO"}',
    '{"transaction_id": 4, "amount": 2.5, "currency": "euro"}',
    '{"transaction_id": 5, "amount": 2.5, "status": "' + LONG + '"}',
    '{"transaction_id": 6, "amount": 1e9, "user_id": null}',
    "not json",
]


def test_a_retry_accepts_what_corrections_mend_and_renews_the_reasons_of_the_rest(spark):
    store = Store(new_work_dir(spark, "t-retry"))
    sent = dt.datetime(2026, 3, 20)
    rows = [(0, i, sent, "t", None, text.encode()) for i, text in enumerate(FAULTY)]
    cycles.ingest_batch(spark, spark.createDataFrame(rows, schemas.MESSAGES), store)

    def quarantine():
        return {r.msg_offset: r.reason for r in read_quarantine(spark, store).collect()}

    before = {1: "bad_type", 2: "constraint", 3: "constraint", 4: "constraint", 5: "bad_type", 6: "malformed"}
    assert quarantine() == before
    assert retries.retry_refused(spark, store, {}) == {"accepted": 0, "new_reason": 0}
    assert quarantine() == before

    assert retries.retry_refused(spark, store, retries.KNOWN_FAULTS) == {"accepted": 3, "new_reason": 1}
    assert quarantine() == {3: "constraint", 5: "constraint", 6: "malformed"}
    assert retries.retry_refused(spark, store, retries.KNOWN_FAULTS) == {"accepted": 0, "new_reason": 0}
    stored = {r.msg_offset: r for r in read_raw_rows(spark, store).collect()}
    assert sorted(stored) == [0, 1, 2, 4]
    assert stored[1].user_id == -1 and stored[2].currency == "EUR" and stored[4].status == LONG[:20]
    assert {r.processing_time for r in stored.values()} == {sent}

    # Other corrections later still find the rest; the clean table takes the accepted rows in with its next refresh.
    assert retries.retry_refused(spark, store, {"currency": retries.replaced("euro", "EUR")}) == {"accepted": 1, "new_reason": 1}
    assert quarantine() == {5: "bad_type", 6: "malformed"}
    cycles.refresh_clean(spark, store)
    assert cycles.read_clean(spark, store).count() == 5


def test_accepted_and_remaining_messages_are_those_of_the_first_quarantine(spark):
    root = data_dir("odd")
    accepted = jobs.retry_rejected_messages(spark, root)
    assert accepted.columns == jobs.ingest_messages_batch(spark, root).columns
    refused = jobs.ingest_rejects(spark, root).select(*schemas.MESSAGE_KEY)
    keys = accepted.select(*schemas.MESSAGE_KEY)
    assert keys.count() > 0 and keys.exceptAll(refused).isEmpty()
    assert_same_rows(jobs.retry_rejected_messages(spark, root, {}).collect(), [])
