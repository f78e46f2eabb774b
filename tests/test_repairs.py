"""Imports into the raw table and repairs of it: exact values, nothing lost, and safe to run again."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paylens import schemas
from paylens.operators.payments import count_differences, next_success_after_failure
from paylens.operators.topic import payload_field_types
from paylens.plans import cycles, repairs
from paylens.session import new_work_dir
from paylens.sources.store import Store, read_raw_table

T0 = dt.datetime(2026, 3, 10, 10)


def row(i, tid, user, status="SUCCESS", event=T0, minutes=1):
    # A made-up raw transaction.
    return i, tid, user, Decimal("5.00"), "EUR", status, event, event + dt.timedelta(minutes=minutes), False


def test_repairs_cover_imported_rows_and_ingest_loads(spark):
    store = Store(new_work_dir(spark, "t-repairs"))
    raw = [row(1, 7, 3), row(2, 7, 3, minutes=0), row(3, 7, None), row(4, 7, None), row(5, 8, 4, None)]
    repairs.store_raw_table(spark.createDataFrame(raw, schemas.RAW), store)
    # Made-up messages: a third copy of event 7, and a new event.
    texts = [f'{{"transaction_id": {t}, "user_id": 3, "amount": 5, "status": "SUCCESS", "event_time": "{T0.isoformat()}"}}' for t in (7, 9)]
    messages = spark.createDataFrame([(0, i, T0 + dt.timedelta(hours=1), "t", None, x.encode()) for i, x in enumerate(texts)], schemas.MESSAGES)
    cycles.refresh_cycle(spark, messages, store)
    assert cycles.read_clean(spark, store).count() == 7

    repairs.remove_replayed_rows(spark, store)
    kept = {r.id: r for r in read_raw_table(spark, store).collect()}
    removed = repairs.read_set_aside(spark, store, repairs.REMOVED)
    assert sorted(i for i in kept if i < 6) == [2, 3, 5] and sorted(r.transaction_id for r in kept.values()) == [7, 7, 8, 9]
    assert sorted(r.kept_id for r in removed.collect()) == [2, 2, 3]
    repairs.remove_replayed_rows(spark, store)
    assert {r.id: r for r in read_raw_table(spark, store).collect()} == kept
    assert repairs.read_set_aside(spark, store, repairs.REMOVED).count() == 3

    repairs.anonymize_users(spark, store, [3, 99])
    assert {r.id: r.user_id for r in read_raw_table(spark, store).collect()} == {
        i: -1 if r.user_id == 3 else r.user_id for i, r in kept.items()
    }
    assert cycles.read_clean(spark, store).filter("user_id = 3").count() == 0
    cycles.refresh_cycle(spark, messages, store)  # nothing new: the loads do not bring the user or the copies back
    clean = cycles.read_clean(spark, store)
    assert clean.count() == 4 and clean.filter("user_id = 3").count() == 0


def test_import_keeps_values_and_sets_misfits_aside(spark, tmp_path):
    # A made-up dump, with records that break each rule.
    good = '1,10,5,1.50,"","two\nlines, ""q""",2026-03-10 10:00:00.000001,2026-03-10 10:00:01,t\n2,11,,-2.00,, x ,2026-03-10 10:00:00,2026-03-10 10:00:01,\n'
    bad = [
        "3,x,5,1.50,EUR,S,2026-03-10 10:00:00,2026-03-10 10:00:01,f",
        "4,10,5,,EUR,S,2026-03-10 10:00:00,2026-03-10 10:00:01,f",
        "5,10,5,1.50,EURO,S,2026-03-10 10:00:00,2026-03-10 10:00:01,f",
        "6,10,5,1.50,EUR,S,2026-02-30 10:00:00,2026-03-10 10:00:01,f",
        "7,10,5",
    ]
    (tmp_path / "part1.csv").write_text(",".join(schemas.RAW.fieldNames()) + "\n" + good + "\n".join(bad) + "\n")
    store = Store(new_work_dir(spark, "t-import"))
    repairs.import_dump(spark, str(tmp_path), store)
    second = dt.timedelta(seconds=1)
    assert sorted(tuple(r) for r in read_raw_table(spark, store).collect()) == [
        (1, 10, 5, Decimal("1.50"), "", 'two\nlines, "q"', T0 + dt.timedelta(microseconds=1), T0 + second, True),
        (2, 11, None, Decimal("-2.00"), None, " x ", T0, T0 + second, None),
    ]
    refused = [r.record for r in repairs.read_set_aside(spark, store, repairs.REFUSED).collect()]
    assert len(refused) == len(bad) and "7,10,5" in refused and any('"currency":"EURO"' in r for r in refused)


def test_next_success_across_hours_and_ties(spark):
    minute = dt.timedelta(minutes=1)
    rows = [
        row(1, 1, 3, " failed "), row(2, 1, 3, "SUCCESS", T0), row(9, 1, 3, "success", T0 + 5 * minute),
        row(4, 1, 3, "SUCCESS", T0 + 5 * minute), row(5, 1, 3, "FAILED", T0 + 6 * minute),
        row(6, 1, 3, "SUCCESS", T0 + 500 * minute), row(7, 1, 3, "FAILED", T0 + 500 * minute), row(8, 1, -1, "FAILED"),
    ]
    found = next_success_after_failure(spark.createDataFrame(rows, schemas.RAW)).collect()
    assert {r.id: (r.success_id, r.seconds_to_success) for r in found} == {1: (4, 300.0), 5: (6, 29640.0), 7: (None, None)}


def test_field_types_count_the_last_value_of_a_repeated_key(spark):
    # Made-up payloads.
    texts = ['{"a": 1, "b": [1], "a": "x"}', '{"a": NaN, "B ": {"a": 1}, "c": null}', '{"a": "1"} {}', "[1]", "{}"]
    messages = spark.createDataFrame([(0, i, T0, "t", None, x.encode()) for i, x in enumerate(texts)], schemas.MESSAGES)
    found = {(r.field, r.value_type): r.messages for r in payload_field_types(messages).collect()}
    assert found == {("a", "string"): 1, ("b", "array"): 1, ("a", "number"): 1, ("B ", "object"): 1, ("c", "null"): 1}


def test_count_differences_treats_null_as_a_value(spark):
    rows = spark.createDataFrame([row(1, 1, None), row(2, 1, None), row(3, 2, 5), row(4, 3, 5, "a")], schemas.RAW)
    (one,) = count_differences(rows, rows.filter(F.col("id") != 2)).collect()
    assert (one.transaction_id, one.user_id, one.topic_count, one.stored_count) == (1, None, 2, 1)
