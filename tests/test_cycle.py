"""The scheduled cycle, run repeatedly on one store: new messages only, touched dates only, safe to retry."""

import datetime as dt

import pytest

from paylens import schemas
from paylens.plans import cycles
from paylens.session import new_work_dir
from paylens.sources import datetable
from paylens.sources.store import Store

NOW = dt.datetime(2026, 4, 1)


def send(spark, folder, name, times):
    # Made-up messages, one per event time; the last one is refused.
    texts = [f'{{"transaction_id": {i}, "amount": 2.5, "event_time": "{t}"}}' for i, t in enumerate(times)] + ["{}"]
    rows = [(0, i, dt.datetime(2026, 3, 20), name, None, text.encode()) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, schemas.MESSAGES).coalesce(1).write.parquet(f"{folder}/{name}")


def test_each_run_takes_in_what_is_new_and_a_retry_completes_a_failed_run(spark, monkeypatch):
    work = new_work_dir(spark, "t-cycle")
    store = Store(f"{work}/store")

    def run():
        stream = spark.readStream.schema(schemas.MESSAGES).parquet(f"{work}/topic/*/part-*.parquet")
        return cycles.scheduled_cycle(spark, stream, store, NOW)

    def counts():
        documents = {r.doc_id[:13]: r.transaction_count for r in cycles.read_index(spark, store).collect()}
        hours = {r.hour.isoformat()[:13]: r.transaction_count for r in spark.table(cycles.HOURLY_VIEW).collect()}
        assert documents == hours
        return hours

    send(spark, f"{work}/topic", "a", ["2026-03-10T10:00:00", "2026-03-10T11:00:00", "2026-03-12T10:00:00"])
    assert run() == cycles.CycleRun(4, 3, 1, 2, 3)
    assert counts() == {"2026-03-10T10": 1, "2026-03-10T11": 1, "2026-03-12T10": 1}

    # The next run fails once before its clean rows are stored, and once before its documents are.
    send(spark, f"{work}/topic", "b", ["2026-03-10T10:30:00", "2026-03-10T12:00:00"])
    for broken in ("refresh_clean", "export_changed_hours"):
        with monkeypatch.context() as patch:
            patch.setattr(cycles, broken, lambda *args: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                run()
    assert run() == cycles.CycleRun(0, 0, 0, 0, 0)
    assert counts() == {"2026-03-10T10": 2, "2026-03-10T11": 1, "2026-03-10T12": 1, "2026-03-12T10": 1}
    newest = datetable._committed(spark, store.clean)[0]
    assert newest == (2, False, ["event_date=2026-03-10"])  # the other date was left alone


def test_new_rows_are_searched_for_their_hours_once(spark, monkeypatch):
    work = new_work_dir(spark, "t-cycle-hours")
    store, searched, search = Store(f"{work}/store"), [], cycles._changed_hours
    monkeypatch.setattr(cycles, "_changed_hours", lambda rows: searched.append(search(rows)) or searched[-1])

    def run():
        searched.clear()
        stream = spark.readStream.schema(schemas.MESSAGES).parquet(f"{work}/topic/*/part-*.parquet")
        changed = cycles.scheduled_cycle(spark, stream, store, NOW).hours_changed
        return changed, len(searched), {r.doc_id[:13]: r.transaction_count for r in cycles.read_index(spark, store).collect()}

    send(spark, f"{work}/topic", "a", ["2026-03-10T10:00:00", "2026-03-12T10:00:00"])
    assert run() == (2, 1, {"2026-03-10T10": 1, "2026-03-12T10": 1})
    send(spark, f"{work}/topic", "b", ["2026-03-10T10:30:00"])
    assert run() == (1, 1, {"2026-03-10T10": 2, "2026-03-12T10": 1})

    # A run that fails before its documents are stored leaves their hours to the next one, which has new hours of its own.
    send(spark, f"{work}/topic", "c", ["2026-03-12T10:30:00"])
    with monkeypatch.context() as patch:
        patch.setattr(cycles, "export_changed_hours", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    send(spark, f"{work}/topic", "d", ["2026-03-13T10:00:00"])
    assert run() == (1, 2, {"2026-03-10T10": 2, "2026-03-12T10": 2, "2026-03-13T10": 1})

    send(spark, f"{work}/topic", "e", [])  # only a refused message
    assert run()[0] == 0
