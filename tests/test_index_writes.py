"""Changed documents on their way to a search index."""

import datetime as dt
import functools

import pytest

from paylens.operators import documents
from paylens.plans import cycles, jobs
from paylens.session import new_work_dir
from paylens.sources.store import Store
from paylens.sources.tables import write_documents
from tests.conftest import data_dir

VALUES = ("hour", "transaction_count", "total_amount", "avg_amount")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_last_writes_are_the_documents_of_all_rows_and_idle_runs_write_nothing(spark, scale):
    root = data_dir(scale)
    writes = jobs.scheduled_index_writes(spark, root).orderBy("run_no").collect()
    assert {r.run_no for r in writes} == {1, 2, 3, 4}
    assert len({(r.run_no, r.doc_id) for r in writes}) == len(writes)
    last = {}
    for r in writes:
        values = tuple(r[c] for c in VALUES)
        assert last.get(r.doc_id) != values  # only changes are written
        last[r.doc_id] = values
    assert last == {r.doc_id: tuple(r[c] for c in VALUES) for r in jobs.metric_documents(spark, root).collect()}


def test_no_rows_before_the_first_run(spark):
    found = jobs.scheduled_index_writes(spark, data_dir("sf0.001"), [dt.datetime(2020, 1, 1)])
    assert found.columns[0] == "run_no" and found.isEmpty()


def test_a_run_that_failed_after_sending_sends_the_same_documents_again(spark, monkeypatch):
    work = new_work_dir(spark, "t-index")
    store, send = Store(f"{work}/store"), functools.partial(write_documents, target=f"{work}/index", fmt="json")
    hours = [(dt.datetime(2026, 3, 1, hour), 1, 2.5, 2.5) for hour in (1, 2)]
    docs = documents.metric_documents(
        spark.createDataFrame(hours, "hour timestamp_ntz, transaction_count int, total_amount double, avg_amount double"),
        dt.datetime(2026, 4, 1),
    )
    with monkeypatch.context() as patch:
        patch.setattr(cycles.versioned, "publish", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            cycles.export_changes(spark, docs, store, send)
    assert cycles.export_changes(spark, docs, store, send) is not None
    assert cycles.export_changes(spark, docs, store, send) is None
    sent = spark.read.json(f"{work}/index")
    assert sent.count() == 4 and sent.distinct().count() == 2
    assert sorted(r.doc_id for r in cycles.read_index(spark, store).collect()) == ["2026-03-01T01:00:00", "2026-03-01T02:00:00"]
