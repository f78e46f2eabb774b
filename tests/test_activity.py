"""Active users from stored hourly summaries, against exact counts."""

import datetime as dt

import pytest

from paylens.plans import activity, jobs
from paylens.session import new_work_dir
from paylens.sources import tables
from tests.conftest import data_dir


def near(found, exact):
    return found == 0 if exact == 0 else abs(found - exact) <= max(1, exact * 0.05)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_date_and_span_is_near_the_exact_number(spark, scale):
    users, spans = {}, (1, 7, 30)
    for r in tables.raw(spark, data_dir(scale)).filter("amount > 0").select("event_time", "user_id").collect():
        users.setdefault(r.event_time.date(), set()).add(r.user_id)
    days = (max(users) - min(users)).days + 1
    exact = {}
    for day in (min(users) + dt.timedelta(n) for n in range(days)):
        for span in spans:
            seen = set().union(*(users.get(day - dt.timedelta(n), set()) for n in range(span)))
            exact[day, span] = len(seen - {None, -1})
    rows = jobs.active_users(spark, data_dir(scale), spans).collect()
    found = {(r.event_date, r.span_days): r.active_users for r in rows}
    assert len(rows) == len(found) and found.keys() == exact.keys()
    assert [k for k in exact if not near(found[k], exact[k])] == []


def test_summaries_merge_over_loads_and_repeated_loads_change_nothing(spark):
    folder = new_work_dir(spark, "t-activity")

    def add(*rows):
        stored = [(dt.datetime(2026, 3, day, hour), user) for day, hour, user in rows]
        activity.add_hours(spark.createDataFrame(stored, "event_time timestamp_ntz, user_id int"), folder)

    add((1, 5, 1), (1, 5, 2), (1, 6, 2), (4, 0, -1), (4, 1, None))
    late = [(1, 5, 3), (2, 23, 1)]
    add(*late)
    add(*late)
    hours = activity.read_hours(spark, folder)
    found = {(r.event_date.day, r.span_days): r.active_users for r in activity.active_users(hours, [1, 2]).collect()}
    assert found == {(1, 1): 3, (1, 2): 3, (2, 1): 1, (2, 2): 3, (3, 1): 0, (3, 2): 1, (4, 1): 0, (4, 2): 0}

    def between(*span):
        return activity.users_between(hours, *(dt.datetime(2026, 3, *t) for t in span)).first()[0]

    assert between((1, 5), (1, 6)) == 3 and between((1, 6), (2, 23)) == 1 and between((1, 6), (3, 0)) == 2
    assert between((9, 0), (9, 1)) == 0
