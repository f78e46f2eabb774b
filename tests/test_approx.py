"""Approximate reports stay within the error each one promises, checked against exact DuckDB answers."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from paylens.operators import approx
from paylens.plans import jobs
from tests.conftest import data_dir

CLEAN = "(SELECT * FROM read_parquet('{root}/txn_raw.parquet') WHERE amount > 0)"


def exact(root, sql):
    return duckdb.connect().execute(sql.format(clean=CLEAN.format(root=root))).fetchall()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_users_per_hour(spark, scale):
    root = data_dir(scale)
    truth = {
        h: (n, d)
        for h, n, d in exact(root, "SELECT date_trunc('hour', event_time), count(*), count(DISTINCT user_id) FROM {clean} GROUP BY 1")
    }
    got = jobs.approx_distinct_users_per_hour(spark, root).collect()
    assert len(got) == len(truth)
    for r in got:
        n, d = truth[r.event_hour]
        assert r.transaction_count == n
        assert abs(r.distinct_users - d) <= 0.05 * d and (d == 0 or r.distinct_users >= 1)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_transactions(spark, scale):
    root = data_dir(scale)
    n, d = exact(root, "SELECT count(*), count(DISTINCT transaction_id) FROM {clean}")[0]
    r = jobs.approx_distinct_transactions(spark, root).first()
    assert r.clean_rows == n and abs(r.distinct_transactions - d) <= 0.02 * d


def test_distinct_transactions_over_many_sets(spark):
    sets = spark.range(300 * 60_000).select((F.col("id") % 300).alias("set"), F.xxhash64("id").alias("transaction_id"))
    worst = sets.groupBy("set").agg(approx.distinct_estimate("transaction_id", approx.DISTINCT_IDS_LG_K).alias("n"))
    assert worst.agg(F.max(F.abs(F.col("n") - 60_000))).first()[0] <= 0.02 * 60_000


def _rank_ok(values, got, percent):
    values = sorted(values)
    n = len(values)
    target = max(math.ceil(percent * n / 100), 1)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_latency_percentiles_and_median(spark, scale):
    root = data_dir(scale)
    lat, amt = {}, {}
    for h, l, a in exact(
        root,
        "SELECT date_trunc('hour', event_time), (epoch_us(processing_time) - epoch_us(event_time)) / 1e6, amount FROM {clean}",
    ):
        lat.setdefault(h, []).append(l)
        amt.setdefault(h, []).append(a)
    for r in jobs.approx_latency_percentiles(spark, root).collect():
        assert r.transaction_count == len(lat[r.event_hour])
        for col, p in (("p50", 50), ("p95", 95), ("p99", 99)):
            assert _rank_ok(lat[r.event_hour], r[col], p), (r, col)
    for r in jobs.approx_median_amount_per_hour(spark, root).collect():
        assert _rank_ok(amt[r.event_hour], r.median_amount, 50)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_heavy_users(spark, scale):
    root = data_dir(scale)
    n = exact(root, "SELECT count(*) FROM {clean}")[0][0]
    counts = dict(exact(root, "SELECT user_id, count(*) FROM {clean} WHERE user_id IS NOT NULL GROUP BY 1"))
    got = {r.user_id: r.est_rows for r in jobs.approx_heavy_users(spark, root).collect()}
    for u, c in counts.items():
        if c > 0.01 * n:
            assert u in got
        if c < 0.005 * n:
            assert u not in got
    for u, est in got.items():
        assert abs(est - counts[u]) <= 0.001 * n
