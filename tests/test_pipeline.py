"""Stored tables, cycles and exports: round trips, repeat runs and the invariants between reports."""

import datetime as dt
import re
from decimal import Decimal as D

from pyspark.sql import functions as F

from paylens import schemas
from paylens.operators import documents, hourly, ingest
from paylens.operators.clean import clean_transactions, filter_clean
from paylens.plans import cycles, jobs
from paylens.session import new_work_dir
from paylens.sources import tables, topic_io
from paylens.sources.store import Store, read_quarantine, read_raw_rows
from tests.compare import assert_same_rows
from tests.conftest import data_dir

ROOT = "sf0.001"


def test_ingest_counts_and_idle_rerun(spark):
    root = data_dir("odd")
    msgs = tables.messages(spark, root)
    store = Store(new_work_dir(spark, "t-ingest"))
    first = cycles.ingest_batch(spark, msgs, store)
    assert first["messages_read"] == msgs.count()
    assert first["messages_read"] == first["rows_stored"] + first["rows_rejected"]
    assert read_raw_rows(spark, store).count() == first["rows_stored"]
    assert read_quarantine(spark, store).count() == first["rows_rejected"]
    assert cycles.ingest_batch(spark, msgs, store) == {"messages_read": 0, "rows_stored": 0, "rows_rejected": 0}
    assert read_raw_rows(spark, store).count() == first["rows_stored"]


def test_refresh_cycle_counts_late_arrivals(spark):
    root = data_dir(ROOT)
    got = jobs.refresh_hourly_cycle(spark, root).collect()
    accepted = ingest.accepted_rows(ingest.normalize_messages(tables.messages(spark, root)), with_key=False)
    both = tables.raw(spark, root).select(*schemas.RAW_FIELDS).unionByName(accepted)
    assert_same_rows(got, hourly.hourly_metrics(filter_clean(both)).collect())
    assert spark.table(cycles.HOURLY_VIEW).count() == len(got)


def test_refresh_and_export_keeps_old_documents(spark):
    root = data_dir(ROOT)
    final = {r.doc_id: r for r in jobs.refresh_and_export_cycle(spark, root).collect()}
    before = {r.doc_id: r for r in jobs.current_index_state(spark, root).collect()}
    fresh = {r.hour: r for r in jobs.refresh_hourly_cycle(spark, root).collect()}
    assert set(before) <= set(final)
    assert len(final) == len(set(before) | {h.strftime("%Y-%m-%dT%H:%M:%S") for h in fresh})
    for h, r in fresh.items():
        doc = final[h.strftime("%Y-%m-%dT%H:%M:%S")]
        assert doc.transaction_count == r.transaction_count
        assert doc.export_time == "2026-04-01T00:00:00.250000"


def test_rebuild_twice_gives_same_table(spark):
    raw = tables.raw(spark, data_dir(ROOT))
    store = Store(new_work_dir(spark, "t-rebuild"))
    cycles.rebuild_clean(raw, store)
    first = cycles.read_clean(spark, store).collect()
    cycles.rebuild_clean(raw, store)
    assert_same_rows(cycles.read_clean(spark, store).collect(), first)


def test_clean_rows_are_computed_once_and_a_busy_day_is_split(spark):
    # Made-up transactions, nearly all on one day; some come twice, some lack a user or an amount above zero.
    ids = spark.range(0, 60_000, 1, 6).unionByName(spark.range(0, 60_000, 3, 2))
    time = F.expr("timestamp_ntz'2026-03-10 00:00:00' + make_dt_interval(if(id % 100 = 0, id % 7, 0), 0, 0, id * 7919 % 86400)")
    raw = ids.select(
        "id", F.col("id").alias("transaction_id"), F.expr("if(id % 5 = 0, null, id % 50)").cast("int").alias("user_id"),
        (F.col("id") % 90).cast("decimal(10,2)").alias("amount"), F.lit("EUR").alias("currency"), F.lit(None).cast("string").alias("status"),
        time.alias("event_time"), time.alias("processing_time"), F.lit(False).alias("is_late_event"),
    )
    assert "rangepartitioning" not in cycles.clean_layout(raw.withColumn("event_date", F.to_date("event_time")))._jdf.queryExecution().toString()
    store, size = Store(new_work_dir(spark, "t-busy-day")), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    old = spark.conf.get(size)
    spark.conf.set(size, "200k")
    try:
        cycles.rebuild_clean(raw, store)
    finally:
        spark.conf.set(size, old)
    clean = cycles.read_clean(spark, store)
    assert clean.exceptAll(clean_transactions(raw)).count() == 0 and clean.count() == filter_clean(raw).count()
    files = clean.groupBy("event_date", F.input_file_name().alias("file")).agg(F.count("*").alias("rows")).collect()
    busy = [r.rows for r in files if r.event_date == dt.date(2026, 3, 10)]
    assert len(busy) > 2 and max(busy) < sum(busy) / 2
    times = spark.read.parquet(next(r.file for r in files if r.rows == max(busy))).select("event_time").collect()
    assert times == sorted(times)


def test_range_query_prunes_partitions(spark):
    df = jobs.hourly_metrics_for_range(spark, data_dir(ROOT))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "event_date >= 2026-03-10" in plan.replace("#", " ") or "2026-03-10" in plan
    dates = re.findall(r"event_date#\d+ (>=|<=) (\S+?)\)", plan[plan.index("PartitionFilters") :])
    assert set(dates) == {(">=", "2026-03-10"), ("<=", "2026-03-12")}  # the end, 13 March 00:00, is exclusive


def test_publish_round_trip(spark):
    raw = tables.raw(spark, data_dir("odd"))
    folder = new_work_dir(spark, "t-publish")
    topic_io.publish_events(raw, folder)
    pub = topic_io.read_published(spark, folder)
    assert pub.count() == raw.count()
    assert pub.filter(F.col("msg_key").isNotNull()).count() == 0
    # Published payloads decode back to the stored values.
    as_messages = pub.select(
        F.lit("t").alias("topic"), F.lit(0).alias("part_no"), F.col("id").alias("msg_offset"),
        F.lit("2026-04-01 00:00:00").cast("timestamp_ntz").alias("broker_time"), "msg_key",
        F.col("payload").cast("binary").alias("payload"),
    )
    back = ingest.normalize_messages(as_messages).select(F.col("msg_offset").alias("id"), "reason", "transaction_id", "user_id", "amount", "currency", "status", "event_time")
    mine = raw.select("id", F.lit(None).cast("string").alias("reason"), "transaction_id", "user_id", "amount", "currency", F.coalesce(F.nullif("status", F.lit("")), F.lit("UNKNOWN")).alias("status"), "event_time")
    ok = raw.filter(F.col("user_id").isNotNull() & (F.length("currency") <= 3) & (F.length("status") <= 20)).select("id")
    assert back.join(ok, "id").exceptAll(mine.join(ok, "id")).count() == 0


def test_export_upsert_and_empty(spark):
    # Made-up hourly rows for three hours, exported in two overlapping runs.
    store = Store(new_work_dir(spark, "t-export"))
    schema = "hour timestamp_ntz, transaction_count bigint, total_amount decimal(20,2), avg_amount double"
    h = lambda rows: spark.createDataFrame(rows, schema)
    t = lambda s: dt.datetime.fromisoformat(s)
    now = dt.datetime(2026, 1, 1)
    cycles.export_documents(spark, documents.metric_documents(h([(t("2026-01-01 10:00"), 1, D(5), 5.0), (t("2026-01-01 11:00"), 2, D(8), 4.0)]), now), store)
    cycles.export_documents(spark, documents.metric_documents(h([(t("2026-01-01 11:00"), 3, D(9), 3.0), (t("2026-01-01 12:00"), 1, D(1), 1.0)]), now), store)
    idx = {r.doc_id: r for r in cycles.read_index(spark, store).collect()}
    assert sorted(idx) == ["2026-01-01T10:00:00", "2026-01-01T11:00:00", "2026-01-01T12:00:00"]
    assert idx["2026-01-01T11:00:00"].transaction_count == 3
    assert cycles.export_documents(spark, documents.metric_documents(h([]), now), store) is None


def test_histogram_gap_and_last_value(spark):
    # A made-up write log: three writes of hour 10 (the newest without an amount), none of hour 11.
    rows = [
        ("2026-01-01T10:00:00", 1, "2026-01-01T10:30:00", "2026-01-01T10:00:00", 1, 10.0, 10.0),
        ("2026-01-01T10:00:00", 2, "2026-01-01T11:00:00", "2026-01-01T10:00:00", 2, 20.0, 10.0),
        ("2026-01-01T10:00:00", 3, "2026-01-01T12:00:00", "2026-01-01T10:00:00", 3, None, None),
        ("2026-01-01T12:00:00", 4, "2026-01-01T12:30:00", "2026-01-01T12:00:00", 1, 5.0, 5.0),
    ]
    writes = spark.createDataFrame(rows, schemas.METRIC_DOCS)
    got = {r.hour.hour: r.total_amount for r in documents.hourly_histogram(writes, "total_amount").collect()}
    assert got == {10: 20.0, 11: None, 12: 5.0}


def test_hour_edge_and_dst_day(spark):
    # Two made-up events either side of an hour boundary on a daylight-saving day in Paris.
    raw = spark.createDataFrame(
        [
            (1, 1, 1, D(1), "EUR", "S", dt.datetime(2026, 3, 29, 1, 59, 59, 999999), dt.datetime(2026, 3, 29, 2, 0), False),
            (2, 2, 1, D(1), "EUR", "S", dt.datetime(2026, 3, 29, 2, 0), dt.datetime(2026, 3, 29, 2, 30), False),
        ],
        schemas.RAW,
    )
    hours = sorted(r.hour for r in hourly.hourly_metrics(filter_clean(raw)).collect())
    assert hours == [dt.datetime(2026, 3, 29, 1), dt.datetime(2026, 3, 29, 2)]


def test_empty_input(spark):
    raw = spark.createDataFrame([], schemas.RAW)
    clean = filter_clean(raw)
    from paylens.operators import checks

    assert hourly.hourly_metrics(clean).count() == 0
    assert checks.late_event_count(clean).first().late_events == 0
    assert checks.clean_row_count(clean).first().row_count == 0
    r = hourly.reconcile_counts(hourly.hourly_metrics(clean), clean).first()
    assert (r.hourly_total, r.clean_total) == (None, 0)


def test_no_python_in_hot_plans(spark):
    root = data_dir(ROOT)
    for name in ("hourly_metrics", "rolling_average_amount", "hourly_latency_percentiles", "decode_payloads", "top_users"):
        plan = getattr(jobs, name)(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        lines = plan.split("\n")
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                # Only the per-partition count table (one row per range partition) may be gathered.
                assert "_pid" in lines[i + 1], (name, lines[i + 1])


def test_reject_rate_adds_up_to_throughput(spark):
    root = data_dir("odd")
    rate = jobs.hourly_reject_rate(spark, root).groupBy("topic", "hour").agg(
        F.sum("rejected").alias("rejected"), F.first("messages").alias("messages"), F.sum("reject_share").alias("share")
    )
    thr = jobs.topic_hourly_throughput(spark, root).filter(F.col("rejected") > 0)
    got = {(r.topic, r.hour): (r.rejected, r.messages) for r in rate.collect()}
    want = {(r.topic, r.hour): (r.rejected, r.messages) for r in thr.collect()}
    assert got == want


def test_rolling_mean_across_many_blocks(spark):
    # Small blocks force every frame near a block start to use the halo rows of the previous block.
    import duckdb

    from paylens.operators import rolling

    root = data_dir("sf0.01")
    got = rolling.rolling_average(filter_clean(tables.raw(spark, root)), 500, block_rows=700).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW txn_raw AS SELECT * FROM read_parquet('{root}/txn_raw.parquet')")
    assert_same_rows(got, con.execute(rolling.ROLLING_AVERAGE_SQL).fetchall())
    # The output comes back in time order.
    keys = [(r.event_time, r.transaction_id, r.amount) for r in got]
    assert keys == sorted(keys)


def test_exact_percentiles_of_one_hot_hour(spark):
    # One made-up hour holding every row.
    import math
    import random

    from paylens.operators import percentiles

    rnd = random.Random(7)
    lat = [rnd.randint(-5_000_000, 400_000_000) for _ in range(5000)]
    t0 = dt.datetime(2026, 3, 1, 10, 0)
    rows = [(i, i, 1, D("1.00"), "EUR", "S", t0, t0 + dt.timedelta(microseconds=us), False) for i, us in enumerate(lat)]
    raw = spark.createDataFrame(rows, schemas.RAW)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = percentiles.hourly_latency_percentiles(filter_clean(raw)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    s = sorted(lat)
    want = {p: s[max(math.ceil(p * len(s) / 100), 1) - 1] / 1e6 for p in (50, 95, 99)}
    assert len(got) == 1 and got[0].transaction_count == 5000
    assert (got[0].p50, got[0].p95, got[0].p99) == (want[50], want[95], want[99])


def test_rolling_frame_width(spark):
    # Made-up amounts 1 to 503 in time order, crossing midnight.
    from paylens.operators import rolling

    t0 = dt.datetime(2026, 3, 1, 23, 55)
    rows = [(i, i, 1, D(i), "EUR", "S", t0 + dt.timedelta(seconds=i), t0 + dt.timedelta(seconds=i), False) for i in range(1, 504)]
    got = rolling.rolling_average(filter_clean(spark.createDataFrame(rows, schemas.RAW)), 500, block_rows=600).collect()
    by_id = {r.transaction_id: r.rolling_avg_5 for r in got}
    assert (by_id[1], by_id[501], by_id[502], by_id[503]) == (1.0, 251.0, 252.0, 253.0)


def test_refresh_rewrites_only_touched_dates(spark):
    from paylens.sources import datetable

    raw = tables.raw(spark, data_dir(ROOT))
    store = Store(new_work_dir(spark, "t-refresh"))
    cut = dt.datetime(2026, 3, 25)
    cycles.rebuild_clean(raw.filter(F.col("processing_time") < cut), store)
    later = raw.filter(F.col("processing_time") >= cut)
    touched = {h.date() for h in cycles.refresh_clean_dates(spark, later, store, "loader", 0)}
    versions = datetable._committed(spark, store.clean)
    assert [(v, full) for v, full, _ in versions] == [(2, False), (1, True)]
    assert sorted(versions[0][2]) == sorted(f"event_date={d}" for d in touched)
    assert len(versions[1][2]) > len(touched)
    assert cycles.refresh_clean_dates(spark, later, store, "loader", 0) == []  # repeated, it adds nothing
    assert_same_rows(cycles.read_clean(spark, store).collect(), jobs.rebuild_clean_table(spark, data_dir(ROOT)).collect())


def test_filters_and_columns_reach_the_scan(spark):
    plan = jobs.hourly_metrics(spark, data_dir(ROOT))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(amount), IsNotNull(event_time), GreaterThan(amount,0.00)]" in plan
    assert "ReadSchema: struct<amount:decimal(10,2),event_time:timestamp_ntz>" in plan
    # Partial aggregation before the only shuffle.
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_sum(amount" in plan


def test_tables_and_documents_in_another_format(spark):
    docs = tables.metric_docs(spark, data_dir("odd"))
    folder = new_work_dir(spark, "t-format")
    half = F.col("seq_no") % 2 == 0
    for part in (docs.where(half), docs.where(~half)):
        tables.write_documents(part, f"{folder}/metric_docs.csv", "csv", header="true")
    assert_same_rows(tables.read_table(spark, folder, "metric_docs", "csv", header="true").collect(), docs.collect())
