"""Versioned tables, atomic replacement, resumable loads and upserts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strongroom.operators import ingest
from strongroom.sources.feeds import read_feed
from strongroom.sources.tables import TableStore
from tests.compare import spark_rows
from tests.conftest import data_dir


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"))


def test_failed_replace_keeps_old_version(spark):
    store = _store(spark)
    store.replace(spark.range(3), "t.x")
    failing = spark.range(3).select(F.raise_error(F.lit("write fails")).cast("long").alias("id"))
    with pytest.raises(Exception):
        store.replace(failing, "t.x")
    assert sorted(r.id for r in store.read("t.x").collect()) == [0, 1, 2]


def test_partition_replacement_touches_only_listed_values(spark):
    store = _store(spark)
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "v long, p string")
    store.replace(df, "t.p", partition_by="p")
    store.replace_partitions(spark.createDataFrame([(20, "b"), (21, "b")], "v long, p string"),
                             "t.p", "p", ["b"])
    assert sorted((r.v, r.p) for r in store.read("t.p").collect()) == \
        [(1, "a"), (3, "c"), (20, "b"), (21, "b")]


def test_land_feed_type_mismatch_keeps_previous(spark):
    store = _store(spark)
    ingest.land_feed(spark, data_dir("odd"), "accounts_raw", store)
    before = store.read("bronze.accounts_raw").count()
    folder = tempfile.mkdtemp(prefix="feed-")
    # a deliberately broken feed, made up for the test: account_id arrives as text
    spark.createDataFrame([("x", 1)], "account_id string, customer_id long") \
        .write.parquet(os.path.join(folder, "accounts_raw.parquet"))
    with pytest.raises(ValueError):
        ingest.land_feed(spark, folder, "accounts_raw", store)
    assert store.read("bronze.accounts_raw").count() == before


def test_arrival_batches_resume_without_loss_or_repeat(spark):
    store = _store(spark)
    feed = read_feed(spark, data_dir("odd"), "transactions_raw")
    bounds = ingest.arrival_bounds(feed, "month")
    assert len(bounds) > 2
    # the first half, then a restart that repeats the last bound, then the rest
    for until in bounds[:3] + bounds[2:3] + bounds[3:] + bounds[-1:]:
        ingest.land_arrivals(spark, feed, store, until)
    assert spark_rows(store.read("bronze.transactions_raw")) == spark_rows(feed)


def test_upsert_is_idempotent_and_order_free(spark):
    feed = read_feed(spark, data_dir("odd"), "customers_raw")
    halves = [feed.where(F.year("created_at") % 2 == 0),
              feed.where((F.year("created_at") % 2 == 1) | F.col("created_at").isNull())]
    results = []
    for order in ([0, 1], [1, 0, 1]):
        store = _store(spark)
        for i in order:
            ingest.upsert_customers(store, halves[i])
        results.append(spark_rows(ingest.read_merged(store, "silver.customers", "customer_id",
                                                     "created_at")))
    assert results[0] == results[1]


def test_pipeline_runs_one_at_a_time_and_resumes(spark):
    from strongroom.pipeline import MedallionRun, RunInProgress
    store = _store(spark)
    run = MedallionRun(spark, data_dir("odd"), store, quarantine=True)
    first = dict(run.run(stop_after="bronze"))
    assert first["bronze"] == "SUCCEEDED" and first["silver"] == "SKIPPED"
    with pytest.raises(RunInProgress):
        MedallionRun(spark, data_dir("odd"), store, quarantine=True).run()
    resumed = dict(run.run(run_id=run.last_run_id))
    assert set(resumed.values()) == {"SUCCEEDED"}
    log = run.stage_log().where(F.col("run_id") == run.last_run_id)
    # finished stages are not redone: each stage succeeded exactly once
    counts = {r.stage: r["count"] for r in log.where("status = 'SUCCEEDED'").groupBy("stage").count().collect()}
    assert all(v == 1 for v in counts.values()) and len(counts) == 7
    fresh = _store(spark)
    MedallionRun(spark, data_dir("odd"), fresh, quarantine=True).run()
    for name in ["silver.customers", "gold.customer_360", "gold.fraud_alerts", "governance.dq_results"]:
        assert spark_rows(store.read(name)) == spark_rows(fresh.read(name))


def test_blocking_pipeline_keeps_previous_silver(spark):
    from strongroom.pipeline import MedallionRun
    store = _store(spark)
    store.replace(spark.createDataFrame([(1,)], "customer_id long"), "silver.customers")
    statuses = dict(MedallionRun(spark, data_dir("odd"), store).run())
    assert statuses["silver"] == "FAILED" and statuses["gold"] == "SKIPPED"
    assert [r.customer_id for r in store.read("silver.customers").collect()] == [1]


def test_compact_keeps_rows_and_marks(spark):
    store = _store(spark)
    for i in range(4):
        store.append(spark.range(i * 10, i * 10 + 10), "t.a", mark=f"m{i}")
    before = spark_rows(store.read("t.a"))
    store.compact("t.a")
    assert spark_rows(store.read("t.a")) == before
    assert store.last_mark("t.a") == "m3"


def test_many_upsert_batches_compact_to_the_same_rows(spark):
    from strongroom.operators.conform import conform_customers
    store = _store(spark)
    feed = read_feed(spark, data_dir("odd"), "customers_raw")
    # each calendar month, then the undated rows
    batches = [F.month("created_at") == m for m in range(12, 0, -1)] + [F.col("created_at").isNull()]
    for cond in batches:
        ingest.upsert_customers(store, feed.where(cond))
    expected = spark_rows(conform_customers(feed))
    assert store.source_count("silver.customers") == len(batches)
    assert spark_rows(ingest.read_merged(store, "silver.customers", "customer_id", "created_at")) == expected
    ingest.compact_merged(store, "silver.customers", "customer_id", "created_at")
    assert store.source_count("silver.customers") == 1
    assert spark_rows(ingest.read_merged(store, "silver.customers", "customer_id", "created_at")) == expected


def test_daily_arrival_batches_cover_the_feed(spark):
    store = _store(spark)
    feed = read_feed(spark, data_dir("sf0.001"), "transactions_raw")
    bounds = ingest.arrival_bounds(feed, "week")
    days = ingest.arrival_bounds(feed, "day")
    assert len(days) > len(bounds) > 2
    for until in bounds:
        ingest.land_arrivals(spark, feed, store, until)
    assert spark_rows(store.read("bronze.transactions_raw")) == spark_rows(feed)


def test_stage_timings_cover_every_stage(spark):
    from strongroom.pipeline import STAGES, MedallionRun
    run = MedallionRun(spark, data_dir("sf0.001"), _store(spark), quarantine=True)
    run.run()
    rows = run.stage_timings().collect()
    assert [r.stage for r in sorted(rows, key=lambda r: r.ended_at)] == STAGES
    assert all(r.seconds is not None and r.seconds >= 0 for r in rows)
    assert all(r.started_at <= r.ended_at for r in rows)


def test_quality_history_keeps_every_run(spark):
    from strongroom import jobs
    hist = jobs.dq_results_history(spark, data_dir("odd"))
    runs = {r.run_id: r["count"] for r in hist.groupBy("run_id").count().collect()}
    assert len(runs) == 2 and set(runs.values()) == {9}
    # the same feeds give the same metrics in both runs
    per_check = hist.groupBy("check_name").agg(F.countDistinct("metric_value", "status").alias("n"))
    assert per_check.where("n > 1").count() == 0
