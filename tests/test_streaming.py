"""Streaming jobs, stopped and restarted, end equal to the batch jobs."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from strongroom import jobs
from strongroom.sources.feeds import read_feed
from strongroom.sources.tables import TableStore
from strongroom.streaming import jobs as sjobs
from tests.compare import spark_rows
from tests.conftest import data_dir


def _waves(spark, feed, order_col):
    """Land the dirty copy of ``feed`` in two arrival waves; yield after each."""
    root = tempfile.mkdtemp(prefix="stream-")
    landing = f"{root}/landing"
    rows = read_feed(spark, data_dir("odd"), feed)
    cut = F.lit("2025-10-01").cast("timestamp_ntz")
    for part in (rows.where(F.col(order_col) <= cut), rows.where(~(F.col(order_col) <= cut))):
        part.repartitionByRange(3, order_col).write.mode("append").parquet(landing)
        yield root, landing


def _run(start, spark, feed, order_col):
    for root, landing in _waves(spark, feed, order_col):
        start(root, landing).awaitTermination()
        start(root, landing).awaitTermination()
    return root


def test_streams_append_to_the_tables_that_batch_jobs_read(spark):
    root = _run(lambda r, l: sjobs.land_transactions_stream(spark, l, TableStore(spark, f"{r}/tables"), f"{r}/ck"),
                spark, "transactions_raw", "received_at")
    store = TableStore(spark, f"{root}/tables")
    feed = read_feed(spark, data_dir("odd"), "transactions_raw")
    assert spark_rows(store.read("bronze.transactions_raw")) == spark_rows(feed)
    # Rows that a batch job adds stand beside the stream's.
    store.append(feed.limit(3), "bronze.transactions_raw")
    assert store.read("bronze.transactions_raw").count() == feed.count() + 3

    root = _run(lambda r, l: sjobs.conform_transactions_stream(spark, l, TableStore(spark, f"{r}/tables"), f"{r}/ck"),
                spark, "transactions_raw", "received_at")
    assert spark_rows(TableStore(spark, f"{root}/tables").read("silver.transactions")) == \
        spark_rows(jobs.conform_transactions(spark, data_dir("odd")))


def test_stream_refuses_a_table_that_was_replaced(spark):
    for root, landing in _waves(spark, "transactions_raw", "received_at"):
        break
    store = TableStore(spark, f"{root}/tables")
    sjobs.land_transactions_stream(spark, landing, store, f"{root}/ck").awaitTermination()
    store.compact("bronze.transactions_raw")
    with pytest.raises(ValueError, match="replaced"):
        sjobs.land_transactions_stream(spark, landing, store, f"{root}/ck")


def test_a_batch_reads_no_earlier_batch(spark, monkeypatch):
    """Neither stored rows nor the whole commit log are read, and landing keeps one folder."""
    root = tempfile.mkdtemp(prefix="stream-")
    feed = read_feed(spark, data_dir("odd"), "transactions_raw")
    feed.limit(500).repartition(5).write.parquet(f"{root}/landing")
    accounts = read_feed(spark, data_dir("odd"), "accounts_raw").dropDuplicates(["account_id"])
    store = TableStore(spark, f"{root}/tables")
    sjobs.land_transactions_stream(spark, f"{root}/landing", store, f"{root}/ck1", max_files_per_trigger=1).awaitTermination()
    assert store.source_count("bronze.transactions_raw") == 1 and store.read("bronze.transactions_raw").count() == 500

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "_commits", lambda *_: pytest.fail("a batch read the table's history"))
        sjobs.monthly_summary_stream(spark, f"{root}/landing", accounts, store, f"{root}/ck2", max_files_per_trigger=1).awaitTermination()
    table = "gold.monthly_transaction_summary"
    assert store.source_count(table) == 5
    before = spark_rows(sjobs.served_monthly_summary(store.read(table)))
    sjobs.compact_monthly_summary(store)
    assert store.source_count(table) == 1 and spark_rows(sjobs.served_monthly_summary(store.read(table))) == before


def test_stream_dedup_alerts_and_monthly(spark):
    stores = {}
    c, a, _ = jobs.silver_frames(spark, data_dir("odd"))

    def start(r, l):
        store = stores.setdefault(r, TableStore(spark, f"{r}/tables"))
        sjobs.dedup_transactions_stream(spark, l, store, f"{r}/ck1").awaitTermination()
        sjobs.fraud_alerts_stream(spark, l, c, a, store, f"{r}/ck2").awaitTermination()
        return sjobs.monthly_summary_stream(spark, l, a, store, f"{r}/ck3")

    root = _run(start, spark, "transactions_raw", "received_at")
    store = stores[root]
    from strongroom.operators.ingest import read_merged
    assert spark_rows(read_merged(store, "bronze.transactions_latest", "transaction_id", "received_at")) == \
        spark_rows(jobs.dedup_transactions(spark, data_dir("odd")))
    assert spark_rows(store.read("gold.fraud_alerts")) == spark_rows(jobs.fraud_alerts(spark, data_dir("odd")))
    monthly = sjobs.served_monthly_summary(store.read("gold.monthly_transaction_summary"))
    assert spark_rows(monthly) == spark_rows(jobs.monthly_transaction_summary(spark, data_dir("odd")))


def test_stream_audit_events_once_per_event(spark):
    stores = {}

    def start(r, l):
        store = stores.setdefault(r, TableStore(spark, f"{r}/tables"))
        return sjobs.land_audit_events_stream(spark, l, store, f"{r}/ck")

    root = _run(start, spark, "audit_events", "event_time")
    got = stores[root].read("platform.audit_events").drop("_event_date")
    expected = read_feed(spark, data_dir("odd"), "audit_events").dropDuplicates(["event_id"])
    assert spark_rows(got) == spark_rows(expected)


def test_replayed_batch_id_is_skipped(spark):
    from strongroom.streaming.sinks import batch_mark, idempotent
    store = TableStore(spark, tempfile.mkdtemp(prefix="sink-"))

    def write(batch, batch_id):
        store.append(batch, "t.events", mark=batch_mark(batch_id))

    sink = idempotent(store, "t.events", write)
    sink(spark.range(3), 0)
    sink(spark.range(3), 0)   # the same micro-batch delivered again after a restart
    sink(spark.range(3, 5), 1)
    assert sorted(r.id for r in store.read("t.events").collect()) == [0, 1, 2, 3, 4]
