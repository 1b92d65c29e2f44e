"""Batches that update gold in place, against one run over everything."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strongroom import jobs
from strongroom.operators import incremental, marts
from strongroom.operators.conform import conform_accounts, conform_customers, conform_transactions, dedup_transactions
from strongroom.sources.feeds import read_feed
from strongroom.sources.tables import TableStore
from tests.compare import spark_rows
from tests.conftest import data_dir


def test_batches_end_like_one_run(spark, tmp_path, monkeypatch):
    root, store = data_dir("odd"), TableStore(spark, str(tmp_path))
    with monkeypatch.context() as broken:  # the second batch stops half-way
        whole = marts.fraud_alerts
        calls = []
        broken.setattr(marts, "fraud_alerts", lambda *tables: whole(*tables) if not calls.append(1) and len(calls) < 2 else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.run_incremental_load(spark, root, store=store)
    assert store.commit_count("gold.customer_360") == store.commit_count("bronze.transactions_raw") == 1
    jobs.run_incremental_load(spark, root, store=store)
    commits = store.commit_count("gold.customer_360")
    jobs.run_incremental_load(spark, root, store=store)
    assert store.commit_count("gold.customer_360") == commits >= 3

    raw = [read_feed(spark, root, f"{n}_raw") for n in ("customers", "accounts", "transactions")]
    assert spark_rows(store.read("bronze.transactions_raw")) == spark_rows(raw[2])
    c, a, t = conform_customers(raw[0]), conform_accounts(raw[1]), conform_transactions(dedup_transactions(raw[2]))
    for name, mart in (("customer_360", marts.customer_360(c, a, t)), ("monthly_transaction_summary", marts.monthly_transaction_summary(a, t)),
                       ("fraud_alerts", marts.fraud_alerts(c, a, t))):
        assert spark_rows(incremental.read_gold(store, name)) == spark_rows(mart), name


def test_untouched_rows_stay(spark, tmp_path):
    root, store = data_dir("odd"), TableStore(spark, str(tmp_path))
    c, a, t = (read_feed(spark, root, f"{n}_raw") for n in ("customers", "accounts", "transactions"))
    incremental.load_batch(store, "all", c, a, t)
    owned = incremental.read_gold(store, "fraud_alerts").where("account_id <> 5000000001").select("account_id")
    one = t.join(owned, "account_id", "left_semi").where("transaction_id is not null").select(*t.columns).orderBy("transaction_id").limit(1).withColumn("received_at", F.lit("2026-06-01").cast("timestamp_ntz"))
    incremental.load_batch(store, "correction", c.limit(0), a.limit(0), one.withColumn("amount", F.lit(9999).cast("decimal(15,3)")))
    added = store.read("gold.customer_360").where("_delta = 1")
    assert added.count() == 1 and added.first().flagged_txn_count >= 1
    assert store.read("gold.fraud_alerts").where("_delta = 1 and amount = 9999").count() == 1


def test_rows_that_come_again_add_nothing_to_gold(spark, tmp_path):
    root, store = data_dir("sf0.001"), TableStore(spark, str(tmp_path))
    feeds = [read_feed(spark, root, f"{n}_raw") for n in ("customers", "accounts", "transactions")]
    incremental.load_batch(store, "first", *feeds)
    incremental.load_batch(store, "again", *feeds)
    for name in incremental.GOLD_KEYS:
        assert store.read(f"gold.{name}").where("_delta = 0").count() and not store.read(f"gold.{name}").where("_delta = 1").count()
