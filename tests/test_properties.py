"""Laws of the jobs: idempotence, partition independence and reconciled totals."""

from __future__ import annotations

from pyspark.sql import functions as F

from strongroom import jobs
from strongroom.operators import marts
from strongroom.operators.conform import conform_customers, conform_transactions
from strongroom.sources.feeds import read_feed
from strongroom.sources.tables import TableStore
from tests.compare import spark_rows
from tests.conftest import data_dir


def test_conform_ignores_partitioning_and_order(spark):
    raw = read_feed(spark, data_dir("odd"), "customers_raw")
    a = spark_rows(conform_customers(raw))
    b = spark_rows(conform_customers(raw.repartition(7).orderBy(F.rand(3))))
    assert a == b


def test_conform_twice_is_conform_once(spark):
    raw = read_feed(spark, data_dir("odd"), "customers_raw")
    once = conform_customers(raw)
    twice = conform_customers(once.drop("_ingested_at"))
    assert spark_rows(once) == spark_rows(twice)


def test_totals_reconcile(spark):
    c, a, t = jobs.silver_frames(spark, data_dir("odd"))
    c360 = marts.customer_360(c, a, t)
    alerts = marts.fraud_alerts(c, a, t)
    reach = t.join(a.join(c.select("customer_id"), "customer_id", "left_semi"), "account_id", "left_semi")
    totals = c360.agg(F.sum("total_txn_count"), F.sum("flagged_txn_count")).first()
    assert totals[0] == reach.count()
    assert totals[1] == alerts.count()
    monthly = marts.monthly_transaction_summary(a, t)
    joined = t.join(a.select("account_id"), "account_id", "left_semi").count()
    assert monthly.agg(F.sum("txn_count")).first()[0] == joined


def test_refresh_every_month_rebuilds_the_summary(spark):
    _, a, t = jobs.silver_frames(spark, data_dir("odd"))
    full = marts.monthly_transaction_summary(a, t)
    months = [r[0] for r in full.select("txn_month").distinct().collect() if r[0] is not None]
    parts = None
    for m in months:
        part = marts.monthly_summary_for_month(a, t, m.strftime("%Y-%m-%d %H:%M:%S"))
        parts = part if parts is None else parts.unionByName(part)
    assert spark_rows(parts) == spark_rows(full.where(F.col("txn_month").isNotNull()))


def test_dedup_ids_unique_and_rows_from_input(spark):
    raw = read_feed(spark, data_dir("odd"), "transactions_raw")
    d = jobs.dedup_transactions(spark, data_dir("odd"))
    assert d.count() == d.select("transaction_id").distinct().count()
    assert d.exceptAll(raw).count() == 0


def test_quarantine_partitions_conformed_rows(spark, tmp_path):
    t = conform_transactions(read_feed(spark, data_dir("odd"), "transactions_raw"))
    store = TableStore(spark, str(tmp_path))
    bad = jobs.quarantine_transactions(spark, data_dir("odd"), store=store)
    valid = store.read("silver.transactions")
    assert valid.count() + bad.count() == t.count()
    assert bad.where(F.size("violations") == 0).count() == 0
