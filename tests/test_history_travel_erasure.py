"""Customer versions, travel windows, gold totals and erasure on a few made-up rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from strongroom import jobs
from strongroom.operators.conform import conform_transactions, customer_history
from strongroom.operators.reconcile import ReconciliationError, check_gold
from strongroom.operators.travel import impossible_travel_alerts
from strongroom.schemas import CUSTOMERS_RAW, TRANSACTIONS_RAW
from strongroom.session import new_run_dir
from strongroom.sources.tables import TableStore
from tests.compare import spark_rows
from tests.conftest import data_dir

NOON = datetime(2025, 3, 30, 12)


def test_versions_follow_each_other_without_gaps(spark):
    version = lambda i, name, at: (i, name, "Lee", None, None, None, date(1990, 1, 1), None, None, None, None, None, None, at)
    later = NOON + timedelta(days=9)
    raw = [version(1, " Ann ", NOON), version(1, " Ann ", NOON), version(1, "Anna", later), version(1, "A", None),
           version(2, "Bob", None), version(None, "Cy", NOON)]
    rows = customer_history(spark.createDataFrame(raw, CUSTOMERS_RAW)).select(
        "customer_id", "first_name", "valid_from", "valid_to", "is_current").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        (1, "A", None, NOON, False), (1, "Ann", NOON, later, False), (1, "Anna", later, None, True),
        (2, "Bob", None, None, True)], key=str)


def test_travel_window_includes_both_ends(spark):
    hour = timedelta(hours=1)
    tick = timedelta(microseconds=1)
    uses = [(1, 1, NOON, "POS", "USA"), (2, 1, NOON + hour, "ATM", " fra"), (3, 1, NOON + 2 * hour + tick, "POS", "USA"),
            (4, 2, NOON, "POS", "DEU"), (5, 2, NOON, "POS", "ITA"), (6, 2, NOON + hour / 2, "POS", "deu "),
            (7, 3, NOON, "ONLINE", "USA"), (8, 3, NOON, "POS", "FRA"), (9, None, NOON, "POS", "USA"), (10, 1, NOON, "POS", None)]
    rows = [(i, account, at, Decimal("1.00"), "USD", "Shop", "PURCHASE", channel, country, NOON)
            for i, account, at, channel, country in uses]
    found = impossible_travel_alerts(conform_transactions(spark.createDataFrame(rows, TRANSACTIONS_RAW)))
    assert {r.transaction_id: r.other_countries for r in found.collect()} == {
        2: ["USA"], 4: ["ITA"], 5: ["DEU"], 6: ["ITA"]}
    with pytest.raises(ValueError):
        impossible_travel_alerts(found, timedelta(microseconds=1))


def test_gold_that_lost_rows_is_reported(spark):
    store = TableStore(spark, new_run_dir(spark, "reconcile"))
    outcomes = jobs.reconcile_transactions(spark, data_dir("odd"), store=_gold(spark, store))
    c360 = store.read("gold.customer_360")
    with pytest.raises(ReconciliationError):
        check_gold(outcomes, c360.where("total_txn_count = 0"), store.read("gold.monthly_transaction_summary"))


def _gold(spark, store):
    jobs.customer_360(spark, data_dir("odd"), store=store)
    jobs.monthly_transaction_summary(spark, data_dir("odd"), store=store)
    return store


def test_erased_customers_leave_every_layer_and_only_they(spark):
    store = jobs._filled_store(spark, data_dir("odd"), jobs.AS_OF_DEFAULT)
    before = {name: store.read(name) for name in ("bronze.customers_raw", "bronze.transactions_raw", "gold.customer_360")}
    report = jobs.erase_customers(spark, data_dir("odd"), store=store)
    gone = {r.customer_id for r in report.collect()}
    assert gone
    for name in ("bronze.customers_raw", "silver.customers", "quarantine.customers", "gold.customer_360", "gold.fraud_alerts"):
        assert not gone & {r.customer_id for r in store.read(name).select("customer_id").collect()}
    removed = report.agg({"customer_rows": "sum"}).first()[0]
    assert store.read("bronze.customers_raw").count() == before["bronze.customers_raw"].count() - removed
    kept = before["gold.customer_360"].where(~before["gold.customer_360"].customer_id.isin(list(gone)))
    assert spark_rows(store.read("gold.customer_360")) == spark_rows(kept)
    left = store.read("bronze.transactions_raw").count()
    assert jobs.erase_customers(spark, data_dir("odd"), list(gone), store=store).isEmpty()
    assert store.read("bronze.transactions_raw").count() == left
