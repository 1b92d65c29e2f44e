"""Policies, tags, grants and quality results that a store keeps."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from strongroom import jobs
from strongroom.operators import policies
from strongroom.operators.governance import AccessDenied
from strongroom.schemas import ACCOUNTS_RAW, CUSTOMERS_RAW, FEEDS, TRANSACTIONS_RAW
from strongroom.sources.feeds import read_feed
from strongroom.sources.tables import TableStore
from tests.compare import spark_rows
from tests.conftest import data_dir


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_another_table_is_governed_by_new_rows_alone(spark, store):
    """The policies are made up for the test."""
    root, day = data_dir("odd"), datetime(2025, 1, 1)
    jobs.monthly_transaction_summary(spark, root, store=store)
    table = ("corebank", "gold", "monthly_transaction_summary")
    policies.set_masks(store, [(*table, "account_type", "#", 1, None, ["admins"], day)])
    policies.set_row_filters(store, [(*table, "txn_count", Decimal("2.5"), "analysts"), (*table, "txn_count", Decimal("2.5"), "analysts"),
                                     (*table, "flagged_txn_count", Decimal(10**9), "others")])
    seen = lambda *groups, **kw: jobs.governed_read(spark, root, ".".join(table), groups, store=store, **kw)
    rows = store.read("gold.monthly_transaction_summary")
    got = seen("analysts").collect()
    assert len(got) == rows.where("txn_count > 2").count() > 0
    assert all(r.account_type is None or r.account_type[0] == "#" and len(r.account_type) == 2 for r in got)
    assert spark_rows(seen("analysts", "admins")) == spark_rows(rows.where("txn_count > 2"))
    assert seen("marketing_users").count() == 0
    with pytest.raises(AccessDenied):
        seen("marketing_users", refuse=True)


def test_tags_are_set_once_and_reports_read_them(spark, store):
    root = data_dir("odd")
    before = jobs.column_tag_report(spark, root, store=store).count()
    tags = jobs.tag_pii_columns(spark, root, store=store)
    added = tags.where("catalog_name = 'corebank'").count()
    assert added and jobs.column_tag_report(spark, root, store=store).count() == before + added
    assert jobs.untagged_pii_columns(spark, root, store).count() == 0
    assert jobs.tag_pii_columns(spark, root, store=store).count() == 0


def test_grants_match_the_matrix_after_one_run(spark, store):
    root = data_dir("odd")
    assert {"grant", "revoke", "keep"} >= {r.action for r in jobs.sync_role_grants(spark, root, store=store).collect()}
    assert {r.action for r in jobs.sync_role_grants(spark, root, store=store).collect()} == {"keep"}
    others = "table_catalog <> 'corebank'"
    assert spark_rows(store.read("governance.privilege_grants").where(others)) == spark_rows(read_feed(spark, root, "privilege_grants").where(others))
    readers = {r.principal for r in jobs.effective_access(spark, root, store).where("table_catalog = 'corebank' and table_schema = 'bronze'").collect()}
    engineers = {r.principal for r in read_feed(spark, root, "group_members").where("group_name = 'data_engineers'").collect()}
    assert readers == engineers


def test_quality_checks_read_stored_silver(spark, store):
    from strongroom.operators import quality
    root = data_dir("odd")
    for job in (jobs.quarantine_customers, jobs.quarantine_transactions):
        job(spark, root, store=store)
    store.replace(jobs.silver_frames(spark, root)[1], "silver.accounts")
    silver = jobs._silver_of(spark, "no-feeds-here", "2025-12-31", store)
    plan = quality.dq_results(*silver)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("amount#") and "_raw" not in plan
    metrics = {r.check_name: r.metric_value for r in jobs.dq_results(spark, "no-feeds-here", store=store).collect()}
    assert metrics["null_email_customers"] == metrics["non_positive_amount_transactions"] == 0
    assert metrics["transactions_row_count"] == store.read("silver.transactions").count()


def test_one_month_is_refreshed_however_it_is_written(spark, store):
    root, name = data_dir("odd"), "gold.monthly_transaction_summary"
    jobs.monthly_transaction_summary(spark, root, store=store)
    whole = spark_rows(store.read(name))
    for month in ("2025-11-01", "2025-11-01 00:00:00", "2025-11-01T00:00:00.000"):
        assert jobs.refresh_monthly_summary(spark, root, month, store=store).count() > 0
        assert spark_rows(store.read(name)) == whole


def test_empty_feeds(spark, tmp_path, store):
    root = str(tmp_path / "feeds")
    for name, schema in FEEDS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{name}.parquet")
    assert jobs.land_transactions(spark, root).count() == jobs.upsert_transactions(spark, root).count() == 0
    assert jobs.upsert_customers(spark, root).count() == jobs.upsert_accounts(spark, root).count() == 0
    assert {r.status for r in jobs.run_medallion(spark, root).collect()} == {"SUCCEEDED"}
    metrics = {r.check_name: (r.metric_value, r.status) for r in jobs.dq_results(spark, root).collect()}
    assert metrics["customers_row_count"] == (0, "FAIL") and metrics["flagged_transaction_pct"] == (None, "INFO")


def test_quality_checks_count_rows_without_a_parent(spark):
    """Customers, accounts and transactions are made up for the test."""
    from strongroom.operators import quality
    from strongroom.operators.conform import conform_transactions
    row = lambda schema, **values: tuple(values.get(f.name) for f in schema)
    customers = spark.createDataFrame([row(CUSTOMERS_RAW, customer_id=1, email="a@b.c"), row(CUSTOMERS_RAW, customer_id=1), row(CUSTOMERS_RAW)], CUSTOMERS_RAW)
    accounts = spark.createDataFrame([row(ACCOUNTS_RAW, account_id=i, customer_id=c) for i, c in ((1, 1), (2, 9), (3, None), (4, None))], ACCOUNTS_RAW)
    txns = conform_transactions(spark.createDataFrame(
        [row(TRANSACTIONS_RAW, transaction_id=i, account_id=a, amount=Decimal(x), country="USA", received_at=datetime(2025, 1, 1))
         for i, a, x in ((1, 1, 5000), (2, 8, -1), (3, 8, 0), (4, None, 1))], TRANSACTIONS_RAW))
    got = {r.check_name: float(r.metric_value) for r in quality.dq_results(customers, accounts, txns).collect()}
    assert got == {"customers_row_count": 3, "customers_duplicate_ids": 2, "null_email_customers": 2, "accounts_row_count": 4,
                   "orphan_accounts_missing_customer": 3, "transactions_row_count": 4, "orphan_transactions_missing_account": 3,
                   "non_positive_amount_transactions": 2, "flagged_transaction_pct": 25.0}
