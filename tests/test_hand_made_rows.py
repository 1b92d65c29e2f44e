"""Customer roll-ups, their governed views and quality results on a few made-up rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from strongroom.operators.conform import conform_accounts, conform_customers, conform_transactions
from strongroom.operators.marts import customer_360
from strongroom.operators.quality import dq_results
from strongroom.schemas import ACCOUNTS_RAW, CUSTOMERS_RAW, TRANSACTIONS_RAW

DAY = datetime(2025, 11, 3, 12)


@pytest.fixture()
def silver(spark):
    person = lambda i, email: (i, "Ann", "Lee", email, "555-0100", "111-22-3333", date(1990, 1, 1), "1 Road", "Town", "TX", "00000", "USA", "low", DAY)
    customers = [person(1, "a@example.com"), person(2, None), person(3, "c@example.com")]
    accounts = [(10, 1, "CHECKING", date(2020, 1, 1), "ACTIVE", "USA"), (11, 1, "SAVINGS", date(2020, 1, 1), "CLOSED", "USA"),
                (12, 2, "LOAN", date(2020, 1, 1), "ACTIVE", "USA"), (13, 99, "LOAN", date(2020, 1, 1), "ACTIVE", "USA")]
    pay = lambda i, account, amount, country="USA": (i, account, DAY.replace(day=i), Decimal(amount), "USD", "Shop", "PURCHASE", "POS", country, DAY)
    txns = [pay(1, 10, "10.00"), pay(2, 10, "5000.00"), pay(3, 11, "1500.00", "FRA"), pay(4, 77, "1.00"), pay(5, None, "-2.00")]
    return (conform_customers(spark.createDataFrame(customers, CUSTOMERS_RAW)), conform_accounts(spark.createDataFrame(accounts, ACCOUNTS_RAW)),
            conform_transactions(spark.createDataFrame(txns, TRANSACTIONS_RAW)))


def test_customer_roll_ups(silver):
    got = {r.customer_id: (r.account_count, r.active_account_count, r.total_txn_count, r.total_txn_amount, r.flagged_txn_count, r.last_txn_at) for r in customer_360(*silver).collect()}
    assert got == {1: (2, 1, 3, Decimal("6510.00"), 2, DAY.replace(day=3)), 2: (1, 1, 0, None, 0, None), 3: (0, 0, 0, None, 0, None)}


def test_quality_results(silver):
    got = {r.check_name: (float(r.metric_value), r.status) for r in dq_results(*silver).collect()}
    assert got == {
        "customers_row_count": (3, "PASS"), "customers_duplicate_ids": (0, "PASS"), "null_email_customers": (1, "FAIL"),
        "accounts_row_count": (4, "PASS"), "orphan_accounts_missing_customer": (1, "FAIL"),
        "transactions_row_count": (5, "PASS"), "orphan_transactions_missing_account": (2, "FAIL"),
        "non_positive_amount_transactions": (1, "FAIL"), "flagged_transaction_pct": (40, "INFO")}
