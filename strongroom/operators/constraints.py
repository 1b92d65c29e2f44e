"""Silver constraints as validation jobs, and quarantine routing.

Parquet has no key, NOT NULL or CHECK constraints, so each becomes a job that
returns its violations. The NULL and CHECK counts of one table come from a
single aggregate over one scan; key checks are grouped counts; references are
anti joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.plans.stored import stored
from strongroom.schemas import AS_OF_DEFAULT, REQUIRED_COLUMNS, VALID_STATUSES


def not_null_violations(tables: dict[str, DataFrame],
                        required: dict[str, list[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per required column: ``table_name, column_name, null_count``, zeros included."""
    parts = []
    for table, cols in required.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(counts.select(
            F.lit(table).alias("table_name"),
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                        F.col(c).cast("bigint").alias("null_count"))
                               for c in cols]))))
    return _union(parts)


def primary_key_violations(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values held by more than one row, plus one row per table with NULL keys.

    ``tables`` maps a table name to ``(frame, key column)``.
    """
    parts = []
    for name, (df, key) in tables.items():
        counts = df.groupBy(F.col(key).alias("key_value")).count()
        parts.append(counts.where(F.col("key_value").isNull() | (F.col("count") > 1)).select(
            F.lit(name).alias("table_name"), F.col("key_value").cast("bigint").alias("key_value"),
            F.col("count").cast("bigint").alias("row_count")))
    return _union(parts)


def foreign_key_violations(customers: DataFrame, accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Accounts without a customer and transaction rows without an account.

    A NULL reference is a violation.
    """
    acc = orphans(accounts.select("account_id", "customer_id"),
                  customers.select("customer_id"), "customer_id")
    txn = orphans(txns.select("transaction_id", "account_id"),
                  accounts.select("account_id"), "account_id")
    return (acc.select(F.lit("accounts_to_customers").alias("relation"),
                       F.col("account_id").alias("child_id"), F.col("customer_id").alias("parent_id"))
            .unionByName(txn.select(F.lit("transactions_to_accounts").alias("relation"),
                                    F.col("transaction_id").alias("child_id"),
                                    F.col("account_id").alias("parent_id"))))


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose ``key`` matches no parent row; NULL keys are orphans too.

    Missing keys are found among the distinct keys, so a key with many rows costs
    no more than another. Only their rows are then fetched.
    """
    missing = stored(child.select(key).distinct().join(parent.select(key), key, "left_anti"), "missing-keys")
    return child.join(missing, key, "left_semi").unionByName(child.where(F.col(key).isNull()))


def check_violations(customers: DataFrame, accounts: DataFrame, txns: DataFrame,
                     as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Rows breaking a named check: ``check_name, row_id, bad_value``.

    NULLs break no check here; they are NOT NULL violations.
    """
    dob = customers.where(dob_not_past(as_of)).select(
        F.lit("dob_before_today").alias("check_name"), F.col("customer_id").alias("row_id"),
        F.date_format("dob", "yyyy-MM-dd").alias("bad_value"))
    status = accounts.where(status_invalid()).select(
        F.lit("status_valid").alias("check_name"), F.col("account_id").alias("row_id"),
        F.col("status").alias("bad_value"))
    amount = txns.where(amount_not_positive()).select(
        F.lit("amount_positive").alias("check_name"), F.col("transaction_id").alias("row_id"),
        F.col("amount").cast("string").alias("bad_value"))
    return dob.unionByName(status).unionByName(amount)


def dob_not_past(as_of: str = AS_OF_DEFAULT) -> Column:
    return F.col("dob") >= F.to_date(F.lit(as_of))


def status_invalid() -> Column:
    return ~F.col("status").isin(VALID_STATUSES)


def amount_not_positive() -> Column:
    return F.col("amount") <= F.lit(0)


def _violation_list(checks: list[tuple[str, Column]]) -> Column:
    """Names of the checks that hold, in the given order."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                    lambda x: x.isNotNull())


def customer_violations(as_of: str = AS_OF_DEFAULT) -> Column:
    checks = [(c, F.col(c).isNull()) for c in ["first_name", "last_name", "email", "ssn", "dob"]]
    checks.append(("dob_before_today", F.coalesce(dob_not_past(as_of), F.lit(False))))
    return _violation_list(checks)


def account_violations() -> Column:
    checks = [(c, F.col(c).isNull()) for c in ["customer_id", "account_type", "open_date", "status"]]
    checks.append(("status_valid", F.coalesce(status_invalid(), F.lit(False))))
    return _violation_list(checks)


def transaction_violations() -> Column:
    checks = [(c, F.col(c).isNull()) for c in ["account_id", "txn_timestamp", "amount", "currency"]]
    checks.append(("amount_positive", F.coalesce(amount_not_positive(), F.lit(False))))
    return _violation_list(checks)


class SilverViolation(Exception):
    """A blocking silver constraint failed; the table was not written."""


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
