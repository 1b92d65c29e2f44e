"""Erases customers from stored tables: their rows, their accounts and those accounts' transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.operators import marts
from strongroom.plans.skew import hot_key_join
from strongroom.plans.stored import stored
from strongroom.sources.tables import TableStore

CUSTOMER_TABLES = ["bronze.customers_raw", "silver.customers", "silver.customer_history", "quarantine.customers"]
ACCOUNT_TABLES = ["bronze.accounts_raw", "silver.accounts", "quarantine.accounts",
                  "bronze.transactions_raw", "silver.transactions", "quarantine.transactions"]


def _current_accounts(accounts: DataFrame) -> DataFrame:
    """Each account's rows with the greatest open date, or all its rows if none has a date."""
    newest = Window.partitionBy("account_id").orderBy(F.col("open_date").desc_nulls_last())
    return (accounts.where(F.col("account_id").isNotNull())
            .withColumn("_rank", F.rank().over(newest)).where("_rank = 1").drop("_rank"))


def owned_accounts(accounts: DataFrame) -> DataFrame:
    """Customer and account pairs by the accounts' current rows."""
    return (_current_accounts(accounts).where(F.col("customer_id").isNotNull())
            .select("customer_id", "account_id").distinct())


def closed_customers(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ids of known customers who own accounts, all of them closed."""
    closed = _current_accounts(accounts).groupBy("account_id").agg(
        F.bool_and(F.col("status").eqNullSafe("CLOSED")).alias("closed"))
    return (owned_accounts(accounts).join(closed, "account_id").groupBy("customer_id")
            .agg(F.bool_and("closed").alias("closed")).where("closed").select("customer_id")
            .join(customers, "customer_id", "left_semi"))


def erasure_report(ids: DataFrame, owned: DataFrame, customers: DataFrame, accounts: DataFrame,
                   txns: DataFrame) -> DataFrame:
    """Per customer of ``ids`` with anything to erase: its rows, accounts and their rows."""
    rows = lambda df, key, name: df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    per_account = (owned.join(rows(accounts, "account_id", "account_rows"), "account_id", "left")
                   .join(rows(txns, "account_id", "transaction_rows"), "account_id", "left"))
    per_customer = per_account.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("account_rows").alias("account_rows"),
        F.sum("transaction_rows").alias("transaction_rows"))
    counts = ["customer_rows", "accounts", "account_rows", "transaction_rows"]
    return (ids.join(rows(customers, "customer_id", "customer_rows"), "customer_id", "left")
            .join(per_customer, "customer_id", "left")
            .select("customer_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
            .where("customer_rows + accounts > 0"))


def erase_customers(store: TableStore, ids: DataFrame | None = None) -> DataFrame:
    """Erase customers (by default those with only closed accounts) and report what went.

    All tables change together at the end, so a run that fails leaves them as
    they were and can be repeated. The gold tables are rebuilt from what
    remains in silver. Rows without an id stay. The folders of the versions
    before stay too until the retention policy removes them.
    """
    raw = [store.read(f"bronze.{name}") for name in ("customers_raw", "accounts_raw", "transactions_raw")]
    ids = closed_customers(raw[0], raw[1]) if ids is None else ids.select("customer_id").na.drop().distinct()
    ids = stored(ids, "erased-customers")
    owned = stored(owned_accounts(raw[1]).join(ids, "customer_id", "left_semi"), "erased-accounts")
    report = stored(erasure_report(ids, owned, *raw), "erasure-report")
    if report.isEmpty():
        return report
    accounts = owned.select("account_id").distinct()
    with store.together():
        for names, key, gone in ((CUSTOMER_TABLES, "customer_id", ids), (ACCOUNT_TABLES, "account_id", accounts)):
            for name in filter(store.exists, names):
                table = store.read(name)
                rest = hot_key_join(table, gone, key, "left_anti").select(*table.columns)
                store.replace(rest, name)
        marts.replace_gold(store)
    return report
