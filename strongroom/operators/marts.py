"""Silver to gold: customer 360, monthly account summary, fraud alerts.

Transactions are by far the largest table and are skewed by account (a
clearing account carries about a tenth of all rows). The marts therefore
reduce transactions to one row per account (or per account and month) with a
partial, map-side aggregation before any join: a hot account becomes one row
per input partition, and the joins that follow are between tables of account
grain. Alerts are a filtered subset at transaction grain and are joined with a
hot-key split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.text import month_start
from strongroom.plans.skew import hot_key_join
from strongroom.sources.tables import TableStore

TOTAL = "decimal(23,2)"
AVERAGE = "decimal(13,2)"

PROFILE_COLUMNS = ["customer_id", "first_name", "last_name", "email", "phone", "ssn", "dob",
                   "city", "state", "country", "risk_segment"]


def _count_true(col: Column) -> Column:
    return F.count_if(col.eqNullSafe(True))


def account_activity(txns: DataFrame) -> DataFrame:
    """Per account: transaction rows, amount total, flagged rows and latest time."""
    return txns.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").alias("txn_amount"),
        _count_true(F.col("is_flagged")).alias("flagged_count"),
        F.max("txn_timestamp").alias("last_txn_at"),
    )


def customer_360(customers: DataFrame, accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """One row per silver customer with account and transaction roll-ups.

    Counts are 0 for customers without accounts or transactions; the total and
    the latest time are NULL then. Accounts and transactions without a parent
    are left out.
    """
    per_account = (accounts.select("account_id", "customer_id", "status")
                   .join(account_activity(txns), "account_id", "left"))
    per_customer = per_account.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.count_if(F.col("status") == "ACTIVE").alias("active_account_count"),
        F.sum("txn_count").alias("total_txn_count"),
        F.sum("txn_amount").alias("total_txn_amount"),
        F.sum("flagged_count").alias("flagged_txn_count"),
        F.max("last_txn_at").alias("last_txn_at"),
    )
    out = customers.select(*PROFILE_COLUMNS).join(per_customer, "customer_id", "left")
    return out.select(
        *PROFILE_COLUMNS,
        F.coalesce("account_count", F.lit(0)).cast("bigint").alias("account_count"),
        F.coalesce("active_account_count", F.lit(0)).cast("bigint").alias("active_account_count"),
        F.coalesce("total_txn_count", F.lit(0)).cast("bigint").alias("total_txn_count"),
        F.col("total_txn_amount").cast(TOTAL).alias("total_txn_amount"),
        F.coalesce("flagged_txn_count", F.lit(0)).cast("bigint").alias("flagged_txn_count"),
        F.col("last_txn_at"),
    )


def exact_average(total: Column, n: Column) -> Column:
    """Mean of cents rounded half up to two places, without intermediate rounding.

    ``avg`` on decimals rounds to six places first; dividing the exact sum by
    the count keeps eighteen places, enough to round the mean of cents exactly.
    """
    return F.round(total / n.cast("decimal(20,0)"), 2).cast(AVERAGE)


def monthly_activity(txns: DataFrame) -> DataFrame:
    """Per account and calendar month: rows, non-NULL amounts, total, flagged rows."""
    return (txns.withColumn("txn_month", month_start(F.col("txn_timestamp")))
            .groupBy("account_id", "txn_month").agg(
                F.count(F.lit(1)).alias("txn_count"),
                F.count("amount").alias("amount_count"),
                F.sum("amount").alias("total_amount"),
                _count_true(F.col("is_flagged")).alias("flagged_txn_count")))


def finish_monthly(activity: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attach the account type and compute the average from the partial sums."""
    joined = activity.join(accounts.select("account_id", "account_type"), "account_id", "inner")
    return joined.select(
        "account_id", "account_type", "txn_month",
        F.col("txn_count").cast("bigint").alias("txn_count"),
        F.col("total_amount").cast(TOTAL).alias("total_amount"),
        F.when(F.col("amount_count") > 0,
               exact_average(F.col("total_amount"), F.col("amount_count"))).alias("avg_amount"),
        F.col("flagged_txn_count").cast("bigint").alias("flagged_txn_count"),
    )


def monthly_transaction_summary(accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Per account, its type and calendar month: count, total, average, flagged count."""
    return finish_monthly(monthly_activity(txns), accounts)


def monthly_summary_for_month(accounts: DataFrame, txns: DataFrame, month: str) -> DataFrame:
    """The summary rows of one calendar month (``month`` is its first midnight).

    The month filter is applied to the transactions before aggregating, so
    only that month's rows are read past the scan.
    """
    start = F.lit(month).cast("timestamp_ntz")
    in_month = txns.where((F.col("txn_timestamp") >= start)
                          & (F.col("txn_timestamp") < F.add_months(start, 1).cast("timestamp_ntz")))
    return finish_monthly(monthly_activity(in_month), accounts)


ALERT_COLUMNS = ["transaction_id", "account_id", "customer_id", "first_name", "last_name",
                 "risk_segment", "txn_timestamp", "amount", "currency", "merchant", "channel",
                 "country", "flagged_reason"]


def account_owners(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each account with its owner's id, name and risk segment (accounts of known owners)."""
    owners = customers.select("customer_id", "first_name", "last_name", "risk_segment")
    return accounts.select("account_id", "customer_id").join(owners, "customer_id", "inner")


def fraud_alerts(customers: DataFrame, accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Every flagged transaction with its account's customer; country is the transaction's."""
    flagged = txns.where(F.col("is_flagged")).select(
        "transaction_id", "account_id", "txn_timestamp", "amount", "currency", "merchant",
        "channel", "country", "flagged_reason")
    joined = hot_key_join(flagged, account_owners(customers, accounts), "account_id")
    return joined.select(*ALERT_COLUMNS)


def replace_gold(store: TableStore) -> None:
    """Rebuild the three gold tables from the silver tables of a store."""
    c, a, t = (store.read(f"silver.{name}") for name in ("customers", "accounts", "transactions"))
    store.replace(customer_360(c, a, t), "gold.customer_360")
    store.replace(monthly_transaction_summary(a, t), "gold.monthly_transaction_summary", partition_by="txn_month")
    store.replace(fraud_alerts(c, a, t), "gold.fraud_alerts")
