"""Accounts for every landed transaction on its way to the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.rules import to_cents
from strongroom.operators.marts import TOTAL

OUTCOMES = ["null_id", "no_account", "no_customer", "in_customer_360"]


class ReconciliationError(ValueError):
    """A gold table holds other totals than the landed transactions lead to."""


def reconcile_transactions(raw: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows and amount of the landed transactions per outcome, four rows in all.

    Transactions are added up per account before the joins, so a busy account
    costs one row per input partition.
    """
    per_account = raw.groupBy("account_id", F.col("transaction_id").isNull().alias("_no_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(to_cents(F.col("amount"))).alias("amount"))
    owners = (accounts.select("account_id", "customer_id")
              .join(customers.select("customer_id", F.lit(True).alias("_known")), "customer_id", "left")
              .select("account_id", F.coalesce("_known", F.lit(False)).alias("_owned")))
    outcome = (F.when(F.col("_no_id"), OUTCOMES[0]).when(F.col("_owned").isNull(), OUTCOMES[1])
               .when(~F.col("_owned"), OUTCOMES[2]).otherwise(OUTCOMES[3]))
    totals = per_account.join(owners, "account_id", "left").withColumn("outcome", outcome).agg(*[
        part for name in OUTCOMES for part in (
            F.sum(F.when(F.col("outcome") == name, F.col("n"))).alias(f"n_{name}"),
            F.sum(F.when(F.col("outcome") == name, F.col("amount"))).alias(f"amount_{name}"))])
    return totals.select(F.inline(F.array(*[F.struct(
        F.lit(name).alias("outcome"), F.coalesce(f"n_{name}", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.col(f"amount_{name}").cast(TOTAL), F.lit(0).cast(TOTAL)).alias("total_amount"))
        for name in OUTCOMES])))


def check_gold(outcomes: DataFrame, customer_360: DataFrame, monthly: DataFrame) -> None:
    """Raise :class:`ReconciliationError` unless both gold tables add up to the outcomes."""
    found = {r.outcome: (r.row_count, r.total_amount) for r in outcomes.collect()}
    kept, ownerless = found["in_customer_360"], found["no_customer"]
    expected = {"customer_360": kept, "monthly_transaction_summary": (kept[0] + ownerless[0], kept[1] + ownerless[1])}
    stored = {"customer_360": customer_360.agg(F.sum("total_txn_count"), F.sum("total_txn_amount")).first(),
              "monthly_transaction_summary": monthly.agg(F.sum("txn_count"), F.sum("total_amount")).first()}
    wrong = {name: f"{tuple(stored[name])} instead of {expected[name]}" for name in expected
             if tuple(v or 0 for v in stored[name]) != expected[name]}
    if wrong:
        raise ReconciliationError(f"gold differs from the landed transactions: {wrong}")
