"""The nine silver data-quality checks.

Each silver table is scanned once for all of its metrics. A missing parent shows
when the child, reduced to one row a key, meets the parent's keys. The nine
metrics are then unpivoted into ``check_name, metric_value, status`` rows. A FAIL
raises nothing; the results are data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.text import as_of_literal
from strongroom.schemas import AS_OF_DEFAULT

METRIC = "decimal(27,2)"


def _metric(name: str, value: Column, rule: str) -> Column:
    """A ``(check_name, metric_value, status)`` struct; ``rule`` is pass_if_positive,
    pass_if_zero or info."""
    v = value.cast(METRIC)
    if rule == "pass_if_positive":
        status = F.when(v > 0, "PASS").otherwise("FAIL")
    elif rule == "pass_if_zero":
        status = F.when(v == 0, "PASS").otherwise("FAIL")
    else:
        status = F.lit("INFO")
    return F.struct(F.lit(name).alias("check_name"), v.alias("metric_value"), status.alias("status"))


def share(part: Column, rows: Column) -> Column:
    """100 × part ÷ rows, rounded half up to 2 places; NULL on no rows."""
    whole = rows.cast("decimal(20,0)")
    return F.round(F.try_divide(part.cast("decimal(20,0)") * F.lit(100), whole), 2)


def flagged_share(flag: Column) -> Column:
    """Share of rows with a true flag, in %."""
    return share(F.count_if(flag.eqNullSafe(True)), F.count(F.lit(1)))


def _check_rows(totals: DataFrame, checks: list[Column]) -> DataFrame:
    return totals.select(F.inline(F.array(*checks)))


def _per_parent(child: DataFrame, parent: DataFrame, key: str, **counts: Column) -> DataFrame:
    """``rows`` of ``child``, its ``orphans`` (NULL keys included) and the given counts, in one row.

    The child is reduced to one row a key before it meets the parent's keys, so a
    key with a large share of the rows is no burden.
    """
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), *[c.alias(name) for name, c in counts.items()])
    known = parent.select(key).distinct().withColumn("known", F.lit(True))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return per_key.join(known, key, "left").agg(
        *[total(F.col(name)).alias(name) for name in ("rows", *counts)],
        total(F.when(F.col("known").isNull(), F.col("rows")).otherwise(0)).alias("orphans"))


def dq_results(customers: DataFrame, accounts: DataFrame, txns: DataFrame,
               as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Nine check rows with ``checked_at = as_of``; each table is read once for its own metrics."""
    c = customers.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("ids"),
                      F.count_if(F.col("email").isNull()).alias("no_email"))
    a = _per_parent(accounts, customers, "customer_id")
    t = _per_parent(txns, accounts, "account_id", not_positive=F.count_if(F.col("amount") <= 0), flagged=F.count_if("is_flagged"))
    rows = F.col("rows")
    results = (
        _check_rows(c, [_metric("customers_row_count", rows, "pass_if_positive"),
                        _metric("customers_duplicate_ids", rows - F.col("ids"), "pass_if_zero"),
                        _metric("null_email_customers", F.col("no_email"), "pass_if_zero")])
        .unionByName(_check_rows(a, [_metric("accounts_row_count", rows, "pass_if_positive"),
                                     _metric("orphan_accounts_missing_customer", F.col("orphans"), "pass_if_zero")]))
        .unionByName(_check_rows(t, [_metric("transactions_row_count", rows, "pass_if_positive"),
                                     _metric("orphan_transactions_missing_account", F.col("orphans"), "pass_if_zero"),
                                     _metric("non_positive_amount_transactions", F.col("not_positive"), "pass_if_zero"),
                                     _metric("flagged_transaction_pct", share(F.col("flagged"), rows), "info")])))
    return results.withColumn("checked_at", as_of_literal(as_of))


def dq_report(results: DataFrame) -> DataFrame:
    """Results sorted by status descending (PASS, INFO, FAIL), then check name."""
    return results.orderBy(F.col("status").desc(), F.col("check_name"))
