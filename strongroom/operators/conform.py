"""Bronze to silver: drop NULL keys, keep the latest version, tidy, flag, stamp.

Deduplication keeps one row per key with a window partitioned by the key and
ordered by the version column, newest first. Catalyst turns ``row_number() ==
1`` into a WindowGroupLimit, which already keeps one row per key inside each
input partition before the shuffle, so repeated versions cost little network.
Ties are broken by the remaining columns so reruns keep the same row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.rules import DEFAULT_RULES, FraudRules, to_cents
from strongroom.functions.text import as_of_literal, tidy_email, trim_spaces
from strongroom.schemas import AS_OF_DEFAULT


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys are all present; rows with a NULL key go silently."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def latest_per_key(df: DataFrame, keys: list[str], order_by: str | list[str]) -> DataFrame:
    """One row per key: the greatest ``order_by`` value; NULL loses to any value.

    Remaining columns break ties, so the choice does not depend on input order.
    """
    order_cols = [order_by] if isinstance(order_by, str) else list(order_by)
    tie_break = [c for c in df.columns if c not in keys and c not in order_cols]
    ordering: list[Column] = [F.col(c).desc_nulls_last() for c in order_cols]
    ordering += [F.col(c).asc_nulls_first() for c in tie_break
                 if not _is_complex(df, c)]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _is_complex(df: DataFrame, name: str) -> bool:
    from pyspark.sql import types as T
    return isinstance(df.schema[name].dataType, (T.MapType, T.ArrayType, T.StructType))


def stamp_ingestion(df: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Add ``_ingested_at``, the run time."""
    return df.withColumn("_ingested_at", as_of_literal(as_of))


CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "phone", "ssn", "dob",
                    "address", "city", "state", "zip", "country", "risk_segment", "created_at"]
ACCOUNT_COLUMNS = ["account_id", "customer_id", "account_type", "open_date", "status",
                   "branch_country"]
TRANSACTION_COLUMNS = ["transaction_id", "account_id", "txn_timestamp", "amount", "currency",
                       "merchant", "txn_type", "channel", "country"]
FLAG_COLUMNS = ["is_foreign", "is_high_value", "is_flagged", "flagged_reason"]


def normalize_text(df: DataFrame, trim: list[str] = (), lower: list[str] = ()) -> DataFrame:
    """Trim spaces from the ``trim`` columns; trim and lower-case the ``lower`` columns."""
    changes = {c: trim_spaces(F.col(c)) for c in trim}
    changes.update({c: tidy_email(F.col(c)) for c in lower})
    return df.withColumns(changes) if changes else df


def tidy_customer_text(df: DataFrame) -> DataFrame:
    """Trim both names; trim and lower-case the email. Nothing else changes."""
    return normalize_text(df, trim=["first_name", "last_name"], lower=["email"])


def conform_customers(raw: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Silver customers: one tidied row per customer id, newest ``created_at`` first."""
    df = drop_null_keys(raw.select(*CUSTOMER_COLUMNS), ["customer_id"])
    df = latest_per_key(df, ["customer_id"], "created_at")
    return stamp_ingestion(tidy_customer_text(df), as_of)


def customer_history(raw: DataFrame) -> DataFrame:
    """Every version of each customer with the period it was valid.

    Rows that share id and ``created_at`` are one version; an undated one is the
    oldest. Repeats are dropped before versions are ordered.
    """
    df = drop_null_keys(raw.select(*CUSTOMER_COLUMNS), ["customer_id"])
    versions = tidy_customer_text(latest_per_key(df, ["customer_id", "created_at"], []))
    in_order = Window.partitionBy("customer_id").orderBy(F.col("created_at").asc_nulls_first())
    following = F.lead("created_at").over(in_order)
    return (versions.withColumns({"valid_to": following, "is_current": following.isNull()})
            .withColumnRenamed("created_at", "valid_from")
            .select(*CUSTOMER_COLUMNS[:-1], "valid_from", "valid_to", "is_current"))


def conform_accounts(raw: DataFrame, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Silver accounts: one row per account id, latest ``open_date`` first; values unchanged."""
    df = drop_null_keys(raw.select(*ACCOUNT_COLUMNS), ["account_id"])
    df = latest_per_key(df, ["account_id"], "open_date")
    return stamp_ingestion(df, as_of)


def flag_transactions(df: DataFrame, rules: FraudRules = DEFAULT_RULES) -> DataFrame:
    """Add the four fraud-rule columns computed from the raw amount and country."""
    return df.withColumns(rules.columns())


def conform_transactions(raw: DataFrame, as_of: str = AS_OF_DEFAULT,
                         rules: FraudRules = DEFAULT_RULES, keep: Sequence[str] = ()) -> DataFrame:
    """Silver transactions: NULL ids dropped, flagged, amount in cents, stamped.

    Columns named in ``keep`` pass unchanged.

    Repeated ids are kept: the feed's redeliveries are resolved separately by
    :func:`dedup_transactions`. This is a narrow, shuffle-free projection.
    """
    df = drop_null_keys(raw, ["transaction_id"])
    df = flag_transactions(df, rules)
    df = df.withColumn("amount", to_cents(F.col("amount")))
    df = df.select(*TRANSACTION_COLUMNS, *FLAG_COLUMNS, *keep)
    return stamp_ingestion(df, as_of)


def dedup_transactions(raw: DataFrame) -> DataFrame:
    """One row per transaction id: its latest arrival, all columns unchanged."""
    df = drop_null_keys(raw, ["transaction_id"])
    return latest_per_key(df, ["transaction_id"], "received_at")
