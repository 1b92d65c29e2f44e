"""Profiles of the raw feeds: NULLs, redeliveries and arrival lateness."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.operators.conform import drop_null_keys


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, row_count, null_count`` for every column; one scan per table."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        parts.append(agg.select(
            F.lit(name).alias("table_name"),
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                        F.col("_rows").cast("bigint").alias("row_count"),
                                        F.col(f"_n{i}").cast("bigint").alias("null_count"))
                               for i, c in enumerate(cols)]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_transaction_report(raw: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once: copies, distinct amounts, arrival span, exact copies.

    Repeated ids are found from the id column alone (a narrow shuffle,
    combined map-side); only their rows are then grouped on every column,
    which collapses identical rows (NULLs equal), so an id's rows are exact
    copies exactly when one distinct row remains for it. Full rows cross the
    network once, and only for the few ids that repeat.
    """
    df = drop_null_keys(raw, ["transaction_id"])
    repeated = (df.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("transaction_id"))
    rows = df.join(repeated, "transaction_id", "left_semi")
    distinct_rows = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct_rows.groupBy("transaction_id").agg(
        F.sum("_n").alias("copies"),
        F.count_distinct("amount").alias("distinct_amounts"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("_variants"),
    )
    return per_id.select(
        "transaction_id", F.col("copies").cast("bigint").alias("copies"),
        F.col("distinct_amounts").cast("bigint").alias("distinct_amounts"),
        "first_received_at", "last_received_at",
        (F.col("_variants") == 1).alias("exact_copies"))


def late_arrival_report(raw: DataFrame, lateness: timedelta = timedelta(hours=1)) -> DataFrame:
    """Per transaction date: rows, rows later than ``lateness``, greatest lag in seconds."""
    bound_us = int(lateness.total_seconds() * 1_000_000)
    lag_us = F.timestamp_diff("MICROSECOND", F.col("txn_timestamp"), F.col("received_at"))
    df = raw.where(F.col("txn_timestamp").isNotNull()).select(
        F.to_date("txn_timestamp").alias("txn_date"), lag_us.alias("lag_us"))
    return df.groupBy("txn_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("lag_us") > F.lit(bound_us)).alias("late_rows"),
        F.floor(F.max("lag_us") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"),
    )
