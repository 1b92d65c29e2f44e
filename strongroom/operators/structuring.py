"""Large sums moved in several small payments, each below the threshold of the fraud rules.

An account's sum over the last hours changes when a payment enters the window
and when it leaves it. Both are events. Time is cut into short spans: the sum at
a span's start follows from the totals of the spans before it, and within a span
only its own events are added up. So even an account with most of the payments is
worked on by many tasks.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.text import microseconds

# Spans that a window is cut into.
SPANS = 24


def split_payment_episodes(txns: DataFrame, window: timedelta = timedelta(hours=24), limit: Decimal = Decimal(3000)) -> DataFrame:
    """Periods in which an account's payments that no rule flags add up to more than ``limit`` within ``window``.

    ``txns`` are conformed transactions, one row an id. A payment is suspicious if
    it and those up to ``window`` before it exceed the limit together. Suspicious
    payments at most ``window`` apart are one episode; ``peak_amount`` is the
    greatest sum in it.
    """
    length = window // timedelta(microseconds=1)
    if length < 1:
        raise ValueError(f"the window must be positive: {window}")
    span = max(1, length // SPANS)
    paid = (txns.where(~F.coalesce("is_flagged", F.lit(False)) & (F.col("amount") > 0) & F.col("account_id").isNotNull()
                       & F.col("txn_timestamp").isNotNull())
            .select("account_id", "txn_timestamp", "amount", microseconds(F.col("txn_timestamp")).alias("at")))
    # A payment leaves after the last moment that still counts it: even places are arrivals, odd ones departures.
    events = paid.select("account_id", "txn_timestamp", F.inline(F.array(
        F.struct((F.col("at") * 2).alias("place"), F.col("amount").alias("change"), F.lit(True).alias("arrives")),
        F.struct(((F.col("at") + length) * 2 + 1).alias("place"), (-F.col("amount")).alias("change"), F.lit(False).alias("arrives")))))
    events = events.withColumn("span", F.floor(F.col("place") / F.lit(2 * span)))

    before = Window.partitionBy("account_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    starts = (events.groupBy("account_id", "span").agg(F.sum("change").alias("total"))
              .select("account_id", "span", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("at_start")))
    so_far = F.sum("change").over(Window.partitionBy("account_id", "span").orderBy("place").rangeBetween(Window.unboundedPreceding, 0))
    sums = events.withColumn("so_far", so_far).where("arrives").join(starts, ["account_id", "span"])
    suspicious = sums.withColumn("amount", F.col("at_start") + F.col("so_far")).where(F.col("amount") > F.lit(limit))

    # Payments of one span are never more than the window apart.
    per_span = suspicious.groupBy("account_id", "span").agg(
        F.min("txn_timestamp").alias("first"), F.max("txn_timestamp").alias("last"), F.count(F.lit(1)).alias("n"), F.max("amount").alias("peak"))
    in_order = Window.partitionBy("account_id").orderBy("span")
    gap = F.coalesce(microseconds(F.col("first")) - microseconds(F.lag("last").over(in_order)) > length, F.lit(True))
    return (per_span.withColumn("gap", gap.cast("int")).withColumn("episode", F.sum("gap").over(in_order))
            .groupBy("account_id", "episode").agg(
                F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("suspicious_txns"),
                F.max("peak").cast("decimal(23,2)").alias("peak_amount"))
            .drop("episode"))
