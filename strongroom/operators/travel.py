"""Cards used in two countries within a time no journey allows.

Time is cut into spans as long as the window. A transaction's window then
covers its own span up to its time, and the end of the span before. So it is
enough to know, per account, span and country, the first and the last use:
another country counts if its first use in this span is not later, or its last
use in the span before is still inside the window. These few rows come from an
aggregate with map-side partial results, and only spans that saw two countries
are joined back, so a busy account is never sorted or held in one task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.plans.skew import hot_key_join

CARD_PRESENT = ["POS", "ATM"]
COLUMNS = ["transaction_id", "account_id", "txn_timestamp", "amount", "merchant", "channel", "country"]


def _seconds(ts: Column) -> Column:
    """Whole seconds since 1970 of a zone-less timestamp."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts))


def impossible_travel_alerts(txns: DataFrame, window: timedelta = timedelta(hours=1)) -> DataFrame:
    """Card-present transactions whose account was used in another country up to ``window`` before.

    ``window`` is a whole number of seconds, at least one. Countries are
    compared trimmed and in upper case.
    """
    length = int(window.total_seconds())
    if length < 1 or timedelta(seconds=length) != window:
        raise ValueError(f"the window must be whole seconds, at least one: {window}")
    used = (txns.where(F.col("channel").isin(CARD_PRESENT) & F.col("account_id").isNotNull()
                       & F.col("txn_timestamp").isNotNull() & F.col("country").isNotNull())
            .select(*COLUMNS, F.upper(F.trim("country")).alias("_place"),
                    F.floor(_seconds(F.col("txn_timestamp")) / length).alias("_span")))
    per_place = used.groupBy("account_id", "_span", "_place").agg(
        F.min("txn_timestamp").alias("first"), F.max("txn_timestamp").alias("last"))
    never = F.lit(None).cast("timestamp_ntz")
    seen = per_place.select("account_id", F.col("_place").alias("place"), F.inline(F.array(
        F.struct(F.col("_span").alias("_span"), F.col("first").alias("here_from"), never.alias("before_until")),
        F.struct((F.col("_span") + 1).alias("_span"), never.alias("here_from"), F.col("last").alias("before_until")))))
    abroad = (seen.groupBy("account_id", "_span")
              .agg(F.collect_list(F.struct("place", "here_from", "before_until")).alias("_seen"),
                   F.min("place").alias("_least"), F.max("place").alias("_most"))
              .where("_least <> _most").drop("_least", "_most"))
    earliest = F.col("txn_timestamp") - F.lit(window)
    others = F.filter("_seen", lambda s: (s.place != F.col("_place")) & (
        (s.here_from <= F.col("txn_timestamp")) | (s.before_until >= F.col("_earliest"))))
    joined = hot_key_join(used.withColumn("_earliest", earliest), abroad, ["account_id", "_span"])
    return (joined.withColumn("other_countries", F.array_sort(F.array_distinct(F.transform(others, lambda s: s.place))))
            .where(F.size("other_countries") > 0).select(*COLUMNS, "other_countries"))
