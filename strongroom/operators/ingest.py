"""Landing feeds in bronze and merging feed batches into silver.

Bronze tables are replaced whole, or appended in arrival order with a
progress mark stored in the same commit as the rows, so a stopped load resumes
after the last committed batch and a repeated load adds nothing.

Silver upserts merge on read: a batch appends its newest row per key as a
delta, and readers keep the newest version per key. A batch costs its own
size, not the table's. :func:`compact_merged` folds the deltas into one
version; it rewrites the table, so it is called on its own, not by a merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strongroom.operators.conform import (conform_accounts, conform_customers, conform_transactions,
                                          dedup_transactions)
from strongroom.schemas import AS_OF_DEFAULT, FEEDS
from strongroom.sources.feeds import check_feed_types, feed_path, read_feed
from strongroom.sources.tables import TableStore

_SEQ = "_seq"
# Key and version of the merged silver tables.
MERGED = {"customers": ("customer_id", "created_at"), "accounts": ("account_id", "open_date"),
          "transactions": ("transaction_id", "_received_at")}
# An arrival time before every row's.
BEFORE_ALL = "0001-01-01 00:00:00.000000"


def land_feed(spark: SparkSession, landing_root: str, name: str, store: TableStore) -> DataFrame:
    """Replace ``bronze.<name>`` with the feed, unchanged, read with its declared schema.

    A feed whose stored types differ fails before the table is touched; a
    write that fails later is never committed. Either way the previous table
    stays.
    """
    check_feed_types(spark, feed_path(landing_root, name), FEEDS[name])
    store.replace(read_feed(spark, landing_root, name), f"bronze.{name}")
    return store.read(f"bronze.{name}")


def land_arrivals(spark: SparkSession, feed: DataFrame, store: TableStore, until: str,
                  table: str = "bronze.transactions_raw", arrival: str = "received_at") -> int:
    """Append the feed rows that arrived after the last load and up to ``until``.

    ``until`` is the arrival time the landing zone is complete up to. The
    batch's rows and its new progress mark are committed together, so a run
    that stops before the commit leaves nothing behind and the next run loads
    the same rows again. The first load creates the table even if nothing has
    arrived. Returns 1 if a batch was committed, else 0.
    """
    mark = store.last_mark(table) if store.exists(table) else None
    upper = F.lit(until).cast("timestamp_ntz")
    batch = feed.where(F.col(arrival) <= upper)
    if mark is not None:
        batch = batch.where(F.col(arrival) > F.lit(mark).cast("timestamp_ntz"))
    if batch.isEmpty():
        if not store.exists(table):
            store.append(batch, table)
        return 0
    store.append(batch, table, mark=until)
    return 1


def arrival_bounds(feed: DataFrame, unit: str = "month", arrival: str = "received_at") -> list[str]:
    """Upper arrival bounds that cut the feed into batches of one ``unit`` each
    (``day``, ``week``, ``month``, ``quarter`` or ``year``).

    One small aggregate: the distinct truncated arrival times, as many as there
    are units in the feed's span. A feed without rows has one batch, which is empty.
    """
    start = (F.to_date(F.col(arrival)) if unit == "day" else F.trunc(F.col(arrival), unit))
    ends = feed.select(start.cast("timestamp_ntz").alias("u")).distinct().collect()
    starts = sorted(r.u for r in ends if r.u is not None)
    bounds = [s.strftime("%Y-%m-%d %H:%M:%S.%f") for s in starts[1:]]
    last = feed.agg(F.max(arrival)).first()[0]
    if last is not None:
        bounds.append(last.strftime("%Y-%m-%d %H:%M:%S.%f"))
    return bounds or [BEFORE_ALL]


# -- silver upserts -----------------------------------------------------------

def merge_by_key(store: TableStore, table: str, incoming: DataFrame, mark: str | None = None) -> None:
    """Merge ``incoming`` (one row per key) into ``table``.

    The batch is appended as a delta tagged with a commit sequence number;
    readers (:func:`read_merged`) keep per key the row with the greatest
    version, the earliest committed row winning ties. So a stored row gives way
    only to a greater version (or to any, where its own is NULL), and merging
    the same batch twice changes nothing.
    """
    store.append(incoming.withColumn(_SEQ, F.lit(store.commit_count(table)).cast("long")), table, mark=mark)


def compact_merged(store: TableStore, table: str, key: str, version: str) -> None:
    """Rewrite a merged table as one version holding one row per key."""
    merged = read_merged(store, table, key, version, keep_bookkeeping=True)
    store.replace(merged.withColumn(_SEQ, F.lit(0).cast("long")), table)


def read_merged(store: TableStore, table: str, key: str, version: str,
                keep_bookkeeping: bool = False) -> DataFrame:
    """The merged table: per key, the greatest version, earliest commit on ties."""
    latest = newest(store.read(table), key, version)
    return latest if keep_bookkeeping else served(latest)


def newest(rows: DataFrame, key: str, version: str) -> DataFrame:
    """Of a merged table's stored rows, the one that holds for each key."""
    w = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last(), F.col(_SEQ).asc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def read_silver(store: TableStore, table: str) -> DataFrame:
    """A stored silver table, whether it was replaced as a whole or merged batch by batch."""
    merged = _SEQ in store.read(f"silver.{table}").columns
    return read_merged(store, f"silver.{table}", *MERGED[table]) if merged else store.read(f"silver.{table}")


def upsert_customers(store: TableStore, batch: DataFrame, as_of: str = AS_OF_DEFAULT) -> None:
    """Merge one customer feed batch into ``silver.customers``; newer ``created_at`` wins."""
    merge_by_key(store, "silver.customers", conform_customers(batch, as_of))


def upsert_accounts(store: TableStore, batch: DataFrame, as_of: str = AS_OF_DEFAULT) -> None:
    """Merge one account feed batch into ``silver.accounts``; later ``open_date`` wins."""
    merge_by_key(store, "silver.accounts", conform_accounts(batch, as_of))


def upsert_transactions(store: TableStore, batch: DataFrame, as_of: str = AS_OF_DEFAULT,
                        mark: str | None = None) -> None:
    """Merge one arrival batch into a deduplicated ``silver.transactions``.

    Within the batch the latest arrival per id is conformed; across batches a
    stored row is replaced only by a later arrival. The arrival time is kept
    in the hidden column ``_received_at`` for that comparison.
    """
    latest = dedup_transactions(batch).withColumn("_received_at", F.col("received_at"))
    merge_by_key(store, "silver.transactions", conform_transactions(latest, as_of, keep=["_received_at"]), mark)


def served(df: DataFrame) -> DataFrame:
    """A stored silver table without its hidden bookkeeping columns."""
    return df.drop(*[c for c in df.columns if c.startswith("_") and c != "_ingested_at"])
