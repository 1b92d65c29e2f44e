"""The streaming jobs. Each returns a started ``StreamingQuery``.

``trigger`` defaults to ``availableNow``: the query processes what has
arrived, in bounded micro-batches, and stops; run it again (same checkpoint)
when more files have arrived, or pass ``{"processingTime": "1 minute"}`` to
keep it running.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strongroom.operators import marts
from strongroom.operators.conform import conform_transactions, drop_null_keys
from strongroom.operators.ingest import merge_by_key
from strongroom.plans.skew import hot_key_join
from strongroom.schemas import AS_OF_DEFAULT
from strongroom.sources.tables import TableStore
from strongroom.streaming.sinks import batch_mark, idempotent
from strongroom.streaming.sources import read_arrivals

DEFAULT_TRIGGER = {"availableNow": True}


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, name: str,
           path: str | None = None, batch_fn=None) -> StreamingQuery:
    w = df.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    w = w.queryName(name)
    if batch_fn is not None:
        return w.foreachBatch(batch_fn).start()
    return w.format("parquet").outputMode("append").start(path)


def _append_stream(df: DataFrame, store: TableStore, table: str, checkpoint: str, trigger: dict | None,
                   name: str) -> StreamingQuery:
    """Append a stream's rows to ``table`` through Spark's file sink.

    The sink fills one folder of the table and keeps its own log of finished files, so
    rows arrive exactly once and a micro-batch costs the same however many came before.
    Each checkpoint has a folder of its own.
    """
    folder = f"{store.location(table)}/s-{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}"
    query = _start(df, checkpoint, trigger, name, path=folder)
    try:
        store.attach_folder(table, folder, df.schema)
    except Exception:
        query.stop()
        raise
    return query


def land_transactions_stream(spark: SparkSession, landing_dir: str, store: TableStore,
                             checkpoint: str, trigger: dict | None = None,
                             max_files_per_trigger: int | None = None,
                             table: str = "bronze.transactions_raw") -> StreamingQuery:
    """Append every arriving feed row, unchanged, to the bronze table."""
    rows = read_arrivals(spark, landing_dir, "transactions_raw", max_files_per_trigger)
    return _append_stream(rows, store, table, checkpoint, trigger, "land_transactions")


def conform_transactions_stream(spark: SparkSession, landing_dir: str, store: TableStore,
                                checkpoint: str, as_of: str = AS_OF_DEFAULT,
                                trigger: dict | None = None,
                                max_files_per_trigger: int | None = None,
                                table: str = "silver.transactions") -> StreamingQuery:
    """Conform and flag arriving rows and append them to the silver table.

    Conforming is row-by-row, so no state and no watermark are needed and no
    row is dropped for lateness.
    """
    rows = read_arrivals(spark, landing_dir, "transactions_raw", max_files_per_trigger)
    return _append_stream(conform_transactions(rows, as_of), store, table, checkpoint, trigger, "conform_transactions")


def dedup_transactions_stream(spark: SparkSession, landing_dir: str, store: TableStore,
                              checkpoint: str, trigger: dict | None = None,
                              max_files_per_trigger: int | None = None,
                              table: str = "bronze.transactions_latest") -> StreamingQuery:
    """Keep the latest arrival per transaction id, batch by batch.

    Each micro-batch's newest row per id is merged into the table (merge on
    read, see :func:`strongroom.operators.ingest.merge_by_key`), so a
    redelivery days later still replaces, or loses to, the stored row without
    any streaming state or watermark; read the table with
    :func:`strongroom.operators.ingest.read_merged`.
    """
    rows = read_arrivals(spark, landing_dir, "transactions_raw", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        from strongroom.operators.conform import latest_per_key
        latest = latest_per_key(drop_null_keys(batch, ["transaction_id"]), ["transaction_id"],
                                "received_at")
        merge_by_key(store, table, latest, mark=batch_mark(batch_id))

    return _start(rows, checkpoint, trigger, "dedup_transactions",
                  batch_fn=idempotent(store, table, write))


def fraud_alerts_stream(spark: SparkSession, landing_dir: str, customers: DataFrame,
                        accounts: DataFrame, store: TableStore, checkpoint: str,
                        as_of: str = AS_OF_DEFAULT, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None,
                        table: str = "gold.fraud_alerts") -> StreamingQuery:
    """Flag arriving transactions, enrich with the current silver owners, append alerts.

    ``customers`` and ``accounts`` are the stored silver tables: every micro-batch
    reads them again to join its flagged rows, with hot accounts salted.
    """
    rows = read_arrivals(spark, landing_dir, "transactions_raw", max_files_per_trigger)
    owners = marts.account_owners(customers, accounts)

    def write(batch: DataFrame, batch_id: int) -> None:
        flagged = conform_transactions(batch, as_of).where(F.col("is_flagged"))
        alerts = hot_key_join(flagged.drop("customer_id"), owners, "account_id")
        store.append(alerts.select(*marts.ALERT_COLUMNS), table, mark=batch_mark(batch_id))

    return _start(rows, checkpoint, trigger, "fraud_alerts", batch_fn=idempotent(store, table, write))


def monthly_summary_stream(spark: SparkSession, landing_dir: str, accounts: DataFrame,
                           store: TableStore, checkpoint: str, as_of: str = AS_OF_DEFAULT,
                           trigger: dict | None = None, max_files_per_trigger: int | None = None,
                           table: str = "gold.monthly_transaction_summary") -> StreamingQuery:
    """Keep the gold monthly summary current as transactions arrive.

    Each micro-batch is conformed and reduced to partial sums per account and
    month (map-side), joined to the silver accounts at that grain and appended
    with its batch id. No stored row is read or rewritten, so a batch costs its
    own size. :func:`served_monthly_summary` adds the sums up; a late row lands
    in its own month, however late, and no streaming state or watermark is kept.
    """
    rows = read_arrivals(spark, landing_dir, "transactions_raw", max_files_per_trigger)
    types = accounts.select("account_id", "account_type")

    def write(batch: DataFrame, batch_id: int) -> None:
        partial = marts.monthly_activity(conform_transactions(batch, as_of)).join(types, "account_id", "inner")
        store.append(partial.select(*_MONTH, *_SUMS), table, mark=batch_mark(batch_id))

    return _start(rows, checkpoint, trigger, "monthly_summary",
                  batch_fn=idempotent(store, table, write))


_MONTH = ["account_id", "account_type", "txn_month"]
_SUMS = ["txn_count", "amount_count", "total_amount", "flagged_txn_count"]


def _added_up(stored: DataFrame) -> DataFrame:
    return stored.groupBy(*_MONTH).agg(*[F.sum(c).cast(stored.schema[c].dataType).alias(c) for c in _SUMS])


def compact_monthly_summary(store: TableStore, table: str = "gold.monthly_transaction_summary") -> None:
    """Fold the batches' partial sums into one row per account and month.

    Call it now and then, between runs of the stream, so that readers add up few rows.
    """
    store.replace(_added_up(store.read(table)), table)


def served_monthly_summary(stored: DataFrame) -> DataFrame:
    """The monthly summary from the stream's stored partial sums."""
    total = F.col("total_amount").cast(marts.TOTAL)
    return _added_up(stored).select(
        *_MONTH, F.col("txn_count").cast("bigint").alias("txn_count"), total.alias("total_amount"),
        F.when(F.col("amount_count") > 0, marts.exact_average(total, F.col("amount_count"))).alias("avg_amount"),
        F.col("flagged_txn_count").cast("bigint").alias("flagged_txn_count"))


def land_audit_events_stream(spark: SparkSession, landing_dir: str, store: TableStore,
                             checkpoint: str, trigger: dict | None = None,
                             max_files_per_trigger: int | None = None,
                             table: str = "platform.audit_events") -> StreamingQuery:
    """Append each audit event once, dropping repeated deliveries of an event id.

    Copies of an event are identical rows, so they share ``event_time``: the
    stored table is partitioned by event date and each micro-batch is checked
    only against the dates it contains. No streaming state grows with the log.
    """
    rows = read_arrivals(spark, landing_dir, "audit_events", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["event_id"]).withColumn(
            "_event_date", F.coalesce(F.to_date("event_time").cast("string"), F.lit("none")))
        if store.exists(table):
            dates = [r[0] for r in fresh.select("_event_date").distinct().collect()]
            seen = store.read(table).where(F.col("_event_date").isin(dates)).select("event_id")
            fresh = fresh.join(seen, "event_id", "left_anti")
        store.append(fresh, table, mark=batch_mark(batch_id), partition_by="_event_date")

    return _start(rows, checkpoint, trigger, "land_audit_events",
                  batch_fn=idempotent(store, table, write))
