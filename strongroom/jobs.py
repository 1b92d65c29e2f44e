"""Runnable jobs: each reads the feeds under a landing root and returns its result.

Every function takes ``(spark, root)``, where ``root`` is the landing folder
holding one ``<feed>.parquet`` per feed, plus keyword parameters with the
pipeline's defaults. Jobs that persist tables write them to the given
``store``, where a later call replaces or resumes them, or else to a new one in
the cluster's shared checkpoint folder, and return what they committed.
"""

from __future__ import annotations

import logging
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.operators import (analytics, anomaly, catalog as catalog_changes, constraints, discovery, erasure, governance, identity,
                                  incremental, ingest,
                                  marts, observe, profiling, quality, reconcile, structuring, travel)
from strongroom.operators.conform import (conform_accounts as _conform_accounts,
                                          conform_customers as _conform_customers,
                                          conform_transactions as _conform_transactions,
                                          customer_history as _customer_history,
                                          dedup_transactions as _dedup_transactions)
from strongroom.pipeline import MedallionRun, status_frame
from strongroom.operators.policies import FILTERS_TABLE, MASKS_TABLE
from strongroom.schemas import ACCESS_DECISIONS, AS_OF_DEFAULT, MASK_POLICIES, ROW_FILTERS, SILVER
from strongroom.session import ensure_checkpoint_dir, new_run_dir
from strongroom.silver import broken_rules, publish, publish_split, write_checked
from strongroom.sources.feeds import read_feed
from strongroom.sources.tables import TableStore

log = logging.getLogger(__name__)


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, label))


def silver_frames(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT):
    """Conformed customers, accounts and transactions, computed from the feeds."""
    return (_conform_customers(read_feed(spark, root, "customers_raw"), as_of),
            _conform_accounts(read_feed(spark, root, "accounts_raw"), as_of),
            _conform_transactions(read_feed(spark, root, "transactions_raw"), as_of))


def _silver_of(spark: SparkSession, root: str, as_of: str, store: TableStore | None):
    """The silver tables a store holds, or else those conformed from the feeds."""
    names = ("customers", "accounts", "transactions")
    if store and all(store.exists(f"silver.{name}") for name in names):
        return tuple(ingest.read_silver(store, name) for name in names)
    return silver_frames(spark, root, as_of)


def _landed(spark: SparkSession, root: str, name: str, store: TableStore | None) -> DataFrame:
    """A feed as a store's bronze layer holds it, or else from the landing folder."""
    if store and store.exists(f"bronze.{name}"):
        return store.read(f"bronze.{name}")
    return read_feed(spark, root, name)


def _tags(spark: SparkSession, root: str, store: TableStore | None) -> DataFrame:
    return catalog_changes.tag_log(store, _landed(spark, root, "object_tags", store))


def _grants(spark: SparkSession, root: str, store: TableStore | None) -> DataFrame:
    return catalog_changes.grants_in_effect(store, _landed(spark, root, "privilege_grants", store))


# -- landing ------------------------------------------------------------------

def land_customers(spark: SparkSession, root: str,
                   store: TableStore | None = None) -> DataFrame:
    """Replace bronze customers with the customer feed, unchanged, read with its declared types."""
    return ingest.land_feed(spark, root, "customers_raw", store or _store(spark, "land"))


def land_accounts(spark: SparkSession, root: str,
                  store: TableStore | None = None) -> DataFrame:
    """Replace bronze accounts with the account feed, unchanged, read with its declared types."""
    return ingest.land_feed(spark, root, "accounts_raw", store or _store(spark, "land"))


def land_transactions(spark: SparkSession, root: str, unit: str = "month",
                      store: TableStore | None = None) -> DataFrame:
    """Load the transaction feed in arrival batches of one ``unit``, then once more.

    The final repeated load finds nothing new past the recorded progress.
    """
    store = store or _store(spark, "land")
    feed = read_feed(spark, root, "transactions_raw")
    bounds = ingest.arrival_bounds(feed, unit)
    for until in bounds:
        ingest.land_arrivals(spark, feed, store, until)
    if bounds:
        ingest.land_arrivals(spark, feed, store, bounds[-1])
    return store.read("bronze.transactions_raw")


# -- silver -------------------------------------------------------------------

def _replace_silver(store: TableStore, table: str, conformed: DataFrame, violations: Column) -> DataFrame:
    """Write conformed rows once and return them; they replace the silver table if all are valid.

    Otherwise the old silver table stays, and the broken rules are logged and
    kept with their row counts in ``reports.blocked_writes``.
    """
    rows = write_checked(store, table, conformed, violations)
    found = broken_rules(store, rows)
    if found:
        log.warning("silver.%s not replaced: %s", table, found)
        store.append_records("reports.blocked_writes",
                             [{"table": f"silver.{table}", "rule": rule, "rows": n} for rule, n in found.items()])
    else:
        publish(store, f"silver.{table}", rows.valid, SILVER[table])
    return store.spark.read.schema(rows.schema).parquet(rows.path).select(*SILVER[table].fieldNames())


def conform_customers(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT,
                              store: TableStore | None = None) -> DataFrame:
    """Silver customers: NULL ids dropped, newest version per id, names and email tidied, stamped."""
    conformed = _conform_customers(read_feed(spark, root, "customers_raw"), as_of)
    return _replace_silver(store or _store(spark, "silver"), "customers", conformed, constraints.customer_violations(as_of))


def conform_accounts(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT,
                             store: TableStore | None = None) -> DataFrame:
    """Silver accounts: NULL ids dropped, latest open date per id, values unchanged, stamped."""
    conformed = _conform_accounts(read_feed(spark, root, "accounts_raw"), as_of)
    return _replace_silver(store or _store(spark, "silver"), "accounts", conformed, constraints.account_violations())


def conform_transactions(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT,
                                 store: TableStore | None = None) -> DataFrame:
    """Silver transactions: NULL ids dropped, fraud flags and reason, amount in cents, stamped."""
    conformed = _conform_transactions(read_feed(spark, root, "transactions_raw"), as_of)
    return _replace_silver(store or _store(spark, "silver"), "transactions", conformed, constraints.transaction_violations())


def customer_history(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Replace the table of all customer versions with the periods they were valid."""
    store = store or _store(spark, "silver")
    store.replace(_customer_history(read_feed(spark, root, "customers_raw")), "silver.customer_history")
    return store.read("silver.customer_history")


def dedup_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction id from the raw feed: its latest arrival."""
    return _dedup_transactions(read_feed(spark, root, "transactions_raw"))


def _quarantine(store: TableStore, table: str, conformed: DataFrame, violations: Column) -> DataFrame:
    """Write conformed rows once; the valid and the rejected ones become their tables together."""
    with store.together():
        publish_split(store, write_checked(store, table, conformed, violations))
    return store.read(f"quarantine.{table}")


def quarantine_customers(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT,
                         store: TableStore | None = None) -> DataFrame:
    """Split conformed customers into silver and a quarantine table; return the quarantined rows."""
    conformed = _conform_customers(read_feed(spark, root, "customers_raw"), as_of)
    return _quarantine(store or _store(spark, "quarantine"), "customers", conformed, constraints.customer_violations(as_of))


def quarantine_transactions(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT,
                            store: TableStore | None = None) -> DataFrame:
    """Split conformed transactions into silver and a quarantine table; return the quarantined rows."""
    conformed = _conform_transactions(read_feed(spark, root, "transactions_raw"), as_of)
    return _quarantine(store or _store(spark, "quarantine"), "transactions", conformed, constraints.transaction_violations())


def _batches_by_year(feed: DataFrame, column: str, groups: int) -> list[F.Column]:
    """Filters cutting ``feed`` into up to ``groups`` batches of consecutive years, newest
    first, then one batch of the undated rows; together they cover every row.

    Rows that share a version value share a year, so they land in the same
    batch; newest first makes older versions arrive after newer ones. Only the
    distinct years reach the driver.
    """
    years = sorted(r[0] for r in feed.select(F.year(column)).distinct().collect() if r[0] is not None)
    size = max(1, -(-len(years) // groups))
    chunks = [years[i:i + size] for i in range(0, len(years), size)]
    return [F.year(column).between(c[0], c[-1]) for c in reversed(chunks)] + [F.col(column).isNull()]


def upsert_customers(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT,
                     store: TableStore | None = None) -> DataFrame:
    """Merge the customer feed in batches of ``created_at`` year ranges, newest first.

    Older versions arrive after newer ones, and the first batch is merged again
    at the end to show that a rerun changes nothing.
    """
    store = store or _store(spark, "upsert")
    feed = read_feed(spark, root, "customers_raw")
    batches = _batches_by_year(feed, "created_at", 3)
    for cond in batches + batches[:1]:
        ingest.upsert_customers(store, feed.where(cond), as_of)
    return ingest.read_merged(store, "silver.customers", "customer_id", "created_at")


def upsert_accounts(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT,
                    store: TableStore | None = None) -> DataFrame:
    """Merge the account feed in batches of ``open_date`` year ranges, newest first, one twice."""
    store = store or _store(spark, "upsert")
    feed = read_feed(spark, root, "accounts_raw")
    batches = _batches_by_year(feed, "open_date", 3)
    for cond in batches + batches[:1]:
        ingest.upsert_accounts(store, feed.where(cond), as_of)
    return ingest.read_merged(store, "silver.accounts", "account_id", "open_date")


def upsert_transactions(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT,
                        unit: str = "month",
                        store: TableStore | None = None) -> DataFrame:
    """Merge the transaction feed in arrival batches, resuming from recorded progress."""
    store = store or _store(spark, "upsert")
    feed = read_feed(spark, root, "transactions_raw")
    bounds = ingest.arrival_bounds(feed, unit)
    for until in bounds + bounds[-1:]:
        mark = store.last_mark("silver.transactions") if store.exists("silver.transactions") else None
        batch = feed.where(F.col("received_at") <= F.lit(until).cast("timestamp_ntz"))
        if mark is not None:
            batch = batch.where(F.col("received_at") > F.lit(mark).cast("timestamp_ntz"))
        ingest.upsert_transactions(store, batch, as_of, mark=until)
    return ingest.read_merged(store, "silver.transactions", "transaction_id", "_received_at")


# -- constraints and profiles -------------------------------------------------

def not_null_violations(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """NULL counts of every required silver column, the check that blocks a silver write."""
    c, a, t = silver_frames(spark, root, as_of)
    return constraints.not_null_violations({"customers": c, "accounts": a, "transactions": t})


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Key values repeated, or NULL, in each raw feed."""
    f = lambda n: read_feed(spark, root, n)
    return constraints.primary_key_violations({
        "customers_raw": (f("customers_raw"), "customer_id"),
        "accounts_raw": (f("accounts_raw"), "account_id"),
        "transactions_raw": (f("transactions_raw"), "transaction_id")})


def foreign_key_violations(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Silver accounts without a customer and transactions without an account."""
    return constraints.foreign_key_violations(*silver_frames(spark, root, as_of))


def check_violations(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Silver rows breaking a named check: birth date not past, unknown status, amount not positive."""
    return constraints.check_violations(*silver_frames(spark, root, as_of), as_of=as_of)


def dq_results(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT,
               store: TableStore | None = None) -> DataFrame:
    """Compute, persist and return the nine quality checks, sorted for reporting.

    They test the silver tables of ``store``, or else those conformed from the feeds.
    """
    silver = _silver_of(spark, root, as_of, store)
    store = store or _store(spark, "quality")
    store.replace(quality.dq_results(*silver, as_of=as_of), "governance.dq_results")
    return quality.dq_report(store.read("governance.dq_results"))


def raw_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row and NULL counts of every column of the three raw feeds."""
    return profiling.null_profile({n: read_feed(spark, root, n)
                                   for n in ["customers_raw", "accounts_raw", "transactions_raw"]})


def duplicate_transaction_report(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids delivered more than once, with copies, amounts and arrival span."""
    return profiling.duplicate_transaction_report(read_feed(spark, root, "transactions_raw"))


def late_arrival_report(spark: SparkSession, root: str, lateness: timedelta = timedelta(hours=1)) -> DataFrame:
    """Per transaction date: rows, rows later than the lateness bound, and the greatest lag."""
    return profiling.late_arrival_report(read_feed(spark, root, "transactions_raw"), lateness)


def shared_identifier_pairs(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Pairs of customers sharing a nine-digit SSN or an exact phone number."""
    return identity.shared_identifier_pairs(silver_frames(spark, root, as_of)[0])


def shared_identifier_holders(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Every SSN or phone that several customers hold, with its holders."""
    return identity.shared_identifier_holders(silver_frames(spark, root, as_of)[0])


def identity_clusters(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Customers grouped into clusters linked through shared SSNs or phones."""
    ensure_checkpoint_dir(spark)
    return identity.identity_clusters(silver_frames(spark, root, as_of)[0])


# -- gold ---------------------------------------------------------------------

def _replace_gold(store: TableStore, name: str, mart: DataFrame, partition_by: str | None = None) -> DataFrame:
    store.replace(mart, f"gold.{name}", partition_by)
    return store.read(f"gold.{name}")


def customer_360(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT,
                 store: TableStore | None = None) -> DataFrame:
    """Replace the gold customer 360 table, computed from the feeds."""
    return _replace_gold(store or _store(spark, "gold"), "customer_360",
                         marts.customer_360(*silver_frames(spark, root, as_of)))


def monthly_transaction_summary(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT,
                                store: TableStore | None = None) -> DataFrame:
    """Replace the gold per-account monthly summary, computed from the feeds."""
    _, a, t = silver_frames(spark, root, as_of)
    return _replace_gold(store or _store(spark, "gold"), "monthly_transaction_summary",
                         marts.monthly_transaction_summary(a, t), partition_by="txn_month")


def fraud_alerts(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT,
                 store: TableStore | None = None) -> DataFrame:
    """Replace the gold fraud alert table, computed from the feeds."""
    return _replace_gold(store or _store(spark, "gold"), "fraud_alerts",
                         marts.fraud_alerts(*silver_frames(spark, root, as_of)))


def refresh_monthly_summary(spark: SparkSession, root: str, month: str = "2025-11-01 00:00:00",
                            as_of: str = AS_OF_DEFAULT, store: TableStore | None = None) -> DataFrame:
    """Rebuild one month of a store's gold monthly summary in place; returns that month's rows.

    Only that month is read, computed and written. It is computed from the store's
    silver tables, or else from the feeds.
    """
    _, a, t = _silver_of(spark, root, as_of, store)
    store, name = store or _store(spark, "gold"), "gold.monthly_transaction_summary"
    store.replace_partitions(marts.monthly_summary_for_month(a, t, month), name, "txn_month", [month])
    return store.read(name).where(F.col("txn_month") == F.lit(month).cast("timestamp_ntz"))


def flagged_rate_by_channel_month(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Rows, flagged rows and flagged share per channel and month."""
    return analytics.flagged_rate_by_channel_month(silver_frames(spark, root, as_of)[2])


def top_merchants_by_flagged_amount(spark: SparkSession, root: str, k: int = 20,
                                    as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """The k merchants with the largest alert amounts."""
    return analytics.top_merchants_by_flagged_amount(marts.fraud_alerts(*silver_frames(spark, root, as_of)), k)


def foreign_exposure_by_country(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Foreign transaction counts, amounts, flagged rows and customers per country."""
    _, a, t = silver_frames(spark, root, as_of)
    return analytics.foreign_exposure_by_country(t, a)


def inactive_account_activity(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Transactions posted to accounts that are not ACTIVE, per account."""
    _, a, t = silver_frames(spark, root, as_of)
    return analytics.inactive_account_activity(a, t)


def investigator_alert_queue(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """One line per customer with alerts, for the fraud investigators."""
    return analytics.investigator_alert_queue(marts.fraud_alerts(*silver_frames(spark, root, as_of)))


def impossible_travel_alerts(spark: SparkSession, root: str, window: timedelta = timedelta(hours=1)) -> DataFrame:
    """Card-present transactions on accounts used in another country shortly before."""
    return travel.impossible_travel_alerts(silver_frames(spark, root)[2], window)


def split_payment_episodes(spark: SparkSession, root: str, window: timedelta = timedelta(hours=24), limit: Decimal = Decimal(3000)) -> DataFrame:
    """Accounts that move large sums in payments too small for the fraud rules."""
    return structuring.split_payment_episodes(_conform_transactions(dedup_transactions(spark, root)), window, limit)


def reconcile_transactions(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT,
                           store: TableStore | None = None) -> DataFrame:
    """Outcome of every landed transaction; raises if the gold tables do not add up to it.

    The gold tables are those of ``store``, or else new ones made from the feeds.
    """
    if store is None:
        store = _store(spark, "gold")
        customer_360(spark, root, as_of, store)
        monthly_transaction_summary(spark, root, as_of, store)
    customers, accounts, _ = silver_frames(spark, root, as_of)
    store.replace(reconcile.reconcile_transactions(read_feed(spark, root, "transactions_raw"), accounts, customers),
                  "reports.reconciliation")
    outcomes = store.read("reports.reconciliation")
    reconcile.check_gold(outcomes, store.read("gold.customer_360"), store.read("gold.monthly_transaction_summary"))
    return outcomes


def flag_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Alert counts by reason under a grid of rule thresholds."""
    return analytics.flag_threshold_sweep(read_feed(spark, root, "transactions_raw"))


def approx_distinct_merchants_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Sketched distinct merchants per month."""
    return analytics.approx_distinct_merchants_by_month(silver_frames(spark, root)[2])


def approx_amount_percentiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Sketched 50th, 90th and 99th amount percentiles per transaction type."""
    return analytics.approx_amount_percentiles_by_type(silver_frames(spark, root)[2])


def approx_top_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Merchants holding at least one percent of transactions."""
    return analytics.approx_top_merchants(silver_frames(spark, root)[2])


def approx_daily_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Sketched distinct transacting accounts per day."""
    return analytics.approx_daily_active_accounts(silver_frames(spark, root)[2])


def sample_transactions_by_channel(spark: SparkSession, root: str, fraction: float = 0.01,
                                   seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of conformed transactions for manual review."""
    feed = read_feed(spark, root, "transactions_raw").where(analytics.sampled_row(fraction, seed))
    return _conform_transactions(feed).select(*analytics.SAMPLE_COLUMNS)


def transaction_anomaly_scores(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Every transaction scored against its account's own pattern."""
    return anomaly.transaction_anomaly_scores(silver_frames(spark, root, as_of)[2])


def customer_behavior_segments(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Customers clustered into behaviour segments for risk review."""
    return anomaly.customer_behavior_segments(*silver_frames(spark, root, as_of))


# -- governance ---------------------------------------------------------------

def caller_privileges(spark: SparkSession, root: str) -> DataFrame:
    """Each principal's privileged and investigator flags and its groups."""
    return governance.caller_privileges(read_feed(spark, root, "group_members"))


def mask_customer_pii(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Each customer's SSN, email and phone beside their masked forms."""
    return governance.mask_customer_pii(silver_frames(spark, root, as_of)[0])


def governed_customer_360(spark: SparkSession, root: str, principal: str,
                          as_of: str = AS_OF_DEFAULT, catalog: str = "corebank", refuse: bool = True,
                          store: TableStore | None = None) -> DataFrame:
    """Customer 360 as ``principal`` may see it: access check, row filter, masks.

    A caller without read access is refused, or gets no rows if ``refuse`` is
    off. Serves the gold table of ``store``; without one it is computed from the feeds.
    """
    f = lambda n: read_feed(spark, root, n)
    c360 = store.read("gold.customer_360") if store else marts.customer_360(*silver_frames(spark, root, as_of))
    return governance.governed_customer_360(c360, f("group_members"), f("privilege_grants"), f("catalog_columns"),
                                            principal, catalog, refuse)


def masked_fraud_alerts(spark: SparkSession, root: str, groups: tuple[str, ...] = ("fraud_investigators",),
                        as_of: str = AS_OF_DEFAULT, catalog: str = "corebank", refuse: bool = False) -> DataFrame:
    """Fraud alerts as a caller in ``groups`` may see them: access check, then the masks set as policies."""
    f = lambda *feed: read_feed(spark, root, *feed)
    return governance.governed_read(marts.fraud_alerts(*silver_frames(spark, root, as_of)), (catalog, "gold", "fraud_alerts"), list(groups),
                                    f("privilege_grants"), f("catalog_columns"), f("mask_policies", MASK_POLICIES), refuse=refuse)


# Row filters in effect unless a store or the caller has others.
ROW_FILTERS_DEFAULT = (("corebank", "gold", "customer_360", "flagged_txn_count", Decimal(0), "fraud_investigators"),)


def governed_read(spark: SparkSession, root: str, table: str = "corebank.gold.customer_360",
                  groups: tuple[str, ...] = ("analysts", "fraud_investigators"), row_filters: tuple[tuple, ...] = ROW_FILTERS_DEFAULT,
                  as_of: str = AS_OF_DEFAULT, refuse: bool = False, store: TableStore | None = None) -> DataFrame:
    """Any table as a caller in ``groups`` may see it: access check, row filters, masks.

    The table, the masks and the row filters are those of ``store`` where it has
    them. Otherwise the table is made from the feeds and the masks are the feed's.
    """
    catalog, schema, name = table.split(".")
    held = lambda policies: store is not None and store.exists(policies)
    filters = store.read(FILTERS_TABLE) if held(FILTERS_TABLE) else spark.createDataFrame(list(row_filters), ROW_FILTERS)
    masks = store.read(MASKS_TABLE) if held(MASKS_TABLE) else read_feed(spark, root, "mask_policies", MASK_POLICIES)
    rows = store.read(f"{schema}.{name}") if store else _from_feeds(spark, root, schema, name, as_of)
    return governance.governed_read(rows, (catalog, schema, name), list(groups), _grants(spark, root, store),
                                    _landed(spark, root, "catalog_columns", store), masks, filters, refuse)


def _from_feeds(spark: SparkSession, root: str, schema: str, name: str, as_of: str) -> DataFrame:
    """One table of the bronze, silver or gold layer, computed from the feeds."""
    if schema == "bronze":
        return read_feed(spark, root, name)
    c, a, t = silver_frames(spark, root, as_of)
    return {"silver.customers": lambda: c, "silver.accounts": lambda: a, "silver.transactions": lambda: t,
            "gold.customer_360": lambda: marts.customer_360(c, a, t), "gold.fraud_alerts": lambda: marts.fraud_alerts(c, a, t),
            "gold.monthly_transaction_summary": lambda: marts.monthly_transaction_summary(a, t)}[f"{schema}.{name}"]()


EXPORT_COLUMNS = ["customer_id", "email", "phone", "ssn", "flagged_txn_count", "total_txn_amount"]


def role_scoped_exports(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT,
                        catalog: str = "corebank", locations: dict[str, str] | None = None) -> DataFrame:
    """Write each audience's governed copy to its own location; return them tagged by audience.

    ``locations`` names a folder per audience, whose storage permissions admit that
    audience only. Audiences without one get a new folder in the shared folder.
    """
    c360 = customer_360(spark, root, as_of)
    exports = governance.role_scoped_exports(c360, read_feed(spark, root, "privilege_grants"),
                                             read_feed(spark, root, "catalog_columns"), catalog)
    stores = {a: TableStore(spark, (locations or {}).get(a) or new_run_dir(spark, f"export-{a}")) for a in exports}
    governance.write_role_exports(exports, lambda a: stores[a])
    written = {a: stores[a].read("exports.customer_360") for a in exports}
    if not written:
        return c360.select(F.lit(None).cast("string").alias("audience"), *EXPORT_COLUMNS).limit(0)
    return governance.union_exports(written, EXPORT_COLUMNS)


def current_object_tags(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """The tags currently in effect on every catalog object, with those set in ``store``."""
    return governance.current_object_tags(_tags(spark, root, store))


def classify_columns(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Every inventoried column with its PII classification and the tags above it."""
    return governance.classify_columns(_landed(spark, root, "catalog_columns", store),
                                       current_object_tags(spark, root, store))


def tag_pii_columns(spark: SparkSession, root: str, catalog: str = "corebank", as_of: str = AS_OF_DEFAULT,
                    store: TableStore | None = None) -> DataFrame:
    """Set the missing tags of columns that hold personal data; returns the tags set."""
    store = store or _store(spark, "catalog")
    tables = {name: _landed(spark, root, name, store) for name in ("customers_raw", "accounts_raw", "transactions_raw")}
    return catalog_changes.tag_pii_columns(store, tables, _landed(spark, root, "object_tags", store),
                                           _landed(spark, root, "catalog_columns", store), catalog, as_of)


def sync_role_grants(spark: SparkSession, root: str, catalog: str = "corebank", store: TableStore | None = None) -> DataFrame:
    """Grant and revoke until a catalog's grants match the role matrix; returns every grant with what was done."""
    store = store or _store(spark, "catalog")
    return catalog_changes.sync_role_grants(store, _landed(spark, root, "privilege_grants", store), catalog)


def effective_access(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Every principal and table pair with a read right, by the grants in effect."""
    return governance.effective_access(_grants(spark, root, store), _landed(spark, root, "group_members", store),
                                       _landed(spark, root, "catalog_columns", store))


def pii_exposure_report(spark: SparkSession, root: str, catalog: str = "corebank") -> DataFrame:
    """Per principal, the readable PII columns and whether they are seen in clear."""
    return governance.pii_exposure_report(effective_access(spark, root), classify_columns(spark, root),
                                          caller_privileges(spark, root), catalog)


def untagged_pii_columns(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Columns named like a known PII category that carry no classification."""
    return governance.untagged_pii_columns(classify_columns(spark, root, store))


def discover_pii_columns(spark: SparkSession, root: str, catalog: str = "corebank") -> DataFrame:
    """Text columns of the three raw feeds that hold SSNs, phones or emails, and whether they are tagged."""
    tables = {name: read_feed(spark, root, name) for name in ("customers_raw", "accounts_raw", "transactions_raw")}
    return discovery.discover_pii_columns(tables, read_feed(spark, root, "object_tags"), catalog)


def column_tag_report(spark: SparkSession, root: str, catalog: str = "corebank", store: TableStore | None = None) -> DataFrame:
    """Current column-level tags of one catalog, by table and column."""
    return governance.column_tag_report(current_object_tags(spark, root, store), catalog)


def table_privilege_report(spark: SparkSession, root: str, catalog: str = "corebank", store: TableStore | None = None) -> DataFrame:
    """Privileges on the tables of one catalog, schema grants shown per table."""
    return governance.table_privilege_report(_grants(spark, root, store), _landed(spark, root, "catalog_columns", store), catalog)


# -- audit and lineage --------------------------------------------------------

def recent_audit_events(spark: SparkSession, root: str, service: str = "catalog",
                        prefix: str = "corebank", k: int = 100) -> DataFrame:
    """The newest k audit events of a service on objects with a name prefix."""
    return observe.recent_audit_events(read_feed(spark, root, "audit_events"), service, prefix, k)


def recent_lineage(spark: SparkSession, root: str, catalog: str = "corebank", k: int = 200) -> DataFrame:
    """The newest k lineage edges into a catalog."""
    return observe.recent_lineage(read_feed(spark, root, "lineage_events"), catalog, k)


def latest_event_per_principal(spark: SparkSession, root: str) -> DataFrame:
    """Each principal's most recent audit event."""
    return observe.latest_event_per_principal(read_feed(spark, root, "audit_events"))


def access_denied_events(spark: SparkSession, root: str) -> DataFrame:
    """Denied requests per principal and day."""
    return observe.access_denied_events(read_feed(spark, root, "audit_events"))


def audit_activity_by_principal_day(spark: SparkSession, root: str) -> DataFrame:
    """Events, distinct actions and failures per principal, day and service."""
    return observe.audit_activity_by_principal_day(read_feed(spark, root, "audit_events"))


def unused_read_grants(spark: SparkSession, root: str) -> DataFrame:
    """Read rights with no successful audit event on the table."""
    return observe.unused_read_grants(effective_access(spark, root),
                                      read_feed(spark, root, "audit_events"))


def grant_usage(spark: SparkSession, root: str) -> DataFrame:
    """How often, by how many principals and when last each privilege in effect allowed an access."""
    return observe.grant_usage(read_feed(spark, root, "privilege_grants"),
                               read_feed(spark, root, "access_decisions", ACCESS_DECISIONS),
                               read_feed(spark, root, "audit_events"))


def incident_impact(spark: SparkSession, root: str, table: str = "corebank.silver.transactions",
                    since: str = "2025-10-01 00:00:00") -> DataFrame:
    """Where bad data in a table has spread since, and who has used those tables."""
    return observe.incident_impact(read_feed(spark, root, "lineage_events"), read_feed(spark, root, "audit_events"), table, since)


def lineage_edge_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct lineage edges with observation counts and first and last time."""
    return observe.lineage_edge_summary(read_feed(spark, root, "lineage_events"))


def lineage_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every table reachable downstream of every table, with the fewest hops."""
    ensure_checkpoint_dir(spark)
    return observe.lineage_closure(read_feed(spark, root, "lineage_events"))


def latest_lineage_per_table(spark: SparkSession, root: str) -> DataFrame:
    """Per target table: last write, its run, and all recorded sources."""
    return observe.latest_lineage_per_table(read_feed(spark, root, "lineage_events"))


# -- whole pipeline -----------------------------------------------------------

def run_medallion(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Run the blocking pipeline once into a fresh store; one row per stage."""
    run = MedallionRun(spark, root, _store(spark, "medallion"), as_of)
    return status_frame(spark, run.run())


def run_medallion_quarantined(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Run the quarantining pipeline; returns the quality results it persisted."""
    store = _store(spark, "medallion")
    run = MedallionRun(spark, root, store, as_of, quarantine=True)
    statuses = dict(run.run())
    if statuses.get("quality") != "SUCCEEDED":
        raise RuntimeError(f"pipeline did not reach the quality stage: {statuses}")
    return store.read("governance.dq_results")


def run_incremental_load(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT, unit: str = "quarter",
                         store: TableStore | None = None) -> DataFrame:
    """Take the feeds through all layers in batches, in order of arrival; returns customer 360 after the last.

    Transactions come in batches of one ``unit``, and as many batches of customers and
    accounts, newest first, so that older versions arrive late. Batches that ``store``
    has loaded are skipped, and a stopped one is run again.
    """
    store = store or _store(spark, "incremental")
    customers, accounts, txns = (read_feed(spark, root, f"{n}_raw") for n in ("customers", "accounts", "transactions"))
    bounds = ingest.arrival_bounds(txns, unit)
    parts = [_batches_by_year(customers, "created_at", 2), _batches_by_year(accounts, "open_date", 2)]
    since = F.lit(True)
    for i in range(max(len(bounds), *map(len, parts))):
        until = F.col("received_at") <= F.lit(bounds[i]).cast("timestamp_ntz") if i < len(bounds) else F.lit(False)
        c, a = (part[i] if i < len(part) else F.lit(False) for part in parts)
        incremental.load_batch(store, f"batch-{i}", customers.where(c), accounts.where(a), txns.where(until & since), as_of)
        since = ~until
    return incremental.read_gold(store, "customer_360")


def _finished_run(spark: SparkSession, root: str, as_of: str, store: TableStore) -> MedallionRun:
    """A quarantining run into ``store``; raises if a stage did not succeed."""
    run = MedallionRun(spark, root, store, as_of, quarantine=True)
    statuses = run.run()
    if any(status != "SUCCEEDED" for _, status in statuses):
        raise RuntimeError(f"pipeline did not finish: {statuses}")
    return run


def _filled_store(spark: SparkSession, root: str, as_of: str) -> TableStore:
    """A new store filled by a quarantining run."""
    return _finished_run(spark, root, as_of, _store(spark, "medallion")).store


def erase_customers(spark: SparkSession, root: str, customers: list[int] | None = None,
                    as_of: str = AS_OF_DEFAULT, store: TableStore | None = None) -> DataFrame:
    """Erase customers from every table of a store and report what was deleted for each.

    ``customers`` are their ids, by default all whose accounts are all closed.
    Without a store, a quarantining run fills a new one first.
    """
    ids = None if customers is None else spark.createDataFrame([(i,) for i in customers], "customer_id long")
    return erasure.erase_customers(store or _filled_store(spark, root, as_of), ids)


def run_stage(spark: SparkSession, root: str, stage: str = "gold", as_of: str = AS_OF_DEFAULT,
              store: TableStore | None = None) -> DataFrame:
    """Run one stage alone on the tables a store holds; returns its customer 360 table.

    Without a store, a quarantining run fills a new one first.
    """
    store = store or _filled_store(spark, root, as_of)
    MedallionRun(spark, root, store, as_of, quarantine=True).run_stage(stage)
    return store.read("gold.customer_360")


def pipeline_lineage(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Run the quarantining pipeline and summarise the table lineage it recorded.

    Every silver, gold and quality write names its inputs; the edges land in
    ``system.lineage_events`` in the layout of the platform's lineage log, so
    :func:`lineage_edge_summary` reports on them directly.
    """
    run = _finished_run(spark, root, as_of, _store(spark, "medallion"))
    return observe.lineage_edge_summary(run.lineage_events()).select(
        "source_table_full_name", "source_type", "target_table_full_name", "target_type",
        "target_table_catalog", "observations", "runs")


def dq_results_history(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Run the quarantining pipeline twice into one store; return the kept quality history.

    Each run replaces ``governance.dq_results`` and appends its nine rows, with
    its run id, to ``governance.dq_results_history``.
    """
    store = _store(spark, "medallion")
    for _ in range(2):
        _finished_run(spark, root, as_of, store)
    return store.read("governance.dq_results_history")


def pipeline_stage_timings(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Run the quarantining pipeline and report each stage's start, end and seconds."""
    run = MedallionRun(spark, root, _store(spark, "medallion"), as_of, quarantine=True)
    run.run()
    return run.stage_timings()


def restart_medallion(spark: SparkSession, root: str, as_of: str = AS_OF_DEFAULT,
                      stop_after: str = "silver") -> DataFrame:
    """Stop a quarantining run after ``stop_after``, resume it, and report each stage.

    Rows: ``stage, first_attempt, resumed`` statuses; the resumed run redoes
    no finished stage and ends with the same tables as an uninterrupted run.
    """
    run = MedallionRun(spark, root, _store(spark, "medallion"), as_of, quarantine=True)
    first = dict(run.run(stop_after=stop_after))
    second = dict(run.run(run_id=run.last_run_id))
    rows = [(s, first[s], second[s]) for s in first]
    return spark.createDataFrame(rows, "stage string, first_attempt string, resumed string")
