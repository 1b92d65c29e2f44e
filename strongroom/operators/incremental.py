"""Takes one batch of the feeds through bronze, silver and gold, at the cost of what it touches.

A batch is appended to bronze and merged into silver. A gold row depends on one
customer or one account, so the batch's keys lead to the gold rows it can change:
those of its customers, of its accounts and their owners, and of the accounts that
a corrected transaction has left. These rows are computed anew from silver. Those that
differ from the stored ones are added to the gold tables as a delta, with a mark for rows
that are gone; readers keep the newest delta of each key. All other gold rows stay as they are.

A batch's tables are committed together, and its name last. A batch that stopped is run
again as a whole; one whose name is recorded changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strongroom.operators import ingest, marts
from strongroom.plans.stored import stored
from strongroom.schemas import AS_OF_DEFAULT
from strongroom.sources.tables import TableStore

BATCHES = "runs.incremental_batches"
# What identifies a row of each gold table.
GOLD_KEYS = {"customer_360": ["customer_id"], "monthly_transaction_summary": ["account_id", "txn_month"], "fraud_alerts": ["transaction_id"]}

_DELTA, _GONE = "_delta", "_gone"


def read_gold(store: TableStore, name: str) -> DataFrame:
    """A gold table that batches keep up to date: the newest row of every key."""
    newest = Window.partitionBy(*GOLD_KEYS[name]).orderBy(F.desc(_DELTA))
    return (store.read(f"gold.{name}").withColumn("_rank", F.row_number().over(newest))
            .where(f"_rank = 1 and not {_GONE}").drop("_rank", _DELTA, _GONE))


def _update_gold(store: TableStore, name: str, fresh: DataFrame, scope: DataFrame) -> None:
    """Add the fresh rows of the keys in ``scope`` that are new or changed, and marks for their old rows that have no successor."""
    table, keys = f"gold.{name}", GOLD_KEYS[name]
    number = F.lit(store.commit_count(table)).cast("long")
    delta = fresh.withColumn(_GONE, F.lit(False))
    if store.exists(table):
        # Old and fresh rows of a key meet in one aggregation; only what changed is written.
        row, is_new = F.struct(*fresh.columns), F.col(_DELTA) == number
        both = store.read(table).unionByName(delta.withColumn(_DELTA, number))
        pairs = both.groupBy(*keys).agg(
            F.max_by(F.when(~F.col(_GONE), row), F.when(~is_new, F.col(_DELTA))).alias("old"),
            F.max_by(row, F.when(is_new, F.col(_DELTA))).alias("new")).select("old", "new")
        changed = pairs.where("new is not null and not (new <=> old)").select("new.*")
        gone = pairs.where("new is null and old is not null").select("old.*").join(scope, scope.columns, "left_semi")
        delta = changed.withColumn(_GONE, F.lit(False)).unionByName(gone.withColumn(_GONE, F.lit(True)))
    store.append(delta.withColumn(_DELTA, number), table)


def _touched(store: TableStore, batch: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Ids of the customers and the accounts whose gold rows the batch can change.

    Earlier versions count too: what moves to another account or owner changes both.
    """
    versions = {name: store.read(f"silver.{name}") for name in batch}
    in_batch = lambda name, key: versions[name].join(batch[f"{name}"].select(key).distinct(), key, "left_semi")
    moved = in_batch("transactions", "transaction_id").select("account_id")
    accounts = moved.union(batch["accounts"].select("account_id")).where("account_id is not null").distinct()
    owners = versions["accounts"].join(accounts, "account_id", "left_semi").select("customer_id")
    customers = stored(owners.union(batch["customers"].select("customer_id")).where("customer_id is not null").distinct(), "touched-customers")
    theirs = versions["accounts"].join(customers, "customer_id", "left_semi").select("account_id")
    return customers, stored(accounts.union(theirs).distinct(), "touched-accounts")


def _needed(transactions: DataFrame) -> DataFrame:
    """What gold rows are made of: of a transaction without a flag, only what is counted and summed."""
    always = ["transaction_id", "account_id", "txn_timestamp", "amount", "is_flagged"]
    told = [c for c in marts.ALERT_COLUMNS if c in transactions.columns and c not in always]
    return transactions.select(*always, *[F.when(F.col("is_flagged"), F.col(c)).alias(c) for c in told],
                               *[c for c in transactions.columns if c in (ingest.MERGED["transactions"][1], ingest._SEQ)])


def load_batch(store: TableStore, name: str, customers: DataFrame, accounts: DataFrame, transactions: DataFrame,
               as_of: str = AS_OF_DEFAULT) -> bool:
    """Load the feed rows of the batch called ``name``; returns False if it was loaded before."""
    seen = store.read_records(BATCHES, T.StructType([T.StructField("batch", T.StringType())]))
    if not seen.where(F.col("batch") == name).isEmpty():
        return False
    batch = {"customers": customers, "accounts": accounts, "transactions": transactions}
    with store.together():
        for feed, rows in batch.items():
            table = f"bronze.{feed}_raw"
            # a stop between two commit records can leave this one behind
            if not (store.exists(table) and store.last_mark(table) == name):
                store.append(rows, table, mark=name)
        ingest.upsert_customers(store, customers, as_of)
        ingest.upsert_accounts(store, accounts, as_of)
        ingest.upsert_transactions(store, transactions, as_of)

        touched, of_accounts = _touched(store, batch)
        c = ingest.read_silver(store, "customers")
        a = stored(ingest.read_silver(store, "accounts").join(of_accounts, "account_id", "left_semi"), "accounts-of-batch")
        # the newest version decides a transaction's account, so all versions of an id are looked at
        versions = store.read("silver.transactions")
        ids = versions.join(of_accounts, "account_id", "left_semi").select("transaction_id").distinct()
        t = ingest.newest(_needed(versions).join(ids, "transaction_id", "left_semi"), *ingest.MERGED["transactions"])
        # Those that now belong to other accounts find no partner in `a`.
        t = stored(ingest.served(t), "transactions-of-batch")

        mine = c.join(touched, "customer_id", "left_semi")
        _update_gold(store, "customer_360", marts.customer_360(mine, a, t), touched)
        _update_gold(store, "monthly_transaction_summary", marts.monthly_transaction_summary(a, t), of_accounts)
        _update_gold(store, "fraud_alerts", marts.fraud_alerts(c, a, t), of_accounts)
        store.append_records(BATCHES, [{"batch": name}])
    return True
