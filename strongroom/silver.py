"""Writing conformed rows as silver tables: one write, then publish, quarantine or block."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strongroom.schemas import SILVER
from strongroom.sources.tables import TableStore


# What a quarantine table keeps of a rejected row, besides the rules it broke.
QUARANTINE_COLUMNS = {
    "customers": ["customer_id", "email", "ssn", "dob"],
    "accounts": ["account_id", "customer_id", "status"],
    "transactions": ["transaction_id", "account_id", "txn_timestamp", "amount", "currency"],
}


@dataclass
class CheckedRows:
    """Conformed rows in a folder split by validity, not yet part of any table."""

    table: str
    path: str
    valid: str | None
    invalid: str | None
    schema: T.StructType


def write_checked(store: TableStore, table: str, conformed: DataFrame, violations: Column) -> CheckedRows:
    """Tag conformed rows with the rules they break and write them once, split by validity."""
    if conformed.schema != SILVER[table]:
        conformed = conformed.select(*[F.col(f.name).cast(f.dataType) for f in SILVER[table].fields])
    tagged = conformed.withColumn("violations", violations).withColumn("_valid", F.size("violations") == 0)
    path = store.write_folder(tagged, f"staging.{table}", partition_by="_valid")
    valid, invalid = (p if store.path_exists(p) else None for p in (f"{path}/_valid=true", f"{path}/_valid=false"))
    return CheckedRows(table, path, valid, invalid, tagged.schema)


def broken_rules(store: TableStore, rows: CheckedRows) -> dict[str, int]:
    """Rows per broken rule, by ``table.rule``."""
    if rows.invalid is None:
        return {}
    counts = (store.spark.read.schema(rows.schema).parquet(rows.invalid)
              .select(F.explode("violations").alias("rule")).groupBy("rule").count())
    return {f"{rows.table}.{r.rule}": r["count"] for r in counts.collect()}


def publish(store: TableStore, name: str, folder: str | None, schema: T.StructType) -> None:
    """Make a written folder the whole table ``name``; without one the table becomes empty."""
    if folder:
        store.commit_folder(name, folder, schema)
    else:
        store.replace(store.spark.createDataFrame([], schema), name)


def publish_split(store: TableStore, rows: CheckedRows) -> None:
    """Make the valid rows the silver table and the others its quarantine table."""
    publish(store, f"silver.{rows.table}", rows.valid, SILVER[rows.table])
    rejected = T.StructType([rows.schema[c] for c in [*QUARANTINE_COLUMNS[rows.table], "violations"]])
    publish(store, f"quarantine.{rows.table}", rows.invalid, rejected)
