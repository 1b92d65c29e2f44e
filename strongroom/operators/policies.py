"""Row filters and column masks that are bound to tables as rows of data.

Spark binds neither to a table, so both are kept in policy tables and become
expressions when a table is served. A new filter, a new mask or a newly governed
table is a new row. Only the rows of the table being served are read to build the
plan: at most one mask a column and a few filters.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from strongroom.functions.masks import INVESTIGATOR_GROUP, PRIVILEGED_GROUPS
from strongroom.operators.conform import latest_per_key
from strongroom.schemas import MASK_POLICIES, ROW_FILTERS
from strongroom.sources.tables import TableStore

TABLE_KEY = ["table_catalog", "table_schema", "table_name"]
MASKS_TABLE, FILTERS_TABLE = "governance.mask_policies", "governance.row_filters"

# Customer 360 as it is governed unless a store holds other policies.
CUSTOMER_360_MASKS = [
    Row(column_name="ssn", mask_prefix="XXX-XX-", keep_last=4, keep_after=None, exempt_groups=PRIVILEGED_GROUPS),
    Row(column_name="phone", mask_prefix="XXX-XXX-", keep_last=4, keep_after=None, exempt_groups=PRIVILEGED_GROUPS),
    Row(column_name="email", mask_prefix="***@", keep_last=None, keep_after="@", exempt_groups=PRIVILEGED_GROUPS),
]
CUSTOMER_360_FILTERS = [Row(column_name="flagged_txn_count", bound=Decimal(0), group_name=INVESTIGATOR_GROUP)]


def of_table(policies: DataFrame, table: tuple[str, str, str]) -> DataFrame:
    """The policy rows of ``(catalog, schema, table)``; names match exactly."""
    for column, name in zip(TABLE_KEY, table):
        policies = policies.where(F.col(column) == name)
    return policies


def masks_in_effect(policies: DataFrame, table: tuple[str, str, str]) -> list[Row]:
    """The masks set on a table's columns: the latest row of a column holds, one without a prefix removes the mask."""
    return latest_per_key(of_table(policies, table), ["column_name"], "set_at").where("mask_prefix is not null").collect()


def masked(df: DataFrame, masks: Iterable[Row], groups: Iterable[str]) -> DataFrame:
    """``df`` with its text columns masked as a member of ``groups`` sees them.

    A masked value is the prefix and the part that stays visible: the text after
    the first ``keep_after`` up to the next, or else the last ``keep_last``
    characters. NULL stays NULL, and so becomes a value without ``keep_after``.
    """
    text, changed = {name for name, kind in df.dtypes if kind == "string"}, {}
    for mask in masks:
        if mask.column_name not in text or set(mask.exempt_groups or []) & set(groups):
            continue
        value = F.col(mask.column_name)
        if mask.keep_after is None:
            seen = F.right(value, F.lit(mask.keep_last or 0))
        else:
            seen = F.when(F.contains(value, F.lit(mask.keep_after)), F.split_part(value, F.lit(mask.keep_after), F.lit(2)))
        changed[mask.column_name] = F.concat(F.lit(mask.mask_prefix), seen)
    return df.withColumns(changed) if changed else df


def filtered(df: DataFrame, filters: Iterable[Row], groups: Iterable[str]) -> DataFrame:
    """The rows that pass every filter set for one of ``groups``; a NULL does not pass."""
    for rule in {(f.column_name, f.bound) for f in filters if f.group_name in set(groups)}:
        df = df.where(F.col(rule[0]) > F.lit(rule[1]))
    return df


def governed(df: DataFrame, groups: Iterable[str], filters: Iterable[Row], masks: Iterable[Row]) -> DataFrame:
    """``df`` as a member of ``groups`` sees it: filters test the stored values, masks come after."""
    return masked(filtered(df, filters, groups), masks, groups)


def set_masks(store: TableStore, rows: list[tuple]) -> None:
    """Set or drop masks: rows in the layout of ``schemas.MASK_POLICIES``."""
    store.append(store.spark.createDataFrame(rows, MASK_POLICIES), MASKS_TABLE)


def set_row_filters(store: TableStore, rows: list[tuple]) -> None:
    """Set row filters: rows in the layout of ``schemas.ROW_FILTERS``."""
    store.append(store.spark.createDataFrame(rows, ROW_FILTERS), FILTERS_TABLE)
