"""Declared schemas of the bronze feeds, the silver tables and the log tables.

Bronze keeps the feed's own types. Silver fixes money at two places and adds
the fraud flags and the ingestion stamp. Timestamps are zone-less throughout,
so month and day boundaries do not move with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The run date every job uses unless told otherwise.
AS_OF_DEFAULT = "2025-12-31 00:00:00"

MONEY = T.DecimalType(12, 2)
RAW_MONEY = T.DecimalType(15, 3)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMERS_RAW = _struct(
    ("customer_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("ssn", T.StringType()),
    ("dob", T.DateType()),
    ("address", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zip", T.StringType()),
    ("country", T.StringType()),
    ("risk_segment", T.StringType()),
    ("created_at", TS),
)

ACCOUNTS_RAW = _struct(
    ("account_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("account_type", T.StringType()),
    ("open_date", T.DateType()),
    ("status", T.StringType()),
    ("branch_country", T.StringType()),
)

TRANSACTIONS_RAW = _struct(
    ("transaction_id", T.LongType()),
    ("account_id", T.LongType()),
    ("txn_timestamp", TS),
    ("amount", RAW_MONEY),
    ("currency", T.StringType()),
    ("merchant", T.StringType()),
    ("txn_type", T.StringType()),
    ("channel", T.StringType()),
    ("country", T.StringType()),
    ("received_at", TS),
)

AUDIT_EVENTS = _struct(
    ("event_id", T.StringType()),
    ("event_time", TS),
    ("user_identity", _struct(("email", T.StringType()))),
    ("service_name", T.StringType()),
    ("action_name", T.StringType()),
    ("request_params", T.MapType(T.StringType(), T.StringType())),
    ("status_code", T.IntegerType()),
)

LINEAGE_EVENTS = _struct(
    ("source_table_full_name", T.StringType()),
    ("source_type", T.StringType()),
    ("target_table_full_name", T.StringType()),
    ("target_type", T.StringType()),
    ("target_table_catalog", T.StringType()),
    ("event_time", TS),
    ("entity_run_id", T.StringType()),
)

OBJECT_TAGS = _struct(
    ("catalog_name", T.StringType()),
    ("schema_name", T.StringType()),
    ("table_name", T.StringType()),
    ("column_name", T.StringType()),
    ("tag_name", T.StringType()),
    ("tag_value", T.StringType()),
    ("set_at", TS),
)

PRIVILEGE_GRANTS = _struct(
    ("grantee", T.StringType()),
    ("privilege_type", T.StringType()),
    ("table_catalog", T.StringType()),
    ("table_schema", T.StringType()),
    ("table_name", T.StringType()),
)

GROUP_MEMBERS = _struct(("principal", T.StringType()), ("group_name", T.StringType()))

CATALOG_COLUMNS = _struct(
    ("table_catalog", T.StringType()),
    ("table_schema", T.StringType()),
    ("table_name", T.StringType()),
    ("column_name", T.StringType()),
    ("data_type", T.StringType()),
    ("ordinal_position", T.IntegerType()),
)

MASK_POLICIES = _struct(
    ("table_catalog", T.StringType()),
    ("table_schema", T.StringType()),
    ("table_name", T.StringType()),
    ("column_name", T.StringType()),
    ("mask_prefix", T.StringType()),
    ("keep_last", T.IntegerType()),
    ("keep_after", T.StringType()),
    ("exempt_groups", T.ArrayType(T.StringType())),
    ("set_at", TS),
)

# A row filter: members of `group_name` see only rows whose `column_name` is above `bound`.
ROW_FILTERS = _struct(
    ("table_catalog", T.StringType()),
    ("table_schema", T.StringType()),
    ("table_name", T.StringType()),
    ("column_name", T.StringType()),
    ("bound", T.DecimalType(28, 6)),
    ("group_name", T.StringType()),
)

ACCESS_DECISIONS = _struct(
    ("event_id", T.StringType()),
    ("grantee", T.StringType()),
    ("privilege_type", T.StringType()),
    ("table_catalog", T.StringType()),
    ("table_schema", T.StringType()),
    ("table_name", T.StringType()),
)

# Every input the pipeline reads, by feed name.
FEEDS: dict[str, T.StructType] = {
    "customers_raw": CUSTOMERS_RAW,
    "accounts_raw": ACCOUNTS_RAW,
    "transactions_raw": TRANSACTIONS_RAW,
    "audit_events": AUDIT_EVENTS,
    "lineage_events": LINEAGE_EVENTS,
    "object_tags": OBJECT_TAGS,
    "privilege_grants": PRIVILEGE_GRANTS,
    "group_members": GROUP_MEMBERS,
    "catalog_columns": CATALOG_COLUMNS,
}

# Silver columns the conform step must fill; a NULL here blocks a silver write.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "customers": ["customer_id", "first_name", "last_name", "email", "ssn", "dob"],
    "accounts": ["account_id", "customer_id", "account_type", "open_date", "status"],
    "transactions": ["transaction_id", "account_id", "txn_timestamp", "amount", "currency"],
}

# Account statuses silver accepts.
VALID_STATUSES = ["ACTIVE", "DORMANT", "CLOSED"]


def _with(base: T.StructType, *extra: tuple[str, T.DataType], replace: dict | None = None) -> T.StructType:
    fields = [T.StructField(f.name, (replace or {}).get(f.name, f.dataType), True) for f in base.fields]
    return T.StructType(fields + [T.StructField(n, t, True) for n, t in extra])


# Declared silver tables.
SILVER_CUSTOMERS = _with(CUSTOMERS_RAW, ("_ingested_at", TS))
SILVER_ACCOUNTS = _with(ACCOUNTS_RAW, ("_ingested_at", TS))
SILVER_TRANSACTIONS = T.StructType(
    [T.StructField(f.name, MONEY if f.name == "amount" else f.dataType, True)
     for f in TRANSACTIONS_RAW.fields if f.name != "received_at"]
    + [T.StructField(n, t, True) for n, t in [
        ("is_foreign", T.BooleanType()), ("is_high_value", T.BooleanType()),
        ("is_flagged", T.BooleanType()), ("flagged_reason", T.StringType()), ("_ingested_at", TS)]])
SILVER: dict[str, T.StructType] = {
    "customers": SILVER_CUSTOMERS, "accounts": SILVER_ACCOUNTS, "transactions": SILVER_TRANSACTIONS}
