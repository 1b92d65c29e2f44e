"""Who may see what: caller privileges, masks, row filter, tags and grants.

Spark has no column masks, row filters, tags or grants of its own, so they
are rows of ordinary tables here. A caller's groups are resolved once, from the
membership table; the policies that concern them become expressions of the
served plan (:mod:`strongroom.operators.policies`). This library is not a security boundary: anyone who can
read the stored files bypasses it, so governed copies for untrusted readers
are written to separately protected locations (:func:`write_role_exports`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.masks import (INVESTIGATOR_GROUP, PRIVILEGED_GROUPS, mask_email,
                                        mask_phone, mask_ssn)
from strongroom.operators.conform import latest_per_key
from strongroom.operators.policies import (CUSTOMER_360_FILTERS, CUSTOMER_360_MASKS, TABLE_KEY, governed,
                                           masks_in_effect, of_table)

TAG_KEY = ["catalog_name", "schema_name", "table_name", "column_name", "tag_name"]
COLUMN_KEY = TABLE_KEY + ["column_name"]

# Privileges a read needs, and what ALL PRIVILEGES stands for.
USE_CATALOG, USE_SCHEMA, SELECT = "USE CATALOG", "USE SCHEMA", "SELECT"
ALL_PRIVILEGES = "ALL PRIVILEGES"
READ_PRIVILEGES = [USE_CATALOG, USE_SCHEMA, SELECT]

# The governed customer table and its masked columns.
GOVERNED_TABLE = ("gold", "customer_360")
MASKED_COLUMNS = ["ssn", "email", "phone"]
# Audiences that receive their own governed copy of the customer table.
AUDIENCES = ["data_engineers", "compliance_officers", "analysts", "fraud_investigators"]


# -- callers ----------------------------------------------------------------

def caller_privileges(members: DataFrame) -> DataFrame:
    """Per principal: privileged, investigator and its sorted distinct groups.

    One aggregate computes both memberships and the group list; the group list
    is bounded by the number of groups.
    """
    g = F.col("group_name")
    return members.groupBy("principal").agg(
        F.bool_or(g.isin(PRIVILEGED_GROUPS)).alias("privileged"),
        F.bool_or(g == INVESTIGATOR_GROUP).alias("investigator"),
        F.sort_array(F.collect_set(g)).alias("groups"),
    )


def groups_of(members: DataFrame, principal: str) -> list[str]:
    """The groups of one caller; none if it is unknown."""
    row = caller_privileges(members.where(F.col("principal") == principal)).first()
    return list(row.groups) if row else []


# -- masks and row filter ---------------------------------------------------

def mask_customer_pii(customers: DataFrame) -> DataFrame:
    """Each customer's SSN, email and phone beside what a non-privileged caller sees."""
    return customers.select(
        "customer_id",
        "ssn", mask_ssn(F.col("ssn")).alias("ssn_masked"),
        "email", mask_email(F.col("email")).alias("email_masked"),
        "phone", mask_phone(F.col("phone")).alias("phone_masked"),
    )


class AccessDenied(PermissionError):
    """The caller holds no read right on the table."""


def governed_customer_360(c360: DataFrame, members: DataFrame, grants: DataFrame,
                          columns: DataFrame, principal: str, catalog: str = "corebank",
                          refuse: bool = False) -> DataFrame:
    """Customer 360 as ``principal`` may see it.

    Without a read right the result is empty, or :class:`AccessDenied` is
    raised when ``refuse`` is set.
    """
    schema, table = GOVERNED_TABLE
    access = effective_access(grants, members, columns).where(
        (F.col("principal") == principal) & (F.col("table_catalog") == catalog)
        & (F.col("table_schema") == schema) & (F.col("table_name") == table))
    if access.isEmpty():
        if refuse:
            raise AccessDenied(f"{principal} may not read {catalog}.{schema}.{table}")
        return c360.limit(0)
    return governed(c360, groups_of(members, principal), CUSTOMER_360_FILTERS, CUSTOMER_360_MASKS)


def register_governed_view(spark, c360: DataFrame, members: DataFrame, grants: DataFrame,
                           columns: DataFrame, principal: str, view: str = "customer_360",
                           catalog: str = "corebank") -> None:
    """Expose customer 360 to ``principal``'s SQL as a temporary view, already governed.

    A caller without read access gets :class:`AccessDenied` and no view.
    """
    governed = governed_customer_360(c360, members, grants, columns, principal, catalog, refuse=True)
    governed.createOrReplaceTempView(view)


def groups_can_read(grants: DataFrame, columns: DataFrame, groups: list[str], table: tuple[str, str, str]) -> bool:
    """Whether grants to these groups alone give read access to ``(catalog, schema, table)``."""
    held = expand_privileges(grants.where(F.col("grantee").isin(groups)).withColumn("principal", F.lit("caller")))
    return not readable_tables(held, of_table(tables_of(columns), table)).isEmpty()


def governed_read(df: DataFrame, table: tuple[str, str, str], groups: list[str], grants: DataFrame, columns: DataFrame,
                  masks: DataFrame, filters: DataFrame | None = None, refuse: bool = False) -> DataFrame:
    """The rows ``df`` of ``(catalog, schema, table)`` as a caller in ``groups`` may see them.

    Row filters and masks come from the policy tables, so any table is governed
    by new rows alone. Without a read right the result is empty, or
    :class:`AccessDenied` is raised when ``refuse`` is set.
    """
    if not groups_can_read(grants, columns, groups, table):
        if refuse:
            raise AccessDenied(f"{', '.join(groups) or 'no group'} may not read {'.'.join(table)}")
        return df.limit(0)
    rules = [] if filters is None else of_table(filters, table).where(F.col("group_name").isin(groups)).distinct().collect()
    return governed(df, groups, rules, masks_in_effect(masks, table))


def role_scoped_exports(c360: DataFrame, grants: DataFrame, columns: DataFrame,
                        catalog: str = "corebank") -> dict[str, DataFrame]:
    """Per audience with read access, its governed copy of customer 360."""
    out = {}
    for audience in AUDIENCES:
        if groups_can_read(grants, columns, [audience], (catalog, *GOVERNED_TABLE)):
            out[audience] = governed(c360, [audience], CUSTOMER_360_FILTERS, CUSTOMER_360_MASKS)
    return out


def write_role_exports(exports: dict[str, DataFrame], store_for) -> dict[str, str]:
    """Write each audience's copy through ``store_for(audience)``, a protected TableStore."""
    return {a: store_for(a).replace(df, "exports.customer_360") for a, df in exports.items()}


def union_exports(exports: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    parts = [df.select(F.lit(a).alias("audience"), *columns) for a, df in exports.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- grants -----------------------------------------------------------------

def tables_of(columns: DataFrame) -> DataFrame:
    """The distinct tables of the column inventory."""
    return columns.select(*TABLE_KEY).distinct()


def holdings(grants: DataFrame, members: DataFrame) -> DataFrame:
    """Grants held by each principal: its own, and those of every group it is in.

    ALL PRIVILEGES is expanded to the three read privileges it includes.
    """
    groups = members.select(F.col("group_name").alias("grantee")).distinct()
    via_group = grants.join(members.withColumnRenamed("group_name", "grantee"), "grantee", "inner")
    direct = grants.join(groups, "grantee", "left_anti").withColumn("principal", F.col("grantee"))
    return expand_privileges(via_group.unionByName(direct))


def expand_privileges(held: DataFrame) -> DataFrame:
    """One row per single privilege: ALL PRIVILEGES becomes the read privileges it includes."""
    privilege = F.when(F.col("privilege_type") == ALL_PRIVILEGES,
                       F.array(*[F.lit(p) for p in READ_PRIVILEGES])).otherwise(
        F.array(F.col("privilege_type")))
    return held.select("principal", F.explode(privilege).alias("privilege_type"),
                       *TABLE_KEY).distinct()


def readable_tables(held: DataFrame, tables: DataFrame) -> DataFrame:
    """Principal and table pairs with USE CATALOG, USE SCHEMA and SELECT in scope.

    Each table is expanded to its three enclosing scopes (catalog, schema,
    table) and matched to grants on exactly that scope, so the join is an
    equi-join instead of a condition with ORs.
    """
    scopes = tables.select(*[F.col(c).alias(f"t_{c}") for c in TABLE_KEY],
                           F.inline(F.array(
                               F.struct(F.lit(0).alias("level"), F.col("table_catalog").alias("s_cat"),
                                        F.lit(None).cast("string").alias("s_schema"),
                                        F.lit(None).cast("string").alias("s_table")),
                               F.struct(F.lit(1).alias("level"), F.col("table_catalog").alias("s_cat"),
                                        F.col("table_schema").alias("s_schema"),
                                        F.lit(None).cast("string").alias("s_table")),
                               F.struct(F.lit(2).alias("level"), F.col("table_catalog").alias("s_cat"),
                                        F.col("table_schema").alias("s_schema"),
                                        F.col("table_name").alias("s_table")))))
    held = held.where(F.col("privilege_type").isin(READ_PRIVILEGES))
    cond = ((scopes.s_cat == held.table_catalog)
            & scopes.s_schema.eqNullSafe(held.table_schema)
            & scopes.s_table.eqNullSafe(held.table_name))
    matched = scopes.join(held, cond, "inner")
    p, lvl = F.col("privilege_type"), F.col("level")
    per_pair = matched.groupBy("principal", "t_table_catalog", "t_table_schema", "t_table_name").agg(
        F.bool_or((p == USE_CATALOG) & (lvl == 0)).alias("uc"),
        F.bool_or((p == USE_SCHEMA) & (lvl <= 1)).alias("us"),
        F.bool_or(p == SELECT).alias("sel"))
    return per_pair.where("uc AND us AND sel").select(
        "principal", *[F.col(f"t_{c}").alias(c) for c in TABLE_KEY])


def effective_access(grants: DataFrame, members: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per principal and table it can read."""
    return readable_tables(holdings(grants, members), tables_of(columns))


def table_privilege_report(grants: DataFrame, columns: DataFrame, catalog: str = "corebank") -> DataFrame:
    """Privileges on the catalog's tables; schema grants shown on each table of the schema."""
    g = grants.where(F.col("table_catalog") == catalog)
    on_table = g.where(F.col("table_name").isNotNull() & F.col("table_schema").isNotNull()).select(
        "grantee", "privilege_type", "table_schema", "table_name")
    tables = tables_of(columns).where(F.col("table_catalog") == catalog).select(
        "table_schema", "table_name")
    on_schema = (g.where(F.col("table_schema").isNotNull() & F.col("table_name").isNull())
                 .select("grantee", "privilege_type", "table_schema")
                 .join(tables, "table_schema", "inner"))
    return (on_table.unionByName(on_schema.select("grantee", "privilege_type", "table_schema",
                                                  "table_name"))
            .distinct().orderBy("table_schema", "table_name", "grantee"))


# -- tags -------------------------------------------------------------------

def current_object_tags(tags: DataFrame) -> DataFrame:
    """The tag value in effect per object and tag name: the latest ``set_at`` wins."""
    return latest_per_key(tags, TAG_KEY, "set_at").select(*TAG_KEY, "tag_value", "set_at")


def column_tag_report(current: DataFrame, catalog: str = "corebank") -> DataFrame:
    """Current column-level tags of one catalog, by table and column."""
    return (current.where((F.col("catalog_name") == catalog) & F.col("column_name").isNotNull())
            .select("catalog_name", "schema_name", "table_name", "column_name", "tag_name",
                    "tag_value")
            .orderBy("table_name", "column_name", "tag_name"))


def _tag_map(current: DataFrame, level_cond, keys: list[str], name: str) -> DataFrame:
    return (current.where(level_cond).groupBy(*keys)
            .agg(F.map_from_entries(F.collect_list(F.struct("tag_name", "tag_value"))).alias(name)))


def classify_columns(columns: DataFrame, current: DataFrame) -> DataFrame:
    """Every inventoried column with its PII category, sensitivity and the tags above it."""
    col_tags = (current.where(F.col("column_name").isNotNull())
                .groupBy(F.col("catalog_name").alias("table_catalog"),
                         F.col("schema_name").alias("table_schema"), "table_name", "column_name")
                .agg(F.max(F.when(F.col("tag_name") == "pii_category", F.col("tag_value")))
                     .alias("pii_category"),
                     F.max(F.when(F.col("tag_name") == "sensitivity", F.col("tag_value")))
                     .alias("sensitivity")))
    c = current.withColumnsRenamed({"catalog_name": "table_catalog", "schema_name": "table_schema"})
    table_tags = _tag_map(c, F.col("column_name").isNull() & F.col("table_name").isNotNull()
                          & F.col("table_schema").isNotNull(), TABLE_KEY, "table_tags")
    schema_tags = _tag_map(c, F.col("column_name").isNull() & F.col("table_name").isNull()
                           & F.col("table_schema").isNotNull(), ["table_catalog", "table_schema"],
                           "schema_tags")
    catalog_tags = _tag_map(c, F.col("column_name").isNull() & F.col("table_name").isNull()
                            & F.col("table_schema").isNull(), ["table_catalog"], "catalog_tags")
    empty = F.create_map().cast("map<string,string>")
    out = (columns.select(*COLUMN_KEY)
           .join(col_tags, COLUMN_KEY, "left")
           .join(table_tags, TABLE_KEY, "left")
           .join(schema_tags, ["table_catalog", "table_schema"], "left")
           .join(catalog_tags, ["table_catalog"], "left"))
    return out.select(*COLUMN_KEY, "pii_category", "sensitivity",
                      *[F.coalesce(n, empty).alias(n) for n in ["table_tags", "schema_tags",
                                                                 "catalog_tags"]])


def untagged_pii_columns(classified: DataFrame) -> DataFrame:
    """Columns named like a known PII category but carrying no category tag."""
    known = (classified.where(F.col("pii_category").isNotNull())
             .select(F.col("pii_category").alias("column_name")).distinct())
    return (classified.where(F.col("pii_category").isNull()).join(known, "column_name", "left_semi")
            .select(*COLUMN_KEY, F.col("column_name").alias("suggested_category")))


def pii_exposure_report(access: DataFrame, classified: DataFrame, callers: DataFrame,
                        catalog: str = "corebank") -> DataFrame:
    """Per principal, the readable PII columns and whether they are seen in clear."""
    schema, table = GOVERNED_TABLE
    pii = classified.where(F.col("pii_category").isNotNull()).select(
        *COLUMN_KEY, "pii_category", "sensitivity")
    joined = (access.join(pii, TABLE_KEY, "inner")
              .join(callers.select("principal", "privileged"), "principal", "left"))
    masked = ((F.col("table_catalog") == catalog) & (F.col("table_schema") == schema)
              & (F.col("table_name") == table) & F.col("column_name").isin(MASKED_COLUMNS)
              & ~F.coalesce(F.col("privileged"), F.lit(False)))
    return joined.select("principal", *COLUMN_KEY, "pii_category", "sensitivity",
                         (~masked).alias("sees_clear"))
