"""Changes to the catalog's own tables: classification tags and role grants.

Both jobs compare what is stored with what should be, and store the difference,
so running one again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.text import as_of_literal
from strongroom.operators.discovery import discover_pii_columns
from strongroom.operators.governance import (ALL_PRIVILEGES, COLUMN_KEY, SELECT, TAG_KEY, USE_CATALOG, USE_SCHEMA,
                                             classify_columns, current_object_tags, untagged_pii_columns)
from strongroom.schemas import AS_OF_DEFAULT, OBJECT_TAGS, PRIVILEGE_GRANTS
from strongroom.sources.tables import TableStore

TAGS_SET, GRANTS = "governance.tags_set", "governance.privilege_grants"

# How sensitive a newly tagged column is, by its category; other categories get no such tag.
SENSITIVITY = {"ssn": "restricted", "email": "confidential", "phone": "confidential", "dob": "confidential"}

# What each role may do: grantee, privilege, schema and table (None: the level above).
ROLE_MATRIX = [
    ("data_engineers", USE_CATALOG, None, None),
    ("data_engineers", ALL_PRIVILEGES, "bronze", None),
    ("data_engineers", ALL_PRIVILEGES, "silver", None),
    ("data_engineers", ALL_PRIVILEGES, "gold", None),
    ("data_engineers", ALL_PRIVILEGES, "governance", None),
    ("compliance_officers", USE_CATALOG, None, None),
    ("compliance_officers", USE_SCHEMA, "silver", None),
    ("compliance_officers", SELECT, "silver", None),
    ("compliance_officers", USE_SCHEMA, "gold", None),
    ("compliance_officers", SELECT, "gold", None),
    ("compliance_officers", USE_SCHEMA, "governance", None),
    ("analysts", USE_CATALOG, None, None),
    ("analysts", USE_SCHEMA, "gold", None),
    ("analysts", SELECT, "gold", "customer_360"),
    ("analysts", SELECT, "gold", "monthly_transaction_summary"),
    ("fraud_investigators", USE_CATALOG, None, None),
    ("fraud_investigators", USE_SCHEMA, "gold", None),
    ("fraud_investigators", SELECT, "gold", "customer_360"),
    ("fraud_investigators", SELECT, "gold", "monthly_transaction_summary"),
    ("fraud_investigators", SELECT, "gold", "fraud_alerts"),
]


# -- tags ---------------------------------------------------------------------

def tag_log(store: TableStore | None, landed: DataFrame) -> DataFrame:
    """The landed tag log with the tags that :func:`tag_pii_columns` has set in ``store``."""
    return landed.unionByName(store.read(TAGS_SET)) if store and store.exists(TAGS_SET) else landed


def missing_pii_tags(tables: dict[str, DataFrame], tags: DataFrame, columns: DataFrame, catalog: str = "corebank",
                     schema: str = "bronze", as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """The tags to set on inventoried columns that hold personal data but have no category.

    A column of ``tables`` gets the category that more than half of its filled
    values look like. Then a column named like a known category gets that one.
    Newly tagged columns also get the category's sensitivity if they have none.
    """
    current = current_object_tags(tags)
    inventory = classify_columns(columns, current)
    untagged = inventory.where("pii_category IS NULL")
    found = discover_pii_columns(tables, tags, catalog, schema).where("2 * matches > filled")
    here = (F.col("table_catalog") == catalog) & (F.col("table_schema") == schema)
    by_content = untagged.where(here).join(found.select("table_name", "column_name", "category"), ["table_name", "column_name"])
    set_tag = lambda df, name, value: df.select(
        *[F.col(c).alias(t) for c, t in zip(COLUMN_KEY, TAG_KEY)], F.lit(name).alias("tag_name"), value.alias("tag_value"),
        as_of_literal(as_of).alias("set_at"))
    first = set_tag(by_content, "pii_category", F.col("category"))
    known = current.unionByName(first)
    by_name = untagged_pii_columns(classify_columns(columns, known))
    category = first.unionByName(set_tag(by_name, "pii_category", F.col("suggested_category")))

    level = F.coalesce(*[F.when(F.col("tag_value") == c, F.lit(s)) for c, s in SENSITIVITY.items()])
    unrated = inventory.where("sensitivity IS NULL").select(*[F.col(c).alias(t) for c, t in zip(COLUMN_KEY, TAG_KEY)])
    rated = (category.withColumns({"tag_name": F.lit("sensitivity"), "tag_value": level}).where("tag_value IS NOT NULL")
             .join(unrated, TAG_KEY[:4], "left_semi"))
    return category.unionByName(rated).select(*OBJECT_TAGS.fieldNames())


def tag_pii_columns(store: TableStore, tables: dict[str, DataFrame], tags: DataFrame, columns: DataFrame,
                    catalog: str = "corebank", as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """Set the missing tags in ``store``, where the tag reports read them, and return them."""
    path = store.append(missing_pii_tags(tables, tag_log(store, tags), columns, catalog, as_of=as_of), TAGS_SET)
    return store.spark.read.schema(OBJECT_TAGS).parquet(path)


# -- grants -------------------------------------------------------------------

def grants_in_effect(store: TableStore | None, landed: DataFrame) -> DataFrame:
    """The grants as :func:`sync_role_grants` has left them in ``store``, or else as landed."""
    return store.read(GRANTS) if store and store.exists(GRANTS) else landed


def role_grant_changes(grants: DataFrame, catalog: str = "corebank") -> DataFrame:
    """Every distinct grant on ``catalog`` that exists or should, with ``grant``, ``revoke`` or ``keep``.

    Both sides meet in one grouping, which takes the empty levels of a grant as equal.
    """
    intended = grants.sparkSession.createDataFrame([(g, p, catalog, s, t) for g, p, s, t in ROLE_MATRIX], PRIVILEGE_GRANTS)
    both = (intended.withColumn("wanted", F.lit(True))
            .unionByName(grants.where(F.col("table_catalog") == catalog).withColumn("wanted", F.lit(False))))
    action = (F.when(~F.bool_or("wanted"), "revoke").when(F.bool_and("wanted"), "grant").otherwise("keep"))
    return both.groupBy(*PRIVILEGE_GRANTS.fieldNames()).agg(action.alias("action"))


def sync_role_grants(store: TableStore, landed: DataFrame, catalog: str = "corebank") -> DataFrame:
    """Bring the grants on ``catalog`` in line with the role matrix and report each of them.

    The stored grants and the report are replaced together, or neither is.
    Grants on other catalogs stay as they are.
    """
    grants = grants_in_effect(store, landed)
    with store.together():
        store.replace(role_grant_changes(grants, catalog), "reports.grant_changes")
        changes = store.read("reports.grant_changes")
        rest = grants.where(~F.col("table_catalog").eqNullSafe(catalog))
        store.replace(rest.unionByName(changes.where("action <> 'revoke'").drop("action")), GRANTS)
    return changes
