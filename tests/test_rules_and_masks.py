"""Fraud rules, masks and caller policies on small hand-made rows (all invented for the test)."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strongroom.functions.masks import mask_email, mask_phone, mask_ssn
from strongroom.operators.conform import conform_transactions
from strongroom.operators.governance import caller_privileges, groups_of
from strongroom.operators.policies import CUSTOMER_360_FILTERS, CUSTOMER_360_MASKS, governed
from strongroom.schemas import TRANSACTIONS_RAW

# amount, country -> is_foreign, is_high_value, is_flagged, reason, stored amount
RULE_CASES = [
    ("3000.000", "USA", False, False, False, None, "3000.00"),
    ("3000.010", "USA", False, True, True, "High value transaction", "3000.01"),
    ("3000.010", "GBR", True, True, True, "High value + foreign country", "3000.01"),
    ("3000.000", "GBR", True, False, True, "Elevated foreign transaction", "3000.00"),
    ("1000.010", "GBR", True, False, True, "Elevated foreign transaction", "1000.01"),
    ("1000.000", "GBR", True, False, False, None, "1000.00"),
    ("2000.000", "usa", True, False, True, "Elevated foreign transaction", "2000.00"),
    ("3000.010", None, None, True, True, "High value transaction", "3000.01"),
    ("2000.000", None, None, False, None, None, "2000.00"),
    ("500.000", None, None, False, False, None, "500.00"),
    ("3000.004", "USA", False, True, True, "High value transaction", "3000.00"),
    ("-0.005", "USA", False, False, False, None, "-0.01"),
    ("0.005", " USA", True, False, False, None, "0.01"),
]


def test_fraud_rules_edge_rows(spark):
    rows = [(i, 1, None, Decimal(a), "USD", "m", "PURCHASE", "POS", c, None)
            for i, (a, c, *_) in enumerate(RULE_CASES)]
    raw = spark.createDataFrame(rows, TRANSACTIONS_RAW)
    got = {r.transaction_id: r for r in conform_transactions(raw).collect()}
    for i, (_, _, foreign, high, flagged, reason, stored) in enumerate(RULE_CASES):
        r = got[i]
        assert (r.is_foreign, r.is_high_value, r.is_flagged, r.flagged_reason) == \
            (foreign, high, flagged, reason), RULE_CASES[i]
        assert r.amount == Decimal(stored)


def test_null_transaction_id_dropped_and_repeats_kept(spark):
    rows = [(None, 1, None, Decimal("5"), "USD", "m", "t", "c", "USA", None),
            (7, 1, None, Decimal("5"), "USD", "m", "t", "c", "USA", None),
            (7, 1, None, Decimal("5"), "USD", "m", "t", "c", "USA", None)]
    out = conform_transactions(spark.createDataFrame(rows, TRANSACTIONS_RAW))
    assert [r.transaction_id for r in out.collect()] == [7, 7]


@pytest.mark.parametrize("value,ssn,email,phone", [
    ("123-45-6789", "XXX-XX-6789", None, None),
    ("12", "XXX-XX-12", None, None),
])
def test_ssn_mask(spark, value, ssn, email, phone):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(mask_ssn(F.col("v"))).first()[0] == ssn


def test_masks(spark):
    # made-up contact values
    df = spark.createDataFrame([("a@b@c", "+1-203-197-1911"), ("nobody", "123"), (None, None),
                                ("ÄNA.Ñ@exämple.com", "555-0199")], "e string, p string")
    got = df.select(mask_email(F.col("e")), mask_phone(F.col("p")),
                    mask_email(F.col("e"), privileged=True)).collect()
    assert got[0][:2] == ("***@b", "XXX-XXX-1911")
    assert got[1][:2] == (None, "XXX-XXX-123")
    assert got[2][:2] == (None, None)
    assert got[3][:2] == ("***@exämple.com", "XXX-XXX-0199")
    assert got[0][2] == "a@b@c"


# invented principals and group rows, made up for the test
MEMBERS = [("eng@x.org", "data_engineers"), ("ana@x.org", "analysts"), ("inv@x.org", "fraud_investigators"),
           ("both@x.org", "fraud_investigators"), ("both@x.org", "compliance_officers"),
           ("adm@x.org", "admins"), ("adm@x.org", "analysts"), ("ANA@x.org", "Analysts"),
           ("ana@x.org", "analysts")]


def test_caller_privileges(spark):
    members = spark.createDataFrame(MEMBERS, "principal string, group_name string")
    got = {r.principal: (r.privileged, r.investigator, r.groups)
           for r in caller_privileges(members).collect()}
    assert got["eng@x.org"] == (True, False, ["data_engineers"])
    assert got["ana@x.org"] == (False, False, ["analysts"])
    assert got["both@x.org"] == (True, True, ["compliance_officers", "fraud_investigators"])
    assert got["adm@x.org"] == (True, False, ["admins", "analysts"])
    assert got["ANA@x.org"] == (False, False, ["Analysts"])
    assert groups_of(members, "nobody@x.org") == []
    assert groups_of(members, "both@x.org") == ["compliance_officers", "fraud_investigators"]


def test_policy_filters_before_masking(spark):
    # invented customers, made up for the test
    c360 = spark.createDataFrame([(1, "123456789", "a@b.com", "5551234", 0),
                                  (2, "987654321", "c@d.com", "5559876", 3)],
                                 "customer_id long, ssn string, email string, phone string, "
                                 "flagged_txn_count long")
    seen_by = lambda *groups: governed(c360, groups, CUSTOMER_360_FILTERS, CUSTOMER_360_MASKS)
    inv = seen_by("fraud_investigators").collect()
    assert [(r.customer_id, r.ssn, r.email, r.phone) for r in inv] == \
        [(2, "XXX-XX-4321", "***@d.com", "XXX-XXX-9876")]
    both = seen_by("compliance_officers", "fraud_investigators").collect()
    assert [(r.customer_id, r.ssn) for r in both] == [(2, "987654321")]
    assert seen_by("admins").count() == 2


def test_governed_view_for_sql_users(spark):
    from strongroom import jobs
    from strongroom.operators.governance import AccessDenied, register_governed_view
    from strongroom.sources.feeds import read_feed
    from tests.conftest import data_dir
    root = data_dir("odd")

    def f(name):
        return read_feed(spark, root, name)
    c360 = jobs.customer_360(spark, root)
    members = f("group_members")
    analyst = (members.groupBy("principal").agg(F.collect_set("group_name").alias("g"))
               .where(F.array_contains("g", "analysts") & (F.size("g") == 1)).first().principal)
    register_governed_view(spark, c360, members, f("privilege_grants"), f("catalog_columns"), analyst,
                           view="governed_c360")
    rows = spark.sql("SELECT ssn FROM governed_c360 WHERE ssn IS NOT NULL").collect()
    assert rows and all(r.ssn.startswith("XXX-XX-") for r in rows)
    assert spark.table("governed_c360").count() == c360.count()
    with pytest.raises(AccessDenied):
        register_governed_view(spark, c360, members, f("privilege_grants"), f("catalog_columns"),
                               "nobody@nowhere.invalid", view="governed_c360_denied")


def test_intended_access_matrix(spark):
    """Each audience's group grants alone give the intended read matrix on the catalog."""
    from strongroom.operators.governance import expand_privileges, readable_tables, tables_of
    from strongroom.sources.feeds import read_feed
    from tests.conftest import data_dir
    grants = read_feed(spark, data_dir("sf0.001"), "privilege_grants")
    tables = tables_of(read_feed(spark, data_dir("sf0.001"), "catalog_columns")).where(
        F.col("table_catalog") == "corebank")
    expected = {"data_engineers": 10, "compliance_officers": 6, "analysts": 2, "fraud_investigators": 3}
    for group, n in expected.items():
        held = expand_privileges(grants.where(F.col("grantee") == group).withColumn("principal", F.lit(group)))
        readable = {(r.table_schema, r.table_name) for r in readable_tables(held, tables).collect()}
        assert len(readable) == n, (group, sorted(readable))
        if group == "compliance_officers":
            assert ("governance", "dq_results") not in readable and ("bronze", "accounts_raw") not in readable
        if group == "fraud_investigators":
            assert readable == {("gold", "customer_360"), ("gold", "monthly_transaction_summary"),
                                ("gold", "fraud_alerts")}
