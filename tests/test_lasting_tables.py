"""Jobs and stages replace lasting tables as a whole, or leave them as they were."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from strongroom import jobs
from strongroom.operators import marts
from strongroom.operators.governance import AccessDenied, governed_read
from strongroom.pipeline import RUN_MARKER, RUNNING, MedallionRun, RunInProgress
from strongroom.schemas import CATALOG_COLUMNS, CUSTOMERS_RAW, MASK_POLICIES, PRIVILEGE_GRANTS
from strongroom.sources.tables import TableStore
from tests.compare import spark_rows
from tests.conftest import data_dir

DAY = datetime(2025, 11, 3, 12)


def test_silver_is_replaced_only_by_valid_rows(spark, tmp_path):
    """The customers are made up for the test."""
    person = lambda i, email: (i, "Ann", "Lee", email, "555-0100", "111-22-3333", date(1990, 1, 1), "1 Road", "Town", "TX", "00000", "USA", "low", DAY)
    store = TableStore(spark, str(tmp_path / "store"))
    for number, people in enumerate(([person(1, "a@example.com")], [person(2, "b@example.com")], [person(3, None)])):
        feed = str(tmp_path / f"feed-{number}")
        spark.createDataFrame(people, CUSTOMERS_RAW).write.parquet(f"{feed}/customers_raw.parquet")
        returned = jobs.conform_customers(spark, feed, store=store)
        assert [r.customer_id for r in returned.collect()] == [people[0][0]]
    assert [r.customer_id for r in store.read("silver.customers").collect()] == [2]
    blocked = store.read_records("reports.blocked_writes", "table string, rule string, rows long").collect()
    assert [(r.table, r.rows) for r in blocked] == [("silver.customers", 1)]


def test_gold_is_replaced_in_place(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = spark_rows(jobs.fraud_alerts(spark, data_dir("odd"), store=store))
    assert spark_rows(jobs.fraud_alerts(spark, data_dir("odd"), store=store)) == first == spark_rows(store.read("gold.fraud_alerts"))


def test_failed_stage_keeps_all_its_tables(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    run = MedallionRun(spark, data_dir("odd"), store, quarantine=True)
    assert {status for _, status in run.run()} == {"SUCCEEDED"}
    names = ("gold.customer_360", "gold.monthly_transaction_summary", "gold.fraud_alerts", "silver.customers")
    before = {n: store.commit_count(n) for n in names}
    edges = run.lineage_events().count()
    with monkeypatch.context() as broken:
        broken.setattr(marts, "monthly_transaction_summary", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run.run_stage("gold")
    assert {n: store.commit_count(n) for n in names} == before and run.lineage_events().count() == edges
    rows = spark_rows(store.read("gold.customer_360"))
    assert spark_rows(jobs.run_stage(spark, "no-feeds-here", store=store)) == rows
    assert {n: store.commit_count(n) - before[n] for n in names} == dict(zip(names, (1, 1, 1, 0)))


def test_of_two_simultaneous_starts_one_goes_on(spark, tmp_path, monkeypatch):
    one, two = (MedallionRun(spark, data_dir("odd"), TableStore(spark, str(tmp_path))) for _ in range(2))
    seen = two._starts()  # both look before either has started
    one._open("one")
    monkeypatch.setattr(two, "_starts", lambda: seen)
    with pytest.raises(RunInProgress):
        two._open("two")
    assert [r.run_id for r in one.stage_log().where(f"stage = '{RUN_MARKER}' and status = '{RUNNING}'").collect()] == ["one"]


def test_masks_follow_the_policy_table(spark):
    """Alerts, grants and policies are made up for the test."""
    table = ("corebank", "gold", "fraud_alerts")
    alerts = spark.createDataFrame([(1, "Anna", "a@b@c", "Shop", "x"), (1, "Anna", "a@b@c", "Shop", "x"), (2, None, "none", "Y", "x")],
                                   "transaction_id long, first_name string, last_name string, merchant string, channel string")
    policy = lambda column, prefix, last, after, exempt, day: (*table, column, prefix, last, after, exempt, DAY.replace(day=day))
    policies = spark.createDataFrame([
        policy("first_name", "***", 9, None, ["readers"], 1), policy("first_name", "***", 2, None, ["admins"], 2),
        policy("last_name", "?", None, "@", None, 1), policy("merchant", "M-", 3, None, None, 1), policy("merchant", None, None, None, None, 2),
        policy("channel", "#", None, None, None, 1), policy("transaction_id", "#", None, None, None, 1)], MASK_POLICIES)
    grants = spark.createDataFrame([("readers", "USE CATALOG", "corebank", None, None), ("readers", "USE SCHEMA", "corebank", "gold", None),
                                    ("readers", "SELECT", *table)], PRIVILEGE_GRANTS)
    columns = spark.createDataFrame([(*table, "first_name", "string", 1)], CATALOG_COLUMNS)
    seen = lambda *groups, **kw: sorted(map(tuple, governed_read(alerts, table, list(groups), grants, columns, policies, **kw).collect()), key=str)
    assert seen("readers") == [(1, "***na", "?b", "Shop", "#"), (1, "***na", "?b", "Shop", "#"), (2, None, None, "Y", "#")]
    assert seen("readers", "admins")[0][1] == "Anna"
    assert seen("admins") == []
    with pytest.raises(AccessDenied):
        seen("admins", refuse=True)
