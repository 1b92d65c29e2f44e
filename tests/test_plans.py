"""Physical plans: pushed filters, no Python evaluation, partial work before shuffles."""

from __future__ import annotations

from strongroom import jobs
from strongroom.operators import marts
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fraud_alerts_pushes_flag_predicate_to_scan(spark):
    p = plan(marts.fraud_alerts(*jobs.silver_frames(spark, data_dir("sf0.001"))))
    assert "PushedFilters: [IsNotNull(transaction_id), Or(GreaterThan(amount,3000.000)" in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_customer_360_has_no_expand_and_aggregates_before_joining(spark):
    p = plan(marts.customer_360(*jobs.silver_frames(spark, data_dir("sf0.001"))))
    assert "Expand" not in p
    assert "HashAggregate" in p


def test_dedup_limits_each_key_before_the_shuffle(spark):
    p = plan(jobs.silver_frames(spark, data_dir("sf0.001"))[0])
    assert "WindowGroupLimit" in p
    assert p.count("WindowGroupLimit") >= 2


def test_top_k_reports_avoid_a_global_sort(spark):
    for df in (jobs.recent_audit_events(spark, data_dir("sf0.001")),
               jobs.recent_lineage(spark, data_dir("sf0.001"))):
        p = plan(df)
        assert "TakeOrderedAndProject" in p
        assert "RangePartitioning" not in p


def test_scans_read_only_needed_columns(spark):
    df = jobs.flagged_rate_by_channel_month(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "merchant" not in text.split("ReadSchema")[1].split("\n")[0]


def test_sweep_scans_once(spark):
    p = plan(jobs.flag_threshold_sweep(spark, data_dir("sf0.001")))
    assert p.count("FileScan parquet") == 1
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
