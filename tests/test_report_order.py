"""Reports whose order is part of the result come back in that order."""

from __future__ import annotations

from strongroom import jobs
from tests.conftest import data_dir


def _nulls_first(*values):
    return tuple((v is not None, "" if v is None else v) for v in values)


def _is_sorted(rows, key):
    keys = [key(r) for r in rows]
    return keys == sorted(keys)


def test_quality_report_order(spark):
    rows = jobs.dq_results(spark, data_dir("odd")).collect()
    rank = {"PASS": 0, "INFO": 1, "FAIL": 2}
    assert len(rows) == 9
    assert _is_sorted(rows, lambda r: (rank[r.status], r.check_name))


def test_listing_orders(spark):
    tags = jobs.column_tag_report(spark, data_dir("odd")).collect()
    assert tags and _is_sorted(tags, lambda r: _nulls_first(r.table_name, r.column_name))
    grants = jobs.table_privilege_report(spark, data_dir("odd")).collect()
    assert grants and _is_sorted(grants, lambda r: _nulls_first(r.table_schema, r.table_name, r.grantee))


def test_top_k_reports_newest_first(spark):
    for df in (jobs.recent_audit_events(spark, data_dir("odd")),
               jobs.recent_lineage(spark, data_dir("odd"))):
        times = [r.event_time for r in df.collect()]
        assert times and times == sorted(times, reverse=True)
    ranks = [r["rank"] for r in jobs.top_merchants_by_flagged_amount(spark, data_dir("odd")).collect()]
    assert ranks == list(range(1, len(ranks) + 1))
