"""Sketch-based reports against exact answers, and the sample against its allowed error."""

from __future__ import annotations

import math

from strongroom import jobs
from tests.conftest import data_dir
from strongroom.operators.reference_sql import reference_sql


def _silver(con):
    return f"WITH t AS ({reference_sql('conformed_transactions')}) "


def test_sample_is_reproducible_and_within_bounds(spark):
    folder = data_dir("sf0.01")
    a = jobs.sample_transactions_by_channel(spark, folder, fraction=0.05, seed=3)
    b = jobs.sample_transactions_by_channel(spark, folder, fraction=0.05, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    whole = jobs.conform_transactions(spark, folder)
    counts = {r.channel: r["count"] for r in whole.groupBy("channel").count().collect()}
    picked = {r.channel: r["count"] for r in a.groupBy("channel").count().collect()}
    for ch, n in counts.items():
        k = picked.get(ch, 0)
        assert abs(k - 0.05 * n) <= 4 * math.sqrt(n * 0.05 * 0.95) + 1
