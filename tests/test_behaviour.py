"""Anomaly scores and behaviour segments: coverage and basic sanity."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from strongroom import jobs
from tests.conftest import data_dir


def test_every_transaction_has_a_score(spark):
    folder = data_dir("sf0.001")
    scores = jobs.transaction_anomaly_scores(spark, folder)
    _, _, t = jobs.silver_frames(spark, folder)
    assert scores.count() == t.count()
    assert scores.where("anomaly_score IS NULL OR merchant_share > 1").count() == 0
    # a flagged high-value transaction scores above a typical one
    med = scores.groupBy("is_flagged").agg(F.expr("percentile(anomaly_score, 0.5)").alias("m"))
    m = {r.is_flagged: r.m for r in med.collect()}
    assert m[True] > m[False]


def test_segments_assign_every_active_customer(spark):
    folder = data_dir("sf0.001")
    seg = jobs.customer_behavior_segments(spark, folder)
    assert seg.count() == seg.select("customer_id").distinct().count()
    assert 1 <= seg.select("segment").distinct().count() <= 5
