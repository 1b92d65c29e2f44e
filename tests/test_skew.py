"""The salted join returns exactly the plain join, for every supported join type."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strongroom.plans import skew
from tests.compare import spark_rows


@pytest.fixture()
def frames(spark):
    # invented fact rows: key 1 holds most rows, key None and key 9 (no dimension row) are odd
    fact = spark.createDataFrame(
        [(i, 1 if i % 3 else (i % 7), f"m{i % 5}") for i in range(300)] + [(1000, None, "x"), (1001, 9, "y")],
        "id long, k long, m string")
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(7)], "k long, name string")
    return fact, dim


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, frames, how):
    fact, dim = frames
    salted = skew.hot_key_join(fact, dim, "k", how, hot_keys=[1, 0], salts=8)
    assert spark_rows(salted) == spark_rows(fact.join(dim, "k", how))


def test_salted_join_on_two_keys(spark, frames):
    fact, _ = frames
    habits = fact.groupBy("k", "m").agg(F.count(F.lit(1)).alias("n"))
    salted = skew.hot_key_join(fact, habits, ["k", "m"], "left", hot_keys=[1], salts=4)
    assert spark_rows(salted) == spark_rows(fact.join(habits, ["k", "m"], "left"))


def test_hot_keys_found_from_a_sample(spark, frames):
    fact, _ = frames
    big = fact.unionByName(fact).unionByName(fact)
    assert 1 in skew.find_hot_keys(big, "k", share=0.2, fraction=1.0)


def test_rows_without_key_are_spread(spark):
    fact = spark.range(1000).selectExpr("id", "cast(null as long) as k")
    dim = spark.createDataFrame([(1, "a")], "k long, name string")
    assert skew.hot_key_join(fact, dim, "k", "left_anti").count() == 1000
    assert skew.hot_key_join(fact, dim, "k", "left").where("name is null").count() == 1000
