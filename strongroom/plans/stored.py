"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strongroom.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a frame to the shared work folder and read it back.

    This cuts lineage so that a lost executor costs no more than the step after it,
    and tells the planner the table's true size, from which it chooses joins.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
