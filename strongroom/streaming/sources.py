"""Streaming reads of a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strongroom.schemas import FEEDS


def read_arrivals(spark: SparkSession, landing_dir: str, feed: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``landing_dir`` with ``feed``'s declared schema."""
    reader = spark.readStream.schema(FEEDS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)
