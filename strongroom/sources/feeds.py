"""Reading landing-zone feeds with their declared schemas.

A feed is one Parquet file or folder per name under a landing root. Reading
with the declared schema, rather than inferring one, keeps types stable from
run to run; a file whose columns cannot be read as those types fails the job
at its first action instead of silently changing the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strongroom.schemas import FEEDS


def feed_path(root: str, name: str) -> str:
    """Location of feed ``name`` under the landing root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan feed ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(schema or FEEDS[name]).parquet(feed_path(root, name))


def check_feed_types(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fail fast when a feed file's stored column types differ from the declared ones.

    Only Parquet footers are read. Widening that Parquet reads safely (int to
    bigint) is accepted; anything else raises before a table is touched.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    safe = {(T.IntegerType(), T.LongType()), (T.TimestampType(), T.TimestampNTZType())}
    for field in schema.fields:
        have = stored.get(field.name)
        if have is None:
            raise ValueError(f"{path}: column {field.name} is missing")
        if have != field.dataType and (have, field.dataType) not in safe:
            raise ValueError(f"{path}: column {field.name} is {have.simpleString()}, "
                             f"declared {field.dataType.simpleString()}")
