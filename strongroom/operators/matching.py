"""Matches records of another system to customers without a common key.

Only pairs that agree on one of a few combined keys are compared. Each key joins
several fields, so a common name or a placeholder phone alone brings nobody
together. A pair's fields are then weighed: agreement speaks for it, more so where
chance agreement is rare, and contradiction against it. Missing values say nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weight from which a match convinces.
CONVINCING = 8

FIELDS = ["first_name", "last_name", "email", "phone", "ssn", "dob", "address", "zip"]


def _cleaned(df: DataFrame, id_col: str) -> DataFrame:
    """The fields without the differences that systems make in writing them."""
    text = lambda c: F.nullif(F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")), F.lit(""))
    digits = lambda c: F.nullif(F.regexp_replace(c, "[^0-9]", ""), F.lit(""))
    return df.select(F.col(id_col).alias("id"), "dob", *[text(c).alias(c) for c in ("first_name", "last_name", "email", "address")],
                     *[digits(c).alias(c) for c in ("phone", "ssn", "zip")])


def _spellings(name: Column) -> Column:
    """A name and what is left of it without any one letter: names one typo apart have one in common."""
    letters = F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1)))
    return F.array_distinct(F.concat(F.array(name), F.transform(letters, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))))


def _keys(df: DataFrame) -> DataFrame:
    """One row for every combined key of a record; a key with a missing part is none."""
    first, last = F.col("first_name"), F.col("last_name")
    key = lambda kind, *parts: F.concat(F.lit(kind), *[F.concat(F.lit("|"), p) for p in parts])
    single = F.array(key("ssn", F.col("ssn"), F.left(first, F.lit(1))), key("email", F.col("email"), F.left(first, F.lit(1))),
                     key("phone", F.col("phone"), first), key("dob", F.col("dob").cast("string"), first, F.left(last, F.lit(1))))
    typos = F.transform(_spellings(last), lambda spelling: key("name", first, F.year("dob").cast("string"), spelling))
    return df.withColumn("key", F.explode(F.concat(single, F.coalesce(typos, F.array().cast("array<string>"))))).where("key IS NOT NULL")


def _weight(mine: str, theirs: str) -> Column:
    """How much the fields of a pair speak for one person."""
    pair = lambda c: (F.col(f"{mine}.{c}"), F.col(f"{theirs}.{c}"))

    def same(column: str, agree: int, differ: int) -> Column:
        a, b = pair(column)
        return F.when(a == b, agree).when(a != b, differ).otherwise(0)

    def name(column: str) -> Column:
        a, b = pair(column)
        edits = F.levenshtein(a, b)
        return F.when(edits == 0, 4).when(edits == 1, 3).when(edits == 2, 0).when(edits > 2, -5).otherwise(0)

    a, b = pair("dob")
    days = F.abs(F.datediff(a, b))
    swapped = (F.year(a) == F.year(b)) & (F.month(a) == F.day(b)) & (F.day(a) == F.month(b))
    born = F.when(days == 0, 5).when((days == 1) | swapped, 3).when(days > 1, -5).otherwise(0)
    return (name("first_name") + name("last_name") + born + same("ssn", 8, -6) + same("email", 6, -1) + same("phone", 5, -1)
            + same("address", 4, -2) + same("zip", 1, -1))


def match_records(records: DataFrame, customers: DataFrame, record_id: str = "record_id") -> DataFrame:
    """The customer that each record describes: ``record_id, customer_id``.

    Records have the name, contact and address columns of customers; any may be
    NULL. A record without a convincing match, or with two equally good ones, gives
    no row. The ids take no part.
    """
    mine, theirs = _keys(_cleaned(records, record_id)).alias("r"), _keys(_cleaned(customers, "customer_id")).alias("c")
    pairs = mine.join(theirs, F.col("r.key") == F.col("c.key")).select(
        F.col("r.id").alias(record_id), F.col("c.id").alias("customer_id"), _weight("r", "c").alias("weight"))
    best = lambda side: F.max(F.struct("weight", (F.col("customer_id") * side).alias("customer")))
    return (pairs.where(F.col("weight") >= CONVINCING).groupBy(record_id).agg(best(1).alias("last"), best(-1).alias("first"))
            .where("last.customer = -first.customer").select(record_id, F.col("last.customer").alias("customer_id")))
