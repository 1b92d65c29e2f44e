"""Finds personal data by looking at values, whatever their columns are called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.operators.governance import current_object_tags


def pii_tests(value: Column) -> dict[str, Column]:
    """Per category, whether a text looks like it; spaces around the text do not count."""
    text = F.trim(value)
    return {
        "ssn": text.rlike(r"\A([0-9]{9}|[0-9]{3}-[0-9]{2}-[0-9]{4})\z"),
        "phone": F.translate(text, "+()- ", "").rlike(r"\A1?[0-9]{10}\z"),
        "email": text.rlike(r"\A[^ ]+@[^ @]*\.[^ @]*\z"),
    }


def discover_pii_columns(tables: dict[str, DataFrame], tags: DataFrame, catalog: str = "corebank",
                         schema: str = "bronze") -> DataFrame:
    """Text columns holding SSNs, phones or emails, with match counts and whether a tag says so.

    Each table is scanned once, into one row of counts.
    """
    parts = []
    for table, df in tables.items():
        text = [name for name, kind in df.dtypes if kind == "string"]
        counts, rows = [], []
        for i, name in enumerate(text):
            counts.append(F.count(name).alias(f"_filled{i}"))
            for category, test in pii_tests(F.col(name)).items():
                counts.append(F.count_if(test).alias(f"_{category}{i}"))
                rows.append(F.struct(F.lit(name).alias("column_name"), F.lit(category).alias("category"),
                                     F.col(f"_{category}{i}").alias("matches"), F.col(f"_filled{i}").alias("filled")))
        parts.append(df.agg(*counts).select(F.lit(table).alias("table_name"), F.inline(F.array(*rows))))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    tagged = (current_object_tags(tags)
              .where((F.col("catalog_name") == catalog) & (F.col("schema_name") == schema)
                     & (F.col("tag_name") == "pii_category"))
              .select("table_name", "column_name", F.col("tag_value").alias("category"), F.lit(True).alias("tagged")))
    return (found.where("matches > 0").join(tagged, ["table_name", "column_name", "category"], "left")
            .select("table_name", "column_name", "category", "matches", "filled",
                    F.coalesce("tagged", F.lit(False)).alias("tagged")))
