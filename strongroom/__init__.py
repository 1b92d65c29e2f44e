"""strongroom: a governed banking medallion pipeline on Spark.

Raw customer, account and transaction feeds land in bronze, are conformed and
checked into silver, and are summarised into gold marts. Around the data sit
role-aware masking and row filtering, data-quality checks, and reports over the
catalog's audit log, lineage log, tags and grants. Every step is a function
from DataFrames to DataFrames, planned and run by Spark.
"""

from strongroom.schemas import AS_OF_DEFAULT

__all__ = ["AS_OF_DEFAULT"]
