"""File-duplicate detection as an aggregation instead of a self-join.

Rows are first grouped on all their values (NULLs grouping together), which Spark
combines map-side before the shuffle, so a value repeated millions of times costs
one row per task. Within a group of equal rows, all but one copy are duplicates when
no strictly compared column is NULL; rows holding a NULL there are never copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkload.functions.predicates import all_present


def group_copies(df: DataFrame, by, copies: str = "copies") -> DataFrame:
    """One row per distinct value of ``by`` with the number of rows holding it."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(copies))


def mark_duplicates(groups: DataFrame, strict, copies: str = "copies") -> DataFrame:
    """Add ``file_duplicate`` (copies beyond the first) and ``remaining`` (copies kept).

    ``strict`` columns must all be non-NULL for copies to count as duplicates; other
    grouped columns compare NULL-safely, as the grouping already did.
    """
    n = F.col(copies)
    dup = F.when(all_present(strict), n - 1).otherwise(F.lit(0)).cast("bigint")
    return groups.withColumn("file_duplicate", dup).withColumn("remaining", n - F.col("file_duplicate"))


def duplicate_sets(groups: DataFrame, strict, copies: str = "copies") -> DataFrame:
    """Groups of two or more copies with ``removed`` = copies - 1."""
    return groups.where(all_present(strict) & (F.col(copies) > 1)).withColumn(
        "removed", F.col(copies) - 1
    )
