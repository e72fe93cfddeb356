"""Row predicates shared by the feeds' validation and deduplication rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_null(columns) -> Column:
    """True if any column is NULL; an empty string is a value and passes."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    if not cols:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [c.isNull() for c in cols])


def all_present(columns) -> Column:
    return ~any_null(columns)


def as_bool(predicate: Column) -> Column:
    """Three-valued predicate read as a DELETE's WHERE reads it: NULL counts as false."""
    return F.coalesce(predicate, F.lit(False))
