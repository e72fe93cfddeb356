"""Writers for the load's outputs: appended grants, lookups, rejects and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bulkload import schemas as S
from bulkload.session import COMPACT
from bulkload.sources.tables import read_if_written


def append_rows(df: DataFrame, location: str) -> None:
    """Append rows to a Parquet table (the store or a lookup)."""
    df.write.mode("append").options(**COMPACT).parquet(location)


def missing_grants(saved: DataFrame, store: DataFrame) -> DataFrame:
    """Saved grants that the store does not hold, compared NULL-safe on all nine columns."""
    s, st = saved.select(*S.GRANT_COLUMNS), store.select(*S.GRANT_COLUMNS)
    cond = [s[c].eqNullSafe(st[c]) for c in S.GRANT_COLUMNS]
    return s.join(st.dropDuplicates(), cond, "left_anti")


def append_missing_grants(saved: DataFrame, location: str) -> None:
    """Append saved grants to a store table, leaving out those that an earlier attempt appended."""
    append_rows(missing_grants(saved, read_if_written(saved.sparkSession, location, S.GRANT_SCHEMA)), location)


def write_table(df: DataFrame, location: str, partition_by=()) -> None:
    """Write a table whole, replacing what was there; an empty frame keeps its schema."""
    w = df.write.mode("overwrite").options(**COMPACT)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(location)


def replace_rejects(df: DataFrame, location: str) -> None:
    """Replace the previous rejects with these rows, schema included, even with zero rows."""
    write_table(df, location)


def write_report(report: DataFrame, sample: DataFrame | None, location: str) -> None:
    """Save the counts and the reject sample as JSON for people and other tools."""
    report.coalesce(1).write.mode("overwrite").json(f"{location}/report")
    if sample is not None:
        sample.write.mode("overwrite").json(f"{location}/reject_sample")
