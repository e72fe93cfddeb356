"""Splitting a frame the way ``DELETE ... RETURNING`` does."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from bulkload.functions.predicates import as_bool


def split_rows(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """(removed, kept): rows where ``predicate`` is TRUE leave; FALSE and NULL rows stay."""
    p = as_bool(predicate)
    return df.where(p), df.where(~p)
