"""Scans of the stored tables and the landed feeds (one Parquet table per name)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from bulkload import schemas as S


def scan_table(spark: SparkSession, location: str, columns=None) -> DataFrame:
    """Read a Parquet table; selecting ``columns`` here lets the scan prune the rest."""
    df = spark.read.parquet(location)
    return df.select(*columns) if columns else df


@dataclass(frozen=True)
class Tables:
    """The grant store, the three lookups and the landed feeds under one folder.

    The store and lookup scans are created once per instance, so checks computed on
    a lookup (its size, whether it holds a NULL key) are computed once per job.
    """

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return scan_table(self.spark, f"{self.root.rstrip('/')}/{name}.parquet")

    @cached_property
    def grants(self) -> DataFrame:
        return self.table("access_grants").select(*S.GRANT_COLUMNS)

    @cached_property
    def services(self) -> DataFrame:
        return self.table("service_defs").select(*S.SERVICE_COLUMNS)

    @cached_property
    def resources(self) -> DataFrame:
        return self.table("resource_defs").select(*S.RESOURCE_COLUMNS)

    @cached_property
    def roles(self) -> DataFrame:
        return self.table("role_defs").select(*S.ROLE_COLUMNS)

    @property
    def case_feed(self) -> DataFrame:
        return self.table("case_feed").select(*S.CASE_COLUMNS, S.SRC_FILE, S.RECEIVED_AT)

    @property
    def annotation_feed(self) -> DataFrame:
        return self.table("annotation_feed").select(
            *S.ANNOTATION_COLUMNS, S.SRC_FILE, S.RECEIVED_AT
        )

    @property
    def grant_feed(self) -> DataFrame:
        return self.table("grant_feed").select(*S.GRANT_COLUMNS, S.SRC_FILE, S.RECEIVED_AT)

    @property
    def feed_lines(self) -> DataFrame:
        return self.table("feed_lines").select("file_name", "line_no", "line")

    def feed(self, name: str) -> DataFrame:
        return {"case": self.case_feed, "annotation": self.annotation_feed, "grant": self.grant_feed}[
            name
        ]


@dataclass(frozen=True)
class GivenTables:
    """The same tables from anywhere: a job that takes ``Tables`` works on these frames too."""

    grants: DataFrame
    services: DataFrame
    resources: DataFrame
    roles: DataFrame
    feeds: dict[str, DataFrame]

    def feed(self, name: str) -> DataFrame:
        return self.feeds[name]


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def read_if_written(spark: SparkSession, location: str, schema) -> DataFrame:
    """A table that a job may not have written yet: no rows if its folder is not there.

    Any other failure to read it is raised, so that a passing storage fault is never
    taken for an empty table.
    """
    try:
        return spark.read.schema(schema).parquet(location)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        # The limit tells the optimizer that there are no rows, so that nothing is shuffled to meet them.
        return spark.createDataFrame([], schema).limit(0)
