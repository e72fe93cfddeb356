"""Build small table folders from Python rows, in the layout the jobs read."""

from __future__ import annotations

import datetime as dt

from bulkload import schemas as S

FEED_TABLES = {"case": "case_feed", "annotation": "annotation_feed", "grant": "grant_feed"}
FEED_COLUMNS = {"case": S.CASE_COLUMNS, "annotation": S.ANNOTATION_COLUMNS, "grant": S.GRANT_COLUMNS}


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day, hours=hour)


def write_tables(spark, root, services, resources, roles, grants, feeds):
    """``feeds``: {feed: [(src_file, received_at, [rows...]), ...]}; rows are text tuples."""
    spark.createDataFrame(services, S.SERVICE_SCHEMA).write.parquet(f"{root}/service_defs.parquet")
    spark.createDataFrame(resources, S.RESOURCE_SCHEMA).write.parquet(f"{root}/resource_defs.parquet")
    spark.createDataFrame(roles, S.ROLE_SCHEMA).write.parquet(f"{root}/role_defs.parquet")
    spark.createDataFrame(grants, S.GRANT_SCHEMA).write.parquet(f"{root}/access_grants.parquet")
    for feed, table in FEED_TABLES.items():
        rows = [(*r, src, when) for src, when, rs in feeds.get(feed, []) for r in rs]
        spark.createDataFrame(rows, S.landed_schema(FEED_COLUMNS[feed])).write.parquet(f"{root}/{table}.parquet")
    return root
