"""Column layouts of the grant store, the lookups and the three batch feeds."""

from __future__ import annotations

from pyspark.sql import types as T

# Nine columns of a stored grant, in store order.
GRANT_COLUMNS = (
    "resource_id",
    "accessor_type",
    "accessor_id",
    "attribute",
    "permissions",
    "service_name",
    "resource_name",
    "resource_type",
    "relationship",
)

# The store's unique key: every grant column but permissions, in constraint order.
UNIQUE_KEY = (
    "resource_id",
    "accessor_id",
    "accessor_type",
    "attribute",
    "resource_type",
    "service_name",
    "resource_name",
    "relationship",
)

# Stored columns that hold ids, which make up most of a grant's bytes.
ID_COLUMNS = ("resource_id", "accessor_id", "attribute")

RESOURCE_KEY = ("service_name", "resource_type", "resource_name")
SERVICE_COLUMNS = ("service_name", "service_description")
RESOURCE_COLUMNS = ("service_name", "resource_type", "resource_name")
ROLE_COLUMNS = ("role_name", "role_type", "security_classification", "access_type")

CASE_COLUMNS = ("case_data_id", "case_type_id", "user_id", "case_role")
ANNOTATION_COLUMNS = (
    "document_id",
    "accessor_type",
    "user_id",
    "annotation_id",
    "permissions",
    "resource_name",
)

# Columns the landing zone adds to every feed row.
SRC_FILE = "src_file"
RECEIVED_AT = "received_at"

# Columns a grant-feed load strips of spaces; the enum and the integer text stay as sent.
GRANT_TRIMMED = (
    "resource_id",
    "accessor_id",
    "attribute",
    "service_name",
    "resource_name",
    "resource_type",
    "relationship",
)


def _strings(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


GRANT_SCHEMA = T.StructType(
    [
        T.StructField(n, T.IntegerType() if n == "permissions" else T.StringType(), True)
        for n in GRANT_COLUMNS
    ]
)
SERVICE_SCHEMA = _strings(SERVICE_COLUMNS)
RESOURCE_SCHEMA = _strings(RESOURCE_COLUMNS)
ROLE_SCHEMA = _strings(ROLE_COLUMNS)


def landed_schema(columns) -> T.StructType:
    """Schema of a landed feed: raw text columns plus file name and upload time."""
    return T.StructType(
        list(_strings(columns).fields)
        + [
            T.StructField(SRC_FILE, T.StringType(), False),
            T.StructField(RECEIVED_AT, T.TimestampType(), False),
        ]
    )
