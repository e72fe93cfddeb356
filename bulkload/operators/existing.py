"""Matching batch rows against stored rows: presence flags and whole-row differences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkload.functions.predicates import all_present


NULL_SAFE_PREFIX = "_ns_"


def encode_null_safe(df: DataFrame, columns, null_safe=()) -> tuple[DataFrame, list]:
    """Make NULL-safe equality plain equality: each NULL-safe column becomes two key
    columns, its value with NULL replaced and a NULL flag.

    Joins and groupings on the returned key columns then hash exactly as a
    repartition on them does, so one shuffle can serve both.
    """
    keys, types = [], dict(df.dtypes)
    for c in columns:
        if c in null_safe:
            default = F.lit("") if types[c] == "string" else F.lit(0).cast(types[c])
            v, n = f"{NULL_SAFE_PREFIX}v_{c}", f"{NULL_SAFE_PREFIX}n_{c}"
            if v not in df.columns:
                df = df.withColumn(v, F.coalesce(F.col(c), default)).withColumn(n, F.col(c).isNull())
            keys += [v, n]
        else:
            keys.append(c)
    return df, keys


def projected_keys(store: DataFrame, pairs, null_safe=(), scope=None, distinct: bool = True) -> DataFrame:
    """Store keys renamed to the batch's column names (distinct unless asked otherwise).

    ``pairs`` holds (batch column, store column). Keys holding a NULL in a column
    that is not NULL-safe can never match and are dropped before the shuffle.
    """
    st = store.where(F.col(scope[0]) == F.lit(scope[1])) if scope else store
    keys = st.select(*[F.col(s).alias(r) for r, s in pairs])
    strict = [r for r, _ in pairs if r not in null_safe]
    keys = keys.where(all_present(strict))
    return keys.distinct() if distinct else keys


def mark_present(
    rows: DataFrame, keys: DataFrame, columns, null_safe=(), flag: str = "in_store"
) -> DataFrame:
    """Add boolean ``flag``: a key equal on ``columns`` exists (NULL-safe on ``null_safe``).

    ``keys`` may repeat; they are made distinct on the encoded key (one aggregation,
    combined map-side) so that the left join keeps the row count. Both sides join on
    :func:`encode_null_safe` keys, so rows already partitioned on those keys are not
    shuffled again.
    """
    rows, names = encode_null_safe(rows, columns, null_safe)
    k, _ = encode_null_safe(keys.select(*columns), columns, null_safe)
    knames = [f"_k{i}" for i in range(len(names))]
    k = k.select(*[F.col(n).alias(kn) for n, kn in zip(names, knames)])
    k = k.groupBy(*knames).agg(F.max(F.lit(True)).alias(flag))
    cond = [rows[n] == k[f"_k{i}"] for i, n in enumerate(names)]
    joined = rows.join(k, cond, "left")
    return joined.select(*rows.columns, F.coalesce(k[flag], F.lit(False)).alias(flag))


def new_rows(candidates: DataFrame, existing: DataFrame, columns=None) -> DataFrame:
    """Distinct candidate rows equal to no existing row; NULL equals NULL (``EXCEPT``)."""
    cols = list(columns or candidates.columns)
    return candidates.select(*cols).subtract(existing.select(*cols))
