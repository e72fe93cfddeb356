"""Reference checks against the small lookup tables.

Lookups are broadcast only after a row-count check; a
lookup that has grown large joins as an ordinary shuffle join instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bulkload.functions.predicates import all_present


class LookupKeys:
    """Distinct non-NULL keys of a lookup, sized once, kept in memory when provably small.

    One aggregation gives both the row count (an upper bound of the distinct keys)
    and whether any key is NULL, which SQL's ``NOT IN`` needs.
    """

    def __init__(self, lookup: DataFrame, columns, max_rows: int = 200_000):
        cols = list(columns)
        stats = lookup.agg(F.count(F.lit(1)).alias("n"), F.count_if(~all_present(cols)).alias("nulls")).first()
        self.has_null = stats["nulls"] > 0
        self.small = stats["n"] <= max_rows
        keys = lookup.select(*cols).where(all_present(cols)).distinct()
        self.keys = keys.cache() if self.small else keys

    def side(self, names) -> DataFrame:
        """The keys renamed to ``names``, marked for broadcast when small."""
        df = self.keys.toDF(*names)
        return F.broadcast(df) if self.small else df


_KEYS: dict = {}
_KEYS_KEPT = 32


def lookup_keys(lookup: DataFrame, columns) -> LookupKeys:
    """Memoised :class:`LookupKeys` per lookup frame and key columns (the latest few kept)."""
    k = (id(lookup), tuple(columns))
    hit = _KEYS.get(k)
    if hit is None or hit[0] is not lookup:
        hit = (lookup, LookupKeys(lookup, columns))
        _KEYS[k] = hit
        while len(_KEYS) > _KEYS_KEPT:
            _, old = _KEYS.pop(next(iter(_KEYS)))
            old.keys.unpersist()
    return hit[1]


def flag_unknown(
    df: DataFrame, column: str, lookup: DataFrame, key: str, flag: str, optional: bool = False
) -> DataFrame:
    """``flag`` is true where ``column NOT IN (SELECT key FROM lookup)`` holds.

    Three-valued, as SQL's ``NOT IN``: a NULL value is never flagged, and a lookup
    holding a NULL key flags nothing. ``optional`` only documents that NULL passes.
    """
    lk = lookup_keys(lookup, [key])
    keys = lk.side(["_lk"]).withColumn("_hit", F.lit(True))
    joined = df.join(keys, df[column] == keys["_lk"], "left").drop("_lk")
    unknown = F.col(column).isNotNull() & F.col("_hit").isNull()
    if lk.has_null:
        unknown = F.lit(False)
    return joined.withColumn(flag, unknown).drop("_hit")


def flag_unknown_composite(
    df: DataFrame, columns, lookup: DataFrame, keys, flag: str
) -> DataFrame:
    """``flag`` is true where all ``columns`` are non-NULL and no lookup row equals them."""
    names = [f"_lk{i}" for i in range(len(keys))]
    lk = lookup_keys(lookup, keys).side(names).withColumn("_hit", F.lit(True))
    cond = [df[c] == lk[n] for c, n in zip(columns, names)]
    joined = df.join(lk, cond, "left")
    out = joined.withColumn(flag, all_present(columns) & F.col("_hit").isNull())
    return out.drop("_hit", *names)
