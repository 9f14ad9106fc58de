"""Distinct counting that stays cheap with many measures and hot keys.

Spark rewrites several ``COUNT(DISTINCT ...)`` in one aggregate into an
``Expand`` that copies every row once per distinct measure before the shuffle.
Daily tables need up to eight such measures over one id, so instead each
(group, id) pair is first reduced to one row of 0/1 flags (shuffled on group
and id together, so a hot group still spreads over many tasks), and the
second aggregation adds the flags up with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT, APPROX = "exact", "approx"


def ndv(col: Column, method: str = EXACT, rsd: float = 0.05) -> Column:
    """Distinct non-NULL values: exact, or HyperLogLog++ with error ``rsd``."""
    if method == APPROX:
        return F.approx_count_distinct(col, rsd)
    if method == EXACT:
        return F.count_distinct(col)
    raise ValueError(f"unknown counting method {method!r}")


def _key_cols(keys: Sequence[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def distinct_id_counts(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    flags: Mapping[str, Column] | None = None,
    total_name: str | None = "search_sessions",
    method: str = EXACT,
    rsd: float = 0.05,
) -> DataFrame:
    """Per group of ``keys``: distinct non-NULL ``id_col`` values, overall and per flag.

    An id counts under a flag when any of its rows in the group meets the flag's
    condition. Groups whose rows all have a NULL id still appear, with 0.
    """
    flags = dict(flags or {})
    idc = F.col(id_col)
    if method == APPROX:
        aggs = []
        if total_name:
            aggs.append(F.approx_count_distinct(idc, rsd).alias(total_name))
        aggs += [F.approx_count_distinct(F.when(cond, idc), rsd).alias(n) for n, cond in flags.items()]
        return df.groupBy(*keys).agg(*aggs)
    per_id = df.groupBy(*keys, id_col).agg(
        *[F.max(F.when(cond, 1).otherwise(0)).alias(n) for n, cond in flags.items()],
    ) if flags else df.select(*keys, id_col).distinct()
    aggs = []
    if total_name:
        aggs.append(F.count(idc).alias(total_name))
    aggs += [F.coalesce(F.sum(F.when(idc.isNotNull(), F.col(n))), F.lit(0)).cast("long").alias(n) for n in flags]
    return per_id.groupBy(*keys).agg(*aggs)


def distinct_count(df: DataFrame, keys: Sequence[str], value: Column, name: str) -> DataFrame:
    """Per group: number of distinct non-NULL values, via one dedup shuffle."""
    vals = df.select(*keys, value.alias("_v")).where(F.col("_v").isNotNull()).distinct()
    return vals.groupBy(*keys).agg(F.count("*").alias(name))


def combine_on_keys(keys: Sequence[str], frames: Sequence[DataFrame], merge: Mapping[str, Column]) -> DataFrame:
    """Merge per-group partial results that share ``keys`` (NULL keys included).

    A union followed by one aggregation replaces a chain of null-safe outer
    joins: each measure is present in one input and missing (NULL) in the rest.
    """
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return union.groupBy(*keys).agg(*[expr.alias(name) for name, expr in merge.items()])


def summed(name: str, default: int | None = 0) -> Column:
    total = F.sum(F.col(name))
    return (F.coalesce(total, F.lit(default)) if default is not None else total).cast("long")
