"""Left joins whose left key is often NULL, without piling those rows into one task.

A shuffle sends every row with a NULL join key to the same partition, although
such rows can never match. ``spread_null_key`` replaces a NULL key by a
deterministic per-row hash text, so those rows spread over all partitions,
and ``left_join_spread`` keeps them unmatched by also requiring the real key
to be non-NULL. The result is exactly that of the plain left join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_null_key(key: Column, spread_by: Sequence[str]) -> Column:
    return F.coalesce(key.cast("string"), F.concat(F.lit("\u0000"), F.xxhash64(*spread_by).cast("string")))


def left_join_spread(left: DataFrame, right: DataFrame, left_key: Column, right_key: str,
                     spread_by: Sequence[str], how: str = "left") -> DataFrame:
    """``left`` joined to ``right`` on ``left_key == right[right_key]`` (``how`` left or left_anti)."""
    keyed = left.withColumn("_join_key", spread_null_key(left_key, spread_by)).withColumn(
        "_has_key", left_key.isNotNull())
    cond = (F.col("_join_key") == right[right_key]) & F.col("_has_key")
    return keyed.join(right, cond, how).drop("_join_key", "_has_key")
