"""Top-N rows per group without sending a hot group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    n: int,
    rank_col: str = "rank",
    tiebreak_col: str | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """Rows ranked 1..n per group by ``order_cols`` (a total order), ranks without gaps.

    First each group is split into ``salt_buckets`` parts by a hash of
    ``tiebreak_col`` and the top n of each part kept; the top n of a group is
    always among its parts' top n, so the final ranking over at most
    ``salt_buckets * n`` candidates per group is exact.
    """
    parts = list(group_cols)
    if tiebreak_col and salt_buckets > 1:
        salted = df.withColumn("_part", F.pmod(F.hash(F.col(tiebreak_col)), F.lit(salt_buckets)))
        local = Window.partitionBy(*parts, "_part").orderBy(*order_cols)
        df = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= n).drop("_r", "_part")
    window = Window.partitionBy(*parts).orderBy(*order_cols) if parts else Window.orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order_cols: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Global top n: each task keeps its own top n before one small final sort."""
    return top_n_per_group(df.orderBy(*order_cols).limit(n), [], order_cols, n, rank_col)
