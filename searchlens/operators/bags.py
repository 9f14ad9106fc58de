"""Comparing tables as bags of rows, without sorting or joining them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bag_checksum(df: DataFrame) -> tuple[int, Decimal, Decimal]:
    """Number of rows and sums of two hashes over them; equal for equal bags, whatever the order of their rows.

    Columns are compared by place and as text.
    """
    # A missing value gets a text of its own, as the hash would skip it.
    values = [F.coalesce(F.concat(F.lit("="), F.col(f"`{c}`").cast("string")), F.lit("")) for c in df.columns]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")) for seed in (1, 2)]
    rows, one, other = df.agg(F.count("*"), *sums).first()
    return rows, one or Decimal(0), other or Decimal(0)
