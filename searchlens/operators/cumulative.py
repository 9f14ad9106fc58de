"""Running totals by volume and the head / torso / tail / long-tail buckets."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.columns import at_most_share

BUCKET_LABELS = ("head", "torso", "tail", "long tail")


def volume_histogram(df: DataFrame, count_col: str, cum_col: str) -> DataFrame:
    """One row per distinct count, with the running total of all counts >= it.

    A window ordered by count with no partition would send every term to a
    single task. Under the standard RANGE frame the running total depends only
    on the count itself, so it is computed on the histogram of counts. With
    total volume T there are at most sqrt(2T) distinct counts (1 + 2 + ... + k
    <= T), about 141,000 rows for ten billion sessions, which bounds what the
    single window task and the broadcast back carry.
    """
    hist = df.groupBy(count_col).agg(F.count("*").alias("_terms"))
    frame = Window.orderBy(F.col(count_col).desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return (hist
            .withColumn(cum_col, F.sum(F.col(count_col) * F.col("_terms")).over(frame).cast("long"))
            .withColumn("_total", F.max(cum_col).over(everything))
            .drop("_terms"))


def bucket_label(cum_col: str, total_col: str, cuts: Sequence[Decimal]) -> F.Column:
    """Label by cumulative share with inclusive upper bounds, in exact arithmetic."""
    cum, total = F.col(cum_col), F.col(total_col)
    head, torso, tail = cuts
    return (F.when(at_most_share(cum, total, head), F.lit(BUCKET_LABELS[0]))
            .when(at_most_share(cum, total, torso), F.lit(BUCKET_LABELS[1]))
            .when(at_most_share(cum, total, tail), F.lit(BUCKET_LABELS[2]))
            .otherwise(F.lit(BUCKET_LABELS[3])))


def with_cumulative_volume(
    df: DataFrame,
    count_col: str = "search_sessions",
    cum_col: str = "volume_cum_sum",
    bucket_col: str | None = None,
    cuts: Sequence[Decimal] | None = None,
) -> DataFrame:
    """Add the running total (ties share one value) and optionally the bucket label."""
    hist = volume_histogram(df, count_col, cum_col)
    if bucket_col:
        hist = hist.withColumn(bucket_col, bucket_label(cum_col, "_total", cuts))
    # The histogram's size is bounded by sqrt(2T) rows (see volume_histogram).
    return df.join(F.broadcast(hist.drop("_total")), count_col, "left")
