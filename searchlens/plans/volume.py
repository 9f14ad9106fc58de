"""Term volume, cumulative share and volume buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.config import DEFAULT, SearchConfig
from searchlens.functions.columns import event_day
from searchlens.operators.counting import ndv
from searchlens.operators.cumulative import with_cumulative_volume


def term_sessions(base: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Distinct search ids per normalized term; NULL terms form one row."""
    return base.groupBy("search_term").agg(
        ndv(F.col("search_id"), cfg.method, cfg.rsd).cast("long").alias("search_sessions"))


def term_volume(base: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Sessions per term with the running total from the largest term down."""
    vol = with_cumulative_volume(term_sessions(base, cfg))
    return vol.select("search_term", "search_sessions", "volume_cum_sum")


def volume_buckets(base: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Label each term head, torso, tail or long tail by cumulative share.

    Bounds are inclusive and compared in exact integer arithmetic. A term's own
    volume counts toward its share, so tied terms always share a bucket.
    """
    vol = with_cumulative_volume(term_sessions(base, cfg), bucket_col="volume_bucket", cuts=cfg.bucket_cuts)
    return vol.select("search_term", "search_sessions", "volume_cum_sum", "volume_bucket")


def bucket_migration(base: DataFrame, first: tuple, last: tuple, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Terms whose bucket differs between two date windows (absence is a NULL bucket)."""
    day = event_day(F.col("search_event_start_timestamp"))

    def window_buckets(lo, hi, suffix):
        rows = base.where(day.between(F.lit(lo), F.lit(hi)))
        b = volume_buckets(rows, cfg.exact())
        return b.select(
            F.col("search_term").alias(f"term_{suffix}"),
            F.col("volume_bucket").alias(f"bucket_{suffix}"),
            F.col("search_sessions").alias(f"sessions_{suffix}"),
        )

    a = window_buckets(*first, "first")
    b = window_buckets(*last, "last")
    both = a.join(b, F.col("term_first").eqNullSafe(F.col("term_last")), "full")
    out = both.select(
        F.coalesce(F.col("term_first"), F.col("term_last")).alias("search_term"),
        F.col("bucket_first"), F.col("bucket_last"),
        F.coalesce(F.col("sessions_first"), F.lit(0)).cast("long").alias("sessions_first"),
        F.coalesce(F.col("sessions_last"), F.lit(0)).cast("long").alias("sessions_last"),
    )
    return out.where(~F.col("bucket_first").eqNullSafe(F.col("bucket_last")))
