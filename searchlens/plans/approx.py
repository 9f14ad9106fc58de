"""Approximate distinct counts, quantiles and heavy hitters.

Distinct devices use HyperLogLog sketches (``hll_sketch_agg``): daily
sketches merge into weekly ones with ``hll_union_agg`` without rescanning the
log, which plain distinct counts cannot do.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.config import DEFAULT, SearchConfig
from searchlens.functions.columns import event_day, week_start

LG_K = 12  # HLL sketch size 2^12: relative standard error about 1.6%.


def distinct_searchers_daily_approx(base: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    return base.groupBy(event_day(F.col("search_event_start_timestamp")).alias("dte")).agg(
        F.count("*").alias("searches"),
        F.approx_count_distinct("device_id", cfg.rsd).alias("searching_devices"))


def daily_term_reach_sketches(base: DataFrame) -> DataFrame:
    """Per day and term: row count and a device HLL sketch, mergeable into any coarser period."""
    return base.groupBy(event_day(F.col("search_event_start_timestamp")).alias("dte"), "search_term").agg(
        F.count("*").alias("searches"), F.hll_sketch_agg("device_id", LG_K).alias("devices_sketch"))


def weekly_term_reach_approx(base: DataFrame) -> DataFrame:
    daily = daily_term_reach_sketches(base)
    weekly = daily.groupBy(week_start(F.col("dte")).alias("week_start"), "search_term").agg(
        F.sum("searches").cast("long").alias("searches"),
        F.hll_union_agg("devices_sketch").alias("_sketch"))
    return weekly.select("week_start", "search_term", "searches",
                         F.hll_sketch_estimate("_sketch").cast("long").alias("reach"))


def weekly_visitors_approx(visitors: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    days = (visitors.where(F.col("event_date") >= F.lit(cfg.cutover))
            .select("event_date", "platform", "device_id").distinct())
    daily = days.groupBy("event_date", "platform").agg(
        F.count("*").alias("_pairs"), F.hll_sketch_agg("device_id", LG_K).alias("_sketch"))
    weekly = daily.groupBy(week_start(F.col("event_date")).alias("week_start"), "platform").agg(
        F.sum("_pairs").cast("long").alias("visit_days"), F.hll_union_agg("_sketch").alias("_u"))
    return weekly.select("week_start", "platform", "visit_days",
                         F.hll_sketch_estimate("_u").cast("long").alias("devices"))


def result_count_quantiles_approx(base: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = base.where(F.col("num_store_results").isNotNull())
    q = F.percentile_approx("num_store_results", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("search_type").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "search_type", "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_terms_approx(base: DataFrame, report_share: float = 0.01, error_share: float = 0.001) -> DataFrame:
    """Terms above ``report_share`` of the rows, with counts overestimated by at most ``error_share`` of the rows."""
    # The sketch errs by at most 3.5 / tracked of the rows. No more terms than ``most`` can be estimated above the share.
    most = ceil(1 / max(report_share - error_share, error_share))
    tracked = max(ceil(3.5 / error_share), most)
    terms = base.where(F.col("search_term").isNotNull())
    found = terms.agg(F.expr(f"approx_top_k(search_term, {most}, {tracked})").alias("top"), F.count("*").alias("n"))
    return found.select("n", F.inline("top").alias("search_term", "estimated_rows")).where(
        F.col("estimated_rows") > F.col("n") * F.lit(report_share)).select("search_term", "estimated_rows")
