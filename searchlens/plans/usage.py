"""Daily search usage funnel over all visitors.

Every visitor row matches all of its device's searches and, independently,
all of its device's credited checkouts on the same day; a device with m
searches and n checkouts would become m x n joined rows. Every measure is a
distinct count or a sum of distinct values, so searches and checkouts are
stacked rather than joined to each other, which gives the same answer
without the product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.config import DEFAULT, SearchConfig
from searchlens.functions.columns import STORE_SEARCH, composite_key, event_day, is_flag_set, is_zero_result
from searchlens.operators.items import ItemMeasures
from searchlens.plans.search_base import filter_since
from searchlens.sources.schemas import USAGE_KEYS, USAGE_MEASURES

KEYS = list(USAGE_KEYS)

MEASURES = ItemMeasures(
    counts=("daily_visits", "visit_w_search_session", "search_sessions", "daily_search_order_devices",
            "nv_search_traffic"),
    sums=("first_clicked_position_sum", "first_converted_position_sum"),
    flags={"search_clicked_sessions": "search_sessions", "search_converted_sessions": "search_sessions",
           "search_null_sessions": "search_sessions"},
    primary="daily_visits",
)
# Measures that the approximate mode estimates with HyperLogLog; the rest stay exact.
APPROX_MEASURES = ("daily_visits", "visit_w_search_session", "search_sessions")


def visitor_days(visitors: DataFrame, cfg: SearchConfig = DEFAULT, distinct: bool = True) -> DataFrame:
    """(Group keys, device, day) of visitors since the cutover, deduplicated unless ``distinct`` is False."""
    days = (filter_since(visitors, "event_date", cfg.cutover)
            .select(F.col("event_date").alias("dte"), "platform", "district_name", "submarket_name",
                    "region_name", "device_id"))
    return days.distinct() if distinct else days


def search_rows(base: DataFrame, *more: Column) -> DataFrame:
    """Search base columns the funnel reads, keyed by device and search day, and ``more``."""
    return base.select(
        "device_id",
        event_day(F.col("search_event_start_timestamp")).alias("dte"),
        "search_id",
        "is_search_clicked", "is_search_converted",
        "first_clicked_position", "first_converted_position",
        ((F.col("search_type") == F.lit(STORE_SEARCH)) & is_zero_result(F.col("num_store_results"))).alias("_store_null"),
        *more,
    )


def activity_rows(base: DataFrame, orders: DataFrame, timed: bool = False) -> DataFrame:
    """Searches and credited checkouts stacked into one table keyed by device and day; ``timed`` adds their time as ``_at``."""
    searches = search_rows(base, *[F.col("search_event_start_timestamp").alias("_at")] * timed).where(
        F.col("device_id").isNotNull()).withColumn("_search", F.lit(True))
    checkouts = orders.where(F.col("device_id").isNotNull()).select(
        "device_id", F.col("event_date").alias("dte"),
        composite_key(F.col("conversion_event_session_id"), F.col("device_id"),
                      F.col("new_vertical_store_id")).alias("_nv"),
        F.lit(True).alias("_order"), *[F.col("conversion_event_time").alias("_at")] * timed)
    return searches.unionByName(checkouts, allowMissingColumns=True)


def usage_from_activity(vd: DataFrame, activity: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Usage measures of visitor days (``visitor_days``) and their activity (``activity_rows``)."""
    # Inner join: adaptive execution can split a hot device-day on either side.
    return usage_from_matches(vd, activity.join(vd, ["device_id", "dte"], "inner"), cfg)


def usage_from_matches(vd: DataFrame, matched: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Usage measures of visitor days and the activity rows ``matched`` with them."""
    day_key = composite_key(F.col("device_id"), F.col("dte"))
    clicked = is_flag_set(F.col("is_search_clicked"))
    converted = is_flag_set(F.col("is_search_converted"))
    search = F.coalesce(F.col("_search"), F.lit(False))
    order = F.coalesce(F.col("_order"), F.lit(False))
    activity_items = MEASURES.explode(matched, KEYS, {
        "search_sessions": F.when(search, F.col("search_id")),
        "visit_w_search_session": F.when(search, day_key),
        "daily_search_order_devices": F.when(order, day_key),
        "nv_search_traffic": F.when(order, F.col("_nv")),
        "first_clicked_position_sum": F.when(search & clicked, F.col("first_clicked_position")),
        "first_converted_position_sum": F.when(search & converted, F.col("first_converted_position")),
    }, {
        "search_clicked_sessions": clicked,
        "search_converted_sessions": converted,
        "search_null_sessions": F.col("_store_null"),
    })
    visit_items = MEASURES.explode(vd, KEYS, {"daily_visits": day_key})
    out = MEASURES.measure([activity_items, visit_items], KEYS, cfg.method, cfg.rsd, APPROX_MEASURES)
    return out.select(*KEYS, *USAGE_MEASURES)


def usage_live(
    visitors: DataFrame,
    base: DataFrame,
    orders: DataFrame,
    cfg: SearchConfig = DEFAULT,
) -> DataFrame:
    """Live usage rows: one per group of the five visitor keys, NULL keys included.

    Searches and checkouts are stacked into one activity table keyed by device
    and day, joined once to the visitor days, and all ten measures come out of
    one two-step aggregation of distinct items.
    """
    return usage_from_activity(visitor_days(visitors, cfg), activity_rows(base, orders), cfg)


def append_usage_archive(live: DataFrame, archive: DataFrame) -> DataFrame:
    """Append every archived row unchanged: no date filter, no dedup."""
    return live.unionByName(archive.select(*live.columns))


def usage_rate(
    visitors: DataFrame,
    base: DataFrame,
    orders: DataFrame,
    archive: DataFrame,
    cfg: SearchConfig = DEFAULT,
) -> DataFrame:
    return append_usage_archive(usage_live(visitors, base, orders, cfg), archive)
