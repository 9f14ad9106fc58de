"""Distinct active devices per period at every level of geography.

A device that visits on two days, or in two districts, counts once in the week
and region that hold both, so these counts cannot be added up from daily rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.config import DEFAULT, SearchConfig
from searchlens.functions.columns import event_day, month_start, week_start
from searchlens.plans.usage import visitor_days

NAMES = ("region_name", "submarket_name", "district_name")
LEVELS = ("all", "region", "submarket", "district")


def device_days(visitors: DataFrame, base: DataFrame, orders: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Visits with whether their device searched and placed a credited order on that day."""
    searches = base.select("device_id", event_day(F.col("search_event_start_timestamp")).alias("dte"), F.lit(1).alias("searched"), F.lit(0).alias("ordered"))
    checkouts = orders.select("device_id", F.col("event_date").alias("dte"), F.lit(0).alias("searched"), F.lit(1).alias("ordered"))
    active = searches.union(checkouts).where(F.col("device_id").isNotNull()).groupBy("device_id", "dte").agg(
        F.max("searched").alias("searched"), F.max("ordered").alias("ordered"))
    visits = visitor_days(visitors, cfg, distinct=False).select("device_id", "dte", *NAMES).distinct()
    return visits.join(active, ["device_id", "dte"], "left").fillna(0, ["searched", "ordered"])


def active_devices_cube(visitors: DataFrame, base: DataFrame, orders: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Visiting, searching and ordering devices per day, week and month, in all and per region, submarket and district."""
    day = F.col("dte")
    periods = F.array(*(F.struct(F.lit(name).alias("period"), start.alias("period_start"))
                        for name, start in (("day", day), ("week", week_start(day)), ("month", month_start(day)))))
    spread = device_days(visitors, base, orders, cfg).select(F.explode(periods).alias("p"), "device_id", *NAMES, "searched", "ordered").select(
        "p.*", "device_id", *NAMES, "searched", "ordered")
    # Days fall together before rows are copied for the levels.
    own = ["period", "period_start", "device_id"]
    by_period = spread.groupBy(*own, *NAMES).agg(F.max("searched").alias("searched"), F.max("ordered").alias("ordered"))
    # One row per device in each group, keyed by device too, so that no group lands in one task.
    sets = [[F.col(c) for c in (*own, *NAMES[:depth])] for depth in range(len(LEVELS))]
    # A name that a level does not use sets a bit, so it is told apart from a missing name.
    unused = sum(F.grouping(name) for name in NAMES)
    per_device = by_period.groupingSets(sets, *own, *NAMES).agg(
        F.max("searched").alias("searched"), F.max("ordered").alias("ordered"), unused.alias("unused"))
    level = F.element_at(F.array(*map(F.lit, reversed(LEVELS))), F.col("unused").cast("int") + 1)
    return per_device.groupBy("period", "period_start", level.alias("level"), *NAMES).agg(
        F.count("*").alias("visiting_devices"), F.sum("searched").cast("long").alias("searching_devices"), F.sum("ordered").cast("long").alias("ordering_devices"))
