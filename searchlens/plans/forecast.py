"""Expected search sessions of the coming days."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.columns import event_day

# Whole weeks, so that each weekday weighs the same.
LEVEL_DAYS = 42
DAYS_AHEAD = 14


def search_demand_forecast(base: DataFrame, first_day: date, last_day: date, ahead: int = DAYS_AHEAD) -> DataFrame:
    """Forecast daily search sessions per submarket for ``ahead`` days after ``last_day``.

    A forecast is the submarket's mean over the last six weeks (fewer, if
    ``first_day`` is later) times how busy that weekday is in all submarkets
    together: single ones have too few searches to tell their weekdays apart.
    Submarkets seen since ``first_day`` but not in those weeks are forecast as 0.
    """
    weeks = max(1, min(LEVEL_DAYS, (last_day - first_day).days + 1) // 7)
    start = last_day - timedelta(days=7 * weeks - 1)
    day = event_day(F.col("search_event_start_timestamp"))
    rows = base.select("submarket_name", "search_id", day.alias("day")).where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    daily = rows.distinct().groupBy("submarket_name", "day").agg(F.count("search_id").alias("sessions"))
    recent = F.when(F.col("day") >= F.lit(start), F.col("sessions")).otherwise(0)
    weekday = F.weekday("day")
    # One row per submarket and weekday from here on.
    sums = daily.groupBy("submarket_name", weekday.alias("weekday")).agg(F.sum(recent).alias("sessions"))
    levels = sums.groupBy("submarket_name").agg((F.sum("sessions") / (7 * weeks)).alias("level"))
    busy = sums.groupBy().pivot("weekday", list(range(7))).agg(F.sum("sessions"))
    share = F.array(*(F.coalesce(F.col(f"`{i}`"), F.lit(0)) for i in range(7)))
    total = F.aggregate(share, F.lit(0).cast("long"), lambda a, x: a + x)
    factors = busy.select(F.transform(share, lambda x: F.when(total > 0, 7 * x / total).otherwise(0.0)).alias("factors"))
    days = F.explode(F.sequence(F.lit(last_day + timedelta(days=1)), F.lit(last_day + timedelta(days=ahead))))
    return levels.join(F.broadcast(factors)).select("submarket_name", "level", "factors", days.alias("dte")).select(
        "submarket_name", "dte", (F.col("level") * F.get("factors", F.weekday("dte"))).alias("forecast_sessions"))
