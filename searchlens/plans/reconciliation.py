"""Why the usage table and the term dashboard add up to different numbers of search sessions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.config import DEFAULT, SearchConfig
from searchlens.functions.columns import event_day


def dashboard_reconciliation_daily(
    base: DataFrame, visitors: DataFrame, usage_live: DataFrame, usage_archive: DataFrame, dashboard_live: DataFrame,
    dashboard_archive: DataFrame, cfg: SearchConfig = DEFAULT,
) -> DataFrame:
    """Per day: the true number of search sessions and what each table misses, repeats or takes from its archive.

    The usage table misses sessions of devices without a visit that day. Both
    tables count a session once for each of their rows that it falls into.
    """
    day = event_day(F.col("search_event_start_timestamp"))
    ids = base.where(F.col("search_id").isNotNull()).select(day.alias("dte"), "device_id", "search_id").distinct()
    visits = visitors.select(F.col("event_date").alias("dte"), "device_id", F.lit(True).alias("visited")).distinct()
    seen = ids.join(visits, ["dte", "device_id"], "left").groupBy("dte", "search_id").agg(F.max("visited").alias("visited"))
    sessions = seen.groupBy("dte").agg(F.count("*").alias("search_sessions"), F.count_if(F.col("visited").isNull()).alias("usage_unvisited"))

    tables = {"usage_live": usage_live, "usage_archived": usage_archive, "dashboard_live": dashboard_live, "dashboard_archived": dashboard_archive}
    sums = [df.groupBy("dte").agg(F.sum("search_sessions").alias(name)) for name, df in tables.items()]
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*sums, sessions]).where(F.col("dte") >= F.lit(cfg.cutover))
    c = F.col
    return parts.groupBy("dte").agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in parts.columns if name != "dte")).select(
        "dte", "search_sessions", (c("usage_live") + c("usage_archived")).alias("usage_total"), "usage_unvisited",
        (c("usage_live") - c("search_sessions") + c("usage_unvisited")).alias("usage_repeated"), "usage_archived",
        (c("dashboard_live") + c("dashboard_archived")).alias("dashboard_total"),
        (c("dashboard_live") - c("search_sessions")).alias("dashboard_repeated"), "dashboard_archived")
