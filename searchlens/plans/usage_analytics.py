"""Analytics over visitors and the usage table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.config import DEFAULT, SearchConfig
from searchlens.functions.columns import event_day, month_start, safe_ratio, week_start
from searchlens.plans.usage import append_usage_archive, usage_live
from searchlens.sources.schemas import USAGE_KEYS

KEYS = list(USAGE_KEYS)


def _visitor_device_days(visitors: DataFrame, keys: list[str], cfg: SearchConfig) -> DataFrame:
    return (visitors.where(F.col("event_date") >= F.lit(cfg.cutover))
            .select(F.col("event_date").alias("dte"), "device_id", *keys).distinct())


def _search_days(base: DataFrame) -> DataFrame:
    return base.where(F.col("device_id").isNotNull()).select(
        "device_id", event_day(F.col("search_event_start_timestamp")).alias("dte")).distinct()


def usage_ratios_daily(visitors: DataFrame, base: DataFrame, orders: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    vd = _visitor_device_days(visitors, ["platform"], cfg)
    searched = _search_days(base).withColumn("_s", F.lit(1))
    ordered = orders.where(F.col("device_id").isNotNull()).select(
        "device_id", F.col("event_date").alias("dte")).distinct().withColumn("_o", F.lit(1))
    j = vd.join(searched, ["device_id", "dte"], "left").join(ordered, ["device_id", "dte"], "left")
    g = j.groupBy("dte", "platform").agg(
        F.count("*").alias("visit_days"), F.count("_s").alias("searching_visit_days"),
        F.count("_o").alias("ordering_visit_days"))
    return g.select("dte", "platform", "visit_days", "searching_visit_days", "ordering_visit_days",
                    safe_ratio(F.col("searching_visit_days"), F.col("visit_days")).alias("search_adoption"),
                    safe_ratio(F.col("ordering_visit_days"), F.col("visit_days")).alias("order_rate"))


def district_search_penetration(visitors: DataFrame, base: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    vd = _visitor_device_days(visitors, ["district_name"], cfg)
    j = vd.join(_search_days(base).withColumn("_s", F.lit(1)), ["device_id", "dte"], "left")
    g = j.groupBy("district_name").agg(F.count("*").alias("visit_days"), F.count("_s").alias("searching_visit_days"))
    return g.withColumn("penetration", safe_ratio(F.col("searching_visit_days"), F.col("visit_days")))


def _sum_or_null(c: str):
    return F.sum(F.col(c)).cast("long").alias(c)


def usage_monthly_rollup(usage: DataFrame) -> DataFrame:
    g = usage.groupBy(month_start(F.col("dte")).alias("month"), "region_name", "platform").agg(
        *[_sum_or_null(c) for c in ("daily_visits", "visit_w_search_session", "search_sessions",
                                    "daily_search_order_devices")])
    return g.withColumn("search_adoption", safe_ratio(F.col("visit_w_search_session"), F.col("daily_visits")))


def usage_anomaly_flags(usage: DataFrame, lookback_days: int = 28, min_history: int = 14,
                        z_cut: float = 3.0) -> DataFrame:
    """Days whose search sessions per platform deviate from the preceding four weeks.

    The series has one value per platform and day, so each platform's window
    holds at most one row per calendar day.
    """
    daily = usage.groupBy("platform", "dte").agg(F.sum("search_sessions").cast("long").alias("search_sessions")).where(
        F.col("search_sessions").isNotNull())
    day_no = F.datediff(F.col("dte"), F.lit("1970-01-01"))
    w = Window.partitionBy("platform").orderBy(day_no).rangeBetween(-lookback_days, -1)
    x = F.col("search_sessions").cast("double")
    stats = daily.select(
        "platform", "dte", "search_sessions",
        F.count(x).over(w).alias("_n"), F.avg(x).over(w).alias("_mean"), F.stddev_pop(x).over(w).alias("_sd"))
    enough = F.col("_n") >= min_history
    mean = F.when(enough, F.col("_mean"))
    sd = F.when(enough, F.col("_sd"))
    z = F.when(enough & (F.col("_sd") != 0), (x - F.col("_mean")) / F.col("_sd"))
    return stats.select("platform", "dte", "search_sessions", mean.alias("mean"), sd.alias("sd"), z.alias("z"),
                        F.coalesce(F.abs(z) > z_cut, F.lit(False)).alias("flagged"))


def archive_overlap(live: DataFrame, archive: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Archive rows inside the live range, and those whose keys equal a live row's."""
    rows = archive.where(F.col("dte") >= F.lit(cfg.cutover))
    live_keys = live.select(*[F.col(k).alias(f"_l_{k}") for k in KEYS]).distinct().withColumn("_hit", F.lit(1))
    cond = [F.col(k).eqNullSafe(F.col(f"_l_{k}")) for k in KEYS]
    j = rows.join(live_keys, cond, "left")
    return j.groupBy("dte").agg(F.count("*").alias("archive_rows"), F.count("_hit").alias("overlapping_rows"))


def latest_visit_day(visitors: DataFrame):
    return visitors.agg(F.max("event_date")).first()[0]


def usage_for_days(visitors: DataFrame, base: DataFrame, orders: DataFrame, archive: DataFrame, lo, hi,
                   cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Live usage rows of ``lo``..``hi`` plus the archive rows of those days.

    Every join of the funnel is within one day, so restricting each input to
    the days gives exactly those days' live rows; the filters reach the scans.
    """
    v = visitors.where(F.col("event_date").between(lo, hi))
    b = base.where(event_day(F.col("search_event_start_timestamp")).between(lo, hi))
    o = orders.where(F.col("event_date").between(lo, hi))
    live = usage_live(v, b, o, cfg)
    return append_usage_archive(live, archive.where(F.col("dte").between(lo, hi)))


def refresh_window(visitors: DataFrame, days: int = 3):
    last = latest_visit_day(visitors)
    return last - timedelta(days=days), last


def dashboard_weekly_rollup(dashboard: DataFrame) -> DataFrame:
    return dashboard.groupBy(week_start(F.col("dte")).alias("week_start"), "search_term", "volume_bucket").agg(
        *[_sum_or_null(c) for c in ("search_sessions", "search_clicked_sessions", "search_converted_sessions",
                                    "search_null_sessions")])


__all__ = [
    "usage_ratios_daily", "district_search_penetration", "usage_monthly_rollup", "usage_anomaly_flags",
    "archive_overlap", "usage_for_days", "refresh_window", "dashboard_weekly_rollup",
]


# Reference SQL (DuckDB) of the usage analytics; bodies need the search base,
# attributed orders and (where named) usage CTEs in front of them.
_SEARCH_DAYS = """(SELECT DISTINCT device_id, CAST(search_event_start_timestamp AS DATE) AS dte FROM search_base
  WHERE device_id IS NOT NULL)"""

USAGE_RATIOS_DAILY_BODY = f"""SELECT v.dte, v.platform, count(*) AS visit_days, count(s.device_id) AS searching_visit_days,
  count(o.device_id) AS ordering_visit_days, count(s.device_id) / count(*) AS search_adoption,
  count(o.device_id) / count(*) AS order_rate
FROM (SELECT DISTINCT event_date AS dte, platform, device_id FROM visitors WHERE event_date >= DATE '2023-11-01') v
LEFT JOIN {_SEARCH_DAYS} s ON s.device_id = v.device_id AND s.dte = v.dte
LEFT JOIN (SELECT DISTINCT device_id, event_date AS dte FROM attributed_orders WHERE device_id IS NOT NULL) o
  ON o.device_id = v.device_id AND o.dte = v.dte
GROUP BY ALL"""

DISTRICT_SEARCH_PENETRATION_BODY = f"""SELECT v.district_name, count(*) AS visit_days, count(s.device_id) AS searching_visit_days,
  count(s.device_id) / count(*) AS penetration
FROM (SELECT DISTINCT event_date AS dte, district_name, device_id FROM visitors WHERE event_date >= DATE '2023-11-01') v
LEFT JOIN {_SEARCH_DAYS} s ON s.device_id = v.device_id AND s.dte = v.dte
GROUP BY ALL"""

USAGE_MONTHLY_ROLLUP_BODY = """SELECT CAST(date_trunc('month', dte) AS DATE) AS month, region_name, platform,
  CAST(sum(daily_visits) AS BIGINT) AS daily_visits, CAST(sum(visit_w_search_session) AS BIGINT) AS visit_w_search_session,
  CAST(sum(search_sessions) AS BIGINT) AS search_sessions,
  CAST(sum(daily_search_order_devices) AS BIGINT) AS daily_search_order_devices,
  CASE WHEN sum(daily_visits) <> 0 THEN sum(visit_w_search_session) / sum(daily_visits) END AS search_adoption
FROM usage GROUP BY ALL"""

USAGE_ANOMALY_FLAGS_BODY = """SELECT platform, dte, x AS search_sessions,
  CASE WHEN n >= 14 THEN m END AS mean, CASE WHEN n >= 14 THEN sd END AS sd,
  CASE WHEN n >= 14 AND sd <> 0 THEN (x - m) / sd END AS z,
  coalesce(n >= 14 AND sd <> 0 AND abs((x - m) / sd) > 3, false) AS flagged
FROM (SELECT platform, dte, x,
        count(x) OVER w AS n, avg(x) OVER w AS m, stddev_pop(x) OVER w AS sd
      FROM (SELECT platform, dte, CAST(sum(search_sessions) AS BIGINT) AS x FROM usage GROUP BY ALL HAVING x IS NOT NULL)
      WINDOW w AS (PARTITION BY platform ORDER BY dte RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))"""

ARCHIVE_OVERLAP_BODY = """SELECT a.dte, count(*) AS archive_rows,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM usage_live l WHERE l.dte = a.dte
    AND l.platform IS NOT DISTINCT FROM a.platform AND l.district_name IS NOT DISTINCT FROM a.district_name
    AND l.submarket_name IS NOT DISTINCT FROM a.submarket_name AND l.region_name IS NOT DISTINCT FROM a.region_name))
    AS overlapping_rows
FROM usage_archive a WHERE a.dte >= DATE '2023-11-01' GROUP BY 1"""

DASHBOARD_WEEKLY_ROLLUP_BODY = """SELECT CAST(date_trunc('week', dte) AS DATE) AS week_start, search_term, volume_bucket,
  CAST(sum(search_sessions) AS BIGINT) AS search_sessions, CAST(sum(search_clicked_sessions) AS BIGINT) AS search_clicked_sessions,
  CAST(sum(search_converted_sessions) AS BIGINT) AS search_converted_sessions,
  CAST(sum(search_null_sessions) AS BIGINT) AS search_null_sessions
FROM dashboard GROUP BY ALL"""
