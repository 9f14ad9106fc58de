"""One line per day of the search team's headline numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.columns import event_day, is_flag_set, is_zero_result, safe_ratio
from searchlens.operators.items import ItemMeasures

KPIS = ItemMeasures(
    counts=("search_sessions", "searching_devices", "credited_orders", "ordering_devices"),
    flags={"clicked_sessions": "search_sessions", "converted_sessions": "search_sessions",
           "zero_result_sessions": "search_sessions"},
    rows=("searches",),
)

KPI_COLUMNS = (
    "dte", "searches", "search_sessions", "searching_devices", "clicked_sessions", "converted_sessions",
    "zero_result_sessions", "click_rate", "conversion_rate", "zero_result_rate", "credited_orders",
    "ordering_devices",
)


def daily_search_kpis(base: DataFrame, orders: DataFrame) -> DataFrame:
    """Searches, sessions, devices, funnel rates and credited orders per day.

    Search measures use the search's UTC date; credited orders use the
    checkout's local date, as the usage funnel does. The log and the checkouts
    are each read once and their items added up in one two-step aggregation.
    """
    searches = KPIS.explode(
        base.withColumn("dte", event_day(F.col("search_event_start_timestamp"))), ["dte"],
        {"searches": F.lit(1), "search_sessions": F.col("search_id"), "searching_devices": F.col("device_id")},
        {"clicked_sessions": is_flag_set(F.col("is_search_clicked")),
         "converted_sessions": is_flag_set(F.col("is_search_converted")),
         "zero_result_sessions": is_zero_result(F.col("num_store_results"))})
    checkouts = KPIS.explode(orders.withColumnRenamed("event_date", "dte"), ["dte"],
                             {"credited_orders": F.col("order_uuid"), "ordering_devices": F.col("device_id")})
    out = KPIS.measure([searches, checkouts], ["dte"])
    sessions = F.col("search_sessions")
    return out.withColumns({
        "click_rate": safe_ratio(F.col("clicked_sessions"), sessions),
        "conversion_rate": safe_ratio(F.col("converted_sessions"), sessions),
        "zero_result_rate": safe_ratio(F.col("zero_result_sessions"), sessions),
    }).select(*KPI_COLUMNS)


# Reference SQL (DuckDB) of the daily KPIs; needs the search base and attributed orders CTEs in front.
DAILY_SEARCH_KPIS_BODY = """SELECT d.dte, coalesce(s.searches, 0) AS searches, coalesce(s.search_sessions, 0) AS search_sessions,
  coalesce(s.searching_devices, 0) AS searching_devices, coalesce(s.clicked_sessions, 0) AS clicked_sessions,
  coalesce(s.converted_sessions, 0) AS converted_sessions, coalesce(s.zero_result_sessions, 0) AS zero_result_sessions,
  CASE WHEN s.search_sessions > 0 THEN s.clicked_sessions / s.search_sessions END AS click_rate,
  CASE WHEN s.search_sessions > 0 THEN s.converted_sessions / s.search_sessions END AS conversion_rate,
  CASE WHEN s.search_sessions > 0 THEN s.zero_result_sessions / s.search_sessions END AS zero_result_rate,
  coalesce(o.credited_orders, 0) AS credited_orders, coalesce(o.ordering_devices, 0) AS ordering_devices
FROM (SELECT CAST(search_event_start_timestamp AS DATE) AS dte FROM search_base
      UNION SELECT event_date FROM attributed_orders) d
LEFT JOIN (SELECT CAST(search_event_start_timestamp AS DATE) AS dte, count(*) AS searches,
             count(DISTINCT search_id) AS search_sessions, count(DISTINCT device_id) AS searching_devices,
             count(DISTINCT CASE WHEN is_search_clicked = 1 THEN search_id END) AS clicked_sessions,
             count(DISTINCT CASE WHEN is_search_converted = 1 THEN search_id END) AS converted_sessions,
             count(DISTINCT CASE WHEN coalesce(num_store_results, 0) = 0 THEN search_id END) AS zero_result_sessions
           FROM search_base GROUP BY 1) s ON s.dte = d.dte
LEFT JOIN (SELECT event_date AS dte, count(DISTINCT order_uuid) AS credited_orders,
             count(DISTINCT device_id) AS ordering_devices FROM attributed_orders GROUP BY 1) o ON o.dte = d.dte"""
