"""Data-quality audits of the raw inputs and the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.config import DEFAULT, SearchConfig
from searchlens.functions.columns import event_day
from searchlens.operators.counting import combine_on_keys, distinct_count, summed
from searchlens.plans.search_base import type_is_kept

def _day_of_search():
    return event_day(F.col("search_event_start_timestamp"))


def filter_drop_audit(search_events: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Raw rows per day by the first cleaning rule that drops them, or 'kept'."""
    t = F.col("search_type")
    reason = (F.when(_day_of_search() < F.lit(cfg.cutover), "before_cutover")
              .when(t.isNull(), "null_type")
              .when(~type_is_kept(t, cfg.excluded_type_patterns), "excluded_type")
              .when(~F.coalesce(F.col("experience") == F.lit(cfg.experience), F.lit(False)), "other_experience")
              .otherwise("kept"))
    return search_events.groupBy(_day_of_search().alias("dte"), reason.alias("reason")).agg(F.count("*").alias("rows"))


def duplicate_search_events(search_events: DataFrame) -> DataFrame:
    """Exactly repeated raw rows per day (all columns, NULL equal to NULL)."""
    copies = search_events.groupBy(*search_events.columns).agg(F.count("*").alias("_n"))
    return copies.groupBy(_day_of_search().alias("dte")).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count("*").alias("distinct_rows"),
    ).withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def search_date_mismatch(search_events: DataFrame) -> DataFrame:
    sd = F.col("search_date")
    return search_events.groupBy(_day_of_search().alias("dte")).agg(
        F.count("*").alias("rows"),
        F.count(F.when(sd.isNull(), 1)).alias("null_search_date"),
        F.count(F.when(sd.isNotNull() & (sd != _day_of_search()), 1)).alias("differing"),
        F.count(F.when(sd == F.date_sub(_day_of_search(), 1), 1)).alias("prior_day"),
    )


def district_match_audit(kept: DataFrame, districts: DataFrame) -> DataFrame:
    """How kept searches resolve to district names, per day; the parts sum to the rows."""
    d = districts.select("district_id", F.col("district_name"), F.lit(True).alias("_known"))
    rows = kept.select("district_id", "search_event_start_timestamp").join(d, "district_id", "left")
    return rows.groupBy(_day_of_search().alias("dte")).agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("district_id").isNull(), 1)).alias("null_district_id"),
        F.count(F.when(F.col("district_id").isNotNull() & F.col("_known").isNull(), 1)).alias("unknown_district_id"),
        F.count(F.when(F.col("_known") & F.col("district_name").isNull(), 1)).alias("null_name"),
        F.count(F.when(F.col("district_name").isNotNull(), 1)).alias("named"),
    )


def uncountable_searches_daily(kept: DataFrame) -> DataFrame:
    parts = [F.col("session_id"), F.col("search_term"), F.col("device_id")]
    return kept.groupBy(_day_of_search().alias("dte")).agg(
        F.count("*").alias("rows"),
        F.count(F.when(parts[0].isNull(), 1)).alias("null_session"),
        F.count(F.when(parts[1].isNull(), 1)).alias("null_term"),
        F.count(F.when(parts[2].isNull(), 1)).alias("null_device"),
        F.count(F.when(parts[0].isNull() | parts[1].isNull() | parts[2].isNull(), 1)).alias("null_search_id"),
    )


def visitor_quality(visitors: DataFrame) -> DataFrame:
    keys = ["event_date"]
    copies = visitors.groupBy(*visitors.columns).agg(F.count("*").alias("_n"))
    rows = copies.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.when(F.col("platform").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("null_platform"),
        F.sum(F.when(F.col("district_name").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("null_district"),
    )
    platforms = visitors.where(F.col("platform").isNotNull()).select("event_date", "device_id", "platform").distinct()
    multi = (platforms.groupBy("event_date", "device_id").agg(F.count("*").alias("_p"))
             .where(F.col("_p") >= 2).groupBy(*keys).agg(F.count("*").alias("multi_platform_devices")))
    devices = distinct_count(visitors, keys, F.col("device_id"), "devices")
    out = combine_on_keys(keys, [rows, multi, devices], {
        "rows": summed("rows"), "distinct_rows": summed("distinct_rows"), "devices": summed("devices"),
        "multi_platform_devices": summed("multi_platform_devices"),
        "null_platform": summed("null_platform"), "null_district": summed("null_district"),
    })
    return out


def vertical_store_line_conflicts(vertical_stores: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    line = F.col("business_line")
    return vertical_stores.groupBy("store_id").agg(
        F.count("*").alias("rows"),
        F.array_sort(F.collect_set(line)).alias("lines"),
        F.max(line.isNull()).alias("has_null_line"),
        F.coalesce(F.max(line.isin(*cfg.excluded_lines)), F.lit(False)).alias("excluded_line"),
    ).where(F.col("rows") >= 2)


# Reference SQL (DuckDB) of the audits, over the raw tables (``kept`` where named).
_DAY = "CAST(search_event_start_timestamp AS DATE)"

FILTER_DROP_AUDIT_SQL = f"""SELECT {_DAY} AS dte,
  CASE WHEN {_DAY} < DATE '2023-11-01' THEN 'before_cutover'
       WHEN search_type IS NULL THEN 'null_type'
       WHEN search_type LIKE '%store_sugg%' OR search_type LIKE '%bounced%' OR search_type LIKE '%addon%' THEN 'excluded_type'
       WHEN experience IS NULL OR experience <> 'main' THEN 'other_experience'
       ELSE 'kept' END AS reason,
  count(*) AS rows
FROM search_events GROUP BY ALL"""

DUPLICATE_SEARCH_EVENTS_SQL = f"""SELECT {_DAY} AS dte, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
  CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM (SELECT *, count(*) AS n FROM search_events GROUP BY ALL) GROUP BY 1"""

SEARCH_DATE_MISMATCH_SQL = f"""SELECT {_DAY} AS dte, count(*) AS rows,
  count(*) FILTER (WHERE search_date IS NULL) AS null_search_date,
  count(*) FILTER (WHERE search_date <> {_DAY}) AS differing,
  count(*) FILTER (WHERE search_date = {_DAY} - 1) AS prior_day
FROM search_events GROUP BY 1"""

DISTRICT_MATCH_AUDIT_BODY = f"""SELECT {_DAY} AS dte, count(*) AS rows,
  count(*) FILTER (WHERE k.district_id IS NULL) AS null_district_id,
  count(*) FILTER (WHERE k.district_id IS NOT NULL AND d.district_id IS NULL) AS unknown_district_id,
  count(*) FILTER (WHERE d.district_id IS NOT NULL AND d.district_name IS NULL) AS null_name,
  count(*) FILTER (WHERE d.district_name IS NOT NULL) AS named
FROM kept k LEFT JOIN districts d ON d.district_id = k.district_id GROUP BY 1"""

UNCOUNTABLE_SEARCHES_DAILY_BODY = f"""SELECT {_DAY} AS dte, count(*) AS rows,
  count(*) FILTER (WHERE session_id IS NULL) AS null_session,
  count(*) FILTER (WHERE search_term IS NULL) AS null_term,
  count(*) FILTER (WHERE device_id IS NULL) AS null_device,
  count(*) FILTER (WHERE session_id IS NULL OR search_term IS NULL OR device_id IS NULL) AS null_search_id
FROM kept GROUP BY 1"""

VISITOR_QUALITY_SQL = """WITH d AS (SELECT event_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM visitors) GROUP BY 1),
m AS (SELECT event_date, count(*) AS multi FROM (
        SELECT event_date, device_id FROM visitors WHERE platform IS NOT NULL GROUP BY 1, 2
        HAVING count(DISTINCT platform) >= 2) GROUP BY 1)
SELECT v.event_date, count(*) AS rows, any_value(d.distinct_rows) AS distinct_rows, count(DISTINCT v.device_id) AS devices,
  coalesce(any_value(m.multi), 0) AS multi_platform_devices,
  count(*) FILTER (WHERE v.platform IS NULL) AS null_platform,
  count(*) FILTER (WHERE v.district_name IS NULL) AS null_district
FROM visitors v JOIN d USING (event_date) LEFT JOIN m USING (event_date) GROUP BY v.event_date"""

VERTICAL_STORE_LINE_CONFLICTS_SQL = """SELECT store_id, count(*) AS rows,
  coalesce(list_sort(list(DISTINCT business_line) FILTER (WHERE business_line IS NOT NULL)), []::VARCHAR[]) AS lines,
  bool_or(business_line IS NULL) AS has_null_line,
  coalesce(bool_or(business_line IN ('Packages', 'Cannabis')), false) AS excluded_line
FROM vertical_stores GROUP BY 1 HAVING count(*) >= 2"""
