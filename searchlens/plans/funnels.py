"""Daily and whole-period search funnels over the cleaned search log.

Every funnel counts distinct non-NULL search ids; an id counts as clicked or
converted when any of its rows in the group has that flag set to 1, and as a
zero-result search when any row returned 0 or NULL results. Repeated rows
therefore change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.config import DEFAULT, SearchConfig
from searchlens.functions.columns import event_day, is_flag_set, is_zero_result, local_time, safe_ratio
from searchlens.operators.counting import distinct_id_counts
from searchlens.operators.items import ItemMeasures

def _clicked():
    return is_flag_set(F.col("is_search_clicked"))


def _converted():
    return is_flag_set(F.col("is_search_converted"))


def _zero():
    return is_zero_result(F.col("num_store_results"))


def with_day(base: DataFrame) -> DataFrame:
    return base.withColumn("dte", event_day(F.col("search_event_start_timestamp")))


def funnel(base: DataFrame, keys: Sequence[str], zero: bool = True) -> DataFrame:
    """search_sessions, clicked_sessions, converted_sessions (and zero_result_sessions) per group."""
    flags = {"clicked_sessions": _clicked(), "converted_sessions": _converted()}
    if zero:
        flags["zero_result_sessions"] = _zero()
    return distinct_id_counts(base, keys, "search_id", flags)


def term_funnel_daily(base: DataFrame) -> DataFrame:
    f = funnel(with_day(base), ["dte", "search_term"], zero=False)
    return f.select(
        "dte", "search_term", "search_sessions", "clicked_sessions", "converted_sessions",
        safe_ratio(F.col("clicked_sessions"), F.col("search_sessions")).alias("click_rate"),
        safe_ratio(F.col("converted_sessions"), F.col("search_sessions")).alias("conversion_rate"))


_EPOCH = "1970-01-01"

TOTALS = ItemMeasures(
    counts=("search_sessions", "searching_devices"),
    flags={"clicked_sessions": "search_sessions", "converted_sessions": "search_sessions",
           "zero_result_sessions": "search_sessions"},
    primary="search_sessions", mins=("first_date",), maxs=("last_date",))

COUNTRY = ItemMeasures(
    counts=("search_sessions", "searching_devices"),
    flags={"clicked_sessions": "search_sessions", "converted_sessions": "search_sessions",
           "zero_result_sessions": "search_sessions"},
    primary="search_sessions")

_FUNNEL_FLAGS = ("clicked_sessions", "converted_sessions", "zero_result_sessions")


def _funnel_conditions() -> dict:
    return {"clicked_sessions": _clicked(), "converted_sessions": _converted(), "zero_result_sessions": _zero()}


def term_funnel_totals(base: DataFrame) -> DataFrame:
    """Whole-period funnel, reach and first and last day per term, in one pass over the log."""
    rows = with_day(base)
    day_no = F.datediff(F.col("dte"), F.lit(_EPOCH))
    items = TOTALS.explode(rows, ["search_term"], {
        "search_sessions": F.col("search_id"), "searching_devices": F.col("device_id"),
        "first_date": day_no, "last_date": day_no,
    }, _funnel_conditions())
    out = TOTALS.measure(items, ["search_term"])
    return out.select("search_term", "search_sessions", *_FUNNEL_FLAGS, "searching_devices",
                      F.date_add(F.lit(_EPOCH).cast("date"), F.col("first_date").cast("int")).alias("first_date"),
                      F.date_add(F.lit(_EPOCH).cast("date"), F.col("last_date").cast("int")).alias("last_date"))


def country_funnel_daily(base: DataFrame) -> DataFrame:
    keys = ["dte", "country_name"]
    items = COUNTRY.explode(with_day(base), keys, {
        "search_sessions": F.col("search_id"), "searching_devices": F.col("device_id")}, _funnel_conditions())
    return COUNTRY.measure(items, keys).select(*keys, "search_sessions", *_FUNNEL_FLAGS, "searching_devices")


def district_funnel_daily(base: DataFrame) -> DataFrame:
    """Daily funnel and searching devices per district of the search (NULL a group), in one pass."""
    keys = ["dte", "district_name"]
    items = COUNTRY.explode(with_day(base), keys, {
        "search_sessions": F.col("search_id"), "searching_devices": F.col("device_id")}, _funnel_conditions())
    out = COUNTRY.measure(items, keys)
    return out.select(*keys, "search_sessions", *_FUNNEL_FLAGS, "searching_devices",
                      safe_ratio(F.col("zero_result_sessions"), F.col("search_sessions")).alias("zero_result_rate"))


def origin_mix_daily(base: DataFrame) -> DataFrame:
    f = distinct_id_counts(with_day(base), ["dte", "origin", "platform"], "search_id", {"clicked_sessions": _clicked()})
    return f.select("dte", "origin", "platform", "search_sessions", "clicked_sessions",
                    safe_ratio(F.col("clicked_sessions"), F.col("search_sessions")).alias("click_rate"))


def logged_out_share_daily(base: DataFrame) -> DataFrame:
    state = F.col("is_user_id_null")
    f = distinct_id_counts(with_day(base), ["dte", "platform"], "search_id", {
        "logged_out_sessions": F.coalesce(state, F.lit(False)),
        "logged_in_sessions": F.coalesce(~state, F.lit(False)),
        "unknown_sessions": state.isNull(),
    })
    return f.select("dte", "platform", "search_sessions", "logged_out_sessions", "logged_in_sessions",
                    "unknown_sessions",
                    safe_ratio(F.col("logged_out_sessions"), F.col("search_sessions")).alias("logged_out_share"))


def _share_of_total(per_group: DataFrame, totals: DataFrame, keys: Sequence[str], total_keys: Sequence[str],
                    part: str, total: str) -> DataFrame:
    """Attach a coarser group's total to each finer group (both aggregated, NULL keys matched)."""
    t = totals.select(*[F.col(k).alias(f"_t_{k}") for k in total_keys], total)
    cond = [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in total_keys]
    joined = per_group.join(t, cond, "left").drop(*[f"_t_{k}" for k in total_keys])
    return joined.withColumn("share", safe_ratio(F.col(part), F.col(total)))


def search_type_mix_daily(base: DataFrame) -> DataFrame:
    rows = with_day(base)
    per_type = distinct_id_counts(rows, ["dte", "search_type"], "search_id")
    per_day = distinct_id_counts(rows, ["dte"], "search_id", total_name="day_sessions")
    out = _share_of_total(per_type, per_day, ["dte", "search_type"], ["dte"], "search_sessions", "day_sessions")
    return out.select("dte", "search_type", "search_sessions", "day_sessions", "share")


def zero_result_rate_daily(base: DataFrame) -> DataFrame:
    f = distinct_id_counts(with_day(base), ["dte", "search_type"], "search_id", {"zero_result_sessions": _zero()})
    return f.select("dte", "search_type", "search_sessions", "zero_result_sessions",
                    safe_ratio(F.col("zero_result_sessions"), F.col("search_sessions")).alias("zero_result_rate"))


def search_hour_profile(base: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    rows = base.withColumn("local_hour", F.hour(local_time(F.col("search_event_start_timestamp"), cfg.local_zone)))
    per_hour = distinct_id_counts(rows, ["platform", "local_hour"], "search_id")
    per_platform = distinct_id_counts(rows, ["platform"], "search_id", total_name="_platform_sessions")
    out = _share_of_total(per_hour, per_platform, ["platform", "local_hour"], ["platform"],
                          "search_sessions", "_platform_sessions")
    return out.select("platform", F.col("local_hour").cast("int").alias("local_hour"), "search_sessions", "share")


def funnel_by_bucket_daily(base: DataFrame, buckets: DataFrame) -> DataFrame:
    b = buckets.select(F.col("search_term").alias("_bt"), "volume_bucket")
    rows = with_day(base).join(b, F.col("search_term") == F.col("_bt"), "left").drop("_bt")
    return funnel(rows, ["dte", "volume_bucket"])


# Reference SQL (DuckDB) of the funnels; each needs the search base CTE in front.
def _duck_funnel(keys: str, extra: str = "") -> str:
    return f"""SELECT {keys},
  count(DISTINCT search_id) AS search_sessions,
  count(DISTINCT CASE WHEN is_search_clicked = 1 THEN search_id END) AS clicked_sessions,
  count(DISTINCT CASE WHEN is_search_converted = 1 THEN search_id END) AS converted_sessions{extra}"""


_ZERO_SQL = ",\n  count(DISTINCT CASE WHEN coalesce(num_store_results, 0) = 0 THEN search_id END) AS zero_result_sessions"
_DAY = "CAST(search_event_start_timestamp AS DATE)"

TERM_FUNNEL_DAILY_BODY = f"""SELECT *, CASE WHEN search_sessions > 0 THEN clicked_sessions / search_sessions END AS click_rate,
  CASE WHEN search_sessions > 0 THEN converted_sessions / search_sessions END AS conversion_rate
FROM ({_duck_funnel(f"{_DAY} AS dte, search_term")} FROM search_base GROUP BY ALL)"""

TERM_FUNNEL_TOTALS_BODY = f"""{_duck_funnel("search_term", _ZERO_SQL)},
  count(DISTINCT device_id) AS searching_devices, min({_DAY}) AS first_date, max({_DAY}) AS last_date
FROM search_base GROUP BY ALL"""

COUNTRY_FUNNEL_DAILY_BODY = f"""{_duck_funnel(f"{_DAY} AS dte, country_name", _ZERO_SQL)},
  count(DISTINCT device_id) AS searching_devices
FROM search_base GROUP BY ALL"""

ORIGIN_MIX_DAILY_BODY = f"""SELECT *, CASE WHEN search_sessions > 0 THEN clicked_sessions / search_sessions END AS click_rate
FROM (SELECT {_DAY} AS dte, origin, platform, count(DISTINCT search_id) AS search_sessions,
  count(DISTINCT CASE WHEN is_search_clicked = 1 THEN search_id END) AS clicked_sessions
  FROM search_base GROUP BY ALL)"""

LOGGED_OUT_SHARE_DAILY_BODY = f"""SELECT *, CASE WHEN search_sessions > 0 THEN logged_out_sessions / search_sessions END AS logged_out_share
FROM (SELECT {_DAY} AS dte, platform, count(DISTINCT search_id) AS search_sessions,
  count(DISTINCT CASE WHEN is_user_id_null THEN search_id END) AS logged_out_sessions,
  count(DISTINCT CASE WHEN NOT is_user_id_null THEN search_id END) AS logged_in_sessions,
  count(DISTINCT CASE WHEN is_user_id_null IS NULL THEN search_id END) AS unknown_sessions
  FROM search_base GROUP BY ALL)"""

SEARCH_TYPE_MIX_DAILY_BODY = f"""SELECT t.dte, t.search_type, t.search_sessions, d.day_sessions,
  CASE WHEN d.day_sessions > 0 THEN t.search_sessions / d.day_sessions END AS share
FROM (SELECT {_DAY} AS dte, search_type, count(DISTINCT search_id) AS search_sessions FROM search_base GROUP BY ALL) t
JOIN (SELECT {_DAY} AS dte, count(DISTINCT search_id) AS day_sessions FROM search_base GROUP BY ALL) d ON d.dte = t.dte"""

ZERO_RESULT_RATE_DAILY_BODY = f"""SELECT *, CASE WHEN search_sessions > 0 THEN zero_result_sessions / search_sessions END AS zero_result_rate
FROM (SELECT {_DAY} AS dte, search_type, count(DISTINCT search_id) AS search_sessions,
  count(DISTINCT CASE WHEN coalesce(num_store_results, 0) = 0 THEN search_id END) AS zero_result_sessions
  FROM search_base GROUP BY ALL)"""

_LOCAL_HOUR = "CAST(hour(timezone('America/Los_Angeles', timezone('UTC', search_event_start_timestamp))) AS INTEGER)"
SEARCH_HOUR_PROFILE_BODY = f"""SELECT h.platform, h.local_hour, h.search_sessions,
  CASE WHEN p.n > 0 THEN h.search_sessions / p.n END AS share
FROM (SELECT platform, {_LOCAL_HOUR} AS local_hour, count(DISTINCT search_id) AS search_sessions
      FROM search_base GROUP BY ALL) h
JOIN (SELECT platform, count(DISTINCT search_id) AS n FROM search_base GROUP BY ALL) p
  ON p.platform IS NOT DISTINCT FROM h.platform"""

FUNNEL_BY_BUCKET_DAILY_BODY = f"""{_duck_funnel(f"{_DAY} AS dte, b.volume_bucket", _ZERO_SQL)}
FROM search_base s LEFT JOIN volume_buckets b ON b.search_term = s.search_term GROUP BY ALL"""

DISTRICT_FUNNEL_DAILY_BODY = f"""SELECT *, CASE WHEN search_sessions > 0 THEN zero_result_sessions / search_sessions END AS zero_result_rate
FROM ({_duck_funnel(f"{_DAY} AS dte, district_name", _ZERO_SQL)}, count(DISTINCT device_id) AS searching_devices
      FROM search_base GROUP BY ALL)"""
