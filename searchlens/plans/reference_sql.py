"""Reference SQL (DuckDB dialect) of the jobs, for tests to compare them with.

Statements read the input tables under their own names. Those about what
follows from the builds also read these, which the tests recount: ``kept`` (the
raw searches that pass the filters), ``search_base``, ``volume_buckets``,
``usage`` and ``dashboard`` (archives included), and the checkouts in
``attributed_orders`` and, without repeated rows, ``unique_credited``.
"""

from __future__ import annotations

from searchlens.plans import audits, funnels, intents, kpis, orders, terms, usage_analytics
from searchlens.plans.attribution import ATTRIBUTED_ORDERS_BODY_SQL, ATTRIBUTED_ORDERS_SQL, credited_sql

UNIQUE_CREDITED_SQL = credited_sql("(SELECT DISTINCT * FROM attributions)")

INTENTS_READY_CHECK_SQL = (
    "SELECT CAST(CASE WHEN count(*) > 0 THEN 0 ELSE -1 END AS INTEGER) AS return_code "
    "FROM (SELECT 1 FROM term_intents LIMIT 1)")
USAGE_RATE_SQL = "SELECT * FROM usage"
TERM_DASHBOARD_SQL = "SELECT * FROM dashboard"
DAILY_REFRESH_SQL = """
SELECT 'search_vol_bucket_base_new' AS table_name, 'written' AS status, count(*) AS row_count FROM volume_buckets
UNION ALL SELECT 'search_state_usage_rate_new', 'written', count(*) FROM usage
UNION ALL SELECT 'state_search_dashboard_new', 'written', count(*) FROM dashboard"""

TERM_FUNNEL_DAILY_SQL = funnels.TERM_FUNNEL_DAILY_BODY
TERM_FUNNEL_TOTALS_SQL = funnels.TERM_FUNNEL_TOTALS_BODY
COUNTRY_FUNNEL_DAILY_SQL = funnels.COUNTRY_FUNNEL_DAILY_BODY
DISTRICT_FUNNEL_DAILY_SQL = funnels.DISTRICT_FUNNEL_DAILY_BODY
ORIGIN_MIX_DAILY_SQL = funnels.ORIGIN_MIX_DAILY_BODY
LOGGED_OUT_SHARE_DAILY_SQL = funnels.LOGGED_OUT_SHARE_DAILY_BODY
SEARCH_TYPE_MIX_DAILY_SQL = funnels.SEARCH_TYPE_MIX_DAILY_BODY
ZERO_RESULT_RATE_DAILY_SQL = funnels.ZERO_RESULT_RATE_DAILY_BODY
SEARCH_HOUR_PROFILE_SQL = funnels.SEARCH_HOUR_PROFILE_BODY
FUNNEL_BY_BUCKET_DAILY_SQL = funnels.FUNNEL_BY_BUCKET_DAILY_BODY

TERM_VARIANTS_SQL = terms.TERM_VARIANTS_BODY
PARENT_TERM_NARROWING_SQL = terms.PARENT_TERM_NARROWING_BODY
REFORMULATION_PAIRS_SQL = terms.REFORMULATION_PAIRS_BODY
SESSION_DEPTH_SQL = terms.SESSION_DEPTH_BODY
TERM_RANK_DAILY_SQL = terms.TERM_RANK_DAILY_BODY
NEW_TERMS_DAILY_SQL = terms.NEW_TERMS_DAILY_BODY
TERM_TREND_WEEKLY_SQL = terms.TERM_TREND_WEEKLY_BODY
EMERGING_TERMS_SQL = terms.EMERGING_TERMS_BODY
TOP_ZERO_RESULT_TERMS_SQL = terms.TOP_ZERO_RESULT_TERMS_BODY
ZERO_RESULT_TERMS_BY_DISTRICT_SQL = terms.ZERO_RESULT_TERMS_BY_DISTRICT_BODY
MEAN_CLICK_POSITION_SQL = terms.MEAN_CLICK_POSITION_BODY
CLICK_POSITION_HISTOGRAM_SQL = terms.CLICK_POSITION_HISTOGRAM_BODY
DEVICE_SEARCH_FREQUENCY_SQL = terms.DEVICE_SEARCH_FREQUENCY_BODY
SEARCHER_RETENTION_SQL = terms.SEARCHER_RETENTION_BODY

INTENT_MIX_DAILY_SQL = intents.INTENT_MIX_DAILY_BODY
INTENT_FUNNEL_SQL = intents.INTENT_FUNNEL_BODY
ITEM_STORE_SHARE_DAILY_SQL = intents.ITEM_STORE_SHARE_DAILY_BODY
INTENT_COVERAGE_GAP_SQL = intents.INTENT_COVERAGE_GAP_BODY
INTENT_CASE_CONFLICTS_SQL = intents.INTENT_CASE_CONFLICTS_BODY
TERM_INTENTS_QUALITY_SQL = intents.TERM_INTENTS_QUALITY_SQL

FILTER_DROP_AUDIT_SQL = audits.FILTER_DROP_AUDIT_SQL
DUPLICATE_SEARCH_EVENTS_SQL = audits.DUPLICATE_SEARCH_EVENTS_SQL
SEARCH_DATE_MISMATCH_SQL = audits.SEARCH_DATE_MISMATCH_SQL
DISTRICT_MATCH_AUDIT_SQL = audits.DISTRICT_MATCH_AUDIT_BODY
UNCOUNTABLE_SEARCHES_DAILY_SQL = audits.UNCOUNTABLE_SEARCHES_DAILY_BODY
VISITOR_QUALITY_SQL = audits.VISITOR_QUALITY_SQL
VERTICAL_STORE_LINE_CONFLICTS_SQL = audits.VERTICAL_STORE_LINE_CONFLICTS_SQL

ATTRIBUTED_GMV_BY_FEATURE_SQL = f"WITH {ATTRIBUTED_ORDERS_BODY_SQL} {orders.ATTRIBUTED_GMV_BY_FEATURE_BODY}"
ATTRIBUTED_GMV_BY_BUSINESS_LINE_SQL = (
    f"WITH {ATTRIBUTED_ORDERS_BODY_SQL}, "
    + orders.ATTRIBUTED_GMV_BY_BUSINESS_LINE_BODY.removeprefix("WITH "))
UNMATCHED_ATTRIBUTION_ORDERS_SQL = f"WITH {ATTRIBUTED_ORDERS_BODY_SQL} {orders.UNMATCHED_ATTRIBUTION_ORDERS_BODY}"
SPLIT_CART_DELIVERIES_SQL = orders.SPLIT_CART_DELIVERIES_SQL
SEARCH_TO_ORDER_LATENCY_SQL = orders.SEARCH_TO_ORDER_LATENCY_BODY
TERM_ORDER_VALUE_SQL = orders.TERM_ORDER_VALUE_BODY

USAGE_RATIOS_DAILY_SQL = usage_analytics.USAGE_RATIOS_DAILY_BODY
DISTRICT_SEARCH_PENETRATION_SQL = usage_analytics.DISTRICT_SEARCH_PENETRATION_BODY
USAGE_MONTHLY_ROLLUP_SQL = usage_analytics.USAGE_MONTHLY_ROLLUP_BODY
USAGE_ANOMALY_FLAGS_SQL = usage_analytics.USAGE_ANOMALY_FLAGS_BODY
ARCHIVE_OVERLAP_SQL = usage_analytics.ARCHIVE_OVERLAP_BODY
DASHBOARD_WEEKLY_ROLLUP_SQL = usage_analytics.DASHBOARD_WEEKLY_ROLLUP_BODY

# Streams end with exactly the rows of their batch counterparts (live rows only, no archives).
SEARCH_BASE_SQL = SEARCH_BASE_STREAM_SQL = "SELECT * FROM search_base"
ATTRIBUTED_ORDERS_STREAM_SQL = ATTRIBUTED_ORDERS_SQL
TERM_VOLUME_STREAM_SQL = (
    "SELECT search_term, count(DISTINCT search_id) AS search_sessions FROM search_base GROUP BY search_term")
HOURLY_SEARCH_VOLUME_STREAM_SQL = (
    "SELECT CAST(date_trunc('hour', search_event_start_timestamp) AS TIMESTAMP) AS window_start, platform, "
    "count(*) AS searches, count(DISTINCT search_id) AS search_sessions FROM search_base GROUP BY ALL")

DAILY_SEARCH_KPIS_SQL = kpis.DAILY_SEARCH_KPIS_BODY
