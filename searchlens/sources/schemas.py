"""Declared schemas of the input tables.

Reading with a declared schema skips inference and fails fast when a file's
types drift. Timestamps are zoneless wall-clock UTC, hence TIMESTAMP_NTZ.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampNTZType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SEARCH_EVENTS = _struct(
    ("search_term", S), ("search_query", S), ("parent_term", S), ("search_type", S),
    ("suggestion_type", S), ("session_id", S), ("device_id", S),
    ("search_event_start_timestamp", TS), ("is_search_converted", I),
    ("first_converted_vertical_position", I), ("is_search_clicked", I),
    ("first_clicked_card_vertical_position", I), ("num_results_on_submission", I),
    ("platform", S), ("search_origin", S), ("country_name", S), ("submarket_name", S),
    ("region_name", S), ("experience", S), ("district_id", I), ("is_user_id_null", B),
    ("search_date", DT),
)

DISTRICTS = _struct(("district_id", I), ("district_name", S), ("submarket_name", S))

SUBMARKET_TIME_ZONES = _struct(("submarket_name", S), ("time_zone", S))

VISITORS = _struct(
    ("event_date", DT), ("device_id", S), ("platform", S), ("district_name", S),
    ("submarket_name", S), ("region_name", S),
)

ATTRIBUTIONS = _struct(
    ("conversion_event_time", TS), ("device_id", S), ("conversion_event_session_id", S),
    ("product_feature", S), ("conversion_event_properties", S), ("store_id", L),
    ("conversion_event_label", S),
)

DELIVERIES = _struct(
    ("delivery_id", L), ("order_cart_uuid", S), ("store_id", L), ("gov", L), ("created_at", TS),
)

VERTICAL_STORES = _struct(("store_id", L), ("business_line", S), ("store_name", S))

SCORE_COLUMNS = (
    "item_score", "rx_score", "convenience_score", "grocery_score", "alcohol_score",
    "pet_score", "other_vertical_score",
)

TERM_INTENTS = _struct(("search_term", S), *[(c, D) for c in SCORE_COLUMNS])

USAGE_KEYS = ("dte", "platform", "district_name", "submarket_name", "region_name")
USAGE_MEASURES = (
    "daily_visits", "visit_w_search_session", "search_sessions", "search_clicked_sessions",
    "search_converted_sessions", "search_null_sessions", "first_clicked_position_sum",
    "first_converted_position_sum", "daily_search_order_devices", "nv_search_traffic",
)
USAGE_RATE = _struct(("dte", DT), *[(k, S) for k in USAGE_KEYS[1:]], *[(m, L) for m in USAGE_MEASURES])

INTENT_FLAGS = (
    "is_rx_intention", "is_non_rx_intention", "is_conv_intention", "is_groc_intention",
    "is_alc_intention", "is_pet_intention", "is_other_vertical_intention",
)
DASHBOARD_KEYS = (
    "dte", "platform", "district_name", "search_type", "origin", "country_name",
    "submarket_name", "region_name", "search_term", "volume_bucket", "is_user_id_null",
    "item_store_intention", *INTENT_FLAGS,
)
DASHBOARD_MEASURES = (
    "search_sessions", "search_clicked_sessions", "search_converted_sessions",
    "store_search_sessions", "store_search_null_sessions", "search_null_sessions",
    "first_clicked_position_sum", "first_converted_position_sum",
)
TERM_DASHBOARD = _struct(
    ("dte", DT), *[(k, S) for k in DASHBOARD_KEYS[1:10]], ("is_user_id_null", B),
    ("item_store_intention", S), *[(f, I) for f in INTENT_FLAGS],
    *[(m, L) for m in DASHBOARD_MEASURES],
)
# The dashboard archive predates the store-search zero-result measure.
DASHBOARD_ARCHIVE = T.StructType([f for f in TERM_DASHBOARD.fields if f.name != "store_search_null_sessions"])

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "search_events": SEARCH_EVENTS,
    "districts": DISTRICTS,
    "submarket_time_zones": SUBMARKET_TIME_ZONES,
    "visitors": VISITORS,
    "attributions": ATTRIBUTIONS,
    "deliveries": DELIVERIES,
    "vertical_stores": VERTICAL_STORES,
    "term_intents": TERM_INTENTS,
    "usage_archive": USAGE_RATE,
    "dashboard_archive": DASHBOARD_ARCHIVE,
}
