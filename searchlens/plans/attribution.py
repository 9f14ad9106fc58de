"""Checkouts credited to search, with order value and new-vertical store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.config import DEFAULT, SearchConfig
from searchlens.functions.columns import cents_to_amount, json_text, local_day
from searchlens.operators.joins import left_join_spread

ORDER_COLUMNS = (
    "event_date", "device_id", "conversion_event_session_id", "new_vertical_store_id",
    "product_feature", "order_uuid", "gmv",
)


def is_search_checkout(cfg: SearchConfig = DEFAULT):
    """A completed checkout credited to one of the search features."""
    return ((F.col("conversion_event_label") == F.lit(cfg.conversion_label))
            & F.col("product_feature").isin(*cfg.search_features))


def credited_checkouts(attributions: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Search-credited checkouts dated in local time, with the order id from the payload.

    Keeps the raw ``store_id`` and ``conversion_event_time`` for later joins.
    """
    return completed_checkouts(attributions.where(is_search_checkout(cfg)), cfg)


def completed_checkouts(attributions: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Completed checkouts of all product features, with the columns of ``credited_checkouts``."""
    event_date = local_day(F.col("conversion_event_time"), cfg.local_zone)
    # No zone is a day away from UTC; this bound on the stored column reaches the Parquet scan.
    earliest = F.date_sub(F.lit(cfg.cutover), 1).cast("timestamp_ntz")
    completed = attributions.where((F.col("conversion_event_label") == F.lit(cfg.conversion_label)) & (F.col("conversion_event_time") >= earliest))
    return (completed
            .select(
                event_date.alias("event_date"),
                "conversion_event_time",
                "device_id",
                "conversion_event_session_id",
                "product_feature",
                json_text(F.col("conversion_event_properties"), "order_uuid").alias("order_uuid"),
                "store_id",
            )
            .where(F.col("event_date") >= F.lit(cfg.cutover)))


def qualifying_stores(vertical_stores: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Store rows in a listed, non-excluded business line (duplicates kept)."""
    line = F.col("business_line")
    return vertical_stores.where(line.isNotNull() & ~line.isin(*cfg.excluded_lines)).select(
        F.col("store_id").alias("new_vertical_store_id"))


def join_order_value(checkouts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Pair each checkout with every delivery of its order id (case-sensitive)."""
    d = deliveries.select(F.col("order_cart_uuid"), cents_to_amount(F.col("gov")).alias("gmv"))
    # Checkouts without an order id never match; spread them instead of sending them to one task.
    spread = ["device_id", "conversion_event_time", "conversion_event_session_id", "store_id"]
    return left_join_spread(checkouts, d, F.col("order_uuid"), "order_cart_uuid", spread).drop("order_cart_uuid")


def join_vertical_store(checkouts: DataFrame, vertical_stores: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Pair with every qualifying store row of the same id; an excluded store gives NULL."""
    stores = qualifying_stores(vertical_stores, cfg)
    return checkouts.join(stores, checkouts.store_id == stores.new_vertical_store_id, "left")


def attributed_orders(
    attributions: DataFrame,
    deliveries: DataFrame | None,
    vertical_stores: DataFrame,
    cfg: SearchConfig = DEFAULT,
) -> DataFrame:
    """Search-credited checkouts with order value and qualifying vertical store.

    Passing no deliveries skips the order-value join (``gmv`` is NULL), for
    consumers such as the usage funnel that never read the value.
    """
    checkouts = credited_checkouts(attributions, cfg)
    if deliveries is not None:
        checkouts = join_order_value(checkouts, deliveries)
    else:
        checkouts = checkouts.withColumn("gmv", F.lit(None).cast("decimal(18,2)"))
    return join_vertical_store(checkouts, vertical_stores, cfg).select(*ORDER_COLUMNS)


def credited_sql(attributions: str) -> str:
    """Reference SQL (DuckDB) of the search-credited checkouts in ``attributions``, with local day and order id."""
    return f"""
  SELECT * FROM (
    SELECT CAST(timezone('America/Los_Angeles', timezone('UTC', a.conversion_event_time)) AS DATE) AS event_date,
           a.conversion_event_time, a.device_id, a.conversion_event_session_id, a.product_feature,
           CASE WHEN json_valid(a.conversion_event_properties)
                THEN json_extract_string(a.conversion_event_properties, '$.order_uuid') END AS order_uuid,
           a.store_id
    FROM {attributions} a
    WHERE a.conversion_event_label = 'checkout_success'
      AND a.product_feature IN ('Autocomplete', 'Core Search', 'Cuisine Filter', 'Vertical Search'))
  WHERE event_date >= DATE '2023-11-01'"""


# Reference SQL (DuckDB) of search-credited checkouts with order value and store.
ATTRIBUTED_ORDERS_BODY_SQL = f"""
credited_since AS ({credited_sql("attributions")}
), attributed_orders AS (
  SELECT c.event_date, c.device_id, c.conversion_event_session_id, v.store_id AS new_vertical_store_id,
         c.product_feature, c.order_uuid, CAST(CAST(d.gov AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS gmv
  FROM credited_since c
  LEFT JOIN deliveries d ON d.order_cart_uuid = c.order_uuid
  LEFT JOIN vertical_stores v ON v.store_id = c.store_id AND v.business_line IS NOT NULL
       AND v.business_line NOT IN ('Packages', 'Cannabis')
)"""

ATTRIBUTED_ORDERS_SQL = f"WITH {ATTRIBUTED_ORDERS_BODY_SQL} SELECT * FROM attributed_orders"
