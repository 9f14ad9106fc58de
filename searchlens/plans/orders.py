"""Analytics of search-credited checkouts and their deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.config import DEFAULT, SearchConfig
from searchlens.functions.columns import cents_to_amount, json_text, local_day
from searchlens.operators.counting import combine_on_keys, distinct_count, summed
from searchlens.operators.items import ItemMeasures
from searchlens.operators.joins import left_join_spread
from searchlens.operators.session_order import latest_value
from searchlens.plans.attribution import credited_checkouts, is_search_checkout


def _delivery_values(deliveries: DataFrame) -> DataFrame:
    return deliveries.select("order_cart_uuid", "delivery_id", cents_to_amount(F.col("gov")).alias("_value"))


def _gmv_of_orders(order_keys: DataFrame, keys: list[str], deliveries: DataFrame) -> DataFrame:
    """Sum of order value over the distinct deliveries of each group's distinct orders."""
    d = _delivery_values(deliveries)
    per_delivery = (order_keys.join(d, order_keys.order_uuid == d.order_cart_uuid, "inner")
                    .select(*keys, "delivery_id", "_value").distinct())
    return per_delivery.groupBy(*keys).agg(F.sum("_value").alias("_gmv"))


def _gmv_total(default_zero: bool = True):
    total = F.sum("_gmv")
    if default_zero:
        total = F.coalesce(total, F.lit(0))
    return total.cast("decimal(38,2)")


FEATURE_GMV = ItemMeasures(counts=("orders", "devices"), sums=("_gmv_cents",),
                           flags={"matched_orders": "orders"}, primary="orders")


def attributed_gmv_by_feature(attributions: DataFrame, deliveries: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Daily credited orders, matched orders, devices and order value per product feature, in one pass.

    Each credited checkout is joined once to its order's deliveries; value is added once per
    distinct delivery, so repeated checkouts never double it and a split cart's deliveries both count.
    """
    keys = ["event_date", "product_feature"]
    d = deliveries.select("order_cart_uuid", "delivery_id", "gov")
    spread = ["device_id", "conversion_event_time", "conversion_event_session_id", "store_id"]
    rows = left_join_spread(credited_checkouts(attributions, cfg), d, F.col("order_uuid"), "order_cart_uuid", spread)
    items = FEATURE_GMV.explode(rows, keys, {
        "orders": F.col("order_uuid"), "devices": F.col("device_id"),
        "_gmv_cents": (F.col("delivery_id"), F.col("gov")),
    }, {"matched_orders": F.col("delivery_id").isNotNull()})
    out = FEATURE_GMV.measure(items, keys)
    gmv = F.coalesce(cents_to_amount(F.col("_gmv_cents"), 38), F.lit(0).cast("decimal(38,2)"))
    return out.select(*keys, "orders", "matched_orders", "devices", gmv.alias("gmv"))


LINE_GMV = ItemMeasures(counts=("orders",), sums=("_gmv_cents",), primary="orders")


def attributed_gmv_by_business_line(attributions: DataFrame, deliveries: DataFrame, vertical_stores: DataFrame,
                                    cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Orders and value per business line of the ordering store; unlisted stores as 'unlisted'.

    A store listed under two lines counts in both. One join to the (small) store lines, one to
    the deliveries, then one two-step aggregation that adds each delivery's value once.
    """
    keys = ["event_date", "business_line"]
    lines = vertical_stores.where(F.col("business_line").isNotNull()).select(
        F.col("store_id").alias("_store"), "business_line").distinct()
    c = credited_checkouts(attributions, cfg)
    c = c.join(lines, c.store_id == lines._store, "left").withColumn(
        "business_line", F.coalesce(F.col("business_line"), F.lit("unlisted")))
    d = deliveries.select("order_cart_uuid", "delivery_id", "gov")
    spread = ["device_id", "conversion_event_time", "conversion_event_session_id", "store_id", "business_line"]
    rows = left_join_spread(c, d, F.col("order_uuid"), "order_cart_uuid", spread)
    items = LINE_GMV.explode(rows, keys, {"orders": F.col("order_uuid"),
                                          "_gmv_cents": (F.col("delivery_id"), F.col("gov"))})
    out = LINE_GMV.measure(items, keys)
    gmv = F.coalesce(cents_to_amount(F.col("_gmv_cents"), 38), F.lit(0).cast("decimal(38,2)"))
    return out.select(*keys, "orders", gmv.alias("gmv"))


def unmatched_attribution_orders(attributions: DataFrame, deliveries: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    c = credited_checkouts(attributions, cfg)
    carts = deliveries.select(F.col("order_cart_uuid").alias("_cart"), F.lit(True).alias("_has")).where(
        F.col("_cart").isNotNull()).distinct()
    j = c.join(carts, c.order_uuid == carts._cart, "left")
    reason = (F.when(F.col("order_uuid").isNull(), "no_order_uuid")
              .when(F.col("_has").isNull(), "no_delivery").otherwise("matched"))
    rows = j.withColumn("reason", reason)
    keys = ["event_date", "reason"]
    return combine_on_keys(keys, [
        rows.groupBy(*keys).agg(F.count("*").alias("checkout_rows")),
        distinct_count(rows, keys, F.col("order_uuid"), "order_ids"),
    ], {"checkout_rows": summed("checkout_rows"), "order_ids": summed("order_ids")})


def split_cart_deliveries(deliveries: DataFrame, attributions: DataFrame) -> DataFrame:
    """Carts delivered as several deliveries, with value and whether any checkout credited them."""
    carts = deliveries.where(F.col("order_cart_uuid").isNotNull()).groupBy("order_cart_uuid").agg(
        F.count("*").alias("deliveries"),
        F.count_distinct("store_id").alias("stores"),
        F.sum(cents_to_amount(F.col("gov"))).cast("decimal(38,2)").alias("total_gmv"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    ).where(F.col("deliveries") >= 2)
    credited = attributions.select(json_text(F.col("conversion_event_properties"), "order_uuid").alias("_o")).where(
        F.col("_o").isNotNull()).distinct().withColumn("_credited", F.lit(True))
    j = carts.join(credited, carts.order_cart_uuid == credited._o, "left")
    return j.select("order_cart_uuid", "deliveries", "stores", "total_gmv", "first_created_at", "last_created_at",
                    F.coalesce(F.col("_credited"), F.lit(False)).alias("credited"))


def search_to_order_latency(attributions: DataFrame, base: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Seconds from the last search of a session to its credited checkout, per feature.

    An as-of match without pairing every search with every checkout: the
    session's distinct search times and its checkouts form one time-ordered
    stream, and each checkout takes the last search time at or before it (a
    search at the checkout's own time sorts first). The stream is ordered one
    hour at a time, so a very long session does not become one task.
    """
    # Identical attribution rows count once. They are told apart by a digest of the whole row,
    # so the wide JSON payload is hashed where it is read instead of being shuffled.
    digest = F.sha2(F.to_json(F.struct(*attributions.columns)), 256)
    slim = (attributions.where(is_search_checkout(cfg))
            .select("conversion_event_time", "device_id", "conversion_event_session_id", "product_feature",
                    digest.alias("_row"))
            .distinct())
    c = slim.where(local_day(F.col("conversion_event_time"), cfg.local_zone) >= F.lit(cfg.cutover))
    has_keys = F.col("device_id").isNotNull() & F.col("conversion_event_session_id").isNotNull()
    keyed = c.where(has_keys).select(
        F.col("conversion_event_session_id").alias("session_id"), "device_id",
        F.col("conversion_event_time").alias("t"), F.lit(1).alias("kind"), "product_feature",
        F.lit(None).cast("timestamp_ntz").alias("search_t"))
    searches = (base.where(F.col("session_id").isNotNull() & F.col("device_id").isNotNull())
                .select("session_id", "device_id", F.col("search_event_start_timestamp").alias("t")).distinct()
                .select("session_id", "device_id", "t", F.lit(0).alias("kind"),
                        F.lit(None).cast("string").alias("product_feature"), F.col("t").alias("search_t")))
    stream = latest_value(keyed.unionByName(searches), ["session_id", "device_id"], "t", "kind", "search_t", "last_search")
    latency = (F.col("t") - F.col("last_search")).cast("interval second").cast("decimal(18,6)").cast("double")
    matched = stream.where(F.col("kind") == 1).select("product_feature", "last_search", latency.alias("lat"))
    per_feature = matched.groupBy("product_feature").agg(
        F.count("last_search").alias("with_search"),
        F.count(F.when(F.col("last_search").isNull(), 1)).alias("_no_match"),
        F.avg("lat").alias("mean_latency_seconds"),
        F.max("lat").alias("max_latency_seconds"))
    unkeyed = c.where(~has_keys).groupBy("product_feature").agg(F.count("*").alias("_unkeyed"))
    out = combine_on_keys(["product_feature"], [per_feature, unkeyed], {
        "with_search": summed("with_search"),
        "without_search": (F.coalesce(F.sum("_no_match"), F.lit(0)) + F.coalesce(F.sum("_unkeyed"), F.lit(0))).cast("long"),
        "mean_latency_seconds": F.max("mean_latency_seconds"),
        "max_latency_seconds": F.max("max_latency_seconds"),
    })
    return out


def term_order_value(base: DataFrame, orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Credited orders and value per term searched in the same session and device."""
    terms = base.where(F.col("session_id").isNotNull() & F.col("device_id").isNotNull()
                       & F.col("search_term").isNotNull()).select("session_id", "device_id", "search_term").distinct()
    links = orders.where(F.col("conversion_event_session_id").isNotNull() & F.col("device_id").isNotNull()).select(
        F.col("conversion_event_session_id").alias("session_id"), "device_id", "order_uuid").distinct()
    linked = terms.join(links, ["session_id", "device_id"], "inner").select("search_term", "order_uuid").distinct()
    keys = ["search_term"]
    named = linked.where(F.col("order_uuid").isNotNull())
    return combine_on_keys(keys, [
        linked.select(*keys).distinct(),
        named.groupBy(*keys).agg(F.count("*").alias("orders")),
        _gmv_of_orders(named, keys, deliveries),
    ], {"orders": summed("orders"), "gmv": _gmv_total()})


def gmv_quantiles_approx(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile order value per product feature."""
    rows = orders.where(F.col("gmv").isNotNull())
    q = F.percentile_approx("gmv", [0.5, 0.9], accuracy)
    return rows.groupBy("product_feature").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "product_feature", "n", F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"))


# Reference SQL (DuckDB) of the order analytics; bodies need the credited
# checkout CTEs of the attributed-orders reference (and the search base where named).
_VALUE = "CAST(CAST(d.gov AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2))"

ATTRIBUTED_GMV_BY_FEATURE_BODY = f"""SELECT c.event_date, c.product_feature, count(DISTINCT c.order_uuid) AS orders,
  count(DISTINCT CASE WHEN c.order_uuid IN (SELECT order_cart_uuid FROM deliveries WHERE order_cart_uuid IS NOT NULL)
                      THEN c.order_uuid END) AS matched_orders,
  count(DISTINCT c.device_id) AS devices,
  CAST(coalesce(any_value(g.gmv), 0) AS DECIMAL(38,2)) AS gmv
FROM credited_since c LEFT JOIN (
  SELECT event_date, product_feature, sum(v) AS gmv FROM (
    SELECT DISTINCT o.event_date, o.product_feature, d.delivery_id, {_VALUE} AS v
    FROM credited_since o JOIN deliveries d ON d.order_cart_uuid = o.order_uuid) GROUP BY 1, 2
) g USING (event_date, product_feature)
GROUP BY 1, 2"""

ATTRIBUTED_GMV_BY_BUSINESS_LINE_BODY = f"""WITH lined AS (
  SELECT c.*, coalesce(l.business_line, 'unlisted') AS business_line FROM credited_since c
  LEFT JOIN (SELECT DISTINCT store_id, business_line FROM vertical_stores WHERE business_line IS NOT NULL) l
    ON l.store_id = c.store_id
)
SELECT c.event_date, c.business_line, count(DISTINCT c.order_uuid) AS orders,
  CAST(coalesce(any_value(g.gmv), 0) AS DECIMAL(38,2)) AS gmv
FROM lined c LEFT JOIN (
  SELECT event_date, business_line, sum(v) AS gmv FROM (
    SELECT DISTINCT o.event_date, o.business_line, d.delivery_id, {_VALUE} AS v
    FROM lined o JOIN deliveries d ON d.order_cart_uuid = o.order_uuid) GROUP BY 1, 2
) g USING (event_date, business_line)
GROUP BY 1, 2"""

UNMATCHED_ATTRIBUTION_ORDERS_BODY = """SELECT event_date, reason, count(*) AS checkout_rows, count(DISTINCT order_uuid) AS order_ids
FROM (SELECT event_date, order_uuid,
        CASE WHEN order_uuid IS NULL THEN 'no_order_uuid'
             WHEN order_uuid NOT IN (SELECT order_cart_uuid FROM deliveries WHERE order_cart_uuid IS NOT NULL)
             THEN 'no_delivery' ELSE 'matched' END AS reason
      FROM credited_since) GROUP BY 1, 2"""

SPLIT_CART_DELIVERIES_SQL = f"""SELECT d.order_cart_uuid, count(*) AS deliveries, count(DISTINCT d.store_id) AS stores,
  CAST(sum({_VALUE}) AS DECIMAL(38,2)) AS total_gmv, min(d.created_at) AS first_created_at,
  max(d.created_at) AS last_created_at,
  d.order_cart_uuid IN (SELECT o FROM (
    SELECT CASE WHEN json_valid(conversion_event_properties)
                THEN json_extract_string(conversion_event_properties, '$.order_uuid') END AS o
    FROM attributions) WHERE o IS NOT NULL) AS credited
FROM deliveries d WHERE d.order_cart_uuid IS NOT NULL GROUP BY d.order_cart_uuid HAVING count(*) >= 2"""

SEARCH_TO_ORDER_LATENCY_BODY = """SELECT product_feature, count(last_search) AS with_search,
  count(*) - count(last_search) AS without_search,
  avg((epoch_us(conversion_event_time) - epoch_us(last_search)) / 1e6) AS mean_latency_seconds,
  max((epoch_us(conversion_event_time) - epoch_us(last_search)) / 1e6) AS max_latency_seconds
FROM (SELECT k.*, (SELECT max(s.search_event_start_timestamp) FROM search_base s
                   WHERE s.session_id = k.conversion_event_session_id AND s.device_id = k.device_id
                     AND s.search_event_start_timestamp <= k.conversion_event_time) AS last_search
      FROM unique_credited k)
GROUP BY 1"""

TERM_ORDER_VALUE_BODY = f"""WITH links AS (
  SELECT DISTINCT t.search_term, o.order_uuid
  FROM (SELECT DISTINCT session_id, device_id, search_term FROM search_base
        WHERE session_id IS NOT NULL AND device_id IS NOT NULL AND search_term IS NOT NULL) t
  JOIN attributed_orders o ON o.conversion_event_session_id = t.session_id AND o.device_id = t.device_id
), g AS (SELECT search_term, sum(v) AS gmv FROM (
    SELECT DISTINCT l.search_term, d.delivery_id, {_VALUE} AS v FROM links l JOIN deliveries d ON d.order_cart_uuid = l.order_uuid)
  GROUP BY 1)
SELECT l.search_term, count(DISTINCT l.order_uuid) AS orders, CAST(coalesce(any_value(g.gmv), 0) AS DECIMAL(38,2)) AS gmv
FROM links l LEFT JOIN g USING (search_term) GROUP BY 1"""
