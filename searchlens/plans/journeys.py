"""What searches lead to: orders soon after a search, whole sessions, and the stores that searchers order from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.config import DEFAULT, SearchConfig
from searchlens.functions.columns import cents_to_amount, event_day, is_flag_set, safe_ratio
from searchlens.operators.joins import left_join_spread
from searchlens.operators.ranking import top_n_per_group
from searchlens.plans.attribution import completed_checkouts, credited_checkouts
from searchlens.session import checkpoint_root

ORDER_WINDOW_SECONDS = 30 * 60
ASSIST_SECONDS = 24 * 60 * 60
TOP_STORES = 10
SESSION = ["session_id", "device_id"]


def _microseconds(time: Column) -> Column:
    """A zoneless time as a number, whatever the session's time zone."""
    seconds = F.unix_date(time.cast("date")).cast("long") * 86_400 + F.hour(time) * 3_600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")


def followed_by_order(searches: DataFrame, checkouts: DataFrame, seconds: int = ORDER_WINDOW_SECONDS) -> DataFrame:
    """``searches`` with ``ordered``: whether their session has a checkout from the search to ``seconds`` later, ends included.

    Time is cut into slots as long as the window. A checkout in reach lies in
    the search's own slot or in the next, so the last checkout of the one and
    the first of the other decide, and however many searches and checkouts a
    session has, each search meets one row.
    """
    window = seconds * 1_000_000
    time = _microseconds(F.col("conversion_event_time"))
    slots = checkouts.select(F.col("conversion_event_session_id").alias("session_id"), "device_id", time.alias("_time")).groupBy(
        *SESSION, F.floor(F.col("_time") / window).alias("_slot")).agg(F.min("_time").alias("first"), F.max("_time").alias("last"))
    seen = F.array(F.struct(F.col("_slot").alias("slot"), F.col("last").alias("last_here"), F.lit(None).cast("long").alias("first_next")),
                   F.struct((F.col("_slot") - 1).alias("slot"), F.lit(None).cast("long").alias("last_here"), F.col("first").alias("first_next")))
    reach = slots.select(*SESSION, F.explode(seen).alias("s")).groupBy(*SESSION, F.col("s.slot").alias("_slot")).agg(
        F.max("s.last_here").alias("_last_here"), F.min("s.first_next").alias("_first_next"))
    timed = searches.withColumn("_time", _microseconds(F.col("search_event_start_timestamp"))).withColumn("_slot", F.floor(F.col("_time") / window))
    ordered = (F.col("_last_here") >= F.col("_time")) | (F.col("_first_next") <= F.col("_time") + window)
    return timed.join(reach, [*SESSION, "_slot"], "left").withColumn("ordered", F.coalesce(ordered, F.lit(False))).drop(
        "_time", "_slot", "_last_here", "_first_next")


def term_search_to_order_funnel(base: DataFrame, attributions: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Per day and term: search sessions, those logged as converted, and those with a credited checkout within 30 minutes."""
    searches = base.where(F.col("search_id").isNotNull()).select(
        event_day(F.col("search_event_start_timestamp")).alias("dte"), "search_term", "search_id", *SESSION, "search_event_start_timestamp",
        is_flag_set(F.col("is_search_converted")).alias("converted"))
    rows = followed_by_order(searches, credited_checkouts(attributions, cfg))
    ids = rows.groupBy("dte", "search_term", "search_id").agg(F.max("converted").alias("converted"), F.max("ordered").alias("ordered"))
    counts = ids.groupBy("dte", "search_term").agg(
        F.count("*").alias("search_sessions"), F.count_if("converted").alias("converted_sessions"), F.count_if("ordered").alias("ordered_sessions"),
        F.count_if(F.col("ordered") & ~F.col("converted")).alias("unflagged_ordered_sessions"))
    return counts.withColumn("order_rate", safe_ratio(F.col("ordered_sessions"), F.col("search_sessions")))


def session_orders(attributions: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """``session_id, device_id, order_uuid, store_id`` of credited checkouts that name their order."""
    return credited_checkouts(attributions, cfg).where(F.col("order_uuid").isNotNull()).select(
        F.col("conversion_event_session_id").alias("session_id"), "device_id", "order_uuid", "store_id")


def order_values(deliveries: DataFrame) -> DataFrame:
    """``order_uuid, cents``: the value of each order's deliveries, each added once."""
    # A delivery id is listed once, so rows that differ are different deliveries.
    return deliveries.where(F.col("order_cart_uuid").isNotNull()).select("delivery_id", "order_cart_uuid", "gov").distinct().groupBy(
        F.col("order_cart_uuid").alias("order_uuid")).agg(F.sum(F.col("gov").cast("decimal(20,0)")).alias("cents"))


def session_journeys(base: DataFrame, attributions: DataFrame, deliveries: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """One row per session: its time, first and last term, searches and clicks, and the credited orders with their value.

    Searches, and orders with their deliveries added up, are each reduced to
    one row per session before they meet.
    """
    time = F.col("search_event_start_timestamp")
    rows = base.where(F.col("session_id").isNotNull() & F.col("device_id").isNotNull())
    per_search = rows.groupBy(*SESSION, "search_id").agg(
        F.min(time).alias("started_at"), F.max(time).alias("ended_at"), F.max(is_flag_set(F.col("is_search_clicked"))).alias("clicked"),
        F.min(F.when(F.col("search_term").isNotNull(), F.struct(time.alias("at"), "search_term"))).alias("first"),
        # At equal times the smaller term comes first here too, so the latest time is found before its term.
        F.max(F.when(F.col("search_term").isNotNull(), time)).alias("last_at"),
        F.min_by("search_term", F.when(F.col("search_term").isNotNull(), F.struct(-_microseconds(time), "search_term"))).alias("last_term"))
    found = F.col("search_id").isNotNull()
    sessions = per_search.groupBy(*SESSION).agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.count("search_id").alias("searches"),
        F.min("first")["search_term"].alias("first_term"),
        F.min_by("last_term", F.when(F.col("last_at").isNotNull(), F.struct(-_microseconds(F.col("last_at")), "last_term"))).alias("last_term"),
        F.count_if(found & F.col("clicked")).alias("clicked_searches"))
    orders = session_orders(attributions, cfg).select(*SESSION, "order_uuid").distinct().join(
        order_values(deliveries), "order_uuid", "left").groupBy(*SESSION).agg(
        F.count("*").alias("orders"), F.sum("cents").alias("cents"))
    gmv = cents_to_amount(F.coalesce("cents", F.lit(0)), 38)
    return sessions.join(orders, SESSION, "left").select(
        *SESSION, "started_at", "ended_at", "searches", "first_term", "last_term", "clicked_searches",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), gmv.alias("gmv"))


def term_top_stores(base: DataFrame, attributions: DataFrame, cfg: SearchConfig = DEFAULT, n: int = TOP_STORES) -> DataFrame:
    """The stores that searchers of each term order from most, with their share of the term's orders and its lift.

    Lift is that share over the store's share of all orders that follow a search.
    """
    checkpoint_root(base.sparkSession)
    terms = base.where(F.col("search_term").isNotNull()).select(*SESSION, "search_term").distinct()
    orders = session_orders(attributions, cfg).where(F.col("store_id").isNotNull()).distinct()
    linked = orders.join(terms, SESSION).select("search_term", "store_id", "order_uuid").distinct().checkpoint()

    def counted(name: str, *keys: str) -> DataFrame:
        """Distinct orders per ``keys``."""
        return linked.select(*keys, "order_uuid").distinct().groupBy(*keys).agg(F.count("*").alias(name))

    ranked = top_n_per_group(counted("orders", "search_term", "store_id"), ["search_term"], [F.desc("orders"), F.asc("store_id")], n,
                             "store_rank", tiebreak_col="store_id")
    both = ranked.join(counted("term_orders", "search_term"), "search_term").join(counted("store_orders", "store_id"), "store_id").join(
        F.broadcast(linked.agg(F.count_distinct("order_uuid").alias("all_orders"))))
    share = F.col("orders") / F.col("term_orders")
    return both.select("search_term", "store_id", "store_rank", "orders", share.alias("share"),
                       (share / (F.col("store_orders") / F.col("all_orders"))).alias("lift"))


def preceded_by_search(checkouts: DataFrame, searches: DataFrame, seconds: int = ASSIST_SECONDS) -> DataFrame:
    """``checkouts`` with ``assisted``: whether their device searched up to ``seconds`` before, ends included.

    As in ``followed_by_order``, a search in reach lies in the checkout's own
    slot of time or in the one before, so each checkout meets one row.
    """
    window = seconds * 1_000_000

    def slot_key(slot: Column) -> Column:
        return F.concat(slot.cast("string"), F.lit(" "), F.col("device_id"))

    slots = searches.where(F.col("device_id").isNotNull()).select(
        "device_id", _microseconds(F.col("search_event_start_timestamp")).alias("_time")).groupBy(
        "device_id", F.floor(F.col("_time") / window).alias("_slot")).agg(F.min("_time").alias("first"), F.max("_time").alias("last"))
    seen = F.array(F.struct(F.col("_slot").alias("slot"), F.col("first").alias("first_here"), F.lit(None).cast("long").alias("last_before")),
                   F.struct((F.col("_slot") + 1).alias("slot"), F.lit(None).cast("long").alias("first_here"), F.col("last").alias("last_before")))
    reach = slots.select("device_id", F.explode(seen).alias("s")).groupBy(slot_key(F.col("s.slot")).alias("_reach")).agg(
        F.min("s.first_here").alias("_first_here"), F.max("s.last_before").alias("_last_before"))
    timed = checkouts.withColumn("_time", _microseconds(F.col("conversion_event_time")))
    joined = left_join_spread(timed, reach, slot_key(F.floor(F.col("_time") / window)), "_reach", ["order_uuid"])
    assisted = (F.col("_first_here") <= F.col("_time")) | (F.col("_last_before") >= F.col("_time") - window)
    return joined.select(*checkouts.columns, F.coalesce(assisted, F.lit(False)).alias("assisted"))


def search_assisted_orders(base: DataFrame, attributions: DataFrame, deliveries: DataFrame, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Orders and their value per product feature, and the part that followed a search of the device within a day."""
    checkouts = completed_checkouts(attributions, cfg).where(F.col("order_uuid").isNotNull()).select(
        "product_feature", "order_uuid", "device_id", "conversion_event_time").distinct()
    orders = preceded_by_search(checkouts, base).groupBy("product_feature", "order_uuid").agg(F.max("assisted").alias("assisted"))

    def amount(cents: Column) -> Column:
        return cents_to_amount(F.coalesce(F.sum(cents), F.lit(0)), 38)

    return orders.join(order_values(deliveries), "order_uuid", "left").groupBy("product_feature").agg(
        F.count("*").alias("orders"), F.count_if("assisted").alias("assisted_orders"),
        amount(F.col("cents")).alias("gmv"), amount(F.when(F.col("assisted"), F.col("cents"))).alias("assisted_gmv"))
