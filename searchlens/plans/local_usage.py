"""The usage funnel with searches and checkouts dated on the visitor's local day."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from zoneinfo import available_timezones

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.config import DEFAULT, SearchConfig
from searchlens.plans.attribution import credited_checkouts, join_vertical_store
from searchlens.plans.search_base import search_base
from searchlens.plans.usage import activity_rows, append_usage_archive, usage_from_matches, visitor_days

# Entries of the time zone database that name no place.
PLACELESS = {"Factory", "localtime"}


def _utc_day(local: Column, zone: Column) -> Column:
    return F.convert_timezone(zone, F.lit("UTC"), local).cast("date")


def usage_rate_local_day(
    visitors: DataFrame, search_events: DataFrame, districts: DataFrame, attributions: DataFrame, vertical_stores: DataFrame,
    archive: DataFrame, time_zones: DataFrame, cfg: SearchConfig = DEFAULT,
) -> DataFrame:
    """Usage rows whose days are those of the zone that ``time_zones`` gives for the visitor's submarket, else ``cfg.local_zone``.

    A local day touches two UTC days, so each visitor day meets the activity
    of those two, and what falls on another local day is left out.
    """
    # A local day may begin a UTC day early, and be another one where checkouts are dated.
    early = replace(cfg, cutover=cfg.cutover - timedelta(days=2))
    checkouts = join_vertical_store(credited_checkouts(attributions, early), vertical_stores, cfg)
    activity = activity_rows(search_base(search_events, districts, early), checkouts.withColumn("event_date", F.to_date("conversion_event_time")),
                             timed=True).withColumnRenamed("dte", "utc_day")
    known = time_zones.where(F.col("time_zone").isin(*sorted(available_timezones() - PLACELESS))).select("submarket_name", "time_zone")
    days = visitor_days(visitors, cfg)
    zone = F.coalesce("time_zone", F.lit(cfg.local_zone))
    midnight, last = F.col("dte").cast("timestamp_ntz"), F.date_add("dte", 1).cast("timestamp_ntz") - F.expr("interval 1 microsecond")
    placed = days.join(known, "submarket_name", "left").withColumn("zone", zone).drop("time_zone")
    touching = placed.withColumn("utc_day", F.explode(F.sequence(_utc_day(midnight, F.col("zone")), _utc_day(last, F.col("zone")))))
    local = F.convert_timezone(F.lit("UTC"), F.col("zone"), F.col("_at"))
    matched = activity.join(touching, ["device_id", "utc_day"]).where(local.cast("date") == F.col("dte"))
    return append_usage_archive(usage_from_matches(days, matched, cfg), archive)
