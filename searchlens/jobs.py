"""Runnable jobs: each takes a session and the folder of input tables.

Jobs that build a dashboard table also replace it under the session's
warehouse folder (``spark.sql.warehouse.dir``) and return the rows as
written. Everything else returns a lazily planned DataFrame.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.config import BUCKET_TABLE, DASHBOARD_TABLE, DEFAULT, USAGE_TABLE, SearchConfig
from searchlens.plans import (
    approx, attribution, audiences, audits, catalog, dashboard, devices, forecast, funnels, intake, intents, journeys, local_usage, orders,
    reconciliation, refresh, rollover, search_base as sb, search_box, spelling, terms, usage, usage_analytics, volume,
)
from searchlens.plans.refresh import USAGE_PARTITIONING
from searchlens.session import target_root
from searchlens.sources.catalog import attach_inputs
from searchlens.sources.schemas import TERM_DASHBOARD, USAGE_RATE
from searchlens.sources.tables import Inputs, published_version, read_version, replace_table


def _inputs(spark: SparkSession, input_dir: str) -> Inputs:
    return Inputs(spark, input_dir)


def _base(i: Inputs, cfg: SearchConfig = DEFAULT) -> DataFrame:
    return sb.search_base(i.search_events, i.districts, cfg)


def _kept(i: Inputs, cfg: SearchConfig = DEFAULT) -> DataFrame:
    return sb.kept_searches(i.search_events, cfg)


def _orders(i: Inputs, cfg: SearchConfig = DEFAULT, with_value: bool = False) -> DataFrame:
    return attribution.attributed_orders(i.attributions, i.deliveries if with_value else None, i.vertical_stores, cfg)


# Core builds --------------------------------------------------------------------------------

def search_base_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """The cleaned search log."""
    return _base(_inputs(spark, input_dir))


def term_volume_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exact sessions per normalized term with the running total."""
    return volume.term_volume(_base(_inputs(spark, input_dir)))


def _gate_open(i: Inputs) -> bool:
    return refresh.intents_ready_check(i.term_intents).first()["return_code"] == 0


def _buckets_written(spark: SparkSession, input_dir: str, cfg: SearchConfig) -> DataFrame:
    """Build the bucket table; replace it only when the intent check passes."""
    i = _inputs(spark, input_dir)
    buckets = volume.volume_buckets(_base(i, cfg), cfg)
    if not _gate_open(i):
        return buckets
    root = target_root(spark)
    return read_version(spark, replace_table(buckets, root, BUCKET_TABLE))


def volume_buckets_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exact volume buckets, written as the bucket table."""
    return _buckets_written(spark, input_dir, DEFAULT)


def volume_buckets_approx_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Volume buckets from approximate session counts, written as the bucket table."""
    return _buckets_written(spark, input_dir, DEFAULT.approx())


def intents_ready_check_job(spark: SparkSession, input_dir: str) -> DataFrame:
    return refresh.intents_ready_check(_inputs(spark, input_dir).term_intents)


def attributed_orders_job(spark: SparkSession, input_dir: str) -> DataFrame:
    return _orders(_inputs(spark, input_dir), with_value=True)


def _usage_written(spark: SparkSession, input_dir: str, cfg: SearchConfig) -> DataFrame:
    i = _inputs(spark, input_dir)
    rows = usage.usage_rate(i.visitors, _base(i, cfg), _orders(i, cfg), i.usage_archive, cfg)
    root = target_root(spark)
    return read_version(spark, replace_table(rows, root, USAGE_TABLE, USAGE_PARTITIONING, refresh.made_from(i, cfg)), USAGE_RATE)


def usage_rate_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exact usage funnel plus archive, written as the usage table."""
    return _usage_written(spark, input_dir, DEFAULT)


def usage_rate_approx_job(spark: SparkSession, input_dir: str) -> DataFrame:
    return _usage_written(spark, input_dir, DEFAULT.approx())


def _dashboard_written(spark: SparkSession, input_dir: str, cfg: SearchConfig) -> DataFrame:
    i = _inputs(spark, input_dir)
    root = target_root(spark)
    if not _gate_open(i):
        raise refresh.IntentsNotReady([(BUCKET_TABLE, "skipped", None), (DASHBOARD_TABLE, "skipped", None)])
    buckets = read_version(spark, replace_table(volume.volume_buckets(_base(i, cfg), cfg), root, BUCKET_TABLE))
    rows = dashboard.term_dashboard(_base(i, cfg), buckets, i.term_intents, i.dashboard_archive, cfg)
    return read_version(spark, replace_table(rows, root, DASHBOARD_TABLE), TERM_DASHBOARD)


def term_dashboard_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exact term dashboard plus archive, written after the bucket table it reads."""
    return _dashboard_written(spark, input_dir, DEFAULT)


def term_dashboard_approx_job(spark: SparkSession, input_dir: str) -> DataFrame:
    return _dashboard_written(spark, input_dir, DEFAULT.approx())


def daily_refresh_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """The daily batch; returns one report row per table."""
    return refresh.daily_refresh(_inputs(spark, input_dir), target_root(spark))


def refresh_rerun_after_stop_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stop a daily refresh midway through a table write, then rerun it from the start."""
    return refresh.rerun_after_stop(_inputs(spark, input_dir), target_root(spark))


def usage_rate_incremental_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recompute only the last four days of the published usage table; returns the table's contents.

    The other days are copied from it into a new version, so a stopped run changes nothing. A table that was not
    built from these inputs with exact counts is built whole.
    """
    i = _inputs(spark, input_dir)
    path = published_version(spark, USAGE_TABLE, refresh.made_from(i, DEFAULT))
    if path is None:
        return _usage_written(spark, input_dir, DEFAULT)
    lo, hi = usage_analytics.refresh_window(i.visitors)
    recent = usage_analytics.usage_for_days(i.visitors, _base(i), _orders(i), i.usage_archive, lo, hi)
    kept = read_version(spark, path, USAGE_RATE).where((F.col("dte") < F.lit(lo)) | (F.col("dte") > F.lit(hi)))
    merged = replace_table(kept.unionByName(recent), target_root(spark), USAGE_TABLE, USAGE_PARTITIONING, refresh.made_from(i, DEFAULT))
    return read_version(spark, merged, USAGE_RATE)


def catalog_refresh_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Refresh the dashboard tables by name, from and to the schemas that two settings name.

    The input folder's tables are first made known in ``searchlens.source_schema``; the results appear in
    ``searchlens.target_schema``.
    """
    source = spark.conf.get("searchlens.source_schema", "search_source")
    target = spark.conf.get("searchlens.target_schema", "search_dashboards")
    attach_inputs(spark, input_dir, source)
    return catalog.catalog_refresh(spark, source, target, target_root(spark))


def archive_rollover_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Freeze the live days of 2023 into the archives."""
    return rollover.archive_rollover(_inputs(spark, input_dir), target_root(spark), date(2024, 1, 1))


def active_devices_cube_job(spark: SparkSession, input_dir: str) -> DataFrame:
    i = _inputs(spark, input_dir)
    return devices.active_devices_cube(i.visitors, _base(i), _orders(i))


def search_log_intake_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the log from October 2023 to January 2024 into a clean table by day."""
    return intake.search_log_intake(_inputs(spark, input_dir).search_events, target_root(spark), date(2023, 10, 5), date(2024, 2, 1))


def usage_rate_local_day_job(spark: SparkSession, input_dir: str) -> DataFrame:
    i = _inputs(spark, input_dir)
    return local_usage.usage_rate_local_day(i.visitors, i.search_events, i.districts, i.attributions, i.vertical_stores,
                                            i.usage_archive, i.submarket_time_zones)


def dashboard_reconciliation_daily_job(spark: SparkSession, input_dir: str) -> DataFrame:
    i = _inputs(spark, input_dir)
    base = _base(i)
    return reconciliation.dashboard_reconciliation_daily(
        base, i.visitors, usage.usage_live(i.visitors, base, _orders(i)), i.usage_archive,
        dashboard.dashboard_live(base, volume.volume_buckets(base), i.term_intents), i.dashboard_archive)


def search_demand_forecast_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Search sessions expected in the first half of February 2024."""
    return forecast.search_demand_forecast(_base(_inputs(spark, input_dir)), DEFAULT.cutover, date(2024, 1, 31))


# What searches lead to ----------------------------------------------------------------------

def term_search_to_order_funnel_job(spark: SparkSession, input_dir: str) -> DataFrame:
    i = _inputs(spark, input_dir)
    return journeys.term_search_to_order_funnel(_base(i), i.attributions)


def session_journeys_job(spark: SparkSession, input_dir: str) -> DataFrame:
    i = _inputs(spark, input_dir)
    return journeys.session_journeys(_base(i), i.attributions, i.deliveries)


def term_top_stores_job(spark: SparkSession, input_dir: str) -> DataFrame:
    i = _inputs(spark, input_dir)
    return journeys.term_top_stores(_base(i), i.attributions)


def search_assisted_orders_job(spark: SparkSession, input_dir: str) -> DataFrame:
    i = _inputs(spark, input_dir)
    return journeys.search_assisted_orders(_base(i), i.attributions, i.deliveries)


# Funnels ------------------------------------------------------------------------------------

def term_funnel_daily_job(spark, input_dir):
    return funnels.term_funnel_daily(_base(_inputs(spark, input_dir)))


def term_funnel_totals_job(spark, input_dir):
    return funnels.term_funnel_totals(_base(_inputs(spark, input_dir)))


def country_funnel_daily_job(spark, input_dir):
    return funnels.country_funnel_daily(_base(_inputs(spark, input_dir)))


def district_funnel_daily_job(spark, input_dir):
    return funnels.district_funnel_daily(_base(_inputs(spark, input_dir)))


def origin_mix_daily_job(spark, input_dir):
    return funnels.origin_mix_daily(_base(_inputs(spark, input_dir)))


def logged_out_share_daily_job(spark, input_dir):
    return funnels.logged_out_share_daily(_base(_inputs(spark, input_dir)))


def search_type_mix_daily_job(spark, input_dir):
    return funnels.search_type_mix_daily(_base(_inputs(spark, input_dir)))


def zero_result_rate_daily_job(spark, input_dir):
    return funnels.zero_result_rate_daily(_base(_inputs(spark, input_dir)))


def search_hour_profile_job(spark, input_dir):
    return funnels.search_hour_profile(_base(_inputs(spark, input_dir)))


def funnel_by_bucket_daily_job(spark, input_dir):
    i = _inputs(spark, input_dir)
    base = _base(i)
    return funnels.funnel_by_bucket_daily(base, volume.volume_buckets(base))


# Term analytics -----------------------------------------------------------------------------

def term_variants_job(spark, input_dir):
    return terms.term_variants(_kept(_inputs(spark, input_dir)))


def term_variant_clusters_job(spark, input_dir):
    return terms.term_variant_clusters(_kept(_inputs(spark, input_dir)))


def spelling_corrections_job(spark, input_dir):
    return spelling.spelling_corrections(_base(_inputs(spark, input_dir)))


def search_suggestions_job(spark, input_dir):
    return search_box.search_suggestions(_base(_inputs(spark, input_dir)))


def zero_result_rescues_job(spark, input_dir):
    return search_box.zero_result_rescues(_base(_inputs(spark, input_dir)))


def term_audience_overlap_approx_job(spark, input_dir):
    return audiences.term_audience_overlap(_base(_inputs(spark, input_dir)))


def parent_term_narrowing_job(spark, input_dir):
    return terms.parent_term_narrowing(_kept(_inputs(spark, input_dir)))


def reformulation_pairs_job(spark, input_dir):
    return terms.reformulation_pairs(_base(_inputs(spark, input_dir)))


def session_depth_job(spark, input_dir):
    return terms.session_depth(_base(_inputs(spark, input_dir)))


def term_rank_daily_job(spark, input_dir):
    return terms.term_rank_daily(_base(_inputs(spark, input_dir)))


def new_terms_daily_job(spark, input_dir):
    return terms.new_terms_daily(_base(_inputs(spark, input_dir)))


def term_trend_weekly_job(spark, input_dir):
    return terms.term_trend_weekly(_base(_inputs(spark, input_dir)))


def emerging_terms_job(spark, input_dir):
    return terms.emerging_terms(_base(_inputs(spark, input_dir)), last_day=date(2024, 1, 31))


def top_zero_result_terms_job(spark, input_dir):
    return terms.top_zero_result_terms(_base(_inputs(spark, input_dir)))


def zero_result_terms_by_district_job(spark, input_dir):
    return terms.zero_result_terms_by_district(_base(_inputs(spark, input_dir)))


def mean_click_position_job(spark, input_dir):
    return terms.mean_click_position(_base(_inputs(spark, input_dir)))


def click_position_histogram_job(spark, input_dir):
    return terms.click_position_histogram(_base(_inputs(spark, input_dir)))


def device_search_frequency_job(spark, input_dir):
    return terms.device_search_frequency(_base(_inputs(spark, input_dir)))


def searcher_retention_job(spark, input_dir):
    return terms.searcher_retention(_base(_inputs(spark, input_dir)))


def bucket_migration_job(spark, input_dir):
    return volume.bucket_migration(_base(_inputs(spark, input_dir)),
                                   (date(2023, 11, 1), date(2023, 11, 28)), (date(2024, 1, 4), date(2024, 1, 31)))


# Intents ------------------------------------------------------------------------------------

def intent_mix_daily_job(spark, input_dir):
    i = _inputs(spark, input_dir)
    return intents.intent_mix_daily(_base(i), i.term_intents)


def intent_funnel_job(spark, input_dir):
    i = _inputs(spark, input_dir)
    return intents.intent_funnel(_base(i), i.term_intents)


def item_store_share_daily_job(spark, input_dir):
    i = _inputs(spark, input_dir)
    base = _base(i)
    return intents.item_store_share_daily(base, volume.volume_buckets(base), i.term_intents)


def intent_coverage_gap_job(spark, input_dir):
    i = _inputs(spark, input_dir)
    return intents.intent_coverage_gap(volume.volume_buckets(_base(i)), i.term_intents)


def intent_case_conflicts_job(spark, input_dir):
    i = _inputs(spark, input_dir)
    return intents.intent_case_conflicts(i.term_intents, volume.term_sessions(_base(i)))


def term_intents_quality_job(spark, input_dir):
    return intents.term_intents_quality(_inputs(spark, input_dir).term_intents)


# Audits -------------------------------------------------------------------------------------

def filter_drop_audit_job(spark, input_dir):
    return audits.filter_drop_audit(_inputs(spark, input_dir).search_events)


def duplicate_search_events_job(spark, input_dir):
    return audits.duplicate_search_events(_inputs(spark, input_dir).search_events)


def search_date_mismatch_job(spark, input_dir):
    return audits.search_date_mismatch(_inputs(spark, input_dir).search_events)


def district_match_audit_job(spark, input_dir):
    i = _inputs(spark, input_dir)
    return audits.district_match_audit(_kept(i), i.districts)


def uncountable_searches_daily_job(spark, input_dir):
    return audits.uncountable_searches_daily(_kept(_inputs(spark, input_dir)))


def visitor_quality_job(spark, input_dir):
    return audits.visitor_quality(_inputs(spark, input_dir).visitors)


def vertical_store_line_conflicts_job(spark, input_dir):
    return audits.vertical_store_line_conflicts(_inputs(spark, input_dir).vertical_stores)


# Orders -------------------------------------------------------------------------------------

def attributed_gmv_by_feature_job(spark, input_dir):
    i = _inputs(spark, input_dir)
    return orders.attributed_gmv_by_feature(i.attributions, i.deliveries)


def attributed_gmv_by_business_line_job(spark, input_dir):
    i = _inputs(spark, input_dir)
    return orders.attributed_gmv_by_business_line(i.attributions, i.deliveries, i.vertical_stores)


def unmatched_attribution_orders_job(spark, input_dir):
    i = _inputs(spark, input_dir)
    return orders.unmatched_attribution_orders(i.attributions, i.deliveries)


def split_cart_deliveries_job(spark, input_dir):
    i = _inputs(spark, input_dir)
    return orders.split_cart_deliveries(i.deliveries, i.attributions)


def search_to_order_latency_job(spark, input_dir):
    i = _inputs(spark, input_dir)
    return orders.search_to_order_latency(i.attributions, _base(i))


def term_order_value_job(spark, input_dir):
    i = _inputs(spark, input_dir)
    return orders.term_order_value(_base(i), _orders(i), i.deliveries)


def gmv_quantiles_approx_job(spark, input_dir):
    return orders.gmv_quantiles_approx(_orders(_inputs(spark, input_dir), with_value=True))


# Usage analytics ----------------------------------------------------------------------------

def usage_ratios_daily_job(spark, input_dir):
    i = _inputs(spark, input_dir)
    return usage_analytics.usage_ratios_daily(i.visitors, _base(i), _orders(i))


def district_search_penetration_job(spark, input_dir):
    i = _inputs(spark, input_dir)
    return usage_analytics.district_search_penetration(i.visitors, _base(i))


def _usage_rows(i: Inputs) -> DataFrame:
    return usage.usage_rate(i.visitors, _base(i), _orders(i), i.usage_archive)


def usage_monthly_rollup_job(spark, input_dir):
    return usage_analytics.usage_monthly_rollup(_usage_rows(_inputs(spark, input_dir)))


def usage_anomaly_flags_job(spark, input_dir):
    return usage_analytics.usage_anomaly_flags(_usage_rows(_inputs(spark, input_dir)))


def archive_overlap_job(spark, input_dir):
    i = _inputs(spark, input_dir)
    live = usage.usage_live(i.visitors, _base(i), _orders(i))
    return usage_analytics.archive_overlap(live, i.usage_archive)


def dashboard_weekly_rollup_job(spark, input_dir):
    i = _inputs(spark, input_dir)
    base = _base(i)
    rows = dashboard.term_dashboard(base, volume.volume_buckets(base), i.term_intents, i.dashboard_archive)
    return usage_analytics.dashboard_weekly_rollup(rows)


# Approximate --------------------------------------------------------------------------------

def distinct_searchers_daily_approx_job(spark, input_dir):
    return approx.distinct_searchers_daily_approx(_base(_inputs(spark, input_dir)))


def heavy_hitter_terms_approx_job(spark, input_dir):
    return approx.heavy_hitter_terms_approx(_base(_inputs(spark, input_dir)))


def weekly_term_reach_approx_job(spark, input_dir):
    return approx.weekly_term_reach_approx(_base(_inputs(spark, input_dir)))


def weekly_visitors_approx_job(spark, input_dir):
    return approx.weekly_visitors_approx(_inputs(spark, input_dir).visitors)


def result_count_quantiles_approx_job(spark, input_dir):
    return approx.result_count_quantiles_approx(_base(_inputs(spark, input_dir)))


# Streams ------------------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, name: str, input_dir: str) -> tuple[str, str]:
    """Stable output and progress folders of one stream over one input folder, so a rerun resumes.

    The progress folder sits beside the output table under the same root, so the two are kept
    or cleared together and a new table never inherits old progress.
    """
    
    key = f"{name}-{hashlib.sha1(input_dir.rstrip('/').encode()).hexdigest()[:12]}"
    root = f"{target_root(spark)}/streams"
    return f"{root}/{key}", f"{root}/_progress/{key}"


def _run_stream(spark, name, input_dir, start, columns, read=lambda spark, path: spark.read.parquet(path), **kw) -> DataFrame:
    from searchlens.streaming.jobs import run_to_end

    out, ck = _stream_paths(spark, name, input_dir)
    run_to_end(start(spark, input_dir, output_path=out, checkpoint_path=ck, **kw))
    return read(spark, out).select(*columns)


def search_base_stream_job(spark, input_dir):
    """Stream the search log through the cleaning rules into an append-only base table."""
    from searchlens.streaming.jobs import start_search_base_stream

    return _run_stream(spark, "search_base_stream", input_dir, start_search_base_stream, sb.BASE_COLUMNS)


def attributed_orders_stream_job(spark, input_dir):
    from searchlens.streaming.jobs import start_attributed_orders_stream

    return _run_stream(spark, "attributed_orders_stream", input_dir, start_attributed_orders_stream,
                       attribution.ORDER_COLUMNS)


def term_volume_stream_job(spark, input_dir):
    from searchlens.streaming.jobs import start_term_volume_stream, term_volume_so_far

    return _run_stream(spark, "term_volume_stream", input_dir, start_term_volume_stream,
                       ["search_term", "search_sessions"], read=term_volume_so_far)


def hourly_search_volume_stream_job(spark, input_dir):
    from searchlens.streaming.jobs import start_hourly_search_volume_stream

    return _run_stream(spark, "hourly_search_volume_stream", input_dir, start_hourly_search_volume_stream,
                       ["window_start", "platform", "searches", "search_sessions"])


def term_dashboard_stream_job(spark, input_dir):
    """Live dashboard maintained from the search stream, over the bucket table written first."""
    from searchlens.streaming.jobs import start_term_dashboard_stream

    buckets = volume_buckets_job(spark, input_dir)
    return _run_stream(spark, "term_dashboard_stream", input_dir, start_term_dashboard_stream,
                       list(dashboard.KEYS) + list(dashboard.DASHBOARD_MEASURES), buckets=buckets)


def usage_rate_stream_job(spark, input_dir):
    from searchlens.streaming.jobs import start_usage_rate_stream

    return _run_stream(spark, "usage_rate_stream", input_dir, start_usage_rate_stream, USAGE_RATE.fieldNames())


# Intent models ------------------------------------------------------------------------------

def item_intent_model_job(spark, input_dir):
    """Item/store intent predicted from text for live terms without an intent row."""
    from searchlens.plans import intent_models

    i = _inputs(spark, input_dir)
    return intent_models.item_intent_model(_base(i), i.term_intents)


def vertical_intent_model_job(spark, input_dir):
    """Five vertical scores predicted from text for live terms without an intent row."""
    from searchlens.plans import intent_models

    i = _inputs(spark, input_dir)
    return intent_models.vertical_intent_model(_base(i), i.term_intents)


# Headline numbers -----------------------------------------------------------------------------

def daily_search_kpis_job(spark, input_dir):
    """Searches, sessions, devices, funnel rates and credited orders per day."""
    from searchlens.plans import kpis

    i = _inputs(spark, input_dir)
    return kpis.daily_search_kpis(_base(i), _orders(i))
