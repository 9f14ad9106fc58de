"""Structured Streaming versions of the builds.

Appending streams (the cleaned search log, enriched checkouts) write to a
Parquet file sink, whose commit log together with the checkpoint makes every
row land exactly once across restarts. The streams of daily tables keep what
arrived as files by day, and each trigger rebuilds and replaces only the days
it has rows for. Replaying a trigger after a restart rewrites its own files,
so nothing counts twice. The term volume, whose groups span all days, keeps
its distinct ids in Spark's state store and writes what each trigger adds.
Late rows always count, and no window is closed early.

Every ``start_*`` function returns the running query; ``run_to_end`` drives
it over everything available and waits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from searchlens.config import DEFAULT, SearchConfig
from searchlens.functions.columns import event_day
from searchlens.plans import attribution, dashboard, search_base as sb, usage
from searchlens.sources.tables import replace_partitions, scan_table
from searchlens.streaming.sources import stream_table


def _write_append(df: DataFrame, output_path: str, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _write_days(rows: DataFrame, day: Column, build: Callable[[DataFrame], DataFrame], built_day: Column,
                output_path: str, checkpoint_path: str, available_now: bool, rebuild_all_first: bool = False) -> StreamingQuery:
    """Keep the rows of a stream by ``day`` and replace, per trigger, what ``build`` makes of the days that changed.

    ``built_day`` is the day of a built row. With ``rebuild_all_first`` the first trigger rebuilds every day,
    for builds whose lookup tables may have changed since the last run.
    """
    received = f"{checkpoint_path}/received"
    all_days = rebuild_all_first

    def sink(batch: DataFrame, epoch: int) -> None:
        nonlocal all_days
        arrived = batch.withColumns({"_batch": F.lit(epoch), "_day": day})
        # Written where the rows are, since a day's arrivals may be too many for one task.
        arrived.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_batch", "_day").parquet(received)
        kept = batch.sparkSession.read.schema(arrived.schema).parquet(received)
        if not all_days:
            # One value per day, from the folder names.
            changed = [r["_day"] for r in kept.where(F.col("_batch") == epoch).select("_day").distinct().collect()]
            kept = kept.where(F.col("_day").isin(changed))
        built = build(kept.drop("_batch", "_day"))
        replace_partitions(built.withColumn("_day", built_day), output_path, ("_day",))
        all_days = False

    writer = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _base_stream(spark: SparkSession, input_root: str, cfg: SearchConfig, max_files: int | None) -> DataFrame:
    return sb.search_base(stream_table(spark, input_root, "search_events", max_files),
                          scan_table(spark, input_root, "districts"), cfg)


def start_search_base_stream(spark: SparkSession, input_root: str, output_path: str, checkpoint_path: str,
                             cfg: SearchConfig = DEFAULT, available_now: bool = True,
                             max_files: int | None = None) -> StreamingQuery:
    """Append each arriving kept search, cleaned, to the base table."""
    return _write_append(_base_stream(spark, input_root, cfg, max_files), output_path, checkpoint_path, available_now)


def start_attributed_orders_stream(spark: SparkSession, input_root: str, output_path: str, checkpoint_path: str,
                                   cfg: SearchConfig = DEFAULT, available_now: bool = True,
                                   max_files: int | None = None) -> StreamingQuery:
    """Append credited checkouts enriched with order value and vertical store (fixed lookups)."""
    orders = attribution.attributed_orders(
        stream_table(spark, input_root, "attributions", max_files),
        scan_table(spark, input_root, "deliveries"), scan_table(spark, input_root, "vertical_stores"), cfg)
    return _write_append(orders, output_path, checkpoint_path, available_now)


def start_term_volume_stream(spark: SparkSession, input_root: str, output_path: str, checkpoint_path: str,
                             cfg: SearchConfig = DEFAULT, available_now: bool = True,
                             max_files: int | None = None) -> StreamingQuery:
    """Exact distinct search ids per term; ``term_volume_so_far`` reads the result.

    State holds one entry per (term, id), so each counts in the trigger that first sees it. A trigger writes only the
    terms that it has new ids for, in a folder of its own, which a repeated trigger replaces.
    """
    new = _base_stream(spark, input_root, cfg, max_files).select("search_term", "search_id").dropDuplicates(["search_term", "search_id"])

    def sink(batch: DataFrame, epoch: int) -> None:
        batch.groupBy("search_term").agg(F.count("search_id").alias("search_sessions")).write.mode("overwrite").parquet(f"{output_path}/_batch={epoch}")

    writer = new.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def term_volume_so_far(spark: SparkSession, output_path: str) -> DataFrame:
    """Search sessions per term of all triggers that ``start_term_volume_stream`` has finished."""
    added = spark.read.schema("search_term string, search_sessions bigint, _batch bigint").parquet(output_path)
    return added.groupBy("search_term").agg(F.sum("search_sessions").alias("search_sessions"))


def start_hourly_search_volume_stream(spark: SparkSession, input_root: str, output_path: str, checkpoint_path: str,
                                      cfg: SearchConfig = DEFAULT, available_now: bool = True,
                                      max_files: int | None = None) -> StreamingQuery:
    """Searches and exact distinct search ids per hour and platform."""
    # Whole hours of the zoneless clock; date_trunc would go through the session's time zone.
    start = F.col("search_event_start_timestamp")
    hour = start - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(start), F.extract(F.lit("SECOND"), start))
    rows = _base_stream(spark, input_root, cfg, max_files).select(hour.alias("window_start"), "platform", "search_id")

    def build(kept: DataFrame) -> DataFrame:
        per_id = kept.groupBy("window_start", "platform", "search_id").agg(F.count("*").alias("_rows"))
        return per_id.groupBy("window_start", "platform").agg(
            F.sum("_rows").cast("long").alias("searches"), F.count("search_id").alias("search_sessions"))

    day = F.to_date("window_start")
    return _write_days(rows, day, build, day, output_path, checkpoint_path, available_now)


def start_term_dashboard_stream(spark: SparkSession, input_root: str, output_path: str, checkpoint_path: str,
                                buckets: DataFrame, cfg: SearchConfig = DEFAULT, available_now: bool = True,
                                max_files: int | None = None) -> StreamingQuery:
    """Live dashboard rows; the bucket table and intents are fixed lookups of one run."""
    intents = scan_table(spark, input_root, "term_intents")

    def build(kept: DataFrame) -> DataFrame:
        return dashboard.dashboard_live(kept, buckets, intents, cfg)

    return _write_days(_base_stream(spark, input_root, cfg, max_files), event_day(F.col("search_event_start_timestamp")), build,
                       F.col("dte"), output_path, checkpoint_path, available_now, rebuild_all_first=True)


def start_usage_rate_stream(spark: SparkSession, input_root: str, output_path: str, checkpoint_path: str,
                            cfg: SearchConfig = DEFAULT, available_now: bool = True,
                            max_files: int | None = None) -> StreamingQuery:
    """Live usage rows from three streams: visitors, searches and credited checkouts.

    The streams are stacked, not joined, so a search or checkout counts
    whichever side arrives first; a trigger joins the days it has rows for.
    """
    vd = usage.visitor_days(stream_table(spark, input_root, "visitors", max_files), cfg, distinct=False).withColumn(
        "_visit", F.lit(True))
    orders = attribution.attributed_orders(stream_table(spark, input_root, "attributions", max_files), None,
                                           scan_table(spark, input_root, "vertical_stores"), cfg)
    activity = usage.activity_rows(_base_stream(spark, input_root, cfg, max_files), orders)
    stacked = vd.unionByName(activity, allowMissingColumns=True)

    def build(kept: DataFrame) -> DataFrame:
        visits = kept.where(F.col("_visit")).select(*usage.KEYS, "device_id").distinct()
        activity = kept.where(F.col("_visit").isNull()).drop("_visit", *usage.KEYS[1:])
        return usage.usage_from_activity(visits, activity, cfg)

    return _write_days(stacked, F.col("dte"), build, F.col("dte"), output_path, checkpoint_path, available_now)
