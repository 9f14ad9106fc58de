"""Moving the cutover forward: older live days are frozen into the archives.

Later builds then read less of the log, while the published usage history stays
the same. That is checked before the new archives are published.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.config import DEFAULT, SearchConfig
from searchlens.operators.bags import bag_checksum
from searchlens.plans.attribution import attributed_orders
from searchlens.plans.dashboard import dashboard_live
from searchlens.plans.search_base import search_base
from searchlens.plans.usage import append_usage_archive, usage_live
from searchlens.plans.volume import volume_buckets
from searchlens.session import checkpoint_root
from searchlens.sources.tables import Inputs, new_version, publish

# Names under which the new archives are published; the old ones stay as they are.
ROLLED = {"usage_archive": "usage_archive_rolled", "dashboard_archive": "dashboard_archive_rolled"}


class HistoryChanged(RuntimeError):
    """The usage table rebuilt from the new archive differs from the one before."""


def rolled_archive(archive: DataFrame, live: DataFrame, new_cutover: date) -> DataFrame:
    """``archive`` with the ``live`` rows dated before ``new_cutover``; columns it lacked are NULL in its own rows."""
    return archive.unionByName(live.where(F.col("dte") < F.lit(new_cutover)), allowMissingColumns=True)


def live_usage(inputs: Inputs, cfg: SearchConfig) -> DataFrame:
    base = search_base(inputs.search_events, inputs.districts, cfg)
    return usage_live(inputs.visitors, base, attributed_orders(inputs.attributions, None, inputs.vertical_stores, cfg), cfg)


def archive_rollover(inputs: Inputs, target_root: str, new_cutover: date, cfg: SearchConfig = DEFAULT) -> DataFrame:
    """Write both archives with the live days from ``cfg.cutover`` to ``new_cutover`` added, and publish them.

    Raises ``HistoryChanged``, with nothing published, if the usage table
    rebuilt with the new cutover and archive is not the same bag of rows as
    before. After a rollover to the same day there are no live rows left to add.
    Returns ``archive_name, dte, row_count, search_sessions``.
    """
    spark = inputs.spark
    checkpoint_root(spark)
    usage = live_usage(inputs, cfg).checkpoint()
    base = search_base(inputs.search_events, inputs.districts, cfg)
    dashboard = dashboard_live(base, volume_buckets(base, cfg), inputs.term_intents, cfg)
    paths = {}
    for name, live in (("usage_archive", usage), ("dashboard_archive", dashboard)):
        paths[name] = new_version(target_root, ROLLED[name])
        rolled_archive(inputs.table(name), live, new_cutover).write.parquet(paths[name])
    rolled = {name: spark.read.parquet(path) for name, path in paths.items()}
    before = append_usage_archive(usage, inputs.usage_archive)
    after = append_usage_archive(live_usage(inputs, replace(cfg, cutover=new_cutover)), rolled["usage_archive"])
    if bag_checksum(before) != bag_checksum(after):
        raise HistoryChanged(f"usage differs after a rollover to {new_cutover}; the archives stay in {paths} unpublished")
    for name, path in paths.items():
        publish(spark, ROLLED[name], path)
    days = [df.groupBy(F.lit(name).alias("archive_name"), "dte").agg(F.count("*").alias("row_count"), F.sum("search_sessions").alias("search_sessions"))
            for name, df in rolled.items()]
    return days[0].union(days[1])
