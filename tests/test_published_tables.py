"""Tables published by name, the rollover of the archives and the incremental usage table."""

import datetime as dt
import os
import tempfile
from dataclasses import replace

import pytest

from recount import Recount, same_rows
from searchlens import jobs
from searchlens.config import BUCKET_TABLE, DASHBOARD_TABLE, DEFAULT, USAGE_TABLE
from searchlens.operators.bags import bag_checksum
from searchlens.plans import catalog, rollover
from searchlens.sources.catalog import attach_inputs, table_name
from searchlens.sources.tables import Inputs

TABLES = (BUCKET_TABLE, USAGE_TABLE, DASHBOARD_TABLE)


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def contents(spark, schema):
    return {name: bag_checksum(spark.table(table_name(schema, name))) for name in TABLES}


def test_refresh_from_one_schema_to_another(spark, small, folder):
    attach_inputs(spark, small, "raw")
    spark.sql("CREATE DATABASE shown")
    spark.sql(f"CREATE TABLE shown.{BUCKET_TABLE} USING parquet AS SELECT 'older' AS of_another_form")
    spark.sql("CREATE VIEW shown.kept AS SELECT 1 AS one")
    report = [tuple(r) for r in catalog.catalog_refresh(spark, "raw", "shown", folder).collect()]
    recount = Recount(small)
    archive = recount.rows("usage_archive")
    same_rows(spark.table(f"shown.{USAGE_TABLE}"), recount.usage() + [tuple(r.values()) for r in archive])
    same_rows(spark.table(f"shown.{BUCKET_TABLE}").select("search_term", "volume_bucket"), list(recount.buckets.items()))
    archived = recount.rows("dashboard_archive")
    assert report[2][:2] == (DASHBOARD_TABLE, len(recount.dashboard()) + len(archived))
    assert report[0] == (BUCKET_TABLE, len(recount.sessions), sum(recount.sessions.values()))
    assert {t.name for t in spark.catalog.listTables("shown")} == {*TABLES, "kept"}
    before = contents(spark, "shown")
    assert [tuple(r) for r in catalog.catalog_refresh(spark, "raw", "shown", folder).collect()] == report
    assert contents(spark, "shown") == before


def test_checksums_tell_bags_apart(spark):
    rows = [(1, None, "x"), (1, "x", None), (2, "", "x"), (1, None, "x")]
    schema = "a int, b string, c string"
    whole = bag_checksum(spark.createDataFrame(rows, schema))
    assert whole == bag_checksum(spark.createDataFrame(rows[::-1], schema).repartition(3))
    others = [rows[:3], [*rows[:3], rows[1]], [*rows[:3], (1, "", "x")], [*rows[:2], (2, None, "x"), rows[3]]]
    assert len({whole, *(bag_checksum(spark.createDataFrame(o, schema)) for o in others)}) == 5


class Rolled(Inputs):
    """Inputs whose archives are those of an earlier rollover."""

    def table(self, name):
        return self.spark.table(rollover.ROLLED[name]) if name in rollover.ROLLED else super().table(name)


def test_rollover_moves_live_days_once(spark, small, folder):
    day, recount = dt.date(2024, 1, 1), Recount(small)
    found = rollover.archive_rollover(Inputs(spark, small), folder, day)
    wanted = {}
    for name, live in (("usage_archive", [(r[0], r[7]) for r in recount.usage()]), ("dashboard_archive", [(r[0], r[19]) for r in recount.dashboard()])):
        for dte, sessions in [(r["dte"], r["search_sessions"]) for r in recount.rows(name)] + [r for r in live if r[0] < day]:
            wanted.setdefault((name, dte), []).append(sessions)
    same_rows(found, [(*key, len(v), sum(x for x in v if x is not None) if set(v) != {None} else None) for key, v in wanted.items()])
    first = {name: bag_checksum(spark.table(rolled)) for name, rolled in rollover.ROLLED.items()}
    rollover.archive_rollover(Rolled(spark, small), folder, day, replace(DEFAULT, cutover=day)).collect()
    assert {name: bag_checksum(spark.table(rolled)) for name, rolled in rollover.ROLLED.items()} == first


def test_incremental_usage_merges_into_the_published_table(spark, small):
    spark.sql(f"DROP VIEW IF EXISTS {USAGE_TABLE}")
    whole = bag_checksum(jobs.usage_rate_incremental_job(spark, small))
    merged = jobs.usage_rate_incremental_job(spark, small)
    assert bag_checksum(merged) == whole == bag_checksum(spark.table(USAGE_TABLE).select(*merged.columns))
    recount = Recount(small)
    same_rows(merged, recount.usage() + [tuple(r.values()) for r in recount.rows("usage_archive")])
