"""Streams end equal to their batch builds, also when rows arrive across restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import search, table
from searchlens import jobs
from searchlens.plans import reference_sql as ref
from searchlens.streaming import jobs as streams

STREAMED = ("search_events", "attributions", "visitors")


def _split_inputs(spark, source: str) -> tuple[str, callable]:
    """An input folder whose streamed tables get their rows in two files, the second added later."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(source):
        if name.removesuffix(".parquet") not in STREAMED:
            os.symlink(os.path.join(source, name), os.path.join(root, name))
    halves = {}
    for t in STREAMED:
        df = spark.read.parquet(os.path.join(source, f"{t}.parquet"))
        first, second = df.randomSplit([0.5, 0.5], seed=11)
        halves[t] = second
        first.coalesce(1).write.parquet(os.path.join(root, f"{t}.parquet"))

    def add_second_half():
        for t, second in halves.items():
            second.coalesce(1).write.mode("append").parquet(os.path.join(root, f"{t}.parquet"))

    return root, add_second_half


CASES = [
    ("search_base", streams.start_search_base_stream, ref.SEARCH_BASE_STREAM_SQL, {}),
    ("attributed_orders", streams.start_attributed_orders_stream, ref.ATTRIBUTED_ORDERS_STREAM_SQL, {}),
    ("term_volume", streams.start_term_volume_stream, ref.TERM_VOLUME_STREAM_SQL, {"read": streams.term_volume_so_far}),
    ("hourly_search_volume", streams.start_hourly_search_volume_stream, ref.HOURLY_SEARCH_VOLUME_STREAM_SQL, {}),
    ("usage_rate", streams.start_usage_rate_stream, "SELECT * FROM usage_live", {}),
    ("term_dashboard", streams.start_term_dashboard_stream, "SELECT * FROM dashboard_live", {"buckets": True}),
]


def test_stream_job_rerun_resumes_to_same_table(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    first = sorted(map(tuple, jobs.term_volume_stream_job(spark, source).collect()), key=repr)
    again = sorted(map(tuple, jobs.term_volume_stream_job(spark, source).collect()), key=repr)
    assert first and first == again


def test_trigger_writes_only_terms_with_new_searches(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table(spark, "districts", []).write.parquet(f"{root}/districts.parquet")
    for n, terms in enumerate((["pizza", "sushi", None], ["pizza", "tacos"], ["tacos", "pizza"])):
        rows = [search(search_term=t, session_id=f"s{min(n, 1)}") for t in terms]
        table(spark, "search_events", rows).write.mode("append").parquet(f"{root}/search_events.parquet")
        streams.run_to_end(streams.start_term_volume_stream(spark, root, f"{root}/out", f"{root}/ck"))
    added = [{tuple(r) for r in spark.read.parquet(f"{root}/out/_batch={n}").collect()} for n in range(3)]
    assert added == [{("pizza", 1), ("sushi", 1), (None, 0)}, {("pizza", 1), ("tacos", 1)}, set()]
    assert {tuple(r) for r in streams.term_volume_so_far(spark, f"{root}/out").collect()} == {("pizza", 2), ("sushi", 1), ("tacos", 1), (None, 0)}


def test_trigger_replaces_only_the_days_it_has_rows_for(spark):
    day = F.to_date("window_start")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def run(text):
        spark.sql(f"SELECT timestamp_ntz'{text}' AS window_start").write.mode("append").parquet(f"{root}/in")
        rows = spark.readStream.schema("window_start timestamp_ntz").parquet(f"{root}/in")
        count = lambda kept: kept.groupBy("window_start").count()
        streams.run_to_end(streams._write_days(rows, day, count, day, f"{root}/out", f"{root}/ck", True))
        return {d: sorted(os.listdir(f"{root}/out/{d}")) for d in os.listdir(f"{root}/out") if d.startswith("_day=")}

    first = run("2024-01-01 05:00:00")
    second = run("2024-01-02 05:00:00")
    third = run("2024-01-02 05:00:00")
    assert first["_day=2024-01-01"] == third["_day=2024-01-01"] and second["_day=2024-01-02"] != third["_day=2024-01-02"]
    assert sorted(r["count"] for r in spark.read.parquet(f"{root}/out").collect()) == [1, 2]
