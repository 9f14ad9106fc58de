"""Hand-built edge cases of the cleaning, bucket, intent and funnel rules.

All rows here are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import search, table
from searchlens.config import SearchConfig
from searchlens.functions.columns import at_most_share, local_day
from searchlens.operators.cumulative import with_cumulative_volume
from searchlens.plans import usage


def _buckets_of(spark, volumes):
    df = spark.createDataFrame([(f"t{i}", v) for i, v in enumerate(volumes)], "search_term string, search_sessions long")
    out = with_cumulative_volume(df, bucket_col="volume_bucket", cuts=SearchConfig().bucket_cuts)
    rows = sorted(out.collect(), key=lambda r: int(r.search_term[1:]))
    return [r.volume_cum_sum for r in rows], [r.volume_bucket for r in rows]


def _districts(spark):
    return table(spark, "districts", [{"district_id": 1, "district_name": "Downtown", "submarket_name": "m"}])


def test_bucket_edges_are_inclusive(spark):
    cums, buckets = _buckets_of(spark, [57, 23, 10, 6, 4])
    assert cums == [57, 80, 90, 96, 100]
    assert buckets == ["head", "torso", "tail", "long tail", "long tail"]


def test_tied_terms_share_running_total_and_bucket(spark):
    cums, buckets = _buckets_of(spark, [50, 20, 20, 10])
    assert cums == [50, 90, 90, 100]
    assert buckets == ["head", "tail", "tail", "long tail"]


def test_one_dominant_term_leaves_head_empty(spark):
    _, buckets = _buckets_of(spark, [70, 30])
    assert buckets == ["torso", "long tail"]


def test_zero_total_makes_every_term_head(spark):
    _, buckets = _buckets_of(spark, [0, 0])
    assert buckets == ["head", "head"]


def test_share_comparison_is_exact_in_decimal(spark):
    df = spark.createDataFrame([(57, 100)], "c long, t long")
    assert df.select(at_most_share(F.col("c"), F.col("t"), Decimal("0.57"))).first()[0] is True


def test_pacific_dates_follow_daylight_saving(spark):
    ts = [dt.datetime(2024, 1, 10, 7, 59, 59), dt.datetime(2024, 1, 10, 8, 0), dt.datetime(2024, 7, 10, 6, 59, 59),
          dt.datetime(2024, 7, 10, 7, 0)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    days = [r[0].day for r in df.select(local_day(F.col("t"), "America/Los_Angeles")).collect()]
    assert days == [9, 10, 9, 10]
