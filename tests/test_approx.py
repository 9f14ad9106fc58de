"""Approximate modes stay within the allowed error of exact counts."""

import pytest
from pyspark.sql import functions as F

from searchlens import jobs
from searchlens.session import target_root
from searchlens.functions.columns import week_start
from searchlens.plans import approx
from searchlens.sources.tables import Inputs


def _within(est, exact):
    return abs(est - exact) <= max(2, 0.15 * exact)


def _key(row, cols):
    return tuple(row[c] for c in cols)


def test_volume_buckets_approx(spark, sf001):
    exact = {r.search_term: r.search_sessions for r in jobs.volume_buckets_job(spark, sf001).collect()}
    rows = jobs.volume_buckets_approx_job(spark, sf001).collect()
    assert len(rows) == len(exact)
    assert all(_within(r.search_sessions, exact[r.search_term]) for r in rows)
    # Cumulative values and buckets follow the estimates exactly.
    total = sum(r.search_sessions for r in rows)
    for r in rows:
        assert r.volume_cum_sum == sum(x.search_sessions for x in rows if x.search_sessions >= r.search_sessions)
        share = r.volume_cum_sum * 100
        want = "head" if share <= 57 * total else "torso" if share <= 80 * total else "tail" if share <= 90 * total else "long tail"
        assert r.volume_bucket == want


def check_heavy_hitters(rows, counts, n, error_share):
    reported = {r.search_term: r.estimated_rows for r in rows}
    assert len(reported) == len(rows)
    for term, c in counts.items():
        if c > n / 100:
            assert term in reported
    for term, est in reported.items():
        assert counts[term] > n / 500
        assert counts[term] <= est <= counts[term] + n * error_share


def test_weekly_visitors_approx(spark, sf001):
    from searchlens.plans import approx as A

    v = Inputs(spark, sf001).visitors.where(F.col("event_date") >= "2023-11-01")
    exact = {(r.w, r.platform): (r.pairs, r.devices) for r in v.groupBy(
        week_start(F.col("event_date")).alias("w"), "platform").agg(
        F.count_distinct("device_id", "event_date").alias("pairs"), F.count_distinct("device_id").alias("devices")).collect()}
    rows = A.weekly_visitors_approx(Inputs(spark, sf001).visitors).collect()
    assert len(rows) == len(exact)
    for r in rows:
        pairs, devices = exact[(r.week_start, r.platform)]
        assert r.visit_days == pairs and _within(r.devices, devices)


def test_gmv_quantiles_within_rank_error(spark, sf001):
    out = jobs.gmv_quantiles_approx_job(spark, sf001).collect()
    orders = jobs.attributed_orders_job(spark, sf001).where(F.col("gmv").isNotNull()).collect()
    vals = {}
    for r in orders:
        vals.setdefault(r.product_feature, []).append(r.gmv)
    assert {r.product_feature for r in out} == set(vals)
    for r in out:
        xs = sorted(vals[r.product_feature])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            slack = max(1, 0.01 * n)
            lo, hi = max(1, int(q * n - slack)), min(n, int(q * n + slack) + 1)
            assert v in xs[lo - 1:hi]
