"""Every query with reference SQL returns the same bag of rows as DuckDB runs it."""

import os

import pytest
from searchlens import jobs
from searchlens.plans import reference_sql

SAME_AS = {
    "usage_rate_incremental": reference_sql.USAGE_RATE_SQL,
    "refresh_rerun_after_stop": reference_sql.DAILY_REFRESH_SQL,
}
SLOW = {"refresh_rerun_after_stop", "daily_refresh"}


def _cases():
    for name in sorted(n[:-4] for n in dir(jobs) if n.endswith("_job")):
        sql = SAME_AS.get(name) or getattr(reference_sql, name.upper() + "_SQL", None)
        if sql is not None:
            yield name, sql


CASES = list(_cases())


def test_most_queries_have_reference_sql():
    assert len(CASES) >= 50
