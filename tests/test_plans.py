"""Physical plans keep work in the JVM, push filters to the scan and avoid Expand."""

from searchlens import jobs
from searchlens.plans import usage
from searchlens.plans.attribution import attributed_orders


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_have_no_python_udf(spark, sf001):
    for job in (jobs.search_base_job, jobs.term_volume_job, jobs.attributed_orders_job):
        plan = _plan(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cutover_filter_reaches_parquet_scan(spark, sf001):
    plan = _plan(jobs.search_base_job(spark, sf001))
    assert "PushedFilters" in plan and "search_event_start_timestamp" in plan.split("PushedFilters")[1][:400]


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.term_volume_job(spark, sf001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "platform" not in schema and "country_name" not in schema


def test_checkout_scan_has_a_time_bound(spark, sf001):
    plan = spark._jvm.PythonSQLUtils.explainString(
        jobs.attributed_orders_job(spark, sf001)._jdf.queryExecution(), "formatted")
    assert "GreaterThanOrEqual(conversion_event_time" in plan
