"""Physical plans: no Python on the row path, filters and columns reach the scan, no pair-producing joins."""

from __future__ import annotations
from sluice.plans import clickstream, report
from sluice.plans.common import read_input

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_filter_and_columns_reach_the_scan(spark, sf001):
    prepared = clickstream.prepare(read_input(spark, sf001, "clickstream_raw"))
    plan = _plan(clickstream.top_referrers(prepared))
    assert "PushedFilters: [IsNotNull(curr_title), EqualTo(curr_title,Cedar_Engine)]" in plan
    assert "ReadSchema: struct<curr_title:string,prev_title:string,n:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_completeness_counts_without_pairing_rows(spark, sf001):
    plan = _plan(report.completeness(spark, sf001))
    # Both sides are reduced to one row per key before the join.
    assert plan.count("HashAggregate") >= 4
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_registered_job_runs_python_on_rows(spark, sf001):
    from sluice.__main__ import JOBS
    from sluice.operators.quality import ExpectationFailed

    for name, job in JOBS.items():
        try:
            df = job(spark, sf001)
        except ExpectationFailed:
            continue
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), name
