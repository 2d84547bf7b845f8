"""Plan shape: no cartesian products and no Python evaluation in the main jobs."""

import contextlib
import io

import pytest

from ledgerlake.plans import net_flow, org, returns, surveys, wealth
from ledgerlake.plans.net_flow import NetFlowInputs
from ledgerlake.sources import flows

JOBS = [flows.flows_feed_load, net_flow.advisor_net_flow, net_flow.client_net_flow, wealth.client_wealth_monthly,
        returns.advisor_vs_benchmark, surveys.advisor_nps, org.membership_overlaps, org.advisor_activations]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_no_cartesian_or_python(spark, sf_tiny, job):
    text = plan_text(job(spark, sf_tiny))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in text, forbidden


def test_latest_row_selection_limits_before_shuffle(spark, sf_tiny):
    text = plan_text(wealth.client_dimension(spark, sf_tiny))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize("job", [wealth.client_wealth_monthly, wealth.client_dimension,
                                 wealth.client_profile_history], ids=lambda f: f.__name__)
def test_snapshot_scans_read_only_needed_columns(spark, sf_tiny, job):
    import re

    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan_text(job(spark, sf_tiny)))
    assert schemas and all(len(s.split(",")) <= 12 for s in schemas)


@pytest.mark.parametrize("job", [net_flow.advisor_net_flow, wealth.client_wealth_monthly],
                         ids=lambda f: f.__name__)
def test_results_do_not_depend_on_partitioning(spark, sf_tiny, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(sorted(tuple(r) for r in job(spark, sf_tiny).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] and results[0]


def test_marts_read_the_facts_once(spark, sf_tiny):
    """Both marts are built from stored monthly flows, so their own plans scan no fact rows."""
    inputs = NetFlowInputs(spark, sf_tiny)
    for mart in (inputs.advisor_mart, inputs.client_mart):
        plan = mart._jdf.queryExecution().optimizedPlan().toString()
        assert "first_in_month" in plan or "last_inflow_in_month" in plan
        assert "is_inflow" not in plan and "direct_value" not in plan
