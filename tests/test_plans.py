"""Plan shape: no Python evaluation, filters and column pruning reach the scan,
dimensions are broadcast, hot-group operators avoid single-group windows."""

import inspect

import pytest

from claimlens.plans import jobs
from tests.conftest import data_dir

SKIP = {"build_marts", "claim_stream_current_state", "streaming_executive_kpis", "anomaly_alert_stream",
        "claim_validity_model", "dispute_recovery_model", "retailer_claim_clusters"}
JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
              if f.__module__ == jobs.__name__ and n not in SKIP)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), name


def test_staging_guard_is_pushed_to_the_scan(spark):
    text = plan(jobs.stage_deductions(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(deduction_id), IsNotNull(deduction_amount), GreaterThan(deduction_amount,0.0)]" in text


def test_kpis_read_only_needed_columns(spark):
    text = plan(jobs.executive_kpis(spark, data_dir("sf0.001")))
    scans = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]
    joined = "\n".join(scans)
    assert "reason_description" not in joined and "promo_id" not in joined and "asn_submitted" not in joined


def test_dimensions_are_broadcast(spark):
    text = plan(jobs.enrich_deductions(spark, data_dir("sf0.001")))
    assert text.count("BroadcastHashJoin") >= 4


def test_worklist_does_not_window_over_retailers(spark):
    text = plan(jobs.dispute_worklist(spark, data_dir("sf0.001")))
    # The globally sorted rows are checkpointed once and read back as an existing RDD.
    assert "ExistingRDD" in text
    windows = [line for line in text.splitlines() if line.strip().startswith("+- Window") or "Window [" in line]
    assert all("retailer_id" not in w or "_part" in w for w in windows)


@pytest.mark.parametrize("name", ["double_dip_claims", "claim_aging", "recovery_funnel",
                                  "reason_code_pareto", "gross_deduction_forecast"])
def test_claim_analyses_leave_long_notes_unread(spark, name):
    assert "reason_description" not in plan(getattr(jobs, name)(spark, data_dir("sf0.001")))


def test_repeated_claims_are_counted_without_carrying_whole_rows(spark):
    text = plan(jobs.duplicate_claim_versions(spark, data_dir("sf0.001")))
    shuffled = [line for line in text.splitlines() if "hashpartitioning(" in line]
    assert shuffled and not any("reason_description" in line for line in shuffled)
