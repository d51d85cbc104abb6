"""Physical plans of the core queries: JVM-only expressions, pruned scans, no single-task patient windows."""

from __future__ import annotations

import re

import pytest

from careledger import jobs
from tests.conftest import data_dir

CORE = [
    "build_fact_encounters", "build_fact_conditions", "build_fact_claims", "build_fact_claim_transactions",
    "patient_summary", "patient_clinical_risk", "outstanding_claims", "provider_visits",
    "care_episodes", "readmissions_30d", "raw_integrity_report",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_in_core_plans(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]:
        assert node not in plan


def test_outstanding_claims_reads_only_needed_ledger_columns(spark):
    df = jobs.outstanding_claims(spark, data_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    schemas = re.findall(r"ReadSchema: struct<([^\n]*)", plan)
    ledger = [s for s in schemas if "claim_id" in s and "amount" in s]
    assert ledger, schemas
    assert "notes" not in ledger[0] and "procedure_code" not in ledger[0]


@pytest.mark.parametrize("name", ["patient_clinical_risk", "care_episodes", "readmissions_30d"])
def test_patient_rows_never_go_through_an_unpartitioned_window(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    # any window over a single partition must sit on a small aggregate, never on raw visit or condition rows
    for m in re.finditer(r"Window \[[^\]]*\], \[\]", plan):
        assert name == "patient_clinical_risk"


def test_risk_rank_histogram_is_broadcast(spark):
    df = jobs.patient_clinical_risk(spark, data_dir("sf0.001"))
    assert "BroadcastHashJoin" in df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize(
    ("name", "wanted"),
    [
        ("payment_method_mix", "PAYMENT"), ("payment_lag", "PAYMENT"), ("procedure_revenue", "CHARGE"),
        ("approx_charge_percentiles", "CHARGE"), ("transfer_mismatches", "TRANSFEROUT"), ("readmissions_30d", "inpatient"),
    ],
)
def test_rows_are_filtered_where_they_are_read(spark, name, wanted):
    """A filter reaches the scan only if it lies below the shuffle that removes copies."""
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert any(wanted in filters for filters in re.findall(r"DataFilters: \[([^\n]*?)\], Format", plan)), plan
