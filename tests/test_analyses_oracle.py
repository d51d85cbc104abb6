"""Analyses of the views and facts against their DuckDB statements."""

from __future__ import annotations

import pytest

from careledger import jobs
from careledger.plans import capacity, clinical, insights, population, quarantine, receivables, revenue, utilization
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = {
    "top_debtors": (jobs.top_debtors, insights.TOP_DEBTORS_SQL),
    "workload_imbalance": (jobs.workload_imbalance, insights.WORKLOAD_IMBALANCE_SQL),
    "facility_workload": (jobs.facility_workload, insights.FACILITY_WORKLOAD_SQL),
    "super_utilizers": (jobs.super_utilizers, insights.SUPER_UTILIZERS_SQL),
    "complexity_by_visit_band": (jobs.complexity_by_visit_band, insights.COMPLEXITY_BY_VISIT_BAND_SQL),
    "demographic_profile": (jobs.demographic_profile, insights.DEMOGRAPHIC_PROFILE_SQL),
    "cohort_totals": (jobs.cohort_totals, insights.COHORT_TOTALS_SQL),
    "collection_trend": (jobs.collection_trend, insights.COLLECTION_TREND_SQL),
    "condition_prevalence": (jobs.condition_prevalence, clinical.CONDITION_PREVALENCE_SQL),
    "multimorbidity_patients": (jobs.multimorbidity_patients, clinical.MULTIMORBIDITY_PATIENTS_SQL),
    "active_conditions_as_of": (jobs.active_conditions_as_of, clinical.ACTIVE_CONDITIONS_AS_OF_SQL),
    "condition_duration_stats": (jobs.condition_duration_stats, clinical.CONDITION_DURATION_STATS_SQL),
    "readmissions_30d": (jobs.readmissions_30d, clinical.READMISSIONS_30D_SQL),
    "care_episodes": (jobs.care_episodes, clinical.CARE_EPISODES_SQL),
    "patient_event_timeline": (jobs.patient_event_timeline, clinical.PATIENT_EVENT_TIMELINE_SQL),
    "visit_frequency_trend": (jobs.visit_frequency_trend, utilization.VISIT_FREQUENCY_TREND_SQL),
    "patient_cohort_retention": (jobs.patient_cohort_retention, utilization.PATIENT_COHORT_RETENTION_SQL),
    "geographic_utilization": (jobs.geographic_utilization, utilization.GEOGRAPHIC_UTILIZATION_SQL),
    "out_of_pocket_by_patient": (jobs.out_of_pocket_by_patient, utilization.OUT_OF_POCKET_BY_PATIENT_SQL),
    "provider_patient_panel": (jobs.provider_patient_panel, utilization.PROVIDER_PATIENT_PANEL_SQL),
    "payer_mix": (jobs.payer_mix, utilization.PAYER_MIX_SQL),
    "encounter_class_mix": (jobs.encounter_class_mix, utilization.ENCOUNTER_CLASS_MIX_SQL),
    "speciality_workload": (jobs.speciality_workload, utilization.SPECIALITY_WORKLOAD_SQL),
    "organization_workload": (jobs.organization_workload, utilization.ORGANIZATION_WORKLOAD_SQL),
    "claim_aging_buckets": (jobs.claim_aging_buckets, revenue.CLAIM_AGING_BUCKETS_SQL),
    "payment_lag": (jobs.payment_lag, revenue.PAYMENT_LAG_SQL),
    "claim_aging_by_payer": (jobs.claim_aging_by_payer, revenue.CLAIM_AGING_BY_PAYER_SQL),
    "claim_current_balance": (jobs.claim_current_balance, revenue.CLAIM_CURRENT_BALANCE_SQL),
    "claim_balance_reconciliation": (jobs.claim_balance_reconciliation, revenue.CLAIM_BALANCE_RECONCILIATION_SQL),
    "transfer_mismatches": (jobs.transfer_mismatches, revenue.TRANSFER_MISMATCHES_SQL),
    "payment_method_mix": (jobs.payment_method_mix, revenue.PAYMENT_METHOD_MIX_SQL),
    "provider_revenue": (jobs.provider_revenue, revenue.PROVIDER_REVENUE_SQL),
    "procedure_revenue": (jobs.procedure_revenue, revenue.PROCEDURE_REVENUE_SQL),
    "claim_diagnosis_counts": (jobs.claim_diagnosis_counts, revenue.CLAIM_DIAGNOSIS_COUNTS_SQL),
    "claim_lifecycle": (jobs.claim_lifecycle, receivables.CLAIM_LIFECYCLE_SQL),
    "receivables_rollforward": (jobs.receivables_rollforward, receivables.RECEIVABLES_ROLLFORWARD_SQL),
    "expected_collections": (jobs.expected_collections, receivables.EXPECTED_COLLECTIONS_SQL),
    "inpatient_census": (jobs.inpatient_census, capacity.INPATIENT_CENSUS_SQL),
    "visit_redistribution_plan": (jobs.visit_redistribution_plan, capacity.VISIT_REDISTRIBUTION_PLAN_SQL),
    "disorder_cooccurrence": (jobs.disorder_cooccurrence, population.DISORDER_COOCCURRENCE_SQL),
    "age_adjusted_disorder_prevalence": (jobs.age_adjusted_disorder_prevalence, population.AGE_ADJUSTED_DISORDER_PREVALENCE_SQL),
    "quarantine_and_publish": (jobs.quarantine_and_publish, quarantine.QUARANTINE_SQL),
    "insurance_mix": (jobs.insurance_mix, revenue.INSURANCE_MIX_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, built, dataset, name):
    fn, sql = CASES[name]
    raw = data_dir(dataset)
    assert_same_rows(fn(spark, raw), duck(raw, built(raw)), sql)


def test_approx_distinct_within_five_percent(spark):
    raw = data_dir("sf0.01")
    exact = {r.provider_id: r.distinct_patients for r in jobs.provider_patient_panel(spark, raw).collect()}
    approx = {r.provider_id: r.approx_patients for r in jobs.approx_distinct_patients_per_provider(spark, raw).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n
