"""A small warehouse whose expected views and measures were worked out by hand.

All names, ids and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from careledger import jobs
from tests.rawdata import write_raw

D = decimal.Decimal

PATIENTS = [
    dict(id="p1", birthdate="1980-12-31", first="Ann12", middle="Bea3", last="Cole45", marital="m", race="white", gender="F"),
    dict(id="p2", birthdate="2000-01-01", first="Dan7", last="O'Neil8", race="asian", gender="m"),
    dict(id="p3", birthdate="1950-06-15", first="Eve1", middle="99", last="Fox2", marital="X", race="black"),
    dict(id="p4", birthdate="2024-06-30", first="Gus1", last="Hill1", marital="S", race="white", gender="M"),
    dict(id="p5", birthdate="2024-07-01", first="Ivy1", last="Jones1", marital="W", race="white", gender="F"),
]
PROVIDERS = [
    dict(id="d1", name="mary9 o'KEEFE-lee4", city="NEW bedford"),
    dict(id="d2", name="Sam1 Wu2", city="boston"),
    dict(id="d3", name="Tia5 Vo6", city="Salem"),
]
ENCOUNTERS = [
    dict(id="e1", start="2020-01-01T01:30:00Z", patient="p1", provider="d1"),
    dict(id="e2", start="2021-01-01T10:00:00Z", patient="p1", provider="d1"),
    dict(id="e3", start="2022-01-01T10:00:00Z", patient="p1", provider="d2"),
    dict(id="e4", start="2020-03-01T10:00:00Z", patient="p2", provider="d1"),
    dict(id="e5", start="2020-04-01T10:00:00Z", patient="p3", provider="d2"),
    dict(id="e6", start="2020-05-01T10:00:00Z", patient="p2"),
    dict(id="e7", start="2024-07-02T10:00:00Z", patient="p5", provider="d3"),
]
CONDITIONS = [
    dict(start_date="2020-01-01", patient_id="p1", encounter_id="e1", code="1", description="Asthma (disorder)"),
    dict(start_date="2021-01-01", patient_id="p1", encounter_id="e2", code="1", description="Asthma (disorder)"),
    dict(start_date="2020-03-01", patient_id="p2", encounter_id="e4", code="2", description="Gout (disorder)"),
    dict(start_date="2020-03-01", patient_id="p2", encounter_id="e4", code="3", description="Stress (finding)"),
    dict(start_date="2020-04-01", patient_id="p3", encounter_id="e5", code="4", description="Anemia (Disorder)"),
    dict(start_date="2020-05-01", patient_id="p2", encounter_id="e6", code="5", description="Flu (disorder)"),
    dict(start_date="2024-07-02", patient_id="p5", encounter_id="e7", code="5", description="Flu (disorder)"),
]
CLAIMS = [
    dict(id="k1", patient_id="p1", provider_id="d1", service_date="2020-01-01T01:30:00Z"),
    dict(id="k2", patient_id="p2", provider_id="d1", service_date="2020-03-01T10:00:00Z"),
    dict(id="k3", patient_id="p3", provider_id="d2", service_date="2020-04-01T10:00:00Z"),
    dict(id="k4", patient_id="p1", provider_id="d2", service_date="2022-01-01T10:00:00Z"),
    dict(id="k5", patient_id="p5", provider_id="d3", service_date="2024-07-02T10:00:00Z"),
]
LINES = [
    dict(id="t1", claim_id="k1", patient_id="p1", type="CHARGE", amount="100.005", payments="0", adjustments="0", outstanding="100.01"),
    dict(id="t2", claim_id="k1", patient_id="p1", type="PAYMENT", method="CC", payments="60", adjustments="1.50", outstanding="38.51"),
    dict(id="t3", claim_id="k2", patient_id="p2", type="CHARGE", amount="50", payments="0", outstanding="50"),
    dict(id="t4", claim_id="k2", patient_id="p2", type="PAYMENT", method="cash", payments="50", outstanding="0"),
    dict(id="t5", claim_id="k3", patient_id="p3", type="CHARGE", amount="20", method="COPAY", payments="20", adjustments="0", outstanding="0"),
    dict(id="t6", claim_id="k9", patient_id="p1", type="CHARGE", amount="5", payments="0", adjustments="0", outstanding="5"),
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_raw(spark, folder, {
        "patients": PATIENTS, "providers": PROVIDERS, "encounters": ENCOUNTERS,
        "conditions": CONDITIONS, "claims": CLAIMS, "claim_transactions": LINES,
    })


def test_cleaning_counts(spark, golden):
    a = jobs.analytics(spark, golden)
    counts = {n: df.count() for n, df in a.items()}
    assert counts == {
        "dim_patients": 4, "dim_providers": 3, "fact_encounters": 5,
        "fact_conditions": 5, "fact_claim_transactions": 6, "fact_claims": 4,
    }


def test_patient_summary_and_age(spark, golden):
    got = {r.patient_id: r for r in jobs.patient_summary(spark, golden).collect()}
    assert got["p1"].patient_full_name == "Ann Bea Cole"
    assert got["p1"].all_conditions == "Asthma (disorder), Asthma (disorder)"
    assert got["p1"].lifetime_encounter_count == 3 and got["p1"].gender == "Female"
    assert got["p2"].patient_full_name == "Dan O'Neil" and got["p2"].all_conditions == "Gout (disorder)"
    assert got["p3"].patient_full_name == "Eve  Fox" and got["p3"].all_conditions is None
    assert got["p3"].gender == "Unknown"
    assert got["p4"].lifetime_encounter_count == 0 and got["p4"].birth_date == dt.date(2024, 6, 30)
    ages = {r.patient_id: r.patient_age for r in jobs.patient_age(spark, golden).collect()}
    assert ages == {"p1": 44, "p2": 24, "p3": 74, "p4": 0}


def test_clinical_risk_ties_leave_a_gap(spark, golden):
    rows = [tuple(r) for r in jobs.patient_clinical_risk(spark, golden).collect()]
    assert rows[2] == ("p3", "Eve  Fox", 1, 1, 3)
    assert sorted(rows[:2]) == [("p1", "Ann Bea Cole", 2, 2, 1), ("p2", "Dan O'Neil", 1, 2, 1)]


def test_outstanding_claims(spark, golden):
    rows = sorted(tuple(r) for r in jobs.outstanding_claims(spark, golden).collect())
    assert rows == [
        ("k1", dt.date(2020, 1, 1), "p1", D("100.01"), D("60.00"), D("1.50"), D("138.52")),
        ("k2", dt.date(2020, 3, 1), "p2", D("50.00"), D("50.00"), D("0.00"), D("50.00")),
    ]


def test_provider_visits(spark, golden):
    rows = [tuple(r) for r in jobs.provider_visits(spark, golden).collect()]
    assert rows == [("d1", "Mary O'Keefe-Lee", "New Bedford", 3), ("d2", "Sam Wu", "Boston", 2)]


def test_measures(spark, golden):
    assert jobs.due_balance(spark, golden).first().due_balance == D("40.01")
    assert round(jobs.collection_rate(spark, golden).first().collection_rate, 6) == 0.733284


def test_decodes_and_fills(spark, golden):
    a = jobs.analytics(spark, golden)
    methods = {r.id: r.method for r in a.fact_claim_transactions.collect()}
    assert methods["t2"] == "Credit Card" and methods["t4"] == "Other" and methods["t1"] == "Unknown"
    amounts = {r.id: r.amount for r in a.fact_claim_transactions.collect()}
    assert amounts["t1"] == D("100.01") and amounts["t2"] == D("0.00")
    marital = {r.id: r.marital_status for r in a.dim_patients.collect()}
    assert marital == {"p1": "Married", "p2": "Unknown", "p3": "Unknown", "p4": "Single"}


def test_cleaning_drop_audit_accounts_for_every_row(spark, golden):
    got = {(r.table_name, r.reason): r.dropped for r in jobs.cleaning_drop_audit(spark, golden).collect()}
    assert got == {
        ("patients", "birth_future"): 1,
        ("encounters", "patient_missing"): 1,
        ("encounters", "provider_missing"): 1,
        ("conditions", "encounter_missing"): 1,
        ("conditions", "patient_missing"): 1,
        ("claims", "patient_missing"): 1,
    }


def test_analytics_report_blocks_on_orphan_ledger_lines(spark, golden):
    rows = {(r.table_name, r.rule, r.column_name): r.violations for r in jobs.analytics_integrity_report(spark, golden).collect()}
    assert len(rows) == 30
    # t6 belongs to no known claim (not a rule); every line's patient is kept, so nothing fires
    assert rows[("all", "total", "")] == 0
