"""Entry points: one function per named query, each taking ``(spark, raw_dir)``.

``raw_dir`` is a folder holding the six raw tables as ``<table>.parquet``.
Each function reads them with their fixed schemas, builds what it needs of the
analytics layer as a lazy plan, and returns a DataFrame; nothing is collected.
Parameters default to the values the reports are defined with.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from careledger.operators import sketches
from careledger.operators.materialize import materialize
from careledger.plans import (
    audit, capacity, clinical, declared, insights, layers, measures, models, network, population, quarantine, receivables,
    reports, revenue, utilization,
)
from careledger.sources import storage
from careledger.plans.warehouse import REPORTING_DATE, AnalyticsTables, build_analytics
from careledger.plans.warehouse import build_fact_claim_transactions as build_ledger
from careledger.sources.raw import read_raw

AsOf = _dt.date | str | None


def analytics(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> AnalyticsTables:
    """The analytics layer of a raw folder, as lazy DataFrames."""
    return build_analytics(read_raw(spark, raw_dir), as_of)


def _ledger_lines(spark: SparkSession, raw_dir: str, kind: str) -> DataFrame:
    """Typed ledger lines of one type; the others are left out before copies are removed."""
    lines = read_raw(spark, raw_dir).claim_transactions
    return build_ledger(lines.where(F.upper("type") == kind.upper()))


def _inpatient_stays(spark: SparkSession, raw_dir: str, as_of: AsOf) -> DataFrame:
    """The visit fact's inpatient stays; other visits are left out before copies are removed."""
    raw = read_raw(spark, raw_dir)
    stays = raw.encounters.where(F.col("encounter_class") == "inpatient")
    return build_analytics(replace(raw, encounters=stays), as_of).fact_encounters


# ---------------------------------------------------------------- table builds

#: The database whose tables the build jobs replace.
ANALYTICS_DATABASE = "careledger_analytics"


def _replace(spark: SparkSession, name: str, tables: AnalyticsTables, database: str) -> DataFrame:
    storage.create_layer(spark, database)
    storage.replace_table(tables.table(name), f"{database}.{name}")
    return spark.table(f"{database}.{name}")


def build_dim_patients(
    spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE, database: str = ANALYTICS_DATABASE
) -> DataFrame:
    """Typed patient dimension; people with a missing or future birth date are dropped."""
    return _replace(spark, "dim_patients", analytics(spark, raw_dir, as_of), database)


def build_dim_providers(
    spark: SparkSession, raw_dir: str, database: str = ANALYTICS_DATABASE
) -> DataFrame:
    """Typed provider dimension."""
    return _replace(spark, "dim_providers", analytics(spark, raw_dir), database)


def build_fact_encounters(
    spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE, database: str = ANALYTICS_DATABASE
) -> DataFrame:
    """Typed visits whose patient and provider survived cleaning."""
    return _replace(spark, "fact_encounters", analytics(spark, raw_dir, as_of), database)


def build_fact_conditions(
    spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE, database: str = ANALYTICS_DATABASE
) -> DataFrame:
    """Distinct diagnosis rows whose patient and visit survived cleaning."""
    return _replace(spark, "fact_conditions", analytics(spark, raw_dir, as_of), database)


def build_fact_claim_transactions(
    spark: SparkSession, raw_dir: str, database: str = ANALYTICS_DATABASE
) -> DataFrame:
    """Typed ledger lines, every line kept."""
    return _replace(spark, "fact_claim_transactions", analytics(spark, raw_dir), database)


def build_fact_claims(
    spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE, database: str = ANALYTICS_DATABASE
) -> DataFrame:
    """Typed claims whose patient and billing provider survived cleaning."""
    return _replace(spark, "fact_claims", analytics(spark, raw_dir, as_of), database)


# ---------------------------------------------------------------- report views


def patient_summary(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """One row per cleaned patient with name, demographics, disorders and lifetime visits."""
    a = analytics(spark, raw_dir, as_of)
    return reports.patient_summary(a.dim_patients, a.fact_encounters, a.fact_conditions)


def patient_clinical_risk(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Patients with conditions ranked by condition rows, highest first."""
    a = analytics(spark, raw_dir, as_of)
    return reports.patient_clinical_risk(a.fact_conditions, a.dim_patients)


def outstanding_claims(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Per claim, billed, paid, adjusted and outstanding sums; claims still above zero."""
    a = analytics(spark, raw_dir, as_of)
    return reports.outstanding_claims(a.fact_claims, a.fact_claim_transactions)


def provider_visits(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Visits per provider with title-cased name and city, busiest first."""
    a = analytics(spark, raw_dir, as_of)
    return reports.provider_visits(a.fact_encounters, a.dim_providers)


# ---------------------------------------------------------------- measures


def patient_age(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Each summarised patient's age in calendar years at the run date."""
    return measures.patient_age(patient_summary(spark, raw_dir, as_of), as_of)


def due_balance(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Billed minus paid over the outstanding claims."""
    return measures.due_balance(outstanding_claims(spark, raw_dir, as_of))


def collection_rate(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Paid over billed over the outstanding claims."""
    return measures.collection_rate(outstanding_claims(spark, raw_dir, as_of))


def sliced_revenue_totals(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Due balance and collection rate per service year, with a total row."""
    return measures.sliced_revenue_totals(outstanding_claims(spark, raw_dir, as_of))


# ---------------------------------------------------------------- analyses of the views


def top_debtors(spark: SparkSession, raw_dir: str, k: int = 10, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """The patients who owe most, with their share of everything owed."""
    return insights.top_debtors(outstanding_claims(spark, raw_dir, as_of), k)


def workload_imbalance(spark: SparkSession, raw_dir: str, factor: float = 2.0, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Each provider's visits against the median provider."""
    return insights.workload_imbalance(provider_visits(spark, raw_dir, as_of), factor)


def facility_workload(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Providers and visits per facility location."""
    return insights.facility_workload(provider_visits(spark, raw_dir, as_of))


def super_utilizers(spark: SparkSession, raw_dir: str, min_visits: int = 600, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Patients whose lifetime visits reach a threshold."""
    return insights.super_utilizers(patient_summary(spark, raw_dir, as_of), min_visits)


def complexity_by_visit_band(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Mean condition rows and visits per lifetime-visit band."""
    a = analytics(spark, raw_dir, as_of)
    summary = reports.patient_summary(a.dim_patients, a.fact_encounters, a.fact_conditions)
    risk = reports.patient_clinical_risk(a.fact_conditions, a.dim_patients, sort=False)
    return insights.complexity_by_visit_band(summary, risk)


def demographic_profile(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Patients, disorder prevalence and mean visits by gender and age decade."""
    return insights.demographic_profile(patient_summary(spark, raw_dir, as_of), as_of)


def cohort_totals(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Size of the clinical risk cohort."""
    a = analytics(spark, raw_dir, as_of)
    return insights.cohort_totals(reports.patient_clinical_risk(a.fact_conditions, a.dim_patients, sort=False))


def collection_trend(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Due balance and collection rate per service month."""
    return insights.collection_trend(outstanding_claims(spark, raw_dir, as_of))


# ---------------------------------------------------------------- clinical analyses


def condition_prevalence(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Records, patients and prevalence per condition code."""
    a = analytics(spark, raw_dir, as_of)
    return clinical.condition_prevalence(a.fact_conditions, a.dim_patients)


def multimorbidity_patients(spark: SparkSession, raw_dir: str, k: int = 2, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Patients with several distinct disorders active on the run date."""
    return clinical.multimorbidity_patients(analytics(spark, raw_dir, as_of).fact_conditions, as_of, k)


def active_conditions_as_of(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Conditions active on the run date per patient and code."""
    return clinical.active_conditions_as_of(analytics(spark, raw_dir, as_of).fact_conditions, as_of)


def condition_duration_stats(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Closed and open rows, mean and longest duration per condition code."""
    return clinical.condition_duration_stats(analytics(spark, raw_dir, as_of).fact_conditions)


def readmissions_30d(spark: SparkSession, raw_dir: str, window_days: int = 30, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Each inpatient stay's next stay and whether it came within the window."""
    return clinical.readmissions_30d(_inpatient_stays(spark, raw_dir, as_of), window_days)


def care_episodes(spark: SparkSession, raw_dir: str, gap_days: int = 30, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Each patient's visits grouped into episodes split by long gaps."""
    return clinical.care_episodes(analytics(spark, raw_dir, as_of).fact_encounters, gap_days)


def patient_event_timeline(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Visits, diagnoses and claims as one event list per patient."""
    a = analytics(spark, raw_dir, as_of)
    return clinical.patient_event_timeline(a.fact_encounters, a.fact_conditions, a.fact_claims)


def disorder_cooccurrence(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Pairs of disorders found in the same patients, against chance."""
    a = analytics(spark, raw_dir, as_of)
    return population.disorder_cooccurrence(a.fact_conditions, a.dim_patients)


def age_adjusted_disorder_prevalence(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Prevalence of each disorder by race, as counted and at equal age."""
    a = analytics(spark, raw_dir, as_of)
    return population.age_adjusted_disorder_prevalence(a.fact_conditions, a.dim_patients, as_of)


# ---------------------------------------------------------------- utilization


def inpatient_census(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Inpatients in house per organization and day, with admissions and discharges."""
    return capacity.inpatient_census(_inpatient_stays(spark, raw_dir, as_of), as_of)


def visit_redistribution_plan(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Visits that overloaded providers hand to colleagues at the same location."""
    return capacity.visit_redistribution_plan(provider_visits(spark, raw_dir, as_of))


def visit_wait_times(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Estimated waits per provider where visits overlap."""
    a = analytics(spark, raw_dir, as_of)
    return capacity.visit_wait_times(read_raw(spark, raw_dir).encounters, a.fact_encounters)


def visit_frequency_trend(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Monthly visits, distinct patients and first-time patients."""
    return utilization.visit_frequency_trend(analytics(spark, raw_dir, as_of).fact_encounters)


def patient_cohort_retention(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Share of each first-visit-month cohort returning in later months."""
    return utilization.patient_cohort_retention(analytics(spark, raw_dir, as_of).fact_encounters)


def geographic_utilization(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Patients and visits per state and county."""
    a = analytics(spark, raw_dir, as_of)
    return utilization.geographic_utilization(a.dim_patients, a.fact_encounters)


def out_of_pocket_by_patient(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Per patient, visit cost, payer coverage and the uncovered remainder."""
    return utilization.out_of_pocket_by_patient(analytics(spark, raw_dir, as_of).fact_encounters)


def provider_patient_panel(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Visits and exact distinct patients per provider."""
    return utilization.provider_patient_panel(analytics(spark, raw_dir, as_of).fact_encounters)


def approx_distinct_patients_per_provider(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Visits and a HyperLogLog estimate of distinct patients per provider."""
    return utilization.approx_distinct_patients_per_provider(analytics(spark, raw_dir, as_of).fact_encounters)


def payer_mix(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Visits, patients, cost and coverage per payer."""
    return utilization.payer_mix(analytics(spark, raw_dir, as_of).fact_encounters)


def encounter_class_mix(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Visits and cost per encounter class and year."""
    return utilization.encounter_class_mix(analytics(spark, raw_dir, as_of).fact_encounters)


def speciality_workload(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Providers, visits and patients per cleaned speciality."""
    a = analytics(spark, raw_dir, as_of)
    return utilization.speciality_workload(a.fact_encounters, a.dim_providers)


def organization_workload(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Visits, providers, patients and cost per organization."""
    return utilization.organization_workload(analytics(spark, raw_dir, as_of).fact_encounters)


# ---------------------------------------------------------------- revenue cycle


def claim_aging_buckets(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Outstanding claims and balances by days since service."""
    return revenue.claim_aging_buckets(outstanding_claims(spark, raw_dir, as_of), as_of)


def claim_aging_by_payer(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Outstanding claims and balances by age bucket and visit payer."""
    a = analytics(spark, raw_dir, as_of)
    outstanding = reports.outstanding_claims(a.fact_claims, a.fact_claim_transactions)
    return revenue.claim_aging_by_payer(outstanding, a.fact_claims, a.fact_encounters, as_of)


def payment_lag(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Days from service to the first payment of each paid claim."""
    a = analytics(spark, raw_dir, as_of)
    return revenue.payment_lag(a.fact_claims, _ledger_lines(spark, raw_dir, "Payment"))


def claim_current_balance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each claim's balance from every charge's latest ledger line."""
    return revenue.claim_current_balance(read_raw(spark, raw_dir).claim_transactions)


def claim_balance_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each claim's current balance against charges minus payments and adjustments."""
    return revenue.claim_balance_reconciliation(read_raw(spark, raw_dir).claim_transactions)


def transfer_mismatches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Charges whose transfers out and in do not match."""
    return revenue.transfer_mismatches(read_raw(spark, raw_dir).claim_transactions)


def payment_method_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment lines and money received per payment method."""
    return revenue.payment_method_mix(_ledger_lines(spark, raw_dir, "Payment"))


def provider_revenue(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Claims, billed, collected and outstanding money per billing provider."""
    a = analytics(spark, raw_dir, as_of)
    return revenue.provider_revenue(a.fact_claims, a.fact_claim_transactions)


def procedure_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Charge lines, units and billed money per procedure code."""
    return revenue.procedure_revenue(_ledger_lines(spark, raw_dir, "Charge"))


def claim_diagnosis_counts(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Mentions, claims and primary mentions per diagnosis code."""
    return revenue.claim_diagnosis_counts(analytics(spark, raw_dir, as_of).fact_claims)


def insurance_mix(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Claims, uninsured and dually insured claims per service year."""
    return revenue.insurance_mix(analytics(spark, raw_dir, as_of).fact_claims)


def claim_lifecycle(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each claim's way from its first bill to the day it was settled."""
    return receivables.claim_lifecycle(read_raw(spark, raw_dir).claim_transactions)


def receivables_rollforward(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each facility's unpaid money carried from month to month."""
    return receivables.receivables_rollforward(read_raw(spark, raw_dir).claim_transactions)


def expected_collections(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Cash still to come in each month from bills already sent."""
    return receivables.expected_collections(read_raw(spark, raw_dir).claim_transactions, as_of)


# ---------------------------------------------------------------- data-quality audits


def raw_integrity_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 29 raw-layer rules with their violation counts."""
    return audit.raw_integrity_report(read_raw(spark, raw_dir))


def analytics_integrity_report(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """The 29 rules on the analytics layer; the six tables are built once and checked from there."""
    built = analytics(spark, raw_dir, as_of)
    return audit.analytics_integrity_report(AnalyticsTables(**{n: materialize(df) for n, df in built.items()}))


def primary_key_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every duplicated or incomplete raw primary key."""
    return audit.primary_key_violations(read_raw(spark, raw_dir))


def required_field_nulls(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL counts of the required raw columns."""
    return audit.required_field_nulls(read_raw(spark, raw_dir))


def castability_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per cast column, the text values the typed load would reject."""
    return audit.castability_report(read_raw(spark, raw_dir))


def duplicate_row_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whole-row repeats per raw table."""
    return audit.duplicate_row_report(read_raw(spark, raw_dir))


def cleaning_drop_audit(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Every raw row that did not reach the analytics layer, by first reason."""
    return audit.cleaning_drop_audit(read_raw(spark, raw_dir), as_of)


def duplicate_patient_candidates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of patient ids that look like the same person."""
    return audit.duplicate_patient_candidates(read_raw(spark, raw_dir).patients)


def encounter_date_anomalies(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Visits dated before birth, after death, after the run date, or ending before they start."""
    raw = read_raw(spark, raw_dir)
    return audit.encounter_date_anomalies(raw.encounters, raw.patients, as_of)


def foreign_key_violations(
    spark: SparkSession, raw_dir: str, quarantine_table: str = "careledger_quarantine.foreign_key_violations"
) -> DataFrame:
    """Lists broken raw references and writes them to a quarantine table, which it returns."""
    database = quarantine_table.split(".")[0]
    storage.create_layer(spark, database)
    storage.replace_table(audit.foreign_key_violations(read_raw(spark, raw_dir)), quarantine_table)
    return spark.table(quarantine_table)


# ---------------------------------------------------------------- layers and publication


def publish_report_views(
    spark: SparkSession, raw_dir: str, database: str = "careledger_reports", as_of: AsOf = REPORTING_DATE
) -> DataFrame:
    """Publishes the four report views of the analytics layer built from ``raw_dir``."""
    return layers.publish_reports(spark, analytics(spark, raw_dir, as_of), database)


def quarantine_and_publish(
    spark: SparkSession, raw_dir: str, database: str = ANALYTICS_DATABASE, quarantine_database: str = "careledger_quarantine",
    as_of: AsOf = REPORTING_DATE,
) -> DataFrame:
    """Publishes every cleaned row that breaks no rule and sets the others aside with their reason."""
    return quarantine.quarantine_and_publish(spark, analytics(spark, raw_dir, as_of), database, quarantine_database)


def insert_declared_tables(
    spark: SparkSession, raw_dir: str, database: str = "careledger_declared", as_of: AsOf = REPORTING_DATE
) -> DataFrame:
    """Declares the typed patient, provider and encounter tables and fills them by column position."""
    return declared.insert_declared_tables(spark, analytics(spark, raw_dir, as_of), database)


def bucketed_fact_layout(
    spark: SparkSession, raw_dir: str, database: str = "careledger_layout", buckets: int = 16,
    as_of: AsOf = REPORTING_DATE,
) -> DataFrame:
    """Writes the cleaned tables of ``raw_dir`` bucketed on their join keys."""
    return layers.bucketed_fact_layout(spark, analytics(spark, raw_dir, as_of), database, buckets)


# ---------------------------------------------------------------- sketches and networks


def approx_charge_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of charged amounts per charge line."""
    charges = _ledger_lines(spark, raw_dir, "Charge")
    return sketches.approx_percentiles(
        charges.select(F.col("amount").cast("double").alias("amount")), "amount", [0.5, 0.9, 0.99]
    ).select("percentile", F.col("value").alias("amount"))


def frequent_patients(spark: SparkSession, raw_dir: str, share: float = 0.01) -> DataFrame:
    """Patients holding at least ``share`` of all raw ledger lines, from a one-pass summary."""
    lines = read_raw(spark, raw_dir).claim_transactions
    return sketches.heavy_hitters(lines, "patient_id", share).select("patient_id", F.col("approx_rows").alias("approx_lines"), "share")


def provider_referral_components(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Referral networks: connected components of the referral graph."""
    return network.provider_referral_components(analytics(spark, raw_dir, as_of).fact_claims)


def provider_referral_rank(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Referral PageRank of each provider, with incoming referrals."""
    return network.provider_referral_rank(analytics(spark, raw_dir, as_of).fact_claims)


def shared_patient_provider_pairs(
    spark: SparkSession, raw_dir: str, min_shared: int = 5, as_of: AsOf = REPORTING_DATE
) -> DataFrame:
    """Provider pairs sharing many patients, with Jaccard similarity."""
    return network.shared_patient_provider_pairs(analytics(spark, raw_dir, as_of).fact_encounters, min_shared)


# ---------------------------------------------------------------- models and forecasts


def unpaid_claim_risk_model(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Unpaid-balance probability per claim from a model trained on claims not held out."""
    a = analytics(spark, raw_dir, as_of)
    scores, _ = models.unpaid_claim_risk_model(
        a.fact_claims, a.fact_encounters, a.dim_patients, read_raw(spark, raw_dir).claim_transactions
    )
    return scores


def unpaid_claim_risk_auc(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Held-out area under the ROC curve of the unpaid-claim model."""
    a = analytics(spark, raw_dir, as_of)
    _, auc = models.unpaid_claim_risk_model(
        a.fact_claims, a.fact_encounters, a.dim_patients, read_raw(spark, raw_dir).claim_transactions
    )
    return spark.createDataFrame([("unpaid_claim_risk_model", float(auc))], "model string, heldout_auc double")


def readmission_risk_model(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """30-day readmission probability per inpatient stay from the patient's prior history."""
    a = analytics(spark, raw_dir, as_of)
    scores, _ = models.readmission_risk_model(
        a.fact_encounters, a.fact_conditions, clinical.readmissions_30d(_inpatient_stays(spark, raw_dir, as_of))
    )
    return scores


def readmission_risk_auc(spark: SparkSession, raw_dir: str, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Held-out area under the ROC curve of the readmission model."""
    a = analytics(spark, raw_dir, as_of)
    _, auc = models.readmission_risk_model(
        a.fact_encounters, a.fact_conditions, clinical.readmissions_30d(_inpatient_stays(spark, raw_dir, as_of))
    )
    return spark.createDataFrame([("readmission_risk_model", float(auc))], "model string, heldout_auc double")


def patient_segments(spark: SparkSession, raw_dir: str, k: int = 4, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Utilization and condition-burden segments of the cleaned patients."""
    a = analytics(spark, raw_dir, as_of)
    summary = reports.patient_summary(a.dim_patients, a.fact_encounters, a.fact_conditions)
    outstanding = reports.outstanding_claims(a.fact_claims, a.fact_claim_transactions)
    return models.patient_segments(summary, a.fact_conditions, a.fact_encounters, outstanding, k)


def visit_volume_forecast(spark: SparkSession, raw_dir: str, horizon: int = 6, as_of: AsOf = REPORTING_DATE) -> DataFrame:
    """Monthly visit forecasts per facility location."""
    a = analytics(spark, raw_dir, as_of)
    return models.visit_volume_forecast(a.fact_encounters, a.dim_providers, horizon, as_of)
