"""Analyses over the report views: debtors, workload, utilization bands and cohorts.

Totals and medians that every row is compared with are attached as scalar
subqueries (``DataFrame.scalar()``): computed once, with no join to a
one-row table and nothing collected to the driver.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.columns import as_of_date, safe_divide, year_diff
from careledger.plans.warehouse import REPORTING_DATE


def _due(billed: str = "total_billed_amount", paid: str = "total_amount_paid"):
    return F.sum(billed).cast("decimal(22,2)") - F.sum(paid).cast("decimal(22,2)")


def top_debtors(outstanding: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` patients who owe most (billed minus paid), with their share of all that is owed.

    Ties go to the smaller patient id. The top-k is a distributed take-ordered;
    the share divides by the due balance of every patient in the view.
    """
    per_patient = outstanding.groupBy("patient_id").agg(_due().alias("due_balance"))
    total = outstanding.agg(_due().alias("t")).scalar()
    top = per_patient.orderBy(F.col("due_balance").desc(), F.col("patient_id")).limit(k)
    ranked = top.withColumn(
        "debtor_rank",
        F.row_number().over(Window.orderBy(F.col("due_balance").desc(), F.col("patient_id"))).cast("int"),
    )
    return ranked.select(
        "debtor_rank",
        "patient_id",
        "due_balance",
        F.when(total.cast("double") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("due_balance").cast("double") / total.cast("double"))
        .alias("share"),
    )


def workload_imbalance(provider_visits: DataFrame, factor: float = 2.0) -> DataFrame:
    """Each provider's visits against the exact median provider; flags a ratio of at least ``factor``.

    The median aggregates value counts, whose number is bounded by the
    distinct visit totals, not by the number of providers.
    """
    median = provider_visits.agg(F.median("total_patient_visits").cast("double")).scalar()
    ratio = F.col("total_patient_visits").cast("double") / median
    return provider_visits.select(
        "provider_id",
        "total_patient_visits",
        median.alias("median_visits"),
        ratio.alias("ratio"),
        (ratio >= F.lit(factor)).alias("overloaded"),
    )


def facility_workload(provider_visits: DataFrame) -> DataFrame:
    """Providers, visits and the busiest provider's visits per facility location."""
    return provider_visits.groupBy("facility_location").agg(
        F.count(F.lit(1)).alias("providers"),
        F.sum("total_patient_visits").cast("long").alias("visits"),
        F.max("total_patient_visits").cast("long").alias("max_provider_visits"),
    )


def super_utilizers(patient_summary: DataFrame, min_visits: int = 600) -> DataFrame:
    """Patient-summary rows whose lifetime visit count reaches ``min_visits``."""
    return patient_summary.where(F.col("lifetime_encounter_count") >= min_visits)


def complexity_by_visit_band(
    patient_summary: DataFrame, clinical_risk: DataFrame, edges: Sequence[int] = (50, 600)
) -> DataFrame:
    """Mean condition rows and visits of patients below, between and above the visit marks."""
    lo, hi = edges
    risk = clinical_risk.select(F.col("patient_id").alias("__pid"), "total_conditions")
    joined = patient_summary.join(risk, patient_summary["patient_id"] == risk["__pid"], "left")
    visits = F.col("lifetime_encounter_count")
    band = (
        F.when(visits < lo, F.lit(f"under_{lo}"))
        .when(visits < hi, F.lit(f"{lo}_to_{hi - 1}"))
        .otherwise(F.lit(f"{hi}_plus"))
    )
    return joined.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg(F.coalesce(F.col("total_conditions"), F.lit(0))).cast("double").alias("avg_conditions"),
        F.avg(visits).cast("double").alias("avg_visits"),
    )


def demographic_profile(
    patient_summary: DataFrame,
    as_of: _dt.date | str | None = REPORTING_DATE,
    by: Sequence[str] = ("gender", "age_decade"),
) -> DataFrame:
    """Patients, patients with a disorder and mean visits per slice (gender and age decade by default).

    ``by`` may name any patient-summary column, ``age_decade`` or ``patient_age``.
    """
    aged = patient_summary.withColumn("patient_age", year_diff("birth_date", as_of_date(as_of)))
    decade = (F.floor(F.col("patient_age") / 10) * 10).cast("int")
    return aged.withColumn("age_decade", decade).groupBy(*by).agg(
        F.count(F.lit(1)).alias("patients"),
        F.count("all_conditions").alias("with_disorder"),
        F.avg("lifetime_encounter_count").cast("double").alias("avg_visits"),
    )


def cohort_totals(clinical_risk: DataFrame) -> DataFrame:
    """Size of the risk cohort: patients, their condition rows and their visits."""
    return clinical_risk.agg(
        F.count(F.lit(1)).alias("patients"),
        F.coalesce(F.sum("total_conditions"), F.lit(0)).cast("long").alias("conditions"),
        F.coalesce(F.sum("total_encounters"), F.lit(0)).cast("long").alias("encounters"),
    )


def collection_trend(outstanding: DataFrame, grain: str = "month") -> DataFrame:
    """Claims, due balance and collection rate per service period (``month``, ``quarter`` or ``year``)."""
    return outstanding.groupBy(F.trunc("service_date", grain).alias("period")).agg(
        F.count(F.lit(1)).alias("claims"),
        _due().alias("due_balance"),
        safe_divide(
            F.coalesce(F.sum("total_amount_paid"), F.lit(0)),
            F.coalesce(F.sum("total_billed_amount"), F.lit(0)),
            0.0,
        ).alias("collection_rate"),
    )


# DuckDB statements over the view CTEs (see ``careledger.plans.reports.report_ctes``).
TOP_DEBTORS_SQL = """
WITH d AS (SELECT patient_id, CAST(sum(total_billed_amount) - sum(total_amount_paid) AS DECIMAL(23,2)) AS due_balance
           FROM outstanding_claims GROUP BY patient_id),
     t AS (SELECT sum(due_balance) AS total FROM d)
SELECT CAST(row_number() OVER (ORDER BY due_balance DESC, patient_id) AS INTEGER) AS debtor_rank, patient_id, due_balance,
  CASE WHEN t.total = 0 THEN NULL ELSE CAST(due_balance AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
FROM d, t ORDER BY due_balance DESC, patient_id LIMIT 10
"""

WORKLOAD_IMBALANCE_SQL = """
WITH m AS (SELECT CAST(median(total_patient_visits) AS DOUBLE) AS median_visits FROM provider_visits)
SELECT provider_id, total_patient_visits, median_visits, total_patient_visits / median_visits AS ratio,
  total_patient_visits / median_visits >= 2.0 AS overloaded
FROM provider_visits, m
"""

FACILITY_WORKLOAD_SQL = """
SELECT facility_location, count(*) AS providers, CAST(sum(total_patient_visits) AS BIGINT) AS visits,
  CAST(max(total_patient_visits) AS BIGINT) AS max_provider_visits
FROM provider_visits GROUP BY facility_location
"""

SUPER_UTILIZERS_SQL = "SELECT * FROM patient_summary WHERE lifetime_encounter_count >= 600"

COMPLEXITY_BY_VISIT_BAND_SQL = """
SELECT CASE WHEN s.lifetime_encounter_count < 50 THEN 'under_50'
            WHEN s.lifetime_encounter_count < 600 THEN '50_to_599' ELSE '600_plus' END AS band,
  count(*) AS patients, avg(coalesce(r.total_conditions, 0)) AS avg_conditions, avg(s.lifetime_encounter_count) AS avg_visits
FROM patient_summary s LEFT JOIN patient_clinical_risk r ON r.patient_id = s.patient_id
GROUP BY 1
"""

DEMOGRAPHIC_PROFILE_SQL = """
SELECT gender, CAST(floor((year(DATE '2024-06-30') - year(birth_date)) / 10) * 10 AS INTEGER) AS age_decade,
  count(*) AS patients, count(all_conditions) AS with_disorder, avg(lifetime_encounter_count) AS avg_visits
FROM patient_summary GROUP BY 1, 2
"""

COHORT_TOTALS_SQL = """
SELECT count(*) AS patients, CAST(coalesce(sum(total_conditions), 0) AS BIGINT) AS conditions,
  CAST(coalesce(sum(total_encounters), 0) AS BIGINT) AS encounters
FROM patient_clinical_risk
"""

COLLECTION_TREND_SQL = """
SELECT date_trunc('month', service_date)::DATE AS period, count(*) AS claims,
  CAST(sum(total_billed_amount) - sum(total_amount_paid) AS DECIMAL(23,2)) AS due_balance,
  CASE WHEN sum(total_billed_amount) = 0 THEN 0.0
       ELSE CAST(sum(total_amount_paid) AS DOUBLE) / CAST(sum(total_billed_amount) AS DOUBLE) END AS collection_rate
FROM outstanding_claims GROUP BY 1
"""
