"""Utilization analyses over visits: trends, cohorts, geography, payers and workload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.columns import safe_divide


def _money_sum(col: str) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(22,2)"))


def visit_frequency_trend(fact_encounters: DataFrame) -> DataFrame:
    """Visits, distinct patients and first-time patients per calendar month."""
    month = F.trunc("start_date", "month")
    monthly = fact_encounters.groupBy(month.alias("period")).agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("patient_id").alias("patients")
    )
    firsts = (
        fact_encounters.groupBy("patient_id")
        .agg(F.min("start_date").alias("__first"))
        .groupBy(F.trunc("__first", "month").alias("__period"))
        .agg(F.count(F.lit(1)).alias("new_patients"))
    )
    return monthly.join(firsts, monthly["period"] == firsts["__period"], "left").select(
        "period", "visits", "patients", F.coalesce("new_patients", F.lit(0)).cast("long").alias("new_patients")
    )


def patient_cohort_retention(fact_encounters: DataFrame) -> DataFrame:
    """Share of each first-visit-month cohort with a visit in each later month.

    Visits are reduced to distinct (patient, month) pairs before anything else,
    so a patient's weight is bounded by the months of the data span.
    """
    months = fact_encounters.select("patient_id", F.trunc("start_date", "month").alias("month")).distinct()
    cohorts = months.groupBy("patient_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy(F.col("cohort_month").alias("__cohort")).agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        months.join(cohorts, "patient_id")
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_patients"))
    )
    return active.join(sizes, active["cohort_month"] == sizes["__cohort"], "inner").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_patients",
        (F.col("active_patients") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def geographic_utilization(dim_patients: DataFrame, fact_encounters: DataFrame) -> DataFrame:
    """Patients and visits per state and county of residence."""
    visits = fact_encounters.groupBy(F.col("patient_id").alias("__pid")).agg(F.count(F.lit(1)).alias("__v"))
    p = dim_patients.select("id", "state", "county")
    return (
        p.join(visits, p["id"] == visits["__pid"], "left")
        .groupBy("state", "county")
        .agg(F.count(F.lit(1)).alias("patients"), F.coalesce(F.sum("__v"), F.lit(0)).cast("long").alias("visits"))
        .withColumn("visits_per_patient", F.col("visits") / F.col("patients"))
    )


def out_of_pocket_by_patient(fact_encounters: DataFrame) -> DataFrame:
    """Per patient: visits, total cost, payer coverage and the uncovered remainder."""
    return (
        fact_encounters.groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            _money_sum("total_claim_cost").alias("total_cost"),
            _money_sum("payer_coverage").alias("covered"),
        )
        .withColumn("out_of_pocket", F.col("total_cost") - F.col("covered"))
    )


def provider_patient_panel(fact_encounters: DataFrame) -> DataFrame:
    """Visits and exact distinct patients per provider."""
    return (
        fact_encounters.groupBy("provider_id")
        .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("patient_id").alias("distinct_patients"))
        .withColumn("visits_per_patient", F.col("visits") / F.col("distinct_patients"))
    )


def approx_distinct_patients_per_provider(fact_encounters: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Visits and a HyperLogLog++ estimate of distinct patients per provider.

    The sketch is a fixed-size register array per provider, merged map-side, so
    the cost does not grow with the number of distinct patients. ``rsd`` 0.01
    keeps estimates well inside a 5% relative error.
    """
    return fact_encounters.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.approx_count_distinct("patient_id", rsd).cast("double").alias("approx_patients"),
    )


def payer_mix(fact_encounters: DataFrame) -> DataFrame:
    """Visits, patients, cost, coverage and coverage ratio per payer."""
    return (
        fact_encounters.groupBy("payer")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct("patient_id").alias("patients"),
            _money_sum("total_claim_cost").alias("total_cost"),
            _money_sum("payer_coverage").alias("covered"),
        )
        .withColumn("coverage_ratio", safe_divide("covered", "total_cost", 0.0))
    )


def encounter_class_mix(fact_encounters: DataFrame) -> DataFrame:
    """Visits, cost and mean base cost per encounter class and calendar year."""
    return fact_encounters.groupBy(
        "encounter_class", F.year("start_date").cast("int").alias("visit_year")
    ).agg(
        F.count(F.lit(1)).alias("visits"),
        _money_sum("total_claim_cost").alias("total_cost"),
        F.avg(F.col("base_encounter_cost").cast("double")).alias("avg_base_cost"),
    )


def speciality_workload(fact_encounters: DataFrame, dim_providers: DataFrame) -> DataFrame:
    """Active providers, visits and distinct patients per cleaned speciality."""
    prov = dim_providers.select(F.col("id").alias("__prov"), "speciality").distinct()
    joined = fact_encounters.select("provider_id", "patient_id").join(
        prov, F.col("provider_id") == prov["__prov"], "inner"
    )
    return (
        joined.groupBy("speciality")
        .agg(
            F.count_distinct("provider_id").alias("providers"),
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct("patient_id").alias("patients"),
        )
        .withColumn("visits_per_provider", F.col("visits") / F.col("providers"))
    )


def organization_workload(fact_encounters: DataFrame) -> DataFrame:
    """Visits, providers, patients and cost per care organization."""
    return fact_encounters.groupBy("organization").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct("provider_id").alias("providers"),
        F.count_distinct("patient_id").alias("patients"),
        _money_sum("total_claim_cost").alias("total_cost"),
    )


# DuckDB statements over the build CTEs.
VISIT_FREQUENCY_TREND_SQL = """
WITH f AS (SELECT patient_id, date_trunc('month', min(start_date))::DATE AS period FROM fact_encounters GROUP BY patient_id),
n AS (SELECT period, count(*) AS new_patients FROM f GROUP BY period),
m AS (SELECT date_trunc('month', start_date)::DATE AS period, count(*) AS visits, count(DISTINCT patient_id) AS patients
      FROM fact_encounters GROUP BY 1)
SELECT m.period, m.visits, m.patients, coalesce(n.new_patients, 0) AS new_patients FROM m LEFT JOIN n USING (period)
"""

PATIENT_COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT patient_id, date_trunc('month', start_date)::DATE AS month FROM fact_encounters),
c AS (SELECT patient_id, min(month) AS cohort_month FROM m GROUP BY patient_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since, s.cohort_size,
  count(*) AS active_patients, count(*) / s.cohort_size AS retention
FROM m JOIN c USING (patient_id) JOIN s USING (cohort_month)
GROUP BY 1, 2, 3
"""

GEOGRAPHIC_UTILIZATION_SQL = """
SELECT p.state, p.county, count(*) AS patients, CAST(coalesce(sum(v.n), 0) AS BIGINT) AS visits,
  coalesce(sum(v.n), 0) / count(*) AS visits_per_patient
FROM dim_patients p LEFT JOIN (SELECT patient_id, count(*) AS n FROM fact_encounters GROUP BY 1) v ON v.patient_id = p.id
GROUP BY 1, 2
"""

OUT_OF_POCKET_BY_PATIENT_SQL = """
SELECT patient_id, count(*) AS visits, CAST(coalesce(sum(total_claim_cost), 0) AS DECIMAL(22,2)) AS total_cost,
  CAST(coalesce(sum(payer_coverage), 0) AS DECIMAL(22,2)) AS covered,
  CAST(coalesce(sum(total_claim_cost), 0) - coalesce(sum(payer_coverage), 0) AS DECIMAL(23,2)) AS out_of_pocket
FROM fact_encounters GROUP BY 1
"""

PROVIDER_PATIENT_PANEL_SQL = """
SELECT provider_id, count(*) AS visits, count(DISTINCT patient_id) AS distinct_patients,
  count(*) / count(DISTINCT patient_id) AS visits_per_patient
FROM fact_encounters GROUP BY 1
"""

PAYER_MIX_SQL = """
SELECT payer, count(*) AS visits, count(DISTINCT patient_id) AS patients,
  CAST(coalesce(sum(total_claim_cost), 0) AS DECIMAL(22,2)) AS total_cost,
  CAST(coalesce(sum(payer_coverage), 0) AS DECIMAL(22,2)) AS covered,
  CASE WHEN coalesce(sum(total_claim_cost), 0) = 0 THEN 0.0
       ELSE CAST(coalesce(sum(payer_coverage), 0) AS DOUBLE) / CAST(sum(total_claim_cost) AS DOUBLE) END AS coverage_ratio
FROM fact_encounters GROUP BY 1
"""

ENCOUNTER_CLASS_MIX_SQL = """
SELECT encounter_class, CAST(year(start_date) AS INTEGER) AS visit_year, count(*) AS visits,
  CAST(coalesce(sum(total_claim_cost), 0) AS DECIMAL(22,2)) AS total_cost, avg(CAST(base_encounter_cost AS DOUBLE)) AS avg_base_cost
FROM fact_encounters GROUP BY 1, 2
"""

SPECIALITY_WORKLOAD_SQL = """
SELECT d.speciality, count(DISTINCT e.provider_id) AS providers, count(*) AS visits, count(DISTINCT e.patient_id) AS patients,
  count(*) / count(DISTINCT e.provider_id) AS visits_per_provider
FROM fact_encounters e JOIN (SELECT DISTINCT id, speciality FROM dim_providers) d ON d.id = e.provider_id
GROUP BY 1
"""

ORGANIZATION_WORKLOAD_SQL = """
SELECT organization, count(*) AS visits, count(DISTINCT provider_id) AS providers, count(DISTINCT patient_id) AS patients,
  CAST(coalesce(sum(total_claim_cost), 0) AS DECIMAL(22,2)) AS total_cost
FROM fact_encounters GROUP BY 1
"""
