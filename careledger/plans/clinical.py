"""Clinical analyses: condition prevalence and burden, readmissions and care episodes."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.columns import as_of_date, cast_date, ends_with
from careledger.operators.sequences import day_counts, lead_by_segment, month_index
from careledger.plans.warehouse import REPORTING_DATE


def condition_prevalence(fact_conditions: DataFrame, dim_patients: DataFrame) -> DataFrame:
    """Records, distinct patients and share of all cleaned patients per condition code."""
    patients = dim_patients.agg(F.count(F.lit(1))).scalar()
    return (
        fact_conditions.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(
            F.min("description").alias("description"),
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("patient_id").alias("patients"),
        )
        .withColumn("prevalence", F.col("patients").cast("double") / patients.cast("double"))
    )


def _active(fact_conditions: DataFrame, as_of) -> DataFrame:
    day = as_of_date(as_of)
    start = cast_date("start_date")
    stop = cast_date("stop_date")
    return fact_conditions.where(
        F.col("code").isNotNull() & (start <= day) & (stop.isNull() | (stop > day))
    )


def multimorbidity_patients(
    fact_conditions: DataFrame, as_of: _dt.date | str | None = REPORTING_DATE, k: int = 2
) -> DataFrame:
    """Patients with at least ``k`` distinct disorder codes active on the run date."""
    active = _active(fact_conditions, as_of).where(ends_with("description", "(disorder)"))
    return (
        active.groupBy("patient_id")
        .agg(F.count_distinct("code").alias("active_disorders"))
        .where(F.col("active_disorders") >= k)
    )


def active_conditions_as_of(
    fact_conditions: DataFrame, as_of: _dt.date | str | None = REPORTING_DATE
) -> DataFrame:
    """Every (patient, code) active on the run date, with its first start and row count."""
    return (
        _active(fact_conditions, as_of)
        .groupBy("patient_id", "code")
        .agg(
            F.min("description").alias("description"),
            F.min(cast_date("start_date")).alias("since"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def condition_duration_stats(fact_conditions: DataFrame) -> DataFrame:
    """Closed and open rows per code, with mean and longest closed duration in days."""
    days = F.datediff(cast_date("stop_date"), cast_date("start_date"))
    return (
        fact_conditions.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(
            F.count("stop_date").alias("closed_rows"),
            F.count_if(F.col("stop_date").isNull()).alias("open_rows"),
            F.avg(F.when(F.col("stop_date").isNotNull(), days)).cast("double").alias("avg_days"),
            F.max(F.when(F.col("stop_date").isNotNull(), days)).cast("int").alias("max_days"),
        )
    )


def readmissions_30d(fact_encounters: DataFrame, window_days: int = 30) -> DataFrame:
    """For each inpatient stay, the patient's next stay and whether it began within the window.

    Stays are ordered by (start_date, id) per patient. The successor search
    works inside (patient, month) windows, so one patient's many stays never
    land in a single task.
    """
    stays = fact_encounters.where(F.col("encounter_class") == "inpatient").select(
        F.col("id").alias("encounter_id"),
        "patient_id",
        "start_date",
        F.coalesce("end_date", "start_date").alias("discharge_date"),
    )
    nxt = lead_by_segment(
        stays,
        key="patient_id",
        order=["start_date", "encounter_id"],
        segment=month_index("start_date"),
        carry=["encounter_id", "start_date"],
    )
    days = F.datediff("next_start_date", "discharge_date")
    return nxt.select(
        "encounter_id",
        "patient_id",
        "discharge_date",
        F.col("next_encounter_id"),
        days.cast("int").alias("days_to_next"),
        F.coalesce((days >= 0) & (days <= window_days), F.lit(False)).alias("readmitted"),
    )


def care_episodes(fact_encounters: DataFrame, gap_days: int = 30) -> DataFrame:
    """Each patient's visits grouped into episodes split by gaps of more than ``gap_days``.

    Visits are first counted per (patient, day); a patient has at most one row
    per calendar day of the data span, so the ordered scan that numbers the
    episodes stays small even for the busiest patient.
    """
    days = day_counts(fact_encounters, "patient_id", "start_date", "visits_on_day")
    w = Window.partitionBy("patient_id").orderBy("start_date")
    prev = F.lag("start_date").over(w)
    opens = F.when(prev.isNull() | (F.datediff("start_date", prev) > gap_days), 1).otherwise(0)
    numbered = days.withColumn("__opens", opens).withColumn(
        "episode_no", F.sum("__opens").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    return numbered.groupBy("patient_id", "episode_no").agg(
        F.min("start_date").alias("first_date"),
        F.max("start_date").alias("last_date"),
        F.sum("visits_on_day").cast("long").alias("visits"),
    )


def patient_event_timeline(
    fact_encounters: DataFrame, fact_conditions: DataFrame, fact_claims: DataFrame
) -> DataFrame:
    """Visits, diagnoses and claims as one event list per patient (unordered)."""
    enc = fact_encounters.select(
        "patient_id", F.col("start_date").alias("event_date"), F.lit("encounter").alias("event_type"),
        F.col("id").alias("ref_id"), F.col("description").alias("detail"),
    )
    cond = fact_conditions.select(
        "patient_id", cast_date("start_date").alias("event_date"), F.lit("condition").alias("event_type"),
        F.col("encounter_id").alias("ref_id"), F.col("description").alias("detail"),
    )
    clm = fact_claims.select(
        "patient_id", F.col("service_date").alias("event_date"), F.lit("claim").alias("event_type"),
        F.col("id").alias("ref_id"), F.col("status_1").alias("detail"),
    )
    return enc.unionByName(cond).unionByName(clm)


# DuckDB statements over the build CTEs.
CONDITION_PREVALENCE_SQL = """
SELECT code, min(description) AS description, count(*) AS records, count(DISTINCT patient_id) AS patients,
  count(DISTINCT patient_id) / (SELECT count(*) FROM dim_patients) AS prevalence
FROM fact_conditions WHERE code IS NOT NULL GROUP BY code
"""

_ACTIVE = """code IS NOT NULL AND CAST(left(start_date, 10) AS DATE) <= DATE '2024-06-30'
  AND (stop_date IS NULL OR CAST(left(stop_date, 10) AS DATE) > DATE '2024-06-30')"""

MULTIMORBIDITY_PATIENTS_SQL = f"""
SELECT patient_id, count(DISTINCT code) AS active_disorders FROM fact_conditions
WHERE {_ACTIVE} AND description LIKE '%(disorder)'
GROUP BY patient_id HAVING count(DISTINCT code) >= 2
"""

ACTIVE_CONDITIONS_AS_OF_SQL = f"""
SELECT patient_id, code, min(description) AS description, min(CAST(left(start_date, 10) AS DATE)) AS since, count(*) AS records
FROM fact_conditions WHERE {_ACTIVE} GROUP BY patient_id, code
"""

CONDITION_DURATION_STATS_SQL = """
SELECT code, count(stop_date) AS closed_rows, count(*) FILTER (WHERE stop_date IS NULL) AS open_rows,
  avg(CAST(left(stop_date, 10) AS DATE) - CAST(left(start_date, 10) AS DATE)) AS avg_days,
  CAST(max(CAST(left(stop_date, 10) AS DATE) - CAST(left(start_date, 10) AS DATE)) AS INTEGER) AS max_days
FROM fact_conditions WHERE code IS NOT NULL GROUP BY code
"""

READMISSIONS_30D_SQL = """
WITH s AS (
  SELECT id AS encounter_id, patient_id, start_date, coalesce(end_date, start_date) AS discharge_date,
    lead(id) OVER (PARTITION BY patient_id ORDER BY start_date, id) AS next_encounter_id,
    lead(start_date) OVER (PARTITION BY patient_id ORDER BY start_date, id) AS next_start
  FROM fact_encounters WHERE encounter_class = 'inpatient')
SELECT encounter_id, patient_id, discharge_date, next_encounter_id,
  CAST(next_start - discharge_date AS INTEGER) AS days_to_next,
  coalesce(next_start - discharge_date BETWEEN 0 AND 30, false) AS readmitted
FROM s
"""

CARE_EPISODES_SQL = """
WITH v AS (
  SELECT patient_id, id, start_date, lag(start_date) OVER (PARTITION BY patient_id ORDER BY start_date, id) AS prev
  FROM fact_encounters),
n AS (
  SELECT patient_id, start_date,
    sum(CASE WHEN prev IS NULL OR start_date - prev > 30 THEN 1 ELSE 0 END)
      OVER (PARTITION BY patient_id ORDER BY start_date, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e
  FROM v)
SELECT patient_id, CAST(e AS INTEGER) AS episode_no, min(start_date) AS first_date, max(start_date) AS last_date,
  count(*) AS visits
FROM n GROUP BY patient_id, e
"""

PATIENT_EVENT_TIMELINE_SQL = """
SELECT patient_id, start_date AS event_date, 'encounter' AS event_type, id AS ref_id, description AS detail FROM fact_encounters
UNION ALL
SELECT patient_id, CAST(left(start_date, 10) AS DATE), 'condition', encounter_id, description FROM fact_conditions
UNION ALL
SELECT patient_id, service_date, 'claim', id, status_1 FROM fact_claims
"""
