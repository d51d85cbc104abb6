"""Which disorders people have: together with one another, and by race at equal age.

Patients with the same disorders, or of the same race and age, are counted
first; the statistics are worked out on those counts.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.columns import as_of_date, ends_with, year_diff
from careledger.plans.warehouse import REPORTING_DATE


def patient_disorders(fact_conditions: DataFrame) -> DataFrame:
    """``patient_id, code`` for every disorder a patient ever had, once."""
    named = fact_conditions.where(ends_with("description", "(disorder)") & F.col("code").isNotNull())
    return named.select("patient_id", "code").distinct()


def disorder_cooccurrence(fact_conditions: DataFrame, dim_patients: DataFrame) -> DataFrame:
    """Pairs of disorders found in the same patients, and how much more often than by chance.

    Patients with the same set of disorders are counted as one set, which gives
    its pairs once.
    """
    per_patient = patient_disorders(fact_conditions).groupBy("patient_id").agg(F.sort_array(F.collect_list("code")).alias("codes"))
    sets = per_patient.groupBy("codes").agg(F.count(F.lit(1)).alias("patients"))
    single = sets.select(F.explode("codes").alias("code"), "patients").groupBy("code").agg(F.sum("patients").alias("patients"))
    first = sets.select("patients", "codes", F.posexplode("codes").alias("place", "code_a"))
    later = F.slice("codes", F.col("place") + 2, F.size("codes"))
    pairs = first.select("patients", "code_a", F.explode(later).alias("code_b")).groupBy("code_a", "code_b").agg(F.sum("patients").alias("patients_both"))
    joined = pairs.join(single.toDF("code_a", "patients_a"), "code_a").join(single.toDF("code_b", "patients_b"), "code_b")
    everyone = dim_patients.agg(F.count(F.lit(1))).scalar()
    chance = F.col("patients_a").cast("double") * F.col("patients_b")
    return joined.select(
        "code_a", "code_b", "patients_a", "patients_b", "patients_both", (F.col("patients_both").cast("double") * everyone / chance).alias("lift")
    )


def age_adjusted_disorder_prevalence(
    fact_conditions: DataFrame, dim_patients: DataFrame, as_of: _dt.date | str | None = REPORTING_DATE
) -> DataFrame:
    """How common each disorder is among people of each race, as counted and at equal age.

    Direct standardisation: the share of carriers in each decade of age is
    weighted by that decade's share of all patients. Decades in which a race has
    nobody are left out and its other weights made to add up to 1 again.
    """
    people = dim_patients.select("id", "race", F.floor(year_diff("birth_date", as_of_date(as_of)) / 10).alias("decade"))
    ages = people.groupBy("race", "decade").agg(F.count(F.lit(1)).alias("people"))
    # One row per decade, and one per race and decade, from here on.
    standard = ages.groupBy("decade").agg(F.sum("people").alias("weight"))
    groups = ages.join(standard, "decade")
    races = groups.groupBy("race").agg(F.sum("people").alias("patients"), F.sum("weight").alias("weights"))
    cases = patient_disorders(fact_conditions).join(people, F.col("patient_id") == F.col("id"))
    cases = cases.groupBy("race", "decade", "code").agg(F.count(F.lit(1)).alias("carriers"))
    codes = cases.groupBy("code").agg(F.sum("carriers").alias("everywhere"))
    same = groups["race"].eqNullSafe(cases["race"]) & (groups["decade"] == cases["decade"])
    found = cases.join(groups, same).select(
        cases["race"].alias("of_race"), F.col("code").alias("of_code"), "carriers",
        (F.col("carriers") * F.col("weight") / F.col("people")).alias("weighted"),
    ).groupBy("of_race", "of_code").agg(F.sum("carriers").alias("carriers"), F.sum("weighted").alias("weighted"))
    # Every race has a row for every disorder: that is the report.
    listed = races.agg(F.collect_list(F.struct("race", "patients", "weights"))).scalar()
    grid = codes.select("code", "everywhere", F.inline(listed))
    rows = grid.join(found, F.col("race").eqNullSafe(F.col("of_race")) & (F.col("code") == F.col("of_code")), "left")
    everyone = races.agg(F.sum("patients")).scalar()
    carriers, adjusted = F.coalesce("carriers", F.lit(0)), F.coalesce("weighted", F.lit(0.0)) / F.col("weights")
    return rows.select(
        "race", "code", "patients", carriers.alias("carriers"), (carriers / F.col("patients")).alias("crude_prevalence"),
        adjusted.alias("adjusted_prevalence"), (adjusted / (F.col("everywhere") / everyone)).alias("ratio"),
    )


# DuckDB statements over the built tables.
_HAS_SQL = """
h AS (SELECT DISTINCT patient_id, code FROM fact_conditions WHERE code IS NOT NULL AND description LIKE '%(disorder)')"""

DISORDER_COOCCURRENCE_SQL = f"""
WITH {_HAS_SQL}, c AS (SELECT code, count(*) AS n FROM h GROUP BY 1),
b AS (SELECT x.code AS code_a, y.code AS code_b, count(*) AS n FROM h x JOIN h y ON x.patient_id = y.patient_id AND x.code < y.code GROUP BY ALL)
SELECT code_a, code_b, ca.n AS patients_a, cb.n AS patients_b, b.n AS patients_both,
  CAST(b.n AS DOUBLE) * (SELECT count(*) FROM dim_patients) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM b JOIN c ca ON ca.code = code_a JOIN c cb ON cb.code = code_b
"""

AGE_ADJUSTED_DISORDER_PREVALENCE_SQL = f"""
WITH {_HAS_SQL}, p AS (SELECT id, race, (2024 - year(birth_date)) // 10 AS decade FROM dim_patients),
w AS (SELECT decade, count(*) / (SELECT count(*) FROM p) AS weight FROM p GROUP BY 1),
g AS (SELECT race, decade, count(*) AS n FROM p GROUP BY ALL),
k AS (SELECT DISTINCT code FROM h),
x AS (SELECT g.race, k.code, g.decade, g.n, w.weight,
    (SELECT count(*) FROM h JOIN p ON p.id = h.patient_id WHERE h.code = k.code AND p.race = g.race AND p.decade = g.decade) AS carriers
  FROM g CROSS JOIN k JOIN w USING (decade)),
a AS (SELECT race, code, CAST(sum(n) AS BIGINT) AS patients, CAST(sum(carriers) AS BIGINT) AS carriers,
    sum(weight * carriers / n) / sum(weight) AS adjusted FROM x GROUP BY ALL)
SELECT race, code, patients, carriers, carriers / patients AS crude_prevalence, adjusted AS adjusted_prevalence,
  adjusted / ((SELECT count(*) FROM h WHERE h.code = a.code) / (SELECT count(*) FROM p)) AS ratio FROM a
"""
