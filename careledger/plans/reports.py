"""The four report views over the analytics layer.

Every view aggregates its fact per key before joining, so the shuffle carries
one row per key and partial aggregation absorbs hot patients or providers.
Sorted views sort last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.columns import ends_with, full_name, title_case
from careledger.operators.relational import global_rank



def _money_total(col: str) -> F.Column:
    """Exact sum of a money column; an empty or all-NULL group gives 0."""
    return F.coalesce(F.sum(col), F.lit(0).cast("decimal(22,2)"))


def patient_summary(
    dim_patients: DataFrame, fact_encounters: DataFrame, fact_conditions: DataFrame
) -> DataFrame:
    """One row per patient: full name, demographics, disorder list and lifetime visits.

    ``all_conditions`` joins the descriptions ending exactly in ``(disorder)``
    in code-point order, repeats kept, NULL when there are none; the visit count
    is 0 when there are none.
    """
    visits = fact_encounters.groupBy(F.col("patient_id").alias("__pid")).agg(
        F.count(F.lit(1)).alias("__visits")
    )
    # Repeats are counted before the shuffle, so a patient with many rows sends each description once a task.
    disorders = (
        fact_conditions.where(ends_with("description", "(disorder)"))
        .groupBy(F.col("patient_id").alias("__cid"), "description")
        .agg(F.count(F.lit(1)).cast("int").alias("__rows"))
        .withColumn("__repeated", F.array_join(F.array_repeat("description", F.col("__rows")), ", "))
        .groupBy("__cid")
        .agg(F.expr("listagg(__repeated, ', ') WITHIN GROUP (ORDER BY description)").alias("all_conditions"))
    )
    p = dim_patients.select(
        F.col("id").alias("patient_id"),
        full_name("first_name", "middle_name", "last_name").alias("patient_full_name"),
        "birth_date",
        "race",
        "gender",
    )
    out = p.join(visits, p["patient_id"] == visits["__pid"], "left").join(
        disorders, p["patient_id"] == disorders["__cid"], "left"
    )
    return out.select(
        "patient_id",
        "patient_full_name",
        "birth_date",
        "race",
        "gender",
        "all_conditions",
        F.coalesce(F.col("__visits"), F.lit(0)).cast("long").alias("lifetime_encounter_count"),
    )


def patient_clinical_risk(fact_conditions: DataFrame, dim_patients: DataFrame, sort: bool = True) -> DataFrame:
    """Patients with conditions, ranked by their number of condition rows (1, 1, 3 on ties).

    ``total_encounters`` counts the distinct visits among the patient's
    condition rows. Rows come in ascending rank; ``sort=False`` skips the final
    sort when the view feeds another aggregation.
    """
    per_patient = fact_conditions.groupBy("patient_id").agg(
        F.count_distinct("encounter_id").alias("total_encounters"),
        F.count(F.lit(1)).alias("total_conditions"),
    )
    names = dim_patients.select(
        F.col("id").alias("__pid"),
        full_name("first_name", "middle_name", "last_name").alias("patient_full_name"),
    )
    ranked = global_rank(per_patient, "total_conditions", "clinical_risk_rank")
    named = ranked.join(names, ranked["patient_id"] == names["__pid"], "left")
    out = named.select(
        "patient_id",
        "patient_full_name",
        F.col("total_encounters").cast("long").alias("total_encounters"),
        F.col("total_conditions").cast("long").alias("total_conditions"),
        "clinical_risk_rank",
    )
    return out.orderBy("clinical_risk_rank", "patient_id") if sort else out


def outstanding_claims(fact_claims: DataFrame, fact_claim_transactions: DataFrame) -> DataFrame:
    """Per claim, exact sums of billed, paid, adjusted and outstanding money over its lines.

    Every line counts, whatever its type. Claims whose outstanding sum is not
    above 0 are left out, as are claims without lines and lines without a claim.
    Lines are summed per claim before the join, and the filter runs before it too.
    """
    sums = (
        fact_claim_transactions.groupBy("claim_id")
        .agg(
            _money_total("amount").alias("total_billed_amount"),
            _money_total("payments").alias("total_amount_paid"),
            _money_total("adjustments").alias("total_adjustments"),
            _money_total("outstanding").alias("outstanding_balance"),
        )
        .where(F.col("outstanding_balance") > 0)
    )
    claims = fact_claims.select(F.col("id").alias("__claim"), "service_date", "patient_id")
    return sums.join(claims, sums["claim_id"] == claims["__claim"], "inner").select(
        "claim_id",
        "service_date",
        "patient_id",
        "total_billed_amount",
        "total_amount_paid",
        "total_adjustments",
        "outstanding_balance",
    )


def provider_visits(fact_encounters: DataFrame, dim_providers: DataFrame) -> DataFrame:
    """Visits per provider with title-cased name and city, busiest first.

    Counts visits, not distinct patients; providers without visits are absent.
    """
    visits = fact_encounters.groupBy("provider_id").agg(
        F.count("id").alias("total_patient_visits")
    )
    prov = dim_providers.select(
        F.col("id").alias("__prov"),
        title_case("full_name").alias("provider_name"),
        title_case("city").alias("facility_location"),
    )
    return (
        visits.join(prov, visits["provider_id"] == prov["__prov"], "inner")
        .select(
            "provider_id",
            "provider_name",
            "facility_location",
            F.col("total_patient_visits").cast("long").alias("total_patient_visits"),
        )
        .orderBy(F.col("total_patient_visits").desc(), "provider_id")
    )
