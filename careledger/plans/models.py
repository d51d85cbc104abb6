"""Learned scores and forecasts: unpaid-claim risk, readmission risk, patient segments, visit forecasts.

Features are built with DataFrame joins and aggregations; models are Spark ML
estimators trained on the cluster. Hold-out sets are chosen by the last hex
digit of the row id (0-3 held out), so the split is stable across runs and
independent of partitioning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.columns import as_of_date, cast_date, cast_money, ends_with, title_case
from careledger.operators.materialize import materialize
from careledger.plans.revenue import claim_current_balance
from careledger.plans.warehouse import REPORTING_DATE


def held_out(id_col: str) -> Column:
    """Rows whose id ends in hex digit 0-3."""
    return F.lower(F.substring(F.col(id_col), -1, 1)).isin("0", "1", "2", "3")


def _num(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("double"), F.lit(0.0))


def _join_by_shuffle(left: DataFrame, right: DataFrame, on: Column, how: str) -> DataFrame:
    """A join to a table that grows like ``left``: it never passes through the driver, as one sent to every task does."""
    return left.join(right.hint("merge"), on, how)


def _fit_classifier(
    data: DataFrame, numeric: list[str], categorical: list[str], id_col: str, seed: int = 7, linear: bool = False
):
    """Trains a classifier on the rows not held out; returns (scores of all rows, held-out AUC).

    Gradient-boosted trees by default; ``linear`` fits a regularised logistic
    regression, which generalises better when only a few features carry signal.
    Training and scoring read the rows many times, so they are built only once.
    """
    data = materialize(data)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(
        inputCols=[f"{c}__idx" for c in categorical], outputCols=[f"{c}__vec" for c in categorical], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=numeric + [f"{c}__vec" for c in categorical], outputCol="features")
    if linear:
        clf = LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=0.01)
    else:
        clf = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed)
    pipeline = Pipeline(stages=[*indexers, encoder, assembler, clf]) if categorical else Pipeline(stages=[assembler, clf])
    model = pipeline.fit(data.where(~held_out(id_col)))
    scored = model.transform(data).withColumn("score", vector_to_array("probability")[1])
    test = scored.where(held_out(id_col))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score", metricName="areaUnderROC").evaluate(test)
    return scored, auc


def unpaid_claim_features(
    fact_claims: DataFrame, fact_encounters: DataFrame, dim_patients: DataFrame, claim_transactions: DataFrame,
    as_of: _dt.date | str | None = REPORTING_DATE,
) -> DataFrame:
    """One row per claim with ledger lines: what is known at billing, and the label (balance above 0).

    Features come from the claim, its visit, the patient and the claim's charge
    lines only; payment, adjustment and transfer lines, statuses and
    outstanding snapshots are never used.
    """
    balance = claim_current_balance(claim_transactions).select(
        F.col("claim_id").alias("__c"), (F.col("current_balance") > 0).cast("double").alias("label")
    )
    charges = (
        claim_transactions.where(F.upper("type") == "CHARGE").repartition("claim_id").dropDuplicates(["claim_id", "id"])
        .groupBy(F.col("claim_id").alias("__k"))
        .agg(
            F.count(F.lit(1)).cast("double").alias("charge_lines"),
            F.coalesce(F.sum(cast_money("amount")), F.lit(0)).cast("double").alias("charged"),
            F.coalesce(F.max(cast_money("amount")), F.lit(0)).cast("double").alias("max_charge"),
        )
    )
    visits = fact_encounters.select(
        F.col("id").alias("__v"),
        "encounter_class",
        "payer",
        _num("base_encounter_cost").alias("base_cost"),
        _num("total_claim_cost").alias("visit_cost"),
        _num("payer_coverage").alias("visit_coverage"),
    )
    people = dim_patients.select(
        F.col("id").alias("__p"), "birth_date", _num("income").alias("income"),
        _num("healthcare_coverage").alias("lifetime_coverage"), _num("healthcare_expenses").alias("lifetime_expenses"),
    )
    diagnoses = sum((F.col(f"diagnosis_{i}") != "Unknown").cast("double") for i in range(1, 9))
    claims = fact_claims.select(
        F.col("id").alias("claim_id"), "patient_id", "appointment_id", "service_date",
        (F.col("primary_patient_insurance_id") == "Uninsured").cast("double").alias("uninsured"),
        (F.col("secondary_patient_insurance_id") != "Uninsured").cast("double").alias("has_secondary"),
        F.col("referring_provider_id").isNotNull().cast("double").alias("referred"),
        _num("healthcare_claim_type_id_1").alias("claim_type"),
        _num(F.col("department_id").try_cast("int")).alias("department"),
        diagnoses.alias("diagnoses"),
    )
    joined = _join_by_shuffle(claims, balance, claims["claim_id"] == balance["__c"], "inner")
    joined = _join_by_shuffle(joined, charges, claims["claim_id"] == charges["__k"], "left")
    joined = _join_by_shuffle(joined, visits, claims["appointment_id"] == visits["__v"], "left")
    joined = _join_by_shuffle(joined, people, claims["patient_id"] == people["__p"], "left")
    return joined.select(
        "claim_id", "label", "uninsured", "has_secondary", "referred", "claim_type", "department", "diagnoses",
        _num("charge_lines").alias("charge_lines"), _num("charged").alias("charged"), _num("max_charge").alias("max_charge"),
        F.coalesce(F.col("encounter_class"), F.lit("none")).alias("encounter_class"),
        F.coalesce(F.col("payer"), F.lit("none")).alias("payer"),
        _num("base_cost").alias("base_cost"), _num("visit_cost").alias("visit_cost"),
        _num("visit_coverage").alias("visit_coverage"),
        (_num("visit_cost") - _num("visit_coverage")).alias("visit_uncovered"),
        _num(F.year("service_date") - F.year("birth_date")).alias("age"),
        _num("income").alias("income"), _num("lifetime_coverage").alias("lifetime_coverage"),
        _num("lifetime_expenses").alias("lifetime_expenses"),
        _num(F.datediff(as_of_date(as_of), F.col("service_date"))).alias("claim_age_days"),
        _num(F.year("service_date")).alias("service_year"),
        (_num("charged") / F.greatest(_num("visit_cost"), F.lit(1.0))).alias("charged_to_cost"),
        F.log1p(_num("charged")).alias("log_charged"),
        F.log1p(_num("max_charge")).alias("log_max_charge"),
    )


# Each charge's chance of staying unpaid depends mainly on insurance, so a
# claim's risk grows with its number of charges; amounts add a little.
UNPAID_MODEL_FEATURES = ["uninsured", "charge_lines", "log_charged", "log_max_charge"]

UNPAID_NUMERIC = [
    "uninsured", "has_secondary", "referred", "claim_type", "department", "diagnoses", "charge_lines", "charged",
    "max_charge", "base_cost", "visit_cost", "visit_coverage", "visit_uncovered", "age", "income",
    "lifetime_coverage", "lifetime_expenses", "claim_age_days", "service_year", "charged_to_cost",
]


def unpaid_claim_risk_model(
    fact_claims: DataFrame, fact_encounters: DataFrame, dim_patients: DataFrame, claim_transactions: DataFrame,
    as_of: _dt.date | str | None = REPORTING_DATE,
) -> tuple[DataFrame, float]:
    """``claim_id, unpaid_probability`` for every claim with ledger lines, and the held-out AUC."""
    data = unpaid_claim_features(fact_claims, fact_encounters, dim_patients, claim_transactions, as_of)
    scored, auc = _fit_classifier(data, UNPAID_MODEL_FEATURES, [], "claim_id", linear=True)
    return scored.select("claim_id", F.col("score").alias("unpaid_probability")), auc


def readmission_features(
    fact_encounters: DataFrame, fact_conditions: DataFrame, readmissions: DataFrame
) -> DataFrame:
    """One row per inpatient stay: the patient's history before the stay, the stay itself, and the label.

    History counts come from per-(patient, day) tables with running sums, so a
    patient's rows are bounded by the days in the data span.
    """
    stays = readmissions.select("encounter_id", "patient_id", "discharge_date", F.col("readmitted").cast("double").alias("label"))
    stay_rows = fact_encounters.select(
        F.col("id").alias("__e"), "start_date", _num("total_claim_cost").alias("stay_cost"),
        _num("base_encounter_cost").alias("stay_base_cost"),
    )
    days = fact_encounters.groupBy("patient_id", F.col("start_date").alias("day")).agg(
        F.count(F.lit(1)).alias("visits_on_day"),
        F.count_if(F.col("encounter_class") == "inpatient").alias("inpatient_on_day"),
        F.count_if(F.col("encounter_class") == "emergency").alias("emergency_on_day"),
    )
    cond_days = fact_conditions.groupBy("patient_id", cast_date("start_date").alias("day")).agg(
        F.count(F.lit(1)).alias("conditions_on_day"),
        F.count_if(ends_with("description", "(disorder)")).alias("disorders_on_day"),
    )
    timeline = days.join(cond_days, ["patient_id", "day"], "full").na.fill(0)
    w = Window.partitionBy("patient_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    history = timeline.select(
        "patient_id", "day",
        *[F.coalesce(F.sum(c).over(w), F.lit(0)).cast("double").alias(f"prior_{c[:-7]}")
          for c in ["visits_on_day", "inpatient_on_day", "emergency_on_day", "conditions_on_day", "disorders_on_day"]],
    )
    s = _join_by_shuffle(stays, stay_rows, stays["encounter_id"] == stay_rows["__e"], "inner")
    same_day = (s["patient_id"] == history["patient_id"]) & (s["start_date"] == history["day"])
    joined = _join_by_shuffle(s, history, same_day, "left")
    return joined.select(
        "encounter_id", s["patient_id"], "label", "stay_cost", "stay_base_cost",
        F.datediff("discharge_date", "start_date").cast("double").alias("length_of_stay"),
        *[_num(f"prior_{c}").alias(f"prior_{c}") for c in ["visits", "inpatient", "emergency", "conditions", "disorders"]],
    )


READMISSION_NUMERIC = [
    "stay_cost", "stay_base_cost", "length_of_stay", "prior_visits", "prior_inpatient", "prior_emergency",
    "prior_conditions", "prior_disorders",
]


def readmission_risk_model(
    fact_encounters: DataFrame, fact_conditions: DataFrame, readmissions: DataFrame
) -> tuple[DataFrame, float]:
    """``encounter_id, patient_id, readmission_probability`` per inpatient stay, and the held-out AUC."""
    data = readmission_features(fact_encounters, fact_conditions, readmissions)
    scored, auc = _fit_classifier(data, READMISSION_NUMERIC, [], "encounter_id")
    return scored.select("encounter_id", "patient_id", F.col("score").alias("readmission_probability")), auc


def patient_segments(
    patient_summary: DataFrame, fact_conditions: DataFrame, fact_encounters: DataFrame, outstanding: DataFrame,
    k: int = 4, seed: int = 11,
) -> DataFrame:
    """K-means segments of patients by utilization, condition burden, cost and unpaid balance.

    Features are log-scaled and standardized; segments are numbered 1..k by
    their mean visits, so the numbering is stable across runs.
    """
    conditions = fact_conditions.groupBy(F.col("patient_id").alias("__c")).agg(
        F.count(F.lit(1)).alias("conditions"),
        F.count_distinct(F.when(ends_with("description", "(disorder)"), F.col("code"))).alias("disorders"),
    )
    cost = fact_encounters.groupBy(F.col("patient_id").alias("__e")).agg(
        F.coalesce(F.sum("total_claim_cost"), F.lit(0)).cast("double").alias("total_cost")
    )
    due = outstanding.groupBy(F.col("patient_id").alias("__o")).agg(
        (F.sum("total_billed_amount") - F.sum("total_amount_paid")).cast("double").alias("due_balance")
    )
    p = patient_summary.select("patient_id", F.col("lifetime_encounter_count").cast("double").alias("visits"))
    feats = (
        p.join(conditions, p["patient_id"] == conditions["__c"], "left")
        .join(cost, p["patient_id"] == cost["__e"], "left")
        .join(due, p["patient_id"] == due["__o"], "left")
        .select(
            "patient_id", "visits", _num("conditions").alias("conditions"), _num("disorders").alias("disorders"),
            _num("total_cost").alias("total_cost"), _num("due_balance").alias("due_balance"),
        )
    )
    # Scaling and clustering read the features many times, so these are built only once.
    feats = materialize(feats)
    names = ["visits", "conditions", "disorders", "total_cost", "due_balance"]
    logged = feats.select("*", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"__l{i}") for i, c in enumerate(names)])
    assembled = VectorAssembler(inputCols=[f"__l{i}" for i in range(len(names))], outputCol="__raw").transform(logged)
    scaled = StandardScaler(inputCol="__raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="__cluster").fit(scaled)
    clustered = model.transform(scaled)
    order = clustered.groupBy("__cluster").agg(F.avg("visits").alias("__mv"))
    order = order.withColumn("segment", F.row_number().over(Window.orderBy("__mv", "__cluster")).cast("int"))
    return clustered.join(F.broadcast(order), "__cluster").select("patient_id", "segment", *names)


def visit_volume_forecast(
    fact_encounters: DataFrame, dim_providers: DataFrame, horizon: int = 6,
    as_of: _dt.date | str | None = REPORTING_DATE,
) -> DataFrame:
    """Monthly visit forecasts per facility location for the ``horizon`` months after ``as_of``.

    A location's history runs from its first visit to the month of ``as_of``,
    and a month without visits counts as 0. The forecast is a linear trend plus,
    from two years of history on, the mean departure of that month of the year.
    """
    day = as_of_date(as_of)
    prov = dim_providers.select(F.col("id").alias("__p"), title_case("city").alias("facility_location"))
    monthly = (
        fact_encounters.where(F.col("start_date") <= day)
        .join(prov, F.col("provider_id") == prov["__p"], "inner")
        .groupBy("facility_location", F.trunc("start_date", "month").alias("period"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    return forecast_months(monthly, F.trunc(day, "month"), horizon)


def forecast_months(monthly: DataFrame, last: Column, horizon: int) -> DataFrame:
    """``facility_location, period, forecast_visits`` after the month ``last`` from counts of the months with visits."""
    step = F.expr("interval 1 month")
    empty = monthly.groupBy("facility_location").agg(F.min("period").alias("period")).select(
        "facility_location", F.explode(F.sequence("period", last, step)).alias("period"), F.lit(0).alias("visits")
    )
    history = monthly.union(empty).groupBy("facility_location", "period").agg(F.sum("visits").cast("double").alias("visits"))

    def by_month(value: Column) -> Column:
        return F.array(*[F.avg(F.when(F.month("period") == m, value)) for m in range(1, 13)])

    t = (F.year("period") * 12 + F.month("period")).cast("double")
    fitted = history.groupBy("facility_location").agg(
        F.coalesce(F.regr_slope("visits", t), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("visits", t), F.avg("visits")).alias("base"),
        F.count("*").alias("months"),
        by_month(F.col("visits")).alias("seen"),
        by_month(t).alias("at"),
    )
    ahead = fitted.select("*", F.explode(F.sequence(F.add_months(last, 1), F.add_months(last, horizon), step)).alias("period"))
    month = F.month("period")
    season = F.element_at("seen", month) - F.col("slope") * F.element_at("at", month) - F.col("base")
    value = F.col("slope") * t + F.col("base") + F.when(F.col("months") >= 24, season).otherwise(0.0)
    return ahead.select("facility_location", "period", F.greatest(value, F.lit(0.0)).alias("forecast_visits"))
