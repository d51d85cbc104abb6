"""Sketches, graph jobs and models against brute-force answers and accuracy floors."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from careledger import jobs
from careledger.operators.graph import connected_components, pagerank
from careledger.operators.sketches import approx_percentiles, heavy_hitters
from careledger.plans import models, network
from careledger.sources.raw import read_raw
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_shared_pairs_match_duckdb(spark, built, dataset):
    raw = data_dir(dataset)
    assert_same_rows(
        jobs.shared_patient_provider_pairs(spark, raw), duck(raw, built(raw)), network.SHARED_PATIENT_PROVIDER_PAIRS_SQL
    )


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_referral_components_match_duckdb(spark, built, dataset):
    raw = data_dir(dataset)
    assert_same_rows(
        jobs.provider_referral_components(spark, raw), duck(raw, built(raw)), network.PROVIDER_REFERRAL_COMPONENTS_SQL
    )


def test_components_on_hand_built_graph(spark):
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("e", "d"), ("a", "c")], "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d"}


def _dense_pagerank(edges, damping=0.85):
    vertices = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {v: i for i, v in enumerate(vertices)}
    n = len(vertices)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[v], idx[u]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        contrib = np.divide(m, out, out=np.zeros_like(m), where=out > 0) @ r
        dangling = r[out == 0].sum()
        r = (1 - damping) / n + damping * (contrib + dangling / n)
    return dict(zip(vertices, r))


def test_pagerank_matches_dense_solution(spark):
    rows = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "c", 1), ("d", "a", 5), ("c", "e", 1)]
    edges = spark.createDataFrame(rows, "src string, dst string, weight long")
    got = {r.vertex: r.rank for r in pagerank(edges).collect()}
    want = _dense_pagerank(rows)
    assert set(got) == set(want)
    for v, r in want.items():
        assert abs(got[v] - r) <= 1e-6 * r
    assert abs(sum(got.values()) - 1) < 1e-9


def test_referral_rank_matches_dense_solution(spark):
    raw = data_dir("sf0.01")
    claims = jobs.analytics(spark, raw).fact_claims
    edges = [(r.src, r.dst, r.weight) for r in network.referral_edges(claims).collect()]
    want = _dense_pagerank(edges)
    got = {r.provider_id: r.rank for r in jobs.provider_referral_rank(spark, raw).collect()}
    for v, r in want.items():
        assert abs(got[v] - r) <= 1e-6 * r


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_frequent_patients_guarantees(spark, dataset):
    raw = data_dir(dataset)
    lines = read_raw(spark, raw).claim_transactions
    n = lines.count()
    exact = {r.patient_id: r["count"] for r in lines.groupBy("patient_id").count().collect()}
    got = {r.patient_id: r.approx_lines for r in jobs.frequent_patients(spark, raw).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
    for pid, est in got.items():
        assert exact[pid] >= (0.01 - 0.001) * n
        assert abs(est - exact[pid]) <= 0.001 * n


def test_heavy_hitters_with_many_small_keys(spark):
    # one key with a third of the rows among many single-row keys
    rows = [("hot",)] * 3000 + [(f"k{i}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string").repartition(7)
    got = {r.k: r.approx_rows for r in heavy_hitters(df, "k", 0.01).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 0.001 * 9000


def test_percentiles_rank_rule(spark):
    raw = data_dir("sf0.01")
    charges = jobs.analytics(spark, raw).fact_claim_transactions.where(F.col("type") == "Charge")
    amounts = sorted(float(r.amount) for r in charges.select("amount").collect())
    n = len(amounts)
    for r in jobs.approx_charge_percentiles(spark, raw).collect():
        lo, hi = (r.percentile - 0.01) * n, (r.percentile + 0.01) * n
        positions = [i + 1 for i, a in enumerate(amounts) if a == r.amount]
        assert any(lo <= p <= hi for p in positions)


def test_approx_percentiles_on_hand_built_values(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 1001)], "v double")
    got = {r.percentile: r.value for r in approx_percentiles(df, "v", [0.5, 0.9]).collect()}
    assert abs(got[0.5] - 500) <= 10 and abs(got[0.9] - 900) <= 10


def test_unpaid_model_trains_without_held_out_claims(spark):
    raw = data_dir("sf0.01")
    scores = jobs.unpaid_claim_risk_model(spark, raw)
    rows = scores.collect()
    assert rows and all(0.0 <= r.unpaid_probability <= 1.0 for r in rows)
    auc = jobs.unpaid_claim_risk_auc(spark, raw).first().heldout_auc
    assert auc > 0.6


def test_readmission_model_scores_every_stay(spark):
    raw = data_dir("sf0.1")
    stays = jobs.readmissions_30d(spark, raw).count()
    scores = jobs.readmission_risk_model(spark, raw)
    assert scores.count() == stays
    assert jobs.readmission_risk_auc(spark, raw).first().heldout_auc > 0.7


def test_segments_cover_every_patient(spark):
    raw = data_dir("sf0.01")
    seg = jobs.patient_segments(spark, raw)
    assert seg.count() == jobs.patient_summary(spark, raw).count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= {1, 2, 3, 4}


def test_forecast_months_follow_history(spark):
    raw = data_dir("sf0.01")
    rows = jobs.visit_volume_forecast(spark, raw).collect()
    locations = {r.facility_location for r in jobs.facility_workload(spark, raw).collect()}
    assert {r.facility_location for r in rows} <= locations
    assert all(r.forecast_visits >= 0 for r in rows)
    assert min(r.period for r in rows).isoformat() == "2024-07-01"


def test_forecast_counts_months_without_visits_as_zero(spark):
    rows = [("Quiet", dt.date(2022, 7, 1), 12), ("Quiet", dt.date(2023, 7, 1), 12), (None, dt.date(2024, 6, 1), 5)]
    rows += [("Steady", dt.date(2023 + m // 12, m % 12 + 1, 1), 7) for m in range(18)]
    monthly = spark.createDataFrame(rows, "facility_location string, period date, visits long")
    got = {}
    for r in models.forecast_months(monthly, F.lit(dt.date(2024, 6, 1)), 3).collect():
        got.setdefault(r.facility_location, {})[r.period.month] = r.forecast_visits
    assert set(got) == {"Quiet", "Steady", None} and all(set(months) == {7, 8, 9} for months in got.values())
    assert all(v == pytest.approx(7) for v in got["Steady"].values())
    assert all(v == pytest.approx(5) for v in got[None].values())
    # Visits come each July only.
    assert got["Quiet"][7] > 9 and got["Quiet"][8] < 1 and got["Quiet"][9] < 1


def test_forecast_of_known_months(spark):
    """Forecasts of the last six months from those before, against what happened."""
    raw = data_dir("sf0.01")
    forecast = jobs.visit_volume_forecast(spark, raw, as_of="2023-12-31")
    a = jobs.analytics(spark, raw)
    total = a.fact_encounters.where("start_date between '2024-01-01' and '2024-06-30'").count()
    assert forecast.agg(F.sum("forecast_visits")).first()[0] == pytest.approx(total, rel=0.35)


def test_models_build_their_rows_once(spark):
    from pyspark.sql import functions as F

    from careledger.plans.models import _fit_classifier

    built = spark.sparkContext.accumulator(0)

    def count(value: int) -> float:
        built.add(1)
        return float(value % 7)

    rows = spark.range(0, 400, 1, 2).select(F.hex("id").alias("key"), F.udf(count, "double")("id").alias("x"), (F.col("id") % 2).cast("double").alias("label"))
    scored, _ = _fit_classifier(rows, ["x"], [], "key", linear=True)
    assert scored.count() == 400 and scored.agg(F.max("score")).first()[0] <= 1
    assert built.value == 400


def test_readmission_features_are_not_collected_for_joins(spark):
    visits = spark.createDataFrame(
        [("e1", "p", "2020-01-01", "inpatient"), ("e2", "p", "2020-01-09", "inpatient")],
        "id string, patient_id string, start_date string, encounter_class string",
    ).selectExpr("id", "patient_id", "date(start_date) AS start_date", "encounter_class", "5.0 AS total_claim_cost", "1.0 AS base_encounter_cost")
    conditions = spark.createDataFrame([("p", "2020-01-01", "Cough (disorder)")], "patient_id string, start_date string, description string")
    stays = visits.selectExpr("id AS encounter_id", "patient_id", "start_date AS discharge_date", "id = 'e1' AS readmitted")
    features = models.readmission_features(visits, conditions, stays)
    assert "Broadcast" not in features._jdf.queryExecution().executedPlan().toString()
    assert {r.encounter_id: (r.label, r.prior_visits, r.prior_disorders) for r in features.collect()} == {"e1": (1, 0, 0), "e2": (0, 1, 1)}
