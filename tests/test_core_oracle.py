"""The measures against their DuckDB statements over the built tables."""

from __future__ import annotations

import pytest

from careledger import jobs
from careledger.plans import measures
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = {
    "patient_age": (jobs.patient_age, measures.PATIENT_AGE_SQL.replace("{as_of}", "2024-06-30")),
    "due_balance": (jobs.due_balance, measures.DUE_BALANCE_SQL),
    "collection_rate": (jobs.collection_rate, measures.COLLECTION_RATE_SQL),
    "sliced_revenue_totals": (jobs.sliced_revenue_totals, measures.SLICED_REVENUE_TOTALS_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, built, dataset, name):
    fn, sql = CASES[name]
    raw = data_dir(dataset)
    assert_same_rows(fn(spark, raw), duck(raw, built(raw)), sql)
