"""Integrity checks and audits against DuckDB statements and hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from careledger import jobs
from careledger.operators.quality import castability, check_foreign_key, check_not_null, check_primary_key
from careledger.plans import audit
from careledger.schemas import RAW_COLUMNS, raw_schema
from careledger.sources.raw import RawTables
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = {
    "raw_integrity_report": (jobs.raw_integrity_report, audit.RAW_INTEGRITY_REPORT_SQL),
    "analytics_integrity_report": (jobs.analytics_integrity_report, audit.ANALYTICS_INTEGRITY_REPORT_SQL),
    "required_field_nulls": (jobs.required_field_nulls, audit.REQUIRED_FIELD_NULLS_SQL),
    "duplicate_row_report": (jobs.duplicate_row_report, audit.DUPLICATE_ROW_REPORT_SQL),
    "primary_key_violations": (jobs.primary_key_violations, audit.PRIMARY_KEY_VIOLATIONS_SQL),
    "foreign_key_violations": (jobs.foreign_key_violations, audit.FOREIGN_KEY_VIOLATIONS_SQL),
    "cleaning_drop_audit": (jobs.cleaning_drop_audit, audit.CLEANING_DROP_AUDIT_SQL),
    "duplicate_patient_candidates": (jobs.duplicate_patient_candidates, audit.DUPLICATE_PATIENT_CANDIDATES_SQL),
    "encounter_date_anomalies": (jobs.encounter_date_anomalies, audit.ENCOUNTER_DATE_ANOMALIES_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, built, dataset, name):
    fn, sql = CASES[name]
    raw = data_dir(dataset)
    assert_same_rows(fn(spark, raw), duck(raw, built(raw)), sql)


def test_checks_fire_on_hand_built_rows(spark):
    parents = spark.createDataFrame([("p1", "A"), ("p1", "B"), ("p2", None), (None, "C")], "id string, name string")
    pk = check_primary_key(parents, "parents", ["id"]).collect()[0]
    assert pk.violations == 2  # p1 twice, one NULL key
    nn = {r.column_name: r.violations for r in check_not_null(parents, "parents", ["id", "name"]).collect()}
    assert nn == {"id": 1, "name": 1}
    children = spark.createDataFrame([("c1", "p1"), ("c2", "p9"), ("c3", None), ("c4", "p9")], "id string, parent string")
    fk = check_foreign_key(children, "children", "parent", parents).collect()[0]
    assert fk.violations == 2  # a NULL reference passes


def test_castability_counts_rejected_text(spark):
    df = spark.createDataFrame(
        [("", "10000000000", "1.0", "40000", " 12 "), ("2020-01-01T23:30:00-08:00", "1.005", "7", "3", "x")],
        "d string, m string, i string, s string, f string",
    )
    rows = {r.column_name: r for r in castability(
        df, "t", [("d", "date"), ("m", "decimal(12,2)"), ("i", "int"), ("s", "smallint"), ("f", "double")]
    ).collect()}
    assert rows["d"].bad_values == 1 and rows["d"].example == ""
    assert rows["m"].bad_values == 1 and rows["m"].example == "10000000000"
    assert rows["i"].bad_values == 1 and rows["i"].example == "1.0"
    assert rows["s"].bad_values == 1 and rows["s"].example == "40000"
    assert rows["f"].bad_values == 1 and rows["f"].example == "x"


def test_castability_report_lists_every_cast_column(spark):
    rows = jobs.castability_report(spark, data_dir("odd")).collect()
    per_table = {}
    for r in rows:
        per_table[r.table_name] = per_table.get(r.table_name, 0) + 1
    assert per_table == {"patients": 7, "providers": 3, "encounters": 6, "claim_transactions": 17, "claims": 9}


def test_a_hot_reference_is_joined_as_few_rows(spark):
    """Counting by value comes before the join, and rows of a hot value get different salts."""
    from careledger.operators.quality import orphans

    child = spark.range(4000).selectExpr("if(id >= 0, 'p1', 'p2') AS patient_id", "cast(id AS string) AS encounter_id")
    parents = spark.createDataFrame([("p2",)], "id string")
    assert check_foreign_key(child, "visits", "patient_id", parents).first().violations == 4000
    plan = check_foreign_key(child, "visits", "patient_id", parents)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftAnti") < plan.rindex("Aggregate [")
    bad = orphans(child, "patient_id", parents)
    assert bad.count() == 4000
    salted = bad._jdf.queryExecution().optimizedPlan().toString()
    assert "encounter_id" in salted.split("xxhash64(")[1].split(")")[0]


def test_all_references_are_looked_up_at_once(spark):
    """However many references there are, the rows without a parent are found by a single join."""
    tables = {name: spark.createDataFrame([["x"] * len(columns)], raw_schema(name)) for name, columns in RAW_COLUMNS.items()}
    tables["claims"] = tables["claims"].withColumn("patient_id", F.lit("gone"))
    found = audit.foreign_key_violations(RawTables(**tables))
    assert [tuple(r) for r in found.collect()] == [("claims", "patient_id", "x", "gone", 1)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
