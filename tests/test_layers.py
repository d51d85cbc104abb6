"""CSV loading, the refresh with its publication gate, published views and the bucketed layout."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest

from careledger import jobs
from careledger.plans.layers import Layers, bucketed_fact_layout, load_raw_layer, refresh_warehouse
from careledger.schemas import RAW_COLUMNS
from careledger.sources.csv import export_paths, read_export, write_export
from careledger.sources.raw import read_raw
from careledger.sources.storage import create_layer, declare_table, insert_select
from tests.conftest import data_dir
from tests.test_golden import CLAIMS, CONDITIONS, ENCOUNTERS, LINES, PATIENTS, PROVIDERS
from tests.rawdata import write_raw

HEADER = ",".join(RAW_COLUMNS["conditions"])


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_null_versus_empty_and_quoting(spark, tmp_path):
    path = _write(str(tmp_path / "c.csv"), HEADER + '\n2020-01-01,,"",e1,S,1,"Flu, ""acute""\nsecond line"\n')
    row = read_export(spark, path, "conditions").first()
    assert row.stop_date is None and row.patient_id == ""
    assert row.description == 'Flu, "acute"\nsecond line'


@pytest.mark.parametrize("line", ["2020-01-01,,p1,e1,S,1", "2020-01-01,,p1,e1,S,1,x,extra"])
def test_csv_malformed_row_fails_the_load(spark, tmp_path, line):
    path = _write(str(tmp_path / "bad.csv"), HEADER + "\n2020-01-01,,p1,e1,S,1,ok\n" + line + "\n")
    with pytest.raises(Exception):
        read_export(spark, path, "conditions").collect()


def test_load_raw_layer_round_trip(spark, tmp_path):
    raw = read_raw(spark, data_dir("odd"))
    exports = str(tmp_path / "exports")
    for table, path in export_paths(exports).items():
        write_export(raw.table(table), path)
    layers = Layers(raw="t_raw")
    counts = {r.table_name: r.rows for r in load_raw_layer(spark, exports, layers).collect()}
    for table in RAW_COLUMNS:
        src = raw.table(table)
        assert counts[table] == src.count()
        loaded = spark.table(f"t_raw.{table}")
        assert loaded.exceptAll(src).count() == 0 and src.exceptAll(loaded).count() == 0
    again = {r.table_name: r.rows for r in load_raw_layer(spark, exports, layers).collect()}
    assert again == counts


def _exports_of(spark, raw_dir: str, out: str) -> str:
    raw = read_raw(spark, raw_dir)
    for table, path in export_paths(out).items():
        write_export(raw.table(table), path)
    return out


def test_refresh_publishes_clean_data_and_keeps_it_when_blocked(spark, tmp_path):
    golden = write_raw(spark, str(tmp_path / "golden"), {
        "patients": PATIENTS, "providers": PROVIDERS, "encounters": ENCOUNTERS,
        "conditions": CONDITIONS, "claims": CLAIMS, "claim_transactions": LINES,
    })
    layers = Layers(raw="r_raw", analytics="r_analytics")
    clean = _exports_of(spark, golden, str(tmp_path / "clean"))
    first = {r.table_name: (r.rows, r.status) for r in refresh_warehouse(spark, clean, layers=layers).collect()}
    assert first["fact_encounters"] == (5, "published")
    assert spark.table("r_analytics.vw_provider_visits").count() == 2
    again = {r.table_name: (r.rows, r.status) for r in refresh_warehouse(spark, clean, layers=layers).collect()}
    assert again == first

    # a ledger line of a removed patient breaks a reference: nothing is published
    dirty_lines = LINES + [dict(id="t7", claim_id="k5", patient_id="p5", type="CHARGE", amount="1", outstanding="1")]
    dirty = write_raw(spark, str(tmp_path / "dirty"), {
        "patients": PATIENTS, "providers": PROVIDERS, "encounters": ENCOUNTERS,
        "conditions": CONDITIONS, "claims": CLAIMS, "claim_transactions": dirty_lines,
    })
    blocked = refresh_warehouse(spark, _exports_of(spark, dirty, str(tmp_path / "dirty_csv")), layers=layers).collect()
    assert {r.status for r in blocked} == {"blocked"}
    assert {r.table_name: r.rows for r in blocked}["fact_claim_transactions"] == 7
    assert spark.table("r_analytics.fact_claim_transactions").count() == 6
    assert spark.table("r_raw.claim_transactions").count() == 7


def test_published_views_are_readable_from_another_session(spark):
    out = {r.view_name: r.rows for r in jobs.publish_report_views(spark, data_dir("sf0.001"), database="v_reports").collect()}
    other = spark.newSession()
    for view, rows in out.items():
        assert other.table(f"v_reports.{view}").count() == rows
    assert out["vw_outstanding_claims"] == jobs.outstanding_claims(spark, data_dir("sf0.001")).count()


def test_bucketed_layout_keeps_rows_and_joins_without_shuffle(spark):
    a = jobs.analytics(spark, data_dir("sf0.001"))
    out = {r.table_name: r.rows for r in bucketed_fact_layout(spark, a, "b_layout", buckets=4).collect()}
    for name, rows in out.items():
        assert rows == a.table(name).count()
        assert spark.table(f"b_layout.{name}").exceptAll(a.table(name)).count() == 0
    enc = spark.table("b_layout.fact_encounters")
    pat = spark.table("b_layout.dim_patients")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = enc.join(pat, enc["patient_id"] == pat["id"]).groupBy(enc["patient_id"]).count()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_a_load_works_where_another_session_left_its_tables(spark, tmp_path):
    """The catalog of a new session may not know the tables whose folders are there."""
    exports = _exports_of(spark, data_dir("sf0.001"), str(tmp_path / "exports"))
    layers = Layers(raw="again_raw")
    first = sorted(map(tuple, load_raw_layer(spark, exports, layers).collect()))
    for table in RAW_COLUMNS:
        spark.sql(f"DROP TABLE again_raw.{table}")
    assert sorted(map(tuple, load_raw_layer(spark, exports, layers).collect())) == first


def test_build_jobs_replace_their_tables(spark):
    for _ in range(2):
        built = jobs.build_dim_providers(spark, data_dir("sf0.001"), database="built_tables")
        assert built.count() == spark.table("built_tables.dim_providers").count() > 0


def test_bucketed_layout_works_where_another_session_left_its_tables(spark):
    """The catalog of a new session may not know the tables whose folders are there."""
    a = jobs.analytics(spark, data_dir("sf0.001"))
    first = sorted(map(tuple, bucketed_fact_layout(spark, a, "b_again", buckets=2).collect()))
    spark.sql("DROP TABLE b_again.fact_claims")
    for _ in range(2):
        assert sorted(map(tuple, bucketed_fact_layout(spark, a, "b_again", buckets=2).collect())) == first


def test_declared_tables_bind_by_position_and_refuse_misfits(spark):
    create_layer(spark, "d_layer")
    columns = [("id", "string"), ("born", "date"), ("visits", "smallint"), ("owed", "decimal(5,2)")]
    declare_table(spark, "d_layer.people", columns)
    rows = spark.sql("SELECT 'a' AS visits, '2020-02-29' AS id, 7 AS born, 12.345 AS x UNION ALL SELECT 'b', NULL, NULL, NULL")
    insert_select(rows, "d_layer.people")
    insert_select(rows.where("visits = 'a'"), "d_layer.people")
    held = sorted((tuple(r) for r in spark.table("d_layer.people").collect()), key=str)
    one = ("a", dt.date(2020, 2, 29), 7, decimal.Decimal("12.35"))
    assert held == [one, one, ("b", None, None, None)]
    for misfit in ["'c', '2020-01-01', 1", "'c', '2020-01-01', 1, 1, 1", "'c', '2020-02-30', 1, 1", "'c', NULL, 40000, 1", "'c', NULL, 1, 1000"]:
        with pytest.raises(Exception):
            insert_select(spark.sql(f"SELECT * FROM VALUES ({misfit}) UNION ALL SELECT * FROM VALUES ({misfit})"), "d_layer.people")
    assert spark.table("d_layer.people").count() == 3
    declare_table(spark, "d_layer.people", columns)
    assert spark.table("d_layer.people").count() == 0


def test_declared_tables_hold_the_cleaned_rows(spark):
    from careledger.schemas import ANALYTICS_COLUMNS

    a = jobs.analytics(spark, data_dir("odd"))
    for _ in range(2):
        profile = {(r.table_name, r.position): r for r in jobs.insert_declared_tables(spark, data_dir("odd"), "d_tables").collect()}
        assert len(profile) == 50
    for name in ("dim_patients", "dim_providers", "fact_encounters"):
        table = spark.table(f"d_tables.{name}")
        assert table.exceptAll(a.table(name)).count() == 0 and table.count() == a.table(name).count()
        counts = table.selectExpr(*[f"count({c})" for c in table.columns], *[f"count(DISTINCT {c})" for c in table.columns]).first()
        for place, (column, kind) in enumerate(ANALYTICS_COLUMNS[name]):
            row = profile[name, place + 1]
            assert (row.column_name, row.column_type) == (column, kind)
            assert (row.non_null, row.distinct_values) == (counts[place], counts[place + len(table.columns)])


def test_quarantine_follows_a_patient_and_publishes_the_rest(spark, tmp_path):
    lines = LINES + [dict(id="t7", claim_id="k5", patient_id="p5", type="CHARGE", amount="1", outstanding="1")]
    patients = [*PATIENTS, dict(PATIENTS[0], id="p9", first=None)]
    visits = [*ENCOUNTERS, dict(id="e9", start="2020-01-01T01:30:00Z", patient="p9", provider="d1")]
    conditions = [*CONDITIONS, dict(CONDITIONS[0], encounter_id="e9", patient_id="p9"), dict(CONDITIONS[2], stop_date="2021-01-01")]
    raw = write_raw(spark, str(tmp_path / "raw"), {
        "patients": patients, "providers": PROVIDERS, "encounters": visits,
        "conditions": conditions, "claims": CLAIMS, "claim_transactions": lines,
    })
    for _ in range(2):
        found = {tuple(r) for r in jobs.quarantine_and_publish(spark, raw, "q_good", "q_bad").collect()}
        assert found == {
            ("dim_patients", "p9", "null", 1),
            ("fact_encounters", "e9", "missing_parent", 1),
            ("fact_conditions", "p9|e9|2020-01-01|1", "missing_parent", 1),
            ("fact_conditions", "p2|e4|2020-03-01|2", "duplicate_key", 2),
            ("fact_claim_transactions", "t7", "missing_parent", 1),
        }
    a = jobs.analytics(spark, raw)
    for name, built in a.items():
        good, bad = spark.table(f"q_good.{name}"), spark.table(f"q_bad.{name}").drop("reason")
        assert good.columns == built.columns and good.unionByName(bad).exceptAll(built).count() == 0
        assert good.count() + bad.count() == built.count()
    assert spark.table("q_good.integrity_report").where("violations > 0").isEmpty()
    assert spark.table("q_good.vw_provider_visits").count() == 2


def test_quarantine_of_an_empty_warehouse(spark, tmp_path):
    raw = write_raw(spark, str(tmp_path / "raw"), {})
    assert jobs.quarantine_and_publish(spark, raw, "q_none", "q_none_bad").count() == 0
    assert spark.table("q_none.fact_claims").count() == 0


def test_totals_without_any_claims(spark, tmp_path):
    raw = write_raw(spark, str(tmp_path / "raw"), {})
    rows = [tuple(r) for r in jobs.sliced_revenue_totals(spark, raw).collect()]
    assert rows == [(None, 0, 0, 0, 0, 0.0)]


def test_large_exports_are_written_in_parts(spark, scratch_dir):
    """A part can't be split when it is read, so one partition of many rows becomes several parts."""
    path = os.path.join(scratch_dir, "ids.csv")
    write_export(spark.range(0, 450_000, 1, 1), path)
    assert len([name for name in os.listdir(path) if name.endswith(".csv")]) == 3
