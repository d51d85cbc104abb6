"""Streaming jobs and batch merges: results equal one batch over distinct rows, across restarts.

Ledger lines and visits here are made up for the test.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import pytest
from careledger import jobs
from careledger.schemas import RAW_COLUMNS, raw_schema
from careledger.sources.raw import read_raw
from careledger.streaming import ledger, merge, visits
from careledger.streaming.changelog import ChangelogTable
from careledger.streaming.sources import read_raw_stream
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _land(spark, folder: str, table: str, rows: list[dict], name: str) -> None:
    cols = RAW_COLUMNS[table]
    spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], raw_schema(table)).coalesce(1).write.parquet(
        os.path.join(folder, name)
    )


LINE_BATCHES = [
    [dict(id="l1", claim_id="c1", charge_id="1", type="CHARGE", amount="10.005", outstanding="10.01", from_date="2020-01-01T00:00:00Z"),
     dict(id="l2", claim_id="c2", charge_id="1", type="CHARGE", amount="5", outstanding="5", from_date="2020-01-02T00:00:00Z")],
    # a repeat of l1 and a late line dated before the others
    [dict(id="l1", claim_id="c1", charge_id="1", type="CHARGE", amount="10.005", outstanding="10.01", from_date="2020-01-01T00:00:00Z"),
     dict(id="l3", claim_id="c1", charge_id="1", type="PAYMENT", payments="4", outstanding="6.01", from_date="2019-12-31T23:00:00-08:00")],
    [dict(id="l4", claim_id="c2", charge_id="1", type="PAYMENT", payments="5", adjustments="0.10", outstanding="0", from_date="2020-02-01T00:00:00Z")],
]


def test_claim_balances_survive_a_restart(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    target = ChangelogTable(spark, os.path.join(work, "table"), ["claim_id"])
    ckpt = os.path.join(work, "checkpoint")
    _land(spark, src, "claim_transactions", LINE_BATCHES[0], "b0")
    _land(spark, src, "claim_transactions", LINE_BATCHES[1], "b1")
    q = ledger.stream_claim_balances(read_raw_stream(spark, os.path.join(src, "*"), "claim_transactions", 1), target, ckpt)
    q.awaitTermination()
    _land(spark, src, "claim_transactions", LINE_BATCHES[2], "b2")
    q = ledger.stream_claim_balances(read_raw_stream(spark, os.path.join(src, "*"), "claim_transactions", 1), target, ckpt)
    q.awaitTermination()
    got = _rows(target.current(ledger.CLAIM_BALANCE_SCHEMA))
    every = spark.read.schema(raw_schema("claim_transactions")).parquet(os.path.join(src, "*"))
    assert got == _rows(ledger.claim_balance_totals(every))
    c1 = [r for r in got if r[0] == "c1"][0]
    assert c1[1] == 2 and str(c1[2]) == "10.01" and str(c1[3]) == "4.00"


def test_dedup_landing_is_exactly_once(spark, tmp_path):
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    for i, batch in enumerate(LINE_BATCHES):
        _land(spark, src, "claim_transactions", batch, f"b{i}")
    landed = os.path.join(work, "landed")
    for _ in range(2):  # the second run finds everything committed and adds nothing
        ledger.stream_dedup_transactions(
            read_raw_stream(spark, os.path.join(src, "*"), "claim_transactions", 1), landed, os.path.join(work, "ckpt")
        ).awaitTermination()
    out = spark.read.schema(raw_schema("claim_transactions")).parquet(landed)
    assert sorted(r.id for r in out.collect()) == ["l1", "l2", "l3", "l4"]


def test_alerts_do_not_depend_on_arrival_order(spark, tmp_path):
    rows = [dict(id=f"v{i:02d}", patient="p1", provider="d1", start=f"2020-01-{i:02d}T10:00:00Z") for i in range(1, 8)]
    rows += [dict(id="w1", patient="p2", provider="d1", start="2020-01-01T10:00:00Z")]
    late_first = [rows[6], rows[5], rows[7]], [rows[0], rows[1], rows[0]], [rows[2], rows[3], rows[4]]
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    for i, batch in enumerate(late_first):
        _land(spark, src, "encounters", batch, f"b{i}")
    target = ChangelogTable(spark, os.path.join(work, "table"), ["patient_id"])
    visits.stream_super_utilizer_alerts(
        read_raw_stream(spark, os.path.join(src, "*"), "encounters", 1), target, os.path.join(work, "ckpt"), threshold=3
    ).awaitTermination()
    got = [tuple(r) for r in target.current(visits.ALERT_SCHEMA).collect()]
    assert len(got) == 1
    pid, n, at, by = got[0]
    assert (pid, n, by) == ("p1", 7, "v03")


def test_daily_counts_match_batch(spark, tmp_path):
    raw = data_dir("odd")
    enc = read_raw(spark, raw).encounters
    src, work = str(tmp_path / "src"), str(tmp_path / "work")
    enc.withColumn("__p", F.monotonically_increasing_id()).repartitionByRange(4, "__p").drop("__p").write.parquet(src)
    target = ChangelogTable(spark, os.path.join(work, "table"), ["provider", "visit_day", "part"])
    visits.stream_daily_visit_counts(
        read_raw_stream(spark, src, "encounters", 1), target, os.path.join(work, "ckpt")
    ).awaitTermination()
    d = enc.distinct()
    want = d.groupBy("provider", F.col("start").cast("date").alias("visit_day")).agg(
        F.count_distinct("id").alias("visits"), F.count_distinct("patient").alias("patients")
    )
    def key(r):
        return (r[0] or "", r[1])

    got = sorted(map(tuple, visits.daily_totals(target.current(visits.DAILY_PART_SCHEMA)).collect()), key=key)
    assert got == sorted(map(tuple, want.collect()), key=key)


def test_encounter_refresh_equals_full_build(spark, tmp_path):
    raw_dir = data_dir("odd")
    raw = read_raw(spark, raw_dir)
    parts = raw.encounters.withColumn("__b", F.pmod(F.monotonically_increasing_id(), F.lit(4)))
    batches = [(i, parts.where(F.col("__b") == i).drop("__b")) for i in range(4)]
    target = ChangelogTable(spark, str(tmp_path / "t"), ["id"])
    out = merge.incremental_encounter_refresh(target, batches, raw.patients, raw.providers)
    assert _rows(out) == _rows(jobs.build_fact_encounters(spark, raw_dir))


def test_changelog_keeps_the_last_row_of_each_key(spark, tmp_path):
    t = ChangelogTable(spark, str(tmp_path / "t"), ["k"])
    t.upsert(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long"), 0)
    for _ in range(2):  # a replayed batch changes nothing
        t.upsert(spark.createDataFrame([("b", 2), ("c", 2)], "k string, v long"), 1)
        assert _rows(t.current()) == [("a", 1), ("b", 2), ("c", 2)]
    t.upsert(spark.createDataFrame([("a", 3)], "k string, v long"), 2)
    # A batch that was written but never noted as committed doesn't count.
    spark.createDataFrame([("a", 9)], "k string, v long").write.parquet(str(tmp_path / "t" / "version=3"))
    assert _rows(t.current()) == [("a", 3), ("b", 2), ("c", 2)]


def test_changelog_raises_read_errors(spark, tmp_path):
    t = ChangelogTable(spark, str(tmp_path / "t"), ["k"])
    assert t.committed_versions() == set()
    t.upsert(spark.createDataFrame([("a", 1)], "k string, v long"), 0)
    for part in (tmp_path / "t" / "_commits").glob("part-*"):
        part.write_bytes(b"made up: no Parquet")
    with pytest.raises(Exception):
        t.committed_versions()


def test_daily_counts_are_kept_by_spark_itself(spark):
    rows = [("v1", "p1", "2024-01-02T03:00:00Z", "d"), ("v1", "p1", "2024-01-02T03:00:00Z", "d"), ("v2", None, "2024-01-02T09:00:00Z", "d")]
    counts = visits.daily_visit_counts(spark.createDataFrame(rows, "id string, patient string, start string, provider string"))
    assert [r[2:] for r in visits.daily_totals(counts).collect()] == [(2, 1)]
    assert "Pandas" not in counts._jdf.queryExecution().executedPlan().toString()


def test_changelog_leaves_rows_of_a_single_version_where_they_are(spark, tmp_path):
    table = ChangelogTable(spark, str(tmp_path / "t"), ["k"])
    table.upsert(spark.createDataFrame([("a", 1), (None, 1)], "k string, v int"), 0)
    table.upsert(spark.createDataFrame([("b", 2), (None, 2)], "k string, v int"), 1)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        now = table.current()
        assert {tuple(r) for r in now.collect()} == {("a", 1), ("b", 2), (None, 2)}
        assert "hashpartitioning(k" not in now._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
