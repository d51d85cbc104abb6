"""Stored refreshes and the rows that differ between two of them."""

from __future__ import annotations

import os
import random
from collections import Counter

from careledger import jobs
from careledger.plans.versions import RefreshVersions, changed_rows, refresh_change_report
from tests.test_golden import CLAIMS, CONDITIONS, ENCOUNTERS, LINES, PATIENTS, PROVIDERS
from tests.rawdata import write_raw

SCHEMA = "a string, b string, c string, n int"


def made_up_rows(seed):
    pick = random.Random(seed)
    values = [None, "", "x", "y", "|"]
    return [(pick.choice(values), pick.choice(values), pick.choice(values), pick.choice([None, 1, 2])) for _ in range(300)]


def expected(older, newer):
    """Changes per key by pairing off equal rows, then the others."""
    out = Counter()
    old, new = Counter(older), Counter(newer)
    for key in {row[:2] for row in old | new}:
        gone = sum((Counter({r: n for r, n in old.items() if r[:2] == key}) - new).values())
        come = sum((Counter({r: n for r, n in new.items() if r[:2] == key}) - old).values())
        text = "|".join(part or "" for part in key)
        out[text, "changed"] += min(gone, come)
        out[text, "added"] += max(come - gone, 0)
        out[text, "removed"] += max(gone - come, 0)
    return +out


def test_changes_match_pairing_rows_one_by_one(spark):
    a, b = made_up_rows(1), made_up_rows(2)
    older, newer = spark.createDataFrame(a, SCHEMA), spark.createDataFrame(b, SCHEMA)
    for old, new, x, y in ((older, newer, a, b), (newer, older, b, a)):
        rows = changed_rows(old, new, ["a", "b"]).collect()
        assert Counter((r.row_key, r.change) for r in rows) == expected(x, y)
        assert all((r.old_row is None) == (r.change == "added") and (r.new_row is None) == (r.change == "removed") for r in rows)
        assert Counter(tuple(r.old_row) for r in rows if r.old_row) == Counter(x) - Counter(y)
        assert Counter(tuple(r.new_row) for r in rows if r.new_row) == Counter(y) - Counter(x)
    assert changed_rows(older, older, ["a", "b"]).isEmpty()


def test_versions_stay_readable_until_dropped(spark, tmp_path):
    tables = {"patients": PATIENTS, "providers": PROVIDERS, "encounters": ENCOUNTERS, "conditions": CONDITIONS, "claims": CLAIMS, "claim_transactions": LINES}
    first = write_raw(spark, str(tmp_path / "first"), tables)
    later = dict(tables, patients=[dict(PATIENTS[0], city="Salem"), *PATIENTS[1:]], claim_transactions=LINES[1:])
    second = write_raw(spark, str(tmp_path / "second"), later)
    versions = RefreshVersions(spark, "kept_versions")
    old = versions.write(1, jobs.analytics(spark, first))
    new = versions.write(2, jobs.analytics(spark, second))
    assert versions.numbers() == [1, 2] and versions.read(1).dim_patients.where("city = 'Salem'").isEmpty()
    found = {tuple(r) for r in refresh_change_report(old, new, "kept_versions").collect()}
    assert found == {("dim_patients", "p1", "changed", 1), ("fact_claim_transactions", "t1", "removed", 1)}
    folders = [folder.removeprefix("file:") for folder in versions._written[1]]
    assert RefreshVersions(spark, "kept_versions").drop_before(1) == []
    assert versions.drop_before(2) == [1] and versions.numbers() == [2]
    assert not any(map(os.path.exists, folders)) and new.dim_patients.count() == 4


def test_bit_map_keeps_every_member_and_few_others(spark):
    from careledger.operators.relational import likely_members

    rows = spark.range(100_000).selectExpr("id", "xxhash64(id) AS hash")
    wanted = rows.where("id % 100 = 0")
    found = {r.id for r in likely_members(rows, "hash", wanted.select("hash")).collect()}
    assert set(range(0, 100_000, 100)) <= found and len(found) < 1100
    assert likely_members(rows, "hash", wanted.where("id < 0").select("hash")).isEmpty()
