"""Waiting times against following each provider's queue, and hand-made censuses and balances."""

from __future__ import annotations

import datetime as dt
import random

from careledger.plans.capacity import inpatient_census, visit_redistribution_plan, visit_wait_times
from careledger.plans.receivables import claim_lifecycle
from careledger.schemas import raw_schema


def _raw(spark, table, rows):
    schema = raw_schema(table)
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def test_waits_follow_the_queue(spark):
    pick = random.Random(4)
    rows = []
    for i in range(400):
        start = dt.datetime(2024, 3, 1 + pick.randrange(3), pick.randrange(24), pick.randrange(60))
        stop = start + dt.timedelta(minutes=pick.choice([-10, 0, 15, 40, 90]), seconds=pick.randrange(2))
        offset = pick.choice(["Z", "+00:00"])
        rows.append(dict(
            id=f"v{pick.randrange(10**6)}", provider=f"d{int(5 * pick.random() ** 2)}", start=start.isoformat() + offset,
            stop=None if pick.random() < 0.1 else stop.isoformat() + offset, encounter_class=pick.choice(["wellness", "emergency", "inpatient"]),
        ))
    rows.append(rows[0])
    expected, free = {}, {}
    for row in sorted({r["id"]: r for r in rows}.values(), key=lambda r: (r["start"][:19], r["id"])):
        if row["encounter_class"] == "inpatient" or row["id"].endswith("7"):
            continue
        start = dt.datetime.fromisoformat(row["start"][:19])
        length = max(dt.datetime.fromisoformat(row["stop"][:19]) - start, dt.timedelta()) if row["stop"] else dt.timedelta()
        key = row["provider"], start.date()
        begin = max(start, free.get(key, start))
        free[key] = begin + length
        expected.setdefault(row["provider"], []).append((begin - start).total_seconds() / 60)
    visits = _raw(spark, "encounters", rows)
    found = visit_wait_times(visits, visits.where("id not like '%7'")).collect()
    assert len(found) == len(expected)
    for row in found:
        waits = expected[row.provider_id]
        assert (row.visits, row.waiting_visits) == (len(waits), sum(w > 0 for w in waits))
        assert abs(row.average_wait_minutes - sum(waits) / len(waits)) < 1e-6 and abs(row.longest_wait_minutes - max(waits)) < 1e-6


def test_overlapping_stays_count_a_patient_once(spark):
    def day(d):
        return dt.date(2024, 6, d)

    stays = [("o", "p", day(1), day(5)), ("o", "p", day(2), day(3)), ("o", "p", day(4), day(7)), ("o", "q", day(4), day(4)), ("o", "q", day(6), None), ("o", "r", day(7), dt.date(2025, 1, 1))]
    table = spark.createDataFrame(stays, "organization string, patient_id string, start_date date, end_date date")
    found = [tuple(r)[1:] for r in inpatient_census(table, "2024-06-09").orderBy("census_date").collect()]
    patients, admissions, discharges = [1, 1, 1, 1, 1, 1, 1, 1, 1], [1, 1, 0, 2, 0, 1, 1, 0, 0], [0, 0, 1, 1, 1, 1, 1, 0, 0]
    assert found == list(zip(map(day, range(1, 10)), patients, admissions, discharges))


def test_every_provider_ends_at_the_target(spark):
    visits = {"a": 10, "b": 1, "c": 1, "d": 8, "e": 3}
    table = spark.createDataFrame([("x", p, n) for p, n in visits.items()] + [("y", "z", 9)], "facility_location string, provider_id string, total_patient_visits long")
    moves = visit_redistribution_plan(table).collect()
    for row in moves:
        visits[row.from_provider_id] -= row.visits
        visits[row.to_provider_id] += row.visits
    assert visits == {"a": 5, "b": 4, "c": 4, "d": 5, "e": 5}
    assert {(r.from_provider_id, r.to_provider_id, r.visits) for r in moves} == {("a", "b", 3), ("a", "c", 2), ("d", "c", 1), ("d", "e", 2)}


def test_a_balance_that_rises_again_unsettles_the_claim(spark):
    lines = [("1", "CHARGE", "10", "2024-01-01T23:30:00-08:00"), ("1", "PAYMENT", "0", "2024-01-05T00:00:00Z"),
             ("2", "CHARGE", "4", "2024-01-09T00:00:00Z"), ("2", "PAYMENT", "0", "2024-01-12T00:00:00Z"), ("1", "NOTE", "0", "2024-02-01T00:00:00Z")]
    rows = [dict(id=str(i), claim_id="k", charge_id=c, type=t, outstanding=o, payments="1" if t == "PAYMENT" else None, from_date=d) for i, (c, t, o, d) in enumerate(lines)]
    row = claim_lifecycle(_raw(spark, "claim_transactions", rows)).first()
    assert tuple(row) == ("k", dt.date(2024, 1, 2), dt.date(2024, 1, 5), dt.date(2024, 1, 12), dt.date(2024, 1, 12), 10, "settled")
