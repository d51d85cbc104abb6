"""Where beds and staff are overstretched: daily census, waiting times, and how to even out visits.

Rows are first brought down to one per patient and day or per provider, so
that a window holds no more than a calendar or a location's staff.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.columns import as_of_date, utc_date
from careledger.plans.warehouse import REPORTING_DATE


def inpatient_census(stays: DataFrame, as_of: _dt.date | str | None = REPORTING_DATE) -> DataFrame:
    """Patients in house, admissions and discharges per organization and day, up to ``as_of``.

    A patient is in house from the start of a stay to the day before discharge.
    Overlapping stays of one patient are merged first, so the patient counts
    once. Quiet days after an organization's first admission count 0.
    """
    last = as_of_date(as_of)
    discharge = F.greatest(F.coalesce("end_date", "start_date"), "start_date")
    rows = stays.where(F.col("start_date") <= last).groupBy("organization", "patient_id", "start_date", discharge.alias("discharge")).agg(
        F.count(F.lit(1)).alias("stays")
    )
    longest = rows.groupBy("organization", "patient_id", "start_date").agg(F.max("discharge").alias("until"))
    person = Window.partitionBy("organization", "patient_id").orderBy("start_date")
    before = F.max("until").over(person.rowsBetween(Window.unboundedPreceding, -1))
    # What a stay adds to the days that earlier ones of the patient cover.
    added = longest.withColumn("since", F.greatest("start_date", F.coalesce(before, "start_date"))).where("until > since")

    def change(day: str, in_house: int, admissions: Column, discharges: Column) -> list[Column]:
        return ["organization", F.col(day).alias("census_date"), F.lit(in_house).alias("change"), admissions.alias("admissions"), discharges.alias("discharges")]

    none, count = F.lit(0).cast("long"), F.col("stays")
    changes = (
        added.select(*change("since", 1, none, none))
        .unionByName(added.select(*change("until", -1, none, none)))
        .unionByName(rows.select(*change("start_date", 0, count, none)))
        .unionByName(rows.select(*change("discharge", 0, none, count)))
        .where(F.col("census_date") <= last)
        .groupBy("organization", "census_date")
        .agg(F.sum("change").alias("change"), F.sum("admissions").alias("admissions"), F.sum("discharges").alias("discharges"))
    )
    calendar = Window.partitionBy("organization").orderBy("census_date")
    dated = changes.withColumn("patients", F.sum("change").over(calendar)).withColumn(
        "until", F.coalesce(F.date_sub(F.lead("census_date").over(calendar), 1), last)
    )
    # Nothing changes on the days up to the next row.
    days = dated.withColumn("day", F.explode(F.sequence("census_date", "until")))
    quiet = F.col("day") != F.col("census_date")
    return days.select(
        "organization", F.col("day").alias("census_date"), "patients",
        F.when(quiet, 0).otherwise(F.col("admissions")).alias("admissions"),
        F.when(quiet, 0).otherwise(F.col("discharges")).alias("discharges"),
    )


def visit_redistribution_plan(provider_visits: DataFrame) -> DataFrame:
    """How many visits each overloaded provider hands to which colleague at the same location.

    Every provider's target is the location's mean, rounded so that the busiest
    keep what is left over. Surplus visits and gaps are laid end to end on one
    line each, in order of provider; where a stretch of one meets a stretch of
    the other, that many visits move. No row stands for a single visit.
    """
    place = Window.partitionBy("facility_location")
    busiest = place.orderBy(F.desc("total_patient_visits"), "provider_id")
    total, staff = F.sum("total_patient_visits").over(place), F.count(F.lit(1)).over(place)
    sized = provider_visits.select(
        "facility_location", "provider_id", "total_patient_visits", total.alias("total"), staff.alias("staff"), F.row_number().over(busiest).alias("place")
    )
    extra = F.col("total_patient_visits") - F.expr("total div staff") - F.when(F.col("place") <= F.expr("total % staff"), 1).otherwise(0)
    moved = sized.withColumn("extra", extra).where("extra <> 0").withColumn("gives", F.col("extra") > 0)
    line = Window.partitionBy("facility_location", "gives").orderBy("provider_id")
    end = F.sum(F.abs("extra")).over(line)
    stretches = moved.select(
        "facility_location", "provider_id", "gives", (end - F.abs("extra")).alias("start"), end.alias("end")
    )
    # At each place where a stretch begins, the latest giver and taker are those that meet there.
    along = place.orderBy("start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.lead("start").over(place.orderBy("start"))
    met = stretches.select(
        "facility_location",
        F.last(F.when(F.col("gives"), F.col("provider_id")), ignorenulls=True).over(along).alias("from_provider_id"),
        F.last(F.when(~F.col("gives"), F.col("provider_id")), ignorenulls=True).over(along).alias("to_provider_id"),
        (F.coalesce(following, F.max("end").over(place)) - F.col("start")).alias("visits"),
    )
    return met.where("visits > 0")


def visit_wait_times(encounters: DataFrame, kept: DataFrame) -> DataFrame:
    """How long patients wait for each provider when visits overlap.

    ``encounters`` are raw visits, ``kept`` the ids of those to look at;
    inpatient stays are left out. A provider takes one visit at a time in order
    of start, and a delay carries over to the later visits of the same UTC day.
    The time at which a visit begins is the latest, over all visits up to it, of
    that visit's start plus the length of those in between, so running sums and
    maxima give it without following the queue visit by visit.
    """
    start, stop = (F.unix_micros(F.col(c).cast("timestamp")) for c in ("start", "stop"))
    visits = (
        encounters.where("encounter_class is null or encounter_class <> 'inpatient'")
        .join(kept.select("id"), "id", "left_semi")
        .dropDuplicates(["id"])
        .select("id", F.col("provider").alias("provider_id"), utc_date("start").alias("day"), start.alias("start"),
                F.coalesce(F.greatest(stop - start, F.lit(0)), F.lit(0)).alias("length"))
    )
    queue = Window.partitionBy("provider_id", "day").orderBy("start", "id")
    before = F.sum("length").over(queue) - F.col("length")
    timed = visits.withColumn("before", before).withColumn("idle", F.max(F.col("start") - F.col("before")).over(queue))
    minutes = (F.col("before") + F.col("idle") - F.col("start")) / 60_000_000
    return timed.withColumn("wait", minutes).groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("wait") > 0).alias("waiting_visits"),
        F.avg("wait").alias("average_wait_minutes"),
        F.max("wait").alias("longest_wait_minutes"),
    )


# DuckDB statements over the built tables and views.
INPATIENT_CENSUS_SQL = """
WITH s AS (SELECT organization, patient_id, start_date, greatest(coalesce(end_date, start_date), start_date) AS discharge
  FROM fact_encounters WHERE encounter_class = 'inpatient' AND start_date <= DATE '2024-06-30'),
d AS (SELECT organization, CAST(unnest(generate_series(min(start_date), DATE '2024-06-30', INTERVAL 1 DAY)) AS DATE) AS day FROM s GROUP BY 1)
SELECT d.organization, d.day AS census_date, count(DISTINCT s.patient_id) FILTER (WHERE s.start_date <= d.day AND s.discharge > d.day) AS patients,
  count(*) FILTER (WHERE s.start_date = d.day) AS admissions, count(*) FILTER (WHERE s.discharge = d.day) AS discharges
FROM d JOIN s ON s.organization = d.organization GROUP BY ALL
"""

VISIT_REDISTRIBUTION_PLAN_SQL = """
WITH p AS (SELECT *, sum(total_patient_visits) OVER l AS v, count(*) OVER l AS n,
    row_number() OVER (PARTITION BY facility_location ORDER BY total_patient_visits DESC, provider_id) AS place
  FROM provider_visits WINDOW l AS (PARTITION BY facility_location)),
e AS (SELECT facility_location, provider_id, CAST(total_patient_visits - v // n - CASE WHEN place <= v % n THEN 1 ELSE 0 END AS BIGINT) AS extra FROM p),
u AS (SELECT facility_location, provider_id, extra > 0 AS gives, unnest(range(abs(extra))) AS unit FROM e WHERE extra <> 0),
k AS (SELECT *, row_number() OVER (PARTITION BY facility_location, gives ORDER BY provider_id, unit) AS place FROM u)
SELECT a.facility_location, a.provider_id AS from_provider_id, b.provider_id AS to_provider_id, count(*) AS visits
FROM k a JOIN k b ON a.gives AND NOT b.gives AND a.facility_location = b.facility_location AND a.place = b.place GROUP BY ALL
"""
