"""Streaming jobs over arriving visits.

* ``stream_super_utilizer_alerts``: visits are deduplicated by id in the state
  store, then each patient keeps a counter and the ``threshold`` earliest
  visits seen so far (start instant, then id). A patient's alert names the
  threshold-th visit in that order, so late visits that arrive out of order
  move it to the right place and the final alert does not depend on arrival
  order. The state per patient is bounded by the threshold.
* ``stream_daily_visit_counts``: each (provider, day, part) keeps the distinct
  visit ids and patients it has seen, where the part is a hash of the patient;
  a late visit updates its own day. Repeats of a visit share its provider, day
  and patient, so no global deduplication is needed, and because each patient
  (with all their visits) falls in exactly one part, a day's visits and
  patients are the sums over its parts. Splitting by part keeps every state
  row small even for the busiest provider.

Both emit changed keys in update mode and upsert them into a changelog table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

import sys

from careledger.functions.columns import cast_date
from careledger.operators.python_tasks import ship
from careledger.streaming.changelog import ChangelogTable

ALERT_SCHEMA = "patient_id string, visits bigint, reached_at timestamp, reached_by string"
DAILY_SCHEMA = "provider string, visit_day date, visits bigint, patients bigint"
DAILY_PART_SCHEMA = "provider string, visit_day date, part int, visits bigint, patients bigint"
DAILY_PARTS = 16


def _alert_state_fn(threshold: int):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            visits, top_us, top_ids = state.get
            top = list(zip(top_us, top_ids))
        else:
            visits, top = 0, []
        for pdf in batches:
            visits += len(pdf)
            top.extend(zip(pdf["start_us"].tolist(), pdf["id"].tolist()))
            top = sorted(top)[:threshold]
        state.update((visits, [t for t, _ in top], [i for _, i in top]))
        if visits >= threshold:
            reached_us, reached_by = top[threshold - 1]
            yield pd.DataFrame(
                {"patient_id": [key[0]], "visits": [visits], "reached_us": [reached_us], "reached_by": [reached_by]}
            )

    return update


def super_utilizer_alerts(visits: DataFrame, threshold: int = 600) -> DataFrame:
    """Patients reaching ``threshold`` distinct visits, with the visit that reached it (stream or batch)."""
    ship(sys.modules[__name__])
    events = (
        visits.dropDuplicates(["id"])
        .where(F.col("patient").isNotNull())
        .select(
            F.col("patient").alias("patient_id"), "id",
            F.unix_micros(F.col("start").cast("timestamp")).alias("start_us"),
        )
    )
    return events.groupBy("patient_id").applyInPandasWithState(
        _alert_state_fn(threshold),
        "patient_id string, visits long, reached_us long, reached_by string",
        "visits long, top_us array<long>, top_ids array<string>",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def _as_alerts(df: DataFrame) -> DataFrame:
    return df.select("patient_id", "visits", F.timestamp_micros("reached_us").alias("reached_at"), "reached_by")


def stream_super_utilizer_alerts(
    visits: DataFrame, target: ChangelogTable, checkpoint_dir: str, threshold: int = 600, available_now: bool = True
) -> StreamingQuery:
    """Starts the alert stream; each micro-batch's new or moved alerts are upserted into ``target``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        target.upsert(_as_alerts(batch), batch_id)

    writer = (
        super_utilizer_alerts(visits, threshold).writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_visit_counts(visits: DataFrame, parts: int = DAILY_PARTS) -> DataFrame:
    """Distinct visits and patients per (provider, day of start, patient hash part); stream or batch."""
    keyed = visits.select(
        "provider", cast_date("start").alias("visit_day"),
        F.pmod(F.xxhash64("patient"), F.lit(parts)).cast("int").alias("part"), "id", "patient",
    )
    return keyed.groupBy("provider", "visit_day", "part").agg(
        F.size(F.collect_set("id")).cast("long").alias("visits"),
        F.size(F.collect_set("patient")).cast("long").alias("patients"),
    )


def daily_totals(parts: DataFrame) -> DataFrame:
    """Folds per-part daily counts into one row per (provider, day)."""
    return parts.groupBy("provider", "visit_day").agg(
        F.sum("visits").cast("long").alias("visits"), F.sum("patients").cast("long").alias("patients")
    )


def stream_daily_visit_counts(
    visits: DataFrame, target: ChangelogTable, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Starts the per-provider daily counts stream, upserting changed (day, part) rows into ``target``.

    ``target`` is keyed by provider, visit_day and part; ``daily_totals`` of its
    current rows gives the counts per provider and day.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        target.upsert(batch, batch_id)

    writer = (
        daily_visit_counts(visits).writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# DuckDB statements of the final results over the raw tables.
SUPER_UTILIZER_ALERTS_SQL = """
WITH v AS (SELECT DISTINCT id, patient, CAST(start AS TIMESTAMPTZ) AS t FROM encounters WHERE patient IS NOT NULL),
r AS (SELECT patient, id, t, row_number() OVER (PARTITION BY patient ORDER BY t, id) AS rn,
        count(*) OVER (PARTITION BY patient) AS n FROM v)
SELECT patient AS patient_id, n AS visits, t AS reached_at, id AS reached_by FROM r WHERE rn = 600
"""

DAILY_VISIT_COUNTS_SQL = """
SELECT provider, CAST(left(start, 10) AS DATE) AS visit_day, count(DISTINCT id) AS visits, count(DISTINCT patient) AS patients
FROM encounters GROUP BY 1, 2
"""
