"""Incremental merges of arriving batches into keyed fact tables.

Each batch is cleaned exactly like the full build, then upserted by id into a
changelog table under the batch's sequence number. A batch whose number is
already committed is skipped, so a restart resumes after the last merged
batch and replaying a batch never duplicates a line.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame

from careledger.plans.warehouse import REPORTING_DATE, build_fact_claim_transactions, build_fact_encounters
from careledger.schemas import ANALYTICS_COLUMNS
from careledger.streaming.changelog import ChangelogTable


def _ddl(table: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in ANALYTICS_COLUMNS[table])


def merge_batches(target: ChangelogTable, batches: Iterable[tuple[int, DataFrame]], clean) -> list[int]:
    """Cleans and upserts each ``(sequence_number, raw_batch)`` not merged yet; returns those merged."""
    merged = []
    done = target.committed_versions()
    for seq, raw_batch in batches:
        if seq in done:
            continue
        target.upsert(clean(raw_batch), seq)
        merged.append(seq)
    return merged


def merge_transaction_batches(target: ChangelogTable, batches: Iterable[tuple[int, DataFrame]]) -> DataFrame:
    """Merges raw ledger-line batches into the typed transaction fact; returns the fact now."""
    merge_batches(target, batches, build_fact_claim_transactions)
    return target.current(_ddl("fact_claim_transactions")).select(*[c for c, _ in ANALYTICS_COLUMNS["fact_claim_transactions"]])


def incremental_encounter_refresh(
    target: ChangelogTable,
    batches: Iterable[tuple[int, DataFrame]],
    patients: DataFrame,
    providers: DataFrame,
    as_of: _dt.date | str | None = REPORTING_DATE,
) -> DataFrame:
    """Merges raw visit batches, cleaned against the current dimensions, into the visit fact."""
    from careledger.plans.warehouse import kept_patient_ids

    patient_ids = kept_patient_ids(patients, as_of)
    provider_ids = providers.select("id")

    def clean(batch: DataFrame) -> DataFrame:
        return build_fact_encounters(batch, patient_ids, provider_ids)

    merge_batches(target, batches, clean)
    return target.current(_ddl("fact_encounters")).select(*[c for c, _ in ANALYTICS_COLUMNS["fact_encounters"]])
