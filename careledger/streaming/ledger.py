"""Streaming jobs over arriving claim ledger lines.

* ``stream_claim_balances`` keeps per-claim running totals: lines are
  deduplicated by id in the streaming state store (a repeated or replayed line
  never counts twice, and nothing is dropped for lateness), totals are
  maintained per claim in update mode, and each micro-batch's changed claims
  are upserted into a changelog table.
* ``stream_dedup_transactions`` lands each line id once into a Parquet table;
  the file sink's commit log and the query checkpoint make restarts exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from careledger.functions.columns import cast_money
from careledger.streaming.changelog import ChangelogTable

CLAIM_BALANCE_SCHEMA = (
    "claim_id string, lines bigint, billed decimal(22,2), paid decimal(22,2), adjusted decimal(22,2), "
    "outstanding_sum decimal(22,2), last_line_time timestamp"
)


def claim_balance_totals(lines: DataFrame) -> DataFrame:
    """Per-claim totals of distinct ledger lines; works on a stream or a batch."""
    zero = F.lit(0).cast("decimal(22,2)")

    def total(c: str):
        return F.coalesce(F.sum(cast_money(c)), zero).cast("decimal(22,2)")

    return lines.dropDuplicates(["id"]).groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("lines"),
        total("amount").alias("billed"),
        total("payments").alias("paid"),
        total("adjustments").alias("adjusted"),
        total("outstanding").alias("outstanding_sum"),
        F.max(F.col("from_date").cast("timestamp")).alias("last_line_time"),
    )


def stream_claim_balances(
    lines: DataFrame, target: ChangelogTable, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Starts the per-claim totals stream, upserting changed claims into ``target``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        target.upsert(batch, batch_id)

    writer = (
        claim_balance_totals(lines).writeStream.outputMode("update").foreachBatch(upsert)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_dedup_transactions(
    lines: DataFrame, landed_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Starts a stream landing each line id once, with its raw text columns unchanged."""
    writer = (
        lines.dropDuplicates(["id"]).writeStream.outputMode("append").format("parquet")
        .option("path", landed_dir).option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# DuckDB statements of the final results over the raw tables (one batch over distinct rows).
CLAIM_BALANCES_SQL = """
SELECT claim_id, count(DISTINCT id) AS lines,
  CAST(coalesce(sum(CAST(amount AS DECIMAL(12,2))), 0) AS DECIMAL(22,2)) AS billed,
  CAST(coalesce(sum(CAST(payments AS DECIMAL(12,2))), 0) AS DECIMAL(22,2)) AS paid,
  CAST(coalesce(sum(CAST(adjustments AS DECIMAL(12,2))), 0) AS DECIMAL(22,2)) AS adjusted,
  CAST(coalesce(sum(CAST(outstanding AS DECIMAL(12,2))), 0) AS DECIMAL(22,2)) AS outstanding_sum,
  max(CAST(from_date AS TIMESTAMPTZ)) AS last_line_time
FROM (SELECT DISTINCT * FROM claim_transactions) GROUP BY claim_id
"""

DEDUP_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM claim_transactions"
