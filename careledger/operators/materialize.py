"""Materialising an intermediate result once, for jobs that read it many times."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Spark's setting that removes a query's shuffle files as soon as the query ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: A lookup table of up to so many rows is sent to every task.
LOOKUP_ROWS = 500_000


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the session's checkpoint folder and returns the re-read result.

    The checkpoint cuts the lineage, so later jobs (and recovery from a lost
    executor) start from the written rows instead of recomputing them. What was
    shuffled to make them is of no more use, so Spark is told to drop it at once
    rather than when the driver happens to collect garbage. Without a checkpoint
    folder (a single-machine session) the rows are persisted instead, which
    keeps the plan short but not the lineage.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        before = spark.conf.get(DROP_SHUFFLES)
        spark.conf.set(DROP_SHUFFLES, "true")
        try:
            # The setting holds for frames made under it.
            return df.select("*").checkpoint(eager=True)
        finally:
            spark.conf.set(DROP_SHUFFLES, before)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def lookup(df: DataFrame) -> DataFrame:
    """Materialises a table that larger rows are joined to, and has Spark send it to every task if it is small.

    How few rows a filter leaves of an aggregate shows only once they are there.
    Not knowing it, Spark would shuffle whole rows to meet a handful of keys.
    """
    out = materialize(df)
    return F.broadcast(out) if out.count() <= LOOKUP_ROWS else out
