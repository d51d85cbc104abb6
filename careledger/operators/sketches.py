"""Approximate aggregates for the largest tables.

``heavy_hitters`` is a one-pass Misra-Gries summary. Each task counts its
keys and keeps only ``k`` counters, subtracting the (k+1)-th largest count
from all of them whenever more are held; the per-task summaries are summed by
key. Every merged counter underestimates its key's true count by at most
n / (k + 1), so with ``k = ceil(2 / eps)`` every key holding at least
``share * n`` rows is returned, none below ``(share - eps) * n``, and each
estimate is within ``eps / 2 * n`` of the truth. Only the summaries (at most
``k`` rows per task) are shuffled, and only the top ``k + 1`` merged counters
reach the final step.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger.operators.python_tasks import ship


def _reduce(counts: dict, k: int) -> dict:
    """Misra-Gries reduction to at most ``k`` counters."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {key: c - cut for key, c in counts.items() if c > cut}


def _summaries(k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            for key, c in pdf["key"].value_counts(dropna=False).items():
                counts[key] = counts.get(key, 0) + int(c)
            if len(counts) > 4 * k:
                counts = _reduce(counts, k)
        counts = _reduce(counts, k)
        yield pd.DataFrame(
            {
                "is_total": [False] * len(counts) + [True],
                "key": [None if (isinstance(x, float) and math.isnan(x)) else x for x in counts] + [None],
                "count": list(counts.values()) + [rows],
            }
        )

    return summarize


def heavy_hitters(df: DataFrame, key: str, share: float, eps: float = 0.001) -> DataFrame:
    """Keys holding about ``share`` of all rows or more: ``key, approx_rows, share, rows``.

    Guarantees: every key with at least ``share * n`` rows appears, no key
    with fewer than ``(share - eps) * n``, and ``approx_rows`` is within
    ``eps * n`` of the true count (``n`` is the exact row count).
    """
    if share < eps:
        raise ValueError(f"share {share} is below eps {eps}: keys would be missed")
    ship(sys.modules[__name__])
    k = math.ceil(2 / eps)
    summaries = df.select(F.col(key).cast("string").alias("key")).mapInPandas(
        _summaries(k), "is_total boolean, key string, count long"
    )
    merged = summaries.groupBy("is_total", "key").agg(F.sum("count").alias("count"))
    top = merged.orderBy(F.col("is_total").desc(), F.col("count").desc(), F.col("key")).limit(k + 1)
    everything = Window.partitionBy()
    with_n = top.withColumn("__n", F.max(F.when(F.col("is_total"), F.col("count"))).over(everything))
    est = F.col("count").cast("double")
    return with_n.where(~F.col("is_total") & (est >= (share - eps / 2) * F.col("__n"))).select(
        F.col("key").alias(key),
        est.alias("approx_rows"),
        (est / F.col("__n")).alias("share"),
        F.col("__n").alias("rows"),
    )


def approx_percentiles(df: DataFrame, col: str, percentiles: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """``percentile, value`` rows from one Greenwald-Khanna pass (``percentile_approx``).

    The rank error is at most ``1 / accuracy`` of the row count.
    """
    approx = df.agg(F.percentile_approx(F.col(col), list(percentiles), accuracy).alias("__v"))
    return approx.select(
        F.posexplode(F.col("__v")).alias("__i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in percentiles]), F.col("__i") + 1).alias("percentile"),
        "value",
    )
