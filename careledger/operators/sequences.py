"""Ordered per-entity scans that stay balanced when one entity holds a large share of rows.

A window partitioned by patient sends all of one patient's rows to one task.
These operators bound the per-task work instead:

* ``day_counts`` collapses rows to one per (entity, day) first; the number of
  days in the data span bounds every entity's rows, whatever the volume.
* ``lead_by_segment`` finds each row's successor inside (entity, segment)
  windows, where a segment is a calendar month, and takes the successor of a
  segment's last row from a small per-segment table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_index(date_col: Column | str) -> Column:
    """Months since year 0 of a date, as a segment number."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.year(d) * 12 + F.month(d) - 1


def day_counts(df: DataFrame, key: str, date_col: str, count_col: str = "rows") -> DataFrame:
    """Rows per (key, date); partial aggregation absorbs a hot key before the shuffle."""
    return df.groupBy(key, date_col).agg(F.count(F.lit(1)).alias(count_col))


def lead_by_segment(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    segment: Column,
    carry: Sequence[str],
    prefix: str = "next_",
) -> DataFrame:
    """Adds ``prefix + c`` for each ``c`` in ``carry``: the value on the next row of the same key.

    Rows are ordered by ``order`` and the segment must not decrease along that
    order (a month number of the leading date column does that). Inside each
    (key, segment) the successor comes from ``lead``; for a segment's last
    row it is the first row of the key's next non-empty segment, taken from a
    per-(key, segment) table whose size is bounded by the number of segments.
    """
    cols = list(order) + [c for c in carry if c not in order]
    seg = df.withColumn("__seg", segment)
    firsts = seg.groupBy(key, "__seg").agg(
        F.min(F.struct(*[F.col(c) for c in cols])).alias("__first")
    )
    seg_w = Window.partitionBy(key).orderBy("__seg")
    next_first = firsts.select(
        F.col(key).alias("__k"), F.col("__seg").alias("__s"), F.lead("__first").over(seg_w).alias("__next_first")
    )
    joined = seg.join(next_first, (seg[key] == next_first["__k"]) & (seg["__seg"] == next_first["__s"]), "left")
    row_w = Window.partitionBy(key, "__seg").orderBy(*order)
    # A segment's last row takes the next segment's first row; any other row its own lead.
    is_last = F.lead(F.lit(1)).over(row_w).isNull()
    out = joined.select(
        "*",
        *[
            F.when(is_last, F.col("__next_first")[c]).otherwise(F.lead(c).over(row_w)).alias(prefix + c)
            for c in carry
        ],
    )
    return out.drop("__seg", "__k", "__s", "__next_first")
