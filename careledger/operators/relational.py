"""Relational operators shared by the builds and reports.

Join algorithms are left to Catalyst and adaptive execution: small sides are
broadcast only when their runtime size is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``, otherwise the join
shuffles, and adaptive skew handling splits a hot key's partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_keys(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``key`` (at most ``k`` rows).

    Counting uses partial aggregation, and the top-k is a distributed
    take-ordered, so only k rows per task ever reach the final merge.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("__hot_key"))
        .agg(F.count(F.lit(1)).alias("__hot_rows"))
        .orderBy(F.col("__hot_rows").desc(), F.col("__hot_key"))
        .limit(k)
        .select("__hot_key")
    )


def join_salted(
    child: DataFrame,
    child_col: str,
    parent: DataFrame,
    parent_col: str,
    how: str = "left_semi",
    hot: DataFrame | None = None,
    salts: int = 16,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Joins ``child`` to ``parent`` on one key, spreading hot child keys over tasks.

    A single key (one super-utilizer patient, say) may hold a large share of the
    child rows, and a shuffled join would hand all of them to one task. Keys
    listed in ``hot`` (a one-column DataFrame of at most a few dozen keys, see
    ``top_keys``) get a salt in ``[0, salts)`` taken from a hash of the child's
    ``salt_by`` columns (default: its first column, usually the row id), so a
    retried task gives every row the same salt again and only those columns
    are read for it; the parent side
    repeats only the rows of those hot keys once per salt. Every other key keeps
    salt 0, and the join is on ``(key, salt)``. ``how`` is ``left_semi``,
    ``left_anti``, ``left`` or ``inner``; the parent's key column is dropped
    from the result. With ``hot=None`` this is a plain join.
    """
    p = parent.withColumnRenamed(parent_col, "__parent_key")
    if hot is None:
        out = child.join(p, child[child_col] == p["__parent_key"], how)
        return out if how in ("left_semi", "left_anti") else out.drop("__parent_key")
    hot_b = F.broadcast(hot.select(F.col(hot.columns[0]).alias("__hot_key")).withColumn("__hot", F.lit(True)))
    row_hash = F.xxhash64(*[F.col(c) for c in (salt_by or child.columns[:1])])
    salted_child = child.join(hot_b, child[child_col] == hot_b["__hot_key"], "left").withColumn(
        "__salt", F.when(F.col("__hot"), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)).cast("long")
    ).drop("__hot_key", "__hot")
    salted_parent = p.join(hot_b, p["__parent_key"] == hot_b["__hot_key"], "left").withColumn(
        "__parent_salt",
        F.explode(
            F.when(F.col("__hot"), F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")))
            .otherwise(F.array(F.lit(0).cast("long")))
        ),
    ).drop("__hot_key", "__hot")
    cond = (salted_child[child_col] == salted_parent["__parent_key"]) & (
        salted_child["__salt"] == salted_parent["__parent_salt"]
    )
    out = salted_child.join(salted_parent, cond, how)
    if how in ("left_semi", "left_anti"):
        return out.drop("__salt")
    return out.drop("__salt", "__parent_key", "__parent_salt")


def semi_join_salted(
    child: DataFrame, child_col: str, parent_keys: DataFrame, hot: DataFrame | None = None, salts: int = 16,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Left semi join of ``child`` to the first column of ``parent_keys`` (see ``join_salted``)."""
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias("__k"))
    return join_salted(child, child_col, keys, "__k", "left_semi", hot, salts, salt_by)


def anti_join_salted(
    child: DataFrame, child_col: str, parent_keys: DataFrame, hot: DataFrame | None = None, salts: int = 16,
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Left anti join of ``child`` to the first column of ``parent_keys`` (see ``join_salted``)."""
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias("__k"))
    return join_salted(child, child_col, keys, "__k", "left_anti", hot, salts, salt_by)


def drop_orphans(
    child: DataFrame,
    references: Iterable[tuple[str, DataFrame, str]],
    hot_keys: int = 32,
    salt_by: Sequence[str] | None = None,
    salted: Iterable[str] | None = None,
) -> DataFrame:
    """Keeps child rows whose every listed key is present in its parent.

    ``references`` holds ``(child_column, parent, parent_column)``. Each test is
    a left semi join, so a NULL child key drops the row and duplicate parent
    keys never multiply child rows; only the parent key column is read. The
    ``hot_keys`` most frequent values of each child column are found once on
    the input and salted in the join (see ``join_salted``; ``salt_by`` names
    the row-identifying columns to hash); 0 turns the salting off. ``salted``
    limits the salting to the listed child columns, for references where one
    key can hold a large share of rows; the other joins are left to adaptive
    execution (a runtime broadcast when the parent is small, skew splitting
    of oversized partitions otherwise).
    """
    refs = list(references)
    wanted = None if salted is None else set(salted)
    hot = {
        c: top_keys(child, c, hot_keys) if hot_keys > 0 and (wanted is None or c in wanted) else None
        for c, _, _ in refs
    }
    out = child
    for child_col, parent, parent_col in refs:
        out = semi_join_salted(out, child_col, parent.select(parent_col), hot[child_col], salt_by=salt_by)
    return out


def likely_members(df: DataFrame, column: str, hashes: DataFrame, bits: int = 26) -> DataFrame:
    """Rows of ``df`` whose 64-bit hash in ``column`` may be among ``hashes`` (one column).

    No row that is among them is left out, and a few others get through by
    chance, so an exact join must follow. Every task gets a map of ``2 ** bits``
    bits, whatever the number of hashes, and no row of ``df`` is shuffled.
    """
    def cell(c: str) -> str:
        return f"CAST(shiftrightunsigned({c}, {70 - bits}) AS INT)"

    def mark(c: str) -> str:
        return f"shiftleft(1L, CAST(shiftrightunsigned({c}, {64 - bits}) & 63 AS INT))"

    name = hashes.columns[0]
    found = hashes.selectExpr(f"{cell(name)} AS cell", f"{mark(name)} AS mark").groupBy("cell").agg(F.bit_or("mark").alias("mark")).toArrow()
    marks = np.zeros(1 << (bits - 6), np.int64)
    marks[found["cell"].to_numpy()] = found["mark"].to_numpy()
    row = df.sparkSession.createDataFrame(pa.table({"__marks": pa.array([marks])}))
    return df.join(F.broadcast(row), F.expr(f"(get(__marks, {cell(column)}) & {mark(column)}) <> 0"), "left_semi")


def global_rank(df: DataFrame, score: str, rank_col: str = "rank") -> DataFrame:
    """Competition rank by ``score`` descending (ties share a rank, then a gap: 1, 1, 3).

    ``F.rank()`` over an unpartitioned window moves every row into one task.
    Instead, rows are counted per distinct score, the small histogram gets a
    running sum, and the rank (1 + rows with a higher score) is joined back.
    For a count-valued score over N underlying rows there are at most
    sqrt(2N) distinct values, so the histogram stays small at any scale.
    """
    hist = df.groupBy(F.col(score).alias("__score")).agg(F.count(F.lit(1)).alias("__n"))
    higher = Window.orderBy(F.col("__score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        "__score",
        (F.lit(1) + F.coalesce(F.sum("__n").over(higher), F.lit(0))).cast("long").alias(rank_col),
    )
    return df.join(F.broadcast(ranks), df[score] == ranks["__score"], "inner").drop("__score")
