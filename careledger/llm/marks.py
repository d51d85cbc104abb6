"""Bit maps of fixed size that tell tasks which 64-bit hashes another table holds.

A task can leave out rows that no later step will want. Chance hits get
through, and the more hashes there are, the more do: a map only ever saves work.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mark_hashes(values: DataFrame, bits: int = 25) -> Broadcast:
    """A map of ``2 ** bits`` bits that marks the leading bits of the hashes in the first column."""
    at = F.shiftrightunsigned(F.col(values.columns[0]), 64 - bits).alias("at")
    marked = values.select(at).selectExpr("at >> 5 AS cell", "shiftleft(1L, CAST(at & 31 AS INT)) AS mark")
    cells = marked.groupBy("cell").agg(F.bit_or("mark").alias("marks")).toArrow()
    marks = np.zeros(1 << (bits - 5), np.uint32)
    marks[cells["cell"].to_numpy()] = cells["marks"].to_numpy().astype(np.uint32)
    return values.sparkSession.sparkContext.broadcast(marks)


def is_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes the map marks."""
    bits = len(marks).bit_length() + 4
    at = hashes.view(np.uint64) >> np.uint64(64 - bits)
    return (marks[at >> np.uint64(5)] >> (at & np.uint64(31)).astype(np.uint32)) & np.uint32(1) == 1
