"""Connected components of a link table by hooking stars onto smaller labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.operators.materialize import materialize


def label_components(links: DataFrame) -> DataFrame:
    """``vertex, component`` for the ends of ``src, dst`` links; the label is a component's smallest id.

    Each round turns every vertex's neighbours towards the smallest of them,
    first the larger ones and then the smaller ones. Components shrink to stars
    in about log of their size rounds; a task only ever holds sums of rows.
    """
    edges = materialize(
        links.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).where("u <> v").distinct()
    )
    state = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u and v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = materialize(small.where("u <> v").distinct())
        before, state = state, _fingerprint(edges)
        if state == before:
            return edges.select(F.col("u").alias("vertex"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )


def _fingerprint(edges: DataFrame) -> tuple[int, int | None]:
    """Their number and a hash of them all: equal tables have equal ones."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
