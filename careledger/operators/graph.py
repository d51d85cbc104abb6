"""Iterative graph algorithms on edge DataFrames.

Each round is a join of the edge list with the current vertex values and a
grouped aggregation, so rounds are distributed like any other job. The edge
list is materialised once, and every round's vertex values are written with
``checkpoint()`` into the session's ``spark.checkpoint.dir``, which keeps each
round's plan shallow and lets a lost executor's work be recovered from the
checkpoint instead of from the first round. The driver sees only one
convergence scalar per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.operators.materialize import materialize


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 10_000) -> DataFrame:
    """``vertex, component``: each vertex labelled with the smallest vertex id of its component.

    Undirected min-label propagation: every round, each vertex takes the
    smallest label among itself and its neighbours; it stops when no label
    changes, after at most the graph's diameter rounds.
    """
    und = materialize(
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
        .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
        .distinct()
    )
    labels = materialize(und.groupBy(F.col("a").alias("vertex")).agg(F.min(F.least("a", "b")).alias("label")))
    for _ in range(max_rounds):
        offers = und.join(labels.withColumnRenamed("vertex", "b"), "b").select(F.col("a").alias("vertex"), "label")
        new = materialize(offers.unionByName(labels).groupBy("vertex").agg(F.min("label").alias("label")))
        changed = (
            new.join(labels.withColumnRenamed("label", "old"), "vertex")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"components still change after {max_rounds} rounds")


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    rel_tol: float = 1e-10,
    max_rounds: int = 1000,
) -> DataFrame:
    """``vertex, rank`` of the weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    rank(v) = (1 - d) / N + d * (sum over u->v of rank(u) w(u,v) / out(u) + dangling / N),
    iterated until no rank changes by more than ``rel_tol`` of its value.
    """
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), F.col(weight).cast("double").alias("w"))
    out_w = e.groupBy("u").agg(F.sum("w").alias("out"))
    norm = materialize(e.join(out_w, "u").select("u", "v", (F.col("w") / F.col("out")).alias("p")))
    vertices = materialize(
        norm.select(F.col("u").alias("vertex"))
        .union(norm.select(F.col("v").alias("vertex")))
        .distinct()
        .join(norm.select(F.col("u").alias("vertex")).distinct().withColumn("has_out", F.lit(True)), "vertex", "left")
    )
    n = float(vertices.count())
    ranks = materialize(vertices.select("vertex", "has_out", F.lit(1.0 / n).alias("rank")))
    for _ in range(max_rounds):
        dangling = ranks.where(F.col("has_out").isNull()).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        contrib = norm.join(ranks.select(F.col("vertex").alias("u"), "rank"), "u").groupBy("v").agg(
            F.sum(F.col("rank") * F.col("p")).alias("c")
        )
        new = materialize(
            ranks.join(contrib, ranks["vertex"] == contrib["v"], "left").select(
                "vertex",
                "has_out",
                ((1 - damping) / n + damping * (F.coalesce(F.col("c"), F.lit(0.0)) + dangling / n)).alias("rank"),
                F.col("rank").alias("__old"),
            )
        )
        worst = new.agg(F.max(F.abs(F.col("rank") - F.col("__old")) / F.col("rank"))).first()[0]
        ranks = new.drop("__old")
        if worst is None or worst < rel_tol:
            return ranks.select("vertex", "rank")
    raise RuntimeError(f"ranks still change after {max_rounds} rounds")
