"""Provider networks: referral components, referral rank and shared patient panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.operators.graph import connected_components, pagerank
from careledger.operators.relational import join_salted, top_keys


def referral_edges(fact_claims: DataFrame) -> DataFrame:
    """``src, dst, weight``: claims referred by ``src`` and billed by ``dst`` (both set, different)."""
    return (
        fact_claims.where(
            F.col("referring_provider_id").isNotNull()
            & F.col("provider_id").isNotNull()
            & (F.col("referring_provider_id") != F.col("provider_id"))
        )
        .groupBy(F.col("referring_provider_id").alias("src"), F.col("provider_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def provider_referral_components(fact_claims: DataFrame) -> DataFrame:
    """Each provider on a referral edge with its network (smallest member id) and network size."""
    comps = connected_components(referral_edges(fact_claims))
    sizes = comps.groupBy(F.col("component").alias("__c")).agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, comps["component"] == sizes["__c"]).select(
        F.col("vertex").alias("provider_id"), F.col("component").alias("component_id"), "component_size"
    )


def provider_referral_rank(fact_claims: DataFrame) -> DataFrame:
    """Weighted PageRank of the referral graph, with each provider's incoming referral count."""
    edges = referral_edges(fact_claims)
    ranks = pagerank(edges)
    incoming = edges.groupBy(F.col("dst").alias("__v")).agg(F.sum("weight").alias("in_referrals"))
    return ranks.join(incoming, ranks["vertex"] == incoming["__v"], "left").select(
        F.col("vertex").alias("provider_id"),
        "rank",
        F.coalesce(F.col("in_referrals"), F.lit(0)).cast("long").alias("in_referrals"),
    )


def shared_patient_provider_pairs(fact_encounters: DataFrame, min_shared: int = 5) -> DataFrame:
    """Provider pairs whose patient panels share at least ``min_shared`` patients, with Jaccard.

    Visits are first reduced to distinct (provider, patient) pairs, so a
    patient's weight is the number of providers they saw, not their visits.
    Providers with panels smaller than ``min_shared`` cannot qualify and are
    dropped before pairing. Pairs are formed by joining panels on the patient;
    the patients seen by the most providers are salted in that join so their
    pairs spread over several tasks, and pair counts are combined map-side.
    """
    panel = fact_encounters.select("provider_id", "patient_id").where(
        F.col("provider_id").isNotNull() & F.col("patient_id").isNotNull()
    ).distinct()
    sizes = panel.groupBy(F.col("provider_id").alias("__p")).agg(F.count(F.lit(1)).alias("__size"))
    big = sizes.where(F.col("__size") >= min_shared)
    kept = panel.join(big.select("__p"), panel["provider_id"] == big["__p"], "left_semi")
    hot = top_keys(kept, "patient_id", 32)
    a = kept.select(F.col("provider_id").alias("provider_a"), "patient_id")
    b = kept.select(F.col("provider_id").alias("provider_b"), F.col("patient_id").alias("__pb"))
    pairs = join_salted(a, "patient_id", b, "__pb", "inner", hot).where(F.col("provider_a") < F.col("provider_b"))
    shared = pairs.groupBy("provider_a", "provider_b").agg(F.count(F.lit(1)).alias("shared_patients")).where(
        F.col("shared_patients") >= min_shared
    )
    sa = sizes.select(F.col("__p").alias("__a"), F.col("__size").alias("__size_a"))
    sb = sizes.select(F.col("__p").alias("__b"), F.col("__size").alias("__size_b"))
    out = shared.join(sa, shared["provider_a"] == sa["__a"]).join(sb, shared["provider_b"] == sb["__b"])
    union = F.col("__size_a") + F.col("__size_b") - F.col("shared_patients")
    return out.select(
        "provider_a", "provider_b", F.col("shared_patients").cast("long"),
        (F.col("shared_patients") / union).cast("double").alias("jaccard"),
    )


# DuckDB statements over the build CTEs.
SHARED_PATIENT_PROVIDER_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT provider_id, patient_id FROM fact_encounters),
s AS (SELECT provider_id, count(*) AS n FROM p GROUP BY 1),
x AS (SELECT a.provider_id AS provider_a, b.provider_id AS provider_b, count(*) AS shared_patients
      FROM p a JOIN p b ON a.patient_id = b.patient_id AND a.provider_id < b.provider_id GROUP BY 1, 2)
SELECT x.provider_a, x.provider_b, x.shared_patients,
  x.shared_patients / (sa.n + sb.n - x.shared_patients) AS jaccard
FROM x JOIN s sa ON sa.provider_id = x.provider_a JOIN s sb ON sb.provider_id = x.provider_b
WHERE x.shared_patients >= 5
"""

PROVIDER_REFERRAL_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT referring_provider_id AS a, provider_id AS b FROM fact_claims
  WHERE referring_provider_id IS NOT NULL AND provider_id IS NOT NULL AND referring_provider_id <> provider_id
  UNION SELECT provider_id, referring_provider_id FROM fact_claims
  WHERE referring_provider_id IS NOT NULL AND provider_id IS NOT NULL AND referring_provider_id <> provider_id),
reach(v, r) AS (SELECT DISTINCT a, a FROM e UNION SELECT reach.v, e.b FROM reach JOIN e ON e.a = reach.r),
c AS (SELECT v, min(r) AS component_id FROM reach GROUP BY v)
SELECT v AS provider_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM c
"""
