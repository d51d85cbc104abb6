"""Skew-safe operators against their plain equivalents on skewed, hand-built input."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from careledger.operators.relational import drop_orphans, global_rank, join_salted, top_keys
from careledger.operators.sequences import lead_by_segment, month_index


@pytest.fixture(scope="module")
def skewed(spark):
    # one key holds a third of the rows; some keys are NULL or have no parent
    rows = [(f"r{i}", "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"k{i % 40}")) for i in range(3000)]
    child = spark.createDataFrame(rows, "id string, key string")
    parent = spark.createDataFrame([(f"k{i}", i) for i in range(0, 40, 2)] + [("hot", -1), ("hot", -1)], "pk string, v long")
    return child, parent


def _rows(df):
    return sorted((tuple("" if x is None else x for x in r) for r in df.collect()))


@pytest.mark.parametrize("how", ["left_semi", "left_anti", "left", "inner"])
def test_salted_join_equals_plain_join(spark, skewed, how):
    child, parent = skewed
    hot = top_keys(child, "key", 4)
    salted = join_salted(child, "key", parent, "pk", how, hot, salts=8)
    plain = join_salted(child, "key", parent, "pk", how, None)
    assert _rows(salted) == _rows(plain)


def test_top_keys_finds_the_hot_key_and_is_bounded(spark, skewed):
    child, _ = skewed
    keys = [r[0] for r in top_keys(child, "key", 3).collect()]
    assert len(keys) == 3 and keys[0] == "hot"


def test_drop_orphans_matches_semi_join(spark, skewed):
    child, parent = skewed
    got = drop_orphans(child, [("key", parent, "pk")], hot_keys=4)
    want = child.join(parent.select("pk").distinct(), child["key"] == F.col("pk"), "left_semi")
    assert _rows(got) == _rows(want)


def test_lead_by_segment_equals_window_lead(spark):
    rows = []
    for i in range(400):
        day = f"2020-{1 + i % 12:02d}-{1 + (i * 7) % 28:02d}"
        rows.append(("hot" if i % 2 else f"p{i % 9}", day, f"e{i:04d}"))
    df = spark.createDataFrame(rows, "patient string, day string, id string").withColumn("day", F.col("day").cast("date"))
    got = lead_by_segment(df, "patient", ["day", "id"], month_index("day"), ["id", "day"])
    w = Window.partitionBy("patient").orderBy("day", "id")
    want = df.select("*", F.lead("id").over(w).alias("next_id"), F.lead("day").over(w).alias("next_day"))
    cols = ["patient", "day", "id", "next_id", "next_day"]
    assert _rows(got.select(*cols)) == _rows(want.select(*cols))


def test_global_rank_equals_rank(spark):
    rows = [(f"p{i}", (i * 37) % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "pid string, score long")
    got = global_rank(df, "score", "r")
    want = df.withColumn("r", F.rank().over(Window.orderBy(F.desc("score"))).cast("long"))
    assert _rows(got.select("pid", "score", "r")) == _rows(want.select("pid", "score", "r"))
