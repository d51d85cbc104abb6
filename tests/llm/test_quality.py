"""Junk counts against plain Python, and verdicts on made-up prose and junk."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from careledger.llm.quality import keep_good_documents, rate_documents


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)), len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words),
    )


def test_counts_and_verdicts(spark, documents, tmp_path):
    pick = random.Random(2)
    common = ["the", "of", "and", "to", "ä", "𝔘x"] + [f"w{i}" for i in range(60)]
    prose = [" ".join(pick.choice(common) for _ in range(pick.randrange(30, 90))) for _ in range(60)]
    junk = [" ".join(pick.choice(common) + "%%%" for _ in range(60)) for _ in range(20)]
    run = " ".join(f"r{i}" for i in range(11))
    odd = [None, "", " \n ", f"{run} x {run} y {run}", "a " * 40, "same\nsame\n\n \n same\nsame", "a\x1cb \x0b|c|", f"{run}\n{run}\n" + " ".join(common)]
    rows = list(enumerate(prose + junk + odd)) + [(None, prose[0]), (0, prose[0])]
    docs = documents(rows).withColumn("quality", F.lit("clashes"))
    trusted = spark.createDataFrame([(i,) for i in range(0, 60, 2)] + [(None,)], "doc_id long")
    rated = rate_documents(docs.drop("quality"), trusted).select("doc_id", "text", "quality.*").collect()
    assert len(rated) == len(rows)
    for r in rated:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(r.text)
    kept = {r.doc_id for r in rated if r.kept}
    assert set(range(60)) <= kept and not kept & set(range(60, 80))
    trusted.withColumn("quality", F.lit(1)).write.parquet(f"{tmp_path}/labels.parquet")
    left = keep_good_documents(spark, docs, str(tmp_path))
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == kept
    assert keep_good_documents(spark, documents([]), str(tmp_path)).count() == 0
