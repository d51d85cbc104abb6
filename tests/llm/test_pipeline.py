"""The stages of the corpus pipeline leave the documents' own columns alone, whatever these are called."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

OWN = ["quality", "patterns", "personal_data", "text_key", "kept_id", "kept_text", "document", "masked"]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents, a copy of one of them, a made-up mail address, and tables to look things up in."""
    pick = random.Random(9)
    words = ["".join(pick.choices("aeinorst", k=pick.randrange(2, 8))) for _ in range(300)]
    texts = [" ".join(pick.choices(words, k=60)) for _ in range(30)]
    texts[3], texts[4], texts[5] = texts[2], "too short", texts[5] + " write to ann@example.org"
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = " ".join(texts[7].split()[10:40])
    docs = spark.createDataFrame([(i, t, "en", "made-up", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, docs


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_clashing_columns(spark, corpus, name, stage):
    folder, docs = corpus
    extended = docs.select("*", *[F.concat(F.lit(f"{c} of "), "doc_id").alias(c) for c in OWN])
    kept = stage(spark, extended, folder)
    assert kept.columns == extended.columns
    rows = kept.collect()
    assert len(rows) > 20
    assert all(row[c] == f"{c} of {row.doc_id}" for row in rows for c in OWN)


def test_the_whole_pipeline(spark, corpus):
    folder, _ = corpus
    kept = {r.doc_id: r.text for r in corpus_pipeline.run(spark, folder).collect()}
    assert 2 in kept and not {3, 4, 7} & kept.keys() and len(kept) >= 25
    assert kept[5].endswith("write to <email>")
