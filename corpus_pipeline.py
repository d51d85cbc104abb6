"""Prepares a text corpus for training: from raw documents to token ids.

Each stage takes ``(spark, docs, sf_dir)`` and returns what it keeps of ``docs``;
``sf_dir`` holds the tables it looks up (``labels``, ``benchmark``). ``run`` writes
every stage's result as Parquet in the shared checkpoint folder and reads it
back as the next one's input, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from careledger.llm.bpe import encode_corpus
from careledger.llm.decontamination import keep_uncontaminated
from careledger.llm.ngram_join import keep_one_of_each
from careledger.llm.personal_data import keep_masked
from careledger.llm.quality import keep_good_documents

STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", keep_masked),
    ("token ids", encode_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``doc_id, ids, text`` of every document that all stages keep."""
    shared = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{shared}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
