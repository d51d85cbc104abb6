"""Word order counts, and rarer pairs count as much as the most frequent ones."""

from __future__ import annotations

import random

import pytest

from careledger.llm import word_pairs
from careledger.llm.perplexity import classify_documents


def _texts():
    """Made-up trusted texts of set phrases, and the same words in any order."""
    pick = random.Random(3)
    words = [a + b for a in ("lo", "mi", "ta", "re", "su") for b in ("na", "ver", "dol", "ket")]
    phrases = [pick.sample(words, 5) for _ in range(12)]
    trusted = [" ".join(w for _ in range(12) for w in pick.choice(phrases)) for _ in range(60)]
    return trusted, [" ".join(pick.sample(t.split(), 60)) for t in trusted[:10]]


def test_shuffled_words_go(spark, documents):
    trusted, shuffled = _texts()
    ids = spark.range(0, 60, 2).toDF("doc_id")
    found = classify_documents(documents(list(enumerate(trusted + shuffled))), ids).collect()
    assert {r.doc_id for r in found if not r.kept} == set(range(60, 70))


def test_joined_pairs_count_like_frequent_ones(spark, documents, monkeypatch):
    trusted, shuffled = _texts()
    rows = list(enumerate(trusted + shuffled)) + [(0, trusted[0]), (None, shuffled[0]), (99, None)]
    ids = spark.range(0, 60, 2).toDF("doc_id")
    score = lambda: sorted((r.doc_id or -1, r.perplexity) for r in classify_documents(documents(rows), ids).collect())
    all_frequent = score()
    monkeypatch.setattr(word_pairs, "FREQUENT", 3)
    mostly_joined = score()
    assert len(mostly_joined) == len(rows)
    assert [p for _, p in mostly_joined] == pytest.approx([p for _, p in all_frequent], rel=1e-5)
