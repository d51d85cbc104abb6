"""The smoothed model is a distribution; prose passes and junk does not."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from careledger.llm.perplexity import KINDS, ORDER, REPEAT, _codes, classify_documents, kneser_ney, symbols


def test_probabilities_add_up():
    pick = np.random.default_rng(1)
    codes = np.unique(pick.integers(0, KINDS**ORDER, 5000))
    table = kneser_ney(pa.table({"ngram": codes, "found": pick.integers(1, 9, len(codes))}))
    sums = np.exp(-table.reshape(-1, KINDS).astype(float)).sum(1)
    assert np.abs(sums - 1).max() < 0.02


def test_codes():
    texts = ["ab ab  ab c", None, "", "É", "ab", "x"]
    line = symbols()[np.frombuffer(b"ab ", np.uint8)].tolist()
    a, b, space = line
    found, places = _codes(pa.array(texts))
    assert places.tolist() == [0, 9, 9, 9, 11, 13, 14]
    assert (found[:9] % KINDS).tolist() == [a, b, space, REPEAT, space, space, REPEAT, space, symbols()[99]]
    assert found[11] == a and found[12] == a * KINDS + b and found[13] == symbols()[120]


def test_prose_stays_and_junk_goes(spark, documents):
    pick = random.Random(6)
    parts = ["the", "re", "in", "on", "at", "er", "ou", "st"]
    word = lambda: "".join(pick.choice(parts) for _ in range(pick.randrange(1, 4)))
    prose = lambda: ". ".join(" ".join(word() for _ in range(9)) for _ in range(pick.randrange(3, 20)))
    good = [prose() for _ in range(120)]
    junk = [prose().upper(), prose().replace(" ", "%%% "), " | ".join(word() for _ in range(50)), " ".join(w for _ in range(9) for w in [word()] * 9)]
    rows = [*enumerate(good + junk), (500, None), (501, ""), (None, good[0]), (0, good[0])]
    trusted = spark.createDataFrame([(i,) for i in range(0, 120, 2)] + [(None,)], "doc_id long")
    found = classify_documents(documents(rows), trusted).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if not r.kept} == set(range(120, 124))
    assert all(r.kept for r in classify_documents(documents(rows), trusted.limit(0)).collect())
    assert classify_documents(documents([]), trusted).count() == 0
