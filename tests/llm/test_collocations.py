"""Collocations against counting every phrase on its own."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from careledger.llm import collocations
from careledger.llm.collocations import mine_collocations


def brute_force(rows, least, top, longest, percent):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        kept = []
        for phrase, a in candidates.items():
            inside = [
                b for other, b in candidates.items()
                if len(other) > len(phrase) and any(other[i : i + len(phrase)] == phrase for i in range(len(other)))
            ]
            if any(100 * b >= percent * a for b in inside):
                continue
            cuts = [(1_000_000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def corpus(seed=2):
    """Made-up texts of few words, with set phrases, odd signs and other white space."""
    pick = random.Random(seed)
    words = ["a", "b", "C", "É", "é", "new", "york", "city", "\U0001f600", "x\x85y", "\x1c", "\ufb01"]
    rows = []
    for _ in range(300):
        line = []
        for _ in range(pick.randrange(40)):
            line += ["New", "York", "City"] if pick.random() < 0.1 else [words[int(len(words) * pick.random() ** 2)]]
            line[-1] += pick.choice(["", "", "", "", ".", ",", "\n", "\t", "!?"])
        rows.append((pick.choice(["en", "de", None, ""]), " ".join(line)))
    return rows + [("en", None), ("en", ""), (None, " \t\n.."), ("fr", "la la la " * 4000), ("xx", "one"), rows[0]]


@pytest.mark.parametrize("least, top, longest, percent, held", [(10, 2000, 3, 50, 400_000), (3, 7, 3, 50, 9), (4, 500, 4, 60, 400_000), (5, 50, 2, 50, 99)])
def test_matches_plain_counts(spark, monkeypatch, least, top, longest, percent, held):
    monkeypatch.setattr(collocations, "HELD", held)
    monkeypatch.setattr(collocations, "HELD_PAIRS", held)
    rows = corpus()
    docs = spark.createDataFrame([(*row, "made-up") for row in rows], "lang string, text string, words string")
    found = sorted(map(tuple, mine_collocations(docs, least, top, longest, percent).collect()))
    assert found == brute_force(rows, least, top, longest, percent)
    assert len(found) > 20


def test_scores_stay_exact_past_64_bits(spark):
    counts = [("en", "a", 9_000_000_000_001), ("en", "b", 8_000_000_000_003), ("en", "a b", 7_000_000_000_007)]
    frequent = spark.createDataFrame(counts, "lang string, words string, n long")
    row = collocations._weakest_cuts(frequent.where("words = 'a b'"), frequent).first()
    assert row.score == 1_000_000 * 7_000_000_000_007**2 // (9_000_000_000_001 * 8_000_000_000_003)


def test_empty_table(documents):
    assert mine_collocations(documents([])).count() == 0
