"""The Jaccard join against comparing all pairs."""

from __future__ import annotations

import random
import re

import pytest
from careledger.llm import ngram_join
from careledger.llm.ngram_join import keep_one_of_each, link_near_duplicates


def brute_force(rows, size, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if not words:
            return set()
        return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))}

    sets = [shingles(text) for _, text in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    least = {}
    for (doc_id, _), x in zip(rows, label):
        least[x] = min(least.get(x, doc_id), doc_id)
    return sorted((doc_id, len(s), least[x]) for (doc_id, _), s, x in zip(rows, sets, label))


def corpus(seed=3):
    """Made-up texts: near copies of a few originals, a shared passage and odd rows."""
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = [pick.choice(vocabulary) for _ in range(12)]
    texts = []
    for _ in range(8):
        original = [pick.choice(vocabulary) for _ in range(pick.randrange(20, 150))]
        for edits in range(pick.randrange(2, 30)):
            copy = list(original)
            for _ in range(edits // 3):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            texts.append(" ".join(copy + passage if pick.random() < 0.3 else copy))
    texts += ["", None, " \n\t", "one two", "ONE two", "one\x1ctwo", "two one", "a b c d", "a b c d e", "x " * 5000, "x " * 90, "Ümlaut ümlaut x y"]
    return [(i * 7 % 1009, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("size, percent, frequent, block", [(4, 85, 20, 512), (5, 80, 3, 512), (4, 85, 20, 4), (3, 90, 3, 2)])
def test_components_match_all_pairs(documents, monkeypatch, size, percent, frequent, block):
    monkeypatch.setattr(ngram_join, "FREQUENT", frequent)
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    monkeypatch.setattr(ngram_join, "BROADCAST_ROWS", 1_000_000 if block > 2 else 0)
    rows = corpus()
    rows.append(rows[0])
    found = link_near_duplicates(documents(rows), size, percent).drop("text_key").collect()
    assert sorted(map(tuple, found)) == brute_force(rows, size, percent)


def test_pairs_carry_one_prefix_at_a_time(documents, monkeypatch):
    """Prefixes are most of what the join shuffles, so rows never carry those of both orders."""
    joined, join = [], ngram_join._with_prefixes
    monkeypatch.setattr(ngram_join, "_with_prefixes", lambda pairs, prefixes: joined.append(prefixes.dtypes) or join(pairs, prefixes))
    rows = corpus()
    found = link_near_duplicates(documents(rows)).drop("text_key").collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 4, 85)
    assert joined and all(sum(kind.startswith("array") for _, kind in columns) == 1 for columns in joined)


def test_one_of_each_group_stays(spark, documents):
    rows = corpus() + [(None, "no id"), (0, "a b c d")]
    rows.append(rows[5])
    docs = documents(rows)
    left = keep_one_of_each(spark, docs, "")
    assert left.columns == docs.columns
    groups = {(c, i) for i, _, c in brute_force([r for r in rows if r[0] is not None], 5, 80) if c == i}
    kept = [r.doc_id for r in left.collect()]
    assert set(kept) - {None} == {i for _, i in groups}
    assert kept.count(None) == 1 and kept.count(rows[5][0]) <= 1


def test_empty_table(spark, documents):
    assert link_near_duplicates(documents([])).count() == 0
    assert keep_one_of_each(spark, documents([]), "").count() == 0
