"""Benchmark items inside documents, against counting shingles."""

from __future__ import annotations

import random

from careledger.llm.decontamination import drop_contaminated, find_benchmark_items


def shingles(text):
    words = (text or "").lower().split(" ")
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def made_up(pick, count):
    return [f"w{pick.randrange(3000)}" for _ in range(count)]


def test_items_are_found_at_any_document_length(spark, documents):
    pick = random.Random(5)
    items = [(i, " ".join(made_up(pick, size))) for i, size in enumerate([5, 6, 9, 13, 20, 37, 64, 130] * 3)]
    items += [(90, None), (91, ""), (92, "too short"), (0, items[0][1])]
    docs = [(1, None), (2, ""), (3, "too short"), (4, " ".join(made_up(pick, 400)))]
    for i, (_, text) in enumerate(items[:24]):
        passage = text.upper().split(" ")
        if i % 3 == 1:  # a changed word spoils five shingles
            passage[len(passage) // 2] = "changed"
        around = made_up(pick, pick.choice([0, 7, 300, 20_000]))
        cut = pick.randrange(len(around) + 1)
        docs.append((10 + i, " ".join(around[:cut] + passage + around[cut:])))
    docs.append(docs[-1])
    table = documents(docs)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, round(r.containment, 9)) for r in find_benchmark_items(table, benchmark).collect())
    expected = []
    for doc_id, text in docs:
        own = shingles(text)
        for item_id, wanted in {(i, t) for i, t in items if shingles(t)}:
            share = len(shingles(wanted) & own) / len(shingles(wanted))
            if share >= 0.8:
                expected.append((doc_id, item_id, round(share, 9)))
    assert len(expected) > 16 and found == sorted(expected)
    clean = drop_contaminated(table, benchmark)
    assert clean.columns == table.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i, _ in docs if i not in {d for d, _, _ in expected})


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = documents([(1, "a b c d e f")])
    assert find_benchmark_items(docs, none).count() == 0
    assert drop_contaminated(docs, none).count() == 1
    some = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_benchmark_items(documents([]), some).count() == 0
