"""Spelling groups against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pytest
from careledger.llm import spelling
from careledger.llm.spelling import count_words, find_near_words, group_spellings


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected_counts(rows):
    counts = Counter()
    for doc_id, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for run in re.findall("[A-Za-z\u00C0-\u00FF]+", lowered):
            h = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    return {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}


def expected_groups(counts):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    out = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return sorted(out, key=str)


def corpus(seed=5):
    """Made-up words with slips of one letter, of very different frequency."""
    pick = random.Random(seed)
    letters = "abÉé÷"
    words = ["".join(pick.choices(letters, k=pick.randrange(5, 12))) for _ in range(90)]
    words += ["a" * k for k in range(5, 12)] + ["Zebras", "zebra's"]
    texts = []
    for doc_id in range(200):
        line = []
        for _ in range(60):
            word = words[int(len(words) * pick.random() ** 3)]
            at, change = pick.randrange(len(word)), pick.random()
            if change < 0.2:
                word = word[:at] + pick.choice(letters) * pick.randrange(3) + word[at + 1 :]
            line.append(word)
        texts.append((doc_id, pick.choice([" ", ", ", "1"]).join(line)))
    return texts + [(500, None), (501, ""), (None, "aaaaaa bbbbbb"), (502, "é" * 100_000 + " " + "ab" * 50_000), texts[0]]


@pytest.mark.parametrize("block, compared", [(1024, 1 << 22), (3, 50)])
def test_groups_match_all_pairs(documents, monkeypatch, block, compared):
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "COMPARED", compared)
    rows = corpus()
    want = expected_counts(rows)
    assert len(want) > 100
    found = sorted(map(tuple, group_spellings(count_words(documents(rows))).collect()), key=str)
    assert found == expected_groups(want)
    assert sum(row[1] is not None for row in found) > 20


def test_counts_passed_on_early_add_up(documents, monkeypatch):
    monkeypatch.setattr(spelling, "HELD", 3)
    rows = corpus(6)
    assert dict(map(tuple, count_words(documents(rows)).collect())) == expected_counts(rows)


def test_long_words_meet(spark):
    """Slips at either end and in the middle of words of 5,000 letters."""
    word = "".join(random.Random(1).choices("abcd", k=5000))
    words = [word, word[1:], word[:-1], word[:2500] + word[2501:], word + "x", "x" + word, "y" + word[1:]]
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    found = {(r.word, r.near) for r in find_near_words(table).collect()}
    assert found == {(a, b) for a in words for b in words if a != b and one_edit(a, b)}


def test_empty_table(documents):
    assert group_spellings(count_words(documents([]))).count() == 0
