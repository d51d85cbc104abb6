"""Personal data by format against Python's own regular expressions, and identifiers learnt from context."""

from __future__ import annotations

import re

from careledger.llm import personal_data
from careledger.llm.personal_data import KINDS, find_personal_data, keep_masked

# All addresses and numbers here are made up.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in twice) % 10 == 0


def by_format(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(x) > 255 for x in m[0].split(".")):
                continue
            if kind == "card" and not (14 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 10 <= len(digits) <= 15:
                continue
            found.append((m.start(), order, m.end()))
    return sorted(found)


TEXTS = [
    None, "", "nothing here", "äö𝔘 write to a.b+c@mail.example.com, or x@y.z%k@m.n now", "@a.b a@b a@.c a@b.c.@d.e",
    "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 0001.002.3.255 9.9.9", "4111 1111 1111 1111 and 4111-1111-1111-1112 4111111111111111\n4111111111111111",
    "call +1 (274) 555-9629 4111111111111111 or +12 or +1234567890) +1--", "1" * 3000, "a" * 3000 + "@" + "b." * 2000 + "c", "+1 " * 500,
]


def test_formats(documents):
    rows = list(enumerate(TEXTS)) + [(None, TEXTS[3]), (3, TEXTS[3])]
    for r in find_personal_data(documents(rows)).collect():
        assert [(s.start, s.kind, s.end) for s in r.personal_data if KINDS[s.kind] != "id"] == by_format(r.text)
        assert all(r.text[s.start : s.end] == s.value for s in r.personal_data)


def test_identifiers_after_trusted_words_are_learnt(spark, documents):
    known = [(i, f"my login: user{i}@mail.example.com since") for i in range(30)]
    unseen = [(100, "My login: ZX-77341-Q since"), (101, "chapter 12 of the book"), (102, "version 3.5 login none")]
    years = [(200 + i, f"chapter {i} of the book") for i in range(20)]
    docs = documents(known + unseen + years)
    found = {r.doc_id: [s.value for s in r.personal_data] for r in find_personal_data(docs).collect()}
    assert found[100] == ["ZX-77341-Q"] and found[101] == [] and found[102] == []
    masked = keep_masked(spark, docs, "")
    assert masked.columns == docs.columns
    texts = {r.doc_id: (r.text, r.n_chars) for r in masked.collect()}
    assert texts[0] == ("my login: <email> since", 23) and texts[100][0] == "My login: <id> since"
    assert keep_masked(spark, documents([]), "").count() == 0


def test_all_trusted_words_count_however_many(documents, monkeypatch):
    monkeypatch.setattr(personal_data, "HELD_PATTERNS", 1)
    known = [(100 * k + i, f"my {word}: user{k}x{i}@mail.example.com since") for k, word in enumerate(("login", "member")) for i in range(20 + k)]
    unseen = [(900, "my login: ZX-77341-Q since"), (901, "my member: QR-1185 since"), (902, "chapter 12 of the book"), (None, None)]
    docs = documents(known + unseen + unseen[:1])
    found = find_personal_data(docs)
    assert found.columns == [*docs.columns, "personal_data"]
    values = [(r.doc_id, [s.value for s in r.personal_data]) for r in found.collect() if r.doc_id is None or r.doc_id >= 900]
    assert sorted(values, key=str) == [(900, ["ZX-77341-Q"]), (900, ["ZX-77341-Q"]), (901, ["QR-1185"]), (902, []), (None, [])]
