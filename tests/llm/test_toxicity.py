"""Disguised words are restored, and toxic documents told from clean ones they were not learnt from."""

from __future__ import annotations

import math
import random
import zlib

import pyarrow as pa

from careledger.llm.toxicity import LetterModel, Reader, _letter_counts, learn_toxicity, score_toxicity, share_among_copies

INSULTS = ["blorgo", "snerfik", "quandip"]  # made up for the test
PLAIN = ["garden", "window", "river", "stone", "letter", "market", "silver", "morning", "paper", "winter", "orange", "table"]


def table(spark, documents):
    pick = random.Random(9)
    rows, labels = [], []
    for i in range(600):
        words = [pick.choice(PLAIN) for _ in range(30)]
        if i % 5 == 0:
            for _ in range(2):
                words[pick.randrange(30)] = pick.choice(INSULTS)
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 5 == 0)))
    return rows, spark.createDataFrame(labels, "doc_id long, toxic int")


def test_disguises_are_seen_through(spark, documents):
    rows, labels = table(spark, documents)
    tricks = ["such a bl0rg0 !", "you sn3rf1k.", "q u a n d i p indeed", "snerrrrfik", "b.l.o.r.g.o", "SNERFIK"]
    clean = ["", None, "the river 4 5 6 and 7", "a b c d e f", "market " * 4000, "mail stone4@paper.example.com or call 555-0100"]
    extra = [(1000 + i, text) for i, text in enumerate(tricks + clean)] + [(None, rows[0][1]), (1, rows[1][1])]
    found = score_toxicity(documents(rows + extra), labels).collect()
    assert len(found) == len(rows) + len(extra)
    for r in found:
        if r.doc_id is None:
            assert not r.held_out and r.predicted == 1
            continue
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        toxic = r.doc_id % 5 == 0 if r.doc_id < 1000 else r.doc_id < 1000 + len(tricks)
        assert r.predicted == toxic == (r.score >= 0.5), (r, extra[r.doc_id - 1000])
    reader = Reader(learn_toxicity(documents(rows), labels).letters)
    assert [reader.read(w) for w in ("s1lver", "w1nd0w,", "riiiver", "stone")] == ["silver", "window", "river", "stone"]


def test_words_are_found_among_letters_set_apart_and_long_repeats():
    words = {"what": 40, "a": 300, "market": 30, "river": 30, "blorgo": 20, "snerfik": 20, "is": 90, "odd": 9}
    text = [" ".join(word for word, n in words.items() if i < n) for i in range(300)]
    runs = next(_letter_counts(iter([pa.record_batch({"text": text})]))).to_pydict()
    reader = Reader(LetterModel(dict(zip(runs["run"], runs["found"]))))
    read = lambda text: [meant for word in reader.words(text) for meant in reader.read(word).split() if len(meant) > 2]
    assert "blorgo" in read("B L O R G O") and "blorgo" in read("what a b l 0 r g o.")
    assert "odd" in read("is o d d") and "snerfik" in read("a s n e r f i k\ta  b l o r g o")
    assert read("sner" + "r" * 90 + "fik") == ["snerfik"] and read("b" + "." * 60 + "l.o.r.g.o") == ["blorgo"]
    assert read("1 2 3 4") == []


def test_documents_with_a_common_header_and_footer_are_all_learnt_from(spark, documents):
    rows, labels = table(spark, documents)
    header, footer = "posted in the general section of the forum: ", " -- read the house rules before you answer"
    framed = documents([(i, header + text + footer) for i, text in rows])
    found = score_toxicity(framed, labels).collect()
    assert all(r.predicted == (r.doc_id % 5 == 0) for r in found)


def test_near_copies_with_the_same_label_add_up_to_one(spark):
    pick = random.Random(4)
    text = " ".join(pick.choice(PLAIN) for _ in range(90))
    rows = [(text, 1), (text, 1), (text + " more", 1), (text, 0), ("something else", 1), (None, 0)]
    found = share_among_copies(spark.createDataFrame(rows, "text string, toxic int")).collect()
    assert sorted((r.toxic, round(r.part, 6)) for r in found) == [(0, 1.0), (0, 1.0), *[(1, 0.333333)] * 3, (1, 1.0)]


def test_every_labelled_document_is_learnt_from(spark):
    rows = spark.range(0, 21_000, 1, 4)
    docs = rows.selectExpr("id AS doc_id", "concat('text', id) AS text")
    model = learn_toxicity(docs, rows.selectExpr("id AS doc_id", "int(id % 10 = 0) AS toxic"))
    share = 2100.5 / 21_002
    assert abs(model.prior - math.log(share / (1 - share))) < 1e-9


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(documents([]), none).count() == 0
    assert [r.predicted for r in score_toxicity(documents([(1, "some words"), (2, None)]), none).collect()] == [0, 0]
