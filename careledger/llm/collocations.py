"""Phrases whose words occur together more often than their parts suggest, per language.

A corpus is taken as a weighted graph: its nodes are runs of ``longest - 1``
words, and each run of ``longest`` words is an edge between two overlapping
nodes. Only these edges are counted in the texts; where a piece of text ends, or
goes on with a pair of words too rare for any phrase, an edge stops short. Every
shorter run is then counted from the graph: what flows out of its node, and the
edges that end there. Where most of a phrase's flow runs along one edge, the
path is compacted: the longer phrase stands for the shorter one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careledger.llm.marks import is_marked, mark_hashes
from careledger.llm.words import mix, slices, text_buffers, word_spans
from careledger.operators.materialize import materialize

#: Different edges, or pairs of words, that a task holds before it passes their counts on.
HELD = 400_000
HELD_PAIRS = 4_000_000
#: Size of the map of pairs that are frequent enough for a phrase: 16 MB.
PAIR_BITS = 27
#: Lower-cases A to Z and turns what parts pieces into line breaks.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)
#: Whole numbers up to 10**16, whose squares and products by a million still fit a decimal.
_COUNT = "decimal(16,0)"


def count_edges(docs: DataFrame, least: int, longest: int = 3) -> DataFrame:
    """``lang, words, n``: runs of ``longest`` words, and shorter ones where no phrase goes on.

    A to Z count as lower case, ``.,;:!?`` and line breaks part pieces, spaces
    and tabs part words. A run stops before a pair of words found fewer than
    ``least`` times. A null ``lang`` is ``und``; a null text has no words.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").where("text is not null")
    pairs = texts.mapInArrow(partial(_pairs, most=HELD_PAIRS), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    marks = mark_hashes(pairs.where(F.col("n") >= least), PAIR_BITS)
    found = texts.mapInArrow(partial(_edges, longest=longest, most=HELD, marks=marks), "lang string, words string, n long")
    return found.groupBy("lang", "words").agg(F.sum("n").alias("n"))


def _split(batch: pa.RecordBatch) -> Iterator[tuple[list[str], bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts: their languages, plain bytes, each word's start and end, each text's first word,
    whether the word after is of the same piece, and a hash of the two in their language.
    """
    for begin, end in slices(batch["text"]):
        offsets, data = text_buffers(batch["text"].slice(begin, end - begin))
        plain = data[offsets[0] : offsets[-1]].tobytes().translate(_PLAIN)
        offsets = offsets - offsets[0]
        texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(plain))
        starts, ends, first, hashes = word_spans(texts)
        langs = batch["lang"].slice(begin, end - begin).to_pylist()
        breaks = np.flatnonzero(np.frombuffer(plain, np.uint8) == 10)
        together = np.zeros(len(starts), bool)
        together[:-1] = np.searchsorted(breaks, ends[:-1]) == np.searchsorted(breaks, starts[1:])
        together[first[1:][first[1:] > 0] - 1] = False
        seeds = np.array([crc32(lang.encode()) for lang in langs], np.uint64)
        pairs = np.repeat(seeds, np.diff(first)) + hashes * np.uint64(0xD6E8FEB86659FD93)
        pairs[:-1] ^= hashes[1:]
        yield langs, plain, starts, ends, first, together, mix(pairs)


def _pairs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = [np.zeros(0, np.uint64)]

    def counted() -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(held), return_counts=True)
        del held[1:]
        return pa.record_batch({"pair": found.view(np.int64), "n": counts.astype(np.int64)})

    for batch in batches:
        for *_, together, pairs in _split(batch):
            held.append(pairs[together])
            if sum(map(len, held)) >= most:
                yield counted()
    yield counted()


def _edges(batches: Iterator[pa.RecordBatch], longest: int, most: int, marks: Broadcast) -> Iterator[pa.RecordBatch]:
    held: dict[str, Counter] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, edges in held.items():
            columns = [[lang] * len(edges), list(edges), list(edges.values())]
            yield pa.record_batch([pa.array(*x) for x in zip(columns, (pa.string(), pa.string(), pa.int64()))], names=["lang", "words", "n"])
        held.clear()

    for batch in batches:
        for langs, plain, starts, ends, first, together, pairs in _split(batch):
            onward = together & is_marked(marks.value, pairs)
            odd = np.zeros(len(starts), bool)
            odd[:-1] = (starts[1:] - ends[:-1] != 1) | (np.frombuffer(plain, np.uint8)[ends[:-1]] != 32)
            last, spaced, goes_on = np.arange(len(starts)), np.zeros(len(starts), bool), onward.copy()
            for step in range(1, longest):
                spaced |= goes_on & odd[last]
                last += goes_on
                goes_on &= onward[last]
            runs = [plain[a:b] for a, b in zip(starts.tolist(), ends[last].tolist())]
            for at in np.flatnonzero(spaced).tolist():
                runs[at] = b" ".join(runs[at].split())
            for lang, a, b in zip(langs, first[:-1].tolist(), first[1:].tolist()):
                held.setdefault(lang, Counter()).update(runs[a:b])
            if sum(map(len, held.values())) >= most:
                yield from counted()
    yield from counted()


def _first(count: int) -> Column:
    return F.substring_index("words", " ", count)


def _size() -> Column:
    return F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1


def derive_counts(edges: DataFrame, least: int, longest: int = 3) -> DataFrame:
    """``lang, words, n`` of every single word, and of longer runs found at least ``least`` times.

    A run's count is what flows out of it along longer runs, plus the edges
    that end with it. Each step sums the counts of one length.
    """
    counts = edges
    for size in range(longest - 1, 0, -1):
        onward = F.struct(_first(size).alias("words"), "n")
        itself = F.when((_size() > size) & (F.col("n") >= least), F.struct("words", "n"))
        # Runs longer than the next length by two or more were passed on a step before.
        onward = F.when(_size() <= size + 1, onward)
        counts = counts.select("lang", F.inline(F.array_compact(F.array(onward, itself)))).groupBy("lang", "words").agg(F.sum("n").alias("n"))
    return counts


def mine_collocations(docs: DataFrame, least: int = 10, top: int = 2000, longest: int = 3, percent: int = 50) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of 2 to ``longest`` words.

    ``a`` counts the phrase (``least`` or more), ``l`` and ``r`` the two parts of
    its weakest cut, ``n`` the language's words; the score is a million times
    ``a * a / (l * r)``, rounded down. A phrase is left out if a longer one
    holds it and has at least ``percent`` of its count. Ties go to the larger
    ``a``, then to the phrase that sorts first by its bytes.
    """
    words = materialize(derive_counts(count_edges(docs, least, longest), least, longest))
    totals = words.where(~F.contains("words", F.lit(" "))).groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = words.where(F.col("n") >= least)
    phrases = frequent.where(F.contains("words", F.lit(" ")))
    scored = _weakest_cuts(phrases, frequent)
    kept = _compact_paths(scored, phrases, percent)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def _weakest_cuts(phrases: DataFrame, frequent: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` by the cut with the lowest score, the leftmost of equals."""
    parts = F.split("words", " ")
    cuts = phrases.select(
        "lang", F.col("words").alias("phrase"), F.col("n").alias("a"), parts.alias("parts"),
        F.explode(F.sequence(F.lit(1), F.size(parts) - 1)).alias("k"),
    ).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("parts", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("parts", F.col("k") + 1, F.size("parts")), " ").alias("right"),
    )
    left = frequent.select("lang", F.col("words").alias("left"), F.col("n").alias("l"))
    right = frequent.select("lang", F.col("words").alias("right"), F.col("n").alias("r"))
    weighed = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    a, l, r = (F.col(c).cast(_COUNT) for c in "alr")
    weighed = weighed.withColumn("above", a * a * F.lit(1_000_000)).withColumn("below", l * r)
    score = F.expr("above div below").alias("score")
    weakest = F.min(F.struct(score, "k", "l", "r")).alias("cut")
    return weighed.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _compact_paths(scored: DataFrame, phrases: DataFrame, percent: int) -> DataFrame:
    """Leaves out phrases most of whose flow runs on inside one longer phrase."""
    parts = F.split("words", " ")
    size = F.size("parts")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda length: F.transform(
                F.sequence(F.lit(1), size - length + 1), lambda start: F.array_join(F.slice("parts", start, length), " ")
            ),
        )
    )
    longer = phrases.select("lang", "n", parts.alias("parts")).where(size > 2)
    held = longer.select("lang", "n", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    joined = scored.join(held, ["lang", "phrase"], "left")
    return joined.where(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))).drop("longer")


def collocation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest phrases of two or three words in each language of the corpus."""
    return mine_collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
