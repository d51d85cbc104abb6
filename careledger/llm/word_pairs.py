"""A Kneser-Ney model of word pairs, counted in trusted text and joined to the documents.

Common words get a number, and pairs of them are counted over all trusted
documents. A pair that only one document holds says nothing about others, and
would favour that document, so its share goes to the single words. For the same reason
a trusted document is scored as if it had not been counted: all costs and gains
come twice, for other documents and for trusted ones. The most frequent pairs
meet the documents in their own tasks; all others are joined to the documents'
pairs shard by shard, so that only one shard is shuffled at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.llm.marks import is_marked, mark_hashes
from careledger.llm.words import mix, slices, text_buffers, word_spans
from careledger.operators.materialize import materialize

WORD_BITS = 18
#: So many of the commonest words have numbers; all others are spelled out.
VOCABULARY = 1 << WORD_BITS
#: So many of the most frequent pairs are sent to every task; all others are joined.
FREQUENT = 1 << 18
SHARDS = 2


@dataclass(frozen=True)
class WordModel:
    """Costs (``-log p``) by a word's place among the sorted hashes of known words.

    ``single`` has a second row for trusted documents, to which words that only ``few`` hold are unknown.
    """

    words: Places
    few: np.ndarray
    single: np.ndarray
    backoff: np.ndarray
    unknown: float
    discounts: np.ndarray
    totals: np.ndarray


@dataclass(frozen=True)
class PairGains:
    """What known pairs save over their single words: the frequent ones, and the joined rest with its map of bits."""

    pairs: Places
    gains: np.ndarray
    marks: Broadcast
    table: DataFrame


def discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, by how many counts are 1 to 4."""
    n1, n2, n3, n4 = (max(int(n), 1) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    taken = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    return np.clip(taken, [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.9])


def plain_words(texts: pa.Array, spans: tuple[np.ndarray, ...] | None = None) -> tuple[np.ndarray, ...]:
    """``word_spans``, which words may be known (no capitals but the first letter), and which repeat the one before."""
    starts, ends, first, hashes = spans or word_spans(texts)
    offsets, data = text_buffers(texts)
    data = data[offsets[0] : offsets[-1]]
    capitals = np.concatenate(([0], np.cumsum((data >= 65) & (data <= 90), dtype=np.int32)))
    plain = capitals[ends] == capitals[np.minimum(starts + 1, len(data))]
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[first[first < len(again)]] = False
    return starts, ends, first, hashes, plain & ~again, again


class Places:
    """Finds hashes in a sorted array by their leading bits, which is faster than a binary search."""

    BITS = 18

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.append(hashes, np.uint64(2**64 - 1))
        begins = np.arange(1 << self.BITS, dtype=np.uint64) << np.uint64(64 - self.BITS)
        self.begins = np.searchsorted(hashes, begins).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's place, or -1."""
        at = self.begins[hashes >> np.uint64(64 - self.BITS)].astype(np.int64)
        late = np.flatnonzero(self.hashes[at] < hashes)
        while len(late):
            at[late] += 1
            late = late[self.hashes[at[late]] < hashes[late]]
        return np.where((self.hashes[at] == hashes) & (at < len(self.hashes) - 1), at, -1)


def number_words(words: Places, hashes: np.ndarray, plain: np.ndarray) -> np.ndarray:
    """Each word's place among the known ones, or -1."""
    return np.where(plain, words.find(hashes), -1)


def find_pairs(first: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbouring known words, each as one number, and the text each is in."""
    texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero((numbers[:-1] >= 0) & (numbers[1:] >= 0) & (texts[1:] == texts[:-1]))
    return numbers[at] << WORD_BITS | numbers[at + 1], texts[at]


def _tally(keys: np.ndarray, texts: np.ndarray) -> pa.RecordBatch:
    """How often each key was found, and in how many texts."""
    order = np.lexsort((texts, keys))
    keys, texts = keys[order], texts[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    other = new.copy()
    other[1:] |= texts[1:] != texts[:-1]
    at = np.flatnonzero(new)
    docs = np.add.reduceat(other.astype(np.int64), at) if len(at) else at
    return pa.record_batch({"key": keys[at].view(np.int64), "found": np.diff(np.append(at, len(keys))), "docs": docs})


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slices(batch["text"]):
            _, _, first, hashes, plain, _ = plain_words(batch["text"].slice(start, end - start))
            texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
            yield _tally(hashes[plain], texts[plain])


def _count_pairs(batches: Iterator[pa.RecordBatch], words: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slices(batch["text"]):
            _, _, first, hashes, plain, _ = plain_words(batch["text"].slice(start, end - start))
            yield _tally(*find_pairs(first, number_words(words.value, hashes, plain)))


def _sum_tallies(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("key").agg(F.sum("found").alias("found"), F.sum("docs").alias("docs"))


def learn_pairs(texts: DataFrame) -> tuple[Broadcast, PairGains]:
    """The model of the trusted ``texts`` (a column ``text``): single words, and what pairs save over them."""
    context = texts.sparkSession.sparkContext
    tally = "key long, found long, docs long"
    # Small results are materialised too, which lets Spark drop the counts shuffled for them.
    common = _sum_tallies(texts.mapInArrow(_count_words, tally)).where("docs > 1")
    common = materialize(common.orderBy(F.desc("found"), "key").limit(VOCABULARY).select("key", "docs")).toArrow()
    words = common["key"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, few = Places(words[order]), common["docs"].to_numpy()[order] == 2
    counts = _sum_tallies(texts.mapInArrow(partial(_count_pairs, words=context.broadcast(words)), tally))
    shared = F.col("docs") > 1
    sides = counts.select(
        F.explode(F.array(F.shiftright("key", WORD_BITS), -1 - F.col("key").bitwiseAND(F.lit(VOCABULARY - 1)))).alias("word"), "found", "docs"
    )
    sums = materialize(sides.groupBy("word").agg(
        F.sum("found").alias("found"),
        F.count("*").alias("pairs"),
        F.coalesce(F.sum(F.when(shared, F.col("found"))), F.lit(0)).alias("kept"),
        *[F.count_if(F.col("found") == k).alias(f"n{k}") for k in range(1, 5)],
        *[F.count_if(shared & (F.least("found", F.lit(3)) == k)).alias(f"kept{k}") for k in range(1, 4)],
    )).toArrow()
    model = word_model(words, few, {name: sums[name].to_numpy() for name in sums.column_names})
    sent = context.broadcast(model)
    table = materialize(counts.where(shared).mapInArrow(partial(_gains, model=sent), "pair long, found long, gain float, own_gain float"))
    top = table.orderBy(F.desc("found"), "pair").limit(FREQUENT).toArrow()
    found = top["pair"].to_numpy().view(np.uint64)
    order = np.argsort(found)
    marks = mark_hashes(table.select("pair"))
    gains = np.stack([top[name].to_numpy()[order] for name in ("gain", "own_gain")])
    return sent, PairGains(Places(found[order]), gains, marks, table.select("pair", "gain", "own_gain"))


def word_model(words: Places, few: np.ndarray, sums: dict[str, np.ndarray]) -> WordModel:
    """Costs of single words from sums over the pairs they begin (``word`` 0 and up) and end (-1 and down)."""
    begins = sums["word"] >= 0
    at = sums["word"][begins]
    taken = discounts(*[sums[f"n{k}"][begins].sum() for k in range(1, 5)])
    totals, backoff = np.ones(len(few)), np.zeros(len(few))
    totals[at] = sums["found"][begins]
    off = sum(taken[k] * sums[f"kept{k}"][begins] for k in range(1, 4))
    # All that known pairs leave goes to the single words.
    spare = (sums["found"][begins] - sums["kept"][begins] + off) / totals[at]
    backoff[at] = -np.log(spare)
    before = np.ones(len(few))
    before[-1 - sums["word"][~begins]] = sums["pairs"][~begins]
    every = max(before.sum(), 1)
    unknown = -np.log(max(len(few), 1) / 2 / every)
    single = -np.log(np.stack([before - 0.5, np.maximum(before - 1, 1) - 0.5]) / every)
    return WordModel(words, few, single.astype(np.float32), backoff.astype(np.float32), unknown, taken, totals)


def _gains(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    m = model.value
    for batch in batches:
        pairs, found = batch["key"].to_numpy(), batch["found"].to_numpy()
        left, right = pairs >> WORD_BITS, pairs & (VOCABULARY - 1)
        gains = []
        for own in (0, 1):
            rest = np.maximum(found - own, 1)
            cost = -np.log((rest - m.discounts[np.minimum(rest, 3)]) / m.totals[left])
            gains.append((m.backoff[left] + m.single[own, right] - cost).astype(np.float32))
        gains[1][batch["docs"].to_numpy() == 2] = 0
        yield pa.record_batch({"pair": hash_pairs(pairs).view(np.int64), "found": found, "gain": gains[0], "own_gain": gains[1]})


def hash_pairs(pairs: np.ndarray) -> np.ndarray:
    """The pairs' numbers, scrambled one to one so that they spread evenly."""
    return mix(pairs.astype(np.uint64))


def frequent_gains(pairs: np.ndarray, own: np.ndarray, known: Places, gains: np.ndarray) -> np.ndarray:
    """What each pair saves if it is a frequent one, else 0; ``own`` is 1 for those in trusted documents."""
    at = known.find(hash_pairs(pairs))
    out = np.zeros(len(pairs))
    hit = at >= 0
    out[hit] = gains[own[hit], at[hit]]
    return out


def _rare_pairs(batches: Iterator[pa.RecordBatch], model: Broadcast, frequent: Broadcast, marks: Broadcast, shard: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, good = batch["row"].to_numpy(), batch["good"].to_numpy(zero_copy_only=False).astype(int)
        for start, end in slices(batch["text"]):
            _, _, first, hashes, plain, _ = plain_words(batch["text"].slice(start, end - start))
            pairs, texts = find_pairs(first, number_words(model.value.words, hashes, plain))
            pairs = hash_pairs(pairs)
            rare = pairs % np.uint64(SHARDS) == shard
            rare[rare] = is_marked(marks.value, pairs[rare])
            rare[rare] = frequent.value[0].find(pairs[rare]) < 0
            texts = texts[rare] + start
            yield pa.record_batch({"row": rows[texts], "pair": pairs[rare].view(np.int64), "good": good[texts] == 1})


def rare_pair_gains(rows: DataFrame, model: Broadcast, frequent: Broadcast, known: PairGains) -> DataFrame:
    """``row, gain``: what all pairs but the frequent ones save in each ``row`` of ``row, good, text``, in up to ``SHARDS`` parts."""
    parts = []
    for shard in range(SHARDS):
        find = partial(_rare_pairs, model=model, frequent=frequent, marks=known.marks, shard=shard)
        found = rows.mapInArrow(find, "row long, pair long, good boolean")
        joined = found.join(known.table.where(F.pmod("pair", F.lit(SHARDS)) == shard), "pair")
        parts.append(materialize(joined.groupBy("row").agg(F.sum(F.when(F.col("good"), F.col("own_gain")).otherwise(F.col("gain"))).alias("gain"))))
    return reduce(DataFrame.union, parts)
