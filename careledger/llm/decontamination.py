"""Benchmark items found inside documents by size-partitioned MinHash.

Items are grouped by their number of five-word shingles. For each group a
document is cut into overlapping windows about as long as the group's items,
so that an item and the window around it resemble each other however long the
document is. A window and an item that agree on any of ``HASHES`` minimum hashes
are a candidate, and the exact share of the item's shingles in the document
decides.

An item at the threshold shares a fifth of the union with its window, so one
in a million such occurrences has no equal minimum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm.words import Words, hash_shingles, hash_words, slices

SHINGLE_WORDS = 5
HASHES = 64
#: Items held by a task at once; more are searched for in several passes.
ITEMS_PER_PASS = 50_000
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@dataclass(frozen=True)
class SizeGroup:
    """Items of ``span / 2`` to ``span - 1`` shingles and their minimum hashes."""

    span: int
    #: For each hash function: the minima in order, their items, and a map of their leading bits.
    minima: list[np.ndarray]
    items: list[np.ndarray]
    marks: np.ndarray
    shift: int


@dataclass(frozen=True)
class Items:
    ids: list[int]
    shingles: list[np.ndarray]
    groups: list[SizeGroup]
    min_containment: float


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, min_containment: float = 0.8) -> DataFrame:
    """``doc_id, item_id, containment`` where a document holds enough of an item's five-word shingles.

    Nulls count as empty texts. Items under five words hold no shingle and are
    not looked for. A repeated document gives repeated rows; a repeated item one.
    """
    found = [
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            partial(_pairs, items=items), "doc_id long, item_id long, containment double"
        )
        for items in _item_passes(benchmark, min_containment)
    ]
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_containment: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    for items in _item_passes(benchmark, min_containment):
        docs = docs.mapInArrow(partial(_clean_rows, items=items), docs.schema)
    return docs


def _item_passes(benchmark: DataFrame, min_containment: float) -> Iterator[Items]:
    wanted = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    passes = max(1, -(-wanted.count() // ITEMS_PER_PASS))
    for number in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        yield prepare_items(part["item_id"].to_pylist(), part["text"], min_containment)


def prepare_items(ids: list[int], texts: pa.Array, min_containment: float) -> Items:
    """Shingles and minimum hashes of items, grouped by size."""
    found = hash_shingles(hash_words(texts), SHINGLE_WORDS)
    shingles = [np.unique(found.hashes[a:b]) for a, b in zip(found.first[:-1], found.first[1:])]
    sizes = np.array([len(x) for x in shingles], np.int64)
    groups = []
    for power in range(1, int(sizes.max(initial=0)).bit_length() + 1):
        own = np.flatnonzero((sizes >= 1 << (power - 1)) & (sizes < 1 << power))
        if not len(own):
            continue
        shift = 64 - max(16, min(24, int(len(own) * 256).bit_length()))
        marks = np.zeros((HASHES, 1 << (64 - shift)), bool)
        minima, items = [], []
        for h, factor in enumerate(_FACTORS):
            least = np.array([(shingles[i] * factor).min() for i in own], np.uint64)
            order = np.argsort(least)
            minima.append(least[order])
            items.append(own[order])
            marks[h, least >> np.uint64(shift)] = True
        groups.append(SizeGroup(1 << power, minima, items, marks, shift))
    return Items(ids, shingles, groups, min_containment)


def _matches(texts: pa.Array, items: Items) -> Iterator[tuple[int, int, float]]:
    """``row, item, containment`` of every item found in the texts."""
    if not items.groups:
        return
    for start, end in slices(texts):
        found = hash_shingles(hash_words(texts.slice(start, end - start)), SHINGLE_WORDS)
        last, own = -1, None
        for row, item in sorted(_candidates(found, items)):
            if row != last:
                last, own = row, np.sort(found.hashes[found.first[row] : found.first[row + 1]])
            wanted = items.shingles[item]
            at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            share = float(np.mean(own[at] == wanted))
            if share >= items.min_containment:
                yield start + row, item, share


def _blocks(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of blocks of ``length`` within each text, and the first block of each text."""
    counts = -(-np.diff(first) // length)
    owners = np.concatenate(([0], np.cumsum(counts)))
    steps = np.arange(owners[-1]) - np.repeat(owners[:-1], counts)
    return np.repeat(first[:-1], counts) + steps * length, owners


def _candidates(found: Words, items: Items) -> set[tuple[int, int]]:
    """Texts and items that agree on a minimum hash of a window."""
    if not len(found.hashes):
        return set()
    pairs: set[tuple[int, int]] = set()
    # Longer blocks are made of the shortest ones.
    length = items.groups[0].span
    starts, first = _blocks(found.first, length)
    levels = []
    for group in items.groups:
        begins, owners = _blocks(first, group.span // length)
        row = np.repeat(np.arange(len(found)), np.diff(owners))
        # Two neighbouring blocks make a window; a text's last block is also alone.
        joined = np.append(row[1:] == row[:-1], False)
        levels.append((group, begins, row, joined))
    for h, factor in enumerate(_FACTORS):
        short = np.minimum.reduceat(found.hashes * factor, starts)
        for group, begins, row, joined in levels:
            least = short if group.span == length else np.minimum.reduceat(short, begins)
            after = np.append(least[1:], least[-1:])
            window = np.where(joined, np.minimum(least, after), least)
            hits = np.flatnonzero(group.marks[h][window >> np.uint64(group.shift)])
            if not len(hits):
                continue
            low = np.searchsorted(group.minima[h], window[hits], "left")
            high = np.searchsorted(group.minima[h], window[hits], "right")
            for at, a, b in zip(row[hits[high > low]].tolist(), low[high > low].tolist(), high[high > low].tolist()):
                pairs.update((at, item) for item in group.items[h][a:b].tolist())
    return pairs


def _pairs(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(_matches(batch["text"], items))
        yield pa.record_batch(
            [
                batch["doc_id"].take(pa.array([row for row, _, _ in found], pa.int64())),
                pa.array([items.ids[item] for _, item, _ in found], pa.int64()),
                pa.array([share for _, _, share in found], pa.float64()),
            ],
            names=["doc_id", "item_id", "containment"],
        )


def _clean_rows(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        clean = np.ones(len(batch), bool)
        clean[[row for row, _, _ in _matches(batch.column(batch.schema.get_field_index("text")), items)]] = False
        yield batch.filter(pa.array(clean))


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it that was found."""
    return find_benchmark_items(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold none of the benchmark's items."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
