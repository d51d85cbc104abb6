"""A quality classifier: perplexity under a Kneser-Ney model of trusted text.

Common words are predicted from the word before, by counts of word pairs over
all trusted documents (see ``word_pairs``). All else is spelled out: a second
model predicts each byte's symbol (64 kinds: letters, signs, parts of other
letters) from the three before it, with interpolated modified Kneser-Ney
smoothing. A word that repeats the one before counts as a single rare symbol.
Documents above a quantile of the trusted ones' perplexity go, quantiles taken
language by language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm.word_pairs import (
    WORD_BITS, discounts, find_pairs, frequent_gains, learn_pairs, number_words, plain_words, rare_pair_gains,
)
from careledger.llm.words import slices, text_buffers, word_spans
from careledger.operators.materialize import materialize

ORDER = 4
KINDS = 64
START, REPEAT = 0, 62
#: Share of trusted documents of a language that stay under its threshold.
QUANTILE = 0.998
#: Slack over the quantile, which a few trusted documents may put too low.
SLACK = 1.1
#: Up to so many trusted ids are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


@lru_cache(maxsize=1)
def symbols() -> np.ndarray:
    """The symbol of each byte: 1 space, 2 other white space, 3-28 a-z, 29 A-Z, 30 0-9, then signs and UTF-8 parts."""
    table = np.full(256, 43, np.uint8)
    table[32], table[9:14] = 1, 2
    table[97:123], table[65:91], table[48:58] = np.arange(3, 29), 29, 30
    for number, sign in enumerate(b".,'-!?|*$%&#"):
        table[sign] = 31 + number
    table[0xC2:0xC4], table[0xC4:] = 44, 45
    table[0x80:0xC0] = 46 + np.arange(64) % 16
    return table


def classify_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id, lang, perplexity, max_perplexity, kept`` for every row of ``docs``.

    ``trusted`` holds the ``doc_id`` of trusted documents. A null or empty text
    has perplexity 1 and stays. A language without trusted documents takes the
    quantile of all of them; without any, everything stays.
    """
    ids = trusted.select(F.col("doc_id").alias("trusted_id")).distinct()
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    rows = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text")
    good = rows.join(ids, F.col("doc_id") == F.col("trusted_id"), "left_semi")
    counts = good.select("text").mapInArrow(_ngrams, "ngram int, found long").groupBy("ngram").agg(F.sum("found").alias("found"))
    table = docs.sparkSession.sparkContext.broadcast(kneser_ney(counts.toArrow()))
    model, pairs = learn_pairs(good.select("text"))
    frequent = docs.sparkSession.sparkContext.broadcast((pairs.pairs, pairs.gains))
    numbered = rows.withColumn("row", F.xxhash64("doc_id", "lang", "text"))
    marked = numbered.join(ids, F.col("doc_id") == F.col("trusted_id"), "left").withColumn("good", F.col("trusted_id").isNotNull())
    costs = materialize(
        marked.select("row", "doc_id", "lang", "good", "text").mapInArrow(
            partial(_costs, table=table, model=model, frequent=frequent),
            "row long, doc_id long, lang string, good boolean, cost double, symbols long",
        )
    )
    rare = rare_pair_gains(marked.select("row", "good", "text"), model, frequent, pairs).withColumn("copies", F.lit(0))
    # Equal rows share a number, so each gets its part of what they save together.
    saved = rare.union(costs.select("row", F.lit(0.0), F.lit(1))).groupBy(F.col("row").alias("saved_row")).agg(
        (F.sum("gain") / F.sum("copies")).alias("saved")
    )
    scored = materialize(
        costs.join(saved, F.col("row") == F.col("saved_row")).select(
            "doc_id", "lang", "good", F.exp((F.col("cost") - F.col("saved")) / F.greatest("symbols", F.lit(1))).alias("perplexity")
        )
    )
    quantile = F.percentile_approx("perplexity", F.lit(QUANTILE), F.lit(10_000)) * SLACK
    every = scored.where("good").agg(quantile).first()[0]
    limits = scored.where("good").groupBy(F.col("lang").alias("known")).agg(quantile.alias("limit"))
    limited = scored.join(limits, F.col("lang").eqNullSafe(F.col("known")), "left")
    limit = F.coalesce("limit", F.lit(every), F.lit(float("inf")))
    return limited.select("doc_id", "lang", "perplexity", limit.alias("max_perplexity"), (F.col("perplexity") <= limit).alias("kept"))


def _codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every symbol with the three before it as one number, and the texts' places among them."""
    codes, places = _spell(texts, word_spans(texts))
    offsets, _ = text_buffers(texts)
    return codes, places[offsets - offsets[0]]


def _spell(texts: pa.Array, spans: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Every symbol with the three before it as one number, and the place of every byte among them."""
    offsets, data = text_buffers(texts)
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    line = symbols()[data]
    starts, ends, first, hashes = spans
    again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    again = again[~np.isin(again, first)]
    # All but the first byte of a repeated word go.
    change = np.zeros(len(line) + 2, np.int8)
    change[starts[again] + 1] += 1
    change[ends[again]] -= 1
    kept = np.cumsum(change[:-2], dtype=np.int8) == 0
    line[starts[again]] = REPEAT
    every = np.concatenate(([0], np.cumsum(kept)))
    places = every[offsets]
    line = line[kept].astype(np.int32)
    codes = line.copy()
    # To what follows it, a repeat is a letter like any other: one repeat makes no other likelier.
    seen = np.where(line == REPEAT, symbols()[ord("e")], line)
    for back in range(1, ORDER):
        before = np.zeros_like(line)
        before[back:] = seen[:-back]
        for near in range(back):  # nothing is seen across the start of a text
            at = places[:-1] + near
            before[at[at < places[1:]]] = START
        codes |= before << (6 * back)
    return codes, every


def _ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(KINDS**ORDER, np.int32)
    for batch in batches:
        for start, end in slices(batch["text"]):
            codes, found = np.unique(_codes(batch["text"].slice(start, end - start))[0], return_counts=True)
            counts[codes] += found.astype(np.int32)
    seen = np.flatnonzero(counts)
    yield pa.record_batch({"ngram": seen.astype(np.int32), "found": counts[seen].astype(np.int64)})


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more."""
    return discounts(*[(counts == k).sum() for k in (1, 2, 3, 4)])


def _interpolate(counts: np.ndarray, lower: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Probabilities from counts by context (rows) and those of the shorter contexts."""
    total = counts.sum(1, keepdims=True)
    off = taken[np.minimum(counts, 3).astype(np.int64)]
    spare = np.where(total > 0, off.sum(1, keepdims=True) / np.maximum(total, 1), 1)
    return (counts - off) / np.maximum(total, 1) + spare * lower


def kneser_ney(counts: pa.Table) -> np.ndarray:
    """``-log p`` of each symbol after each context, for all ``KINDS ** ORDER`` of them."""
    ngrams, found = counts["ngram"].to_numpy(), counts["found"].to_numpy()
    orders = [(ngrams, found)]
    for length in range(ORDER - 1, 0, -1):
        # Shorter runs count the different symbols seen before them.
        orders.append(np.unique(orders[-1][0] % KINDS**length, return_counts=True))
    p = np.full((1, KINDS), 1 / KINDS)
    for length, (codes, n) in zip(range(1, ORDER), orders[:0:-1]):
        table = np.bincount(codes, n, minlength=KINDS**length).reshape(-1, KINDS)
        p = _interpolate(table, np.tile(p, (len(table) // len(p), 1)), _discounts(n)).reshape(-1, KINDS)
    out = np.empty(KINDS**ORDER, np.float16)
    taken, part = _discounts(found), KINDS ** (ORDER - 1)
    for first in range(KINDS):  # the full table in parts, by the first symbol
        own = ngrams // part == first
        table = np.bincount(ngrams[own] % part, found[own], minlength=part).reshape(-1, KINDS)
        out[first * part : (first + 1) * part] = -np.log(_interpolate(table, p, taken)).ravel()
    return out


def _costs(batches: Iterator[pa.RecordBatch], table: Broadcast, model: Broadcast, frequent: Broadcast) -> Iterator[pa.RecordBatch]:
    """``-log p`` of each text without what its rarer pairs save, and its number of symbols."""
    words = model.value
    for batch in batches:
        good = batch["good"].to_numpy(zero_copy_only=False).astype(int)
        costs, symbols_found = [np.zeros(0)], [np.zeros(0, np.int64)]
        for start, end in slices(batch["text"]):
            texts = batch["text"].slice(start, end - start)
            spans = word_spans(texts)
            codes, places = _spell(texts, spans)
            offsets, _ = text_buffers(texts)
            offsets = offsets - offsets[0]
            spelled = np.concatenate(([0], np.cumsum(table.value[codes], dtype=np.float64)))[places]
            starts, ends, first, hashes, plain, again = plain_words(texts, spans)
            numbers = number_words(words.words, hashes, plain)
            own = np.repeat(good[start:end], np.diff(first))
            if len(words.few):
                numbers[words.few[numbers] & (own == 1)] = -1
            known = numbers >= 0
            # A known word costs what the model of words says, in place of its spelling.
            change = np.where(again, 0, words.unknown)
            change[known] = words.single[own[known], numbers[known]] - (spelled[ends] - spelled[starts])[known]
            pairs, within = find_pairs(first, numbers)
            change = np.concatenate(([0], np.cumsum(change)))
            cost = spelled[offsets[1:]] - spelled[offsets[:-1]] + change[first[1:]] - change[first[:-1]]
            if len(pairs):
                after = words.backoff[pairs >> WORD_BITS] - frequent_gains(pairs, good[start:end][within], *frequent.value)
                cost += np.bincount(within, after, minlength=len(texts))
            costs.append(cost)
            symbols_found.append(np.diff(places[offsets]))
        yield pa.record_batch(
            [*(batch[name] for name in ("row", "doc_id", "lang", "good")), pa.array(np.concatenate(costs)), pa.array(np.concatenate(symbols_found))],
            names=["row", "doc_id", "lang", "good", "cost", "symbols"],
        )


def perplexity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's perplexity under trusted text and whether it passes its language's threshold."""
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1").select("doc_id")
    return classify_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), trusted)
