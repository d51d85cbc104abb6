"""Groups spellings of a word that differ by one letter, and picks the usual form.

Words that are one edit apart agree before the edit and after it. Each word is
filed under what is left of it without one of ``PARTS`` stretches, so that such
words meet in a tile. Tiles are dense: their words become matrices of code
points, padded to one width, and are compared row by row with one another. Two
words are near if their common beginning and common end together reach the
longer one's length less one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.operators.materialize import materialize

PARTS = 4
#: Words of a block; a tile holds one block or two.
BLOCK = 1024
#: Different words that a task holds before it passes their counts on.
HELD = 400_000
#: Code points compared at a time.
COMPARED = 1 << 22
#: One in so many runs of letters, by hash, loses a letter: slips that a corpus of typed text would have.
SLIP = 199
_LETTERS = re.compile("[a-zÀ-ÿ]+")


def count_words(docs: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """``word, n`` for words of ``shortest`` letters or more that occur ``least`` times or more.

    Words are runs of letters up to U+00FF; A to Z count as lower case. One in
    ``SLIP`` runs, by the hash of its document and letters, lacks one letter.
    """
    texts = docs.select(F.col("doc_id").cast("string"), "text").where("text is not null")
    found = texts.mapInArrow(partial(_words, shortest=shortest, most=HELD), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _words(batches: Iterator[pa.RecordBatch], shortest: int, most: int) -> Iterator[pa.RecordBatch]:
    held: Counter = Counter()

    def counted() -> pa.RecordBatch:
        batch = pa.record_batch([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])
        held.clear()
        return batch

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.large_binary())):
            prefix = crc32(f"{doc_id or ''}:".encode())
            found = Counter(_LETTERS.findall(text.as_py().lower().decode()))
            for run, n in found.items():
                if len(run) < shortest:
                    continue
                h = crc32(run.encode(), prefix)
                if h % SLIP:
                    held[run] += n
                elif len(run) > shortest:
                    at = h % len(run)
                    held[run[:at] + run[at + 1 :]] += n
            if len(held) >= most:
                yield counted()
    yield counted()


def _tiles(words: DataFrame) -> DataFrame:
    """``width, part, words`` for every tile with two words or more.

    The words of a tile are ``width`` long or one shorter and agree but for
    stretch ``part``. A group of more than ``BLOCK`` words is cut into blocks,
    and each pair of its blocks is a tile.
    """
    size = F.length("word")
    places = words.select(
        "word", "n", F.explode(F.array(size, size + 1)).alias("width"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    )
    begin = F.floor(F.col("width") * F.col("part") / PARTS).cast("int")
    end = F.floor(F.col("width") * (F.col("part") + 1) / PARTS).cast("int")
    # Counted from the end of the word, where a letter more or less makes no difference.
    rest = F.concat(F.substring("word", F.lit(1), begin), F.lit(" "), F.right("word", F.col("width") - end))
    filed = places.where(end > begin).withColumn("rest", rest)
    group = ["width", "part", "rest"]
    large = filed.groupBy(*group).agg(F.count("*").alias("held")).where(F.col("held") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("held") / BLOCK), F.lit(1)).cast("int")
    dealt = filed.join(large, group, "left").withColumn("blocks", blocks)
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = [*group, F.least("block", "other").alias("row"), F.greatest("block", "other").alias("column")]
    tiles = dealt.groupBy(*tile).agg(F.collect_list(F.struct("word", "n", "block")).alias("words"))
    return tiles.where(F.size("words") > 1).select("width", "part", (F.col("row") != F.col("column")).alias("mixed"), "words")


def _matrix(words: list[str], width: int) -> np.ndarray:
    """The code points of each word in a row, padded with zeros to one more than ``width``."""
    joined = "".join([word.ljust(width + 1, "\0") for word in words])
    return np.frombuffer(joined.encode("utf-32-le"), "<u4").reshape(len(words), width + 1)


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many code points from the first on agree in each pair of rows."""
    differ = left != right
    return np.where(differ.any(1), differ.argmax(1), differ.shape[1])


def _compare(batches: Iterator[pa.RecordBatch], compared: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths, parts, mixed = (batch[c].to_numpy(zero_copy_only=False) for c in ("width", "part", "mixed"))
        for width in np.unique(widths).tolist():
            own = np.flatnonzero(widths == width)
            tiles = batch["words"].take(pa.array(own))
            rows = tiles.flatten()
            words, counts, blocks = rows.field("word"), rows.field("n"), rows.field("block").to_numpy()
            texts = words.to_pylist()
            sizes = np.array([len(text) for text in texts])
            ends = np.cumsum(tiles.value_lengths().to_numpy())
            tile = np.searchsorted(ends, np.arange(len(texts)), "right")
            after = ends[tile] - np.arange(len(texts)) - 1
            step, start = max(compared // (width + 1), 1), 0
            pairs = np.concatenate(([0], np.cumsum(after)))
            forward, backward = _matrix(texts, width), _matrix([text[::-1] for text in texts], width)
            while start < len(texts):
                # A row is compared with all later ones of its tile.
                end = max(int(np.searchsorted(pairs, pairs[start] + step, "right")) - 1, start + 1)
                one = np.repeat(np.arange(start, end), after[start:end])
                two = one + 1 + np.arange(len(one)) - (pairs[one] - pairs[start])
                start = end
                fits = np.maximum(sizes[one], sizes[two]) == width
                fits &= ~mixed[own][tile[one]] | (blocks[one] != blocks[two])
                one, two = one[fits], two[fits]
                begin = _common(forward[one], forward[two])
                near = begin + _common(backward[one], backward[two]) >= width - 1
                # Several stretches may hold the edit; the first place where the words differ settles which counts.
                part = parts[own][tile[one]].astype(np.int64)
                near &= (width * part // PARTS <= begin) & (begin < width * (part + 1) // PARTS)
                one, two = one[near], two[near]
                both, others = pa.array(np.concatenate((one, two))), pa.array(np.concatenate((two, one)))
                yield pa.record_batch([words.take(both), words.take(others), counts.take(others)], names=["word", "near", "near_n"])


def find_near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two of the distinct ``words`` that are one edit apart, both ways round."""
    return _tiles(words).mapInArrow(partial(_compare, compared=COMPARED), "word string, near string, near_n long")


def group_spellings(words: DataFrame, factor: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``word, n``.

    ``form`` is the most frequent near word (the first by code points among
    equals) if it is at least ``factor`` times as frequent, else null. ``root``
    follows forms to the last. ``n_near`` counts the near words.
    """
    words = materialize(words)
    best = find_near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    usual = -F.col("best.less") >= factor * F.col("n")
    judged = materialize(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n"),
        )
    )
    roots = _last_forms(judged.where("form is not null").select("word", F.col("form").alias("root")))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(steps: DataFrame) -> DataFrame:
    """Follows ``word, root`` steps to their ends; each round doubles the length of a step.

    Every form is several times as frequent as its word, so chains are short.
    """
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = materialize(steps.join(further, "root", "left"))
        steps = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.where("further is not null").isEmpty():
            return steps


def spelling_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every frequent word of the corpus with its usual spelling."""
    return group_spellings(count_words(spark.read.parquet(f"{sf_dir}/documents.parquet")))
