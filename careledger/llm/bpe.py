"""Byte-pair encoding of whole documents: token counts, ids and back to text.

Tokenizers are files for the ``tokenizers`` library with byte-level BPE. The
split into pre-tokens and the merges follow the library exactly, with the
special tokens it finds in a text by default.

Counting: pieces are counted once per distinct pre-token of a run of documents
and summed over each document's pre-token frequencies; no ids are made.

Encoding: each distinct pre-token is cut greedily into its longest tokens. The
cut is what the merges would give if every two neighbours would stay apart
under them, which is checked for all pairs at once; only words with a pair that
would merge are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split of byte-level BPE into pre-tokens, and the same for texts of ASCII alone.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
ASCII_PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
#: Past these letters the ``regex`` module and the tokenizer may know different versions of Unicode.
OTHER_SCRIPTS = "[\u0530-\u1fff\u2070-\U0010ffff]"
#: Pre-tokens remembered at a time.
REMEMBERED = 250_000
#: Words over so many bytes are merged with a heap.
LONG_WORD = 64
#: Documents handled at a time.
RUN = 128
_NEVER = np.int64(1 << 40)


class PreTokens:
    """Splits texts as a tokenizer does; special tokens stand alone."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.special = {token["content"]: token["id"] for token in json.loads(tokenizer)["added_tokens"]}
        names = sorted(self.special, key=len, reverse=True)
        self._cut = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        self._ascii = re.compile(ASCII_PRE_TOKEN, re.ASCII).findall
        self._latin = regex.compile(PRE_TOKEN).findall
        self._other = re.compile(OTHER_SCRIPTS).search
        self._library = Tokenizer.from_str(tokenizer).pre_tokenizer

    def split(self, text: str) -> list[str]:
        if not any(name in text for name in self.special):
            return self._words(text)
        parts = self._cut.split(text)
        return [x for i, part in enumerate(parts) for x in ([part] if i % 2 else self._words(part))]

    def _words(self, text: str) -> list[str]:
        if text.isascii():
            return self._ascii(text)
        if not self._other(text):
            return self._latin(text)
        return [text[start:end] for _, (start, end) in self._library.pre_tokenize_str(text)]


@lru_cache(maxsize=1)
def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Merges:
    """The merges of a byte-level vocabulary as arrays over token ids."""

    def __init__(self, spec: dict):
        letters = byte_letters()
        vocabulary = spec["model"]["vocab"]
        size = max([*vocabulary.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.texts = [b""] * size
        for token, number in vocabulary.items():
            self.texts[number] = bytes(letters[x] for x in token)
        for token in spec["added_tokens"]:
            self.texts[token["id"]] = token["content"].encode()
        self.byte_ids = [0] * 256
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        for token, number in vocabulary.items():
            if len(token) == 1:
                self.byte_ids[letters[token]] = number
        for rank, (a, b) in enumerate(x.split(" ") if isinstance(x, str) else x for x in spec["model"]["merges"]):
            one, two, both = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.ranks[one, two] = rank, both
            self.rank[both], self.left[both], self.right[both] = rank, one, two
        keys = np.array([a << 32 | b for a, b in self.ranks], np.int64)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._key_ranks = np.array([rank for rank, _ in self.ranks.values()], np.int64)[order]
        self._propose()

    def _propose(self) -> None:
        """Tokens that the merges make of their own text: the only ones worth proposing."""
        made = np.flatnonzero(self.rank >= 0)
        whole = self.rank < 0
        whole[made] = self.stay_apart(self.left[made], self.right[made], self.rank[made])
        for token in made[np.argsort(self.rank[made])].tolist():
            whole[token] &= whole[self.left[token]] & whole[self.right[token]]
        known = set(self.byte_ids) | set(made.tolist())
        self.proposals = {self.texts[t]: t for t in np.flatnonzero(whole).tolist() if t in known}
        self.longest: dict[bytes, int] = {}
        for text in self.proposals:
            self.longest[text[:2]] = max(len(text), self.longest.get(text[:2], 1))

    def stay_apart(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge joins the end of token ``a`` to the start of token ``b``, for arrays of pairs.

        Takes both tokens apart, the last merge first. Two parts that met at the
        border would have merged if their merge comes before the one undone; of
        equal merges the leftmost comes first. ``before`` limits the first look.
        """
        a, b = a.copy(), b.copy()
        limit = np.full(len(a), _NEVER) if before is None else before.copy()
        apart, open_pairs = np.ones(len(a), bool), np.arange(len(a))
        while len(open_pairs):
            x, y = a[open_pairs], b[open_pairs]
            keys = x << 32 | y
            at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            merges = np.where(self._keys[at] == keys, self._key_ranks[at], _NEVER) < limit[open_pairs]
            apart[open_pairs[merges]] = False
            undo_a = self.rank[x] > self.rank[y]
            limit[open_pairs] = np.where(undo_a, self.rank[x], self.rank[y] + 1)
            a[open_pairs] = np.where(undo_a, self.right[x], x)
            b[open_pairs] = np.where(undo_a, y, self.left[y])
            open_pairs = open_pairs[~merges & (np.maximum(self.rank[x], self.rank[y]) >= 0)]
        return apart

    def encode(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word."""
        proposals, longest = self.proposals, self.longest
        ids: list[int] = []
        ends = np.empty(len(words), np.int64)
        for number, word in enumerate(words):
            start, size = 0, len(word)
            while start < size:
                end = min(size, start + longest.get(word[start : start + 2], 1))
                while word[start:end] not in proposals:
                    end -= 1
                ids.append(proposals[word[start:end]])
                start = end
            ends[number] = len(ids)
        flat = np.array(ids, np.int64)
        wrong = np.flatnonzero(~self.stay_apart(flat[:-1], flat[1:])) if len(flat) else flat
        word_of = np.searchsorted(ends, wrong, "right")
        failing = set(word_of[wrong + 1 < ends[word_of]].tolist())
        flat = flat.astype(np.int32)
        cut = [0, *ends.tolist()]
        return [
            np.array(self.merge(words[i]), np.int32) if i in failing else flat[cut[i] : cut[i + 1]] for i in range(len(words))
        ]

    def merge(self, word: bytes) -> list[int]:
        """The ids of a word by its merges: the earliest in the list first, from the left."""
        ids = [self.byte_ids[b] for b in word]
        if len(ids) > LONG_WORD:
            return self._merge_long(ids)
        none = (int(_NEVER), 0)
        found = [self.ranks.get(pair, none) for pair in zip(ids, ids[1:])]
        while found:
            best = min(found)
            if best is none:
                break
            at = found.index(best)
            ids[at : at + 2] = [best[1]]
            del found[at]
            if at:
                found[at - 1] = self.ranks.get((ids[at - 1], ids[at]), none)
            if at < len(found):
                found[at] = self.ranks.get((ids[at], ids[at + 1]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap of the pairs, for words of any length."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(self.ranks[pair][0], at, *pair) for at, pair in enumerate(zip(ids, ids[1:])) if pair in self.ranks]
        heapq.heapify(heap)
        while heap:
            _, at, one, two = heapq.heappop(heap)
            right = after[at]
            if ids[at] != one or right == len(ids) or ids[right] != two:
                continue
            ids[at], ids[right] = self.ranks[one, two][1], -1
            after[at] = after[right]
            if after[at] < len(ids):
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < len(ids):
                    pair = ids[left], ids[after[left]]
                    if pair in self.ranks:
                        heapq.heappush(heap, (self.ranks[pair][0], left, *pair))
        return [x for x in ids if x >= 0]


def load_tokenizer(docs: DataFrame, path: str) -> Broadcast:
    """The tokenizer file's text (a few MB), read where the job starts and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``; a null text is empty."""
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = texts.mapInArrow(
        partial(_count, tokenizer=load_tokenizer(docs, tokenizer)), "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``; a null text has no ids."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_encode, tokenizer=load_tokenizer(docs, tokenizer)), "doc_id long, ids array<int>"
    )


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids, text`` for rows of ``doc_id, ids``; bytes that are no UTF-8 become U+FFFD."""
    return encoded.select("doc_id", "ids").mapInArrow(
        partial(_decode, tokenizer=load_tokenizer(encoded, tokenizer)), "doc_id long, ids array<int>, text string"
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), RUN):
            yield batch.slice(start, RUN)


@lru_cache(maxsize=1)
def piece_counter(tokenizer: str):
    """What splits texts and counts pieces, and the counts met before; a worker process keeps them from task to task."""
    from tokenizers import Tokenizer, pre_tokenizers

    library = Tokenizer.from_str(tokenizer)
    # Pre-tokens come cut already.
    library.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return PreTokens(tokenizer).split, library, {}


def _count(batches: Iterator[pa.RecordBatch], tokenizer: Broadcast) -> Iterator[pa.RecordBatch]:
    split, library, pieces = piece_counter(tokenizer.value)
    for batch in _runs(batches):
        frequencies = [Counter(split(text)) if text else {} for text in batch["text"].to_pylist()]
        if len(pieces) > REMEMBERED:
            pieces.clear()
        new = [word for word in set().union(*frequencies) if word not in pieces]
        pieces.update(zip(new, (len(x.ids) for x in library.encode_batch_fast(new, add_special_tokens=False))))
        totals = [sum(n * pieces[word] for word, n in found.items()) for found in frequencies]
        yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(totals, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])


@lru_cache(maxsize=1)
def merging(tokenizer: str) -> tuple[PreTokens, Merges]:
    """The split and merges of a tokenizer, which a worker process keeps from task to task."""
    return PreTokens(tokenizer), Merges(json.loads(tokenizer))


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: Broadcast) -> Iterator[pa.RecordBatch]:
    pre_tokens, merges = merging(tokenizer.value)
    special = {name: np.int32(number).tobytes() for name, number in pre_tokens.special.items()}
    known: dict[str, bytes] = dict(special)
    for batch in _runs(batches):
        split = [pre_tokens.split(text) if text else [] for text in batch["text"].to_pylist()]
        if len(known) > REMEMBERED:
            known = dict(special)
        new = [word for word in set().union(*split) if word not in known]
        known.update(zip(new, (ids.tobytes() for ids in merges.encode([word.encode() for word in new]))))
        ids = [b"".join(map(known.__getitem__, words)) for words in split]
        offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in ids]))).astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(ids), np.int32))
        yield pa.record_batch([batch["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), values)], names=["doc_id", "ids"])


def _decode(batches: Iterator[pa.RecordBatch], tokenizer: Broadcast) -> Iterator[pa.RecordBatch]:
    texts = np.array(merging(tokenizer.value)[1].texts, object)
    for batch in _runs(batches):
        parts = texts[batch["ids"].flatten().to_numpy()].tolist()
        ends = np.cumsum(pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_numpy()).tolist()
        decoded = [b"".join(parts[a:b]).decode("utf-8", "replace") for a, b in zip([0, *ends], ends)]
        yield pa.record_batch([batch["doc_id"], batch["ids"], pa.array(decoded, pa.string())], names=["doc_id", "ids", "text"])


def token_count_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), byte_level_tokenizer())


def byte_level_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    decoded = decode_documents(encode_documents(docs, tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def round_trip_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    return _digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), byte_level_tokenizer())


def encode_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids, with the text they decode to."""
    return decode_documents(encode_documents(docs, byte_level_tokenizer()), byte_level_tokenizer())
