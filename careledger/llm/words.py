"""Hashes of the words and shingles of Arrow string columns, many texts at once.

A word is a run of bytes other than space and ``\\t`` to ``\\r``; A to Z count
as lower case. Words are never made into Python strings: prefix sums over the
column's own bytes give every word a 64-bit polynomial hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class Words:
    """The words of some texts: text ``i`` owns ``hashes[first[i]:first[i + 1]]``."""

    first: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A value for each byte: 0 for white space, the same for ``A`` and ``a``."""
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values[65:91] = values[97:123]
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


_powers: dict[str, np.ndarray] = {}


def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < length:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(length, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:length], _powers["down"]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return offsets.astype(np.int64), data


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``SLICE_BYTES`` in all."""
    offsets, _ = text_buffers(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, end
        start = end


def hash_words(texts: pa.Array) -> Words:
    """The word hashes of a slice of texts."""
    _, _, first, hashes = word_spans(texts)
    return Words(first, hashes)


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in the texts' joined bytes, each text's first word, and the hashes."""
    offsets, data = text_buffers(texts)
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64)
    values = _byte_values()[data]
    inside = np.empty(len(data) + 1, bool)
    inside[-1] = False
    np.not_equal(values, 0, out=inside[:-1])
    # A word starts where the byte before is outside one, or belongs to another text.
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    closes = inside[:-1] & ~inside[1:]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    up, down = _power_table(max(len(data), SLICE_BYTES))
    values *= up[: len(data)]
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return starts, ends, np.searchsorted(starts, offsets), hashes


def hash_shingles(words: Words, size: int, *, short: bool = False) -> Words:
    """Hashes of every run of ``size`` words of each text.

    A text with fewer words has none, or with ``short`` the one run of all its words.
    """
    h, counts = words.hashes, np.diff(words.first)
    joined = np.zeros(max(len(h) - size + 1, 0), np.uint64)
    for k in range(size):
        joined = (joined ^ h[k : k + len(joined)]) * np.uint64(0xD6E8FEB86659FD93)
        joined ^= joined >> np.uint64(32)
    kept = np.maximum(counts - size + 1, 0)
    first = np.concatenate(([0], np.cumsum(kept)))
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], kept)
    out = mix(joined[at]) if len(at) else np.zeros(0, np.uint64)
    if not short:
        return Words(first, out)
    few = np.flatnonzero((counts > 0) & (counts < size))
    if not len(few):
        return Words(first, out)
    whole = np.array([_whole(h[words.first[i] : words.first[i + 1]]) for i in few], np.uint64)
    out = np.insert(out, first[few], whole)
    kept[few] = 1
    return Words(np.concatenate(([0], np.cumsum(kept))), out)


def _whole(hashes: np.ndarray) -> int:
    value = len(hashes)
    for h in hashes.tolist():
        value = ((value ^ h) * 0xFF51AFD7ED558CCD + 1) % (1 << 64)
    return value
