"""Token ids of a corpus in compact files, in order of document id.

A row of the Parquet files is a segment: whole documents, their lengths, and
their ids in blocks of ``BLOCK``. A block holds each id less the block's
minimum, packed at a width that fits most of them; the others are patched from
a list of exceptions. ``block_starts`` tells where in the segment's bytes each
block begins, so one can be read without the rest.

A block is: minimum (4 bytes), number of ids (2), width in bits (1), number of
exceptions (2), packed ids, exceptions' places (2 each) and values (4 each),
all little-endian.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careledger.llm.bpe import load_tokenizer

BLOCK = 4096
#: Ids of a segment, unless one document has more.
SEGMENT = 1 << 17
#: Share of a block's ids that its width must fit.
FITTING = 0.98
#: Words that a worker remembers.
REMEMBERED = 500_000
_HEAD = struct.Struct("<IHBH")


def pack_block(ids: np.ndarray) -> bytes:
    """One to ``BLOCK`` ids under 2**32 as a block."""
    least = int(ids.min())
    rest = (ids - np.uint32(least)).astype("<u4")
    at = min(int(len(rest) * FITTING), len(rest) - 1)
    width = int(np.partition(rest, at)[at]).bit_length()
    places = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    values = rest[places]
    rest[places] = 0
    narrow = rest.astype("<u2") if width <= 16 else rest
    bits = np.unpackbits(narrow.view(np.uint8), bitorder="little").reshape(len(rest), -1)[:, :width]
    head = _HEAD.pack(least, len(ids), width, len(places))
    return head + np.packbits(bits, bitorder="little").tobytes() + places.astype("<u2").tobytes() + values.tobytes()


def unpack_block(data: memoryview, start: int) -> np.ndarray:
    """The ids of the block that begins at ``start``."""
    least, count, width, exceptions = _HEAD.unpack_from(data, start)
    start += _HEAD.size
    size = -(-count * width // 8)
    cell = 16 if width <= 16 else 32
    bits = np.zeros((count, cell), np.uint8)
    packed = np.frombuffer(data, np.uint8, size, start)
    bits[:, :width] = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    ids = np.packbits(bits, bitorder="little").view(f"<u{cell // 8}").astype(np.uint32)
    places = np.frombuffer(data, "<u2", exceptions, start + size)
    ids[places] = np.frombuffer(data, "<u4", exceptions, start + size + 2 * exceptions)
    return ids + np.uint32(least)


def write_token_ids(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Writes the ids of every document, each followed by ``end_id``, to the folder ``path``.

    Documents are dealt to tasks by ranges of ``doc_id`` (nulls first, repeats
    in order of their text). ``tokenizer`` is a file of the ``tokenizers``
    library that never joins text across white space. A null text is empty.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(
        partial(_segments, tokenizer=load_tokenizer(docs, tokenizer), end_id=end_id),
        "part int, first long, doc_ids array<long>, lengths array<int>, block_starts array<int>, blocks binary",
    ).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in ``path``.

    ``start`` counts the ids of all documents before it, and ``ids`` is the
    buffer of its ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)
    held = segments.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("held"))
    # One row for each task that wrote.
    before = held.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before"))
    placed = segments.join(before, "part").withColumn("first", F.col("first") + F.col("before")).drop("before", "part")
    return placed.mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids binary")


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> tuple[Callable[[list[bytes]], list[bytes]], dict[bytes, bytes]]:
    """What encodes words, and the ids of words met before; a worker process keeps both from task to task.

    Encodes words apart, but plain ASCII ones many to a call and less a final comma or full stop.

    The vocabulary marks the last token of a run of letters with ``</w>``.
    """
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    vocabulary = library.get_vocab()
    closes = np.zeros(max(vocabulary.values()) + 1, bool)
    closes[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True

    def ids(texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in library.encode_batch_fast(texts, add_special_tokens=False)]

    signs = {b"": b""} | {sign.encode(): ids([sign])[0].tobytes() for sign in ".,"}

    def encode(words: list[bytes]) -> list[bytes]:
        parts = [(word[:-1].lower(), word[-1:]) if word[-1:] in signs else (word.lower(), b"") for word in words]
        letters = list({core for core, _ in parts if core.isalpha()})
        lines = [b" ".join(letters[at : at + 50]).decode() for at in range(0, len(letters), 50)]
        found = np.concatenate([np.zeros(0, np.uint32), *ids(lines)])
        cuts = [0, *(np.flatnonzero(closes[found]) + 1).tolist()]
        known = {core: found[a:b].tobytes() for core, a, b in zip(letters, cuts[:-1], cuts[1:], strict=True)}
        others = [word for word, (core, _) in zip(words, parts) if core not in known]
        whole = dict(zip(others, ids([word.decode("utf-8", "replace") for word in others])))
        return [
            known[core] + signs[sign] if core in known else whole[word].tobytes() for word, (core, sign) in zip(words, parts)
        ]

    return encode, {}


def _segments(batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, known = word_encoder(tokenizer.value)
    end = np.uint32(end_id).tobytes()
    part = TaskContext.get().partitionId()
    first, size, doc_ids, held = 0, 0, [], []

    def segment() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(held), np.uint32)
        blocks = [pack_block(ids[at : at + BLOCK]) for at in range(0, len(ids), BLOCK)]
        starts = np.cumsum([0, *map(len, blocks[:-1])])
        row = {
            "part": pa.array([part], pa.int32()),
            "first": pa.array([first], pa.int64()),
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": pa.array([[len(x) // 4 for x in held]], pa.list_(pa.int32())),
            "block_starts": pa.array([starts], pa.list_(pa.int32())),
            "blocks": pa.array([b"".join(blocks)], pa.binary()),
        }
        return pa.record_batch(row)

    for batch in batches:
        for at in range(0, len(batch), 128):
            run = batch.slice(at, 128)
            # Bytes split at ASCII white space alone; the library sees to any other.
            split = [text.split() if text else [] for text in run["text"].cast(pa.binary()).to_pylist()]
            if len(known) > REMEMBERED:
                known.clear()
            new = [word for word in set().union(*split) if word not in known]
            known.update(zip(new, encode(new)))
            for doc_id, words in zip(run["doc_id"].to_pylist(), split):
                doc_ids.append(doc_id)
                held.append(b"".join(map(known.__getitem__, words)) + end)
                size += len(held[-1]) // 4
                if size >= SEGMENT:
                    yield segment()
                    first, size, doc_ids, held = first + size, 0, [], []
    if held:
        yield segment()


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            data = memoryview(batch["blocks"][row].as_buffer())
            ids = np.concatenate([unpack_block(data, start) for start in batch["block_starts"][row].as_py()])
            lengths = batch["lengths"][row].values.to_numpy().astype(np.int64)
            ends = np.concatenate(([0], np.cumsum(lengths)))
            buffers = [ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.record_batch(
                [
                    batch["doc_ids"][row].values,
                    pa.array(ends[:-1] + batch["first"][row].as_py()),
                    pa.array(lengths),
                    pa.array(buffers, pa.binary()),
                ],
                names=["doc_id", "start", "n_tokens", "ids"],
            )


def token_file_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the corpus as token ids and returns every document's place and checksum as read back."""
    shared = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    path = f"{shared}/token-ids-{uuid.uuid4()}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_ids(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer, path)
    return read_token_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
