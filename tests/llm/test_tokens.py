"""Token counts, ids, decoded texts and token files against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from careledger.llm.bpe import count_tokens, decode_documents, encode_documents, merging, piece_counter
from careledger.llm.token_files import BLOCK, pack_block, read_token_ids, unpack_block, word_encoder, write_token_ids


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    letters = "aaeinrstth   ,.'’äßéñ012\n\t漢字👍́\x1c  ΣİSs"
    mixed = ["".join(pick.choice(letters) for _ in range(pick.randrange(1, 400))) for _ in range(60)]
    odd = [
        None, "", " ", "  a  b ", "a<|endoftext|> b<|endoftext|>", "<|startoftext|>x", "it's we'll I'M 'tis", "\r\n\r\n x",
        "a" * 5000, "".join(pick.choice("abcdeinrst") for _ in range(30_000)), "word " * 30_000, "é ́ �\x00",
    ]
    return odd + mixed


def test_counts_ids_and_round_trip(spark, documents, texts):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = documents([*enumerate(texts), (None, "no id"), (3, texts[3])])
    expected = {i: library.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(texts)}
    encoded = encode_documents(docs, path)
    decoded = decode_documents(encoded, path).collect()
    assert len(decoded) == len(texts) + 2
    for r in decoded:
        if r.doc_id is not None:
            assert r.ids == expected[r.doc_id]
            assert r.text == library.decode(r.ids, skip_special_tokens=False)
    for r in count_tokens(docs, path).collect():
        if r.doc_id is not None:
            size = len((texts[r.doc_id] or "").encode())
            assert (r.n_bytes, r.n_tokens, r.over_limit) == (size, len(expected[r.doc_id]), len(expected[r.doc_id]) > 512)
    halves = spark.createDataFrame([(1, [447, 240]), (2, None)], "doc_id long, ids array<int>")
    assert {r.doc_id: r.text for r in decode_documents(halves, path).collect()} == {1: library.decode([447, 240]), 2: ""}
    assert encode_documents(documents([]), path).count() == 0 and count_tokens(documents([]), path).count() == 0


def test_blocks():
    pick = np.random.default_rng(1)
    for count in (1, 2, 77, BLOCK):
        for top in (1, 2, 300, 49_408, 1 << 20, 1 << 32):
            ids = pick.integers(0, top, count, dtype=np.uint64).astype(np.uint32)
            ids[: count // 60] = (1 << 32) - 1
            data = b"before" + pack_block(ids)
            assert (unpack_block(memoryview(data), 6) == ids).all()


def test_files(spark, documents, texts, tmp_path):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    order = [*range(len(texts))]
    random.Random(1).shuffle(order)
    write_token_ids(documents([(i * 3, texts[i]) for i in order]).repartition(5), path, f"{tmp_path}/ids")
    start = 0
    rows = sorted(read_token_ids(spark, f"{tmp_path}/ids").collect())
    assert [r.doc_id for r in rows] == [i * 3 for i in range(len(texts))]
    for r, text in zip(rows, texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, zlib.crc32(r.ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    write_token_ids(documents([]), path, f"{tmp_path}/none")
    assert read_token_ids(spark, f"{tmp_path}/none").count() == 0


def test_a_worker_keeps_one_tokenizer():
    """Tasks that follow one another in a worker must not leave a tokenizer each behind."""
    def memory():
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    for name, make in (("word_bpe_49k.json", word_encoder), ("byte_bpe_50k.json", piece_counter), ("byte_bpe_50k.json", merging)):
        with open(tokenizer(name), encoding="utf-8") as file:
            text = file.read()
        kept, before = make(text), memory()
        # Each task gets its own copy of the file's text.
        assert all(make(text.encode().decode()) is kept for task in range(30))
        assert memory() - before < 50_000_000
