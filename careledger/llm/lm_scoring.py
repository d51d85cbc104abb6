"""Log probabilities of documents under models learnt from part of the corpus.

Every document gets two scores: under a causal self-attention model over subword
ids, and under the add-one word frequencies of the training documents. Both
learn from all training documents: tasks count words, tokens and neighbouring
tokens, then fit the attention weights to windows of every document they hold,
and Spark averages the weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm.attention import (
    CLASSES, NEIGHBOURS, PASSES, STEP, AttentionModel, Learner, group_tokens, neighbour_cells, start_model,
)
from careledger.llm.bpe import REMEMBERED, byte_level_tokenizer, load_tokenizer
from careledger.llm.words import hash_words, slices
from careledger.operators.materialize import materialize

#: Tokens that a task counts or learns from at once.
CHUNK = 1_000_000
#: A task learns from so many tokens or more, in at least so many steps: a small corpus is read repeatedly.
TASK_TOKENS = 5_000_000
LEAST_STEPS = 300
#: The most frequent words, whose counts every task holds (16 bytes each); the others are joined.
HELD_WORDS = 500_000
END = 50256


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training; one without an id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def score_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Words end at ASCII white space and A to Z are read as lower case; the end of
    a text is a token too, so an empty or null text has one. ``score`` is the
    attention model's log10 probability, ``base_score`` that of the add-one
    word frequencies.
    """
    texts = docs.select(F.col("doc_id").cast("long"), is_held_out(docs["doc_id"]).alias("held_out"), "text")
    # Encoding takes most of the time, so the ids are kept for the counts and the scores.
    texts = materialize(
        texts.mapInArrow(
            partial(_encode, tokenizer=load_tokenizer(docs, tokenizer)), "doc_id long, held_out boolean, text string, ids binary"
        )
    )
    training = texts.where("not held_out")
    counts = materialize(
        training.select("text").mapInArrow(_word_counts, "word long, found long").groupBy("word").agg(F.sum("found").alias("found"))
    )
    n_texts = training.count()
    words, distinct = counts.agg(F.coalesce(F.sum("found"), F.lit(0)), F.count("*")).first()
    n_train, n_distinct = words + n_texts, distinct + (n_texts > 0)
    top = counts.orderBy(F.desc("found"), "word").limit(HELD_WORDS).toArrow().sort_by("word")
    held = (top["word"].to_numpy(), np.log10(top["found"].to_numpy() + 1.0))
    spark = docs.sparkSession
    scored = materialize(
        texts.mapInArrow(
            partial(
                _score,
                held=spark.sparkContext.broadcast(held),
                model=spark.sparkContext.broadcast(fit_model(training)),
            ),
            "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double, "
            "rare array<struct<word:long,n:int>>",
        )
    ).withColumn("row", F.monotonically_increasing_id())
    # Rarer words meet their counts by a join; words without one add nothing.
    rare = scored.select("row", F.explode("rare").alias("rare")).select("row", "rare.*").join(counts, "word")
    rare = rare.groupBy("row").agg(F.sum("n").alias("more"), F.sum(F.col("n") * F.log10(F.col("found") + 1.0)).alias("more_logs"))
    end_log = float(np.log10(n_texts + 1.0))
    total_log = float(np.log10(n_train + n_distinct + 1.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + end_log - F.col("n_tokens") * total_log).alias("base_score"),
        "score",
    )


def fit_model(training: DataFrame) -> AttentionModel:
    """The attention model of all encoded training documents."""
    ids, size = training.select("ids"), END + 1
    counts = _count_cells(ids, lambda line: line[1:], size)
    column = np.full(size, -1)
    frequent = np.argsort(-counts, kind="stable")[:NEIGHBOURS]
    column[frequent] = np.arange(len(frequent))
    beside = _count_cells(ids, partial(neighbour_cells, column=column), size * 2 * NEIGHBOURS)
    classes = group_tokens(beside.reshape(size, -1), counts)
    before = classes.copy()
    before[END] = CLASSES  # the end of one text stands before the start of the next
    follows = _count_cells(ids, lambda line: before[line[:-1]] * size + line[1:], (CLASSES + 1) * size)
    model = start_model(classes, follows.reshape(CLASSES + 1, size))
    dealt = ids.coalesce(int(counts.sum()) // TASK_TOKENS + 1)
    for number in range(PASSES):
        learnt = dealt.mapInArrow(
            partial(_learn, classes=classes, weights=model.weights, number=number), "at int, value double, tokens long"
        )
        mean = learnt.groupBy("at").agg((F.sum("value") / F.sum("tokens")).alias("value")).orderBy("at").toArrow()
        if len(mean):
            cuts = np.cumsum([x.size for x in model.weights.values()])[:-1]
            parts = np.split(mean["value"].to_numpy().astype(np.float32), cuts)
            model.weights = {name: part.reshape(x.shape) for (name, x), part in zip(model.weights.items(), parts)}
    return model


def _count_cells(ids: DataFrame, cells: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """How often ``cells`` gives each number below ``size``, over the token ids of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for texts in _chunks(batches):
            line = np.frombuffer(np.uint16(END).tobytes() + b"".join(texts), np.uint16).astype(np.int64)
            counts += np.bincount(cells(line), minlength=size)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"cell": seen.astype(np.int32), "found": counts[seen]})

    found = ids.mapInArrow(count, "cell int, found long").groupBy("cell").agg(F.sum("found").alias("found")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[found["cell"].to_numpy()] = found["found"].to_numpy()
    return counts


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """Encoded texts, about ``CHUNK`` tokens at a time; every text is whole."""
    held: list[bytes] = []
    size = 0
    for batch in batches:
        for text in batch["ids"]:
            held.append(text.as_py())
            size += len(held[-1]) // 2
            if size >= CHUNK:
                yield held
                held, size = [], 0
    if held:
        yield held


def _learn(
    batches: Iterator[pa.RecordBatch], classes: np.ndarray, weights: dict[str, np.ndarray], number: int
) -> Iterator[pa.RecordBatch]:
    """The weights that a task's texts lead to, times the number of its tokens."""
    learner = Learner(weights, seed=number)
    phase, tokens = number * STEP, 0
    held = []
    for texts in _chunks(batches):
        rows = [classes[np.frombuffer(text, np.uint16)] for text in texts]
        tokens += sum(map(len, rows))
        learner.learn(rows, phase)
        if learner.steps < LEAST_STEPS:
            held.append(rows)
    while held and learner.steps < LEAST_STEPS:
        phase += 1
        for rows in held:
            learner.learn(rows, phase)
    if tokens:
        values = np.concatenate([x.ravel() for x in learner.weights.values()]).astype(np.float64)
        at = np.arange(len(values), dtype=np.int32)
        yield pa.record_batch({"at": at, "value": values * tokens, "tokens": np.full(len(values), tokens)})


class WordEncoder:
    """Subword ids of texts whose words are set apart by single spaces."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self._library = Tokenizer.from_str(tokenizer)
        # Names of special tokens in a text are ordinary words here.
        self._library.encode_special_tokens = True
        self._known: dict[bytes, bytes] = {}
        vocabulary = self._library.get_vocab()
        self._begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self._begins[[number for token, number in vocabulary.items() if token[0] == "Ġ"]] = True

    def learn(self, texts: list[list[bytes]]) -> None:
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = [word for word in set().union(*texts) if word not in self._known]
        if new:
            # All words in one text: only a word's first token begins with a space.
            text = "".join(" " + word.decode("utf-8", "replace") for word in new)
            ids = np.array(self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint16)
            cuts = [*np.flatnonzero(self._begins[ids]).tolist(), len(ids)]
            self._known.update((word, ids[a:b].tobytes()) for word, a, b in zip(new, cuts, cuts[1:], strict=False))

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text and its end, as 16-bit integers."""
        split = [text.lower().split() if text else [] for text in texts]
        self.learn(split)
        end = np.uint16(END).tobytes()
        return [b"".join(map(self._known.__getitem__, words)) + end for words in split]


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: Broadcast) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder(tokenizer.value)
    for batch in batches:
        for start, end in slices(batch["text"]):
            part = batch.slice(start, end - start)
            ids = pa.array(encoder.encode(part["text"].cast(pa.binary()).to_pylist()), pa.binary())
            yield pa.record_batch([*part.columns, ids], names=["doc_id", "held_out", "text", "ids"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []
    size = 0

    def counted() -> pa.RecordBatch:
        words, found = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch({"word": words.view(np.int64), "found": found})

    for batch in batches:
        for start, end in slices(batch["text"]):
            held.append(hash_words(batch["text"].slice(start, end - start)).hashes)
            size += len(held[-1])
            if size > 4_000_000:
                yield counted()
                held, size = [], 0
    if size:
        yield counted()


def _score(batches: Iterator[pa.RecordBatch], held: Broadcast, model: Broadcast) -> Iterator[pa.RecordBatch]:
    known, logs = held.value
    for batch in batches:
        for start, end in slices(batch["text"]):
            part = batch.slice(start, end - start)
            words = hash_words(part["text"])
            counts = np.diff(words.first)
            owner = np.repeat(np.arange(len(part)), counts)
            word = words.hashes.view(np.int64)
            at = np.minimum(np.searchsorted(known, word), max(len(known) - 1, 0))
            common = known[at] == word if len(known) else np.zeros(len(word), bool)
            sums = np.bincount(owner[common], logs[at[common]], minlength=len(part))
            rows = np.flatnonzero(~common)
            rare = [
                [{"word": w, "n": n} for w, n in zip(*map(np.ndarray.tolist, np.unique(word[own], return_counts=True)))]
                for own in np.split(rows, np.searchsorted(owner[rows], np.arange(1, len(part))))
            ]
            texts = part["ids"].to_pylist()
            ids = np.frombuffer(b"".join(texts), np.uint16).astype(np.int64)
            lengths = np.array([len(text) // 2 for text in texts])
            yield pa.record_batch(
                [
                    part["doc_id"],
                    part["held_out"],
                    pa.array(counts + 1),
                    pa.array(np.bincount(owner[common], minlength=len(part))),
                    pa.array(sums),
                    pa.array(model.value.score(ids, lengths) / np.log(10)),
                    pa.array(rare, pa.list_(pa.struct({"word": pa.int64(), "n": pa.int32()}))),
                ],
                names=["doc_id", "held_out", "n_tokens", "n_known", "logs", "score", "rare"],
            )


def language_model_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log probability under the attention model and under word frequencies."""
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), byte_level_tokenizer())
