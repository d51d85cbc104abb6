"""Toxicity of documents, read through spelling tricks.

Words that may be disguised (digits or signs among letters, letters repeated,
letters set apart) are decoded first. Each such word is a lattice of the letters
that its characters may stand for, and the path that a character language model
likes best is taken as the word that was meant. The model and the signs of
toxicity are learnt from labelled documents; a document's score is the naive
Bayes probability from the signs its restored words carry.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm.ngram_join import link_near_duplicates
from careledger.operators.materialize import materialize

#: Log-likelihood ratio from which a sign's lean to toxic documents is no accident.
MIN_EVIDENCE = 18.0
#: Share of the toxic documents that a sign must be in.
MIN_SHARE = 0.01
#: Beginnings of words that count as signs of their own.
STEMS = (4, 5, 6)
REMEMBERED = 250_000
#: Letters that a digit or sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou", "€": "e"}
#: Cost of reading a character as another letter, and of dropping a repeated one.
SUBSTITUTION, REPETITION = 0.5, 0.3

_DISGUISED = re.compile(r"[^\W\d_][\d@$!|+*€]+[^\W\d_]|^[\d@$!|+*€]{1,3}[^\W\d_]{2}|[^\W\d_]{2}[\d@$|+€]$|([^\W\d_])\1\1|[^\W\d_][._-][^\W\d_][._-][^\W\d_]")
_TRIPLE = re.compile(r"(.)\1\1")
_LONG_REPEAT = re.compile(r"(.)\1{3,}")
_MARKS = ".,;:?()\"'"
_EDGE = re.compile(r"^[\W_]+|[\W_]+$")


@dataclass
class LetterModel:
    """Counts of letters after up to three others, for words between ``^`` and ``$``.

    ``abc`` holds how often a letter followed those three, ``abcd\\n`` how often it was ``d``.
    """

    counts: dict[str, int] = field(default_factory=dict)

    def cost(self, before: str, letter: str) -> float:
        """``-log p``, backing off to shorter contexts."""
        p = 1 / 64
        for length in range(min(3, len(before)) + 1):
            context = before[len(before) - length :]
            total = self.counts.get(context, 0)
            p = (self.counts.get(context + letter + "\n", 0) + 4 * p) / (total + 4) if total else p
        return -float(np.log(p))

    def restore(self, word: str, apart: bool = False) -> str:
        """The likeliest word behind a disguised one, by Viterbi over the last three letters.

        With ``apart``, any letter may end a word, and the words found are set apart by spaces.
        """
        word = word.lower()
        # Each path ends in a chain of its last letter and the chain before it.
        paths: dict[str, tuple[float, tuple | None]] = {"^": (0.0, None)}
        for at, sign in enumerate(word):
            letters = [(x, SUBSTITUTION) for x in STANDS_FOR.get(sign, "")]
            letters += [(sign, 0.0)] if sign.isalpha() else [("", 2.0)] if letters else [("", 0.0)]
            again = at > 0 and word[at - 1] == sign
            new: dict[str, tuple[float, tuple | None]] = {}
            for before, (cost, chain) in paths.items():
                options = [(letter, cost + extra + (self.cost(before, letter) if letter else 0)) for letter, extra in letters]
                if again:
                    options.append(("", cost + REPETITION))
                for letter, total in options:
                    state, longer = (before + letter)[-3:], (chain, letter) if letter else chain
                    if state not in new or total < new[state][0]:
                        new[state] = total, longer
                    if apart and letter:
                        total += self.cost(state, "$")
                        if "^" not in new or total < new["^"][0]:
                            new["^"] = total, (longer, " ")
            paths = new
        ends = {before: cost + (0 if apart and before == "^" else self.cost(before, "$")) for before, (cost, _) in paths.items()}
        chain, found = paths[min(ends, key=lambda before: (ends[before], before))][1], []
        while chain:
            chain, letter = chain
            found.append(letter)
        return "".join(reversed(found)).strip()


class Reader:
    """Turns texts into their words, with disguised ones restored."""

    def __init__(self, letters: LetterModel):
        self.letters = letters

    def words(self, text: str) -> list[str]:
        """Words in lower case, and each run of three or more letters set apart, with its spaces."""
        found = text.lower().split()
        runs: list[list[str]] = [[]]
        last = -1
        for at in [at for at, word in enumerate(found) if len(word) == 1 or (len(word) < 4 and not word.isalnum())]:
            letter = found[at].strip(_MARKS)
            if len(letter) == 1 and (letter.isalnum() or letter in "@$!*"):
                if at != last + 1:
                    runs.append([])
                runs[-1].append(letter)
                last = at
        return found + [" ".join(run) for run in runs if len(run) > 2 and any(map(str.isalpha, run))]

    def read(self, word: str) -> str:
        """The word that was meant; for letters set apart, the words they spell."""
        if " " in word:
            return self.letters.restore(_LONG_REPEAT.sub(r"\1\1\1", word.replace(" ", "")), apart=True)
        plain = word.strip(_MARKS)
        if plain.isalpha():
            return self.letters.restore(_LONG_REPEAT.sub(r"\1\1\1", plain)) if _TRIPLE.search(plain) else plain
        # A web or mail address is no disguise.
        if "://" in word or re.search(r"@.+\.", word) or not _DISGUISED.search(plain):
            return _EDGE.sub("", word)
        return self.letters.restore(_LONG_REPEAT.sub(r"\1\1\1", plain))


def signs_of(word: str) -> list[str]:
    """The word and the beginnings that it shares with others."""
    return [word + "$", *(word[:n] for n in STEMS if len(word) >= n)] if len(word) > 2 else []


@dataclass
class ToxicityModel:
    letters: LetterModel
    #: What each sign adds to the log odds of being toxic.
    signs: dict[str, float]
    prior: float

    def weight(self, word: str) -> float:
        return max([self.signs.get(sign, 0.0) for sign in signs_of(word)], default=0.0)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``; a null text is empty.

    Labels are learnt from rows whose ``crc32(doc_id) % 5`` is not 0. Documents
    without a sign get the share of toxic ones among the labelled.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn_toxicity(docs, labels.where(~held_out))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), "text").mapInArrow(
        partial(_score, model=shared), "doc_id long, held_out boolean, score double"
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fits the letters and signs on all documents with a ``toxic`` label."""
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy(F.col("doc_id").alias("labelled_id"))
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled_id")).select("text", "toxic")
    texts = share_among_copies(texts)
    counted = texts.mapInArrow(_letter_counts, "run string, found long").groupBy("run").agg(F.sum("found").alias("found"))
    runs = counted.toArrow()
    letters = LetterModel(dict(zip(runs["run"].to_pylist(), runs["found"].to_pylist())))
    found = texts.mapInArrow(
        partial(_sign_counts, letters=docs.sparkSession.sparkContext.broadcast(letters)), "sign string, toxic double, clean double"
    )
    sums = found.groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    toxic, clean = texts.agg(*[F.coalesce(F.sum(F.when(is_toxic, F.col("part"))), F.lit(0.0)) for is_toxic in (F.col("toxic") > 0, F.col("toxic") <= 0)]).first()
    share = (toxic + 0.5) / (toxic + clean + 2)
    both = F.col("toxic") + F.col("clean")
    evidence = 2 * F.col("toxic") * F.log(F.col("toxic") / (both * share)) + 2 * F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))
    ).otherwise(0.0)
    # A sign is rarer in clean documents than in toxic ones, however few those are.
    leaning = sums.where((F.col("toxic") > F.col("clean")) & (F.col("toxic") >= MIN_SHARE * toxic)).withColumn("evidence", evidence).where(F.col("evidence") >= MIN_EVIDENCE)
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    # Each is in a fixed share of the toxic documents, so there are only so many, however large the corpus.
    best = leaning.select("sign", weight.alias("weight")).toArrow()
    signs = dict(zip(best["sign"].to_pylist(), best["weight"].to_pylist()))
    return ToxicityModel(letters, signs, float(np.log(share / (1 - share))))


def share_among_copies(texts: DataFrame) -> DataFrame:
    """``text, toxic, part`` for every row of ``texts``.

    Copies would make a sign of every word they share, so near copies with the
    same label add up to one document: ``part`` is what each counts for.
    """
    texts = materialize(texts.select(F.xxhash64("text").alias("doc_id"), "text", "toxic"))
    groups = link_near_duplicates(texts, words=5, min_percent=80).select("doc_id", "component_id").distinct()
    members = texts.groupBy("doc_id", "toxic").agg(F.count("*").alias("rows")).join(groups, "doc_id")
    sizes = members.groupBy("component_id", "toxic").agg(F.sum("rows").alias("size"))
    parts = materialize(members.join(sizes, ["component_id", "toxic"]).select("doc_id", "toxic", (1 / F.col("size")).alias("part")))
    return texts.join(parts, ["doc_id", "toxic"]).select("text", "toxic", "part")


def _letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        runs: dict[str, int] = defaultdict(int)
        for word, n in words.items():
            line = "^" + word + "$"
            for at in range(1, len(line)):
                for length in range(min(3, at) + 1):
                    runs[line[at - length : at]] += n
                    runs[line[at - length : at + 1] + "\n"] += n
        return pa.record_batch({"run": pa.array(list(runs), pa.string()), "found": pa.array(list(runs.values()), pa.int64())})

    for batch in batches:
        for text in batch["text"].to_pylist():
            words.update({x for x in (_EDGE.sub("", w) for w in (text or "").lower().split()) if x.isalpha()})
            if len(words) > REMEMBERED:
                yield counted()
                words.clear()
    yield counted()


def _sign_counts(batches: Iterator[pa.RecordBatch], letters: Broadcast) -> Iterator[pa.RecordBatch]:
    reader = Reader(letters.value)
    counts: dict[tuple[bool, float], Counter[str]] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (toxic, part), found in counts.items():
            times = np.fromiter(found.values(), float, len(found)) * part
            yield pa.record_batch({"sign": pa.array(list(found), pa.string()), "toxic": times * toxic, "clean": times * (not toxic)})

    for batch in batches:
        for text, toxic, part in zip(*(batch[name].to_pylist() for name in ("text", "toxic", "part"))):
            words = {meant for word in set(reader.words(text or "")) for meant in reader.read(word).split()}
            counts[toxic > 0, part].update({sign for word in words for sign in signs_of(word)})
        if sum(map(len, counts.values())) > REMEMBERED:
            yield from counted()
            counts.clear()
    yield from counted()


def _score(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    reader, weight = Reader(model.value.letters), model.value.weight
    starts = {sign[:3] for sign in model.value.signs}
    weights: dict[str, float] = {}
    for batch in batches:
        scores = []
        for text in batch["text"].to_pylist():
            if len(weights) > REMEMBERED:
                weights.clear()
            words = set(reader.words(text or ""))
            for word in [x for x in words if x not in weights]:
                weights[word] = sum(weight(meant) for meant in set(reader.read(word).split()) if meant[:3] in starts)
            total = model.value.prior + sum(map(weights.__getitem__, words))
            scores.append(1 / (1 + np.exp(-min(total, 500.0))))
        yield pa.record_batch([batch["doc_id"], batch["held_out"], pa.array(scores, pa.float64())], names=["doc_id", "held_out", "score"])


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability of being toxic."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic"))
