"""Exact Jaccard join of documents on word shingles, with components of linked documents.

Two documents link when their sets of distinct shingles overlap by at least
``min_percent`` percent. Such a pair must share a token in the first
``n - ceil(t n) + 1`` tokens of each set under *any* fixed order of all tokens.
The join meets documents on the prefix of a rare-first order, then demands a
large enough common prefix under that order and under an unrelated hash order,
and only pairs that pass both filters are compared in full.

Documents with equal sets form one class and are handled once. Tokens in many
documents come last in the rare-first order, so a passage that thousands of
documents repeat brings no pairs together. What still crowds on one token is
near copies: they are compared exactly inside tasks, in blocks, and only the
links that join two groups leave the task. No pair is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm.components import label_components
from careledger.llm.marks import is_marked, mark_hashes
from careledger.llm.words import Words, hash_shingles, hash_words, mix, slices
from careledger.operators.materialize import materialize

#: Shingles in at least so many documents come last in the rare-first order.
FREQUENT = 20
#: At most so many of them, the most frequent, are told apart (8 bytes each in every task).
MOST_FREQUENT = 250_000
#: Near copies compared at once in a task.
BLOCK = 512
#: Up to so many rows of ids are sent to every task, which spares the sets a shuffle.
BROADCAST_ROWS = 1_000_000


def link_near_duplicates(docs: DataFrame, words: int = 4, min_percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, text_key`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable by links, and
    ``text_key`` the ``xxhash64`` of the text. A text with fewer than ``words``
    words counts as one shingle of all its words; a null, empty or blank text
    has none and links with nothing. Repeated rows are copies of each other.
    Columns besides ``doc_id`` and ``text`` are ignored.

    Sets are compared by 64-bit hashes of their shingles, and equal sets are
    known by a 64-bit hash of the set.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    frequent = frequent_shingles(texts, words)
    sets = materialize(
        texts.mapInArrow(
            partial(_prefixes, words=words, percent=min_percent, frequent=frequent),
            "doc_id long, text_key long, set long, n int, tokens array<long>, rare array<int>, hashed array<int>, "
            "rare_end long, hashed_end long",
        )
    )
    members = label_components(_links(texts, sets, words, min_percent)).toDF("set", "component")
    grouped = sets.select("doc_id", "text_key", "set", "n").join(members, "set", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "set"))
    smallest = grouped.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id",
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "text_key",
    )


def frequent_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """Sorted hashes of the shingles found in many documents, at most ``MOST_FREQUENT``.

    Tasks report shingles that repeat within about two million of their own.
    The list steers the order only: any list gives the same links.
    """
    counted = texts.select("text").mapInArrow(partial(_repeated, words=words), "shingle long, found long")
    found = counted.groupBy("shingle").agg(F.sum("found").alias("found")).where(F.col("found") >= FREQUENT)
    top = found.orderBy(F.desc("found"), "shingle").limit(MOST_FREQUENT).select("shingle").toArrow()
    return np.sort(top["shingle"].to_numpy().view(np.uint64))


def _shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for start, end in slices(texts):
        found: Words = hash_shingles(hash_words(texts.slice(start, end - start)), words, short=True)
        for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
            one = np.sort(found.hashes[a:b])
            yield one if len(one) < 2 else one[np.concatenate(([True], one[1:] != one[:-1]))]


def _repeated(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []
    size = 0

    def repeats() -> pa.RecordBatch:
        every = np.sort(np.concatenate(held))
        edges = np.flatnonzero(np.concatenate(([True], every[1:] != every[:-1], [True])))
        counts = np.diff(edges)
        again = counts > 1
        return pa.record_batch({"shingle": every[edges[:-1][again]].view(np.int64), "found": counts[again].astype(np.int64)})

    for batch in batches:
        for one in _shingle_sets(batch["text"], words):
            held.append(one)
            size += len(one)
            if size >= 2_000_000:
                yield repeats()
                held, size = [], 0
    if size:
        yield repeats()


def _set_id(one: np.ndarray) -> np.ndarray:
    total = np.array([np.bitwise_xor.reduce(mix(one)) if len(one) else 0, np.sum(one, dtype=np.uint64), len(one)], np.uint64)
    return mix(mix(mix(total[:1]) ^ total[1:2]) + total[2:])[0]


def _smallest(one: np.ndarray, order: np.ndarray, count: int) -> tuple[np.ndarray, int]:
    """The first ``count`` values under ``order`` and the order of the last of them."""
    if not count:
        return one, 0
    first = np.argpartition(order, count - 1)[:count] if count < len(one) else np.arange(len(one))
    return one[first].view(np.int64), int(order[first].max() >> np.uint64(1))


def _prefixes(batches: Iterator[pa.RecordBatch], words: int, percent: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's set, with its prefixes where the task has not met an equal set."""
    seen: set[int] = set()
    names = ("set", "n", "tokens", "rare", "hashed", "rare_end", "hashed_end")
    for batch in batches:
        rows: dict[str, list] = {name: [] for name in names}
        for one in _shingle_sets(batch["text"], words):
            n, key = len(one), int(_set_id(one).view(np.int64))
            tokens = rare = hashed = None
            rare_end = hashed_end = 0
            if n and key not in seen:
                seen.add(key)
                length = n - -(-percent * n // 100) + 1
                scrambled = mix(one ^ np.uint64(0x5851F42D4C957F2D))
                common = np.zeros(n, np.uint64)
                if len(frequent):
                    common = (frequent[np.minimum(np.searchsorted(frequent, one), len(frequent) - 1)] == one).astype(np.uint64)
                tokens, rare_end = _smallest(one, (one >> np.uint64(1)) | (common << np.uint64(63)), length)
                hashed, hashed_end = _smallest(one, scrambled, length)
                # 32 bits of a token do for counting common ones: chance matches only add candidates.
                rare, hashed = tokens.astype(np.int32), hashed.astype(np.int32)
            for name, value in zip(names, (key, n, tokens, rare, hashed, rare_end, hashed_end)):
                rows[name].append(value)
        yield pa.record_batch(
            [
                batch["doc_id"],
                batch["text_key"],
                pa.array(rows["set"], pa.int64()),
                pa.array(rows["n"], pa.int32()),
                pa.array(rows["tokens"], pa.list_(pa.int64())),
                pa.array(rows["rare"], pa.list_(pa.int32())),
                pa.array(rows["hashed"], pa.list_(pa.int32())),
                pa.array(rows["rare_end"], pa.int64()),
                pa.array(rows["hashed_end"], pa.int64()),
            ],
            names=["doc_id", "text_key", *names],
        )


def _links(texts: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """``src, dst``: links enough to join every component of sets."""
    firsts = sets.where("tokens is not null")
    # Of the sets that share a token, the one with the smallest id is the centre.
    shared = materialize(
        firsts.select("set", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.min("set").alias("centre"), F.max("set").alias("last"))
        .where("centre <> last")
        .drop("last")
    )
    held = firsts.select("set", "n", "tokens").mapInArrow(
        partial(_marked_tokens, marks=mark_hashes(shared.select("token"))), "set long, n int, token long"
    )
    met = materialize(held.join(shared, "token").distinct())
    spokes = met.where("set <> centre").select("centre", "set").distinct()
    # Members that resemble the centre are near copies of one text: they are compared in tasks.
    spokes = materialize(
        _with_prefixes(spokes.select(F.col("centre").alias("a"), F.col("set").alias("b")), firsts.select("set", F.col("hashed").alias("prefix")))
        .select(
            F.col("a.set").alias("centre"),
            F.col("b.set").alias("set"),
            (F.size(F.array_intersect("a.prefix", "b.prefix")) * 3 >= F.least(F.size("a.prefix"), F.size("b.prefix"))).alias("near"),
        )
    )
    near = spokes.where("near").select("centre", "set")
    near = near.union(near.select("centre", F.col("centre").alias("set")).distinct())
    # All other pairs on a token: at least one of the two does not resemble the centre.
    marked = met.join(spokes.where("not near").withColumn("far", F.lit(True)), ["centre", "set"], "left")
    marked = marked.select("token", "set", "n", F.coalesce("far", F.lit(False)).alias("far"))
    a, b = marked.where("far").alias("a"), marked.alias("b")
    longest, least = F.greatest("a.n", "b.n"), F.least("a.n", "b.n")
    apart = (~F.col("b.far") & (F.col("a.set") != F.col("b.set"))) | (F.col("a.set") < F.col("b.set"))
    pairs = a.join(b, (F.col("a.token") == F.col("b.token")) & apart & (longest * percent <= least * 100)).select(
        F.least("a.set", "b.set").alias("a"), F.greatest("a.set", "b.set").alias("b")
    )
    pairs = pairs.distinct()
    # One order after the other: few pairs are left to meet the second prefixes.
    for order in ("hashed", "rare"):
        prefixes = firsts.select("set", "n", F.col(order).alias("prefix"), F.col(f"{order}_end").alias("end"))
        pairs = materialize(
            _with_prefixes(pairs, prefixes).where(_can_link(percent)).select(F.col("a.set").alias("a"), F.col("b.set").alias("b"))
        )
    asked = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).union(near.select("set")).distinct()
    sets = materialize(_full_sets(texts, asked, words))
    one, other = sets.toDF("a", "left"), sets.toDF("b", "right")
    compared = one.join(_sent(pairs), "a").join(other, "b").mapInArrow(partial(_compare, percent=percent), "src long, dst long")
    return compared.union(_near_links(near, sets, percent))


def _with_prefixes(pairs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Pairs of set ids with both sides' prefixes, as structs ``a`` and ``b``."""
    side = prefixes.dropDuplicates(["set"]).select("set", F.struct(*prefixes.columns).alias("side"))
    first = pairs.join(side.toDF("a", "one"), "a").select("b", "one")
    return first.join(side.toDF("b", "other"), "b").select(F.col("one").alias("a"), F.col("other").alias("b"))


def _can_link(percent: int) -> F.Column:
    """Whether the common prefix under an order leaves room for a link.

    Common tokens before the nearer prefix end are in both prefixes; past it
    there are no more than the tokens that set has left.
    """
    a, b = F.col("a.n") - F.size("a.prefix"), F.col("b.n") - F.size("b.prefix")
    common = F.size(F.array_intersect("a.prefix", "b.prefix"))
    room = F.when(F.col("a.end") < F.col("b.end"), a).when(F.col("a.end") > F.col("b.end"), b).otherwise(F.greatest(a, b))
    # Tokens that fell on the same 32 bits count once in the intersection.
    common = common + F.greatest(*[F.size(x) - F.size(F.array_distinct(x)) for x in ("a.prefix", "b.prefix")])
    return (common > 0) & ((common + room) * (100 + percent) >= (F.col("a.n") + F.col("b.n")) * percent)


def _marked_tokens(batches: Iterator[pa.RecordBatch], marks: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token = batch["tokens"].flatten().to_numpy()
        owner = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["tokens"]).to_numpy(zero_copy_only=False))
        kept = is_marked(marks.value, token)
        rows = pa.array(owner[kept])
        yield pa.record_batch([batch["set"].take(rows), batch["n"].take(rows), pa.array(token[kept])], names=["set", "n", "token"])


def _full_sets(texts: DataFrame, asked: DataFrame, words: int) -> DataFrame:
    """``set, shingles`` (binary, sorted 64-bit hashes) of the sets in ``asked``."""
    found = texts.select("text").mapInArrow(
        partial(_marked_sets, words=words, marks=mark_hashes(asked)), "set long, shingles binary"
    )
    return found.join(asked, "set", "left_semi").dropDuplicates(["set"])


def _marked_sets(batches: Iterator[pa.RecordBatch], words: int, marks: Broadcast) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        sets = list(_shingle_sets(batch["text"], words))
        ids = np.array([_set_id(one) for one in sets], np.uint64)
        kept = [i for i in np.flatnonzero(is_marked(marks.value, ids)).tolist() if len(sets[i])]
        kept = [i for i in kept if ids[i] not in seen and not seen.add(ids[i])]
        yield pa.record_batch(
            {"set": ids[kept].view(np.int64), "shingles": pa.array([sets[i].tobytes() for i in kept], pa.binary())}
        )


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs that link."""
    for batch in batches:
        linked = []
        for left, right in zip(batch["left"], batch["right"]):
            a, b = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
            common = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * common >= percent * (len(a) + len(b) - common))
        kept = batch.filter(pa.array(linked, pa.bool_()))
        yield pa.record_batch([kept["a"], kept["b"]], names=["src", "dst"])


def _sent(ids: DataFrame) -> DataFrame:
    """A written table of ids, marked to be broadcast if it is small."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def _near_links(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links among the members of each centre.

    Members are compared in blocks, each with the centre among them. Those that
    hang together with the centre already share a component; only the others
    meet the members of the other blocks.
    """
    sizes = near.groupBy("centre").agg(F.ceil(F.count("*") / F.lit(BLOCK)).cast("int").alias("blocks"))
    own = F.when(F.col("set") != F.col("centre"), F.array(F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    placed = materialize(near.join(sizes, "centre").withColumn("block", F.explode(F.coalesce(own, every))))
    found = materialize(
        sets.join(_sent(placed.select("centre", "set", "block")), "set").groupBy("centre", "block")
        .applyInArrow(lambda key, group: _link_members(key, group, percent), "src long, dst long, centre long, block int")
    )
    # A row without a link names a member that does not hang together with its centre.
    apart = found.where("dst is null").select("centre", F.col("src").alias("set"), F.col("block").alias("home"))
    homes = apart.select("centre", "home").distinct()
    others = placed.where("blocks > 1 and set <> centre").select("centre", "set", "block").join(homes, "centre").where("block <> home")
    visits = apart.join(sizes, "centre").withColumn("block", F.explode(every)).where("block <> home")
    met = [x.select("centre", "home", "block", "set") for x in (others, visits)]
    across = sets.join(_sent(materialize(met[0].union(met[1]))), "set").groupBy("centre", "home", "block")
    linked = across.applyInArrow(lambda group: _link_block(group, percent), "src long, dst long")
    return found.where("dst is not null").select("src", "dst").union(linked)


def _link_members(key: tuple, group: pa.Table, percent: int) -> pa.Table:
    """Links within a block, and a row without ``dst`` for each member that they don't join to the centre."""
    links = _link_block(group, percent)
    centre, block = key[0].as_py(), key[1].as_py()
    joined, size = {centre}, 0
    pairs = list(zip(links["src"].to_pylist(), links["dst"].to_pylist()))
    while len(joined) > size:
        size = len(joined)
        for pair in pairs:
            if not joined.isdisjoint(pair):
                joined.update(pair)
    apart = [x for x in group["set"].to_pylist() if x not in joined]
    rows = len(pairs) + len(apart)
    return pa.table(
        {
            "src": pa.array([a for a, _ in pairs] + apart, pa.int64()),
            "dst": pa.array([b for _, b in pairs] + [None] * len(apart), pa.int64()),
            "centre": pa.array([centre] * rows, pa.int64()),
            "block": pa.array([block] * rows, pa.int32()),
        }
    )


def _link_block(group: pa.Table, percent: int) -> pa.Table:
    """Links that join the members of a group as all its links would."""
    ids = group["set"].to_numpy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for chunk in group["shingles"].chunks for x in chunk]
    sizes = np.array([len(x) for x in sets])
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    label = np.arange(len(sets))
    links: list[tuple[int, int]] = []
    for i, one in enumerate(sets):
        low, high = np.searchsorted(tokens, one, "left"), np.searchsorted(tokens, one, "right")
        lengths = high - low
        at = np.arange(lengths.sum()) + np.repeat(low - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths)
        common = np.bincount(owner[at], minlength=len(sets))
        linked = np.flatnonzero(100 * common >= percent * (sizes[i] + sizes - common))
        for j in linked[label[linked] != label[i]].tolist():
            if label[j] != label[i]:
                links.append((ids[i], ids[j]))
                label[label == label[j]] = label[i]
    return pa.table({"src": pa.array([a for a, _ in links], pa.int64()), "dst": pa.array([b for _, b in links], pa.int64())})


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its shingle count and the component of near duplicates it belongs to."""
    return link_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less all but one of each group of near duplicates (five-word shingles, 80 percent).

    The row with the smallest ``doc_id`` stays, whole. Blank texts all stay.
    """
    linked = materialize(link_near_duplicates(docs, words=5, min_percent=80))
    kept = linked.where("doc_id <=> component_id").groupBy("doc_id", "text_key").agg(F.count("*").alias("rows"))
    one = kept.select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_text"))
    same = docs["doc_id"].eqNullSafe(one["kept_id"]) & (F.xxhash64(docs["text"]) == one["kept_text"])
    left = docs.join(one, same, "left_semi")
    # Only a table that repeats its rows needs the texts grouped.
    return left.dropDuplicates(["doc_id", "text"]) if kept.where("rows > 1").limit(1).count() else left
