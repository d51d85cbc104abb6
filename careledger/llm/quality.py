"""Quality rules: counts of junk signs, and how much a text reads like trusted ones.

The verdict weighs every word and word pair by a log-likelihood ratio between
two multinomials over hashed n-grams, one counted on trusted documents and one
on the whole corpus. The mean over a document's n-grams does not depend on its
length; documents under a fixed threshold go. Everything runs as built-in SQL
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.operators.materialize import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
#: Hash buckets of n-grams.
BUCKETS = 1 << 17
#: Made-up n-grams added to every bucket, as often trusted as the corpus is on the whole.
PSEUDO_COUNT = 20.0
#: Documents whose mean log-likelihood ratio is lower are rejected.
MIN_RATIO = -0.11
#: Up to so many trusted ids are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def words_of(text: Column) -> Column:
    """The words of a text; none for a null."""
    return F.coalesce(F.array_remove(F.split(text, WHITE_SPACE), ""), F.array().cast("array<string>"))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """Words inside runs of ``WINDOW`` words that the text holds twice or more."""
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
    runs = F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, WINDOW)))

    def covered(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        return _with(ordered, lambda pairs: _covered(pairs))

    def count(runs: Column) -> Column:
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(covered(runs))

    return F.when(F.size(words) > WINDOW, _with(runs, count)).otherwise(F.lit(0)).cast("long")


def _covered(pairs: Column) -> Column:
    """Words covered by the runs that stand next to an equal one."""
    same = lambda pair, other: F.coalesce(pair["run"] == F.get(pairs, other)["run"], F.lit(False))
    repeats = F.filter(pairs, lambda pair, at: same(pair, at - 1) | same(pair, at + 1))
    begins = F.array_sort(F.transform(repeats, lambda pair: pair["at"]))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words"))
    return F.aggregate(
        begins,
        start,
        lambda done, at: F.struct(at.alias("last"), (done["words"] + F.least(F.lit(WINDOW), at - done["last"])).alias("words")),
        lambda done: done["words"],
    )


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    count = _with(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))
    return F.coalesce(F.when(F.contains(text, F.lit("\n")), count), F.lit(0)).cast("long")


def ngram_buckets(words: Column) -> Column:
    """The hash bucket of every word and of every pair of neighbouring words.

    A word beside itself counts as a pair of its own kind, whichever word it is.
    """
    one = F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int"))

    def pair(word: Column, at: Column) -> Column:
        return _with(
            F.get(words, at + 1),
            lambda after: F.when(word == after, F.lit(0)).otherwise(F.pmod(F.xxhash64(word, after), F.lit(BUCKETS)).cast("int")),
        )

    two = F.transform(words, pair)
    return F.concat(one, F.slice(two, 1, F.greatest(F.size(words) - 1, F.lit(0))))


def likelihood_ratios(docs: DataFrame, trusted: DataFrame) -> Column:
    """The log-likelihood ratio of every bucket, as a constant array of ``BUCKETS`` numbers.

    ``trusted`` holds the ``doc_id`` of trusted documents; null ids never match.
    """
    ids = trusted.select(F.col("doc_id").alias("trusted_id")).distinct()
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    marked = docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("trusted_id"), "left")
    counts = (
        marked.select(F.col("trusted_id").isNotNull().cast("long").alias("good"), F.explode(_with(words_of(F.col("text")), ngram_buckets)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.sum("good").alias("good"))
    )
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    counts = materialize(every.join(counts, "bucket", "left").fillna(0, ["raw", "good"]))
    all_raw, all_good = counts.agg(F.sum("raw"), F.sum("good")).first()
    share = (all_good or 0) / max(all_raw or 0, 1)
    ratio = F.log((F.col("good") + PSEUDO_COUNT * share) / (F.col("raw") + PSEUDO_COUNT) / share) if share else F.lit(0.0)
    rated = counts.select("bucket", F.round(ratio, 4).cast("string").alias("ratio"))
    listed = F.array_sort(F.collect_list(F.struct("bucket", "ratio")))
    text = rated.agg(F.array_join(F.transform(listed, lambda pair: pair["ratio"]), " ")).first()[0]
    return F.split(F.lit(text), " ").cast("array<double>")


def quality_columns(text: Column, ratios: Column) -> Column:
    """A struct of counts and the mean log-likelihood ratio of a text, all 0 for one without words."""

    def mean(found: Column) -> Column:
        total = F.aggregate(found, F.lit(0.0), lambda total, bucket: total + F.get(ratios, bucket))
        return total / F.greatest(F.size(found), F.lit(1))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
            duplicate_lines(text).alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            _with(ngram_buckets(words), mean).alias("ratio"),
        )

    return _with(words_of(text), counts)


def rate_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``quality``: the counts, ``base_failed``, ``ratio`` and ``kept``.

    Texts under 20 words, or with over 30 percent of their words in repeated
    runs of eight, fail whatever their ratio. Nulls are empty texts.
    """
    ratios = likelihood_ratios(docs, trusted)

    def verdict(counts: Column) -> Column:
        failed = (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])
        return counts.withField("base_failed", failed).withField("kept", ~failed & (counts["ratio"] >= MIN_RATIO))

    return docs.withColumn("quality", _with(quality_columns(F.col("text"), ratios), verdict))


def _trusted(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1").select("doc_id")


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's junk signs, likelihood ratio and verdict."""
    rated = rate_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), _trusted(spark, sf_dir))
    return rated.select("doc_id", "quality.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules, with their own columns whatever these are called."""
    packed = docs.select("doc_id", "text", F.struct("*").alias("document"))
    return rate_documents(packed, _trusted(spark, sf_dir)).where("quality.kept").select("document.*")
