"""Decides from addresses alone which web pages to fetch or keep.

Listed rules come first. Where none fits, gradient-boosted trees judge the
address by its shape: lengths, depth, share of digits, entropy, parameters, and
how often addresses of the same host endings were to be blocked among the
labelled ones. Nothing is read of a page but its address.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.operators.materialize import materialize

#: Verdicts by host and beginning of the path; a rule also holds for the host's subdomains.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
#: Words that mark a host as advertising, gambling, pills, spam or adult pages.
BLOCKED_WORDS = ["ads", "adult", "bet", "bets", "casino", "pills", "poker", "porn", "spam", "viagra", "xxx"]
#: Labelled addresses that the trees learn from, chosen by hash.
MAX_LABELLED = 50_000
#: Weight of the overall share in that of a host ending.
PRIOR = 10
TREES, DEPTH = 20, 4

FEATURES = [
    "url_length", "host_length", "path_length", "depth", "host_parts", "digit_ratio", "sign_ratio", "entropy", "parameters",
    "top_share", "domain_share",
]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, number), F.lit("")) for number in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def match_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of a few rules that fits ``host`` and ``path``, and its verdict; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = text.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.startswith("path", F.lit(slash + path))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)
    signs = F.array_distinct(F.split(text, ""))

    def bits(sign: Column) -> Column:
        share = (size - F.length(F.replace(text, sign, F.lit("")))) / size
        return -share * F.log2(share)

    known = F.filter(signs, lambda sign: F.length(sign) > 0)
    return F.coalesce(F.aggregate(known, F.lit(0.0), lambda total, sign: total + bits(sign)), F.lit(0.0))


def _shape(urls: DataFrame) -> DataFrame:
    """Adds what can be told from one address, and its host's endings ``top`` and ``domain``."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))

    def found(pattern: str) -> Column:
        return F.length(url) - F.length(F.regexp_replace(url, pattern, ""))

    return (
        urls.withColumn("url_length", F.length(url))
        .withColumn("host_length", F.length("host"))
        .withColumn("path_length", F.length("path"))
        .withColumn("depth", F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit(""))))
        .withColumn("host_parts", F.size(F.split("host", r"\.")))
        .withColumn("digit_ratio", found("[0-9]") / size)
        .withColumn("sign_ratio", found("[-_~%]") / size)
        .withColumn("entropy", _entropy(url))
        .withColumn("parameters", found("="))
        .withColumn("top", F.substring_index("host", ".", -1))
        .withColumn("domain", F.substring_index("host", ".", -2))
    )


class UrlModel:
    """Trees over the shape of addresses, with the shares of blocked ones by host ending."""

    def __init__(self, labelled: DataFrame, limit: int = MAX_LABELLED):
        """Learns from up to ``limit`` different rows of ``url, blocked`` (true or false)."""
        rows = labelled.select("url", F.col("blocked").cast("double")).where("url is not null and blocked is not null").distinct()
        host, path = split_url(F.col("url"))
        sample = rows.orderBy(F.xxhash64("url"), "url", "blocked").limit(limit).withColumn("host", host).withColumn("path", path)
        known = materialize(_shape(sample))
        total, blocked = known.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
        self.share = blocked / total if total else 0.0
        # No more rows than the sample has.
        self.endings = {
            ending: materialize(known.groupBy(ending).agg(F.count("*").alias("seen"), F.sum("blocked").alias("bad")))
            for ending in ("top", "domain")
        }
        self.trees = None
        if 0 < self.share < 1:
            trees = GBTClassifier(featuresCol="features", labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, seed=7)
            learnt = self._add_shares(known, own=F.col("blocked")).select("blocked", *FEATURES)
            stages = [VectorAssembler(inputCols=FEATURES, outputCol="features")]
            self.trees = PipelineModel([*stages, trees.fit(stages[0].transform(learnt).repartition(1))])

    def _add_shares(self, rows: DataFrame, own: Column | None = None) -> DataFrame:
        """Adds the share of blocked addresses by host ending; a labelled row doesn't count towards its ``own``."""
        less = (F.lit(0), F.lit(0.0)) if own is None else (F.lit(1), own)
        for ending, table in self.endings.items():
            rows = rows.join(F.broadcast(table), ending, "left")
            seen, bad = F.coalesce(F.col("seen") - less[0], F.lit(0)), F.coalesce(F.col("bad") - less[1], F.lit(0.0))
            rows = rows.withColumn(f"{ending}_share", (bad + PRIOR * self.share) / (seen + PRIOR)).drop("seen", "bad")
        return rows

    def judge(self, urls: DataFrame) -> DataFrame:
        """Adds ``to_block`` to rows of ``key, url, host, path``."""
        if self.trees is None:
            return urls.withColumn("to_block", F.lit(self.share > 0.5))
        judged = self.trees.transform(self._add_shares(_shape(urls)))
        return judged.select(*urls.columns, (F.col("prediction") == 1).alias("to_block"))


def filter_urls(pages: DataFrame, model: UrlModel, rules: Sequence[tuple[str, str]] = tuple(RULES)) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``: ``allow`` or ``block``.

    A null address, or one without ``://``, has an empty host and path; the
    model judges it like any other that no rule fits.
    """
    host, path = split_url(F.col("url"))
    rows = pages.select("page_id", "url").withColumn("host", host).withColumn("path", path)
    rule, verdict = match_rule(rules)
    learnt = F.when(F.col("to_block"), "block").otherwise("allow")
    return model.judge(rows).select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learnt).alias("verdict"))


def label_by_words(urls: DataFrame, words: Sequence[str] = tuple(BLOCKED_WORDS)) -> DataFrame:
    """``url, blocked`` for different addresses: true where a part of the host's name is a listed word."""
    host, _ = split_url(F.col("url"))
    listed = F.arrays_overlap(F.split(host, r"[.-]"), F.array(*[F.lit(word) for word in words]))
    return urls.select("url", listed.alias("blocked")).where("url is not null").distinct()


def url_filter_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A verdict on the address of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return filter_urls(pages, UrlModel(label_by_words(pages)))
