"""Personal data in texts: fixed formats, and identifiers learnt from the words before them.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
format. They are the seeds of a bootstrap: the words that stand before seeds
become patterns, a pattern is trusted as far as the different values after it
are known identifiers, and the values after trusted patterns (runs with a digit
that no format covers) count as identifiers in the next round. The graph of
patterns and values is scored by joins and sums; everything runs as built-in
SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.operators.materialize import materialize

#: Formats in the order in which kinds of equal start are listed. A run that fails its check is dropped whole.
#: ``\G`` and the look-behind only keep the search from trying every start inside a run.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a format to be searched for at all.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
LEARNT = "id"
KINDS = [*FORMATS, LEARNT]
#: A run of other characters than white space with a digit.
VALUE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
#: Rounds of scoring patterns by values and values by patterns.
ROUNDS = 3
#: Different values that a pattern needs, and the trust at which its values count.
MIN_VALUES = 8
MIN_TRUST = 0.7
#: Up to so many trusted patterns are sent to every task; more are joined.
HELD_PATTERNS = 10_000


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    return F.element_at(F.transform(F.array(value), use), 1)


def _runs(text: Column, pattern: str) -> Column:
    """``start, end, value`` of each match, in code points: the text between matches gives the places."""
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def place(gaps: Column) -> Column:
        def add(done: Column, value: Column, at: Column) -> Column:
            start = done["end"] + F.length(F.get(gaps, at))
            end = start + F.length(value)
            span = F.struct(start.alias("start"), end.alias("end"), value.alias("value"))
            return F.struct(end.alias("end"), F.array_append(done["spans"], span).alias("spans"))

        values = F.transform(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda value, at: F.struct(value.alias("value"), at.alias("at"))
        )
        first = F.struct(F.lit(0).alias("end"), none.alias("spans"))
        return F.aggregate(values, first, lambda done, x: add(done, x["value"], x["at"]), lambda done: done["spans"])

    return _with(F.split(text, pattern, -1), place)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, -at, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(at % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        return _with(_digits(value), lambda d: F.when(F.length(d).between(14, 19), _passes_luhn(d)).otherwise(F.lit(False)))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def format_spans(text: Column) -> Column:
    """``start, kind, end, value`` of everything with a known format, by start and then kind."""
    return F.array_sort(F.concat(*[_spans_of(text, kind) for kind in FORMATS]))


def _spans_of(text: Column, kind: str) -> Column:
    found = F.filter(_runs(text, FORMATS[kind]), lambda run: _is_valid(kind, run["value"]))
    return F.when(text.rlike(HINTS[kind]), F.transform(found, lambda run: _span(run, kind))).otherwise(_no_spans())


def _span(run: Column, kind: str) -> Column:
    number = F.lit(KINDS.index(kind))
    return F.struct(run["start"].alias("start"), number.alias("kind"), run["end"].alias("end"), run["value"].alias("value"))


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")


def _other_values(text: Column, spans: Column) -> Column:
    """Runs with a digit that touch no span of a known format."""
    free = lambda run: ~F.exists(spans, lambda span: (span["start"] < run["end"]) & (run["start"] < span["end"]))
    return F.when(text.rlike("[0-9]"), F.filter(_runs(text, VALUE), free)).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string>>")
    )


def _pattern(text: Column, start: Column) -> Column:
    """The word before a place in a text, in lower case and without its punctuation."""
    before = F.substring(text, F.greatest(start - 39, F.lit(1)), F.least(start, F.lit(40)))
    return F.lower(F.regexp_extract(before, r"([^\s\p{Punct}]+)[\s\p{Punct}]*$", 1))


def _seeds(spans: str, score: float) -> Column:
    return F.transform(
        spans, lambda x: F.struct(x["start"].alias("start"), x["value"].alias("value"), F.lit(score).alias("seed"))
    )


def learn_patterns(docs: DataFrame) -> DataFrame:
    """``pattern``: the words after which values count as identifiers."""
    text = F.coalesce("text", F.lit(""))
    mentions = (
        docs.select(text.alias("text"))
        .where(F.col("text").rlike("[0-9@]"))
        .select("text", format_spans(F.col("text")).alias("spans"))
        .select("text", "spans", _other_values(F.col("text"), F.col("spans")).alias("others"))
        .select("text", F.explode(F.concat(_seeds("spans", 1.0), _seeds("others", 0.0))).alias("found"))
        .select(_pattern(F.col("text"), F.col("found.start")).alias("pattern"), "found.value", "found.seed")
    )
    graph = materialize(mentions.where("pattern <> ''").groupBy("pattern", "value").agg(F.max("seed").alias("seed")))
    scores = graph.groupBy("value").agg(F.max("seed").alias("score"))
    for _ in range(ROUNDS):
        trust = (
            graph.join(scores, "value")
            .groupBy("pattern")
            .agg(F.count("*").alias("values"), (F.sum("score") / (F.count("*") + 1)).alias("trust"))
            .where((F.col("values") >= MIN_VALUES) & (F.col("trust") >= MIN_TRUST))
        )
        # A value is an identifier unless every pattern before it errs.
        doubt = F.exp(F.sum(F.log(1 - F.least(F.coalesce("trust", F.lit(0.0)), F.lit(0.999)))))
        scores = materialize(
            graph.join(trust, "pattern", "left").groupBy("value").agg(F.greatest(F.max("seed"), 1 - doubt).alias("score"))
        )
    return trust.select("pattern")


def _with_patterns(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` with ``patterns``: all trusted patterns, or those in the text where they are many."""
    few = trusted.limit(HELD_PATTERNS + 1).agg(F.array_sort(F.collect_list("pattern"))).first()[0]
    if len(few) <= HELD_PATTERNS:
        return docs.withColumn("patterns", F.split(F.lit(" ".join(few)), " ") if few else F.array().cast("array<string>"))
    text = F.coalesce("text", F.lit(""))
    # Texts whose keys are equal by chance share their patterns, which does no harm: all are trusted.
    met = (
        docs.select(text.alias("text"))
        .where(F.col("text").rlike("[0-9]"))
        .select("text", _other_values(F.col("text"), format_spans(F.col("text"))).alias("others"))
        .select(F.xxhash64("text").alias("text_key"), "text", F.explode("others.start").alias("start"))
        .select("text_key", _pattern(F.col("text"), F.col("start")).alias("pattern"))
        .distinct()
        .join(trusted, "pattern")
        .groupBy("text_key")
        .agg(F.collect_set("pattern").alias("patterns"))
    )
    return docs.withColumn("text_key", F.xxhash64(text)).join(met, "text_key", "left").drop("text_key")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``personal_data``: an array of ``start, kind, end, value`` by start and kind.

    Places are code points, the end exclusive; ``kind`` counts through ``KINDS``.
    A null text is an empty one. Spans of one kind never overlap.
    """
    text = F.coalesce("text", F.lit(""))

    def learnt(spans: Column) -> Column:
        known = F.filter(_other_values(text, spans), lambda run: F.array_contains("patterns", _pattern(text, run["start"])))
        named = F.transform(known, lambda run: _span(run, LEARNT))
        return F.array_sort(F.concat(spans, named))

    found = F.when(text.rlike("[0-9@]"), _with(format_spans(text), learnt)).otherwise(_no_spans())
    return _with_patterns(docs, learn_patterns(docs)).withColumn("personal_data", found).drop("patterns")


def mask_personal_data(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets."""

    def hide(done: Column, span: Column) -> Column:
        start, end = done["end"], F.greatest(done["end"], span["end"])
        between = F.substring(text, start + 1, F.greatest(span["start"] - start, F.lit(0)))
        name = F.when(span["start"] >= start, F.concat(F.lit("<"), _kind(span), F.lit(">"))).otherwise("")
        return F.struct(end.alias("end"), F.concat(done["text"], between, name).alias("text"))

    first = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    masked = F.aggregate(
        spans, first, hide, lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text)))
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def _kind(span: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", _kind(x), x["start"].cast("string"), x["end"].cast("string"))), ",")


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's counts and places of personal data."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "personal_data")
    spans = F.col("personal_data")
    count = lambda kind: F.size(F.filter(spans, lambda x: x["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in FORMATS],
        F.sha2(_listed(F.filter(spans, lambda x: x["kind"] < len(FORMATS))), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )


def keep_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its personal data masked and ``n_chars`` to match."""
    packed = docs.select("text", F.struct("*").alias("document"))
    masked = find_personal_data(packed).select("document", mask_personal_data(F.col("text"), F.col("personal_data")).alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast(docs.schema["n_chars"].dataType)}
    return masked.select(*[new.get(c, F.col("document")[c]).alias(c) for c in docs.columns])
