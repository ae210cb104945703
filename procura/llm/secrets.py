"""Secrets in text: fixed patterns, and a Markov model for random strings.

Three patterns find values assigned to names such as ``password``, cloud
access keys and long hexadecimal strings.  Two character Markov models add
what the patterns miss: one knows how characters follow each other in random
strings, the other in ordinary identifiers and words.  A long string counts
as a secret if its log-likelihood ratio per character, random against
ordinary, exceeds a threshold.

The models are trained on labelled strings from all the documents: values
that the patterns found, and strings outside of them.  Everything runs
in built-in Spark expressions; the two models form one table of fixed size
that travels with the plan as a literal.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The names that ``assign`` looks for, with letters in either case.  The look-ahead skips
#: other places quickly.
NAMES = (
    "(?=[PpSsTtAa])([Pp][Aa][Ss][Ss](?:[Ww][Oo][Rr][Dd]|[Ww][Dd])|[Ss][Ee][Cc][Rr][Ee][Tt]"
    "|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
)
#: Kinds in the order in which spans with equal starts are listed: pattern, group that
#: holds the value, and fewest characters of that value.  Where the whole match is the
#: value, the pattern passes over shorter runs at once.
PATTERNS = {
    "assign": (NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": ("AKIA[A-Z0-9]{16}[A-Z0-9]*", 0, 20),
    "hex": ("[0-9a-f]{24}[0-9a-f]*", 0, 24),
}
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]

#: Characters that the models know.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
CANDIDATE = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
ORDINARY = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}"
#: Character pairs of a label that the models weigh as counted; more are scaled down to as many.
FULL_PAIRS = 600_000
#: Log-likelihood ratio per character from which a string counts as random.
THRESHOLD = 0.5
#: Different characters that a random string has at least, unlike a ruled line.
LEAST_CHARACTERS = 8


SEARCHED = {kind: pattern for kind, (pattern, _, _) in PATTERNS.items()} | {RANDOM: CANDIDATE}


def _with_matches(docs: DataFrame) -> DataFrame:
    """``docs`` with each kind's matches in the text and the text between them.

    They are columns of their own, so that a pattern runs over a text once.
    """
    text = F.coalesce("text", F.lit(""))
    hits = {f"_{kind}_hits": F.regexp_extract_all(text, F.lit(p), F.lit(0)) for kind, p in SEARCHED.items()}
    gaps = {
        f"_{kind}_gaps": F.when(F.size(f"_{kind}_hits") > 0, F.split(text, p, -1)) for kind, p in SEARCHED.items()
    }
    return docs.withColumns(hits).withColumns(gaps)


def _spans(kind: str) -> Column:
    """Spans (``start``, ``rank``, ``end``) of a kind's leftmost non-overlapping matches.

    The lengths of the text before and between matches give their places in
    code points.  A match with too short a value is dropped, but what it
    covers is not searched again.
    """
    hits, gaps = f"_{kind}_hits", f"_{kind}_gaps"
    pattern, group, least = PATTERNS.get(kind, (CANDIDATE, 0, 0))

    def place(state: Column, i: Column) -> Column:
        start = state["at"] + F.char_length(F.get(gaps, i))
        end = start + F.char_length(F.get(hits, i))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"))
        long_enough = F.char_length(F.regexp_extract(F.get(hits, i), pattern, group)) >= least
        spans = F.when(long_enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.from_json(F.lit("[]"), "array<struct<start:int,rank:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    walked = F.aggregate(F.sequence(F.lit(0), F.size(hits) - 1), start, place)["spans"]
    return F.when(F.size(hits) > 0, walked).otherwise(none)


def _labelled_strings(docs: DataFrame) -> DataFrame:
    """Distinct strings of the documents: values that the patterns find (``random``), and others."""
    matches = F.concat(*[F.regexp_extract_all("text", F.lit(p), F.lit(g)) for p, g, _ in PATTERNS.values()])
    strings = docs.select(matches.alias("secret"), F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0)).alias("any"))
    known = F.transform("secret", lambda v: F.regexp_extract(v, "^[A-Za-z0-9+/_=-]{12,}$", 0))
    labelled = lambda strings, label: F.transform(strings, lambda v: F.struct(F.lit(label).alias("random"), v.alias("string")))
    holds_secret = lambda string: F.exists("secret", lambda v: (v != "") & F.contains(string, v))
    both = F.concat(labelled(known, True), labelled(F.filter("any", lambda v: ~holds_secret(v)), False))
    return strings.select(F.explode(both).alias("s")).select("s.*").filter("string <> ''").distinct()


def learn_ratios(docs: DataFrame) -> list[list[float]]:
    """Log-likelihood ratios of each character after each other, random against ordinary.

    The models are fitted on the strings of all documents, so a single secret
    that a pattern finds is enough.  Without strings of both labels all
    ratios are 0, and no string counts as random.
    """
    place = F.explode(F.sequence(F.lit(1), F.char_length("string") - 1))
    pairs = (
        _labelled_strings(docs)
        .select("random", "string", place.alias("i"))
        .groupBy("random", F.col("string").substr(F.col("i"), F.lit(2)).alias("pair"))
        .count()
        .collect()
    )
    size = len(ALPHABET)
    counts = {label: [[0] * size for _ in range(size)] for label in (True, False)}
    for row in pairs:
        counts[row["random"]][ALPHABET.index(row["pair"][0])][ALPHABET.index(row["pair"][1])] += row["count"]
    if len({row["random"] for row in pairs}) < 2:
        return [[0.0] * size for _ in range(size)]
    random, ordinary = (_transitions(counts[label]) for label in (True, False))
    return [[math.log(r / o) for r, o in zip(*rows)] for rows in zip(random, ordinary)]


def _transitions(counts: list[list[int]], weight: float = 500.0) -> list[list[float]]:
    """Probabilities of each character after each other.

    Rare characters lean on how frequent the next one is after any other, so
    a few secrets among the ordinary strings do not pass for ordinary.  Counts
    are scaled down to ``FULL_PAIRS`` in all, so that this holds for any number
    of documents.
    """
    scale = min(1.0, FULL_PAIRS / sum(map(sum, counts)))
    counts = [[n * scale for n in row] for row in counts]
    total = sum(map(sum, counts))
    after_any = [0.9 * sum(column) / total + 0.1 / len(counts) for column in zip(*counts)]
    return [[(n + weight * a) / (sum(row) + weight) for n, a in zip(row, after_any)] for row in counts]


def _randomness(string: Column, ratios: list[list[float]]) -> Column:
    """Mean log-likelihood ratio of a string's characters, each after the one before it."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for row in ratios for x in row)), ",").cast("array<double>")
    index = lambda i: F.position(F.substring(string, i, F.lit(1)), F.lit(ALPHABET)) - 1
    total = F.aggregate(
        F.sequence(F.lit(1), F.char_length(string) - 1),
        F.lit(0.0),
        lambda acc, i: acc + F.get(table, index(i) * len(ALPHABET) + index(i + 1)),
    )
    return total / (F.char_length(string) - 1)


def find_secrets(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``base_spans`` and ``all_spans``: arrays of (``start``, ``rank``, ``end``).

    ``rank`` is the place of the span's kind in ``KINDS``; places count code
    points, the end is exclusive.  ``all_spans`` holds the pattern spans and
    those random strings that overlap none of them.  A null text has no spans.
    """
    ratios = learn_ratios(docs)
    found = _with_matches(docs).withColumn("base_spans", F.array_sort(F.concat(*[_spans(kind) for kind in PATTERNS])))
    found = found.withColumn("_candidates", _spans(RANDOM))
    clear = lambda c: ~F.exists("base_spans", lambda b: (b["start"] < c["end"]) & (b["end"] > c["start"]))
    string = lambda c: F.substring("text", c["start"] + 1, c["end"] - c["start"])
    varied = lambda c: F.size(F.array_distinct(F.split(string(c), ""))) >= LEAST_CHARACTERS
    random = lambda c: varied(c) & (_randomness(string(c), ratios) > threshold)
    added = F.filter("_candidates", lambda c: clear(c) & random(c))
    return found.select(*docs.columns, "base_spans", F.array_sort(F.concat("base_spans", added)).alias("all_spans"))


def _listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ","
    )


def secret_digest(docs: DataFrame) -> DataFrame:
    """Per document: matches of each pattern, a digest of their spans, and all spans as text."""
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["rank"] == KINDS.index(kind))).cast("long")
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(_listed("base_spans"), 256).alias("base_sha256"),
        _listed("all_spans").alias("spans"),
    )


def without_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """All documents, with each secret in their text replaced by ``mask``.

    Overlapping spans share one mask.  ``n_chars`` follows the new text where
    it changed; a null text stays null.
    """
    columns = docs.columns
    whole = docs.select(F.struct(*columns).alias("row"), "doc_id", "text")

    def cut(state: Column, span: Column) -> Column:
        before = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(before, F.lit(mask))))
            .otherwise(state["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(
        "all_spans", start, cut, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring("text", s["at"] + 1, F.char_length("text")))
    )
    changed = F.size("all_spans") > 0
    found = find_secrets(whole).select("row", changed.alias("changed"), F.when(changed, masked).otherwise(F.col("text")).alias("masked"))
    new = {
        "text": F.col("masked"),
        "n_chars": F.when(F.col("changed"), F.char_length("masked").cast("long")).otherwise(F.col("row.n_chars")),
    }
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document in ``folder``."""
    return secret_digest(spark.read.parquet(f"{folder}/documents.parquet"))
