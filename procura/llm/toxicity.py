"""Toxicity of texts whose insults may be disguised: decode first, then score.

A disguised word is taken for a plain one sent through a noisy channel that
swaps letters for look-alikes (``1d10t``), puts marks or spaces between them
(``i.d i o t``) or repeats them (``idiooot``).  Each character of such a word
offers several readings; the Viterbi algorithm finds the likeliest way through
them under a model of character sequences, counted over all documents.  Plain
words have one reading and stay as they are.

The restored text is scored by a logistic model of the words and word beginnings
that tell toxic from clean documents.  It is fitted on a bounded number of
labelled documents; its weights are never negative, so no amount of clean text
hides an insult.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.session import shared_folder

#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 6000
#: Words and word beginnings in the model.
FEATURES = 1000
STARTS = range(3, 8)
#: Log-likelihood ratio of a telling feature, at least; chance seldom gives more.
LEAST_SURPRISE = 8.0
#: Log odds of a document without any telling word.
LEAST_BIAS = -4.0
THRESHOLD = 0.3

#: Letters that a character may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i",
    "|": "il", "+": "t", "€": "e", "(": "c", "*": "aeiou",
}
#: Log probabilities of the channel: a letter swapped for its look-alike, a mark between words or within one,
#: a letter repeated, and a digit that is a digit.
SWAPPED, PARTED, DROPPED, REPEATED, NUMBER = -1.0, -1.5, -1.0, -1.0, -5.0

#: Kinds of characters in the model: none (0), a to z without accents, any other letter.
KINDS = 28
OTHER = KINDS - 1
_LATIN = 0x250
_SPACED = re.compile(r"(?<!\S)[^\W_](?:[ ._-][^\W_]){2,}(?!\S)")
_RUNS = re.compile(r"(.)\1*", re.DOTALL)
#: Words whose restored form a worker remembers.
REMEMBERED_WORDS = 300_000


def _kind(character: str) -> int:
    base = unicodedata.normalize("NFD", character.lower())[0]
    return ord(base) - 96 if "a" <= base <= "z" else OTHER if character.isalpha() else 0


_KIND = np.array([*(_kind(chr(c)) for c in range(_LATIN)), OTHER], np.int64)


def count_sequences(texts: Iterator[str]) -> np.ndarray:
    """How often each sequence of four characters occurs; nothing before a word's start counts."""
    codes = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _KIND[np.minimum(codes, _LATIN)]
    kinds = np.concatenate(([0, 0, 0], kinds[(kinds > 0) | (np.roll(kinds, 1) > 0)]))
    first, second, third, fourth = (kinds[k : len(kinds) - 3 + k] for k in range(4))
    second = np.where(third == 0, 0, second)
    first = np.where(second == 0, 0, first)
    return np.bincount(((first * KINDS + second) * KINDS + third) * KINDS + fourth, minlength=KINDS**4)


def log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Log probability of each character after the three before it, backed by shorter sequences."""
    counts = counts.reshape((KINDS,) * 4).astype(float)
    likely = np.full(KINDS, 1 / KINDS)
    for known in range(4):
        seen = counts.sum(axis=tuple(range(3 - known)))
        likely = (seen + 5 * likely) / (seen.sum(axis=-1, keepdims=True) + 5)
    return np.log(likely).ravel()


class Restorer(dict):
    """Words and what they stand for; unknown words are decoded when first asked for."""

    def __init__(self, likely: np.ndarray) -> None:
        super().__init__()
        self.likely = likely.tolist()

    @staticmethod
    def _readings(run: str) -> list[tuple[str, float]]:
        """What a run of equal characters may stand for, with log probabilities."""
        character, size = run[0], len(run)
        if character.isalpha():
            return [(run, 0.0)] if size < 3 else [(character, REPEATED), (character * 2, REPEATED)]
        swapped = [(c * min(size, 2), SWAPPED) for c in LOOK_ALIKES.get(character, "")]
        return [*swapped, (" ", NUMBER)] if character.isdigit() else [*swapped, (" ", PARTED), ("", DROPPED)]

    def decode(self, word: str) -> str:
        """The likeliest reading of a word or of a run of spaced letters."""
        ways = {0: (0.0, None)}
        for run in [*(m.group() for m in _RUNS.finditer(word)), "\n"]:
            options = [("\n", 0.0)] if run == "\n" else self._readings(run)
            reached: dict[int, tuple[float, tuple | None]] = {}
            for context, (score, way) in ways.items():
                for reading, cost in options:
                    total, after = score + cost, context
                    for character in reading:
                        kind = int(_KIND[min(ord(character), _LATIN)])
                        if kind or after % KINDS:
                            total += self.likely[after * KINDS + kind]
                        after = (after * KINDS + kind) % KINDS**3 if kind else 0
                    if after not in reached or total > reached[after][0]:
                        reached[after] = total, (way, reading)
            ways = reached
        _, way = max(ways.values(), key=lambda found: found[0])
        pieces = []
        while way:
            way, piece = way
            pieces.append(piece)
        return " ".join("".join(reversed(pieces)).split())

    def __missing__(self, word: str) -> str:
        core = word.strip(".,;:?!\"'()#%&")
        plain = not core or core.isdigit() or (core.isalpha() and not re.search(r"(.)\1\1", core))
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = restored = core if plain else self.decode(core)
        return restored

    def restore(self, text: str | None) -> str:
        """A text in lower case with its disguised words decoded and without marks around words."""
        text = text.lower() if isinstance(text, str) else ""
        spaced = _SPACED.sub(lambda run: self.decode(run.group()), text)
        return " ".join(map(self.__getitem__, spaced.split()))


def learn_sequences(docs: DataFrame) -> np.ndarray:
    """The character model of all texts in ``docs``; its size is fixed."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(KINDS**4, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 500):
                total += count_sequences(batch["text"].iloc[at : at + 500])
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"sequence": seen, "n": total[seen]})

    counted = docs.filter("text is not null").select("text").mapInPandas(count, "sequence long, n long")
    found = counted.groupBy("sequence").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(KINDS**4)
    counts[found["sequence"].to_numpy()] = found["n"].to_numpy()
    return log_likelihoods(counts)


def features(restored: str) -> set[str]:
    """The words of a restored text, each ended by a space, and their beginnings."""
    words = set(restored.split())
    return {w + " " for w in words} | {w[:n] for w in words for n in STARTS if n < len(w)}


def fit(rows: np.ndarray, labels: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic model with weights of at least 0, by gradient steps with Adam."""
    state = np.zeros(rows.shape[1] + 1, np.float32)
    state[-1] = LEAST_BIAS
    first, second = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1 if len(labels) else 1):
        error = (1 / (1 + np.exp(-(rows @ state[:-1] + state[-1]))) - labels) / len(labels)
        slope = np.append(rows.T @ error + 1e-5 * state[:-1], error.sum()).astype(np.float32)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        state -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        state[:-1] = np.maximum(state[:-1], 0)
        state[-1] = max(state[-1], LEAST_BIAS)
    return state[:-1], float(state[-1])


def _surprise(toxic: str, clean: str, all_toxic: int, all_clean: int) -> Column:
    """Log-likelihood ratio of a feature's counts against one rate for all documents."""

    def part(hits: Column, size: int, rate: Column) -> Column:
        misses = F.lit(size) - hits
        return hits * F.log(F.greatest(hits, F.lit(0.5)) / (size * rate)) + F.when(
            misses > 0, misses * F.log(misses / (size * (1 - rate)))
        ).otherwise(0.0)

    rate = (F.col(toxic) + F.col(clean) + 0.5) / (all_toxic + all_clean + 1)
    return part(F.col(toxic), all_toxic, rate) + part(F.col(clean), all_clean, rate)


def learn_toxicity(docs: DataFrame, labels: DataFrame, likely: np.ndarray, most: int = TRAINING_ROWS) -> tuple[dict[str, float], float]:
    """Weights of telling features and the bias, from the ``most`` labelled documents with the smallest id hashes.

    Labels that are null, or have no document, teach nothing.  Without toxic or
    without clean documents there are no features.
    """
    shared_folder(docs.sparkSession)

    @F.pandas_udf("array<string>")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(likely)
        for texts in batches:
            yield pd.Series([list(features(restorer.restore(t))) for t in texts], dtype=object)

    drawn = (
        labels.filter("toxic is not null and doc_id is not null")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(most)
    )
    sample = docs.select("doc_id", "text").join(drawn, "doc_id").select("toxic", described("text").alias("features")).checkpoint()
    sizes = dict(sample.groupBy("toxic").count().collect())
    if not (sizes.get(0) and sizes.get(1)):
        return {}, LEAST_BIAS
    counts = (
        sample.select("toxic", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
        .filter(F.col("bad") * sizes[0] > F.col("good") * sizes[1])
        .withColumn("surprise", _surprise("bad", "good", sizes[1], sizes[0]))
    )
    told = counts.filter(F.col("surprise") >= LEAST_SURPRISE).orderBy(F.desc("surprise"), "feature").limit(FEATURES)
    names = [row["feature"] for row in told.select("feature").collect()]
    chosen = F.array_intersect("features", F.array(*map(F.lit, names)).cast("array<string>"))
    found = sample.select("toxic", F.array_sort(chosen).alias("features")).collect()
    place = {name: k for k, name in enumerate(names)}
    rows = np.zeros((len(found), len(names)), np.float32)
    for k, row in enumerate(sorted(found)):
        rows[k, [place[f] for f in row["features"]]] = 1
    weights, bias = fit(rows, np.array([row["toxic"] for row in sorted(found)], np.float32))
    return {name: float(w) for name, w in zip(names, weights) if w > 0}, bias


def held_out() -> Column:
    """Whether a document's label is kept from training: a quarter of all ids; rows without an id are not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted`` and the ``restored`` text of every document.

    The score is the probability that the text is toxic, from the restored
    text alone.  Null and empty texts get the score of an empty text.
    Repeated rows are returned as often as they come.
    """
    likely = learn_sequences(docs)
    weights, bias = learn_toxicity(docs, labels.filter(~held_out()), likely)

    @F.pandas_udf("score double, restored string")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(likely)
        for texts in batches:
            restored = [restorer.restore(t) for t in texts]
            raw = np.array([bias + sum(weights[f] for f in features(r) & weights.keys()) for r in restored], float)
            yield pd.DataFrame({"score": 1 / (1 + np.exp(-raw)), "restored": restored})

    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("found"))
    return scored.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"), "found.restored"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document in ``folder``."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return score_toxicity(docs, labels).drop("restored")
