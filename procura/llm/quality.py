"""Text quality by a factorisation machine.

A document is described by its hashed words, by statistics of its structure
(length, letter cases, digits, symbols, repeated words and lines) and by its
recorded length.  Besides a weight for each feature, the model learns a short
vector for each, and the product of two vectors weighs their interaction.
With the identity

    sum of x_i x_j <v_i, v_j> over i < j  =  (|sum x_i v_i|^2 - sum |x_i v_i|^2) / 2

a document is scored in time linear in its features.

The model is fitted on a bounded number of labelled documents; their feature
rows are small and of fixed width.  Scoring reads every whole text in the
task that holds it.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 6000
WORD_FEATURES = 1024
FACTORS = 8
STEPS = 250


def structure(text: str, recorded_length: float | None) -> list[float]:
    """Statistics of a text's structure, each between about 0 and 2, and its recorded length."""
    words, lines = text.split(), text.split("\n")
    size, count = max(len(text), 1), max(len(words), 1)
    upper = sum(map(str.isupper, words))
    letters = len(text.encode("ascii", "ignore").translate(None, b"0123456789!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~ \n\t\r"))
    marks = len(text.encode("ascii", "ignore").translate(None, b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 \n\t\r.,"))
    digits = sum(text.count(d) for d in "0123456789")
    most = Counter(words).most_common(1)[0][1] if words else 0
    recorded = recorded_length if recorded_length is not None and recorded_length >= 0 else 0.0
    return [
        math.log1p(len(text)) / 8, math.log1p(len(words)) / 6, size / count / 8, upper / count, letters / size,
        marks / size * 4, digits / size * 4, len(set(words)) / count, most / count, len(set(lines)) / len(lines),
        math.log1p(len(lines)) / 4, float(not words), math.log1p(recorded) / 8,
    ]


WIDTH = WORD_FEATURES + len(structure("", None))


def features(text: str | None, recorded_length: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of a document's features; a null text is an empty one."""
    text = text if isinstance(text, str) else ""
    recorded_length = None if recorded_length is None or math.isnan(recorded_length) else recorded_length
    slots = Counter(zlib.crc32(w) % WORD_FEATURES for w in text.encode("utf-8", "surrogatepass").lower().split())
    words = np.log1p(np.fromiter(slots.values(), np.float32, len(slots)))
    norm = float(np.sqrt((words**2).sum())) or 1.0
    index = np.concatenate((np.fromiter(slots, np.int64, len(slots)), np.arange(WORD_FEATURES, WIDTH)))
    return index, np.concatenate((words / norm, np.array(structure(text, recorded_length), np.float32)))


class Machine(NamedTuple):
    """A bias, a weight for each feature, and a vector for each feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, index: np.ndarray, values: np.ndarray) -> float:
        """Probability of label 1."""
        parts = values[:, None] * self.vectors[index]
        pairs = float((parts.sum(axis=0) ** 2 - (parts**2).sum(axis=0)).sum()) / 2
        raw = self.bias + float(values @ self.weights[index]) + pairs
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, raw))))


def fit(rows: np.ndarray, labels: np.ndarray, factors: int = FACTORS, steps: int = STEPS) -> Machine:
    """Fit a machine by gradient steps on the log loss, with Adam and a small penalty.

    Without labels every score is 0.5.
    """
    size = rows.shape[1]
    draw = np.random.default_rng(7)
    state = [np.zeros(1, np.float32), np.zeros(size, np.float32), draw.normal(0, 0.05, (size, factors)).astype(np.float32)]
    if not len(labels):
        return Machine(0.0, state[1], np.zeros_like(state[2]))
    first, second = [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state]
    squares = rows**2
    for step in range(1, steps + 1):
        bias, weights, vectors = state
        sums = rows @ vectors
        raw = bias + rows @ weights + ((sums**2) - squares @ vectors**2).sum(axis=1) / 2
        error = ((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) / len(labels)).astype(np.float32)
        slopes = [
            error.sum(keepdims=True),
            rows.T @ error + 1e-5 * weights,
            rows.T @ (error[:, None] * sums) - (squares.T @ error)[:, None] * vectors + 1e-5 * vectors,
        ]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            state[k] = state[k] - 0.05 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return Machine(float(state[0][0]), state[1], state[2])


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Machine:
    """Fit a machine on the ``most`` labelled documents whose ids have the smallest hashes.

    ``docs`` has ``doc_id``, ``text`` and ``n_chars``; ``labels`` has
    ``doc_id`` and ``quality``.  Labels that are null, or have no document,
    teach nothing.
    """

    @F.pandas_udf("binary")
    def described(texts: pd.Series, lengths: pd.Series) -> pd.Series:
        rows = []
        for text, length in zip(texts, lengths):
            row = np.zeros(WIDTH, np.float32)
            index, values = features(text, length)
            row[index] = values
            rows.append(row.tobytes())
        return pd.Series(rows, dtype=object)

    drawn = (
        labels.filter("quality is not null and doc_id is not null")
        .select("doc_id", "quality")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(most)
    )
    rows = docs.join(drawn, "doc_id").select("doc_id", described("text", F.col("n_chars").cast("double")).alias("x"), "quality")
    found = sorted(rows.collect())
    matrix = np.frombuffer(b"".join(r["x"] for r in found), np.float32).reshape(-1, WIDTH)
    return fit(matrix, np.array([r["quality"] for r in found], np.float32))


def held_out() -> Column:
    """Whether a document's label is kept from training: a third of all ids; rows without an id are not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    The score is the probability of good quality, from the text and its
    recorded length alone.  Null and empty texts get the score of an empty
    text.  Repeated rows are returned as often as they come.
    """
    machine = learn_quality(docs, labels.filter(~held_out()))

    @F.pandas_udf("double")
    def score(texts: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([machine.score(*features(t, n)) for t, n in zip(texts, lengths)], dtype=float)

    scored = docs.select("doc_id", held_out().alias("held_out"), score("text", F.col("n_chars").cast("double")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document in ``folder``."""
    return score_quality(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")))
