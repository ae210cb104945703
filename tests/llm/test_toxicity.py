"""Decoding and scoring of disguised insults.  Texts, insults and labels are made up for the tests."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from procura.llm import toxicity

INSULTS = ["moron", "stupid", "idiot", "worthless"]
PLAIN = ["the", "weather", "is", "mild", "today", "and", "people", "walk", "along", "river", "with", "their", "children", "dogs"]


def made_up_rows() -> list[tuple]:
    draw = random.Random(4)
    rows = []
    for i in range(600):
        words, toxic = draw.choices(PLAIN, k=30), i % 3 == 0
        if toxic:
            words[draw.randrange(30)] = draw.choice(INSULTS)
        rows.append((i, " ".join(words), int(toxic), "clash", "clash"))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    rows = spark.createDataFrame(made_up_rows(), "doc_id long, text string, toxic int, score string, restored string")
    return rows.drop("toxic"), rows.select("doc_id", "toxic")


@pytest.fixture(scope="module")
def restorer(tables):
    return toxicity.Restorer(toxicity.learn_sequences(tables[0]))


@pytest.mark.parametrize("disguised, plain", [
    ("1d10t", "idiot"), ("$tup!d", "stupid"), ("i.d.i.o.t", "idiot"), ("m o r o n", "moron"), ("M0R0N!!", "moron"),
    ("idiooooot", "idiot"), ("w0rth1e$$", "worthless"), ("m*ron", "moron"), ("The weather, today.", "the weather today"), ("2025", "2025"),
])
def test_disguised_words_are_restored(restorer, disguised, plain):
    assert restorer.restore(disguised) == plain


def test_decoding_finds_the_likeliest_of_all_readings(restorer):
    def likelihood(readings: tuple) -> float:
        """Sum over the whole word, one character at a time, with nothing known before a word."""
        total, known = sum(cost for _, cost in readings), [0, 0, 0]
        for character in "".join(r for r, _ in readings) + "\n":
            kind = toxicity._kind(character)
            if kind or known[-1]:
                total += restorer.likely[((known[0] * 28 + known[1]) * 28 + known[2]) * 28 + kind]
            known = [*known[1:], kind] if kind else [0, 0, 0]
        return total

    for word in ("w1th", "th3", "d0g$", "r1v3r", "m!ld", "a.l0ng", "1s"):
        best = max(itertools.product(*(restorer._readings(c) for c in word)), key=likelihood)
        assert restorer.decode(word) == " ".join("".join(r for r, _ in best).split())


def test_sequences_are_counted_within_words():
    counts = toxicity.count_sequences(["ab", "a, b"]).reshape((28,) * 4)
    assert counts[0, 0, 0, 1] == 2 and counts[0, 0, 1, 2] == 1 and counts[0, 1, 2, 0] == 1 and counts[0, 0, 1, 0] == 1
    assert np.allclose(np.exp(toxicity.log_likelihoods(counts)).reshape(-1, 28).sum(axis=1), 1)


def test_held_out_and_disguised_insults_are_found(spark, tables):
    docs, labels = tables
    more = [(1000, "their children walk, you 1d10t"), (1001, "people walk m o r o n today"), (1002, "the dogs walk along"),
            (1003, None), (1004, ""), (1004, ""), (None, "stupid"), (1005, "river " * 50_000 + "$tupid")]
    docs = docs.unionByName(spark.createDataFrame(more, "doc_id long, text string"), allowMissingColumns=True)
    odd = labels.unionByName(spark.createDataFrame([(1, None), (5000, 1), (None, 1)], "doc_id long, toxic int")).union(labels.limit(3))
    found = toxicity.score_toxicity(docs, odd).join(labels, "doc_id", "left").collect()
    assert len(found) == docs.count()
    known = [r for r in found if r.held_out and r.toxic is not None]
    assert len(known) > 100 and all(r.predicted == r.toxic for r in known)
    assert sorted(r.doc_id for r in found if r.toxic is None and r.doc_id and r.predicted) == [1000, 1001, 1005]
    assert all(0 <= r.score <= 1 and (r.score >= 0.3) == bool(r.predicted) for r in found)


def test_empty_tables(tables):
    docs, labels = tables
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
    assert toxicity.score_toxicity(docs, labels.limit(0)).filter(F.col("predicted") == 1).count() == 0
