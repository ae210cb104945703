"""Language identification by rank-order profiles of character n-grams.

Each language is described by its most frequent n-grams of one to three
letters, in order of frequency.  A document's own most frequent n-grams are
ranked the same way, and its distance to a language sums how far each n-gram
is out of place there; an n-gram missing from the profile counts as one full
profile length.  The nearest language wins.

N-gram counts are summed over all training documents: every task sums its
own, then Spark adds them up per language.  Only the profiles, a fixed number
of n-grams for each language, reach the driver and the tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
UNKNOWN = "und"
SPACE = 32
#: N-grams gathered before a training task adds them to its counts.
FLUSH_NGRAMS = 4_000_000


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it is no letter."""
    return np.array(
        [ord(c.lower()[0]) if c.isalpha() else SPACE for c in map(chr, range(sys.maxunicode + 1))], np.uint32
    )


def ngrams(text: str | None) -> np.ndarray:
    """Codes of all n-grams of one to three characters within the words of a text.

    Words are runs of letters, with a space before and behind; an n-gram never
    spans two words.  Each character takes 21 bits of a code.
    """
    if not isinstance(text, str):
        return np.empty(0, np.uint64)
    letters = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    space = letters == SPACE
    chars = letters[~(space & np.roll(space, 1)) | (np.arange(len(letters)) == 0)].astype(np.uint64)
    if len(chars) < 3:
        return np.empty(0, np.uint64)
    one, gap = np.uint64(21), chars == SPACE
    pairs = (chars[:-1] << one) | chars[1:]
    return np.concatenate((chars[~gap], pairs, ((pairs[:-1] << one) | chars[2:])[~gap[1:-1]]))


def ranked(text: str | None, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams of a text, most frequent first, ties by code."""
    codes, counts = np.unique(ngrams(text), return_counts=True)
    return codes[np.argsort(-counts, kind="stable")[:size]]


def _count_by_language(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per language and n-gram of a task's documents, with its count."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    waiting: dict[str, list[np.ndarray]] = {}

    def flush() -> None:
        for lang, parts in waiting.items():
            codes, counts = np.unique(np.concatenate(parts), return_counts=True)
            if lang in totals:
                codes, where = np.unique(np.concatenate((totals[lang][0], codes)), return_inverse=True)
                counts = np.bincount(where, np.concatenate((totals[lang][1], counts))).astype(np.int64)
            totals[lang] = codes, counts
        waiting.clear()

    gathered = 0
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            waiting.setdefault(lang, []).append(found := ngrams(text))
            gathered += len(found)
            if gathered > FLUSH_NGRAMS:
                flush()
                gathered = 0
    flush()
    for lang, (codes, counts) in totals.items():
        yield pd.DataFrame({"lang": lang, "ngram": codes.view(np.int64), "n": counts})


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of each language in ``docs`` (``text``, ``lang``).

    Rows without a language or text teach nothing.  Without any training rows
    there are no profiles, and every text is predicted as unknown.
    """
    counts = (
        docs.select("text", "lang")
        .filter("lang is not null and text is not null")
        .mapInPandas(_count_by_language, "lang string, ngram long, n long")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    profiles: dict[str, list[int]] = {}
    for row in counts.withColumn("place", place).filter(F.col("place") <= size).orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["ngram"])
    return {lang: np.array(codes, np.int64).view(np.uint64) for lang, codes in profiles.items()}


def predictor(profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE):
    """A column function from texts to ``lang_pred`` and ``score``.

    The score is 1 when all n-grams of a text are in place in the predicted
    profile and 0 when none of them occurs there.  A text that is null or has
    no letter is ``und`` with score 0; ties go to the first language by name.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([profiles[n] for n in names])) if names else np.empty(0, np.uint64)
    places = np.full((len(known) + 1, len(names)), size, np.int64)
    for k, name in enumerate(names):
        places[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))

    def nearest(text: str | None) -> tuple[str, float]:
        own = ranked(text, size)
        if not len(own) or not names:
            return UNKNOWN, 0.0
        at = np.searchsorted(known, own)
        at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != own)] = len(known)
        there = places[at]
        out_of_place = np.where(there == size, size, np.abs(there - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(out_of_place.argmin())
        return names[best], 1.0 - float(out_of_place[best]) / (size * len(own))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(t) for t in texts], columns=["lang_pred", "score"])

    return predict


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of all ids; rows without an id are not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document.

    Profiles are learned from the documents that are not held out; the
    prediction reads the text alone.  Repeated rows are returned as often as
    they come.
    """
    predict = predictor(learn_profiles(docs.filter(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), predict("text").alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose text belongs to a learned language, with all their columns.

    Texts that are null, have no letter or share no n-gram with any profile go.
    """
    predict = predictor(learn_profiles(docs.filter(~held_out())))
    return docs.filter(predict("text")["score"] > 0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document in ``folder``."""
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet"))
