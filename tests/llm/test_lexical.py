"""Ranked search against scores computed for every document.  All texts are made up."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from procura.llm import lexical
from procura.session import run_folder

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def expected(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    counts = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs if doc_id is not None]
    number, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in queries:
        if item is not None:
            asked.setdefault(item, set()).update(terms(text))
    best = []
    for item, wanted in asked.items():
        scores = []
        for doc_id, c in counts:
            norm = 10 + 90 * c.total() * number // max(total, 1)
            gains = (math.floor(1000 * math.log((2 * number + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in wanted if c[t])
            scores.append((-sum(gains), doc_id))
        best += [(item, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(best)


def made_up_documents() -> list[tuple]:
    """Skewed words, copies that tie, null, empty, odd and very long texts, a repeated row."""
    draw = random.Random(12)
    words = [f"Wort{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    texts = [" ".join(draw.choices(words, weights, k=draw.choice([3, 30, 200]))) for _ in range(900)]
    texts += [texts[5]] * 15 + [None, "", " .,", "ÄÖ äö İx\x7fwort1", "wort2 " * 40_000]
    rows = [(i * 3 % 1009, t, "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[7], (None, "wort1 wort2", None, None)]


@pytest.mark.parametrize("shard_terms", [5_000, lexical.SHARD_TERMS])
def test_search_matches_scores_of_all_documents(spark, monkeypatch, shard_terms):
    monkeypatch.setattr(lexical, "SHARD_TERMS", shard_terms)
    monkeypatch.setattr(lexical, "QUERIES_AT_ONCE", 10)
    draw = random.Random(13)
    rows = made_up_documents()
    queries = [(i, " ".join(draw.choices([f"wort{i}" for i in range(310)], k=12))) for i in range(25)]
    queries += [(90, "WORT0 äö ÄÖ"), (91, None), (92, ""), (93, "nowhere"), (94, "wort299 wort0"), (94, "wort1"), (None, "wort3"), queries[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, term string, shard string").repartition(3)
    index = lexical.build_index(docs, run_folder(spark, "test_index"))
    found = lexical.search(index, spark.createDataFrame(queries, "item_id long, text string"), 7)
    assert sorted(map(tuple, found.collect())) == expected(rows, queries, 7)


def test_blocks_without_a_chance_are_not_decompressed(monkeypatch):
    scoring, lengths = lexical.Scoring(20_000, 2_000_000), np.full(20_000, 100, np.int32)
    read = []

    def postings(name: str, weight: int, docs: np.ndarray, counts: np.ndarray) -> lexical.Postings:
        starts = np.arange(0, len(docs), lexical.BLOCK)
        steps = np.diff(docs, prepend=0)
        steps[starts] = 0
        data, ends = lexical.pack_numbers(np.stack((steps, counts), axis=1).ravel())
        bounds = weight * scoring.gain(np.maximum.reduceat(counts, starts), np.full(len(starts), 100))
        return lexical.Postings(weight, docs[starts], ends[2 * np.append(starts[1:], len(docs)) - 1], bounds, data)

    whole = lexical.Postings.read
    monkeypatch.setattr(lexical.Postings, "read", lambda self, blocks=None: read.append(blocks) or whole(self, blocks))
    rare = postings("rare", 9000, np.arange(0, 20_000, 1000), np.arange(1, 21))
    common = postings("common", 5, np.arange(20_000), np.ones(20_000, np.int64))
    found, _ = lexical.best_documents([common, rare], lengths, scoring, 3)
    assert {17_000, 18_000, 19_000} <= set(found.tolist())
    assert read[0] is None and len(read[1]) <= 4 < len(common.firsts)


def test_numbers_survive_packing():
    numbers = np.array([0, 1, 127, 128, 16_383, 16_384, 2**31, 2**40, 5])
    assert lexical.unpack_numbers(lexical.pack_numbers(numbers)[0]).tolist() == numbers.tolist()


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.search(lexical.build_index(docs, run_folder(spark, "test_index")), queries).count() == 0
    some = lexical.build_index(spark.createDataFrame([(1, "a")], "doc_id long, text string"), run_folder(spark, "test_index"))
    assert lexical.search(some, queries.limit(0)).count() == 0
