"""The Merkle manifest against a plain version that builds the tree node by node.  All rows are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from procura.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string, position string, size string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(*fields) -> str:
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def ways_up(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes``, and for each of them the siblings before and after on the way there."""
    ways, leaves = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        starts = range(0, len(nodes), 3)
        for i in starts:
            run = nodes[i : i + 3]
            for k in range(len(run)):
                for leaf in leaves[i + k]:
                    ways[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
        nodes, leaves = [digest(*nodes[i : i + 3]) for i in starts], [sum(leaves[i : i + 3], []) for i in starts]
    return nodes[0], ways


def expected(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, record(*r[:5]))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [ways_up([record(*r[:5]) for r in groups[name]]) for name in names]
    root, above = ways_up([top for top, _ in trees])
    found = []
    for name, (top, ways), more in zip(names, trees, above):
        for row, way in zip(groups[name], ways):
            back = record(*row[:4], row[5])
            for before, after in way + more:
                back = digest(before, back, after)
            found.append((row[0], record(*row[:5]), top, root, digest(*(b + a for b, a in way + more)), back, back == root))
    return found


def made_up_rows() -> list[tuple]:
    draw = random.Random(11)
    sources = ["a"] * 60 + ["b"] * 27 + ["ü", "", "z"] * 2 + [None] * 9 + ["lone"]
    texts = [None, "", "one\ntwo", "déjà vu", "\n", "x" * 5000]
    rows = [(i * 7 - 20, s, draw.choice(["en", None]), draw.choice([3, None]), draw.choice(texts)) for i, s in enumerate(sources)]
    rows += [rows[0], (None, "a", None, None, "no id")]
    return [(*r, r[4] if i % 2 else (r[4] or "").replace("\n", ""), "clash", "clash") for i, r in enumerate(rows)]


@pytest.mark.parametrize("levels", [2, merkle.LEVELS])
def test_manifest_matches_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "BLOCK", 3**levels)
    monkeypatch.setattr(merkle, "CHUNK", 20)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = merkle.audit_copies(docs, {"text": "received"}).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected(rows), key=str)
    assert 0 < sum(r.verified for r in found) < len(found)


def test_untouched_copies_hold_and_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    assert merkle.audit_copies(docs).filter(~F.col("verified")).count() == 0
    assert merkle.audit_copies(docs.limit(0)).count() == 0
