"""Remove passages that an earlier document already has.

Every word of a text starts a suffix.  In a tree of all suffixes, the inner
nodes at a depth of 13 words or more are the passages that repeat.  The tree is
built in parts, each small enough for one task:

1. Documents are grouped into shards of consecutive ids.  Each shard sends short
   hashes of its distinct suffixes, cut at 13 words, and learns which of them
   other shards may have too.  All others are leaves right below the depth that
   matters and need no tree.
2. The remaining suffixes are sent as words, once from each shard.  Prefixes of
   as many words as needed part them, in the order of their words, into groups
   that fit a task.  Each group is a subtree, held as its sorted suffixes: those
   under one deep node lie side by side.
3. Below a deep node, the first shard holds the first document.  All other
   shards get the suffix back and remove it; within a shard, the documents are
   compared directly.  Overlapping suffixes join up to whole passages.

Hashes only rule suffixes out; what is removed was compared word by word.  A
passage that very many documents share arrives once from each shard, so neither
documents nor passages can crowd one task.
"""

from __future__ import annotations

from bisect import bisect_left
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_WORDS = 13
#: Text in one shard, text whose hashes meet in one task, and text whose suffixes share a subtree, in bytes, about.
SHARD_BYTES = 8 << 20
PARTITION_BYTES = 32 << 20
SUBTREE_BYTES = 8 << 20
#: Suffixes drawn for each subtree to place its borders.
DRAWS_PER_SUBTREE = 20
SPACE = r"[\x20\x09-\x0D]+"
LAST = (1 << 63) - 1


class Suffixes(NamedTuple):
    """The words of some texts, one after another, and the suffixes of at least one window's length."""

    dictionary: pa.Array
    words: np.ndarray  # places in the dictionary
    counts: np.ndarray  # words of each text
    starts: np.ndarray  # first word of each suffix
    owner: np.ndarray  # text of each suffix
    hashes: np.ndarray  # of each suffix's window


def read_suffixes(texts: pa.Array | pa.ChunkedArray, window: int) -> Suffixes:
    """Split texts at ASCII white space and hash every run of ``window`` words, each distinct word once."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
    coded = split.flatten().dictionary_encode()
    words = coded.indices.to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    filled = pc.not_equal(coded.dictionary, "").to_numpy(zero_copy_only=False)[words]
    words, owner = words[filled], owner[filled]
    codes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))[words]
    n = max(len(words) - window + 1, 0)
    hashes = np.zeros(n, np.uint64)
    for k in range(window):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    starts = np.flatnonzero(owner[:n] == owner[window - 1 :]) if n else np.zeros(0, np.int64)
    return Suffixes(coded.dictionary, words, np.bincount(owner, minlength=len(texts)), starts, owner[starts], hashes[starts])


def equal_windows(read: Suffixes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The first suffix of each distinct window, and the distinct window of each suffix, compared word by word."""
    _, first, group = np.unique(read.hashes, return_index=True, return_inverse=True)
    copies = np.flatnonzero(first[group] != np.arange(len(group)))
    here, there = read.starts[copies], read.starts[first[group[copies]]]
    if any((read.words[here + k] != read.words[there + k]).any() for k in range(window)):
        # Different windows share a hash: tell them apart by their words.
        spelled = np.column_stack([read.words[read.starts + k] for k in range(window)])
        _, first, group = np.unique(spelled, axis=0, return_index=True, return_inverse=True)
    return first, group.reshape(-1)


def partition_keys(hashes: np.ndarray, partitions: int) -> np.ndarray:
    """For each hash its partition, chosen by the lower half, and below that the upper half."""
    part = (hashes & np.uint64(0xFFFFFFFF)) * np.uint64(partitions) >> np.uint64(32)
    return part << np.uint64(32) | hashes >> np.uint64(32)


def distinct(keys: np.ndarray, partitions: int) -> tuple[np.ndarray, list[int]]:
    """The distinct keys, sorted, and where each partition starts and the last ends."""
    keys = np.sort(keys)
    if len(keys):
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return keys, np.searchsorted(keys, np.arange(partitions + 1, dtype=np.uint64) << np.uint64(32)).tolist()


def compress(data: bytes) -> bytes:
    return pa.Codec("zstd", compression_level=3).compress(data, asbytes=True)


def _send_hashes(partitions: int, window: int):
    """A function that sends the distinct hashes of a shard to their partitions, as steps between their upper halves."""

    def send(key: tuple, docs: pa.Table) -> pa.Table:
        keys, edges = distinct(partition_keys(read_suffixes(docs["text"], window).hashes, partitions), partitions)
        halves = keys.astype(np.uint32)
        parts = [p for p in range(partitions) if edges[p] < edges[p + 1]]
        steps = [np.diff(halves[edges[p] : edges[p + 1]], prepend=np.uint32(0)) for p in parts]
        return pa.table({
            "part": pa.array(parts, pa.int32()),
            "shard": pa.array([key[0].as_py()] * len(parts), pa.int32()),
            "n_hashes": pa.array(map(len, steps), pa.int32()),
            "steps": pa.array([compress(s.tobytes()) for s in steps], pa.binary()),
        })

    return send


def _mark_shared(key: tuple, sent: pa.Table) -> pa.Table:
    """For each shard, one bit for each hash it sent: whether the hash came more than once."""
    counts = sent["n_hashes"].to_pylist()
    steps = [pa.decompress(s, 4 * n, codec="zstd", asbytes=True) for s, n in zip(sent["steps"].to_pylist(), counts)]
    hashes = np.concatenate([np.cumsum(np.frombuffer(s, np.uint32), dtype=np.uint32) for s in steps])
    order = np.argsort(hashes)
    equal = hashes[order[1:]] == hashes[order[:-1]]
    shared = np.zeros(len(hashes), bool)
    shared[order[1:][equal]] = True
    shared[order[:-1][equal]] = True
    edges = np.cumsum([0, *counts]).tolist()
    return pa.table({
        "shard": sent["shard"].cast(pa.int32()),
        "part": sent["part"].cast(pa.int32()),
        "shared": pa.array([np.packbits(shared[a:b]).tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
    })


def _send_suffixes(partitions: int, borders: list[bytes], window: int):
    """A function that sends a shard's suffixes that others may have to their subtrees, sorted, as words."""

    def send(docs: pa.Table, marks: pa.Table) -> pa.Table:
        read = read_suffixes(docs["text"], window)
        first, _ = equal_windows(read, window)
        keys = partition_keys(read.hashes, partitions)
        sent, edges = distinct(keys, partitions)
        shared = np.zeros(len(sent), bool)
        for part, bits in zip(marks["part"].to_pylist(), marks["shared"].to_pylist()):
            a, b = edges[part], edges[part + 1]
            shared[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
        chosen = np.flatnonzero(shared[np.searchsorted(sent, keys[first])])
        lists = pa.LargeListArray.from_arrays([0, len(read.words)], read.dictionary.take(pa.array(read.words)))
        text = pc.binary_join(lists, pa.scalar(" ", pa.large_string()))[0].as_buffer().to_pybytes()
        lengths = pc.binary_length(read.dictionary).to_numpy(zero_copy_only=False)
        edge = np.concatenate(([0], np.cumsum(lengths[read.words] + 1)))
        starts = read.starts[first[chosen]]
        suffixes = [text[a:b] for a, b in zip(edge[starts].tolist(), (edge[starts + window] - 1).tolist())]
        order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        suffixes, chosen = [suffixes[i] for i in order], chosen[order].astype(np.int32)
        cuts = [0, *(bisect_left(suffixes, border) for border in borders), len(suffixes)]
        rows = [(tree, a, b) for tree, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        joined = [b"\n".join(suffixes[a:b]) for _, a, b in rows]
        shard = docs["shard"][0].as_py() if len(docs) else None
        return pa.table({
            "subtree": pa.array([tree for tree, _, _ in rows], pa.int32()),
            "shard": pa.array([shard] * len(rows), pa.int32()),
            "n_bytes": pa.array(map(len, joined), pa.int64()),
            "suffixes": pa.array([compress(j) for j in joined], pa.binary()),
            "numbers": pa.array([chosen[a:b].tobytes() for _, a, b in rows], pa.binary()),
        })

    return send


def under_deep_nodes(suffixes: list[bytes]) -> list[int]:
    """Places of the suffixes that share a deep node with an earlier one of the list.

    Sorting brings the suffixes below a node side by side, in the order of the list.
    """
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    return [b for a, b in zip(order, order[1:]) if suffixes[a] == suffixes[b]]


def _not_first(key: tuple, sent: pa.Table) -> pa.Table:
    """For each shard, the numbers of the suffixes in this subtree that an earlier shard has too."""
    sent = sent.sort_by("shard")
    suffixes: list[bytes] = []
    edges = [0]
    for data, size in zip(sent["suffixes"].to_pylist(), sent["n_bytes"].to_pylist()):
        suffixes += pa.decompress(data, size, codec="zstd", asbytes=True).split(b"\n")
        edges.append(len(suffixes))
    late = np.zeros(len(suffixes), bool)
    late[under_deep_nodes(suffixes)] = True
    numbers = [np.frombuffer(n, np.int32)[late[a:b]] for n, a, b in zip(sent["numbers"].to_pylist(), edges, edges[1:])]
    return pa.table({"shard": sent["shard"].cast(pa.int32()), "late": pa.array([n.tobytes() for n in numbers], pa.binary())})


def _remove(window: int):
    """A function that removes late suffixes from a shard's documents."""

    def remove(docs: pa.Table, late: pa.Table) -> pa.Table:
        read = read_suffixes(docs["text"], window)
        windows, group = equal_windows(read, window)
        place, counts = docs["place"].to_numpy(), read.counts
        elsewhere = np.zeros(len(windows), bool)
        for numbers in late["late"].to_pylist():
            elsewhere[np.frombuffer(numbers, np.int32)] = True
        first = np.full(len(windows), LAST)
        np.minimum.at(first, group, place[read.owner])
        gone = read.starts[(first[group] < place[read.owner]) | elsewhere[group]]
        edges = np.zeros(int(counts.sum()) + 1, np.int64)
        np.add.at(edges, gone, 1)
        np.add.at(edges, gone + window, -1)
        keep = np.cumsum(edges[:-1]) == 0
        stops = np.cumsum(counts)
        texts = []
        for text, start, stop in zip(docs["text"].to_pylist(), (stops - counts).tolist(), stops.tolist()):
            words = (text or "").encode().split()
            kept = words if keep[start:stop].all() else [w for w, k in zip(words, keep[start:stop].tolist()) if k]
            texts.append(b" ".join(kept).decode())
        kept_before = np.concatenate(([0], np.cumsum(keep)))
        return pa.table({
            "doc_id": docs["doc_id"],
            "n_words": pa.array(counts.astype(np.int64)),
            "n_removed": pa.array(counts - (kept_before[stops] - kept_before[stops - counts])),
            "text": pa.array(texts, pa.string()),
        })

    return remove


def subtree_borders(docs: DataFrame, subtrees: int, size: int) -> list[bytes]:
    """Prefixes that part the suffixes of all texts into ``subtrees`` groups of about equal size.

    They come from suffixes drawn at random places, more from longer texts, and
    are cut to the fewest words that tell each from the one before.  They decide
    only which task a suffix goes to.
    """
    draw = F.xxhash64("doc_id", "text")
    share = F.octet_length("text") * F.lit(DRAWS_PER_SUBTREE * subtrees / max(size, 1))
    place = F.pmod(draw, F.greatest(F.length("text"), F.lit(1))) + 1
    passage = F.split(F.substring("text", place.cast("int"), F.lit(100)), SPACE)
    drawn = docs.filter(F.pmod(draw, F.lit(1 << 30)) < share * (1 << 30)).select(F.array_join(F.slice(passage, 2, 20), " "))
    ordered = sorted(row[0].encode() for row in drawn.collect())
    borders: list[bytes] = []
    for k in range(1, subtrees):
        words, before = ordered[k * len(ordered) // subtrees].split(b" ") if ordered else [], borders[-1] if borders else b""
        border = next((p for n in range(len(words)) if (p := b" ".join(words[: n + 1])) > before), before)
        if border > before:
            borders.append(border)
    return borders


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``text`` that is left of every document.

    A word goes if it lies in a run of ``window`` words that also occurs in a
    document with a smaller id; runs are judged on the texts as they came.
    The remaining words are joined by one space.  A null text has no words.
    Rows that repeat an id leave each other alone; rows without an id come
    after all others.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards, partitions = size // SHARD_BYTES + 1, size // PARTITION_BYTES + 1
    shares = F.lit([k / shards for k in range(1, shards)] or [1.0])
    bounds = np.array(docs.agg(F.percentile_approx("doc_id", shares, 20 * shards + 10_000)).first()[0] or [], np.int64)

    @F.pandas_udf("int")
    def shard(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, places.to_numpy(np.int64), side="left").astype(np.int32))

    placed = docs.select("doc_id", F.coalesce("doc_id", F.lit(LAST)).alias("place"), "text").withColumn("shard", shard("place"))
    shared = (
        placed.groupBy("shard")
        .applyInArrow(_send_hashes(partitions, window), "part int, shard int, n_hashes int, steps binary")
        .groupBy("part")
        .applyInArrow(_mark_shared, "shard int, part int, shared binary")
    )
    borders = subtree_borders(docs, size // SUBTREE_BYTES + 1, size)
    late = (
        placed.groupBy("shard")
        .cogroup(shared.groupBy("shard"))
        .applyInArrow(
            _send_suffixes(partitions, borders, window), "subtree int, shard int, n_bytes long, suffixes binary, numbers binary"
        )
        .groupBy("subtree")
        .applyInArrow(_not_first, "shard int, late binary")
    )
    return placed.groupBy("shard").cogroup(late.groupBy("shard")).applyInArrow(
        _remove(window), "doc_id long, n_words long, n_removed long, text string"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document in ``folder``, as a digest of its remaining words."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
