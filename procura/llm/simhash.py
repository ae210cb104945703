"""Near-duplicate documents by SimHash and meet-in-the-middle ball hashing.

A document's fingerprint has 64 bits; a bit is set if it is set in more than
half of the hashes of the document's word shingles.  Two fingerprints that
differ in at most ``d`` bits have a common variant within ``d / 2`` flips of
each.  So every fingerprint emits all its variants within half the distance,
equal variants meet, and the fingerprints behind them are compared.

A 64-bit fingerprint has 2,081 variants within two flips.  They are not
shuffled one by one: variants are grouped by their leading bits, a
fingerprint travels once to each group that holds one of its variants (37
groups for 8 leading bits), and the task of the group lays out the variants
there.  Equal fingerprints are merged beforehand, so a large group of copies
travels as one.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.grouping import smallest_reachable
from procura.operators.graph import connected_components
from procura.session import shared_folder

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Fingerprints that one task compares at once, on average.
BUCKET_ROWS = 50_000
#: Variants laid out in memory at once; larger groups are split by further bits.
VARIANTS_AT_ONCE = 1 << 21


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as an unsigned number; 0 if it has no words.

    Letters A-Z are lower-cased and words end at ASCII white space, which is
    what ``bytes.lower`` and ``bytes.split`` do.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if isinstance(text, str) else []
    if not words:
        return 0
    joined = b" ".join(words)
    stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], stops[:-1] + 1))
    if len(words) > shingle_words:
        starts, stops = starts[: 1 - shingle_words or None], stops[shingle_words - 1 :]
    else:
        starts, stops = starts[:1], stops[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42) for a, b in zip(starts.tolist(), stops.tolist())), np.uint64, len(starts)
    )
    set_bits = np.zeros(64, np.int64)
    for block in range(0, len(hashes), 1 << 16):
        rows = np.unpackbits(hashes[block : block + (1 << 16)].view(np.uint8), bitorder="little")
        set_bits += rows.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0])


@lru_cache(maxsize=None)
def _flips(bits: int, count: int) -> np.ndarray:
    """Every mask with ``count`` of the lowest ``bits`` bits set."""
    return np.array(
        [sum(1 << i for i in chosen) for chosen in combinations(range(bits), count)], np.uint64
    )


def _collisions(prints, members, spent, bits, distance, out) -> None:
    """Pairs of members that share a variant with the group's leading bits.

    ``spent`` counts the flips a member needs to reach those bits; ``bits``
    are still free.  A group with too many variants is split by its next bit.
    Two members may meet if one of them took at most the shorter half.
    """
    radius = (distance + 1) // 2
    total = sum(int((spent == s).sum()) * sum(len(_flips(bits, n)) for n in range(radius - s + 1)) for s in range(radius + 1))
    if total > VARIANTS_AT_ONCE and bits > 1:
        next_bit = (prints[members] >> np.uint64(bits - 1)) & np.uint64(1)
        for side in (0, 1):
            cost = spent + (next_bit != side)
            near = cost <= radius
            _collisions(prints, members[near], cost[near], bits - 1, distance, out)
        return
    low = np.uint64((1 << bits) - 1)
    keys, owners = [], []
    for s in range(radius + 1):
        own = members[spent == s]
        for n in range(radius - s + 1) if len(own) else ():
            masks = _flips(bits, n)
            variants = (prints[own] & low)[:, None] ^ masks[None, :]
            keys.append(((variants << np.uint64(3)) | np.uint64(s + n)).ravel())
            owners.append(np.repeat(own, len(masks)))
    if not keys:
        return
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    variants = keys >> np.uint64(3)
    first = np.concatenate(([True], variants[1:] != variants[:-1]))
    head = np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))
    met = np.flatnonzero(~first & ((keys[head] & np.uint64(7)) <= distance - radius))
    if len(met):
        a, b = owners[head[met]], owners[met]
        right = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        pairs = np.unique(a[right].astype(np.int64) * len(prints) + b[right])
        out.append((pairs // len(prints), pairs % len(prints)))


def _linked_in_bucket(prefix_bits: int, distance: int):
    """A function that links the fingerprints of one group to the smallest document they reach there."""

    def linked(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("first_doc")
        prints = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
        spent = np.bitwise_count((prints >> np.uint64(64 - prefix_bits)) ^ np.uint64(key[0])).astype(np.int64)
        pairs: list = []
        _collisions(prints, np.arange(len(prints)), spent, 64 - prefix_bits, distance, pairs)
        a, b = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.empty(0, np.int64),) * 2
        label = smallest_reachable(len(prints), a, b)
        docs, moved = rows["first_doc"].to_numpy(np.int64), label != np.arange(len(prints))
        return pd.DataFrame({"doc": docs[moved], "other": docs[label[moved]]})

    return linked


def near_duplicate_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(``doc``, ``other``): links that join all fingerprints within ``max_distance`` bits.

    ``prints`` has one row per distinct ``fingerprint`` (long) with its
    smallest document id ``first_doc``.  Within a group of close fingerprints
    the links form a star instead of all pairs.
    """
    radius = (max_distance + 1) // 2
    count, prefix_bits = prints.count(), 8
    fan_out = lambda bits: sum(len(_flips(bits, n)) for n in range(radius + 1))
    while count * fan_out(prefix_bits) >> prefix_bits > BUCKET_ROWS:
        prefix_bits += 1
    masks = [int(m) for n in range(radius + 1) for m in _flips(prefix_bits, n)]
    near = F.explode(F.array(*[F.lit(m).cast("long") for m in masks]))
    return (
        prints.select("fingerprint", "first_doc", near.alias("mask"))
        .select(
            F.shiftrightunsigned("fingerprint", 64 - prefix_bits).bitwiseXOR(F.col("mask")).alias("bucket"),
            "fingerprint",
            "first_doc",
        )
        .groupBy("bucket")
        .applyInPandas(_linked_in_bucket(prefix_bits, max_distance), "doc long, other long")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``docs`` has ``doc_id`` and ``text``.  ``component_id`` is the smallest
    ``doc_id`` that can be reached over links of at most ``max_distance``
    bits.  Null and empty texts share fingerprint zero.  A row without an id
    takes the component of its fingerprint but links nothing by itself.
    Repeated rows are returned as often as they come.
    """
    shared_folder(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    hashed = docs.select("doc_id", simhash("text").alias("fingerprint")).checkpoint()
    prints = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")).checkpoint()
    links = near_duplicate_links(prints.filter("first_doc is not null"), max_distance)
    components = connected_components(links, "doc", "other")
    classes = prints.join(components, prints["first_doc"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "first_doc").alias("component_id")
    )
    return hashed.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame) -> DataFrame:
    """The documents that are first in their near-duplicate group, with all their columns.

    Rows without an id cannot be told apart and stay.  Of rows that repeat an
    id, one stays.
    """
    classes = near_duplicates(docs).filter("doc_id is not null").checkpoint()
    later = classes.filter("component_id <> doc_id").select("doc_id").distinct()
    repeated = classes.groupBy("doc_id").count().filter("count > 1").select("doc_id").checkpoint()
    first = docs.join(later, "doc_id", "left_anti").select(docs.columns)
    return first.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(
        first.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document in ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
