"""Ranked text search with an inverted index and Block-Max MaxScore.

``build_index`` cuts the documents into shards of bounded size.  A shard has
one row for each of its terms: the documents that hold it, compressed in
blocks, and for each block the highest count and the shortest document in it,
which bound what any document of the block can score.

``search`` brings the lists that the queries need to one task per shard and
block of queries.  A query reads whole lists from the highest bound down, until
all others together cannot lift a new document among the best; those lists are
the essential ones.  In the rest only documents found so far are looked up,
and only where the bound of their block leaves them a chance, so most blocks
are never decompressed.  Each shard hands on its best ``k`` documents, and
Spark merges them.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.session import run_folder

#: Terms in a shard, repeats included, before it is closed after a document.
SHARD_TERMS = 2_000_000
#: Documents in a compressed block of a list.
BLOCK = 128
#: Queries that are answered together.
QUERIES_AT_ONCE = 1000

INDEX_SCHEMA = "shard long, term string, df long, terms long, blocks binary, postings binary"
#: What the index says of each block: first document, highest count, shortest length, end of its bytes.
BLOCK_FIELDS = 4

#: ASCII bytes to terms: letters in lower case, digits as they are, all else a space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str) -> Column:
    """All terms of a text column: runs of digits, letters and characters beyond ASCII, with only A-Z in lower case."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(r"[0-9a-z\x{80}-\x{10FFFF}]+"), F.lit(0))


def pack_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers as bytes of 7 bits, low ones first and all but the last marked; and where each ends."""
    sizes = np.ones(len(values), np.int64)
    for bits in range(7, 64, 7):
        sizes += values >= 1 << bits
    ends = np.cumsum(sizes)
    data = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    for k in range(int(sizes.max(initial=0))):
        has = sizes > k
        data[(ends - sizes)[has] + k] = (values[has] >> 7 * k) & 127 | np.where(sizes[has] > k + 1, 128, 0)
    return data, ends


def unpack_numbers(data: np.ndarray) -> np.ndarray:
    """The numbers that ``pack_numbers`` packed."""
    ends = np.flatnonzero(data < 128)
    if len(ends) == len(data):
        return data.astype(np.int64)
    starts = np.concatenate(([0], ends[:-1] + 1))
    place = np.arange(len(data)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, starts)


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Slices of ``data`` up to each of ``ends`` (in bytes) as binary values."""
    offsets = np.concatenate(([0], ends)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def _shard(shard: int, ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
    """The index of some documents; the row of the empty term lists the documents and their lengths."""
    split = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).cast(pa.string()))
    words = split.flatten()
    owner = np.repeat(np.arange(len(ids)), pc.list_value_length(split).to_numpy())
    real = pc.greater(pc.binary_length(words), 0)
    owner, coded = owner[real.to_numpy(zero_copy_only=False)], words.filter(real).dictionary_encode()
    lengths = np.bincount(owner, minlength=len(ids))
    pairs, counts = np.unique(coded.indices.to_numpy().astype(np.int64) * len(ids) + owner, return_counts=True)
    term, doc = np.divmod(pairs, len(ids))

    term_starts = np.flatnonzero(np.diff(term, prepend=-1))
    df = np.diff(term_starts, append=len(term))
    starts = np.flatnonzero((np.arange(len(term)) - np.repeat(term_starts, df)) % BLOCK == 0)
    steps = np.diff(doc, prepend=0)
    steps[starts] = 0
    data, ends = pack_numbers(np.stack((steps, counts), axis=1).ravel())
    last = np.append(starts[1:], len(term)) - 1
    block_ends = ends[2 * last + 1] if len(term) else last
    list_ends = np.cumsum(-(-df // BLOCK))
    byte_ends = block_ends[list_ends - 1]
    begins = np.repeat(np.concatenate(([0], byte_ends[:-1])), -(-df // BLOCK)) if len(term) else last
    highest = np.maximum.reduceat(counts, starts) if len(term) else counts
    shortest = np.minimum.reduceat(lengths[doc], starts) if len(term) else counts
    blocks = np.stack((doc[starts], highest, shortest, block_ends - begins), axis=1).astype(np.int32)
    occurrences = np.add.reduceat(counts, term_starts) if len(term) else counts

    lists = pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(df), shard)), coded.dictionary.take(pa.array(term[term_starts])), pa.array(df),
            pa.array(occurrences.astype(np.int64)), _binary(blocks, list_ends * BLOCK_FIELDS * 4), _binary(data, byte_ends),
        ],
        names=["shard", "term", "df", "terms", "blocks", "postings"],
    )
    about = {"shard": shard, "term": "", "df": int((lengths > 0).sum()), "terms": int(lengths.sum()),
             "blocks": lengths.astype(np.int32).tobytes(), "postings": np.array(ids, np.int64).tobytes()}
    return pa.concat_batches([lists, pa.RecordBatch.from_pylist([about], lists.schema)])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards of one task's documents."""
    ids, texts, size = [], [], 0
    shard = TaskContext.get().partitionId() << 32
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(doc_id)
            texts.append(text.as_py().encode().translate(_TERM_BYTES).strip())
            size += texts[-1].count(b" ") + 1
            if size >= SHARD_TERMS:
                yield _shard(shard, ids, texts)
                ids, texts, size, shard = [], [], 0, shard + 1
    if ids:
        yield _shard(shard, ids, texts)


def build_index(docs: DataFrame, folder: str) -> DataFrame:
    """Write the index of ``docs`` (``doc_id``, ``text``) to ``folder`` as Parquet, and read it.

    Texts that are null have no terms.  Rows without an id cannot be returned
    and are left out; repeated rows count as documents of their own.
    """
    known = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    known.mapInArrow(_index, INDEX_SCHEMA).write.parquet(folder)
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(folder)


class Postings(NamedTuple):
    """A term's list in one shard, with what each block and the whole list can add to a score at most."""

    weight: int
    firsts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    @property
    def bound(self) -> int:
        return int(self.bounds.max())

    def read(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents and their counts, of the whole list or of some blocks in rising order."""
        firsts, data = self.firsts, self.data
        if blocks is not None and len(blocks) < len(firsts):
            starts = np.concatenate(([0], self.ends))
            firsts, data = firsts[blocks], np.concatenate([data[starts[b] : starts[b + 1]] for b in blocks])
        steps, counts = unpack_numbers(data).reshape(-1, 2).T
        block = np.arange(len(steps)) // BLOCK
        so_far = np.cumsum(steps)
        return so_far - so_far[::BLOCK][block] + firsts[block], counts


class Scoring(NamedTuple):
    """Whole-number BM25-like gains of a term in a document, from the corpus's documents and terms."""

    documents: int
    terms: int

    def gain(self, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        norm = 10 + 90 * length.astype(np.int64) * self.documents // max(self.terms, 1)
        count = count.astype(np.int64)
        return 1_000_000_000 * count // (1000 * count + 8 * norm)


def best_documents(lists: list[Postings], lengths: np.ndarray, scoring: Scoring, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that may be among the ``k`` best, and their full scores.

    At least the ``k`` best with a score above 0 are there, and all that tie with the last.
    """
    lists = sorted(lists, key=lambda p: -p.bound)
    rest = np.append(np.cumsum([p.bound for p in lists][::-1])[::-1], 0)
    scores, least, at = np.zeros(len(lengths), np.int64), 0, 0

    def kth(found: np.ndarray) -> int:
        return int(np.partition(found, len(found) - k)[len(found) - k]) if len(found) >= k else 0

    while at < len(lists) and least <= rest[at]:  # essential lists
        docs, counts = lists[at].read()
        scores[docs] += lists[at].weight * scoring.gain(counts, lengths[docs])
        at += 1
        least = kth(scores)
    found = np.flatnonzero((scores > 0) & (scores + rest[at] >= least))
    for number in range(at, len(lists)):
        postings = lists[number]
        block = np.searchsorted(postings.firsts, found, side="right") - 1
        most = np.where(block >= 0, postings.bounds[block], 0)
        chance = scores[found] + most + rest[number + 1] >= least
        found, block = found[chance], block[chance]
        docs, counts = postings.read(np.unique(block[block >= 0])) if (block >= 0).any() else (found[:0], found[:0])
        here = np.isin(docs, found, assume_unique=True)
        docs, counts = docs[here], counts[here]
        scores[docs] += postings.weight * scoring.gain(counts, lengths[docs])
        least = max(least, kth(scores[found]))
    return found, scores[found]


def _answer(scoring: Scoring, k: int):
    """A function that answers a block of queries from the lists of one shard."""

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        about = rows["term"] == ""
        lengths = np.frombuffer(rows.loc[about, "blocks"].iloc[0], np.int32)
        ids = np.frombuffer(rows.loc[about, "postings"].iloc[0], np.int64)
        wanted: dict[int, list[Postings]] = {}
        for weight, blocks, data, queries in rows.loc[~about, ["weight", "blocks", "postings", "queries"]].itertuples(index=False):
            firsts, highest, shortest, ends = np.frombuffer(blocks, np.int32).reshape(-1, BLOCK_FIELDS).T
            postings = Postings(weight, firsts, ends, weight * scoring.gain(highest, shortest), np.frombuffer(data, np.uint8))
            for query in queries:
                wanted.setdefault(query, []).append(postings)
        found = []
        for query, lists in wanted.items():
            docs, scores = best_documents(lists, lengths, scoring, k)
            best = np.lexsort((ids[docs], -scores))[:k]
            found.append(pd.DataFrame({"query": query, "doc_id": ids[docs[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "doc_id": [], "score": []})

    return answer


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of ``index`` for each query (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, only for
    scores above 0; ties go to the smaller id.  A term counts once in a query.
    Rows with one ``item_id`` are one query, with the terms of all its texts;
    rows without an id or text ask nothing.
    """
    size = index.filter("term = ''").agg(F.sum("df"), F.sum("terms")).first()
    scoring = Scoring(size[0] or 0, size[1] or 0)
    blocks = -(-queries.count() // QUERIES_AT_ONCE) or 1
    asked = (
        queries.filter("item_id is not null and text is not null")
        .select(F.col("item_id").cast("long").alias("item_id"), F.explode(terms_of("text")).alias("term"))
        .groupBy(F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("asked"), "term")
        .agg(F.collect_set("item_id").alias("queries"))
    )
    spread = index.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * scoring.documents + 2) / (2 * F.col("df") + 1)))
    whole_shard = asked.select("asked").distinct().select(
        "asked", F.lit("").alias("term"), F.array().cast("array<long>").alias("queries"), F.lit(0).cast("long").alias("weight")
    )
    lists = asked.join(spread, "term").select("asked", "term", "queries", weight.alias("weight")).unionByName(whole_shard)
    found = (
        index.join(lists, "term")
        .groupBy("shard", "asked")
        .applyInPandas(_answer(scoring, k), "query long, doc_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select(F.col("query").alias("item_id"), "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents in ``folder`` that match each benchmark item best."""
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return search(build_index(docs, run_folder(spark, "lexical_index")), items)
