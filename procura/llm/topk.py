"""Exact top-k search by term-at-a-time accumulation.

Vectors have whole-number weights, and each dimension is a term.  A block of
candidates keeps, for each term, the rows that carry it and their weights.  A
query goes through its terms; each scatters its weighted postings into a dense
array with one score for every candidate of the block.  The best scores are
selected there, and the selections of all blocks are merged.

Queries and candidates are packed into blocks of bounded size, and every
block of queries meets every block of candidates in a task of its own.  A
block hands on ``k`` rows for each query, so little is shuffled afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors in a block of queries or candidates, about.
BLOCK_ROWS = 4096


def usable(vector: str) -> Column:
    """Whether a vector is not null and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False))


def whole_weights(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``weights``: components times ``scale``, rounded down.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return vectors.filter(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", weights.alias("weights"))


def _pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One row for all vectors of a block: ids, and weights padded to equal length."""
    weights = rows["weights"].tolist()
    matrix = np.zeros((len(weights), max(map(len, weights))), np.int64)
    for k, row in enumerate(weights):
        matrix[k, : len(row)] = row
    ids = rows["vec_id"].to_numpy(np.int64)
    return pd.DataFrame({"block": [key[0]], "ids": [ids.tobytes()], "weights": [matrix.tobytes()]})


def _blocks(vectors: DataFrame, number: int) -> DataFrame:
    """Vectors dealt to ``number`` blocks by a hash of their id, one row for each block."""
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int"))
    return dealt.groupBy("block").applyInPandas(_pack, "block int, ids binary, weights binary")


def accumulate(query: np.ndarray, postings: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """Scores of all ``size`` candidates: one pass over the postings of each term of the query."""
    scores = np.zeros(size, np.int64)
    for term in np.flatnonzero(query[: len(postings)]):
        rows, weights = postings[term]
        if len(rows) == size:
            scores += query[term] * weights
        else:
            scores[rows] += query[term] * weights
    return scores


def _best_in_block(k: int):
    """A function that answers blocks of queries from blocks of candidates."""

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query_ids, queries, ids, weights in zip(batch["query_ids"], batch["queries"], batch["ids"], batch["weights"]):
                query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                queries = np.frombuffer(queries, np.int64).reshape(len(query_ids), -1)
                matrix = np.frombuffer(weights, np.int64).reshape(len(ids), -1)
                postings = [(rows := np.flatnonzero(column), column[rows]) for column in np.ascontiguousarray(matrix.T)]
                found = []
                for query_id, query in zip(query_ids, queries):
                    scores = accumulate(query, postings, len(ids))
                    rows = np.flatnonzero(ids != query_id)
                    if len(rows) > k:
                        least = np.partition(scores[rows], len(rows) - k)[len(rows) - k]
                        rows = rows[scores[rows] >= least]
                    rows = rows[np.lexsort((ids[rows], -scores[rows]))[:k]]
                    found.append((np.full(len(rows), query_id), ids[rows], scores[rows]))
                if found:
                    yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return best


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both sides have ``vec_id`` and ``weights``.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.  A
    candidate with the query's own id is left out.  A query id that repeats is
    answered once; repeated candidates each count.  Missing components of
    shorter vectors are 0.
    """
    queries = queries.dropDuplicates(["vec_id"])
    query_blocks, candidate_blocks = (max(1, -(-side.count() // BLOCK_ROWS)) for side in (queries, candidates))
    packed = _blocks(queries, query_blocks).select("block", F.col("ids").alias("query_ids"), F.col("weights").alias("queries"))
    met = _blocks(candidates, candidate_blocks).select(
        "ids", "weights", (F.col("block") * query_blocks).alias("first"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("block"),
    )
    pairs = met.join(packed, "block").withColumn("pair", (F.col("first") + F.col("block")).cast("int"))
    alone = pairs.repartitionById(query_blocks * candidate_blocks, "pair").select("query_ids", "queries", "ids", "weights")
    found = alone.mapInPandas(_best_in_block(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding in ``folder`` among all others."""
    vectors = whole_weights(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors)
