"""Mix sources to target weights by fitting document lengths to budgets.

Each source gets a target number of words.  Whole passes over the source
cover as much of it as they can; the rest is a budget that a selection of
whole documents has to meet.  Documents are counted by exact length, the same
share of every length is taken first, and a bounded knapsack over the
remaining length counts closes the gap.  Within a length, a seeded hash
decides which documents are taken, so reruns agree.

Only counts by source and length are gathered for the fit: at most one row
for each distinct length of a source.  Documents are numbered within small
hash groups of equal source and length, so no task holds all documents of a
large source, or of a length that very many copies share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.session import shared_folder

MAX_REPEATS = 3
SEED = 17
#: Hash groups that documents of equal source and length are dealt to.
GROUPS = 256
#: Words that the knapsack covers at least, beyond the longest document.
KNAPSACK_WORDS = 4096


def word_count(text: str) -> Column:
    """Words of a text, split at ASCII white space; 0 for a null text."""
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))), F.lit(0)).cast("long")


def target_sizes(sizes: list[tuple], max_repeats: int = MAX_REPEATS) -> dict:
    """Words that each source should give, from (source, size) pairs.

    Sources in code point order, null last, weigh 1, 2, 3 and again.  They
    share the sum of all sizes by weight; no target exceeds ``max_repeats``
    times its source, and what is left over is shared out again.
    """
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weights = {source: 1 + i % 3 for i, (source, _) in enumerate(ordered)}
    room = {source: max_repeats * size for source, size in ordered}
    targets, left = {}, float(sum(size for _, size in ordered))
    while len(targets) < len(weights):
        share = {s: left * w / sum(weights[o] for o in weights if o not in targets) for s, w in weights.items() if s not in targets}
        full = [s for s in share if share[s] > room[s]]
        if not full:
            return targets | share
        for s in full:
            targets[s] = float(room[s])
            left -= room[s]
    return targets


def choose_lengths(lengths: np.ndarray, counts: np.ndarray, budget: float, seed: int = SEED) -> np.ndarray:
    """How many documents of each length to take for their words to come nearest to ``budget``.

    Takes the same share of every length and leaves the end to an exact
    bounded knapsack.  What is rounded off at one length is carried to the
    next, from a seeded start, so lengths of a single document are taken as
    often as others.  That moves the sum by less than the longest document.
    """
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros_like(counts)
    window = int(lengths.max()) + KNAPSACK_WORDS
    share = min(max(budget - window, 0) / total, 1.0)
    order = np.argsort(lengths, kind="stable")
    upto = np.floor(np.cumsum(counts[order]) * share + np.random.default_rng(seed).random()).astype(np.int64)
    taken = np.zeros_like(counts)
    taken[order] = np.diff(upto, prepend=0)
    return taken + _knapsack(lengths, counts - taken, budget - int((lengths * taken).sum()))


def _knapsack(lengths: np.ndarray, counts: np.ndarray, budget: float) -> np.ndarray:
    """Bounded subset sum nearest to ``budget``: sums are reached length by length.

    The counts of a length are split into powers of two; ``by`` remembers the
    first part that reached a sum, which leads back to the selection.
    """
    top = int(2 * budget) + 1
    reached = np.zeros(top + 1, bool)
    reached[0] = True
    by = np.full(top + 1, -1, np.int64)
    parts: list[tuple[int, int]] = []
    goal = int(round(budget))
    for i in np.flatnonzero((lengths > 0) & (counts > 0) & (lengths <= top)):
        rest, power = int(min(counts[i], top // lengths[i])), 1
        while rest and not reached[goal]:
            number = min(power, rest)
            step = number * int(lengths[i])
            fresh = np.flatnonzero(reached[: max(top + 1 - step, 0)]) + step
            fresh = fresh[~reached[fresh]]
            by[fresh] = len(parts)
            reached[fresh] = True
            parts.append((i, number))
            rest, power = rest - number, 2 * power
    sums = np.flatnonzero(reached)
    at = int(sums[np.abs(sums - budget).argmin()])
    chosen = np.zeros_like(counts)
    while at:
        i, number = parts[by[at]]
        chosen[i] += number
        at -= number * int(lengths[i])
    return chosen


def _fit_source(rows: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Documents to take of each length, for the length counts of one source."""
    rows = rows.sort_values("size")
    sizes, counts = rows["size"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)
    chosen = choose_lengths(sizes, counts, float(rows["budget"].iloc[0]), seed)
    return rows[["source_key", "size"]].assign(chosen=chosen)


def mix_sources(docs: DataFrame, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``
    for every row of ``docs`` (``doc_id``, ``text``, ``source``).  ``taken``
    is a multiple of ``size``: full passes over the source, plus one if the
    document was selected.  Null sources form one source; texts without words
    have size 0 and give nothing.  Repeated rows count as documents of their
    own.
    """
    spark = docs.sparkSession
    shared_folder(spark)
    source_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    drawn = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id"), F.lit(-1)))
    sized = docs.select(
        "doc_id", source_key.alias("source_key"), word_count("text").alias("size"), drawn.alias("drawn")
    ).withColumn("hash_group", F.pmod("drawn", F.lit(GROUPS)).cast("int")).checkpoint()

    totals = [(r["source_key"], r["size"]) for r in sized.groupBy("source_key").agg(F.sum("size").alias("size")).collect()]
    targets = target_sizes([(key[1:] if key else None, size) for key, size in totals], max_repeats)
    plans = []
    for key, size in totals:
        target = targets[key[1:] if key else None]
        passes = int(min(target // size, max_repeats)) if size else 0
        plans.append((key, size, target, passes, target - passes * size))
    plan = spark.createDataFrame(plans, "source_key string, source_size long, target double, passes int, budget double")

    by_group = sized.groupBy("source_key", "size", "hash_group").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    chosen = (
        by_group.groupBy("source_key", "size").agg(F.sum("n").alias("n"))
        .join(plan.select("source_key", "budget"), "source_key")
        .groupBy("source_key")
        .applyInPandas(lambda rows: _fit_source(rows, seed), "source_key string, size long, chosen long")
    )
    before = F.sum("n").over(Window.partitionBy("source_key", "size").orderBy("hash_group").rowsBetween(Window.unboundedPreceding, -1))
    quota = by_group.withColumn("before", F.coalesce(before, F.lit(0))).join(chosen, ["source_key", "size"]).select(
        "source_key", "size", "hash_group", (F.col("chosen") - F.col("before")).alias("quota")
    )
    place = F.row_number().over(Window.partitionBy("source_key", "size", "hash_group").orderBy("drawn", "doc_id"))
    return (
        sized.withColumn("place", place)
        .join(quota, ["source_key", "size", "hash_group"])
        .join(plan, "source_key")
        .select(
            "doc_id", "size", "source_size", "target",
            (F.col("size") * (F.col("passes") + (F.col("place") <= F.col("quota")).cast("int"))).alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, each as often as it takes them, with all their columns.

    Documents without words, or without an id, are not part of a mix.  Rows
    that repeat an id are all taken as often as the most wanted of them.
    """
    copies = (
        mix_sources(docs.filter("doc_id is not null"))
        .filter("taken > 0")
        .groupBy(F.col("doc_id").alias("_mix_id"))
        .agg(F.max(F.expr("int(taken div size)")).alias("_mix_copies"))
    )
    repeat = F.explode(F.sequence(F.lit(1), "_mix_copies")).alias("_mix_copy")
    return docs.join(copies, F.col("doc_id") == F.col("_mix_id")).select(*docs.columns, repeat).select(*docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weight takes of every document in ``folder``."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
