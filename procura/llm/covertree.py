"""Near-duplicate embeddings by dual traversal of a cover tree.

Unit vectors with a cosine of at least ``c`` are at most ``sqrt(2 - 2c)``
apart.  A cover tree nests its points in levels whose radii halve; two nodes
whose centres are further apart than their radii and that distance together
hold no linked pair, and if they are close enough, all their pairs are linked.
What the bounds leave open is decided by the cosines themselves, so the pairs
are exact.

The top level spans the cluster: the vectors of a label gather around centres
drawn from them, in blocks of bounded size, and only blocks whose radii leave
room for a link meet in a task, which builds the lower levels.  Where points lie
so far from each other that halving a radius hardly groups them, no bound can
prune, and a node is compared in one matrix product.  A pair of blocks returns
counts and a star of links for each group, never the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm.grouping import smallest_reachable
from procura.llm.topk import usable
from procura.operators.graph import connected_components
from procura.session import shared_folder

LEAST_COSINE = 0.93
#: Vectors of a label in one block, about.
BLOCK_ROWS = 2048
#: Nodes with no more points than this are compared point by point.
LEAF_POINTS = 48
#: Children that a node is split into before it shows whether they group its points.
FIRST_CHILDREN = 32
#: Rows of a node that are compared at once.
ROWS_AT_ONCE = 1024
#: Kept between bounds and distances, so that rounding decides nothing.
MARGIN = 1e-7


class Node:
    """A centre, the points it covers, and the radius that holds them all."""

    def __init__(self, points: np.ndarray, rows: np.ndarray) -> None:
        self.points, self.rows, self.centre = points, rows, points[rows[0]]
        self.radius = float(np.sqrt(np.maximum(2 - 2 * (points[rows] @ self.centre), 0)).max())
        self._children: list[Node] | None = None

    def children(self) -> list[Node]:
        """Nodes of at most half the radius: each uncovered point in turn covers those near it.

        Empty if the first of them cover hardly more than themselves.
        """
        if self._children is None:
            self._children, rest = [], self.rows
            nearest = 1 - (self.radius / 2) ** 2 / 2
            while len(rest):
                near = self.points[rest] @ self.points[rest[0]] >= nearest
                near[0] = True
                self._children.append(Node(self.points, rest[near]))
                rest = rest[~near]
                if len(self._children) == FIRST_CHILDREN and len(self.rows) - len(rest) < 4 * FIRST_CHILDREN:
                    self._children = []
                    break
        return self._children

    def is_leaf(self) -> bool:
        """Whether the node is compared point by point."""
        return len(self.rows) <= LEAF_POINTS or self.radius < MARGIN or not self.children()


def linked_pairs(left: Node, right: Node, least: float, counts: tuple, links: list) -> None:
    """Count the links of every point between two trees, or within one, and gather stars of links."""
    reach, open_pairs = math.sqrt(2 - 2 * least), [(left, right)]
    while open_pairs:
        a, b = open_pairs.pop()
        same = a is b
        if same and len(a.rows) < 2:
            continue
        apart = 0.0 if same else math.sqrt(max(0.0, 2 - 2 * float(a.centre @ b.centre)))
        if apart + a.radius + b.radius <= reach - MARGIN:
            counts[0][a.rows] += len(b.rows) - same
            if not same:
                counts[1][b.rows] += len(a.rows)
                links.append((np.full(len(b.rows), a.rows[0]), b.rows))
            links.append((a.rows, np.full(len(a.rows), b.rows[0])))
        elif a.is_leaf() and b.is_leaf():
            for at in range(0, len(a.rows), ROWS_AT_ONCE):
                rows = a.rows[at : at + ROWS_AT_ONCE]
                near = a.points[rows] @ b.points[b.rows].T >= least
                if same:
                    near[np.arange(len(rows)), np.arange(at, at + len(rows))] = False
                counts[0][rows] += near.sum(axis=1)
                if not same:
                    counts[1][b.rows] += near.sum(axis=0)
                i, j = np.nonzero(near)
                links.append((rows[i], b.rows[j]))
        else:
            own = [a] if a.is_leaf() or (a.radius < b.radius and not b.is_leaf()) else a.children()
            others = own if same else b.children() if own == [a] else [b]
            centres, radii = zip(*((n.centre, n.radius) for n in own))
            far, wide = zip(*((n.centre, n.radius) for n in others))
            cosines = np.array(centres) @ np.array(far).T
            bound = np.minimum(np.add.outer(np.array(radii), np.array(wide)) + reach + MARGIN, 2.0)
            close = cosines >= 1 - bound**2 / 2
            i, j = np.nonzero(np.triu(close) if same else close)
            open_pairs += [(own[x], others[y]) for x, y in zip(i.tolist(), j.tolist())]


def _compare_blocks(least: float):
    """A function that links the vectors of one pair of blocks."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id")
        ids, side = rows["vec_id"].to_numpy(np.int64), rows["side"].to_numpy()
        points = np.stack([np.asarray(v, np.float64) for v in rows["unit"]])
        counts, links = np.zeros(len(ids), np.int64), []
        trees = [Node(points, np.flatnonzero(side == s)) for s in np.unique(side)]
        linked_pairs(trees[0], trees[-1], least, (counts, counts), links)
        a, b = (np.concatenate(x) for x in zip(*links)) if links else (np.empty(0, np.int64),) * 2
        label = smallest_reachable(len(ids), a, b)
        linked = counts > 0
        return pd.DataFrame({"vec_id": ids[linked], "n_links": counts[linked], "other": ids[label[linked]]})

    return compare


def _nearest_centre(key: tuple, rows: pd.DataFrame, centres: pd.DataFrame) -> pd.DataFrame:
    """Rows with the centre nearest to each and the distance to it; ties go to the first centre."""
    centres = centres.sort_values("node")
    points, middle = (np.stack([np.asarray(v, np.float64) for v in side]) for side in (rows["unit"], centres["centre"]))
    cosines = points @ middle.T
    best = cosines.argmax(axis=1)
    away = np.sqrt(np.maximum(2 - 2 * cosines[np.arange(len(best)), best], 0))
    return pd.DataFrame({"vec_id": rows["vec_id"], "part": rows["part"], "unit": rows["unit"], "node": centres["node"].to_numpy()[best], "away": away})


def gather(unit: DataFrame) -> DataFrame:
    """``unit`` (``vec_id``, ``part``, ``unit``) with the ``block`` of each vector, its ``centre`` and distance ``away``.

    A part has one centre for every ``BLOCK_ROWS`` vectors.  Vectors around one
    centre are dealt to several blocks if there are more than a block holds, as
    with many copies of one vector.
    """
    sizes = unit.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("nodes"))
    dealt = unit.join(sizes, "part").withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("nodes")).cast("int"))
    centres = dealt.groupBy("part", "nodes", F.col("chunk").alias("node")).agg(F.min_by("unit", F.xxhash64("vec_id", F.lit(1))).alias("centre"))
    copies = centres.select(
        F.col("part").alias("of"), F.col("node").alias("node"), F.col("centre").alias("centre"),
        F.explode(F.sequence(F.lit(0), F.col("nodes") - 1)).alias("for"),
    )
    schema = f"vec_id long, part {dict(unit.dtypes)['part']}, unit array<double>, node int, away double"
    near = dealt.groupBy("part", "chunk").cogroup(copies.groupBy("of", "for")).applyInPandas(_nearest_centre, schema).checkpoint()
    wide = near.groupBy("part", "node").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("pieces"))
    piece = F.pmod(F.xxhash64("vec_id", F.lit(2)), F.col("pieces"))
    return near.join(wide.join(centres.drop("nodes"), ["part", "node"]), ["part", "node"]).withColumn("block", F.struct("node", piece.alias("piece")))


def meeting_blocks(placed: DataFrame, least: float) -> DataFrame:
    """``part``, ``low`` and ``high``: the pairs of blocks, each with itself too, whose radii leave room for a link."""
    blocks = placed.groupBy("part", "block").agg(F.max("away").alias("radius"), F.first("centre").alias("centre"))
    low, high = (blocks.select("part", *(F.col(c).alias(f"{side}_{c}") for c in ("block", "radius", "centre"))) for side in ("low", "high"))
    cosine = F.aggregate(F.zip_with("low_centre", "high_centre", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    reach = F.col("low_radius") + F.col("high_radius") + math.sqrt(2 - 2 * least) + MARGIN
    return (
        low.join(high, "part")
        .filter(F.col("low_block") <= F.col("high_block"))
        .filter((F.col("low_block") == F.col("high_block")) | (2 - 2 * cosine <= reach * reach))
        .select("part", F.col("low_block").alias("low"), F.col("high_block").alias("high"))
    )


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Vectors link if
    their labels and dimensions are equal and their cosine is at least
    ``least``.  Null labels, and vectors that are null, zero, or hold a null
    or non-finite component, link with nothing.  Rows that repeat an id are
    one vector, and each of them is returned; rows without an id have no
    component and are not kept.
    """
    shared_folder(vectors.sparkSession)
    double = F.transform("embedding", lambda x: x.cast("double"))
    largest = F.array_max(F.transform("double", F.abs))
    scaled = F.transform("double", lambda x: x / F.col("largest"))
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    unit = (
        vectors.filter(usable("embedding") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
        .select("vec_id", "label", double.alias("double"))
        .dropDuplicates(["vec_id"])
        .withColumn("largest", largest)
        .filter("largest > 0")
        .withColumn("scaled", scaled)
        .withColumn("norm", norm)
        .select("vec_id", F.struct("label", F.size("scaled")).alias("part"), F.transform("scaled", lambda x: x / F.col("norm")).alias("unit"))
        .checkpoint()
    )
    placed = gather(unit).select("part", "block", "vec_id", "unit", "away", "centre")
    pairs = meeting_blocks(placed, least)
    meeting = pairs.withColumn("block", F.explode(F.array_distinct(F.array("low", "high"))))
    compared = (
        placed.drop("away", "centre")
        .join(meeting, ["part", "block"])
        .withColumn("side", (F.col("block") == F.col("high")).cast("int"))
        .select("part", "low", "high", "side", "vec_id", "unit")
        .groupBy("part", "low", "high")
        .applyInPandas(_compare_blocks(least), "vec_id long, n_links long, other long")
        .checkpoint()
    )
    counts = compared.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(compared, "vec_id", "other").withColumnRenamed("node", "vec_id")
    return (
        vectors.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(components, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings in ``folder``."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
