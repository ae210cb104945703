"""Merkle manifest of a dataset: one digest that vouches for every record.

Every record is a leaf.  The leaves of a group (a source, say) stand in order
of their key, and every three neighbours hash to a parent, level by level, to
one digest for the group; the groups' digests hash on to the root in the same
way.  With the digests beside its way up, a record can be checked against the
root without any other record.

Levels are built with window functions over blocks of ``3 ** LEVELS``
neighbours.  All leaves of a block stay in place, and a node sits on the row of
its first leaf.  So a node's siblings are always a fixed number of rows away:
``lag`` and ``lead`` fetch them, masked by the node's slot among its three
siblings.  A block is one small window partition, whatever the size of its
group; the blocks' digests form the leaves of the next round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from procura.operators.ranking import global_row_number

#: Levels built in one window partition, which thus holds 2,187 rows at most.
LEVELS = 7
BLOCK = 3**LEVELS
#: Rows of a group that share one copy of what is joined to the group.
CHUNK = 100_000
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field as its UTF-8 byte count, a colon and its value; ``-`` for null."""
    parts = [f.cast("string") for f in fields]
    sized = [F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p), F.lit("-")) for p in parts]
    return F.sha2(F.concat(*sized), 256)


def _step(level: int) -> tuple[Column, Column, Column]:
    """The siblings of this row's node at ``level`` before and after it, and the node's parent.

    All are null where no node begins.  The parent sits on its first child.
    """
    in_block = Window.partitionBy("group", "block").orderBy("position")
    span = 3**level
    slot = F.floor(F.col("position") / span) % 3

    def sibling(offset: int) -> Column:
        there = F.lag("node", -offset * span) if offset < 0 else F.lead("node", offset * span)
        return F.coalesce(F.when(slot.between(max(0, -offset), 2 - max(0, offset)), there.over(in_block)), F.lit(""))

    begins = (F.col("position") % span == 0) & (F.col("size") > span)
    return (
        F.when(begins, F.concat(sibling(-2), sibling(-1))),
        F.when(begins, F.concat(sibling(1), sibling(2))),
        begins & (slot == 0),
    )


def _block_trees(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the ``steps`` from each row up to its block's digest, and that digest as ``top``."""
    so_far = Window.partitionBy("group", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    rows = nodes.withColumns({"block": F.floor(F.col("position") / BLOCK), "node": F.col("digest")})
    for level in range(LEVELS):
        before, after, first_child = _step(level)
        rows = rows.withColumns({"before": before, "after": after, "first_child": first_child})
        rows = rows.withColumns({
            f"step{level}": F.last(F.when(F.col("before").isNotNull(), F.struct("before", "after")), True).over(so_far),
            "node": F.when(F.col("first_child"), F.sha2(F.concat("node", "after"), 256)).otherwise(F.col("node")),
        })
    steps = F.filter(F.array(*(f"step{level}" for level in range(LEVELS))), lambda s: s.isNotNull())
    return rows.withColumns({"steps": steps, "top": F.first("node").over(so_far)}).drop(
        "node", "before", "after", "first_child", *(f"step{level}" for level in range(LEVELS))
    )


def _trees(nodes: DataFrame, largest: int) -> DataFrame:
    """``nodes`` (``group``, ``position`` from 0, ``size`` of the group, ``digest``) with ``steps`` and ``top``.

    ``steps`` lists the siblings on the way from the row to its group's digest
    ``top``.  ``largest`` is the size of the largest group.
    """
    rows = _block_trees(nodes)
    if largest <= BLOCK:
        return rows.drop("block")
    blocks = rows.filter(F.col("position") % BLOCK == 0).select(
        "group", F.col("block").alias("position"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest")
    )
    above = _trees(blocks, -(-largest // BLOCK)).select(
        "group", F.col("position").alias("block"), F.col("steps").alias("more"), F.col("top").alias("group_top")
    )
    joined = rows.join(above, ["group", "block"])
    return joined.withColumns({"steps": F.concat("steps", "more"), "top": F.col("group_top")}).drop("block", "more", "group_top")


def _for_each_chunk(groups: DataFrame) -> DataFrame:
    """One copy of each group's row for every chunk of numbers that its records fall in."""
    chunk = F.sequence(F.floor(F.col("first") / CHUNK), F.floor((F.col("first") + F.col("size") - 1) / CHUNK))
    return groups.withColumn("chunk", F.explode(chunk))


def hash_tree(leaves: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``subroot``, ``root`` and ``steps`` to ``leaves``, which have ``group_name``, ``key`` and ``leaf``.

    ``steps`` holds the siblings before and after each digest on the way to
    the root.  Groups stand in order of their UTF-8 bytes, null first; leaves
    in order of their key, null first, and equal keys in order of their leaf.
    """
    group = F.coalesce(F.concat(F.lit("="), "group_name"), F.lit(""))
    order = [F.col("group"), F.col(key).asc_nulls_first(), F.col("leaf")]
    numbered = global_row_number(leaves.withColumn("group", group), order, "number")
    numbered = numbered.withColumn("chunk", F.floor(F.col("number") / CHUNK))
    groups = numbered.groupBy("group").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    placed = (
        numbered.join(_for_each_chunk(groups), ["group", "chunk"])
        .withColumns({"position": F.col("number") - F.col("first"), "digest": F.col("leaf")})
    )
    largest = groups.agg(F.max("size"), F.count(F.lit(1))).first()
    trees = _trees(placed, largest[0] or 0).checkpoint()

    tops = trees.filter("position = 0").select("group", "first", "size", "top")
    ranked = global_row_number(tops, [F.col("group")], "rank").select(
        F.lit("").alias("group"), (F.col("rank") - 1).alias("position"), F.lit(largest[1]).alias("size"),
        F.col("top").alias("digest"), F.struct("group", "first", "size").alias("of"),
    )
    roots = _trees(ranked, largest[1]).select("of.*", F.col("steps").alias("more"), F.col("top").alias("root"))
    joined = trees.join(_for_each_chunk(roots).drop("first", "size"), ["group", "chunk"])
    return joined.withColumns({"subroot": F.col("top"), "steps": F.concat("steps", "more")}).select(
        *leaves.columns, "subroot", "root", "steps"
    )


def folded(leaf: str, steps: str = "steps") -> Column:
    """The root that ``leaf`` leads to with the siblings in ``steps``."""
    return F.aggregate(steps, F.col(leaf), lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))


def proof_digest(steps: str = "steps") -> Column:
    """SHA-256 of all siblings on the way to the root."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def audit_copies(docs: DataFrame, received: dict[str, str] | None = None) -> DataFrame:
    """Check a received copy of every document against the manifest of the originals.

    ``docs`` has the columns of documents; ``received`` names, for fields that
    came back from elsewhere, the columns with their received values.  Returns
    ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` of the
    originals, ``folded_root``, to which the received copy leads, and
    ``verified``, whether that is the root.  Null fields count as such, so a
    null and an empty text differ.  Repeated rows are leaves of their own.  An
    empty table gives no rows.
    """
    received = received or {}
    leaves = docs.select(
        "doc_id",
        F.col("source").alias("group_name"),
        record_digest(*map(F.col, DOCUMENT_FIELDS)).alias("leaf"),
        record_digest(*(F.col(received.get(f, f)) for f in DOCUMENT_FIELDS)).alias("received_leaf"),
    )
    return (
        hash_tree(leaves)
        .withColumns({"proof_sha256": proof_digest(), "folded_root": folded("received_leaf")})
        .select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", F.expr("folded_root = root").alias("verified"))
    )
