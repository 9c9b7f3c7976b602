"""Merkle manifests: one digest for a data set, and a proof for every row.

Rows are leaves. Each group of rows (a source, say) is a tree of its own, and
the roots of these trees are the leaves of a tree above them. On every level
the nodes of a tree are numbered; ``fanout`` consecutive nodes form a run and
become one parent. A node finds the others of its run by equijoins on their
numbers, which follow from its own, so no task ever holds a level. The node in
slot zero of each run then emits the parent.

A row's proof lists, level by level, the digests beside it. Whoever holds the
root can check the row against it with nothing but the proof (``folded``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sales_signals.llm.common import written

#: What stands beside a node on one level: the joined digests to its left and right.
BESIDE = "array<struct<before string, after string>>"


def leaf_digest(columns: Sequence[str | Column]) -> Column:
    """Hex SHA-256 of a row's columns. Each counts as its length in UTF-8
    bytes, a colon and its text, so no two rows read alike; null is ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to when its ``proof`` is replayed."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Hex SHA-256 of a proof's digests, lowest level first, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``place``, from 0 within their ``tree`` by ``order``, and
    the tree's ``size``.

    Rows are dealt by range, so a large tree spreads over many tasks. Each
    stretch of a tree in one task then needs only the rows before it.
    """
    by = ["tree", *order]
    dealt = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("at", F.monotonically_increasing_id())
    dealt = written(dealt.withColumn("task", F.shiftright("at", 33)))
    stretches = dealt.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = stretches.select(
        "tree",
        "task",
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("size"),
    )
    return dealt.join(starts, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _level(nodes: DataFrame, fanout: int) -> DataFrame:
    """Each node's digests ``before`` and ``after`` it in its run; slot zero
    also holds the ``parent``."""
    slot = F.col("place") % fanout
    joined = nodes
    for offset in range(1, fanout):
        beside = nodes.select(
            F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.col("digest").alias(f"beside_{offset}")
        )
        sibling = F.col("place") - slot + (slot + offset) % fanout
        joined = joined.join(beside, (F.col("tree") == F.col("_tree")) & (sibling == F.col("_place")), "left")
        joined = joined.drop("_tree", "_place")
    after = F.concat_ws("", *[F.when(slot + k < fanout, F.col(f"beside_{k}")) for k in range(1, fanout)])
    before = F.concat_ws("", *[F.when(slot + k >= fanout, F.col(f"beside_{k}")) for k in range(1, fanout)])
    parent = F.when(slot == 0, F.sha2(F.concat("digest", after), 256))
    return joined.select("tree", "place", "size", before.alias("before"), after.alias("after"), parent.alias("parent"))


def _grown(nodes: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels above ``nodes`` (tree, place, size, digest), and each tree's
    root as (tree, height, digest)."""
    most = nodes.agg(F.max("size")).first()[0] or 0
    levels: list[DataFrame] = []
    roots = nodes.where("size = 1").select("tree", F.lit(0).alias("height"), "digest")
    while most > 1:
        level = written(_level(nodes.where("size > 1"), fanout))
        levels.append(level)
        nodes = level.where("parent IS NOT NULL").select(
            "tree",
            F.floor(F.col("place") / fanout).alias("place"),
            F.ceil(F.col("size") / fanout).alias("size"),
            F.col("parent").alias("digest"),
        )
        roots = roots.union(nodes.where("size = 1").select("tree", F.lit(len(levels)), "digest"))
        most = -(-most // fanout)
    return levels, roots


def _proofs(levels: list[DataFrame], roots: DataFrame, fanout: int) -> DataFrame:
    """(tree, place, proof, ...) of every leaf, handed down from ``roots``
    (tree, height, proof, ...), whose proofs and further columns hold for all
    leaves below them."""

    def of_height(height: int) -> DataFrame:
        return roots.where(F.col("height") == height).drop("height").withColumn("place", F.lit(0).cast("bigint"))

    known = of_height(len(levels))
    for height in reversed(range(len(levels))):
        above = known.withColumnsRenamed({"tree": "_tree", "place": "_run"})
        run = F.floor(F.col("place") / fanout)
        below = (
            levels[height]
            .join(above, (F.col("tree") == F.col("_tree")) & (run == F.col("_run")))
            .withColumn("proof", F.concat(F.array(F.struct("before", "after")), "proof"))
        )
        known = below.select(*known.columns).union(of_height(height).select(*known.columns))
    return known


def manifest(rows: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf", fanout: int = 3) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``.

    ``leaf`` names the column of leaf digests. The rows of each ``group`` form
    one tree in the given ``order``; the groups, null first, form the tree
    above. A run may be short, even one node, which is hashed alone; a tree of
    one row has its leaf as root.

    Rows equal in ``order`` stand in the order of their digests, so repeated
    rows and nulls give the same root every time. All columns of ``rows`` are
    kept, whatever their names. An empty table gives an empty result.
    """
    # The prefix keeps a null group apart from an empty text, and before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    keys = [f"order_{i}" for i in range(len(order))]
    packed = rows.select(
        F.struct("*").alias("row"),
        tree.alias("tree"),
        *[F.col(f"`{c}`").alias(key) for c, key in zip(order, keys)],
        F.col(f"`{leaf}`").alias("digest"),
    )
    leaves = _numbered(written(packed), [*keys, "digest"])
    levels, subroots = _grown(leaves.select("tree", "place", "size", "digest"), fanout)

    groups = _numbered(
        subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "height", "digest"), ["group"]
    )
    upper_levels, top = _grown(groups.select("tree", "place", "size", "digest"), fanout)
    top = top.select("tree", "height", F.col("digest").alias("root"), F.array().cast(BESIDE).alias("proof"))
    handed = groups.join(_proofs(upper_levels, top, fanout), ["tree", "place"]).select(
        F.col("group").alias("tree"), "height", F.col("digest").alias("subroot"), "root", "proof"
    )
    proofs = _proofs(levels, written(handed), fanout)
    return leaves.join(proofs, ["tree", "place"]).select("row.*", "subroot", "root", "proof")
