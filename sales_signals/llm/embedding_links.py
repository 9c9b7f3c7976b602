"""Near-duplicate embeddings by dual traversal of cover trees.

Different vectors of one label are dealt to blocks of bounded size, and every
two blocks of a label meet in a task. There each block becomes a cover tree:
nested levels whose radii halve. Both trees are walked down together, and two
nodes are dropped as soon as their distance exceeds their covering radii by
more than the threshold, or joined whole if even their far ends are near
enough. All bounds are exact, so no pair is lost.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_signals.llm.common import saved
from sales_signals.llm.components import components

#: Different vectors of one block, on average.
BLOCK = 2_048
#: A node with no more vectors than this is compared vector by vector.
LEAF = 32
#: Room for rounding in distances that decide about pruning.
SLACK = 1e-6


@dataclass
class Node:
    """A ball around ``center`` that holds ``members`` (row numbers)."""

    center: int
    members: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def distances(cosines: np.ndarray) -> np.ndarray:
    """Distances of unit vectors with these cosines."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def cover_tree(units: np.ndarray) -> Node:
    """Cover tree of the rows of ``units``, which are different unit vectors."""
    apart = distances(units @ units.T)
    everything = np.arange(len(units))
    root = Node(0, everything, float(apart[0].max()))
    waiting = [(root, 1.0)]
    while waiting:
        node, radius = waiting.pop()
        if len(node.members) <= LEAF and node.radius <= 1:
            continue
        left = node.members
        center = node.center  # a node's center is its first child's too
        while len(left):
            near = apart[center, left] <= radius
            near |= left == center
            child = Node(int(center), left[near], float(apart[center, left[near]].max()))
            node.children.append(child)
            if len(child.members) > 1 and radius > SLACK:
                waiting.append((child, radius / 2))
            left = left[~near]
            center = left[0] if len(left) else 0
    return root


def dual_links(left: np.ndarray, right: np.ndarray, threshold: float):
    """Yield (left rows, right rows, linked) blocks of all pairs with cosine
    of at least ``threshold``; ``linked`` is a matrix of truth values."""
    reach = float(distances(np.array(threshold)))
    roots = cover_tree(left), cover_tree(right)
    waiting = [(*roots, float(distances(left[0] @ right[0])))]
    while waiting:
        a, b, apart = waiting.pop()
        if apart > a.radius + b.radius + reach + SLACK:
            continue
        if apart + a.radius + b.radius < reach - SLACK:
            yield a.members, b.members, np.ones((len(a.members), len(b.members)), bool)
            continue
        if not a.children and not b.children:
            linked = left[a.members] @ right[b.members].T >= threshold
            if linked.any():
                yield a.members, b.members, linked
            continue
        ones, others = a.children or [a], b.children or [b]
        between = distances(left[[n.center for n in ones]] @ right[[n.center for n in others]].T)
        bound = np.array([n.radius for n in ones])[:, None] + np.array([n.radius for n in others]) + reach + SLACK
        waiting.extend((ones[i], others[j], between[i, j]) for i, j in zip(*np.nonzero(between <= bound)))


def _compare(pair: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links within a block, or between two, from their rows.

    Rows (a, null, links) say how many vectors ``a`` is linked to; rows
    (a, b, 0) join all that links join.
    """
    vectors = np.stack(pair["embedding"].to_numpy()).astype(np.float64)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    names, sizes = pair["first_id"].to_numpy(), pair["n"].to_numpy()
    blocks = pair["block"].to_numpy()
    sides = [np.flatnonzero(blocks == block) for block in np.unique(blocks)]
    links = np.zeros(len(pair), np.int64)
    joined = np.arange(len(pair))
    edges = []

    def root(row: int) -> int:
        while joined[row] != row:
            joined[row] = joined[joined[row]]
            row = joined[row]
        return row

    same = pair["low"].iat[0] == pair["high"].iat[0]
    if same or len(sides) == 2:
        one, other = sides[0], sides[-1]
        for at, to, linked in dual_links(units[one], units[other], threshold):
            rows, columns = one[at], other[to]
            links[rows] += linked @ sizes[columns]
            if not same:
                links[columns] += sizes[rows] @ linked
            pairs = np.argwhere(linked)
            if linked.all():  # a star joins them as well as all pairs
                pairs = [(0, j) for j in range(len(columns))] + [(i, 0) for i in range(len(rows))]
            for i, j in pairs:
                a, b = root(rows[i]), root(columns[j])
                if a != b:
                    joined[a] = b
                    edges.append((names[rows[i]], names[columns[j]]))
        if same:
            links -= sizes  # a vector is no link of its own
    hit = np.flatnonzero(links)
    counts = pd.DataFrame({"a": names[hit], "b": pd.array([None] * len(hit), "Int64"), "links": links[hit]})
    joins = pd.DataFrame(edges, columns=["a", "b"]).astype("Int64").assign(links=0)
    return pd.concat([counts.astype("Int64"), joins.astype("Int64")])


def linked_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors``
    (vec_id, embedding, label).

    Two vectors are linked if their labels are equal and their cosine, in
    double precision, is at least ``threshold``. ``n_links`` counts other
    rows linked directly, ``component_id`` is the smallest vec_id that links
    reach, and ``kept`` marks the row that bears it. Rows without a vec_id or
    label, and vectors that are null, zero, of another length or hold null or
    non-finite numbers, link with nothing. Equal vectors are compared once.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
    usable &= F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    kinds = saved(
        rows.where("usable")
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n"))
        .withColumn("dims", F.size("embedding"))
    )
    blocks = kinds.groupBy("label", "dims").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = kinds.join(blocks, ["label", "dims"]).withColumn("block", F.pmod(F.xxhash64("first_id"), "blocks").cast("int"))
    meeting = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label",
        "dims",
        F.least("block", "with").alias("low"),
        F.greatest("block", "with").alias("high"),
        "block",
        "first_id",
        "n",
        "embedding",
    )
    found = saved(
        meeting.groupBy("label", "dims", "low", "high").applyInPandas(
            lambda pair: _compare(pair, threshold), "a long, b long, links long"
        )
    )
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    roots = components(found.where("b IS NOT NULL").select("a", "b")).withColumnRenamed("node", "first_id")
    classes = kinds.join(counts, "first_id", "left").join(roots, "first_id", "left")
    classes = classes.select("label", "embedding", "n", "first_id", "links", "root")
    of_rows = rows.where("usable").join(classes, ["label", "embedding"]).select(
        "vec_id",
        (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("root", "first_id").alias("component_id"),
    )
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return of_rows.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
