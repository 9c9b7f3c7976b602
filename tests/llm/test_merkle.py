"""Merkle manifests against a tree built in memory."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from sales_signals.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes, fanout):
    """Root of a list of digests, and the digests beside each on its way up."""
    proofs = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, groups = [], []
        for start in range(0, len(nodes), fanout):
            run = nodes[start : start + fanout]
            for slot in range(len(run)):
                for leaf in below[start + slot]:
                    proofs[leaf] += run[:slot] + run[slot + 1 :]
            parents.append(digest(*run))
            groups.append(sum(below[start : start + fanout], []))
        nodes, below = parents, groups
    return nodes[0], proofs


@pytest.mark.parametrize("fanout", [2, 3, 5])
def test_equals_a_tree_in_memory(spark, fanout):
    sizes = {None: 1, "": 4, "a": 28, "z": 10, "é": 3}
    rows = [(i, source, f"text {i}\n", 0) for source, n in sizes.items() for i in range(n)] + [(2, "z", "text 2\n", 0), (None, "z", None, 1)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, text string, tree int")
    leaves = table.withColumn("leaf", merkle.leaf_digest(["doc_id", "text"]))
    found = merkle.manifest(leaves, "source", ["doc_id"], fanout=fanout)
    assert found.columns == ["doc_id", "source", "text", "tree", "leaf", "subroot", "root", "proof"]

    def leaf(doc_id, text):
        parts = [None if v is None else str(v) for v in (doc_id, text)]
        return digest(*("-" if p is None else f"{len(p.encode())}:{p}" for p in parts))

    trees = {}
    for source in sizes:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0))
        trees[source] = tree([leaf(r[0], r[2]) for r in own], fanout), own
    root, above = tree([trees[s][0][0] for s in sizes], fanout)
    expected = [
        (str(r[0]), source, leaf(r[0], r[2]), subroot, root, digest(*proofs[i], *above[k]), True)
        for k, source in enumerate(sizes)
        for (subroot, proofs), own in [trees[source]]
        for i, r in enumerate(own)
    ]
    proof = F.col("proof")
    got = found.select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("None")), "source", "leaf", "subroot", "root",
        merkle.proof_digest(proof), merkle.folded(F.col("leaf"), proof) == F.col("root"),
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_a_changed_row_breaks_its_proof_only(spark):
    rows = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), merkle.leaf_digest(["id"]).alias("leaf"))
    proved = merkle.manifest(rows, "source", ["doc_id"])
    seen = F.when(F.col("doc_id") == 7, merkle.leaf_digest([F.lit("other")])).otherwise(F.col("leaf"))
    broken = proved.where(merkle.folded(seen, F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in broken.collect()] == [7]


def test_small_tables(spark):
    rows = spark.createDataFrame([(1, "s", "abc")], "doc_id bigint, source string, leaf string")
    (row,) = merkle.manifest(rows, "source", ["doc_id"]).collect()
    assert (row.subroot, row.root, row.proof) == ("abc", "abc", [])
    assert merkle.manifest(rows.limit(0), "source", ["doc_id"]).count() == 0
