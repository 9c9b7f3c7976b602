"""Benchmark passages against a search of every window in every document."""

from __future__ import annotations

import hashlib
import re

from sales_signals.llm import contamination, queries

from ..conftest import data_dir

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    upper = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    return WORD.findall((text or "").translate(upper))


def searched(docs, items, size=10):
    """{doc_id: (n_words, n_hit, item ids)} by looking up every window."""
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(size, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(item)
    lengths = {len(w) for w in windows}
    rows = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if (items_here := windows.get(tuple(w[i : i + n]))) is not None:
                    hit.update(range(i, i + n))
                    found |= items_here
        rows.append((doc_id, len(w), len(hit), sorted(str(i) for i in found if i is not None)))
    return sorted(rows, key=str)


def test_equals_a_full_search(spark):
    passage = " ".join(f"Wort{i}" for i in range(14))
    items = [(1, passage), (2, "Short, item"), (3, ""), (4, None), (5, passage), (None, "x1 x2 x3"), (10, "the " * 12), (7, "...")]
    docs = [
        (1, f"before {passage.upper()} after"),
        (2, " ".join(passage.split()[:9])),
        (3, " ".join(passage.split()[2:12]) + "; " + passage),
        (4, "a short item, and the short ITEM again"),
        (5, None),
        (6, ""),
        (7, "x1 x2 x3 x1 x2"),
        (8, "the " * 500),
        (8, "the " * 500),
        (8, "other text with this id"),
        (None, passage),
        (9, "w" * 3_000_000 + " " + "long " * 200_000 + passage),
    ]
    docs_table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id bigint, text string, window int")
    items_table = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id bigint, text string, row int")
    found = contamination.find_passages(docs_table, items_table).collect()
    assert sorted(map(tuple, found), key=str) == searched(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "one two")], "item_id bigint, text string")
    assert [tuple(r) for r in contamination.find_passages(docs, items.limit(0)).collect()] == [(1, 2, 0, [])]
    assert contamination.find_passages(docs.limit(0), items).count() == 0


def test_every_document_of_a_folder(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()
    expected = [
        (i, n, hit, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), hit > 0)
        for i, n, hit, ids in searched(docs, items)
    ]
    found = queries.benchmark_passages(spark, folder)
    assert found.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert any(row[-1] for row in expected)
