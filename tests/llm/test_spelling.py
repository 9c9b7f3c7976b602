"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from sales_signals.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def all_pairs(counts, ratio=10):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best is not None and counts[best] >= ratio * n else None
        rows[word] = (form, n, len(near), counts[form] if form else None)
    for word, row in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        yield word, row[0], root, *row[1:]


@pytest.mark.parametrize("letters", ["ab", "abcdé", "aaaaaaab"])
def test_equals_all_pairs(spark, letters):
    draw = random.Random(letters)
    counts = {"".join(draw.choices(letters, k=draw.randint(4, 9))): 10 ** draw.randint(0, 4) for _ in range(600)}
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n bigint, key string")
    found = spelling.variants(words).collect()
    assert sorted(map(tuple, found)) == sorted(all_pairs(counts))


def test_counts_whole_latin_words(spark):
    texts = ["Restaurant, RESTAURANT restaurants", "Ècriture×s ècriture×s Ècriture×s", None, "", "short short", "restaurant" * 200_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {tuple(r) for r in spelling.word_counts(docs).collect()} == {("restaurant", 2), ("Ècriture×s", 2)}


def test_computes_texts_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def text(number):
        computed.add(1)
        return "restaurant" if number % 5 else None

    counts = spelling.word_counts(spark.range(20).select(text("id").alias("text"))).collect()
    assert [tuple(r) for r in counts] == [("restaurant", 16)] and computed.value == 20


def test_words_with_a_common_beginning_seldom_meet():
    draw = random.Random(7)
    words = ["quest" + "".join(draw.choices("abcdefgh", k=8)) for _ in range(300)]
    ranks = [1000 + i for i in range(spelling.BUCKETS)]
    for rank, gram in enumerate(["qu", "ue", "es", "st"]):
        ranks[spelling._bucket(gram)] = rank
    keys = [spelling.join_keys(word, ranks)[-2:] for word in words]
    met = sum(not set(own).isdisjoint(other) for (own, _), (_, other) in itertools.permutations(keys, 2))
    assert met < 0.01 * len(words) ** 2


def test_holds_few_words_at_a_time():
    many = (f"{i:07d}".translate(str.maketrans("0123456789", "abcdefghij")).encode() for i in range(120_000))
    sizes = [batch.num_rows for batch in spelling.counted(many, re.compile("[a-z]{7}"))]
    assert sum(sizes) == 120_000 and max(sizes) <= spelling.HELD_WORDS + 1


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n bigint")).count() == 0
