"""Group spelling variants: frequent words and the rare ones an edit away.

Two words are near if one inserted, deleted or replaced character turns one
into the other. All near pairs are found by pivotal grams. Bigrams are ordered
by how many words hold them. A word's prefix is its three rarest bigrams; of
these, the rarest two that share no character are its pivots. One edit spoils
at most one of two disjoint bigrams, so of two near words, the one whose prefix
ends earlier in the order has a pivot that stands in the other's prefix.

The edit lies wholly before or wholly after that pivot. On the other side the
words agree to the end; on the edit's side they agree in the nearer or in the
farther half of the characters. These equal stretches are the join key, which
keeps lists of words with common bigrams or common beginnings short. Every
candidate is then verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_signals.llm.common import written

#: Bigrams are counted in so many buckets, which bounds the table of counts.
BUCKETS = 1 << 16
#: Words that a task counts before it passes them on.
HELD_WORDS = 50_000


def counted(texts: Iterable[bytes], word: re.Pattern[str]) -> Iterator[pa.RecordBatch]:
    """(word, n) of the texts' words. A word may come in several batches, as
    no more than ``HELD_WORDS`` and those of one text are held at a time."""
    found: Counter[str] = Counter()

    def batch() -> pa.RecordBatch:
        arrays = [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(arrays, ["word", "n"])

    for text in texts:
        found.update(word.findall(text.lower().decode()))
        if len(found) > HELD_WORDS:
            yield batch()
            found.clear()
    yield batch()


def word_counts(docs: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """(word, n) of the words of ``text`` with ``shortest`` characters and
    ``fewest`` occurrences at least.

    Words are the longest runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF);
    only A-Z is lower-cased. Null texts have none.
    """
    word = re.compile("[a-zÀ-ÿ]{%d,}" % shortest)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Nulls are left out here: a filter on a computed text would have Spark compute it twice.
        texts = (text.as_py() for batch in batches for text in batch.column(0) if text.is_valid)
        return counted(texts, word)

    texts = docs.select(F.col("text").cast("binary"))
    totals = texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return totals.where(F.col("n") >= fewest)


def _bucket(gram: str) -> int:
    return crc32(gram.encode()) % BUCKETS


def _pivots(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """Places of the cheapest two of ``grams`` (rank, place) that share no
    character. Three neighbouring places or more always hold such a pair."""
    pairs = [(a + b, i, j) for a, i in grams for b, j in grams if i + 2 <= j]
    return min(pairs)[1:]


def _agreeing(word: str, place: int, near: bool) -> Iterator[str]:
    """What ``word`` shares with near words if both hold the bigram at
    ``place``: all of one side, and half of the characters on the other.

    The halves are those of ``word``; with ``near``, those of any word that
    is as long, or longer or shorter by one character.
    """
    for side, letters, start in (("<", word, place), (">", word[::-1], len(word) - 2 - place)):
        kept, rest = letters[: start + 2], letters[start + 2 :]
        size = len(rest)
        for nearer in (size // 2, size // 2 + 1) if near else ((size + 1) // 2,):
            yield f"{side}{kept} {rest[:nearer]}"
        for farther in ((size - 1) // 2, (size + 1) // 2) if near else (size // 2,):
            yield f"{side}{kept}-{rest[size - farther :]}"


def join_keys(word: str, ranks: list[int]) -> tuple[int, list[int], list[int]]:
    """Rank at which a word's prefix ends, keys of its pivots, and keys of its
    prefix, which other words' pivots may meet. Equal hashes of different keys
    only add candidates."""
    grams = sorted((ranks[_bucket(word[i : i + 2])], i) for i in range(len(word) - 1))
    end = grams[2][0]
    own = {crc32(key.encode()) for place in _pivots(grams[:3]) for key in _agreeing(word, place, near=False)}
    prefix = (place for rank, place in grams if rank <= end)
    met = {crc32(key.encode()) for place in prefix for key in _agreeing(word, place, near=True)}
    return end, list(own), list(met)


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every two near words of ``words`` (word, n),
    both ways round. Words are distinct and have four characters at least."""
    places = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select(F.explode(F.transform(places, lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    buckets = grams.groupBy((F.crc32(F.col("gram").cast("binary")) % BUCKETS).alias("bucket")).count().collect()
    # Ranks are in proportion to the counts, and differ between buckets.
    ranks = [0] * BUCKETS
    for bucket, count in buckets:
        ranks[bucket] = count * BUCKETS + bucket

    @F.arrow_udf("end bigint, own array<bigint>, met array<bigint>")
    def keys(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            ends, *both = zip(*(join_keys(word, ranks) for word in column.to_pylist()))
            arrays = [pa.array(ends, pa.int64()), *(pa.array(lists, pa.list_(pa.int64())) for lists in both)]
            yield pa.StructArray.from_arrays(arrays, ["end", "own", "met"])

    keyed = written(words.select("word", "n", keys("word").alias("keys")))
    pivots = keyed.select("word", "n", "keys.end", F.explode("keys.own").alias("key"))
    prefixes = keyed.select(
        F.col("word").alias("near"),
        F.col("n").alias("near_n"),
        F.col("keys.end").alias("near_end"),
        F.explode("keys.met").alias("key"),
    )
    # Pivots of the word whose prefix ends earlier find the pair, so the other's need not.
    earlier = "(end < near_end OR end = near_end AND word < near)"
    met = pivots.join(prefixes, "key").where(f"{earlier} AND levenshtein(word, near, 1) = 1")
    found = met.select("word", "n", "near", "near_n").distinct()
    turned = {"near": "word", "near_n": "n", "word": "near", "n": "near_n"}
    back = F.struct(*(F.col(old).alias(new) for old, new in turned.items()))
    return found.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), back)))


def variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each row of ``words`` (word, n).

    ``form`` is the most frequent near word (of equals, the first in code-point
    order), if it occurs at least ``ratio`` times as often; else null. ``root``
    follows forms to the last one; a word without form is its own root.
    ``n_near`` counts near words. An empty table gives an empty result.
    """
    words = written(words.select("word", "n"))
    best = F.min(F.struct(F.negative("near_n").alias("rarity"), "near"))
    met = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rarity") >= ratio * F.col("n")
    formed = written(
        words.join(met, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"),
            F.when(frequent, -F.col("best.rarity")).alias("form_n"),
        )
    )
    # Each form is ``ratio`` times as frequent, so chains are short; every round doubles the steps taken.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = moved.drop("next")
        if moved.where("next IS NOT NULL").isEmpty():
            break
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
