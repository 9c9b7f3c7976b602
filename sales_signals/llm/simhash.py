"""Near-duplicate documents by SimHash fingerprints and anchor points.

A covering code puts an anchor close to every 64-bit word: nine blocks of
seven bits, each held by the Hamming(7,4) code, and one free bit. A word's
anchor is the code word nearest in every block. Two fingerprints that differ
in ``d`` bits have a word halfway, at most ``ceil(d / 2)`` bits from each, so
copying each fingerprint to the anchors of all words that close brings every
linked pair together at one anchor or more. (Anchors at covering radius plus
half the threshold suffice: Afrati et al., "Anchor-Points Algorithms for
Hamming and Edit Distance".) A fingerprint gets about 26 copies for two bits,
whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sales_signals.llm.common import saved
from sales_signals.llm.components import components

#: An anchor with more fingerprints than this is searched by flipping bits,
#: which costs the same for each fingerprint however many there are.
LARGE_ANCHOR = 20_000


def simhash(text: bytes, shingle: int = 3) -> int:
    """Fingerprint of a UTF-8 text as a signed 64-bit number.

    A bit is 1 if more than half of the hashes of the word shingles have it.
    A text shorter than a shingle counts as one shingle; one without words
    has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(gram, 42) for gram in grams), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text column; null counts as empty."""

    @F.arrow_udf(T.LongType())
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(text.as_py(), shingle) for text in texts], pa.int64())

    return hashed(F.coalesce(text.cast("binary"), F.lit(b"")))


def _nearest_code_words() -> np.ndarray:
    """For each 7-bit word, the Hamming(7,4) code word at most one bit away."""
    nearest = np.zeros(128, np.uint64)
    for word in range(128):
        wrong = 0
        for place in range(7):
            if word >> place & 1:
                wrong ^= place + 1
        nearest[word] = word ^ (1 << wrong - 1 if wrong else 0)
    return nearest


NEAREST = _nearest_code_words()


def flips(most: int) -> np.ndarray:
    """All 64-bit words with at most ``most`` ones."""
    sets = (s for n in range(most + 1) for s in combinations(range(64), n))
    return np.array([sum(1 << place for place in s) for s in sets], np.uint64)


def anchors(prints: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Anchors of every word within half of ``max_bits`` of each fingerprint."""
    words = prints[:, None] ^ flips((max_bits + 1) // 2)[None, :]
    found = words & np.uint64(1 << 63)
    for block in range(9):
        shift = np.uint64(7 * block)
        found |= NEAREST[(words >> shift & np.uint64(127)).astype(np.intp)] << shift
    return [np.unique(row) for row in found]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The distinct fingerprints of each anchor with more than one, from rows
    sorted by anchor."""
    last, parts = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, prints = (batch.column(i).to_numpy().view(np.uint64) for i in range(2))
        starts = np.flatnonzero(np.diff(anchor)) + 1
        for begin, end in zip([0, *starts], [*starts, len(anchor)]):
            if anchor[begin] != last:
                if sum(map(len, parts)) > 1:
                    yield np.unique(np.concatenate(parts))
                last, parts = anchor[begin], []
            parts.append(prints[begin:end])
    if sum(map(len, parts)) > 1:
        yield np.unique(np.concatenate(parts))


def forest(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join all of ``prints`` (distinct, sorted) that links within
    ``max_bits`` join, without a link that closes a circle."""
    if len(prints) == 2:
        if int(prints[0] ^ prints[1]).bit_count() <= max_bits:
            yield prints[0], prints[1]
        return
    probes = flips(max_bits) if len(prints) > LARGE_ANCHOR else None
    waiting = np.ones(len(prints), bool)
    left = prints
    for start in range(len(prints)):
        if not waiting[start]:
            continue
        waiting[start] = False
        queue = [prints[start]]
        while queue:
            near = queue.pop()
            if probes is None:
                left = left[waiting[np.searchsorted(prints, left)]]
                found = np.searchsorted(prints, left[np.bitwise_count(left ^ near) <= max_bits])
            else:
                tried = near ^ probes
                at = np.minimum(np.searchsorted(prints, tried), len(prints) - 1)
                found = at[(prints[at] == tried) & waiting[at]]
            waiting[found] = False
            for other in prints[found]:
                yield near, other
                queue.append(other)


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(a, b): links between the distinct fingerprints of ``prints``.

    Every two fingerprints within ``max_bits`` bits are joined by a link or a
    chain of links, and nothing else is.
    """

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def copied(column: pa.Array) -> pa.Array:
        words = column.to_numpy(zero_copy_only=False).view(np.uint64)
        found = [row for part in range(0, len(words), 1000) for row in anchors(words[part : part + 1000], max_bits)]
        offsets = np.cumsum([0, *map(len, found)])
        values = np.concatenate(found) if found else np.zeros(0, np.uint64)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values.view(np.int64)))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []

        def batch() -> pa.RecordBatch:
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.record_batch({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

        for group in _groups(batches):
            found.extend(forest(group, max_bits))
            if len(found) > 50_000:
                yield batch()
                found.clear()
        yield batch()

    at_anchors = prints.distinct().select(F.explode(copied("fingerprint")).alias("anchor"), "fingerprint")
    return at_anchors.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compared, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over links of
    at most ``max_bits`` differing bits, the row's own included. Documents
    without words share fingerprint 0 and link like others. Repeated rows
    each get a row; a null doc_id is never a component's name unless the
    component has no other. Other columns are not read.
    """
    prints = saved(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(prints.select("fingerprint"), max_bits))
    of_class = first.join(roots, first.fingerprint == roots.node, "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    names = of_class.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = of_class.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``docs`` that name their component: one document of each
    group of near duplicates, with all its columns.

    Rows with the same doc_id and text stay once. Rows without a doc_id can
    only be told apart by their text, so all their different texts stay.
    """
    found = near_duplicates(docs, shingle, max_bits)
    dropped = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
