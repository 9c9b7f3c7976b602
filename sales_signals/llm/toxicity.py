"""Toxicity scores from the nearest labelled examples.

Texts become TF-IDF vectors over the terms that tell toxic examples from
clean ones. The examples nearest by cosine are found exactly in an inverted
index whose postings lie in blocks with known maxima, so whole blocks that
cannot reach the nearest so far are skipped. The neighbours vote, weighted by
distance, and the nearest are returned as evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_signals.llm.common import saved

WORDS = re.compile(rb"[a-z\x80-\xff]+")
#: Examples of one index block.
BLOCK = 64
#: Labelled examples that a model learns from at most, chosen by hashed id.
MAX_EXAMPLES = 30_000


def term_counts(text: bytes, among: Container[bytes] | None = None) -> Counter[bytes]:
    """Occurrences of each term, or of those ``among`` some.

    Terms are words (letters only, A-Z in lower case) and their first four and
    six bytes, which stand for stems in languages that inflect.
    """
    counts: Counter[bytes] = Counter()
    for word, n in Counter(WORDS.findall(text.lower())).items():
        for term in {word[:4], word[:6], word}:
            if among is None or term in among:
                counts[term] += n
    return counts


@dataclass
class ToxicityIndex:
    """Labelled examples, those with equal vectors together.

    ``postings`` holds for each term the examples' places and weights and
    where each block begins; ``tops`` the largest weight of each term in each
    block. ``toxic`` and ``size`` count the examples of a vector and ``ids``
    names one. ``quiet`` is the toxic share of examples without any term.
    """

    idf: dict[bytes, float]
    postings: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    tops: np.ndarray
    toxic: np.ndarray
    size: np.ndarray
    ids: np.ndarray
    quiet: float

    def vector(self, counts: tuple[tuple[bytes, int], ...]) -> list[tuple[int, float]]:
        """Unit TF-IDF vector as (term number, weight)."""
        numbers = {term: number for number, term in enumerate(self.idf)}
        weights = [(numbers[term], (1 + math.log(n)) * self.idf[term]) for term, n in counts]
        length = math.sqrt(sum(w * w for _, w in weights))
        return [(number, w / length) for number, w in weights]

    def nearest(self, query: list[tuple[int, float]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest vectors, ties by place."""
        terms = [term for term, _ in query]
        reach = np.array([w for _, w in query]) @ self.tops[terms]
        places, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-reach, kind="stable"):
            if reach[block] <= 0 or len(places) == k and reach[block] < cosines[-1] - 1e-12:
                break
            found = np.zeros(BLOCK)
            for term, weight in query:
                at, values, starts = self.postings[term]
                part = slice(starts[block], starts[block + 1])
                found[at[part] - block * BLOCK] += weight * values[part]
            hit = np.flatnonzero(found)
            places = np.concatenate([places, hit + block * BLOCK])
            cosines = np.concatenate([cosines, found[hit]])
            best = np.lexsort((places, -cosines))[:k]
            places, cosines = places[best], cosines[best]
        return places, cosines

    def score(self, counts: tuple[tuple[bytes, int], ...], k: int = 20) -> tuple[float, list[int]]:
        """Chance that a text with these terms is toxic, and near examples."""
        if not counts:
            return self.quiet, []
        places, cosines = self.nearest(self.vector(counts), k)
        votes = self.size[places] / (1.02 - np.minimum(cosines, 1))
        share = self.toxic[places] / self.size[places]
        return float((votes @ share + self.quiet) / (votes.sum() + 1)), self.ids[places[:3]].tolist()


def build_index(examples: list[tuple[int, int, dict[bytes, int]]]) -> ToxicityIndex:
    """Index of (doc_id, toxic, counts of telling terms)."""
    kept = [(i, label, tuple(sorted(counts.items()))) for i, label, counts in examples]
    frequency = Counter(term for _, _, counts in kept for term, _ in counts)
    terms = sorted(frequency)
    idf = {term: math.log(1 + len(kept) / frequency[term]) for term in terms}
    silent = [label for _, label, counts in kept if not counts]
    groups: dict[tuple, list[tuple[int, int]]] = {}
    for i, label, counts in kept:
        if counts:
            groups.setdefault(counts, []).append((i, label))
    index = ToxicityIndex(
        idf,
        [],
        np.zeros((len(terms), 0)),
        np.array([sum(y for _, y in members) for _, members in sorted(groups.items())], float),
        np.array([len(members) for _, members in sorted(groups.items())], float),
        np.array([min(i for i, _ in members) for _, members in sorted(groups.items())], np.int64),
        (sum(silent) + 0.1) / (len(silent) + 1),
    )
    blocks = -(-len(groups) // BLOCK)
    entries: list[list[tuple[int, float]]] = [[] for _ in terms]
    for place, counts in enumerate(sorted(groups)):
        for number, weight in index.vector(counts):
            entries[number].append((place, weight))
    index.tops = np.zeros((len(terms), blocks))
    for number, entry in enumerate(entries):
        at = np.array([place for place, _ in entry], np.int64)
        weights = np.array([weight for _, weight in entry])
        np.maximum.at(index.tops[number], at // BLOCK, weights)
        index.postings.append((at, weights, np.searchsorted(at, np.arange(blocks + 1) * BLOCK)))
    return index


def sketch(text: Column) -> Column:
    """Smallest hash of three words in a row: alike for copies of a text, with
    a chance as large as the share of word runs that they have in common."""

    @F.arrow_udf("long")
    def sketched(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            words = text.as_py().split()
            runs = {b" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))}
            found.append(min(map(xxhash.xxh3_64_intdigest, runs)) - (1 << 63))
        return pa.array(found, pa.int64())

    return sketched(text)


def telling_terms(examples: DataFrame) -> set[bytes]:
    """Terms that tell toxic examples (text, toxic) from clean ones.

    At least four in five examples with the term are toxic, and so many more
    than its frequency explains that among all terms fewer than one would get
    as far by chance (likelihood ratio over twice the log of their number).
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_label = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"].to_pylist()):
                by_label[label].update(term_counts(text.as_py()).keys())
        for label, counts in enumerate(by_label):
            none, some = pa.array([0] * len(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())
            toxic, clean = (some, none) if label else (none, some)
            yield pa.record_batch({"term": pa.array(list(counts), pa.binary()), "toxic": toxic, "clean": clean})

    terms = examples.select("text", "toxic").mapInArrow(counted, "term binary, toxic long, clean long").groupBy("term")
    terms = saved(terms.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    sizes = examples.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    if not 0 < sizes.toxic < sizes.n:
        return set()

    def surplus(count: str, share: float) -> Column:
        expected = (F.col("toxic") + F.col("clean")) * share
        return F.when(F.col(count) > 0, F.col(count) * F.ln(F.col(count) / expected)).otherwise(0.0)

    toxic_share = sizes.toxic / sizes.n
    ratio = 2 * (surplus("toxic", toxic_share) + surplus("clean", 1 - toxic_share))
    telling = terms.where((F.col("toxic") > 4 * F.col("clean")) & (F.octet_length("term") > 2))
    telling = telling.where(ratio >= 2 * math.log(terms.count()))
    return {bytes(row.term) for row in telling.select("term").collect()}


def learn(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ToxicityIndex:
    """Index of the labelled documents among ``docs``.

    ``labels`` has (doc_id, toxic). Documents with null or contradictory
    labels teach nothing. Of more than ``max_examples`` labelled documents,
    about that many are taken by hashed id. Of copies with one label one
    counts, or every word of a toxic text with many copies would look toxic.
    """
    agreed = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
        .where("toxic = most AND doc_id IS NOT NULL")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    )
    share = min(1.0, max_examples / max(1, agreed.count()))
    sample = agreed.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    # The sample is bounded by max_examples, so it fits every executor.
    alike = texts.join(F.broadcast(sample), "doc_id").groupBy("toxic", sketch(F.col("text")).alias("sketch"))
    chosen = saved(alike.agg(F.min("doc_id").alias("doc_id")).select("doc_id", "toxic").distinct())
    examples = texts.join(F.broadcast(chosen), "doc_id")
    candidates = telling_terms(examples)

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list(term_counts(text.as_py(), candidates).items()) for text in batch["text"]]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "toxic": batch["toxic"].cast(pa.int32()),
                    "terms": pa.array(found, pa.map_(pa.binary(), pa.int32())),
                }
            )

    rows = examples.mapInArrow(marked, "doc_id long, toxic int, terms map<binary,int>").collect()
    return build_index(
        sorted(((r.doc_id, r.toxic, {bytes(t): n for t, n in r.terms.items()}) for r in rows), key=lambda r: r[:2])
    )


def score(text: Column, index: ToxicityIndex) -> Column:
    """Struct (score, evidence) of a text column.

    ``score`` is the chance, from 0 to 1, that the text is toxic; null and
    empty texts get that of examples without any telling term. ``evidence``
    holds ids of the nearest examples.
    """

    @F.arrow_udf("score double, evidence array<long>")
    def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen: dict[tuple, tuple[float, list[int]]] = {}
        for column in columns:
            found = []
            for text in column:
                key = tuple(sorted(term_counts(text.as_py(), index.idf).items()))
                if key not in seen:
                    if len(seen) > 100_000:
                        seen.clear()
                    seen[key] = index.score(key)
                found.append(seen[key])
            yield pa.StructArray.from_arrays(
                [pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.int64()))],
                ["score", "evidence"],
            )

    return scored(F.coalesce(text.cast("binary"), F.lit(b"")))
