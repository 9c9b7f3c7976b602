"""Find benchmark passages in documents by a prefix-filtered join.

A document is contaminated where ``size`` consecutive words of a benchmark item
occur in it word for word. Each such window is a set of word shingles, and a
document that contains the window contains all of them. So it is enough to look
for one, and the rarest in the corpus is the best: it is the window's prefix.
The shingle's offset in the window says where the window would begin and end,
which must lie within the document, and then all words are compared.

Documents are read twice: to count the shingles that the benchmark has, and to
find the chosen ones with the words around them. A bitmap of fixed size tells
the readers which shingles may matter; the join decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sales_signals.llm.common import written

#: Bits of the map of wanted shingles. More shingles than bits only make it less choosy.
BITS = 1 << 24
#: Bytes that belong to words are kept, lower-cased; all others separate words.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def words_of(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters and digits, A-Z
    lower-cased, and of any characters beyond ASCII."""
    return text.translate(WORD_BYTES).split()


def shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    """A 64-bit hash for each ``length`` consecutive words."""
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    n = max(len(words) - length + 1, 0)
    hashes = np.full(n, length, np.uint64)
    for i in range(length):
        hashes = (hashes ^ codes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)


def _wanted(shingles: DataFrame) -> bytes:
    """Bitmap of the column ``shingle``: BITS bits, whatever its size."""
    bit = F.col("shingle").bitwiseAND(BITS - 1) + 1
    parts = (
        shingles.groupBy(F.bitmap_bucket_number(bit).alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        .collect()
    )
    size = BITS // 8
    bitmap = bytearray(size)
    for part, bits in parts:
        start = (part - 1) * len(bits)
        bitmap[start : start + len(bits)] = bits
    return bytes(bitmap)


def _hits(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Places of the hashes whose bit is set."""
    bit = hashes & (BITS - 1)
    return np.flatnonzero(bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)


def benchmark_windows(benchmark: DataFrame, size: int, shingle: int) -> DataFrame:
    """(item_id, window, length, shingles) of every item of ``benchmark``.

    A window is ``size`` consecutive words, joined by spaces; an item of fewer
    is one window, and one without words has none. Windows shorter than a
    shingle are one themselves.
    """

    @F.arrow_udf("array<struct<window string, length int, shingles array<bigint>>>")
    def windows(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = words_of(text.as_py())
            length = min(size, len(words))
            hashes = shingle_hashes(words, min(shingle, length)).tolist() if words else []
            per_window = length - min(shingle, length) + 1
            rows.append(
                [
                    (b" ".join(words[i : i + length]).decode(), length, hashes[i : i + per_window])
                    for i in range(len(words) - length + 1)
                    if words
                ]
            )
        kind = pa.struct([("window", pa.string()), ("length", pa.int32()), ("shingles", pa.list_(pa.int64()))])
        return pa.array([[dict(zip(("window", "length", "shingles"), w)) for w in row] for row in rows], pa.list_(kind))

    found = windows(F.coalesce("text", F.lit("")).cast("binary"))
    return benchmark.select("item_id", F.explode(found).alias("found")).select("item_id", "found.*")


def _shingle_counts(docs: DataFrame, bitmap: bytes, lengths: list[int]) -> DataFrame:
    """(shingle, n): how often the corpus holds each shingle that ``bitmap``
    lets through."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.frombuffer(bitmap, np.uint8)
        for batch in batches:
            found = [np.empty(0, np.int64)]
            for text in batch.column(0):
                words = words_of(text.as_py())
                for length in lengths:
                    hashes = shingle_hashes(words, length)
                    found.append(hashes[_hits(hashes, wanted)])
            shingles, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingles), pa.array(counts.astype(np.int64))], ["shingle", "n"])

    texts = docs.select(F.col("text").cast("binary")).where("text IS NOT NULL")
    return texts.mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))


def _scanned(docs: DataFrame, bitmap: bytes, lengths: list[int], size: int) -> DataFrame:
    """(doc_id, row, n_words, found) of every document; ``found`` holds each
    shingle that ``bitmap`` lets through, its place and the words around it,
    as far as a window with this shingle may reach."""

    @F.arrow_udf("n_words bigint, found array<struct<shingle bigint, place bigint, lead int, around string>>")
    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        wanted = np.frombuffer(bitmap, np.uint8)
        names = ("shingle", "place", "lead", "around")
        kind = pa.struct(list(zip(names, (pa.int64(), pa.int64(), pa.int32(), pa.string()))))
        for column in columns:
            sizes, found = [], []
            for text in column:
                words = words_of(text.as_py())
                sizes.append(len(words))
                here = []
                for length in lengths:
                    hashes = shingle_hashes(words, length)
                    for place in _hits(hashes, wanted).tolist():
                        lead = min(place, size - length)
                        around = b" ".join(words[place - lead : place + size]).decode()
                        here.append(dict(zip(names, (int(hashes[place]), place, lead, around))))
                found.append(here)
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(found, pa.list_(kind))], ["n_words", "found"])

    scans = docs.select("doc_id", scan(F.coalesce("text", F.lit("")).cast("binary")).alias("scan"))
    return written(scans.select("doc_id", "scan.*", F.monotonically_increasing_id().alias("row")))


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, shingle: int = 5) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) for each row of ``docs``.

    ``n_hit`` counts the document's words inside any occurrence of a benchmark
    window, and ``item_ids`` lists, sorted as text, the items with a window
    that occurs. Null texts have no words. Items without an id count for
    ``n_hit`` but can't be listed; items with equal ids are one. Repeated
    documents each get a row; further columns are not read.
    """
    windows = written(benchmark_windows(benchmark, size, shingle))
    lengths = sorted({min(row.length, shingle) for row in windows.select("length").distinct().collect()})
    distinct = windows.groupBy("window", "length").agg(F.first("shingles").alias("shingles"))
    offsets = distinct.select("window", "length", F.posexplode("shingles").alias("offset", "shingle"))

    counts = _shingle_counts(docs, _wanted(offsets), lengths)
    # A window with a shingle that the corpus lacks can't occur.
    rarity = F.when(F.count("n") == F.count("*"), F.min(F.struct("n", "shingle", "offset")))
    prefixes = written(
        offsets.join(counts, "shingle", "left")
        .groupBy("window", "length")
        .agg(rarity.alias("rarest"))
        .where("rarest IS NOT NULL")
        .select("window", "length", "rarest.shingle", "rarest.offset")
    )

    scanned = _scanned(docs, _wanted(prefixes), lengths, size)
    candidates = scanned.select("row", "n_words", F.explode("found").alias("at")).select("row", "n_words", "at.*")
    start = F.col("place") - F.col("offset")
    same = F.slice(F.split("around", " "), F.col("lead") - F.col("offset") + 1, F.col("length"))
    occurs = written(
        candidates.join(prefixes, "shingle")
        .where((start >= 0) & (F.col("offset") <= F.col("lead")) & (start + F.col("length") <= F.col("n_words")))
        .where(F.array_join(same, " ") == F.col("window"))
        .select("row", "window", start.alias("start"), (start + F.col("length")).alias("stop"))
    )

    earlier = Window.partitionBy("row").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("stop") - F.greatest("start", F.coalesce(F.max("stop").over(earlier), F.lit(0)))
    hit = (
        occurs.select("row", "start", "stop")
        .select("row", F.greatest(fresh, F.lit(0)).alias("fresh"))
        .groupBy("row")
        .agg(F.sum("fresh").alias("n_hit"))
    )
    items = (
        occurs.select("row", "window")
        .distinct()
        .join(windows.select("window", F.col("item_id").cast("string").alias("item_id")), "window")
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        scanned.select("row", "doc_id", "n_words")
        .join(hit.join(items, "row"), "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )
