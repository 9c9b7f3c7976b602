"""Quality rules with cross-document line frequency.

Boilerplate shows in how many documents of a host carry the same line. Lines
are hashed in a normal form, each host's different documents that hold a line
are counted, and lines above the limit are taken out. A document of which too
little is left is rejected, as is one that fails the base rules.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_signals.llm.common import saved

#: A line in more than this share of a host's different documents is boilerplate,
#: however many the host has,
MOST_SHARE = 0.05
#: but never one in so few documents, which chance or a few near copies explain.
FEW_DOCUMENTS = 5
#: A document is depleted if less than this share of its words is left.
LEAST_LEFT = 0.3
#: Base rules: fewest words, and most percent of words in repeated windows.
LEAST_WORDS = 50
MOST_REPEATED = 50

_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_FOLLOWING = bytes(range(0x80, 0xC0))
#: Normal form of a line: digits alike, no white space or ASCII punctuation.
_ALIKE = bytes.maketrans(b"123456789", b"0" * 9)
_DROPPED = _SPACE + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

COUNTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    count = end = 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            count += at + 3 - max(at, end)
            end = at + 3
    return count


def text_counts(text: bytes) -> dict:
    """The counts of one text, and hash and words of each different line."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    sizes: Counter[int] = Counter()
    for line in lines:
        form = line.lower().translate(_ALIKE, _DROPPED)
        sizes[xxhash.xxh3_64_intdigest(form) - (1 << 63)] += len(line.split())
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _SPACE + _FOLLOWING)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
        "lines": [{"hash": line, "words": n} for line, n in sizes.items()],
    }


def counts(text: Column) -> Column:
    """The counts of a text column as a struct; null counts as empty."""

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNTED) + ", lines array<struct<hash:long,words:long>>")
    def counted(texts: pa.Array) -> pa.Array:
        line = pa.struct([("hash", pa.int64()), ("words", pa.int64())])
        kind = pa.struct([(name, pa.int64()) for name in COUNTED] + [("lines", pa.list_(line))])
        return pa.array([text_counts(text.as_py()) for text in texts], kind)

    return counted(F.coalesce(text.cast("binary"), F.lit(b"")))


def judge(docs: DataFrame, host: str = "source", most_share: float = MOST_SHARE) -> DataFrame:
    """Counts and verdict for each row of ``docs`` (doc_id, text and host).

    Adds ``base_failed``, ``words_left`` (words outside boilerplate lines) and
    ``kept``. Documents with the same text count once towards a line's
    frequency, so exact copies do not condemn each other. A null host is a
    host of its own; a null text is empty and fails the base rules.
    """
    read = saved(
        docs.select(
            "doc_id", F.col(host).alias("host"), F.xxhash64("text").alias("text_hash"), counts(F.col("text")).alias("c")
        )
    )
    lines = read.select("doc_id", "host", "text_hash", F.explode("c.lines").alias("line")).select(
        "doc_id", "host", "text_hash", "line.hash", "line.words"
    )
    sizes = read.select("host", "text_hash").distinct().groupBy(F.col("host").alias("of_size")).count()
    frequent = lines.select("host", "hash", "text_hash").distinct().groupBy("host", "hash").agg(F.count("*").alias("n"))
    common = (
        frequent.where(F.col("n") > FEW_DOCUMENTS)
        .join(sizes, F.col("host").eqNullSafe(F.col("of_size")))
        .where(F.col("n") > most_share * F.col("count"))
        .select(F.col("host").alias("at_host"), F.col("hash").alias("common"))
    )
    same_line = (F.col("hash") == F.col("common")) & F.col("host").eqNullSafe(F.col("at_host"))
    removed = (
        lines.join(common, same_line)
        .groupBy("doc_id", "host", "text_hash", "hash")
        .agg(F.max("words").alias("words"))
        .groupBy(F.col("doc_id").alias("of"), F.col("host").alias("of_host"), F.col("text_hash").alias("of_text"))
        .agg(F.sum("words").alias("removed"))
    )
    same_doc = (
        F.col("doc_id").eqNullSafe(F.col("of"))
        & F.col("host").eqNullSafe(F.col("of_host"))
        & (F.col("text_hash") == F.col("of_text"))
    )
    n_words = F.col("c.n_words")
    failed = (n_words < LEAST_WORDS) | (100 * F.col("c.n_repeat_words") > MOST_REPEATED * n_words)
    left = n_words - F.coalesce("removed", F.lit(0))
    return read.join(removed, same_doc, "left").select(
        "doc_id",
        *(f"c.{name}" for name in COUNTED),
        failed.alias("base_failed"),
        (~failed & (left >= LEAST_LEFT * n_words)).alias("kept"),
        left.alias("words_left"),
    )
