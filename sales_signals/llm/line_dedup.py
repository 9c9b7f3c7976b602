"""Line deduplication with an edit-distance join over line segments.

Two lines within ``k`` edits share at least one of ``k + 1`` segments of the
shorter one, at a place that moves by no more than the edits allow. Each line
is filed under its own segments and looks up the substrings that may match
those of lines as long or up to ``k`` characters shorter. Lines that meet are
verified by their edit distance. Only lines that share a segment with another
are ever moved with their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sales_signals.llm.common import saved
from sales_signals.llm.components import components

#: Shorter lines repeat by chance; they go only with a repeated line beside them.
MIN_CHARS = 30
#: Edits by which lines may differ and still count as one.
MAX_EDITS = 1
#: Larger groups of lines that share a segment are split by the rest of the line.
LARGE_GROUP = 50


def within(left: str, right: str, most: int) -> bool:
    """Whether ``left`` becomes ``right`` by at most ``most`` edits.

    Myers' bit-parallel distance, cut to the diagonals that ``most`` edits
    can reach: a machine word holds the band however long the lines are.
    """
    if len(left) < len(right):
        left, right = right, left
    if len(left) - len(right) > most:
        return False
    begin = _common(left, right)
    left, right = left[begin:], right[begin:]
    end = _common(left[::-1], right[::-1])
    left, right = left[: len(left) - end], right[: len(right) - end]
    if not right:
        return len(left) <= most
    width = 2 * most + 1
    mask = (1 << width) - 1
    # Bit i of ``reach[e]``: the cell i - most columns off the diagonal is
    # reached with e edits.
    reach = [((1 << e + 1) - 1) << most & mask for e in range(most + 1)]
    for row, char in enumerate(left):
        same = 0
        for i in range(width):
            column = row + i - most
            if 0 <= column < len(right) and right[column] == char:
                same |= 1 << i
        before, reach = reach, []
        for edits in range(most + 1):
            now = before[edits] & same
            if edits:
                now |= before[edits - 1] | before[edits - 1] >> 1 | reach[edits - 1] << 1
            reach.append(now & mask)
        if not reach[-1]:
            return False
    return bool(reach[-1] >> len(right) - len(left) + most & 1)


def _common(left: str, right: str) -> int:
    """Length of the common beginning."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        if left[low:middle] == right[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def windows(length, most: int):
    """(segment, shorter, start, size) of the substrings that a line of
    ``length`` characters is filed under and looks up.

    For each length that a partner of at most ``length`` may have, every one
    of its segments can lie where the edits before it and after it allow.
    ``length`` is a number or a column; so are start and size.
    """
    for shorter in range(most + 1):
        for segment in range(most + 1):
            parts = [(length - shorter) * i / (most + 1) for i in (segment, segment + 1)]
            begin, end = (F.floor(p) if isinstance(p, Column) else int(p) for p in parts)
            lowest = max(-segment, shorter - (most - segment))
            for move in range(lowest, min(segment, shorter + most - segment) + 1):
                yield segment, shorter, begin + move, end - begin


def linked(lines: dict[int, str], most: int) -> Iterator[tuple[int, int]]:
    """Links that join all lines joined by at most ``most`` edits, without a
    link that closes a circle.

    A small group is compared pair by pair. A large one is filed again
    without the part its lines share, which splits it by the rest.
    """
    parent: dict[int, int] = {}

    def root(line: int) -> int:
        while (above := parent.get(line, line)) != line:
            parent[line] = parent.get(above, above)
            line = above
        return line

    waiting = [lines]
    while waiting:
        group = waiting.pop()
        if len(group) > LARGE_GROUP and max(map(len, group.values())) > most:
            files: dict[tuple, dict[int, str]] = {}
            for line, rest in group.items():
                for segment, shorter, begin, size in windows(len(rest), most):
                    key = len(rest) - shorter, segment, rest[begin : begin + size]
                    files.setdefault(key, {})[line] = rest[:begin] + rest[begin + size :]
            waiting.extend(file for file in files.values() if len(file) > 1)
            continue
        members = sorted(group)
        for place, line in enumerate(members):
            for other in members[:place]:
                a, b = root(line), root(other)
                if a != b and within(lines[line], lines[other], most):
                    parent[a] = b
                    yield line, other


def _version() -> Column:
    """Tells rows with the same doc_id, or without one, apart by their texts."""
    return F.hash("text").alias("version")


def lines_of(docs: DataFrame, min_chars: int, most: int) -> DataFrame:
    """(doc_id, version, at, line, hash, keys) for every line of at least ``min_chars``
    characters; ``at`` is its place in the text and ``keys`` its segments."""
    lines = docs.select("doc_id", _version(), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    long = lines.where(F.char_length("line") >= min_chars)
    size = F.char_length("line")
    keys = [
        F.xxhash64(size - shorter, F.lit(segment), F.substring("line", begin.cast("int") + 1, length.cast("int")))
        for segment, shorter, begin, length in windows(size, most)
    ]
    return long.select("doc_id", "version", "at", "line", F.xxhash64("line").alias("hash"), F.array(*keys).alias("keys"))


def near_lines(docs: DataFrame, lines: DataFrame, min_chars: int, most: int) -> DataFrame:
    """(a, b): hashes of lines that differ by at most ``most`` edits."""
    filed = lines.select("hash", F.explode("keys").alias("key"))
    shared = filed.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low <> high")
    meeting = filed.join(shared, "key", "left_semi").distinct()
    texts = lines_of(docs, min_chars, most).select("hash", "line").dropDuplicates(["hash"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, group, found = None, {}, []
        for batch in batches:
            for key, line, text in zip(*(column.to_pylist() for column in batch.columns)):
                if key != last:
                    found.extend(linked(group, most))
                    last, group = key, {}
                group[line] = text
        found.extend(linked(group, most))
        yield pa.record_batch(
            {"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())}
        )

    together = texts.join(meeting, "hash").select("key", "hash", "line")
    return together.repartition("key").sortWithinPartitions("key").mapInArrow(compared, "a long, b long")


def short_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, version, at, near, run): where lines under ``min_chars`` characters stand.

    ``near`` is the hash of the next longer line before or after the short one,
    and ``run`` a hash of the side and of all short lines from there up to and
    with this one. Lines of white space do not count.
    """
    lines = F.split("text", "\n")
    marked = docs.where("text IS NOT NULL").select(
        "doc_id",
        _version(),
        F.transform(lines, lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform(
            lines,
            lambda line: F.when(F.char_length(line) >= min_chars, True).when(line.rlike(r"[^\x20\x09-\x0D]"), False),
        ).alias("long"),
    )

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, (hashes, long) in enumerate(zip(batch["hashes"].to_pylist(), batch["long"].to_pylist())):
                if False not in long or True not in long:
                    continue
                places = [at for at, kind in enumerate(long) if kind is not None]
                for side, order in enumerate((places, reversed(places))):
                    near = None
                    for at in order:
                        if long[at]:
                            near, run = hashes[at], side
                        elif near is not None:
                            run = hash((run, hashes[at]))
                            found.append((row, at, near, run))
            rows, at, near, run = zip(*found) if found else ((), (), (), ())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pa.array(rows, pa.int64())),
                    "version": batch["version"].take(pa.array(rows, pa.int64())),
                    "at": pa.array(at, pa.int32()),
                    "near": pa.array(near, pa.int64()),
                    "run": pa.array(run, pa.int64()),
                }
            )

    return marked.mapInArrow(placed, "doc_id long, version int, at int, near long, run long")


def repeated_beside(docs: DataFrame, classes: DataFrame, min_chars: int) -> DataFrame:
    """(doc_id, version, at, kept): short lines that stand beside a repeated line as the
    same short line does at an earlier place.

    ``classes`` has (hash, root) of the repeated lines. A short line can match
    one place by what stands before it and another by what follows; all of
    these are one class, whose first line stays.
    """
    beside = short_lines(docs, min_chars).join(classes.select(F.col("hash").alias("near"), "root"), "near")
    keys = beside.withColumn("key", F.xxhash64("root", "run")).groupBy("doc_id", "version", "at")
    places = saved(keys.agg(F.min("key").alias("a"), F.max("key").alias("b")))
    joined = components(places.select("a", "b"))
    places = places.join(joined, places.a == joined.node, "left")
    places = places.select("doc_id", "version", "at", F.coalesce("root", "a").alias("root"))
    first = places.groupBy("root").agg(F.min(F.struct("doc_id", "version", "at")).alias("kept"), F.count("*").alias("n"))
    return places.join(first.where("n > 1"), "root").select("doc_id", "version", "at", "kept")


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, most: int = MAX_EDITS) -> DataFrame:
    """(doc_id, version, at, first_id, first_at): every line that repeats an earlier one.

    Lines of at least ``min_chars`` characters are one class if they are equal
    or joined by links of at most ``most`` edits. The line with the smallest
    (doc_id, place) of its class stays and is named as the first; the others
    are returned. So are shorter lines that stand beside a repeated line just as
    they do at an earlier place, so nothing is left of a copy. Rows that
    share both doc_id and text count as one document and stay or go together.
    """
    lines = saved(lines_of(docs, min_chars, most).drop("line"))
    joined = components(near_lines(docs, lines, min_chars, most))
    first = lines.groupBy("hash").agg(F.min(F.struct("doc_id", "version", "at")).alias("first"), F.count("*").alias("n"))
    classes = first.join(joined, first.hash == joined.node, "left").where("n > 1 OR root IS NOT NULL")
    classes = saved(classes.select("hash", F.coalesce("root", "hash").alias("root"), "first"))
    named = classes.join(classes.groupBy("root").agg(F.min("first").alias("kept")), "root").select("hash", "kept")
    places = lines.join(named, "hash").select("doc_id", "version", "at", "kept")
    places = places.union(repeated_beside(docs, classes, min_chars))
    return places.where(~F.struct("doc_id", "version", "at").eqNullSafe(F.col("kept"))).select(
        "doc_id", "version", "at", F.col("kept.doc_id").alias("first_id"), F.col("kept.at").alias("first_at")
    ).distinct()


def _by_document(repeated: DataFrame) -> DataFrame:
    """(doc_id, version, removed): places of the repeated lines of each document and
    the documents that keep them."""
    return repeated.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("at", "first_id"))).alias("removed"))


def line_report(docs: DataFrame, min_chars: int = MIN_CHARS, most: int = MAX_EDITS) -> DataFrame:
    """(doc_id, n_lines, n_removed, removed_lines, first_ids) for each row.

    ``removed_lines`` are places, from 0, of lines that repeat others, and
    ``first_ids`` the documents that keep each. A null text has no lines.
    """
    found = _by_document(repeated_lines(docs, min_chars, most))
    counted = docs.select("doc_id", _version(), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    counted = counted.withColumn("n_lines", F.greatest("n_lines", F.lit(0)))
    none = F.array().cast("array<struct<at:int,first_id:bigint>>")
    found = found.select(F.col("doc_id").alias("of"), F.col("version").alias("of_version"), "removed")
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version"))
    return (
        counted.join(found, same, "left")
        .withColumn("removed", F.coalesce("removed", none))
        .select(
            "doc_id",
            "n_lines",
            F.size("removed").alias("n_removed"),
            F.col("removed.at").alias("removed_lines"),
            F.col("removed.first_id").alias("first_ids"),
        )
    )


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, most: int = MAX_EDITS) -> DataFrame:
    """``docs`` without the lines that repeat others; ``n_chars`` follows.

    Documents of which nothing but white space is left go, as others hold all
    they said. Documents that lose no line stay as they are, empty ones too.
    """
    found = _by_document(repeated_lines(docs, min_chars, most)).select(
        F.col("doc_id").alias("of"), F.col("version").alias("of_version"), F.col("removed.at").alias("gone")
    )
    same = F.col("doc.doc_id").eqNullSafe(F.col("of")) & (F.hash("doc.text") == F.col("of_version"))
    rows = docs.select(F.struct("*").alias("doc")).join(found, same, "left")
    left = F.array_join(
        F.filter(F.split("doc.text", "\n"), lambda _, at: ~F.array_contains("gone", at)), "\n"
    )
    rows = rows.withColumn("text", F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(left))
    rows = rows.where(F.col("gone").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    length = F.char_length("text").cast("long")
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("gone").isNull(), F.col("doc.n_chars")).otherwise(length)}
    return rows.select(*(changed[c].alias(c) if c in changed else F.col("doc")[c].alias(c) for c in docs.columns))
