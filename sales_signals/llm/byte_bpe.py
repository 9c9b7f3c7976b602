"""Byte-level BPE encoding and decoding by replaying merges over many words.

A task collects the distinct pieces of its documents and encodes them
together. They lie end to end in one array of tokens, beside an index that
holds, for the place of every token pair, the rank of the merge it allows. All
pieces apply their lowest-ranked merge at once, and only the pairs that touch
a merged place are looked up again. Every distinct piece is merged once,
however often the documents repeat it.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Stands for no merge; greater than any pair of tokens.
NONE = 1 << 62
#: Pieces of more bytes are merged one place at a time, as they take many rounds.
LONG = 200
#: Encoded stretches a task remembers before it starts afresh. This bounds a
#: worker's memory and changes no result.
REMEMBERED = 250_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file (one line a
    token: base64 text, space, rank)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def joined_pairs(ranks: dict[bytes, int]) -> dict[int, int]:
    """Rank of the token that two tokens make, by ``left << 16 | right``."""
    return {
        ranks[token[:cut]] << 16 | ranks[token[cut:]]: rank
        for token, rank in ranks.items()
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    }


class Merges:
    """Ranks of the tokens that pairs of tokens make."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.pairs = joined_pairs(ranks)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = np.array(sorted(self.pairs.items()), np.int64).reshape(-1, 2)
        self.keys, self.values = np.append(pairs[:, 0], NONE), np.append(pairs[:, 1], NONE)

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's joined token; NONE where they don't join."""
        wanted = left << 16 | right
        place = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[place] == wanted, self.values[place], NONE)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as packed little-endian integers."""
        found = [b""] * len(pieces)
        short = [i for i, piece in enumerate(pieces) if len(piece) <= LONG]
        for i, ids in zip(short, self._encode_short([pieces[i] for i in short])):
            found[i] = ids
        long = [i for i, piece in enumerate(pieces) if len(piece) > LONG]
        for i, ids in zip(long, merge_long_pieces([pieces[i] for i in long], self.ranks, self.pairs)):
            found[i] = np.array(ids, "<u4").tobytes()
        return found

    def _encode_short(self, pieces: list[bytes]) -> list[bytes]:
        found = [b""] * len(pieces)
        owner = np.repeat(np.arange(len(pieces)), np.fromiter(map(len, pieces), np.int64, len(pieces)))
        tokens = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        index = np.full(len(tokens), NONE)
        index[:-1] = np.where(owner[:-1] == owner[1:], self.between(tokens[:-1], tokens[1:]), NONE)
        while len(tokens):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(owner))
            lowest = np.minimum.reduceat(index, starts)
            done = lowest == NONE
            if done.any():
                ends = np.cumsum(sizes[done]) * 4
                over = np.repeat(done, sizes)
                ids = tokens[over].astype("<u4").tobytes()
                for piece, end, size in zip(owner[starts[done]].tolist(), ends.tolist(), (sizes[done] * 4).tolist()):
                    found[piece] = ids[end - size : end]
                tokens, owner, index = tokens[~over], owner[~over], index[~over]
                lowest, sizes = lowest[~done], sizes[~done]
                if not len(tokens):
                    break
            # The first place in each piece where its lowest merge applies.
            at = np.flatnonzero(index == np.repeat(lowest, sizes))
            at = at[np.diff(owner[at], prepend=-1) != 0]
            tokens[at] = lowest
            kept = np.ones(len(tokens), bool)
            kept[at + 1] = False
            tokens, owner, index = tokens[kept], owner[kept], index[kept]
            at -= np.arange(len(at))
            touched = np.concatenate([at, at[at > 0] - 1])
            after = np.minimum(touched + 1, len(tokens) - 1)
            joins = (after > touched) & (owner[touched] == owner[after])
            index[touched] = np.where(joins, self.between(tokens[touched], tokens[after]), NONE)
        return found


def merge_long_pieces(pieces: list[bytes], ranks: dict[bytes, int], pairs: dict[int, int]) -> list[list[int]]:
    """Token ids of each piece, in a time that hardly depends on its length.

    All pieces lie end to end in one list of tokens, -1 after each.
    ``places`` maps the rank of a joined pair to where such pairs begin. The
    lowest rank is merged first and a rank's places from left to right, so
    each piece is merged in the order in which it would be alone.
    """
    if not pieces:
        return []
    of_byte = np.array([ranks[bytes([b])] for b in range(256)] + [-1])
    sizes = np.fromiter(map(len, pieces), np.int64)
    ends = np.cumsum(sizes + 1) - 1
    start = np.full(ends[-1] + 1, 256)
    start[np.setdiff1d(np.arange(len(start)), ends, assume_unique=True)] = np.frombuffer(b"".join(pieces), np.uint8)
    start = of_byte[start]
    places = _first_places(start, pairs)
    waiting = sorted(places)
    tokens = array("i", start.tolist())
    after = array("i", range(1, len(tokens) + 1))
    before = array("i", range(-1, len(tokens) - 1))
    rank_of = pairs.get
    while waiting:
        rank = heappop(waiting)
        todo = places.pop(rank)
        todo.sort()
        for done, at in enumerate(todo):
            if waiting and waiting[0] < rank:  # a merge made a pair that comes first
                places[rank] = todo[done:]
                heappush(waiting, rank)
                break
            gone = after[at]
            if tokens[at] < 0 or rank_of(tokens[at] << 16 | tokens[gone]) != rank:
                continue
            tokens[at], tokens[gone] = rank, -1
            after[at] = right = after[gone]
            before[right] = at
            left = before[at]
            for place, pair in ((at, rank << 16 | tokens[right]), (left, tokens[left] << 16 | rank)):
                if (new := rank_of(pair)) is None:
                    continue
                if new in places:
                    places[new].append(place)
                else:
                    places[new] = [place]
                    heappush(waiting, new)
    found = []
    begin = 0
    for end in ends.tolist():
        found.append([token for token in tokens[begin:end] if token >= 0])
        begin = end + 1
    return found


def _first_places(tokens: np.ndarray, pairs: dict[int, int]) -> dict[int, list[int]]:
    """Where the pairs of single bytes begin, by rank."""
    kinds, kind = np.unique(tokens[:-1] << 16 | tokens[1:], return_inverse=True)
    rank = np.array([pairs.get(pair, -1) for pair in kinds.tolist()], np.int64)[kind]
    order = np.argsort(rank, kind="stable")
    cuts = np.flatnonzero(np.diff(rank[order])) + 1
    return {int(rank[run[0]]): run.tolist() for run in np.split(order, cuts) if len(run) and rank[run[0]] >= 0}


class Encoder:
    """Encodes texts by the ranks, remembering what it has encoded."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.merges = Merges(ranks)
        self.pieces = regex.compile(PATTERN)
        # A piece never reaches over the borders of these stretches, which are
        # far quicker to find: a run of other characters with the space before
        # it, or white space. The white space is that of Unicode.
        spaces = "".join(regex.findall(r"\s", "".join(map(chr, range(0x3001)))))
        self.stretches = re.compile(f" ?[^{spaces}]+|[{spaces}]+(?![^{spaces}])|[{spaces}]")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.stretches.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({stretch for found in split for stretch in found if stretch not in self.known})
        parts = [self.pieces.findall(stretch) for stretch in new]
        distinct = list({part for found in parts for part in found})
        packed = dict(zip(distinct, self.merges.encode([part.encode() for part in distinct])))
        self.known.update((stretch, b"".join([packed[p] for p in found])) for stretch, found in zip(new, parts))
        for found in split:
            yield b"".join([self.known[stretch] for stretch in found])


def _slices(texts: pa.Array, most: int = 2_000_000) -> Iterator[list[str]]:
    """Texts of a column in runs of about ``most`` characters."""
    run, size = [], 0
    for text in texts:
        run.append(text.as_py())
        size += len(run[-1])
        if size > most:
            yield run
            run, size = [], 0
    if run:
        yield run


def encode(text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of a text column, as packed little-endian unsigned 32-bit
    integers. Null and empty texts have none. Special tokens' names in a text
    are ordinary text."""

    @F.arrow_udf(T.BinaryType())
    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks)
        for column in columns:
            yield pa.array([ids for run in _slices(column) for ids in encoder.encode(run)], pa.binary())

    return encoded(F.coalesce(text, F.lit("")))


def decode_ids(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    """Bytes that packed token ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """Bytes that a column of packed token ids stands for. Null stays null."""

    @F.arrow_udf(T.BinaryType())
    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {rank: token for token, rank in ranks.items()}
        for column in columns:
            packed = (value.as_py() for value in column)
            yield pa.array([None if value is None else decode_ids(value, tokens) for value in packed], pa.binary())

    return decoded(ids)


def round_trip(text: Column, ranks: dict[bytes, int]) -> Column:
    """Struct (ids, decoded): a text's packed ids, and what they decode to.

    The same as ``encode`` and ``decode`` one after the other, in one worker.
    """

    @F.arrow_udf("ids binary, decoded binary")
    def both(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks)
        tokens = {rank: token for token, rank in ranks.items()}
        for column in columns:
            ids = pa.array([ids for run in _slices(column) for ids in encoder.encode(run)], pa.binary())
            decoded = pa.array([decode_ids(value.as_py(), tokens) for value in ids], pa.binary())
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return both(F.coalesce(text, F.lit("")))


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for each row of ``docs``.

    The text is encoded and the ids decoded again; equal digests of text and
    decoded bytes prove the round trip. Null texts count as empty; repeated
    rows each get a row; other columns are not read.
    """
    both = docs.select("doc_id", round_trip(F.col("text"), ranks).alias("both")).select("doc_id", "both.*")
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
