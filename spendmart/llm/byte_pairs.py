"""Byte-level BPE encoding by merge ranks, and decoding.

Every part of a text that the split pattern matches starts as single bytes, in a linked list.
Each merge rank has a bucket of the positions where a pair of that rank begins.  A
hierarchical bitmap tells which buckets hold any, so the lowest rank is found by the first bits set in two
words, however long the part is.  A merge changes the pairs beside it; what their
buckets held of them is stale then, and skipped when its turn comes.  So a part takes time in
proportion to its length, give or take the order within a bucket.  Parts that come again are looked up,
and the new ones of many texts go through one queue together, which costs far less than a queue for each.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_PARTS = 300_000
CACHED_CHARS = 64
BATCH_BYTES = 2 << 20
MERGED_BYTES = 100_000  # so few that the linked list stays in a processor's cache
BETWEEN = b"\xff"  # no UTF-8 text holds it
WORD_BITS = 8
WORD_MASK = (1 << WORD_BITS) - 1
BITS = [1 << i for i in range(1 << WORD_BITS)]


class RankQueue:
    """Positions by merge rank; the lowest rank comes first, and within it the leftmost position.

    A bit in ``words`` marks a bucket that holds any, and a bit in ``top`` a word that isn't zero.
    """

    def __init__(self, ranks: int):
        self.words = [0] * ((ranks >> WORD_BITS) + 1)
        self.top = 0
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is not None:
            return heappush(bucket, position)
        self.buckets[rank] = [position]
        self.words[rank >> WORD_BITS] |= BITS[rank & WORD_MASK]
        self.top |= 1 << (rank >> WORD_BITS)

    def fill(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Push many at once, with ascending positions, into an empty queue."""
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order].tolist()
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, (first, end) in zip(ranks[starts].tolist(), pairwise([*starts.tolist(), len(positions)]), strict=True):
            self.push(rank, positions[first])
            self.buckets[rank] = positions[first:end]  # ascending, so a heap

    def pop(self) -> tuple[int, int]:
        """The next rank and position; ``top`` is 0 when nothing is left."""
        top = self.top
        at = (top & -top).bit_length() - 1
        word = self.words[at]
        rank = at << WORD_BITS | (word & -word).bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        del self.buckets[rank]
        self.words[at] = word = word & (word - 1)
        if not word:
            self.top = top & (top - 1)
        return rank, bucket[0]


class BytePairs(dict):
    """Maps a part of a text to its ids, as little-endian unsigned 32-bit integers.

    Once it holds CACHED_PARTS it becomes the older half of the lookup, and parts that come again move back.
    """

    def __init__(self, path: str, pattern: str = PATTERN):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.ranks = {token: rank for token, rank in ranks.items() if BETWEEN not in token}
        self.older: dict[str, bytes] = {}
        self.queue = RankQueue(max(ranks.values()) + 1)
        self.parts = regex.compile(pattern).findall
        self.single = np.array([self.ranks.get(bytes([a]), -1) for a in range(256)])
        self.double = np.array([self.ranks.get(bytes([a, b]), -1) for a in range(256) for b in range(256)])

    def merge(self, parts: list[bytes]) -> list[bytes]:
        """Ids of each part: its own if it has one, or else by merging its pair of the lowest rank, the leftmost first, until none is left."""
        data = BETWEEN.join([b"", *parts, b""])
        rank_of, push, pop, queue = self.ranks.get, self.queue.push, self.queue.pop, self.queue
        codes = np.frombuffer(data, "u1").astype("i8")
        ranks = np.append(self.double[codes[:-1] << 8 | codes[1:]], -1)
        at = np.flatnonzero(ranks >= 0)
        queue.fill(ranks[at], at)
        after, before = list(range(1, len(data) + 1)), list(range(-1, len(data) - 1))
        pair, ids = ranks.tolist(), self.single[codes].tolist()
        while queue.top:
            rank, i = pop()
            if pair[i] != rank:
                continue
            gone, left = after[i], before[i]
            end = after[i] = after[gone]
            before[end], ids[i], ids[gone], pair[gone] = i, rank, -1, -1
            now = pair[i] = rank_of(data[i : after[end]], -1)
            if now >= 0:
                push(now, i)
            now = pair[left] = rank_of(data[left:end], -1)
            if now >= 0:
                push(now, left)
        # What is left between two separators are the ids of a part.
        kept = np.array(ids)
        ends = np.cumsum(kept >= 0)[codes == BETWEEN[0]] * 4
        whole = kept[kept >= 0].astype("<u4").tobytes()
        return [whole[a:b] if (own := rank_of(part)) is None else own.to_bytes(4, "little") for part, (a, b) in zip(parts, pairwise(ends.tolist()), strict=True)]

    def __missing__(self, part: str) -> bytes:
        return self.merge([part.encode()])[0]

    def learn(self, parts: set[str]) -> None:
        """Add these parts to the lookup, but for long ones."""
        if len(self) >= CACHED_PARTS:
            self.older = dict(self)
            self.clear()
        new = []
        for p in parts.difference(self):
            if found := self.older.pop(p, None):
                self[p] = found
            elif len(p) <= CACHED_CHARS:
                new.append(p)
        if not new:
            return
        data = [p.encode() for p in new]
        portion = np.cumsum(np.fromiter(map(len, data), "i8", len(data))) // MERGED_BYTES
        for first, end in pairwise([0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(data)]):
            self.update(zip(new[first:end], self.merge(data[first:end]), strict=True))

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; a missing text counts as empty."""
        return self.encode_many([text])[0]

    def encode_many(self, texts: Sequence[str | None]) -> list[bytes]:
        """What ``encode`` gives for each of these texts; their new parts are merged together."""
        cut = [self.parts(t or "") for t in texts]
        self.learn(set().union(*cut))
        return [b"".join(map(self.__getitem__, parts)) for parts in cut]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def byte_pairs(path: str, pattern: str) -> BytePairs:
    """One cache for each vocabulary and Python worker."""
    return BytePairs(path, pattern)


def in_pieces(batch: pd.DataFrame, column: str) -> Iterator[pd.DataFrame]:
    """The rows of a batch in runs of about BATCH_BYTES of text or ids, so that results stay small."""
    sizes = batch[column].map(lambda x: 0 if x is None else len(x))
    for _, piece in batch.groupby(sizes.cumsum() // BATCH_BYTES):
        yield piece


def encode_texts(docs: DataFrame, ranks: str, pattern: str = PATTERN, decode: bool = False) -> DataFrame:
    """``docs`` (doc_id, text) -> doc_id, ids, one row for each row, and with ``decode`` the bytes that the ids stand for, as ``decoded``.

    ``ids`` holds little-endian unsigned 32-bit integers; a missing or empty text has none.
    ``ranks`` is the path of a vocabulary file with a base64 token and its rank on each line.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_pairs(ranks, pattern)
        for batch in batches:
            for piece in in_pieces(batch, "text"):
                out = piece[["doc_id"]].assign(ids=encoder.encode_many(piece["text"].tolist()))
                yield out.assign(decoded=[encoder.decode(i) for i in out["ids"]]) if decode else out

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary" + ", decoded binary" * decode)


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` (doc_id, ids) -> doc_id, ids and the bytes they stand for, as ``decoded``; missing ids decode to nothing."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_pairs(ranks, PATTERN)
        for batch in batches:
            for piece in in_pieces(batch, "ids"):
                yield piece[["doc_id", "ids"]].assign(decoded=[encoder.decode(i or b"") for i in piece["ids"]])

    return encoded.select("doc_id", "ids").mapInPandas(decode, "doc_id long, ids binary, decoded binary")
