"""SentencePiece encoding, with the n best segmentations of every text beside it, and decoding.

A text's ids are the sentencepiece library's own.  A BPE model merges by rank, so they need not be
the most likely segmentation, nor do they tell of others, as training with varied ones needs.

All ways to cut a text into pieces form a lattice.  A forward Viterbi pass gives the best score
up to every place; an A* search that goes backwards from the end uses these as its exact
estimates, so it only ever follows paths that are among the n best.  No piece crosses from a
letter to a mark or into white space, so the Viterbi pass runs part by part, over all new parts of many
texts at once, and repeated parts are looked up, as are the library's ids of a part.  It also tells what
a part's second choice costs.  Only the n - 1 parts where that is least can differ in one of the n best,
so the A* search runs over these alone.
"""

from __future__ import annotations

import gc
import heapq
import math
import re
import sys
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

CACHED_PARTS = 200_000
LONG_PART = 64
PARTS_AT_ONCE = 5000  # so few that the Viterbi pass stays in a processor's cache
CHARS_AT_ONCE = 1_000_000
SPACE = "▁"
UNKNOWN_PENALTY = 10.0

IDS = pa.list_(pa.int32())
OTHERS = pa.list_(pa.struct({"score": pa.float64(), "changes": pa.list_(pa.struct({"from": pa.int32(), "to": pa.int32(), "ids": IDS}))}))

Edge = tuple[int, float, object]


def n_best(edges: Sequence[Sequence[Edge]], n: int) -> list[tuple[float, list]]:
    """The ``n`` best paths through a lattice, best first: (score, what its edges carry).

    ``edges[k]`` holds the edges that end at place k + 1: (place they start from, score, carried).
    """
    best = [0.0]
    for ending in edges:
        best.append(max(best[start] + score for start, score, _ in ending))
    out, order = [], 0
    agenda = [(-best[-1], 0, len(edges), 0.0, None)]
    while agenda and len(out) < n:
        _, _, place, behind, path = heapq.heappop(agenda)
        if place == 0:
            carried = []
            while path:
                carried.append(path[0])
                path = path[1]
            out.append((behind, carried))
            continue
        for start, score, what in edges[place - 1]:
            order += 1
            heapq.heappush(agenda, (-(best[start] + score + behind), order, start, score + behind, (what, path)))
    return out


def slices(ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The ids cut at these places, each slice as bytes."""
    whole = ids.astype("<i4").tobytes()
    return [whole[a:b] for a, b in pairwise([0, *(4 * ends).tolist()])]


def in_order(ids: Sequence[bytes], order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of parts that follow each other in this order, and where each part's begin, then where the last ends."""
    sizes = np.fromiter(map(len, ids), "i8", len(ids)) // 4
    first, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    return np.frombuffer(b"".join(ids), "<i4")[np.repeat(first - starts[:-1], sizes) + np.arange(starts[-1])], starts


class PieceLattice(dict):
    """Maps a part of a text, with spaces, to (ids of its best segmentation, its score, cost of the second best, the library's ids).

    Once it holds CACHED_PARTS it becomes the older half of the lookup, and parts that come again move back.
    """

    def __init__(self, model: str, n: int):
        pieces = sentencepiece.SentencePieceProcessor(model_file=model)
        every = range(pieces.get_piece_size())
        scores = np.array([pieces.get_score(i) for i in every])
        if (scores == np.round(scores)).all():  # a BPE model's merge ranks: frequency falls with rank
            scores = -np.log(2 - scores)
            scores -= np.log(np.exp(scores).sum())
        self.n = n
        self.library = pieces
        self.older: dict[str, tuple] = {}
        self.bytes = {int(pieces.id_to_piece(i)[3:-1], 16): i for i in every if pieces.is_byte(i)}
        self.pieces = {pieces.id_to_piece(i): (i, float(scores[i])) for i in every if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i))}
        self.unknown = (pieces.unk_id(), float(scores.min()) - UNKNOWN_PENALTY)
        self.longest = max(map(len, self.pieces))
        self.single = {p.replace(SPACE, " ") for p in self.pieces if len(p) == 1}
        self.matcher = ahocorasick.Automaton()
        for k, p in enumerate(self.pieces):
            self.matcher.add_word(p.replace(SPACE, " "), k)
        self.matcher.make_automaton()
        self.matched = [(len(p), score, i.to_bytes(4, "little")) for p, (i, score) in self.pieces.items()]
        self.lengths = np.array([len(p) for p in self.pieces])
        # A prefix tree of the pieces: sorted keys (node, next character), the nodes they lead to, and the piece that ends at a node or -1.
        nodes: dict[str, int] = {"": 0}
        for p in self.pieces:
            for end in range(1, len(p) + 1):
                nodes.setdefault(p[:end].replace(SPACE, " "), len(nodes))
        keys = np.array([-1, *(nodes[p[:-1]] << 21 | ord(p[-1]) for p in nodes if p)])
        self.next_node = np.argsort(keys)
        self.keys = keys[self.next_node]
        self.first_node = np.full(sys.maxunicode + 1, -1)
        self.first_node[[ord(p) for p in nodes if len(p) == 1]] = [k for p, k in nodes.items() if len(p) == 1]
        self.piece_at = np.full(len(nodes), -1)
        self.piece_at[[nodes[p.replace(SPACE, " ")] for p in self.pieces]] = np.arange(len(self.pieces))
        self.ids, self.scores = map(np.array, zip(*self.pieces.values(), strict=True))
        self.chosen: dict[str, list[tuple[float, bytes]]] = {}
        text_of = {i: p.replace(SPACE, " ").encode() for p, (i, _) in self.pieces.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.text_of = np.array([text_of.get(i) for i in every], object)
        self.kinds = self.kinds_of_characters()
        self.before_part = 4 * len(pieces.encode("\n"))

    def kinds_of_characters(self) -> np.ndarray:
        """0 for the space, 1 for letters and 2 for marks, by code point; all but the space are 1 if a piece holds both."""
        signs = re.escape("".join(sorted({c for p in self.pieces for c in p if c.isalnum() and not c.isalpha()})))  # such as superscripts
        letter, mark = f"[^\\W\\d_{signs}]", f"(?:[^\\w{SPACE}]|[\\d_{signs}])"
        both = any(re.search(letter, p) and re.search(mark, p) for p in self.pieces)
        kinds = np.full(sys.maxunicode + 1, 1 if both else 2, "u1")
        kinds[list(map(ord, re.findall(letter, "".join(map(chr, range(len(kinds)))))))] = 1
        kinds[ord(" ")] = 0
        return kinds

    def cut(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The different parts of these texts, the number of each text's parts in turn, and where each text's begin, then where the last ends.

        A part is a run of letters or of marks with the spaces before it.
        """
        spaced = [" " + t.replace(SPACE, " ") if t else "" for t in texts]
        text_starts = np.cumsum([0, *map(len, spaced)])
        whole = "".join(spaced)
        kinds = self.kinds[np.frombuffer(whole.encode("utf-32-le"), "<u4")]
        begins = np.zeros(len(kinds) + 1, bool)
        begins[1:-1] = (kinds[1:] != kinds[:-1]) & (kinds[:-1] != 0)
        begins[text_starts] = True
        places, data = np.flatnonzero(begins), whole.encode()
        in_bytes = places
        if len(data) > len(whole):
            in_bytes = np.append(np.flatnonzero(np.frombuffer(data, "i1") >= -64), len(data))[places]  # others continue a character
        parts = pa.StringArray.from_buffers(len(places) - 1, pa.py_buffer(in_bytes.astype("i4")), pa.py_buffer(data)).dictionary_encode()
        return parts.dictionary.to_pylist(), parts.indices.to_numpy(), np.searchsorted(places, text_starts)

    def edges(self, part: str) -> list[list[Edge]]:
        out = []
        for end in range(1, len(part) + 1):
            ending = [(start, found[1], (found[0],)) for start in range(max(0, end - self.longest), end) if (found := self.pieces.get(part[start:end]))]
            if part[end - 1] not in self.pieces:
                ending.append((end - 1, self.unknown[1], self.unknown_ids(part[end - 1])))
            out.append(ending)
        return out

    def library_ids(self, part: str) -> bytes:
        """The library's ids of a part inside a text: no piece crosses the line break put before it."""
        return np.array(self.library.encode("\n" + part), "<i4").tobytes()[self.before_part :]

    def __missing__(self, part: str) -> tuple[bytes, float, float, bytes]:
        if len(self) >= CACHED_PARTS:
            self.older = dict(self)
            self.clear()
        if found := self.older.pop(part, None):
            self[part] = found
            return found
        size = len(part)
        edges = ((end, self.matched[k]) for end, k in self.matcher.iter(part))
        if not self.single.issuperset(part):
            unknown = [(i, (1, self.unknown[1], np.array(self.unknown_ids(c), "<i4").tobytes())) for i, c in enumerate(part) if c not in self.single]
            edges = sorted([*edges, *unknown], key=lambda e: e[0])
        # Place -1 is the start, so a piece that ends with character i leads to place i.
        best, second, back = [-math.inf] * size + [0.0], [-math.inf] * (size + 1), [(-1, b"")] * size
        for end, (length, own, ids) in edges:
            start = end - length
            score = best[start] + own
            if score > best[end]:
                second[end] = max(best[end], second[start] + own)
                best[end], back[end] = score, (start, ids)
            elif score > second[end]:
                second[end] = score
        path, at = [], size - 1
        while at >= 0:
            at, ids = back[at]
            path.append(ids)
        path.reverse()
        ids, own = b"".join(path), self.library_ids(part)
        found = (ids, best[size - 1], best[size - 1] - second[size - 1], ids if own == ids else own)
        if size <= LONG_PART:
            self[part] = found
        return found

    def find(self, parts: list[str]) -> list[tuple[bytes, float, float, bytes]]:
        """What the lookup has on these parts.  New ones are added together, but for long ones and those with unknown characters."""
        if len(self) >= CACHED_PARTS:
            self.older = dict(self)
            self.clear()
        missing = [p for p in parts if p not in self]
        new = []
        for p in missing:
            if found := self.older.pop(p, None):
                self[p] = found
            elif len(p) <= LONG_PART and self.single.issuperset(p):
                new.append(p)
        for at in range(0, len(new), PARTS_AT_ONCE):
            some = new[at : at + PARTS_AT_ONCE]
            self.update(zip(some, self.best_of_many(some), strict=True))
        return list(map(self.__getitem__, parts))

    def matches(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces end in a text, and which: all places go down the prefix tree together."""
        chars = np.append(np.frombuffer(text.encode("utf-32-le"), "<u4").astype("i8"), -2)
        node = self.first_node[chars[:-1]]
        at = np.flatnonzero(node >= 0)
        node = node[at]
        ends, pieces = [], []
        while len(at):
            piece = self.piece_at[node]
            ends.append(at[piece >= 0])
            pieces.append(piece[piece >= 0])
            at = at + 1
            key = node << 21 | chars[at]
            found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit = self.keys[found] == key
            at, node = at[hit], self.next_node[found[hit]]
        return np.concatenate(ends), np.concatenate(pieces)

    def best_of_many(self, parts: list[str]) -> list[tuple[bytes, float, float, bytes]]:
        """The Viterbi pass over many parts side by side: what the lookup holds on each.

        The parts are joined with a line break before each.  A part's characters are its places, and the line break is its start.
        """
        sizes = np.fromiter(map(len, parts), "i8", len(parts))
        last = np.cumsum(sizes + 1) - 1
        origin = np.repeat(last - sizes, sizes + 1)
        end, piece = self.matches("\n" + "\n".join(parts))
        length = self.lengths[piece]
        within = end - length >= origin[end]
        end, piece, length = end[within], piece[within], length[within]
        # Of the edges that end equally far into their parts, the longest come first; each turn has one edge a part at most.
        turn = (end - origin[end]) * (self.longest + 1) - length
        order = np.argsort(turn.astype(np.min_scalar_type(turn.max())), kind="stable")
        end, piece, start, own = end[order], piece[order], (end - length)[order], self.scores[piece[order]]
        best, second, back = np.full(len(origin), -math.inf), np.full(len(origin), -math.inf), np.zeros(len(origin), "i8")
        best[last - sizes] = 0
        for a, b in pairwise([0, *(np.flatnonzero(np.diff(turn[order])) + 1).tolist(), len(order)]):
            e, s, plus = end[a:b], start[a:b], own[a:b]
            score, before = best[s] + plus, best[e]
            better = score > before
            second[e] = np.where(better, np.maximum(before, second[s] + plus), np.maximum(second[e], score))
            best[e] = np.where(better, score, before)
            back[e] = np.where(better, piece[a:b], back[e])
        on_path, at = np.zeros(len(origin), bool), last
        while len(at):
            on_path[at] = True
            at = at - self.lengths[back[at]]
            at = at[at > origin[at]]
        path = np.flatnonzero(on_path)
        chosen = slices(self.ids[back[path]], np.searchsorted(path, last, "right"))
        library = self.library.encode(["\n" + p for p in parts], num_threads=1)
        theirs = slices(np.fromiter(chain.from_iterable(library), "<i4"), np.cumsum(np.fromiter(map(len, library), "i8", len(parts))))
        found = zip(chosen, best[last].tolist(), (best[last] - second[last]).tolist(), theirs, strict=True)
        return [(ids, score, loss, ids if ids == (other := line[self.before_part :]) else other) for ids, score, loss, line in found]

    def unknown_ids(self, char: str) -> tuple[int, ...]:
        return tuple(self.bytes[b] for b in char.encode()) if self.bytes else self.unknown[:1]

    def choices(self, part: str, score: float, own: bytes) -> list[tuple[float, bytes]]:
        """The n best segmentations of a part, from the one that the lookup has."""
        found = self.chosen.get(part)
        if found is None:
            every = [(s, np.array([i for ids in path for i in ids], "<i4").tobytes()) for s, path in n_best(self.edges(part.replace(" ", SPACE)), self.n)]
            found = [(score, own), *(x for x in every if x[1] != own)][: self.n]
            if len(self.chosen) >= CACHED_PARTS // 8:
                self.chosen.clear()
            if len(part) <= LONG_PART:
                self.chosen[part] = found
        return found

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, float, list[tuple[float, list]]]:
        """The library's ids, those of the best segmentation, its score, and the next best ones as changes to it.

        A change (from, to, ids) puts other ids in place of those from ``from`` up to ``to``.
        """
        return self.encode_many([text])[0]

    def encode_many(self, texts: Sequence[str | None]) -> list[tuple[np.ndarray, np.ndarray, float, list[tuple[float, list]]]]:
        """What ``encode`` gives for each of these texts; a part that many of them have is looked up once."""
        parts, every, text_starts = self.cut(texts)
        if not parts:
            return [(np.zeros(0, "i4"), np.zeros(0, "i4"), 0.0, []) for _ in texts]
        best, scores, second, library = zip(*self.find(parts), strict=True)
        score_of, second_of = np.array(scores), np.array(second)
        (library_ids, theirs), (best_ids, starts) = in_order(library, every), in_order(best, every)
        out = []
        for first, end in pairwise(text_starts.tolist()):
            those = every[first:end]
            total = math.fsum(score_of[those].tolist())
            at = np.sort(np.argsort(second_of[those], kind="stable")[: self.n - 1])
            lattice = [[(k, score - scores[i], (k, own)) for score, own in self.choices(parts[i], scores[i], best[i])] for k, i in enumerate(those[at].tolist())]
            own_ids = [best[i] for i in those[at].tolist()]
            places = [(int(starts[first + i] - starts[first]), int(starts[first + i + 1] - starts[first])) for i in at.tolist()]
            others = []
            for loss, path in n_best(lattice, self.n)[1:]:
                others.append((total + loss, [(*places[k], np.frombuffer(own, "<i4").tolist()) for k, own in path if own != own_ids[k]]))
            out.append((library_ids[theirs[first] : theirs[end]], best_ids[starts[first] : starts[end]], total, others))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of any segmentation, without the space that encoding puts before it."""
        return b"".join(self.text_of[ids].tolist())[1:].decode(errors="replace")


@lru_cache(maxsize=1)
def piece_lattice(model: str, n: int) -> PieceLattice:
    """One lattice for each Python worker."""
    return PieceLattice(model, n)


def encode_pieces(docs: DataFrame, model: str, n: int = 3) -> DataFrame:
    """``docs`` (doc_id, text) -> doc_id, ids, best, score, others, restored, one row for each row.

    ``ids`` are the sentencepiece library's.  ``best`` is the segmentation with the highest
    ``score``, and ``others`` are the next of the ``n`` best, as changes to ``best``.
    ``restored`` says whether decoding gives the text back; only U+2581, which stands for a
    space in pieces, doesn't survive.  A missing text has no ids, like an empty one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = piece_lattice(model, n)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            portion = np.cumsum(list(map(len, texts))) // CHARS_AT_ONCE
            for first, end in pairwise([0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(texts)]):
                gc.disable()  # nothing here is cyclic, and passes over the lookup take a quarter of the time
                try:
                    rows = lattice.encode_many(texts[first:end])
                finally:
                    gc.enable()
                others = [[{"score": s, "changes": [{"from": a, "to": b, "ids": own} for a, b, own in c]} for s, c in r[3]] for r in rows]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"][first:end],
                    "ids": pa.array([r[0] for r in rows], IDS),
                    "best": pa.array([r[1] for r in rows], IDS),
                    "score": pa.array([r[2] for r in rows], pa.float64()),
                    "others": pa.array(others, OTHERS),
                    "restored": pa.array([lattice.decode(r[0]) == t for r, t in zip(rows, texts[first:end], strict=True)], pa.bool_()),
                })

    # Arrow takes arrays of ids as they are; by way of pandas, every id would become a Python number.
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, best array<int>, score double, others array<struct<score:double,changes:array<struct<from:int,to:int,ids:array<int>>>>>, restored boolean"
    )


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (doc_id, ids) -> doc_id, text."""

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = piece_lattice(model, 1)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text": [lattice.decode(np.asarray(x, "i4")) for x in batch["ids"]]})

    return encoded.select("doc_id", "ids").mapInPandas(decode, "doc_id long, text string")
