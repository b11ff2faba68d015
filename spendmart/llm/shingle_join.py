"""Finding all documents whose word n-gram sets have a Jaccard similarity over a threshold.

1. **Signatures.**  The least of a set's n-grams under a random order is the same in two sets with a
   chance equal to their similarity.  BAND_ROWS of these together are a signature, and documents
   that share one are candidates.  A set has so many signatures that a pair right at the
   threshold shares none with a chance of MISS, and one above it far less often.
2. **Prefix-tree join.**  Candidates meet in groups, in blocks of bounded size.  Their sets, in one global order of n-grams, are stored in a trie.  Each set walks it,
   sharing the overlap counted so far between all sets below a node, and leaves out the
   subtrees that can't reach the overlap needed with the n-grams that remain.
3. **Components.**  Links found join documents to components.  A walk skips subtrees that are
   in its component already, so a group of near copies costs about one walk each.

A pair over the threshold ends up in one component, unless it shares no signature (one in a million at
worst) and no third document links it.  N-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendmart.llm.components import connected_components
from spendmart.session import new_run_dir, stage

CACHED_WORDS = 500_000
BLOCK_SETS = 512
ANCHORS = 32
HEAD = 32
#: So many sets walk a tree together, fewer where they would need a table of more cells.
WALKS = 64
WALK_CELLS = 4_000_000
BAND_ROWS = 8
MISS = 1e-6
#: Bits of the filter that tells which documents may be candidates; it is at most 512 thousand rows of 64 bits.
FILTER_BITS = 1 << 25
HOT_SHARE = 1e-4
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hashes of words seen before; each task has its own, so that workers hold none between tasks."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, n: int, known: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams, A-Z lower-cased; of all words as one if they are fewer."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, "u8")
    hashes = np.fromiter(map(known.__getitem__, words), "u8", len(words))
    width = min(n, len(words))
    out = np.full(len(words) - width + 1, width, "u8")
    for k in range(width):
        out = out * MIX + hashes[k : len(words) - width + 1 + k]
    return np.unique(mixed(out))


@dataclass(frozen=True)
class Threshold:
    """A least Jaccard similarity in percent, in whole numbers so that ties are exact."""

    percent: int

    def met(self, overlap: int, a: int, b: int) -> bool:
        return 100 * overlap >= self.percent * (a + b - overlap)

    def overlap(self, a: int, b: int) -> int:
        """The least overlap of sets of these sizes that meets it."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def bands(self) -> int:
        """So many signatures that a pair with this similarity shares none with a chance of MISS."""
        return math.ceil(math.log(MISS) / math.log1p(-((self.percent / 100) ** BAND_ROWS)))


@lru_cache(maxsize=4)
def orders(bands: int) -> np.ndarray:
    """Odd factors; multiplied by each, n-gram hashes fall in a random order."""
    return np.random.default_rng(11).integers(1 << 63, size=bands * BAND_ROWS, dtype="u8") * np.uint64(2) + np.uint64(1)


def signatures(shingles: np.ndarray, bands: int) -> np.ndarray:
    """Hashes of BAND_ROWS least n-grams each, every one under an order of its own."""
    least = np.full(bands * BAND_ROWS, np.iinfo("u8").max, "u8")
    for at in range(0, len(shingles), 1024):
        least = np.minimum(least, (shingles[at : at + 1024, None] * orders(bands)).min(0))
    out = np.arange(bands, dtype="u8")
    for row in least.reshape(BAND_ROWS, bands):
        out = mixed(out * MIX + row)
    return out.view("i8")


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count says, in one array."""
    return np.arange(counts.sum()) + np.repeat(starts - (counts.cumsum() - counts), counts)


class Trie:
    """Sorted sets in lexicographic order as a tree whose nodes are numbered level by level.

    A node stands for the sets ``lo`` to ``hi`` (excluded), which agree in their n-grams
    ``begin`` to ``end``; the first ``ended`` of them have no more.  A run of common n-grams is
    cut where its depth doubles, so that a walk can give it up early.  All nodes of a
    level are judged at once, for several sets that walk the tree together.
    """

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.r_[0, self.sizes.cumsum()]
        known, self.grams = np.unique(np.concatenate(sets), return_inverse=True)  # numbers in the same order as the hashes
        self.known = len(known)
        todo, nodes = [(0, len(sets), 0)], []
        for lo, hi, begin in todo:  # grows on the way
            first, last = self.own(lo), self.own(hi - 1)
            end = min(len(first), len(last), max(HEAD, 2 * begin))
            apart = np.flatnonzero(first[begin:end] != last[begin:end])
            end = begin + int(apart[0]) if len(apart) else end
            sizes = self.sizes[lo:hi]
            ended = int((sizes == end).sum())  # they sort before the longer ones
            follow = self.grams[self.starts[lo + ended : hi] + end]
            cuts = [lo + ended, *(lo + ended + 1 + np.flatnonzero(follow[1:] != follow[:-1])).tolist(), hi] if len(follow) else []
            nodes.append((lo, hi, begin, end, ended, sizes.min(), sizes.max(), len(todo), max(0, len(cuts) - 1)))
            todo += [(a, b, end) for a, b in zip(cuts, cuts[1:], strict=False)]
        self.nodes = np.array(nodes).T

    def own(self, x: int) -> np.ndarray:
        return self.grams[self.starts[x] : self.starts[x + 1]]

    def similar(self, xs: np.ndarray, least: Threshold, component: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of a set of ``xs`` and a similar later one, but for those in one component already."""
        held = np.zeros((len(xs), self.known), bool)
        for row, x in zip(held, xs, strict=True):
            row[self.own(x)] = True
        passed = held.cumsum(1, dtype="i4")
        wanted = (component != component[xs, None]) & (np.arange(len(component)) > xs[:, None])
        before = np.pad(wanted.cumsum(1, dtype="i4"), ((0, 0), (1, 0)))
        who, at, overlap = np.arange(len(xs)), np.zeros(len(xs), int), np.zeros(len(xs), int)
        while len(at):
            lo, hi, begin, _, _, smallest, largest, _, _ = self.nodes[:, at]
            size, gram = self.sizes[xs[who]], self.grams[self.starts[lo] + begin]
            remaining = np.minimum(size - passed[who, gram] + held[who, gram], largest - begin)
            able = (before[who, hi] > before[who, lo]) & (overlap + remaining >= least.overlap(size, smallest))
            who, at, overlap, size = who[able], at[able], overlap[able], size[able]
            lo, _, begin, end, ended, _, _, child, children = self.nodes[:, at]
            length, stops = end - begin, (end - begin).cumsum()
            hits = held[np.repeat(who, length), self.grams[ranges(self.starts[lo] + begin, length)]]
            hits = np.pad(hits.cumsum(), (1, 0))
            overlap = overlap + hits[stops] - hits[stops - length]
            met = least.met(overlap, size, end)
            for x, y in zip(np.repeat(who[met], ended[met]), ranges(lo[met], ended[met]), strict=True):
                if wanted[x, y]:
                    yield int(xs[x]), int(y)
            who, at, overlap = np.repeat(who, children), ranges(child, children), np.repeat(overlap, children)


def linked(ids: np.ndarray, sets: list[np.ndarray], least: Threshold) -> list[tuple[int, int]]:
    """Links that join the same components as all similar pairs of these sets do."""
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
    trie, component, out = Trie([sets[i] for i in order]), np.arange(len(sets)), []
    at, together = 0, max(1, min(WALKS, WALK_CELLS // trie.known))
    while at < len(order):
        for x, y in trie.similar(np.arange(at, min(at + together, len(order))), least, component):
            if component[x] != component[y]:
                component[component == component[y]] = component[x]
                out.append((int(ids[order[x]]), int(ids[order[y]])))
        at += together
    return out


def links_within(sets: DataFrame, keys: list[str], least: Threshold) -> DataFrame:
    """Join the rows (node, shingles) that agree in ``keys``."""

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates()  # a document may be in a block both by itself and as an anchor
        found = linked(rows["node"].to_numpy(), [np.frombuffer(s, "u8") for s in rows["shingles"]], least)
        return pd.DataFrame(found, columns=["a", "b"], dtype="i8")

    return sets.groupBy(*keys).applyInPandas(join, "a long, b long")


def blocks(rows: str) -> str:
    """A block number for ``node`` among as many blocks as ``rows`` sets need."""
    return f"pmod(xxhash64(node, 5), greatest(1, CAST(ceil({rows} / {BLOCK_SETS}) AS BIGINT)))"


def join_candidates(led: DataFrame, sets: DataFrame, least: Threshold) -> DataFrame:
    """Links among ``sets`` (node, shingles); sets may be similar only if they are in a group together.

    ``led`` (node, first) names the groups, each by its first set.  A group of up to BLOCK_SETS
    sets is joined in one go.  Larger ones are joined block by block, with about ANCHORS of the
    group's sets in every block, which makes most near copies one component; then the sets outside a group's largest component meet all its blocks.
    """
    spark, run = sets.sparkSession, new_run_dir(sets.sparkSession, "shingle-join")
    sizes = led.groupBy("first").agg(F.count("*").alias("members"))
    led = stage(spark, led.join(sizes, "first").withColumn("block", F.expr(blocks("members"))), run, "groups")
    large = led.where(F.col("members") > BLOCK_SETS)
    every = lambda rows: F.explode(F.expr(f"sequence(0L, CAST(ceil({rows} / {BLOCK_SETS}) AS BIGINT) - 1)"))
    anchors = large.where(f"pmod(xxhash64(node, 9), greatest(1, members DIV {ANCHORS})) = 0").select("node", "first", every("members").alias("block"))
    blocked = led.select("node", "first", "block").union(anchors).join(sets, "node")
    links = stage(spark, links_within(blocked, ["first", "block"], least), run, "links")
    if large.isEmpty():
        return links

    placed = stage(spark, large.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node")), run, "placed")
    largest = placed.groupBy("first", "component").agg(F.count("*").alias("n")).groupBy("first").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    rest = placed.join(largest, "first").where("component <> main").select("node", "first", "members")
    counted = rest.groupBy("first").agg(F.count("*").alias("others"))
    rest = rest.join(counted, "first").withColumn("among", F.expr(blocks("others")))
    meet = rest.select("node", "first", every("members").alias("block"), "among").union(
        placed.join(counted, "first").select("node", "first", "block", every("others").alias("among"))
    )
    return links.union(links_within(meet.join(sets, "node"), ["first", "block", "among"], least))


def likely_in(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``rows`` whose node is among ``nodes``, and a few others, found without shuffling them."""
    bit = F.expr(f"pmod(xxhash64(node), {FILTER_BITS})")
    marked = nodes.groupBy((bit / 64).cast("int").alias("_word")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(pmod(xxhash64(node), 64) AS INT))")).alias("_bits"))
    here = rows.withColumn("_at", bit).withColumn("_word", (F.col("_at") / 64).cast("int"))
    return here.join(F.broadcast(marked), "_word").where("shiftrightunsigned(_bits, CAST(_at % 64 AS INT)) & 1 = 1").drop("_at", "_word", "_bits")


def similar_documents(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``docs`` (doc_id, text) -> doc_id, n_shingles, component_id, one row for each row.

    Documents are linked when 100 * overlap >= ``percent`` * union of their sets of word
    ``n``-grams.  component_id is the smallest doc_id reachable by links.  Without words a
    document is linked with nothing; rows without a doc_id have no component.  Rows that
    share a doc_id are one document, similar to what any of them is similar to.
    """
    spark, run, least = docs.sparkSession, new_run_dir(docs.sparkSession, "shingle-join"), Threshold(percent)
    docs, bands = docs.select("doc_id", "text"), least.bands()

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.iloc[at : at + 200]
                sets = [shingle_set(t, n, known) for t in part["text"]]
                yield pd.DataFrame({
                    "doc_id": part["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    "signatures": [signatures(s, bands) if len(s) else None for s in sets],
                })

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            yield batch[["node"]].assign(shingles=[shingle_set(t, n, known).tobytes() for t in batch["text"]])

    sets = stage(spark, docs.mapInPandas(summarize, "doc_id long, n_shingles long, set_key binary, signatures array<long>"), run, "sets")
    equal = sets.where("doc_id IS NOT NULL AND set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    # Large groups of equal sets are represented by their first document: at most 1 / HOT_SHARE of them.
    hot = equal.where(F.col("copies") > max(20, HOT_SHARE * sets.count())).select("set_key", "first")
    spared = sets.join(F.broadcast(hot), "set_key").where("doc_id <> first").select("doc_id")

    signed = sets.where("doc_id IS NOT NULL").join(spared, "doc_id", "left_anti").select(F.col("doc_id").alias("node"), F.explode("signatures").alias("signature"))
    # Sets with a signature in common are in the group of the first of them, and so is that one itself.
    shared = signed.groupBy("signature").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    led = stage(spark, signed.join(shared, "signature").select("node", "first").distinct(), run, "led")
    candidates = likely_in(docs.where("doc_id IS NOT NULL").withColumnRenamed("doc_id", "node"), led)
    shingles = stage(spark, candidates.select("node", "text").mapInPandas(shingle, "node long, shingles binary"), run, "shingles")
    links = join_candidates(led, shingles, least)

    copies = sets.join(equal, "set_key").where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    found = connected_components(links.union(copies))
    return sets.join(found, sets["doc_id"] == found["node"], "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
