"""Mixing sources to target weights by fixed-length blocks of words.

Each source's documents are laid end to end and cut into blocks of BLOCK_WORDS words.  The mix
is a row of slots, dealt out in output shards.  Every shard draws from a multinomial how many
of its slots each source fills, over what is left of the sources' quotas, so the totals come
out as wanted.  A source's n-th slot takes the block that a pseudorandom permutation of its
blocks has at n; past the last block, the source is read again under a new permutation.
Nothing but one row per source and shard is ever held in one place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmart.session import new_run_dir, stage

BLOCK_WORDS = 256
SHARD_SLOTS = 16_384
GROUP_ROWS = 1_000
WORD = r"[^\x20\x09-\x0D]+"
ROW = "_mix_row"


def share_out(sizes: Sequence[float], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight; no share exceeds ``most`` times its size, the excess goes to the others by weight."""
    shares, open_ = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0]
    while open_:
        left, weight = total - sum(shares), sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / weight > most * sizes[i]]
        for i in full or open_:
            shares[i] = most * sizes[i] if full else left * weights[i] / weight
        open_ = [i for i in open_ if i not in full] if full else []
    return shares


def permuted(at: np.ndarray, n: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1 at the given places: a Feistel network, walked until it falls below n."""
    half = np.ceil(np.log2(np.maximum(n, 2)) / 2).astype("u8")
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = at.astype("u8"), np.ones(len(at), bool)
    while todo.any():
        left, right, h, m = out[todo] >> half[todo], out[todo] & mask[todo], half[todo], mask[todo]
        for r in range(4):
            mixed = (right + seed[todo].astype("u8") + np.uint64(r)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo = out >= n.astype("u8")
    return out.astype("i8")


def deal_slots(quotas: Sequence[int], seed: int, shard_slots: int = SHARD_SLOTS) -> Iterator[tuple[int, int, int, int]]:
    """(shard, source, first, slots): how many slots of each shard a source fills, from its first-th on."""
    rng, left, shard = np.random.default_rng(seed), np.array(quotas, "i8"), 0
    while total := int(left.sum()):
        drawn = np.minimum(rng.multinomial(min(shard_slots, total), left / total), left)
        for i in np.flatnonzero(drawn):
            yield shard, int(i), int(quotas[i] - left[i]), int(drawn[i])
        left, shard = left - drawn, shard + 1


def sized(docs: DataFrame) -> DataFrame:
    """All that placing a document takes, without its text: ROW, doc_id, source, size and a hash of the text."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(ROW, "doc_id", "source", size.alias("size"), F.xxhash64("text").alias("text_hash"))


def place_documents(rows: DataFrame, weights: Sequence[float], share: float, most: float) -> tuple[DataFrame, DataFrame]:
    """``rows`` as ``sized`` gives them with their place in their source (``size`` words from word ``begins`` on), and the sources' slots.

    ``weights`` repeat over the sources in the order of their names, no name last.
    """
    spark = rows.sparkSession
    totals = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy(F.asc_nulls_last("source")).collect()  # one row per source
    sizes = [r["size"] for r in totals]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share * sum(sizes), most)
    blocks = [-(-s // BLOCK_WORDS) for s in sizes]
    quotas = [min(int(most * b), round(t * b / s)) if s else 0 for t, b, s in zip(targets, blocks, sizes, strict=True)]
    sources = spark.createDataFrame(
        [(i, r["source"], r["size"], float(t)) for i, (r, t) in enumerate(zip(totals, targets, strict=True))],
        "source_no int, _source string, source_size long, target double",
    )
    groups = max(1, sum(r["n"] for r in totals) // GROUP_ROWS)
    grouped = rows.join(sources, rows["source"].eqNullSafe(sources["_source"])).drop("_source").withColumn("group", F.expr(f"pmod(xxhash64(doc_id, text_hash), {groups})"))
    so_far = Window.partitionBy("source_no").orderBy("group")
    before = grouped.groupBy("source_no", "group").agg(F.sum("size").alias("n")).withColumn("before", F.sum("n").over(so_far) - F.col("n")).drop("n")
    within = Window.partitionBy("source_no", "group").orderBy("doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, 0)
    placed = grouped.join(before, ["source_no", "group"]).withColumn("begins", F.col("before") + F.sum("size").over(within) - F.col("size")).drop("before", "group")

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, source, first, n in batch.itertuples(index=False):
                at = np.arange(first, first + n)
                pass_, size = at // blocks[source], np.full(n, blocks[source])
                block = permuted(at % blocks[source], size, source * 1009 + pass_ * 7919)
                yield pd.DataFrame({"shard": shard, "source_no": source, "pass": pass_, "block": block})

    dealt = spark.createDataFrame(list(deal_slots(quotas, seed=7)), "shard long, source_no int, first long, n long")
    return placed, dealt.mapInPandas(slots, "shard long, source_no int, pass long, block long")


def taken_pieces(placed: DataFrame, slots: DataFrame) -> DataFrame:
    """The pieces of documents that the mix takes: ROW, size, pass, shard, skip, words."""
    ends = F.col("begins") + F.col("size")
    return (
        placed.where("size > 0")
        .select(ROW, "source_no", "begins", "size", F.explode(F.expr(f"sequence(begins DIV {BLOCK_WORDS}, (begins + size - 1) DIV {BLOCK_WORDS})")).alias("block"))
        .join(slots, ["source_no", "block"])
        .withColumn("skip", F.greatest(F.col("block") * BLOCK_WORDS - F.col("begins"), F.lit(0)))
        .withColumn("words", F.least((F.col("block") + 1) * BLOCK_WORDS, ends) - F.col("begins") - F.col("skip"))
        .select(ROW, "size", "pass", "shard", "skip", "words")
    )


def words_taken(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2) -> DataFrame:
    """``docs`` (doc_id, source, text) -> doc_id, source, size, source_size, target (its source's) and taken, one row for each row.

    ``taken`` is how many words of the document are in the mix, which holds ``share`` times the
    words of all documents.  A missing text has no words, and rows without a source are a
    source.  Equal rows are separate documents.
    """
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "mixing")
    rows = stage(spark, sized(docs.withColumn(ROW, F.monotonically_increasing_id())), run, "sizes")
    placed, slots = place_documents(rows, weights, share, most)
    taken = taken_pieces(placed, slots).groupBy(ROW).agg(F.sum("words").alias("taken"))
    return placed.join(taken, ROW, "left").fillna(0, ["taken"]).select("doc_id", "source", "size", "source_size", "target", "taken")


def mix_documents(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2) -> DataFrame:
    """The mix as documents with the columns of ``docs``: a row for each pass over a document, with the words taken in it.

    A pass that takes all of a document leaves its text as it is; else the pieces taken are
    joined in order, white space between them included.
    """
    word, columns = re.compile(WORD), docs.columns
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "mixing")
    docs = stage(spark, docs.withColumn(ROW, F.monotonically_increasing_id()), run, "numbered")
    placed, slots = place_documents(stage(spark, sized(docs), run, "sizes"), weights, share, most)
    pieces = taken_pieces(placed, slots).groupBy(ROW, "size", "pass").agg(
        F.sort_array(F.collect_list(F.struct("skip", "words"))).alias("_mix_pieces"), (F.sum("words") == F.col("size")).alias("_mix_whole")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for text, pieces, whole in zip(batch["text"], batch["_mix_pieces"], batch["_mix_whole"], strict=True):
                if not whole:
                    begins = [0, *(m.start() for m in word.finditer(text))][1:] + [len(text)]
                    text = "".join(text[begins[p["skip"]] : begins[p["skip"] + p["words"]]] for p in pieces).rstrip()
                texts.append(text)
            yield batch[columns].assign(text=texts)

    return docs.join(pieces.drop("size", "pass"), ROW).drop(ROW).mapInPandas(cut, docs.drop(ROW).schema)
