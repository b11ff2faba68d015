"""Exact token counts; huge documents are encoded as overlapping chunks, in parallel.

A tokenizer reads a text from left to right and never looks back past the start of a part.
So where two chunks that overlap have a part beginning at the same character, everything
from there on is encoded in the right chunk as it would be in the whole text, and everything
before it in the left one, as long as the left chunk goes on for LOOKAHEAD characters.
Counts are spliced at the first such boundary.  Where an overlap holds none (a very long run
without a boundary), the text is cut again with wider overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendmart.llm.word_ids import word_ids
from spendmart.session import new_run_dir, stage

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
#: Longer than any special string of a tokenizer, and than what its patterns look ahead.
LOOKAHEAD = 64


def count_in_chunks(texts: DataFrame, tokenizer: str, chunk: int, overlap: int) -> DataFrame:
    """``texts`` (text_key, text) -> text_key, n_tokens, which is NULL where an overlap holds no common boundary."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["text_key"], batch["text"], strict=True):
                for no, at in enumerate(range(0, max(1, len(text)), chunk)):
                    yield pd.DataFrame({"text_key": [key], "no": [no], "part": [text[at : at + chunk + overlap + LOOKAHEAD]]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = word_ids(tokenizer)
        for batch in batches:
            rows = []
            for key, no, part in batch.itertuples(index=False):
                parts = ids.parts(part)
                begins = [0, *accumulate(map(len, parts))]
                before = [0, *accumulate(len(ids[p]) // 4 for p in parts)]
                spots = list(zip(begins, before, strict=True))
                head = {no * chunk + at: n for at, n in spots if at <= overlap}
                sure = len(part) - LOOKAHEAD * (len(part) == chunk + overlap + LOOKAHEAD)  # a shorter part ends with its text
                tail = {no * chunk + at: n for at, n in spots if chunk <= at <= min(sure, chunk + overlap)}
                rows.append((key, no, before[-1], head, tail))
            yield pd.DataFrame(rows, columns=["text_key", "no", "n", "head", "tail"])

    counted = (
        texts.mapInPandas(cut, "text_key string, no long, part string")
        .repartition(texts.sparkSession.sparkContext.defaultParallelism * 4)
        .mapInPandas(count, "text_key string, no long, n long, head map<long,long>, tail map<long,long>")
    )
    by_text = Window.partitionBy("text_key").orderBy("no")
    seam = F.array_min(F.array_intersect(F.map_keys("tail"), F.map_keys("next_head")))
    cut_off = F.coalesce(F.col("last_seam"), F.lit(0))
    return (
        counted.withColumn("next_head", F.lead("head").over(by_text))
        .withColumn("seam", seam)
        .withColumn("last_seam", F.lag("seam").over(by_text))
        .withColumn("own", F.when(F.col("next_head").isNull(), F.col("n")).otherwise(F.col("tail")[F.col("seam")]) - F.when(F.col("no") == 0, 0).otherwise(F.col("head")[cut_off]))
        .groupBy("text_key")
        .agg(F.when(F.count("own") == F.count("*"), F.sum("own")).alias("n_tokens"))
    )


def count_tokens(docs: DataFrame, tokenizer: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``docs`` (doc_id, text) -> doc_id, n_bytes, n_tokens, one row for each row.

    A missing text is an empty one: no bytes, no tokens.  Rows may repeat.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = word_ids(tokenizer)
        for batch in batches:
            yield batch[["doc_id", "n_bytes"]].assign(n_tokens=[len(ids.encode(t)) // 4 for t in batch["text"]])

    sized = docs.withColumn("n_bytes", F.octet_length("text").cast("long"))
    small = sized.where(F.length("text") <= chunk).mapInPandas(count, "doc_id long, n_bytes long, n_tokens long")

    large = sized.where(F.length("text") > chunk).withColumn("text_key", F.sha2("text", 256))
    run, counts = new_run_dir(spark, "token-counts"), []
    left = large.select("text_key", "text")
    while True:
        spliced = stage(spark, count_in_chunks(left.dropDuplicates(["text_key"]), tokenizer, chunk, overlap), run, "spliced")
        counts.append(spliced.where("n_tokens IS NOT NULL"))
        if (failed := spliced.where("n_tokens IS NULL")).isEmpty():
            break
        left = left.join(failed.select("text_key"), "text_key", "left_semi")
        overlap *= 8
        chunk = max(chunk, 4 * overlap)
    known = counts[0]
    for more in counts[1:]:
        known = known.unionByName(more)
    return small.unionByName(large.select("doc_id", "n_bytes", "text_key").join(known, "text_key").select("doc_id", "n_bytes", "n_tokens"))
