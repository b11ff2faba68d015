"""Dropping lines that an earlier document already has.

Every line's hash is range-partitioned, and sorted by hash, document and position, so that
one pass over a partition sees each hash's first document first.  What comes back for a
document is a bitmap of the lines it loses, 64 to a word and only the words that lose any;
the text stays where it is until the bitmap is applied.  A hash with over a HOT_SHARE of all
lines would fill a partition: those few (1 / HOT_SHARE at most) are settled by a broadcast.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendmart.session import new_run_dir, stage

MIN_CHARS = 10
HOT_SHARE = 1e-4
BLANK = " \t\n\x0b\f\r"


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased and nothing else."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def text_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n", -1)


def dropped_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """doc_id, text_key, lost: the bitmap (map of word number to 64 bits) of every document that loses lines.

    Lines are compared without blanks at their ends and without regard to A-Z's case; those
    under ``min_chars`` characters never count.  ``text_key`` tells apart rows that share a
    doc_id; they count as one document.  Rows without a doc_id take no part.
    """
    spark = docs.sparkSession
    line = F.btrim(ascii_lower(F.col("line")), F.lit(BLANK))
    keys = stage(
        spark,
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(text_lines()).alias("pos", "line"))
        .select("doc_id", "text_key", "pos", line.alias("line"))
        .where(F.char_length("line") >= min_chars)
        .select("doc_id", "text_key", "pos", F.xxhash64("line").alias("h"), F.hash("line").alias("h2")),
        new_run_dir(spark, "line-dedup"),
        "keys",
    )
    hot = F.broadcast(keys.groupBy("h", "h2").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where(F.col("n") > max(100, HOT_SHARE * keys.count())).drop("n"))
    seen = Window.partitionBy("h", "h2").orderBy("doc_id", "pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    streamed = (
        keys.join(hot, ["h", "h2"], "left_anti")
        .repartitionByRange("h", "h2")
        .sortWithinPartitions("h", "h2", "doc_id", "pos")
        .withColumn("first", F.first("doc_id").over(seen))
    )
    return (
        streamed.unionByName(keys.join(hot, ["h", "h2"]))
        .where("doc_id > first")
        .groupBy("doc_id", "text_key", F.expr("CAST(pos DIV 64 AS INT)").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, pos % 64))").alias("bits"))
        .groupBy("doc_id", "text_key")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("lost"))
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, counts: tuple[str, str] = ("n_lines", "n_dropped")) -> DataFrame:
    """``docs`` with ``text`` cut to the lines that stay, and n_lines, n_dropped; one row for each row.

    ``counts`` gives these two other names, for ``docs`` that have such columns; else theirs are replaced.

    A missing or empty text is one empty line.  A document that loses every line stays, empty.
    """
    lost = dropped_lines(docs, min_chars).withColumnsRenamed({"doc_id": "_id", "text_key": "_key", "lost": "_lost"})
    kept = F.filter("_lines", lambda x, i: F.expr("_lost IS NULL") | ~F.coalesce(_bit(i), F.lit(False)))
    return (
        docs.join(lost, (docs["doc_id"] == lost["_id"]) & (F.xxhash64(docs["text"]) == lost["_key"]), "left")
        .withColumn("_lines", text_lines())
        .withColumn("_kept", kept)
        .withColumns({
            counts[0]: F.size("_lines").cast("long"),
            counts[1]: (F.size("_lines") - F.size("_kept")).cast("long"),
            "text": F.array_join("_kept", "\n"),
        })
        .drop("_id", "_key", "_lost", "_lines", "_kept")
    )


def _bit(i: Column) -> Column:
    """Whether line ``i`` is among the lost ones."""
    return F.getbit(F.col("_lost")[F.floor(i / 64).cast("int")], i % 64) == 1
