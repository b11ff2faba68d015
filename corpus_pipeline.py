"""From raw documents to token ids: clean, deduplicate, mix and encode a training corpus.

Each stage is a function of (spark, docs, tables_dir).  Its result is written as Parquet and
read again as the next stage's documents, so a lost executor never repeats more than one stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import spendmart
from spendmart.llm.jobs import tokenizer_file
from spendmart.llm.line_dedup import drop_repeated_lines
from spendmart.llm.mixing import mix_documents
from spendmart.llm.quality_classifier import fit_quality, score_quality
from spendmart.llm.sentence_pieces import encode_pieces
from spendmart.llm.shingle_join import similar_documents
from spendmart.session import new_run_dir, read_input, ship_package, stage

LEAST_QUALITY = 0.3


def with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """These columns, with n_chars as the text now has."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores under LEAST_QUALITY."""
    ship_package(spark, spendmart)
    model = fit_quality(docs, read_input(spark, tables_dir, "labels").where("quality = 1"))
    return score_quality(docs, model, "_quality").where(F.col("_quality") >= LEAST_QUALITY).select(*docs.columns)


def keep_first_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that an earlier document has; one that loses all of its lines stays, empty."""
    return with_length(drop_repeated_lines(docs, counts=("_n_lines", "_n_dropped")), docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles."""
    ship_package(spark, spendmart)
    others = similar_documents(docs, n=5, percent=80).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix sources 3 : 1 : 2 to one and a half times the corpus; a document may come twice, or in part."""
    ship_package(spark, spendmart)
    return with_length(mix_documents(docs), docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document, with the next best segmentations."""
    ship_package(spark, spendmart)
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", keep_first_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs, folder = read_input(spark, tables_dir, "documents"), new_run_dir(spark, "corpus-pipeline")
    for name, apply in STAGES:
        docs = stage(spark, apply(spark, docs, tables_dir), folder, name.replace(" ", "-"))
    return docs
