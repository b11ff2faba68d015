"""The corpus operators over stored tables: one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import spendmart
from spendmart.llm import byte_pairs as BP
from spendmart.llm import lexical_search as LS
from spendmart.llm import line_dedup as LD
from spendmart.llm import mixing as MX
from spendmart.llm import near_vectors as NV
from spendmart.llm import personal_data as PD
from spendmart.llm import quality_classifier as QC
from spendmart.llm import quality_rules as QR
from spendmart.llm import sentence_pieces as SP
from spendmart.llm import shingle_join as SJ
from spendmart.llm import token_counts as TC
from spendmart.llm import token_files as TF
from spendmart.llm import whitening as WH
from spendmart.session import new_run_dir, read_input, ship_package


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """An input table of operators that run Python on executors."""
    ship_package(spark, spendmart)
    return read_input(spark, tables_dir, name)


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to binary shards, then list what the files hold."""
    folder = new_run_dir(spark, "token-ids")
    shards = TF.write_token_files(read_corpus(spark, tables_dir), folder, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return TF.read_token_files(shards, folder)


def token_counts(spark: SparkSession, tables_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    counts = TC.count_tokens(read_corpus(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", counts["n_tokens"] > limit)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, those dropped because an earlier document has them, and the kept text's hash."""
    kept = LD.drop_repeated_lines(read_input(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return MX.words_taken(read_corpus(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, tables_dir: str, least: float = 0.3) -> DataFrame:
    """Score every document's quality; a fifth of them, by a hash of their ids, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    docs = read_corpus(spark, tables_dir).select("doc_id", "text")
    good = read_input(spark, tables_dir, "labels").where("quality = 1").where(~held_out)
    model = QC.fit_quality(docs.where(~held_out), good)
    scored = QC.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules measure in every document, and whether it stays."""
    return QR.apply_rules(read_corpus(spark, tables_dir))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share at least 85 % of their four-word shingles."""
    return SJ.similar_documents(read_corpus(spark, tables_dir), n=4, percent=85)


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of embeddings with equal labels and a cosine of 0.93 or more."""
    return NV.linked_vectors(read_corpus(spark, tables_dir, "embeddings"), least=0.93)


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best SentencePiece segmentations of every document."""
    return SP.encode_pieces(read_corpus(spark, tables_dir), tokenizer_file("piece_bpe_32k.model"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the exact kinds, a digest of their places, and all spans."""
    found = PD.find_personal_data(read_input(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [PD.count_kind(kind).alias(f"n_{kind}") for kind in PD.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(PD.spelled("base"), 256).alias("base_sha256"), PD.spelled("spans").alias("spans"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    return WH.whiten_vectors(read_corpus(spark, tables_dir, "embeddings"), most=8)


def byte_pair_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids, and of the bytes they decode to."""
    decoded = BP.encode_texts(read_corpus(spark, tables_dir), tokenizer_file("byte_bpe_multi_50k.tiktoken"), decode=True)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return LS.search_documents(read_corpus(spark, tables_dir), read_input(spark, tables_dir, "benchmark").select("item_id", "text"), most=10)
