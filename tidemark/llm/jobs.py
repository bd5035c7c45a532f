"""The operators applied to a folder of ``<name>.parquet`` tables, one result row per document, query or piece."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    fuzzy_lines, kneser_ney, language, line_frequency, manifest, mixing, multi_index, notices, packing, simhash, token_counts,
    token_files, tokens, whitening,
)
from tidemark.session import scratch_path


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def page_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdict of every document; see ``line_frequency``."""
    return line_frequency.judge_pages(_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_boilerplate_words")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document; see ``simhash``."""
    found = simhash.near_duplicates(_table(spark, tables, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def fuzzy_line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without lines that repeat an earlier line; see ``fuzzy_lines``."""
    return fuzzy_lines.drop_repeated_lines(_table(spark, tables, "documents")).select("doc_id", "text")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 nearest embeddings to every fiftieth one; see ``multi_index``."""
    return multi_index.nearest(_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def licence_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that every document names; see ``notices``."""
    return notices.scan_licences(_table(spark, tables, "documents"))


def _remainder(divisor: int) -> Column:
    """Splits documents into a training and a held-out part."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(0))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; see ``language``."""
    docs = _table(spark, tables, "documents")
    found = language.predict_languages(docs, language.fit_languages(docs.where(_remainder(5) != 0)))
    return found.select("doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score")


def _tokenizer(name: str) -> str:
    return tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """The pieces of ``docs`` in sequences of 1024 tokens, with their ids."""
    return packing.pack_documents(docs, _tokenizer("byte_bpe_50k.json"), end=0, capacity=1024)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens; see ``packing``."""
    return pack_for_training(_table(spark, tables, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Writes the ids of all documents to bit-packed files and lists what these hold; see ``token_files``."""
    folder = scratch_path(spark, f"token-ids-{uuid.uuid4().hex}")
    files = token_files.write_documents(
        _table(spark, tables, "documents"), folder, _tokenizer("word_bpe_49k.json"), end=1)
    return token_files.read_documents(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The log probability of every document under a model of six sevenths of them; see ``kneser_ney``."""
    docs = _table(spark, tables, "documents")
    return kneser_ney.score_texts(docs, kneser_ney.fit_model(docs.where(_remainder(7) != 2))).select(
        "doc_id", (_remainder(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        "perplexity")


def domain_mixing_rates(spark: SparkSession, tables: str) -> DataFrame:
    """How often every document goes into a mix of target weights; see ``mixing``."""
    return mixing.mixing_rates(_table(spark, tables, "documents"), _table(spark, tables, "labels")).drop("text_hash")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 4096 tokens; see ``token_counts``."""
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.count_tokens(_table(spark, tables, "documents"), pieces).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit")


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """The manifest's digests for every document, and whether its proof still holds when every fifth text is altered.

    The alteration turns A-Z into a-z, so documents without capitals stay valid; see ``manifest``.
    """
    text, altered = F.col("text"), F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = _table(spark, tables, "documents").select(
        "doc_id", "source", manifest.leaf_digest(*fields, text).alias("leaf"),
        F.when(altered, manifest.leaf_digest(*fields, lower)).alias("altered"))
    found = manifest.prove_rows(leaves, "source", "doc_id", "leaf")
    return found.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"),
        manifest.fold(F.coalesce("altered", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's coordinates on the 8 leading components, scaled to unit variance; see ``whitening``."""
    return whitening.whiten(_table(spark, tables, "embeddings"), "vec_id", "embedding", components=8)
