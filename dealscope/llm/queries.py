"""The operators applied to the tables under ``root``: one ``(spark, root)`` function for each job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm import (language_id, lexical_search, mixing, packing, phrase_dedup, piece_sampling, quality, sharding,
                           similarity_join, suffix_dedup, token_counts, topk)
from dealscope.llm.text import word_count

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def _piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document stands in the packed training sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the byte strings that earlier documents hold."""
    found = suffix_dedup.remove_repeated_bytes(documents(spark, root).select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_phrases(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the word sequences that earlier documents hold."""
    found = phrase_dedup.remove_repeated_phrases(documents(spark, root).select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document; a fifth of the documents is held out from the fit."""
    docs = documents(spark, root)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = language_id.fit(language_id.training_sample(docs, ~held_out))
    return language_id.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The training shard of every document."""
    return sharding.assign_shards(documents(spark, root).select("doc_id"), "doc_id", SHARDS)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document, and whether they exceed the context length."""
    counts = token_counts.count_tokens(documents(spark, root), _piece_model())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Sampled piece ids of each document, and whether they decode to its exact text."""
    decoded = piece_sampling.encode_sampled(documents(spark, root).select("doc_id", "text"), _piece_model(), decoded="decoded")
    return decoded.select("doc_id", F.coalesce(F.size("piece_ids"), F.lit(0)).alias("n_pieces"), "piece_ids",
                          F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict of each document. Very short and mostly repeated texts fail outright."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality.judge_quality(documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "quality")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return topk.exact_top_k(vectors, F.col("vec_id") % 20 == 0)


def similar_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return similarity_join.similar_documents(documents(spark, root), n=3, percent=90)


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that the weighted mixture takes from each document."""
    chosen = mixing.choose_copies(documents(spark, root), word_count(F.col("text")))
    return chosen.select("doc_id", "size", "source_size", "target",
                         (F.col("copies") * F.col("size")).alias("taken"), "source")


def item_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that best match the terms of each benchmark item."""
    return lexical_search.search_documents(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
