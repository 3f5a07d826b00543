"""The language-model data operators over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlab.llm import (byte_bpe, compression_quality, decontamination, language_id, lexical_search, license_scan,
                          minhash_dedup, sequence_packing, token_alignment, token_counts, url_rules, vector_dedup)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of the same label that are nearly parallel: links per vector and the vector each group keeps."""
    return vector_dedup.near_vectors(_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language per document, learned from three quarters of the labelled ones; the rest measures accuracy."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    languages, prototypes = language_id.learn_prototypes(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language_id.identify(F.col("text"), languages, prototypes).alias("_l"))
            .select("doc_id", "held_out", "_l.*"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Subword tokens per document, and which documents exceed 4,096."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document goes in training sequences of 2,048 tokens."""
    return sequence_packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group to keep."""
    return minhash_dedup.near_duplicates(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by the listed rules or by rules mined from what they cover."""
    return url_rules.judge_urls(_table(spark, folder, "pages"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices per document."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes they decode to."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    coded = byte_bpe.with_decoded(byte_bpe.encode_documents(_table(spark, folder, "documents"), ranks), ranks)
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and compression figures per document, and whether it is kept."""
    return compression_quality.quality_report(_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each test item's words best."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in each document."""
    return token_alignment.alignment_report(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"),
                                            _tokenizer("piece_bpe_32k.model"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat passages of the test items, and how many of their words these cover."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.with_passages(docs, _table(spark, folder, "benchmark"))
    hit = decontamination.n_covered(F.col("passages.spans"))
    return found.select("doc_id", "passages.n_words", hit.alias("n_hit"), F.size("passages.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("passages.items", ",").cast("binary"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"), "passages.longest", "passages.longest_item", "passages.longest_at")
