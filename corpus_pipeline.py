"""From raw documents to packed training sequences.

Each stage reads what the one before kept, written as Parquet in the shared
checkpoint folder, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimlab.llm import compression_quality, language_id, minhash_dedup, sequence_packing
from claimlab.session import new_run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, that repeat themselves, or that compress unlike prose."""
    return compression_quality.keep_good_text(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter or unlike every language learned from the labelled ones."""
    languages, prototypes = language_id.learn_prototypes(docs)
    return language_id.keep_identified(docs, languages, prototypes)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return minhash_dedup.keep_first_of_group(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences of 2,048 tokens."""
    return sequence_packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("quality", keep_good_quality), ("language", keep_known_languages),
          ("near_duplicates", drop_near_duplicates), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the result is the last one's."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
