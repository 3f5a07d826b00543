"""Exact subword token counts from a two-tier table of word lengths.

In a piece vocabulary where the word mark only ever starts a piece, no merge
crosses a space, so a text's token count is the sum over its words. Frequent
words are counted once on the driver and broadcast with their lengths; a word
outside that table is encoded when a worker first meets it and then remembered
there. Words never leave the task that read them.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlab.llm.runtime import prepare

MARK = "▁"
#: Largest broadcast table, in words, and how many documents it is learned from (it only saves time).
FREQUENT_WORDS = 1 << 16
SAMPLE_DOCS = 4096
#: Words a worker remembers beyond the table before it starts afresh, and the longest word it remembers.
REMEMBERED_WORDS = 400_000
LONGEST_REMEMBERED = 64
_WITH_SPACES = re.compile(" *[^ ]+| +$")


def words_of(text: str) -> list[str]:
    """The text cut before each word; a word keeps the spaces before it but one."""
    text = text.replace(MARK, " ")
    words = text.split(" ")
    if "" in words:
        # The text starts with an implied space, so every word owns the spaces before it.
        return [w[1:] for w in _WITH_SPACES.findall(f" {text}")]
    return words


class WordLengths(dict):
    """Token count per word: the frequent words, and what this worker has encoded so far."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode

    def __missing__(self, word: str) -> int:
        n = len(self.encode(word)) if word else 1  # a last lone space
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= len(self.frequent) + REMEMBERED_WORDS:
                self.clear()
                self.update(self.frequent)
            self[word] = n
        return n


@lru_cache(maxsize=1)
def _lengths(model: bytes, words: str, lengths: bytes) -> WordLengths:
    return WordLengths(model, dict(zip(words.split(" "), lengths)) if lengths else {})


def check_model(model: bytes) -> None:
    """Raise unless the vocabulary keeps pieces inside words and leaves texts as they are."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = map(sp.id_to_piece, range(sp.get_piece_size()))
    crossing = any(MARK in p.lstrip(MARK) for p in pieces)
    if crossing or sp.piece_to_id(MARK) == sp.unk_id() or sp.normalize(" ½  a ") != f"{MARK}{MARK}½{MARK}{MARK}a{MARK}":
        raise ValueError("this vocabulary joins or rewrites words, so counts do not add up over them")


def frequent_words(docs: DataFrame, text: str = "text", size: int = FREQUENT_WORDS,
                   sample_docs: int = SAMPLE_DOCS) -> list[str]:
    """At most ``size`` frequent words, learned from about ``sample_docs`` documents."""

    def count(batches):
        seen: Counter[str] = Counter()
        for batch in batches:
            for t in batch.column(0):
                seen.update(w for w in words_of(t.as_py()) if w and len(w) <= LONGEST_REMEMBERED and " " not in w)
        some = [(w, n) for w, n in seen.most_common(size) if n > 1]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in some], pa.string()),
                                          pa.array([n for _, n in some], pa.int64())], ["word", "n"])

    share = min(1.0, sample_docs / max(1, docs.count()))
    total: Counter[str] = Counter()
    for row in docs.select(text).where(F.col(text).isNotNull()).sample(share, 1).mapInArrow(count, "word string, n long").collect():
        total[row["word"]] += row["n"]
    return [w for w, _ in total.most_common(size)]


def token_counter(spark, model_path: str, words: list[str]):
    """A function from a text column to its token count (null counts as empty: 0)."""
    with open(model_path, "rb") as f:
        model = f.read()
    check_model(model)
    encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
    counted = [(w, len(x)) for w, x in zip(words, encode(words) if words else []) if len(x) < 256]
    table = spark.sparkContext.broadcast((model, " ".join(w for w, _ in counted), bytes(n for _, n in counted)))

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        length = _lengths(*table.value).__getitem__
        return pa.array([sum(map(length, words_of(t))) if t else 0 for t in (x.as_py() for x in texts)], pa.int64())

    return count


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens, over_limit) per document, without begin or end tokens.

    A null or empty text has 0 bytes and 0 tokens. Other columns are ignored,
    repeated rows give repeated results, and an empty table an empty result.
    """
    prepare(docs.sparkSession)
    count = token_counter(docs.sparkSession, model_path, frequent_words(docs, text))
    size = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("bigint")
    return (docs.select(F.col(key), size.alias("n_bytes"), count(F.col(text)).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
