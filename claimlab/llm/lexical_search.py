"""Ranked lexical search of many queries in one scan, without an index of the documents.

All terms of all items go into one Aho-Corasick automaton. Each term is
guarded by a space on both sides, and so is each word of a text once everything
between words has become a space, so only whole words match. One scan of a text
counts every item's terms at once. A first pass gathers how many documents hold
each term, a second one scores documents and keeps each item's best.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache, reduce
from math import floor, log
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlab.llm.runtime import item_parts, prepare

#: Per UTF-8 byte: A-Z lower-cased, digits, a-z and bytes beyond ASCII kept, all others a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
BEST = 50
#: Terms times documents scored at once.
_CELLS = 1 << 22
_SALTS = 64


def folded(text: str | None) -> str:
    """The text's UTF-8 bytes as characters, with one or more spaces between words and at both ends."""
    return f" {(text or '').encode().translate(FOLD).decode('latin-1')} "


class ItemTerms:
    """Terms of the items at hand: an automaton that finds them, and which item holds which."""

    def __init__(self, items: list[tuple]):
        terms: dict = {}
        for key, text in items:
            terms.setdefault(key, {}).update(dict.fromkeys(folded(text).split()))
        self.keys = [key for key, own in terms.items() if own]
        self.numbers: dict[str, int] = {}
        of_items = [[self.numbers.setdefault(t, len(self.numbers)) for t in terms[key]] for key in self.keys]
        self.terms = np.array([t for own in of_items for t in own], np.int64)
        self.starts = np.cumsum([0, *map(len, of_items)])[:-1]

    def __len__(self) -> int:
        return len(self.numbers)


@lru_cache(maxsize=2)
def _automaton(terms: str) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for number, term in enumerate(terms.split(" ")):
        found.add_word(f" {term} ", number)
    found.make_automaton()
    return found


def _matches(automaton: ahocorasick.Automaton, text: str):
    """The number of every item term in a folded text, as often as it stands there."""
    return map(itemgetter(1), automaton.iter(text))


def n_words(text: str) -> int:
    """Words of a folded text."""
    inside = np.frombuffer(text.encode("latin-1"), np.uint8) != 32
    return int(np.count_nonzero(inside[1:] & ~inside[:-1]))


def corpus_counts(docs: DataFrame, text: str, terms: str, n_terms: int) -> tuple[int, int, list[int]]:
    """(documents with a word, words in all, documents with each term); tasks send one number per term."""

    def count(batches):
        holding, filled, total = Counter(), 0, 0
        automaton = _automaton(terms_sent.value)
        for batch in batches:
            for t in batch.column(0):
                line = folded(t.as_py())
                n = n_words(line)
                filled, total = filled + (n > 0), total + n
                holding.update(set(_matches(automaton, line)))
        numbers = [*holding, n_terms, n_terms + 1]
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array([*holding.values(), filled, total], pa.int64())],
                                         ["number", "n"])

    terms_sent = docs.sparkSession.sparkContext.broadcast(terms)
    counted = docs.select(text).mapInArrow(count, "number int, n bigint").groupBy("number").agg(F.sum("n")).collect()
    of = dict(map(tuple, counted))
    return of.get(n_terms, 0), of.get(n_terms + 1, 0), [of.get(i, 0) for i in range(n_terms)]


def term_weights(n_docs: int, holding: list[int]) -> np.ndarray:
    """Rare terms weigh more: thousandths of the logarithm of documents per document with the term."""
    return np.array([floor(1000 * log((2 * n_docs + 2) / (2 * df + 1))) for df in holding], np.int64)


def term_scores(tf: np.ndarray, weight: np.ndarray, length_factor: np.ndarray) -> np.ndarray:
    """What a term adds to a document's score: more with each occurrence, but less and less, and less in long texts."""
    return weight * (1_000_000_000 * tf // (1000 * tf + 20 * length_factor))


def _keep_best(rows: pa.Table, k: int) -> pa.Table:
    """The first ``k`` rows of each item, by score and then by document."""
    rows = rows.take(pc.sort_indices(rows, [("item", "ascending"), ("score", "descending"), ("doc", "ascending")]))
    item = rows["item"].to_numpy()
    first = np.searchsorted(item, item)
    return rows.filter(pa.array(np.arange(len(item)) - first < k))


def _search_part(docs: DataFrame, items: ItemTerms, k: int, key: str, text: str) -> DataFrame:
    """(item, doc, score): at least the ``k`` best documents of each item, from every task."""
    sc = docs.sparkSession.sparkContext
    terms = " ".join(items.numbers)
    n_docs, total, holding = corpus_counts(docs, text, terms, len(items))
    sent = sc.broadcast((terms, items.terms, items.starts, term_weights(n_docs, holding)))
    schema = docs.select(F.lit(0).alias("item"), F.col(key).alias("doc"), F.lit(0).cast("bigint").alias("score")).schema

    def search(batches):
        terms, item_terms, starts, weight = sent.value
        automaton, step = _automaton(terms), max(1, _CELLS // len(item_terms))
        best, worst = None, np.ones(len(starts), np.int64)
        for batch in batches:
            for i in range(0, len(batch), step):
                part = batch.slice(i, step)
                added = np.zeros((len(weight), len(part)), np.int64)
                for j, t in enumerate(part.column(1)):
                    line = folded(t.as_py())
                    tf = Counter(_matches(automaton, line))
                    if tf:
                        found = np.fromiter(tf, np.int64, len(tf))
                        length_factor = 50 + 50 * n_words(line) * n_docs // total
                        added[found, j] = term_scores(np.fromiter(tf.values(), np.int64, len(tf)), weight[found], length_factor)
                scores = np.add.reduceat(added[item_terms], starts, axis=0)
                item, doc = np.nonzero(scores >= worst[:, None])
                new = pa.table({"item": pa.array(item.astype(np.int32)), "doc": part.column(0).take(pa.array(doc)),
                                "score": scores[item, doc]})
                best = _keep_best(new if best is None else pa.concat_tables([best, new]), k)
                full, n = np.unique(best["item"].to_numpy(), return_counts=True)
                last = best["score"].to_numpy()[np.cumsum(n) - 1]
                worst[full[n == k]] = last[n == k]
        if best is not None:
            yield from best.combine_chunks().to_batches()

    return docs.select(F.col(key), F.col(text)).mapInArrow(search, schema)


def search(docs: DataFrame, items: DataFrame, k: int = BEST, key: str = "doc_id", text: str = "text",
           item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item key, rank, key, score): each item's ``k`` documents with the highest score above 0, from rank 1.

    Equal scores rank by ascending key. Terms are runs of letters, digits and
    characters beyond ASCII; only A-Z are lower-cased. Null texts have no
    terms. Rows that repeat an item's key add their terms to it; repeated
    documents rank each for themselves, null keys last. Items without a term,
    and empty tables, give no rows. Other columns are ignored. Items are
    handled in parts of bounded size, each with its own passes over the documents.
    """
    prepare(docs.sparkSession)
    kind = items.schema[item_key].dataType
    found = []
    for part in item_parts(items, item_key, item_text):
        terms = ItemTerms(part)
        if len(terms):
            rows = _search_part(docs, terms, k, key, text)
            names = docs.sparkSession.createDataFrame(list(enumerate(terms.keys)), f"item int, name {kind.simpleString()}")
            order = [F.desc("score"), F.asc_nulls_last("doc")]
            # Ranking first within a share of the rows keeps any one task from receiving every task's best.
            some = Window.partitionBy("item", F.pmod(F.xxhash64("doc"), F.lit(_SALTS))).orderBy(*order)
            rows = rows.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= k)
            rows = (rows.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order)))
                    .where(F.col("rank") <= k))
            found.append(rows.join(F.broadcast(names), "item")
                         .select(F.col("name").alias(item_key), "rank", F.col("doc").alias(key), "score"))
    empty = docs.sparkSession.createDataFrame([], f"`{item_key}` {kind.simpleString()}, rank int, `{key}` "
                                                  f"{docs.schema[key].dataType.simpleString()}, score bigint")
    return reduce(DataFrame.union, found) if found else empty
