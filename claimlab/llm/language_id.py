"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A three-letter n-gram is
the product (binding) of its letters' vectors, each rotated by its place, so
that "the" and "eth" are nearly orthogonal. The sum (bundle) of a text's
n-gram vectors is its profile, the sum of normalised profiles of a language's
texts is the language's prototype, and a text gets the language whose
prototype has the largest cosine with its profile. What all languages share is
subtracted first, which widens the gaps between them.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlab.llm.runtime import prepare

DIM = 1024
UNDETERMINED = "und"
#: Symbols of the letter alphabet; 0 is a word boundary, ASCII letters have a symbol each, others share the rest.
SYMBOLS = 64
_BLOCK_CHARS = 1 << 19
_GRAMS = 1 << 12


@lru_cache(maxsize=1)
def _symbol_of() -> np.ndarray:
    """Symbol per code point, after lower-casing."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    for c in range(len(table)):
        if chr(c).isalpha():
            table[c] = c - 96 if 97 <= c <= 122 else 27 + c * 2654435761 % (1 << 32) % (SYMBOLS - 27)
    return table


@lru_cache(maxsize=2)
def _letters(dim: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (SYMBOLS, dim))


def _blocks(texts: list[str | None]):
    """Runs of (row, text part) of about half a million characters; a longer text is cut, and a cut ends a word."""
    block, size = [], 0
    for row, text in enumerate(texts):
        for i in range(0, len(text or ""), _BLOCK_CHARS):
            part = text[i:i + _BLOCK_CHARS]
            block.append((row, part))
            size += len(part)
            if size >= _BLOCK_CHARS:
                yield block
                block, size = [], 0
    if block:
        yield block


def profiles(texts: list[str | None], dim: int = DIM, seed: int = 7) -> np.ndarray:
    """One profile per text; all zero for a text that is null or has no letter."""
    out = np.zeros((len(texts), dim), np.float32)
    table = _symbol_of()
    first, second, third = (np.roll(_letters(dim, seed), k, axis=1) for k in (2, 1, 0))
    for block in _blocks(texts):
        parts = [f" {part.lower()} " for _, part in block]
        codes = np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32)
        symbols = table[codes].astype(np.int32)
        place = np.repeat(np.arange(len(parts), dtype=np.int32), [len(p) for p in parts])
        keep = np.ones(len(symbols), bool)  # a run of non-letters becomes one boundary
        keep[1:] = (symbols[1:] > 0) | (symbols[:-1] > 0) | (place[1:] != place[:-1])
        symbols, place = symbols[keep], place[keep]
        grams = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
        inside = (place[:-2] == place[2:]) & (grams > 0)
        grams, place = grams[inside], place[:-2][inside]
        if not len(grams):
            continue
        seen = np.zeros(SYMBOLS ** 3, np.int32)
        seen[grams] = 1
        found = np.flatnonzero(seen)
        seen[found] = np.arange(len(found))
        grams = seen[grams]
        bundle = np.zeros((len(parts), dim), np.float32)
        for i in range(0, len(found), _GRAMS):  # bounds the tables for texts of very many different n-grams
            some = found[i:i + _GRAMS]
            own = slice(None) if len(found) <= _GRAMS else (grams >= i) & (grams < i + _GRAMS)
            counts = np.bincount(place[own].astype(np.int64) * len(some) + grams[own] - i, minlength=len(parts) * len(some))
            bound = first[some // SYMBOLS ** 2] * second[some // SYMBOLS % SYMBOLS] * third[some % SYMBOLS]
            bundle += counts.reshape(len(parts), -1).astype(np.float32) @ bound.astype(np.float32)
        np.add.at(out, [row for row, _ in block], bundle)
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def _in_slices(texts: pa.Array, size: int = 1024):
    for i in range(0, len(texts), size):
        yield texts[i:i + size].to_pylist()


def learn_prototypes(docs: DataFrame, lang: str = "lang", text: str = "text", dim: int = DIM,
                     seed: int = 7) -> tuple[list[str], np.ndarray]:
    """(languages in order, one prototype each) from every row with a language and a letter.

    Tasks bundle their own rows, so one ``dim``-long sum per language and task
    is all that moves, and one per language reaches the driver.
    """
    prepare(docs.sparkSession)

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(0).to_pylist()
            for i, texts in enumerate(_in_slices(batch.column(1))):
                rows = _unit(profiles(texts, dim, seed)).astype(np.float64)
                own = np.array(names[i * 1024:i * 1024 + len(texts)], object)
                for name in set(own):
                    sums[name] = sums.get(name, 0) + rows[own == name].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()),
                                          pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                                         ["lang", "bundle"])

    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang), F.col(text))
    rows = (labelled.mapInArrow(bundle, "lang string, bundle array<double>")
            .groupBy("lang").agg(vector_to_array(Summarizer.sum(array_to_vector(F.col("bundle")))).alias("bundle"))
            .collect())
    learned = sorted((r["lang"], r["bundle"]) for r in rows if any(r["bundle"]))
    return [name for name, _ in learned], np.array([v for _, v in learned], np.float64).reshape(-1, dim)


def identify(text: Column, languages: list[str], prototypes: np.ndarray, seed: int = 7) -> Column:
    """Struct column (lang_pred, score): the closest language and its cosine, not below 0.

    ``und`` with score 0 for a text that is null or has no letter, and for
    every text if no language was learned.
    """
    dim = prototypes.shape[1]
    shared = _unit(prototypes).mean(axis=0) if len(languages) > 1 else np.zeros(dim)
    axes = _unit(_unit(prototypes) - shared) if len(languages) else prototypes

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def nearest(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in _in_slices(texts):
            rows = profiles(part, dim, seed)
            some = rows.any(axis=1) & bool(languages)
            if not languages:
                names += [UNDETERMINED] * len(part)
                scores += [0.0] * len(part)
                continue
            cosine = _unit(_unit(rows) - shared) @ axes.T
            best = cosine.argmax(axis=1)
            names += [languages[b] if s else UNDETERMINED for b, s in zip(best, some)]
            scores += np.where(some, cosine.max(axis=1).clip(0, 1), 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    return nearest(text)


def keep_identified(docs: DataFrame, languages: list[str], prototypes: np.ndarray, text: str = "text",
                    min_score: float = 0.1) -> DataFrame:
    """The documents, with all their columns, whose text is in a learned language; those without a letter go too."""
    prepare(docs.sparkSession)
    found = identify(F.col(text), languages, prototypes)
    return docs.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= min_score))
