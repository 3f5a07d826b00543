"""Packing documents into fixed-length training sequences with few gaps.

Documents are tokenised where they are read; only each piece's length and
checksum move on. Pieces are spread over groups of bounded size, and each
group is packed by itself: first every piece, longest first, goes to the
fullest sequence that it still fits. Then a local search takes the emptiest
sequences apart. It moves a piece into another sequence's gap, or exchanges it
for one or two shorter pieces there, whenever that raises the sum of squared
fills, so gaps gather in few sequences until these are empty and vanish.
"""

from __future__ import annotations

import json
from functools import lru_cache
from heapq import heappop, heappush
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlab.llm.byte_bpe import PATTERN
from claimlab.llm.runtime import prepare

SEQUENCE_TOKENS = 2048
#: Pieces packed together; a group leaves at most a few sequences with a gap.
GROUP_PIECES = 50_000


def vocabulary(tokenizer: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """(byte-level ranks, special tokens) of a byte-level BPE in the ``tokenizers`` JSON format."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    described = json.loads(tokenizer)
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in described["model"]["vocab"].items()
            if token not in special}, special


@lru_cache(maxsize=1)
def _encoding(tokenizer: str) -> tiktoken.Encoding:
    ranks, special = vocabulary(tokenizer)
    return tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", end_id: int = 0) -> DataFrame:
    """(key, ids): each text's token ids and a closing ``end_id``, as little-endian 32-bit integers."""
    prepare(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    last = end_id.to_bytes(4, "little")

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        ids = _encoding(tokenizer.value).encode_to_numpy
        return pa.array([ids(t.as_py() or "", allowed_special="all").astype("<u4").tobytes() + last for t in texts],
                        pa.binary())

    return docs.select(F.col(key), encode(F.col(text)).alias("ids"))


def cut_pieces(tokens: DataFrame, capacity: int = SEQUENCE_TOKENS, key: str = "doc_id") -> DataFrame:
    """(key, piece, start, length, ids): documents longer than ``capacity`` in full pieces after a shorter first one."""
    n = (F.octet_length("ids") / 4).cast("int")
    last = F.ceil(n / capacity).cast("int") - 1
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("_n") + (F.col("piece") - F.col("_last") - 1) * capacity)
    length = F.when(F.col("piece") == 0, F.col("_n") - F.col("_last") * capacity).otherwise(capacity)
    return (tokens.select(F.col(key), "ids", n.alias("_n"), last.alias("_last"))
            .select(key, "ids", "_n", "_last", F.explode(F.sequence(F.lit(0), F.col("_last"))).alias("piece"))
            .select(key, "ids", "piece", start.cast("int").alias("_s"), length.cast("int").alias("_l"))
            .select(key, "piece", F.col("_s").cast("bigint").alias("start"), F.col("_l").cast("bigint").alias("length"),
                    F.expr("substring(ids, 4 * _s + 1, 4 * _l)").alias("ids")))


class _Bins:
    """Sequences under construction: which pieces each holds, and what it could take in exchange for which."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.items: list[list[int]] = []
        self.gap: list[int] = []
        #: By room: (length given back, minus the sequence, its version, pieces given back), least given back first.
        self.offers: dict[int, list[tuple[int, int, int, tuple[int, ...]]]] = {}
        self.rooms = 0  # bit r: some offer takes a piece of r tokens without a gap
        self.version: list[int] = []

    def best_fit(self) -> None:
        """Put every piece, longest first, where it leaves the smallest gap."""
        by_gap: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        gaps = 0  # bit g: some sequence has a gap of g
        for i in sorted(range(len(self.lengths)), key=self.lengths.__getitem__, reverse=True):
            size = self.lengths[i]
            fitting = gaps >> size
            if fitting:
                gap = size + (fitting & -fitting).bit_length() - 1
                b = by_gap[gap].pop()
                if not by_gap[gap]:
                    gaps ^= 1 << gap
                self.items[b].append(i)
            else:
                gap, b = self.capacity, len(self.items)
                self.items.append([i])
                self.gap.append(0)
            self.gap[b] = gap - size
            by_gap[gap - size].append(b)
            gaps |= 1 << gap - size

    def _choices(self, b: int) -> dict[int, tuple[int, ...]]:
        """One or two pieces of sequence ``b`` for each total length that they can have."""
        of_length: dict[int, list[int]] = {}
        for i in self.items[b]:
            of_length.setdefault(self.lengths[i], []).append(i)
        some = [i for same in of_length.values() for i in same[:2]]
        pairs = {self.lengths[i] + self.lengths[j]: (i, j) for i, j in combinations(some, 2)}
        return pairs | {size: (same[0],) for size, same in of_length.items()}

    def exchange(self) -> None:
        """Empty the emptiest sequences into the others' gaps as long as squared fills grow."""
        waiting = sorted((b for b, g in enumerate(self.gap) if g), key=self.gap.__getitem__)
        self.version = [0] * len(self.gap)
        for b in waiting:
            self._publish(b)
        while waiting:
            a = waiting.pop()  # the emptiest
            self.version[a] += 1  # withdraws its own offers
            while self.items[a] and (found := self._improve(a)):
                given, b, back = found
                gain = sum(self.lengths[i] for i in given) - sum(self.lengths[i] for i in back)
                self.items[b] = [i for i in self.items[b] if i not in back] + [*given]
                self.items[a] = [i for i in self.items[a] if i not in given] + [*back]
                self.gap[b] -= gain
                self.gap[a] += gain
                self.version[b] += 1
                self._publish(b)
            if self.items[a]:
                self._publish(a)

    def _publish(self, b: int) -> None:
        """Offer the room that sequence ``b`` has if it gives back none, one or two pieces."""
        if self.gap[b]:
            for size, back in ({0: ()} | self._choices(b)).items():
                room = self.gap[b] + size
                heappush(self.offers.setdefault(room, []), (size, -b, self.version[b], back))
                self.rooms |= 1 << room

    def _improve(self, a: int):
        """(pieces given, sequence, pieces taken back) that fills another sequence up, or None if nothing does.

        Squared fills grow if the gap left over is smaller than the one that
        ``a`` has now, and if less comes back than is given. So only rooms up to
        that size matter, and in each the offer that gives back least.
        """
        for size, given in sorted(self._choices(a).items(), reverse=True):
            fitting = self.rooms >> size & (1 << self.gap[a]) - 1
            while fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                fitting &= fitting - 1
                found = self.offers[room]
                while found and found[0][2] != self.version[-found[0][1]]:
                    heappop(found)  # that sequence has changed since
                if not found:
                    self.rooms ^= 1 << room
                elif found[0][0] < size:
                    return given, -found[0][1], found[0][3]
        return None


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Sequences as lists of piece numbers; no sequence exceeds ``capacity``."""
    bins = _Bins(lengths, capacity)
    bins.best_fit()
    bins.exchange()
    return [b for b in bins.items if b]


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, key: str = "doc_id",
                 group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (with key, piece, length; other columns stay) and each one's sequence_id and offset.

    The pieces are written to the shared checkpoint folder first, so that
    counting and packing them never tokenises a text twice.
    """
    prepare(pieces.sparkSession)
    pieces = pieces.checkpoint()
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([key, "piece"], kind="stable", ignore_index=True)
        group = int(rows.pop("_group").iloc[0])
        sizes = rows["length"].tolist()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for number, items in enumerate(pack(sizes, capacity)):
            at = 0
            for i in items:
                sequence[i], offset[i] = group << 32 | number, at
                at += sizes[i]
        return rows.assign(sequence_id=sequence, offset=offset)

    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(key, "piece"), F.lit(groups)))
    columns = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes)
    return grouped.groupBy("_group").applyInPandas(pack_group, f"{columns}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Where each piece of each document goes: key, piece, start, length, ids_crc32, sequence_id, offset.

    A null or empty text is one piece holding the end token alone. Columns
    other than ``key`` and ``text`` are ignored; an empty table gives an empty
    result.
    """
    pieces = cut_pieces(token_ids(docs, tokenizer_path, key, text), capacity, key)
    checked = pieces.select(key, "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return place_pieces(checked, capacity, key)
