"""Byte-level BPE encoding and decoding with padded NumPy matrices.

Texts are cut at spaces into chunks, whose ids a worker remembers. The
pre-tokens of chunks it has not met are merged together: those of similar
length fill one padded matrix of token ids, and in each round every row merges
its leftmost pair of lowest rank and closes the gap. Rows without a pair left
to merge leave the matrix. A very long run without a split is a row of its
own, in which a round merges every separate occurrence of the lowest pair.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, filterfalse
from string import punctuation

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlab.llm.runtime import prepare

#: The split pattern that belongs to the published 50k byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT_UNSAFE = regex.compile(r" (?!\S)|\x00")
_NONE = np.int32(2**31 - 1)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Chunks a worker remembers (frequent ones come early), and the longest of them, in characters.
REMEMBERED_CHUNKS = 400_000
LONGEST_REMEMBERED = 64
#: Longest pre-token, in bytes (a power of two), that shares a matrix with others.
LONGEST_ROW = 1 << 12


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the lines "base64 rank" of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of both joined."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[t[:i]] << 32 | ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks]
        bits = max(4, (4 * len(pairs)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.values = np.full(1 << bits, _NONE, np.int32)
        left = np.array([k for k, _ in pairs], np.int64)
        value = np.array([v for _, v in pairs], np.int32)
        slot = self._slot(left)
        while len(left):
            free = self.keys[slot] == -1
            first = np.zeros(len(left), bool)
            first[np.unique(slot, return_index=True)[1]] = True  # one key per slot and pass
            put = free & first
            self.keys[slot[put]], self.values[slot[put]] = left[put], value[put]
            left, value, slot = left[~put], value[~put], (slot[~put] + ~free[~put]) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _GOLDEN >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the joined pairs; a pair that joins to no token, or with padding, gives the largest int32."""
        keys = left.astype(np.int64) << 32 | right
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.values[slot], _NONE)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & self.mask
            found = self.keys[slot[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        out[(left < 0) | (right < 0)] = _NONE
        return out


class Known(dict):
    """Ids of the chunks a worker remembers, and for the rest those of the texts at hand."""

    new: dict[str, bytes]

    def __missing__(self, chunk: str) -> bytes:
        return self.new[chunk]


class ByteBPE:
    """Encoder and decoder for one rank table."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.join = PairTable(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(pattern).findall
        self.known = Known()

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers; words should be of similar length."""
        width = max(map(len, words))
        ids = np.full((len(words), width), -1, np.int32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids[np.arange(width) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        joined = self.join(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(words), width - 1)
        out: list[bytes] = [b""] * len(words)
        rows = np.arange(len(words))
        while True:
            if joined.shape[1]:
                at = joined.argmin(axis=1)
                best = joined[np.arange(len(rows)), at]
                over = best == _NONE
            else:
                over = np.ones(len(rows), bool)
            ended, size = ids[over].astype("<i4").tobytes(), 4 * ids.shape[1]
            for i, (row, n) in enumerate(zip(rows[over].tolist(), lengths[over].tolist())):
                out[row] = ended[i * size:i * size + 4 * n]
            if over.all():
                return out
            go = ~over
            rows, ids, joined, at, best = rows[go], ids[go], joined[go], at[go], best[go]
            lengths = lengths[go] - 1
            line = np.arange(len(rows))
            ids[line, at] = best
            places = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, places + (places > at[:, None]), axis=1)
            places = places[:-1]
            joined = np.take_along_axis(joined, places + (places >= at[:, None]), axis=1)
            width = int(lengths.max())
            ids, joined = ids[:, :width], joined[:, :max(0, width - 1)]
            for side in (at - 1, at):  # only the merged token's own two pairs have changed
                there = np.flatnonzero((side >= 0) & (side < joined.shape[1]))
                joined[there, side[there]] = self.join(ids[there, side[there]], ids[there, side[there] + 1])

    def merge_long(self, word: bytes) -> bytes:
        """As :meth:`merge` for one word of any length, in time that grows about linearly with it.

        Tokens keep their places, and closing a gap only relinks its neighbours.
        Places wait under the rank of the pair that starts there.
        """
        end = len(word)  # a place with no token, before the first and after the last
        tokens = np.append(self.byte_ids[np.frombuffer(word, np.uint8)], np.int32(-1))
        before, after = np.arange(-1, end), np.arange(1, end + 2)
        before[0] = after[end] = end
        joined = self.join(tokens, tokens[after])
        ranks: list[int] = []
        waiting: dict[int, list[np.ndarray]] = {}

        def wait(places: np.ndarray) -> None:
            places = places[joined[places] != _NONE]
            places = places[np.argsort(joined[places], kind="stable")]
            own = joined[places]
            for some in np.split(places, np.flatnonzero(own[1:] != own[:-1]) + 1) if len(places) else ():
                rank = int(joined[some[0]])
                if rank not in waiting:
                    waiting[rank] = []
                    heappush(ranks, rank)
                waiting[rank].append(some)

        wait(np.arange(end))
        while ranks:
            rank = heappop(ranks)
            found = np.unique(np.concatenate(waiting.pop(rank)))
            found = found[joined[found] == rank]
            if not len(found):
                continue
            order = np.arange(len(found))
            overlaps = np.append(False, after[found[:-1]] == found[1:])
            first = found[(order - np.maximum.accumulate(np.where(overlaps, 0, order))) % 2 == 0]
            second = after[first]
            new = np.full(len(first), rank, np.int32)
            previous = np.where(np.append(False, second[:-1] == before[first[1:]]), new, tokens[before[first]])
            lower = np.minimum(self.join(previous, new), self.join(new, tokens[after[second]])) < rank
            if lower.any():  # a pair that one of these merges makes comes before the merges right of it
                last = int(lower.argmax())
                first, second, new = first[:last + 1], second[:last + 1], new[:last + 1]
            right = after[second]
            tokens[first], tokens[second], joined[second] = new, -1, _NONE
            after[first], before[right] = right, first
            before[0] = end
            changed = np.unique(np.concatenate([first, before[first]]))
            joined[changed] = self.join(tokens[changed], tokens[after[changed]])
            wait(np.union1d(changed, found[found > first[-1]]) if lower.any() else changed)
        return tokens[tokens >= 0].astype("<i4").tobytes()

    def _learn(self, missing: set[str]) -> dict[str, bytes]:
        """Ids of chunks met for the first time."""
        parts: dict[str, list[str]] = {}
        words = set()
        for chunk in missing:
            core = chunk.rstrip(punctuation)
            if core.removeprefix(" ").isalpha():  # a word, perhaps with marks after it: the pattern's commonest case
                parts[chunk] = [core, chunk[len(core):]] if len(core) < len(chunk) else [chunk]
            else:
                parts[chunk] = self.split(chunk)
            words.update(parts[chunk])
        encoded: dict[str, bytes] = {}
        buckets: dict[int, list[str]] = {}
        for word in words:
            if word in self.known:
                encoded[word] = self.known[word]
                continue
            data = word.encode()
            if data in self.ranks:
                encoded[word] = self.ranks[data].to_bytes(4, "little")
            else:
                buckets.setdefault((len(data) - 1).bit_length(), []).append(word)
        for bits, words in buckets.items():
            if 1 << bits > LONGEST_ROW:
                encoded.update((w, self.merge_long(w.encode())) for w in words)
                continue
            step = max(1, (1 << 18) >> bits)
            for i in range(0, len(words), step):
                some = words[i:i + step]
                encoded.update(zip(some, self.merge([w.encode() for w in some])))
        encoded.update([(chunk, b"".join(map(encoded.__getitem__, words))) for chunk, words in parts.items()])
        return encoded

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        chunks = [self.split(t) if _CUT_UNSAFE.search(t) else t.replace(" ", "\0 ").split("\0") for t in texts]
        learned = self._learn(set(filterfalse(self.known.__contains__, chain.from_iterable(chunks))))
        self.known.new = learned
        done = [b"".join(map(self.known.__getitem__, c)) for c in chunks]
        if len(self.known) < REMEMBERED_CHUNKS:
            self.known.update((c, ids) for c, ids in learned.items() if len(c) <= LONGEST_REMEMBERED)
        return done

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=1)
def _coder(data: bytes, pattern: str) -> ByteBPE:
    return ByteBPE(parse_ranks(data), pattern)


def _slices(texts: pa.Array, characters: int = 1 << 21):
    """Lists of texts (null as empty) of about two million characters in all."""
    some, size = [], 0
    for t in texts:
        some.append(t.as_py() or "")
        size += len(some[-1])
        if size >= characters:
            yield some
            some, size = [], 0
    if some:
        yield some


def encoder(spark, ranks_path: str, pattern: str = PATTERN):
    """A function from a text column to its token ids (array of int); a null text has none."""
    with open(ranks_path, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder = _coder(ranks.value, pattern)
        done = [ids for some in _slices(texts) for ids in coder.encode_batch(some)]
        ends = np.cumsum([0, *(len(ids) // 4 for ids in done)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(done), "<i4")))

    return encode.asNondeterministic()  # else Spark copies the call into whatever reads the ids, and encodes twice


def decoder(spark, ranks_path: str, pattern: str = PATTERN):
    """A function from a column of token ids to the bytes they stand for."""
    with open(ranks_path, "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        coder = _coder(ranks.value, pattern)
        values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
        return pa.array([coder.decode(values[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.binary())

    return decode


def encode_documents(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids) per document; a null or empty text has no ids.

    Other columns are ignored, repeated rows give repeated results, and an
    empty table an empty result.
    """
    prepare(docs.sparkSession)
    return docs.select(F.col(key), encoder(docs.sparkSession, ranks_path)(F.col(text)).alias("ids"))


def with_decoded(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with a binary column ``decoded``: the bytes of each row's ``ids``."""
    prepare(encoded.sparkSession)
    return encoded.withColumn("decoded", decoder(encoded.sparkSession, ranks_path)(F.col("ids")))
