"""Aligning the tokens that two tokenizers cut a text into.

Both cuts are ascending lists of byte offsets. Where a token of each ends, the
text falls into two halves that can be aligned separately. So an offset that
both lists hold is looked for from the middle of an interval outwards, by
bisection in one list and then the other, and both halves are treated alike
until an interval has no common offset: its tokens form one group. All open
intervals of many texts take each step together.
"""

from __future__ import annotations

import hashlib
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from claimlab.llm.byte_bpe import PATTERN
from claimlab.llm.runtime import prepare
from claimlab.llm.sequence_packing import vocabulary
from claimlab.llm.token_counts import LONGEST_REMEMBERED, MARK, check_model, words_of
from claimlab.session import new_run_dir

_BLOCK_BYTES = 1 << 17
#: Ids of both tokenizers take several times the room of the text, so Arrow batches are smaller than elsewhere.
BATCH_BYTES = 1 << 20
#: Aligned documents unpacked at once.
READ_ROWS = 256
#: Words whose ids a worker keeps before it starts afresh.
REMEMBERED = 1 << 16
#: Token pairs whose counts are broadcast at a time.
PART_PAIRS = 1 << 21
COLUMNS = ["a_ids", "b_ids", "a_sizes", "b_sizes"]


def common_offsets(a: np.ndarray, b: np.ndarray, a_from: np.ndarray, a_to: np.ndarray) -> np.ndarray:
    """Places in ``a``, within the intervals [a_from, a_to), of the offsets that ``b`` holds too; both ascend."""
    found = [np.zeros(0, np.int64)]
    low, high = a_from.astype(np.int64), a_to.astype(np.int64)
    while len(low):
        middle = (low + high) >> 1
        right, at = _nearest(a, b, middle, high, 1)
        left, before = np.zeros(len(low), bool), middle - 1
        some = np.flatnonzero(~right)
        left[some], before[some] = _nearest(a, b, middle[some] - 1, low[some] - 1, -1)
        found += [at[right], before[left]]
        # Between the middle and what was found there is no common offset, so halves start beyond.
        low, high = (np.concatenate([low[right], at[right] + 1, low[left]]),
                     np.concatenate([middle[right], high[right], before[left]]))
        some = low < high
        low, high = low[some], high[some]
        order = np.argsort(low)
        low, high = low[order], high[order]
    return np.sort(np.concatenate(found))


def _nearest(a: np.ndarray, b: np.ndarray, start: np.ndarray, end: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """(found, place): from ``start`` towards ``end`` (not included), the first place in ``a`` of an offset that ``b`` holds."""
    side, back = ("left", 0) if step > 0 else ("right", 1)
    at, found = start.copy(), np.zeros(len(start), bool)
    open_ = np.flatnonzero((end - at) * step > 0)
    while len(open_):
        wanted = a[at[open_]]
        other = np.searchsorted(b, wanted, side) - back
        inside = (other >= 0) & (other < len(b))
        offset = b[other.clip(0, len(b) - 1)]
        same = inside & (offset == wanted)
        found[open_[same]] = True
        open_, offset = open_[inside & ~same], offset[inside & ~same]
        at[open_] = np.searchsorted(a, offset, side) - back  # nothing before that offset can be common
        open_ = open_[(end[open_] - at[open_]) * step > 0]
    return found, at


class Tokenizers:
    """The byte-level tokenizer A and the piece tokenizer B, with the size of each token and the ids of frequent words."""

    def __init__(self, a_json: str, b_model: bytes):
        ranks, special = vocabulary(a_json)
        self.a = tiktoken.Encoding("aligned", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy
        self.a_sizes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in ranks.items():
            self.a_sizes[i] = len(token)
        sp = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        self.b = sp.encode
        self.b_bytes = [bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i) else sp.id_to_piece(i).replace(MARK, " ").encode()
                        for i in range(sp.get_piece_size())]
        self.b_sizes = np.array([len(t) for t in self.b_bytes], np.int64)
        self.b_space = sp.piece_to_id(MARK)
        self.b_ids: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """B's ids of words not met before, each read after a space; none for a word that it can't give back."""
        new = [*words.difference(self.b_ids)]
        if len(self.b_ids) + len(new) > REMEMBERED:
            self.b_ids, new = {}, [*words]
        for word, ids in zip(new, self.b(new) if new else []):
            ids = ids or [self.b_space]  # a last lone space is a piece of its own
            same = b"".join(map(self.b_bytes.__getitem__, ids)) == b" " + word.encode()
            self.b_ids[word] = array("I", ids).tobytes() if same else b""

    def ids(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both for each text; none if it is null or empty, or if B can't give it back."""
        cut = [words_of(t) if t and MARK not in t else [] for t in texts]
        self._learn(set(chain.from_iterable(cut)))
        none, out = np.zeros(0, np.int32), []
        for text, words in zip(texts, cut):
            b = [*map(self.b_ids.__getitem__, words)]
            if not words or b"" in b:
                out.append((none, none))
            else:
                out.append((self.a(f" {text}", disallowed_special=()).astype(np.int32), np.frombuffer(b"".join(b), np.int32)))
        for word in {w for w in chain.from_iterable(cut) if len(w) > LONGEST_REMEMBERED}:
            del self.b_ids[word]
        return out

    def align(self, texts: list[str | None]) -> tuple[list[np.ndarray], ...]:
        """For each text: ids of A, ids of B, and how many of each every group holds."""
        pairs = self.ids(texts)
        n_a, n_b = (np.array([len(p[side]) for p in pairs], np.int64) for side in (0, 1))
        a, b = (np.concatenate([np.zeros(0, np.int32), *(p[side] for p in pairs)]) for side in (0, 1))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        last_a, last_b = np.cumsum(n_a), np.cumsum(n_b)  # one beyond each text's last token
        filled = n_a > 0
        inner = common_offsets(a_ends, b_ends, (last_a - n_a)[filled], last_a[filled] - 1)
        cuts = np.sort(np.concatenate([inner, last_a[filled] - 1]))
        other = np.searchsorted(b_ends, a_ends[cuts])
        n_groups = np.diff(np.searchsorted(cuts, last_a), prepend=0)
        sizes = [np.diff(c, prepend=-1).astype(np.int32) for c in (cuts, other)]
        bounds = (np.cumsum(n)[:-1] for n in (n_a, n_b, n_groups, n_groups))
        return tuple(np.split(x, at) for x, at in zip((a, b, *sizes), bounds))


@lru_cache(maxsize=1)
def _tokenizers(a_json: str, b_model: bytes) -> Tokenizers:
    return Tokenizers(a_json, b_model)


def _blocks(texts: pa.Array):
    some, size = [], 0
    for t in texts:
        some.append(t.as_py())
        size += len(some[-1] or "")
        if size >= _BLOCK_BYTES:
            yield some
            some, size = [], 0
    if some:
        yield some


def align_tokens(docs: DataFrame, a_path: str, b_path: str, key: str = "doc_id", text: str = "text",
                 packed: bool = False) -> DataFrame:
    """(key, a_ids, b_ids, a_sizes, b_sizes) per document: both tokenizers' ids, and how many of each a group takes.

    ``a_path`` is a byte-level BPE in JSON format, which reads the text after
    a space, and ``b_path`` a piece model, which adds that space itself. A text
    that is null or empty, or that either cannot give back exactly, has empty
    lists. Strings that look like special tokens are plain text. Repeated rows
    give repeated results, an empty table an empty one; other columns are ignored.
    ``packed`` gives each list as bytes, four for each number, which are
    cheaper to write and read than arrays. The other functions here take both.
    """
    prepare(docs.sparkSession, BATCH_BYTES)
    with open(a_path, encoding="utf-8") as f, open(b_path, "rb") as g:
        files = f.read(), g.read()
    check_model(files[1])
    sent = docs.sparkSession.sparkContext.broadcast(files)

    kind = "binary" if packed else "array<int>"

    @F.arrow_udf(f"struct<{', '.join(f'{c}: {kind}' for c in COLUMNS)}>")
    def align(texts: pa.Array) -> pa.Array:
        both = _tokenizers(*sent.value)
        parts = [both.align(some) for some in _blocks(texts)]
        columns = []
        for i in range(4):
            lists = [x for part in parts for x in part[i]]
            ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
            values = np.concatenate([np.zeros(0, np.int32), *lists])
            columns.append(pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends * 4), pa.py_buffer(values)])
                           if packed else pa.ListArray.from_arrays(pa.array(ends), pa.array(values)))
        return pa.StructArray.from_arrays(columns, COLUMNS)

    return docs.select(F.col(key), align.asNondeterministic()(F.col(text)).alias("_g")).select(key, "_g.*")


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, packed or not, and where each list ends among them."""
    if pa.types.is_binary(column.type):
        _, offsets, data = column.buffers()
        if not len(column):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        ends = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64) // 4
        values = np.frombuffer(data, np.int32, ends[-1]) if ends[-1] else np.zeros(0, np.int32)
        return values[ends[0]:], ends[1:] - ends[0]
    ends = column.offsets.to_numpy().astype(np.int64)
    return column.values.to_numpy()[ends[0]:ends[-1]], ends[1:] - ends[0]


def _linked(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> np.ndarray:
    """The last tokens of each group, which end together: A's id in the upper 32 bits, B's in the lower."""
    return a[np.cumsum(a_sizes, dtype=np.int64) - 1].astype(np.int64) << 32 | b[np.cumsum(b_sizes, dtype=np.int64) - 1]


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, n, best): how often two ids end together in all documents, and whether no other id meets that of B more often.

    Tasks count their own documents first, so at most one row per task and pair of ids is shuffled.
    """

    def count(batches):
        links, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            own, n = np.unique(_linked(*(_lists(batch.column(i))[0] for i in range(4))), return_counts=True)
            both, at = np.unique(np.concatenate([links, own]), return_inverse=True)
            links, counts = both, np.bincount(at, np.concatenate([counts, n]), len(both)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links), pa.array(counts)], ["link", "n"])

    counted = (aligned.select(*COLUMNS).mapInArrow(count, "link bigint, n bigint")
               .groupBy("link").agg(F.sum("n").alias("n")).withColumn("b", F.col("link").bitwiseAND(0xFFFFFFFF)))
    most = counted.groupBy("b").agg(F.max("n").alias("most"))
    return counted.join(most, "b").select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def with_link_scores(aligned: DataFrame, part_pairs: int = PART_PAIRS) -> DataFrame:
    """``aligned`` with n_best (links with the highest count of their B id) and count_sum (of all links' counts).

    The counts are broadcast in parts of ``part_pairs``, each with its own pass over the documents.
    """
    counts = link_counts(aligned).checkpoint()
    parts = max(1, -(-counts.count() // part_pairs))
    aligned = aligned.withColumns({"n_best": F.lit(0).cast("bigint"), "count_sum": F.lit(0).cast("bigint")})
    for i in range(parts):
        part = counts.where(F.pmod(F.xxhash64("link"), F.lit(parts)) == i).orderBy("link").toArrow()
        sent = aligned.sparkSession.sparkContext.broadcast(tuple(part[c].to_numpy() for c in part.column_names))

        @F.arrow_udf("struct<n_best: bigint, count_sum: bigint>")
        def score(a_ids: pa.Array, b_ids: pa.Array, a_sizes: pa.Array, b_sizes: pa.Array) -> pa.Array:
            links, n, best = sent.value
            (a, _), (b, _), (x, ends), (y, _) = map(_lists, (a_ids, b_ids, a_sizes, b_sizes))
            own = _linked(a, b, x, y)
            at = np.searchsorted(links, own).clip(max=max(0, len(links) - 1))
            known = links[at] == own if len(links) else np.zeros(len(own), bool)
            sums = []
            for values in (best, n):
                total = np.concatenate([[0], np.cumsum(np.where(known, values[at], 0) if len(links) else np.zeros(len(own), np.int64))])
                sums.append(pa.array(np.diff(total[np.concatenate([[0], ends])]).astype(np.int64)))
            return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

        if i:
            aligned = aligned.checkpoint()
        new = score(*COLUMNS)
        aligned = aligned.withColumns({c: F.col(c) + new[c] for c in ("n_best", "count_sum")})
    return aligned


@lru_cache(maxsize=4)
def _written(n: int, end: str) -> np.ndarray:
    return np.array([f"{i}{end}" for i in range(n)], object)


@F.arrow_udf(StringType())
def groups_sha256(a_ids: pa.Array, b_ids: pa.Array, a_sizes: pa.Array, b_sizes: pa.Array) -> pa.Array:
    """Hex digest of all groups as text, such as ``12,7|5;3|8,9``: decimal ids of A and B. Empty without tokens."""
    (a, a_ends), (b, b_ends), (x, _), (y, _) = map(_lists, (a_ids, b_ids, a_sizes, b_sizes))
    x, y = x.astype(np.int64), y.astype(np.int64)
    size = 1 << int(max(a.max(initial=0), b.max(initial=0))).bit_length()
    between = _written(size, ",")
    text = np.empty(len(a) + len(b), object)
    for ids, own, before, end in ((a, x, np.cumsum(y) - y, "|"), (b, y, np.cumsum(x), ";")):
        place = np.arange(len(ids)) + np.repeat(before, own)
        text[place] = between[ids]
        last = np.cumsum(own) - 1
        text[place[last]] = _written(size, end)[ids[last]]
    ends = [0, *(a_ends + b_ends).tolist()]
    return pa.array([hashlib.sha256("".join(text[i:j])[:-1].encode()).hexdigest() if j > i else "" for i, j in zip(ends, ends[1:])])


def alignment_report(docs: DataFrame, a_path: str, b_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) per document.

    A link is a pair of tokens that end together. No token is empty, so each
    group has exactly one, between its last tokens. The alignment is written
    to the shared folder, as links are first counted over all documents. Nulls
    and odd tables are treated as in :func:`align_tokens`.
    """
    folder = new_run_dir(docs.sparkSession, "token-alignment")
    align_tokens(docs, a_path, b_path, key, text, packed=True).write.parquet(folder)
    # Documents hold long lists, and Spark's Parquet reader unpacks a fixed number of rows at once: fewer fit the heap.
    docs.sparkSession.conf.set("spark.sql.parquet.columnarReaderBatchSize", READ_ROWS)
    aligned = with_link_scores(docs.sparkSession.read.parquet(folder))
    n_a, n_b, groups = ((F.octet_length(c) / 4).cast("bigint") for c in COLUMNS[:3])
    return aligned.select(key, n_a.alias("n_a"), n_b.alias("n_b"), groups.alias("n_groups"), groups.alias("n_links"),
                          "n_best", "count_sum", groups_sha256(*COLUMNS).alias("groups_sha256"))
