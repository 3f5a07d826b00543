"""Finding and removing documents that repeat passages of a test set.

Each task turns its documents into word numbers and sorts all places where a
test word stands by the words that follow: a suffix array of a shard of the
corpus. Every place of every test item is then looked up in it by binary
search, one word deeper at a time. The range left after ``WINDOW`` words holds
all copies of that passage, and the last range that isn't empty holds the
longest ones. Test items are all that moves between machines.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlab.llm.minhash_dedup import _mix, _word_hashes
from claimlab.llm.runtime import PART_BYTES, item_parts, prepare

WINDOW = 10
#: Words per suffix array, and bytes whose words are numbered at once.
SHARD_WORDS = 1 << 20
_BLOCK_BYTES = 1 << 21
#: Per UTF-8 byte: A-Z lower-cased, digits, a-z and bytes beyond ASCII kept, all others 0.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 0 for b in range(256)], np.uint8)
FOUND = ("struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint>>, items: array<string>,"
         " longest: bigint, longest_item: string, longest_at: bigint>")


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit number per word, in order. Long texts are read in blocks that end between words."""
    data, out, at = np.frombuffer(text, np.uint8), [], 0
    while at < len(data):
        block = FOLD[data[at:at + _BLOCK_BYTES]]
        if at + len(block) < len(data):
            gaps = np.flatnonzero(block == 0)
            if not len(gaps):  # one word longer than a block
                rest = np.flatnonzero(FOLD[data[at:]] == 0)
                block = FOLD[data[at:at + int(rest[0]) if len(rest) else len(data)]]
            else:
                block = block[:gaps[-1] + 1]
        at += len(block)
        inside = np.concatenate([[False], block > 0, [False]])
        starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(~inside[1:] & inside[:-1])
        if len(starts):
            out.append(_word_hashes(block, starts, ends))
    return np.concatenate([np.zeros(0, np.uint64), *out])


class TestPassages:
    """Test items as word numbers from 1, and the places in them where a window starts."""

    def __init__(self, items: list[tuple], window: int = WINDOW):
        hashed = [("" if key is None else str(key), word_hashes(text.encode())) for key, text in items]
        hashed = [(key, words) for key, words in hashed if len(words)]
        self.keys = [key for key, _ in hashed]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(w for _, w in hashed)]))
        # A 0 after each item ends every match there.
        self.words = np.concatenate([np.zeros(1, np.int64), *(np.append(self.number(w), 0) for _, w in hashed)])
        lengths = np.array([len(w) for _, w in hashed], np.int64)
        first = np.cumsum(lengths + 1) - lengths
        n = np.maximum(lengths - window, 0) + 1 if len(hashed) else lengths
        self.item = np.repeat(np.arange(len(hashed)), n)
        self.start = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        self.need = np.minimum(lengths, window)[self.item]
        self.longest = int(lengths.max(initial=0))

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers; 0 for a word of no item."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.searchsorted(self.vocabulary, hashes).clip(max=len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Places of all words but 0, in order of the next ``depth`` words or of those up to the next 0.

    Places that agree so far are sorted by how the places just behind them
    compare, which doubles the sorted depth each time.
    """
    order = np.flatnonzero(words)
    order = order[np.argsort(words[order], kind="stable")]
    rank = np.zeros(len(words) + depth + 1, np.int64)  # 0 for unknown words and beyond the end
    whole = np.zeros(len(rank), bool)  # no 0 among the words compared so far
    whole[order] = True
    slots, key, done = np.arange(len(order)), words[order], 1
    while len(slots):
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))] + 1
        if done >= depth:
            break
        tied = ~new
        tied[:-1] |= ~new[1:]
        slots = slots[tied]
        slots = slots[whole[order[slots]]]
        place = order[slots]
        key = rank[place] * len(rank) + rank[place + done]
        by_key = np.argsort(key, kind="stable")
        order[slots], key = place[by_key], key[by_key]
        whole[:-done] &= whole[done:]
        whole[-done:] = False
        done *= 2
    return order


def _bound(words: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, wanted: np.ndarray) -> np.ndarray:
    """Binary search: the first slot in each range [low, high) whose word at ``depth`` is not below ``wanted``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        below = open_ & (words[order[middle.clip(max=len(order) - 1)] + depth] < wanted)
        low = np.where(below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def matches(words: np.ndarray, tests: TestPassages):
    """Yield (depth, test places, low, high, order) while ranges of a shard's suffix array agree with test items."""
    order = suffix_array(words, tests.longest)
    if not len(order):
        return
    words = np.concatenate([words, np.zeros(tests.longest + 1, np.int64)])
    test = np.arange(len(tests.start))
    low, high = np.zeros(len(test), np.int64), np.full(len(test), len(order))
    for depth in range(tests.longest):
        wanted = tests.words[tests.start[test] + depth]
        low, high = (_bound(words, order, low, high, depth, w) for w in (wanted, wanted + 1))
        some = (low < high) & (wanted > 0)
        test, low, high = test[some], low[some], high[some]
        if not len(test):
            return
        yield depth + 1, test, low, high, order


def _places(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All slots of the ranges, and the number of the range that each comes from."""
    size = high - low
    which = np.repeat(np.arange(len(low)), size)
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + low[which], which


def search_texts(texts: list[str | None], tests: TestPassages) -> list[tuple]:
    """Fields of ``FOUND`` for each text."""
    numbers = [tests.number(word_hashes((t or "").encode())) for t in texts]
    ends = np.cumsum([len(n) + 1 for n in numbers])
    words = np.concatenate([np.append(n, 0) for n in numbers])
    hit = np.zeros(len(words) + 1, np.int64)  # +1 where a passage starts, -1 behind its end
    longest, longest_test = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    held: set[tuple[int, int]] = set()  # (text, set of items)
    item_sets: dict[bytes, int] = {}
    for first in range(0, len(words), SHARD_WORDS):
        shard = words[first:first + SHARD_WORDS + tests.longest]
        for depth, test, low, high, order in matches(shard, tests):
            whole = tests.need[test] <= depth
            test, low, high = test[whole], low[whole], high[whole]
            if not len(test):
                continue
            by_range = np.argsort(low, kind="stable")
            test, low, high = test[by_range], low[by_range], high[by_range]
            edges = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1], [True]]))
            slots, which = _places(low[edges[:-1]], high[edges[:-1]])
            place = order[slots] + first
            more = longest[place] < depth  # the end of the shard before cuts matches short
            longest[place[more]], longest_test[place[more]] = depth, test[edges[:-1]][which][more]
            # A window counts once, when the search reaches its length.
            reached = tests.need[test] == depth
            if not reached.any():
                continue
            sets = np.full(len(edges) - 1, -1)
            for i, (a, b) in enumerate(zip(edges, edges[1:])):
                items = np.unique(tests.item[test[a:b]][reached[a:b]])
                if len(items):
                    sets[i] = item_sets.setdefault(items.tobytes(), len(item_sets))
            place, own = place[sets[which] >= 0], sets[which][sets[which] >= 0]
            np.add.at(hit, place, 1)
            np.add.at(hit, place + depth, -1)
            text = np.searchsorted(ends, place, side="right")
            held.update(map(tuple, np.unique(np.stack([text, own], 1), axis=0).tolist()))
    members = [np.frombuffer(b, np.int64) for b in item_sets]
    items_of: dict[int, set[int]] = {}
    for text, own in held:
        items_of.setdefault(text, set()).update(members[own].tolist())
    covered = (np.cumsum(hit) > 0).astype(np.int8)
    out = []
    for i, (n, end) in enumerate(zip(numbers, ends.tolist())):
        start = end - len(n) - 1
        if i not in items_of:
            out.append((len(n), [], [], 0, None, None))
            continue
        change = np.diff(covered[start:end - 1], prepend=0, append=0)
        spans = list(zip(np.flatnonzero(change == 1).tolist(), (np.flatnonzero(change == -1) - 1).tolist()))
        at = int(longest[start:end].argmax())
        names = sorted({tests.keys[j] for j in items_of[i]})
        out.append((len(n), spans, names, int(longest[start + at]), tests.keys[tests.item[longest_test[start + at]]], at))
    return out


@lru_cache(maxsize=1)
def _passages(items: tuple, window: int) -> TestPassages:
    return TestPassages(items, window)


def _searcher(spark, items: list[tuple], window: int):
    sent = spark.sparkContext.broadcast(tuple(items))

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        rows = search_texts(texts.to_pylist(), _passages(sent.value, window))
        names = ("n_words", "spans", "items", "longest", "longest_item", "longest_at")
        return pa.array([dict(zip(names, (n, [{"first": a, "last": b} for a, b in spans], *rest))) for n, spans, *rest in rows],
                        pa.struct([("n_words", pa.int64()),
                                   ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                                   ("items", pa.list_(pa.string())), ("longest", pa.int64()),
                                   ("longest_item", pa.string()), ("longest_at", pa.int64())]))

    return found


def _both(a: Column, b: Column) -> Column:
    """What two searches of the same text found."""
    best = F.greatest(*(F.struct(x["longest"], x["longest_item"], x["longest_at"]) for x in (a, b)))
    return F.struct(a["n_words"].alias("n_words"), F.concat(a["spans"], b["spans"]).alias("spans"),
                    F.array_union(a["items"], b["items"]).alias("items"), best["longest"].alias("longest"),
                    best["longest_item"].alias("longest_item"), best["longest_at"].alias("longest_at"))


def n_covered(spans: Column) -> Column:
    """Words inside at least one of the spans, which may overlap."""
    start = F.struct(F.lit(-1).cast("bigint").alias("last"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(F.array_sort(spans), start, lambda done, s: F.struct(
        F.greatest(done["last"], s["last"]).alias("last"),
        (done["n"] + F.greatest(s["last"] - F.greatest(s["first"] - 1, done["last"]), F.lit(0))).alias("n")), lambda x: x["n"])


def with_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", name: str = "passages", part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` with a struct column: the passages that each text shares with the test items.

    A passage is a run of ``window`` words of an item, or the whole of a
    shorter one. The struct holds ``n_words``, ``spans`` (first and last word
    of each shared run, from 0), ``items`` (keys as strings, sorted), and the
    length, item and first word of the ``longest`` verbatim match (0 and nulls
    without one). A null text has no words, and an item without words matches
    nothing. Rows may repeat, and an empty table of items finds nothing.

    Test items are searched in parts of bounded size, each with its own pass
    over the documents, which are written to the checkpoint folder in between.
    """
    prepare(docs.sparkSession)
    for i, part in enumerate(item_parts(items, item_key, item_text, part_bytes)):
        found = _searcher(docs.sparkSession, part, window)(F.col(text))
        docs = docs.checkpoint().withColumn(name, _both(F.col(name), found)) if i else docs.withColumn(name, found)
    return docs.withColumn(name, F.col(name).withField("items", F.array_sort(F.col(name)["items"])))


def remove_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents, with all their columns, that share no passage with a test item."""
    found = with_passages(docs, items, text=text, name="_passages", **options)
    return found.where(F.size("_passages.spans") == 0).select(*(F.col(f"`{c}`") for c in docs.columns))
