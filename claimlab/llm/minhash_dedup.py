"""Near-duplicate documents by weighted MinHash over bags of five-word shingles.

Each shingle with weight w (how often it occurs) emits points of Poisson
processes over time, one process for each doubling of the weight; a point has a
signature place and a position on the weight axis, and counts only if that
position lies below w. The earliest point at each place is the signature
(BagMinHash): two documents agree at a place with a probability equal to their
weighted Jaccard similarity. A document of many shingles needs little more
than the first point of each, instead of one hash per shingle and place.

Documents with equal bags collapse into one class. Classes that agree on a
whole band of places meet in a bucket, where each is compared with two leaders.
The first leader is the member that meets most others over all buckets, as an
original meets more of its edited copies than these meet each other; the second
is chosen likewise among those unlike the first. Pairs that prove similar link
up to groups.

What is left are texts that met a leader but are in another group than it. Each
of them is compared with all others that met a leader of that group, where
signatures agree well enough, which joins the last groups.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlab.llm.components import connected_components
from claimlab.llm.runtime import prepare
from claimlab.session import shuffle_files_dropped

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: 20 bands of 5 places: documents at similarity 0.8 share a bucket with probability 0.9996.
BANDS, BAND_PLACES = 20, 5
PLACES = BANDS * BAND_PLACES
#: Signature places kept with 4 bits each, 16 to a number, to tell most unlike pairs without their bags.
TAGGED = 96
#: Texts per side of what is compared in one task.
CELL_TEXTS = 1 << 10
#: Bytes and texts hashed at once; every text draws over a thousand points, however short it is.
_BLOCK_BYTES, _BLOCK_TEXTS = 1 << 19, 256
_SKETCH = T.StructType([T.StructField("high", T.LongType()), T.StructField("low", T.LongType()),
                        T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("tags", T.ArrayType(T.LongType()))])
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 (SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of the bytes of each word, from running sums over all bytes."""
    n = len(data)
    powers = np.full(n, _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)])
    inverse = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    return _mix((sums[ends] - sums[starts]) * np.cumprod(inverse)[starts])


def shingle_bags(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, 48-bit shingle, how often) of the distinct shingles of up to 65,536 texts, sorted.

    Words are runs of bytes above the space. A text of one to four words has
    one shingle, a wordless text none.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    inside = np.concatenate([[False], data > 32, [False]])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(~inside[1:] & inside[:-1])
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3
    words = _word_hashes(data, starts, ends)
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    owner = np.concatenate([owner, np.full(SHINGLE_WORDS, -1)])
    words = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    n = len(starts)
    shingle = np.zeros(n, np.uint64)
    for j in range(SHINGLE_WORDS):
        own = owner[j:j + n] == owner[:n]
        shingle += np.where(own, words[j:j + n], 0) * _mix(np.array([j + 1], np.uint64))
    first = np.concatenate([[True], owner[1:n] != owner[:n - 1]])
    whole = first | own
    keys = np.sort(owner[:n][whole].astype(np.uint64) << np.uint64(48) | _mix(shingle[whole]) >> np.uint64(16))
    edge = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    keys = keys[edge[:-1]]
    return (keys >> np.uint64(48)).astype(np.int64), (keys & np.uint64((1 << 48) - 1)).astype(np.int64), np.diff(edge)


def _points(shingle: np.ndarray, start: np.ndarray, width: np.ndarray, weight: np.ndarray, until: np.ndarray, places: int):
    """Yield (row, place, time) of each process's points up to its time ``until`` and below its weight."""
    row = np.arange(len(shingle))
    seed = _mix(shingle.astype(np.uint64) * _ODD + start.astype(np.uint64))
    time, done, step = np.zeros(len(shingle)), 0, 1
    while len(row):
        draws = _mix(seed[:, None] + np.arange(done + 1, done + step + 1, dtype=np.uint64) * _ODD)
        waits = -np.log(((draws >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / width[row, None]
        times = time[:, None] + np.cumsum(waits, axis=1)
        more = _mix(draws ^ _ODD)
        position = start[row, None] + ((more >> np.uint64(32)) * width[row, None].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        r, c = np.nonzero((times <= until[row, None]) & (position < weight[row, None]))
        yield row[r], ((more[r, c] & np.uint64(0xFFFFFFFF)) * np.uint64(places) >> np.uint64(32)).astype(np.int64), times[r, c]
        go = times[:, -1] <= until[row]
        row, seed, time = row[go], seed[go], times[go, -1]
        done, step = done + step, min(2 * step, 256)


def signatures(owner: np.ndarray, shingle: np.ndarray, count: np.ndarray, n: int, places: int = PLACES) -> np.ndarray:
    """``n`` signatures of ``places`` times; infinite for a text without shingles."""
    out = np.full((n, places), np.inf)
    total = np.bincount(owner, count, n)
    # One process covers weight 1, and one each doubling: 2, 3-4, 5-8, ...
    parts = [(np.flatnonzero(count > (2 ** k >> 1)), 2 ** k >> 1, max(1, 2 ** k >> 1)) for k in range(int(count.max(initial=1)).bit_length() + 1)]
    which = np.concatenate([p for p, _, _ in parts])
    start = np.concatenate([np.full(len(p), s) for p, s, _ in parts])
    width = np.concatenate([np.full(len(p), w) for p, _, w in parts])
    # By this time a text has so many points that an empty place is very unlikely; if there is one, go on.
    until = places * (np.log(places) + 7) / np.maximum(total, 1)
    while len(which):
        own = owner[which]
        for row, place, time in _points(shingle[which], start, width, count[which], until[own], places):
            np.minimum.at(out.ravel(), own[row] * places + place, time)
        again = np.isinf(out).any(axis=1)[own]
        which, start, width = which[again], start[again], width[again]
        until = until * 4
    return out


def _blocks(texts: pa.Array):
    """Lists of lower-cased texts as bytes, of bounded size and number."""
    some, size = [], 0
    for t in texts:
        some.append((t.as_py() or "").lower().encode())
        size += len(some[-1])
        if size >= _BLOCK_BYTES or len(some) >= _BLOCK_TEXTS:
            yield some
            some, size = [], 0
    if some:
        yield some


@F.arrow_udf(_SKETCH)
def sketch(texts: pa.Array) -> pa.Array:
    """128-bit digest of a text's bag of shingles, a hash per signature band and 4 bits per place; null without words."""
    high, low, bands, tags, empty = [], [], [], [], []
    for some in _blocks(texts):
        owner, shingle, count = shingle_bags(some)
        found = signatures(owner, shingle, count, len(some))
        entry = _mix(shingle.astype(np.uint64) * _ODD + count.astype(np.uint64))
        for out, values in ((high, entry), (low, _mix(entry ^ _ODD))):
            sums = np.zeros(len(some), np.uint64)
            np.add.at(sums, owner, values)
            out.append(sums.view(np.int64))
        lines = found.view(np.uint64).reshape(len(some), BANDS, BAND_PLACES)
        key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(some), 1))
        for j in range(BAND_PLACES):
            key = _mix(key * _ODD + lines[:, :, j])
        bands.append(key.view(np.int64))
        bits = (_mix(found.view(np.uint64)[:, :TAGGED]) & np.uint64(15)).reshape(len(some), -1, 16)
        tags.append((bits << np.arange(0, 64, 4, dtype=np.uint64)).sum(axis=2).view(np.int64))
        empty.append(np.isinf(found[:, 0]))
    n = sum(map(len, high))
    lists = [pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * k),
                                      pa.array(np.concatenate([np.zeros((0, k), np.int64), *x]).ravel()))
             for x, k in ((bands, BANDS), (tags, TAGGED // 16))]
    whole = [pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (high, low)]
    return pa.StructArray.from_arrays([*whole, *lists], ["high", "low", "bands", "tags"],
                                      mask=pa.array(np.concatenate([np.zeros(0, bool), *empty])))


@F.arrow_udf(T.BinaryType())
def bag(texts: pa.Array) -> pa.Array:
    """A text's shingles in ascending order (64 bits each), then their counts (32 bits each)."""
    out = []
    for some in _blocks(texts):
        owner, shingle, count = shingle_bags(some)
        ends = np.searchsorted(owner, np.arange(len(some) + 1))
        shingle, count = shingle.astype("<i8"), count.astype("<i4")
        out += [shingle[a:b].tobytes() + count[a:b].tobytes() for a, b in zip(ends, ends[1:])]
    return pa.array(out, pa.binary())


def weighted_jaccard(a: bytes, b: bytes) -> float:
    """Shared over total weight of two bags."""
    (x, n), (y, m) = ((np.frombuffer(v, "<i8", k), np.frombuffer(v, "<i4", k, 8 * k).astype(np.int64))
                      for v, k in ((a, len(a) // 12), (b, len(b) // 12)))
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = int(np.minimum(n[i], m[j]).sum())
    total = int(n.sum() + m.sum()) - shared
    return shared / total if total else 0.0


@F.arrow_udf(T.DoubleType())
def similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([weighted_jaccard(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.float64())


def shared_buckets(sketches: DataFrame) -> DataFrame:
    """(bucket, id, met) from rows (id, bands): members of the buckets with company, and how many they meet over all."""
    members = sketches.select("id", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = members.join(sizes, "bucket").checkpoint()
    return shared.select("bucket", "id").join(shared.groupBy("id").agg(F.sum("n").alias("met")), "id").checkpoint()


def compared(pairs: DataFrame, bags: DataFrame) -> DataFrame:
    """(a, b, near): the distinct pairs (a, b) and their similarity."""
    return (pairs.select("a", "b").distinct()
            .join(bags.select(F.col("id").alias("a"), F.col("bag").alias("x")), "a")
            .join(bags.select(F.col("id").alias("b"), F.col("bag").alias("y")), "b")
            .select("a", "b", similarity("x", "y").alias("near")).checkpoint())


def compared_with_leader(shared: DataFrame, candidates: DataFrame, bags: DataFrame) -> DataFrame:
    """(bucket, a, b, near): each member a of a bucket, its leader b and their similarity.

    The leader is the one of the bucket's candidates that meets most others.
    """
    leaders = candidates.groupBy("bucket").agg(F.max(F.struct("met", "id")).alias("leader"))
    pairs = shared.join(leaders, "bucket").select("bucket", F.col("id").alias("a"), F.col("leader.id").alias("b"))
    return (pairs.join(compared(pairs.where("a != b"), bags), ["a", "b"], "left")
            .select("bucket", "a", "b", F.coalesce("near", F.lit(1.0)).alias("near")).checkpoint())


def signatures_agree(x: np.ndarray, y: np.ndarray, min_similarity: float) -> np.ndarray:
    """Pairs of rows of two lists of tags that differ no more than those of similar texts do, by five standard errors."""
    bits = x[:, None, :] ^ y[None, :, :]
    bits |= bits >> np.uint64(1)
    bits |= bits >> np.uint64(2)
    differing = np.bitwise_count(bits & np.uint64(0x1111111111111111)).sum(axis=2, dtype=np.int64)
    share = (1 - min_similarity) * 15 / 16
    return differing <= TAGGED * share + 5 * (TAGGED * share * (1 - share)) ** 0.5


def late_links(first: DataFrame, groups: DataFrame, tags: DataFrame, bags: DataFrame, min_similarity: float) -> DataFrame:
    """(a, b): similar texts in different groups that met the same leader, one link at least for each two groups.

    ``first`` holds members a and leaders b. Around a leader's group, only its
    outsiders, members of other groups, are compared with everyone. Both are
    laid out in the cells of a grid, so a text moves once per row or column and
    never once per pair, and a group of any size is spread over many tasks.
    Small surroundings share a task.
    """
    around = (first.select("a", "b").join(groups.select(F.col("node").alias("a"), F.col("component").alias("own")), "a", "left")
              .join(groups.select(F.col("node").alias("b"), F.col("component").alias("home")), "b", "left")
              .select("a", F.coalesce("own", "a").alias("own"), F.coalesce("home", "b").alias("home")).distinct().checkpoint())
    outside = F.col("own") != F.col("home")
    sizes = (around.groupBy("home").agg(F.ceil(F.count_if(outside) / CELL_TEXTS).alias("rows"),
                                        F.ceil(F.count(F.lit(1)) / CELL_TEXTS).alias("columns")).where("rows > 0"))
    shared = max(1, -(-around.count() // CELL_TEXTS))
    around = around.join(sizes, "home")
    end = F.lit(1).cast("bigint")
    laid = (around.where(outside).withColumn("column", F.explode(F.sequence(end, "columns"))).withColumn("row", F.pmod(F.xxhash64("a"), "rows") + 1)
            .withColumn("seeks", F.lit(True))
            .unionByName(around.withColumn("column", F.pmod(F.xxhash64("a"), "columns") + 1)
                         .withColumn("row", F.explode(F.sequence(end, "rows"))).withColumn("seeks", F.lit(False))))
    single = (F.col("rows") == 1) & (F.col("columns") == 1)
    cell = F.when(single, F.pmod(F.xxhash64("home"), F.lit(shared))).otherwise(F.xxhash64("home", "row", "column"))
    laid = (laid.select(cell.alias("cell"), "home", "a", "own", "seeks").join(tags.select(F.col("id").alias("a"), "tags"), "a")
            .join(bags.select(F.col("id").alias("a"), "bag"), "a"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, some in rows.groupby("home"):
            x, y = some[some["seeks"]], some[~some["seeks"]]
            if not len(x) or not len(y):
                continue
            xt, yt = (np.stack(t["tags"].to_numpy()).view(np.uint64) for t in (x, y))
            (xa, xo, xb), (ya, yo, yb) = ((t["a"].tolist(), t["own"].to_numpy(), t["bag"].tolist()) for t in (x, y))
            joined = set()
            for k in range(0, len(x), 128):
                open_ = signatures_agree(xt[k:k + 128], yt, min_similarity) & (xo[k:k + 128, None] != yo)
                for i, j in zip(*(at.tolist() for at in np.nonzero(open_))):
                    i += k
                    both = (xo[i], yo[j])
                    if both not in joined and weighted_jaccard(xb[i], yb[j]) >= min_similarity:
                        joined |= {both, both[::-1]}
                        links.append((xa[i], ya[j]))
        return pd.DataFrame(links, columns=["a", "b"])

    kind = dict(groups.dtypes)["node"]
    return laid.groupBy("cell").applyInPandas(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, min_similarity: float = MIN_SIMILARITY, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(key, component_id, kept) per document: the smallest key of its group, and whether it is that one.

    Texts are compared lower-cased. A null, empty or wordless text is a group
    of its own. Rows that repeat a key count as one document with the bags of
    all its rows; other columns are ignored; an empty table gives an empty
    result.
    """
    prepare(docs.sparkSession)
    with shuffle_files_dropped(docs.sparkSession):
        texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where(F.col("text").isNotNull())
        sketched = texts.select("id", sketch("text").alias("s")).where("s is not null").select("id", "s.*").checkpoint()
        classes = sketched.groupBy("high", "low").agg(F.min("id").alias("first"), F.min("bands").alias("bands"),
                                                  F.min("tags").alias("tags"))
        shared = shared_buckets(classes.select(F.col("first").alias("id"), "bands"))
        bags = texts.join(shared, "id", "left_semi").select("id", bag("text").alias("bag")).checkpoint()
        similar = F.col("near") >= min_similarity
        first = compared_with_leader(shared, shared, bags)
        unlike = first.where(~similar).select("bucket", F.col("a").alias("id"))
        second = compared_with_leader(shared, shared.join(unlike, ["bucket", "id"], "left_semi"), bags)
        groups = connected_components(first.union(second).where(similar).select("a", "b"))
        mixed = first.join(second.select("bucket").distinct(), "bucket", "left_semi")
        tags = classes.select(F.col("first").alias("id"), "tags")
        late = late_links(mixed, groups, tags, bags, min_similarity)
        copies = (sketched.join(classes.select("high", "low", "first"), ["high", "low"])
                  .where(F.col("id") != F.col("first")).select(F.col("id").alias("a"), F.col("first").alias("b")))
        groups = connected_components(groups.toDF("a", "b").union(late).union(copies))
    component = F.coalesce("component", key)
    return (docs.select(F.col(key)).join(groups, F.col(key) == F.col("node"), "left")
            .select(key, component.alias("component_id"), (F.col(key) == component).alias("kept")))


def keep_first_of_group(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The documents without the near copies of one with a smaller key, with all their columns.

    Of rows that repeat a key, the one with the first text stays. Documents
    without a key all stay, as do null, empty and wordless texts.
    """
    keyed, row = docs.where(F.col(key).isNotNull()), "_row_of_key"
    copies = near_duplicates(keyed, min_similarity, key, text).where(~F.col("kept")).select(key)
    kept = (keyed.join(copies, key, "left_anti")
            .withColumn(row, F.row_number().over(Window.partitionBy(key).orderBy(text))).where(F.col(row) == 1))
    return kept.select(*(F.col(f"`{c}`") for c in docs.columns)).union(docs.where(F.col(key).isNull()))
