"""Exact and near-duplicate claim texts.

Near duplicates use MinHash locality-sensitive hashing on 5-word shingles:

1. Words are split and hashed JVM-side; one vectorised pandas UDF per text
   combines each run of five word hashes into a shingle hash, keeps the
   sorted distinct set, and computes its MinHash signature.
2. Texts with the same shingle set (exact copies, or copies that differ only
   in case or separators) collapse into one class before any pairing, keyed
   by a 64-bit hash of the sorted set; the class is reported as a star of
   pairs from its smallest id to each other member (jaccard 1.0). A text
   copied many times therefore adds one row per copy, never a quadratic
   block, and the skewed join that attaches members to their class is split
   by adaptive execution.
3. Each class's representative contributes its ``bands * rows`` MinHash
   values; each band's hash becomes a bucket key. Up to here only these keys
   are shuffled. Shingle sets are fetched for representatives in company.
4. In each bucket, every representative is compared with two leaders, so that
   pairs grow with the members and not with their square: the smallest id, and
   among those unlike it the one that meets most others over all buckets.
   Pairs whose exact jaccard suffices are links, which join up to groups.
5. Members of a bucket that are still in different groups are compared with
   each other, unless their sizes or their similarities to the first leader
   rule a near copy out (one minus the jaccard is a metric). Groups found to
   belong together get one link, between their most similar members.

With 10 bands of 5 rows a pair at jaccard 0.9 shares a bucket with probability
0.9998 (0.98 at 0.8).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlab.functions.text import words
from claimlab.operators.components import connected_components
from claimlab.session import shared_dir, ship_package


def _hash_family(k: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and offsets of k multiply-shift hash functions on 64-bit keys."""
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 2**62, size=k, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    b = rng.integers(0, 2**62, size=k, dtype=np.int64).astype(np.uint64)
    return a, b


def _mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: spreads combined word hashes over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_minhash_udf(size: int = 5, k: int = 50, seed: int = 42):
    """A pandas UDF from per-word hashes to (sorted distinct shingle hashes, k MinHash values).

    A shingle's hash combines its word hashes by position, so equal shingles
    hash equally; a text of 1 to ``size - 1`` words has one shingle, a
    wordless text none (an empty set and a null signature). Each text is one
    vectorised NumPy pass, where interpreted per-shingle lambdas would cost a
    call per shingle and hash function.
    """
    a, b = _hash_family(k, seed)
    pos, _ = _hash_family(size, seed + 1)

    @F.pandas_udf("struct<set: array<bigint>, sig: array<bigint>>")
    def shingle_minhash(word_hashes: pd.Series) -> pd.DataFrame:
        sets, sigs = [], []
        with np.errstate(over="ignore"):
            for arr in word_hashes:
                w = np.asarray(arr, dtype=np.int64).view(np.uint64)
                n = len(w)
                if n == 0:
                    sets.append([])
                    sigs.append(None)
                    continue
                width = min(n, size)
                count = n - width + 1
                comb = np.zeros(count, dtype=np.uint64) + np.uint64(width)
                for j in range(width):
                    comb = comb + w[j:j + count] * pos[j]
                shingles = np.unique(_mix(comb))
                sets.append(shingles.view(np.int64))
                sigs.append(((a[:, None] * shingles[None, :] + b[:, None]) >> np.uint64(1))
                            .min(axis=1).astype(np.int64))
        return pd.DataFrame({"set": sets, "sig": sigs})

    return shingle_minhash


def duplicate_text_groups(claims: DataFrame, key: str = "id") -> DataFrame:
    """Texts held by two or more ids (byte for byte): smallest id, id count, text."""
    return (claims.where(F.col("text").isNotNull()).groupBy("text")
            .agg(F.min(key).alias("min_id"), F.count(F.lit(1)).alias("n_ids"))
            .where(F.col("n_ids") >= 2).select("min_id", "n_ids", "text"))


def shingle_sets(claims: DataFrame, key: str = "id", size: int = 5, bands: int = 10,
                 rows: int = 5) -> DataFrame:
    """(key, set, sig): sorted distinct shingle hashes and MinHash signature; wordless texts dropped."""
    ship_package(claims.sparkSession)
    sig = shingle_minhash_udf(size, bands * rows)
    hashed = claims.where(F.col("text").isNotNull()).select(
        key, F.transform(words("text"), lambda w: F.xxhash64(w)).alias("_wh"))
    sets = hashed.select(key, sig(F.col("_wh")).alias("_s")).select(key, "_s.set", "_s.sig")
    return sets.where(F.size("set") > 0)


def _sets_of(wanted: DataFrame, sets: DataFrame, key: str) -> DataFrame:
    """(rep, set) of the wanted classes (_sk, rep).

    Most texts share no bucket, so their sets are left where they are: the
    first join needs only the keys, by which the sets may be partitioned.
    """
    found = sets.select(F.col(key).alias("rep"), "_sk", "set").join(wanted.select("rep").distinct(), "rep", "left_semi")
    return found.join(wanted, ["rep", "_sk"], "left_semi").dropDuplicates(["_sk"]).select("rep", "set").checkpoint()


def _compared(pairs: DataFrame, reps: DataFrame) -> DataFrame:
    """(id_a, id_b, jaccard): the distinct pairs and the exact jaccard of their shingle sets."""
    sa = reps.select(F.col("rep").alias("id_a"), F.col("set").alias("sa"))
    sb = reps.select(F.col("rep").alias("id_b"), F.col("set").alias("sb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - inter
    return (pairs.select("id_a", "id_b").distinct().join(sa, "id_a").join(sb, "id_b")
            .select("id_a", "id_b", (inter.cast("double") / union).alias("jaccard")).checkpoint())


def _compared_with_leader(members: DataFrame, leaders: DataFrame, reps: DataFrame) -> DataFrame:
    """(bucket, rep, n, leader, id_a, id_b, jaccard): each member of the leaders' buckets against its leader."""
    met = (members.join(leaders, "bucket")
           .select("bucket", "rep", "n", "leader", F.least("rep", "leader").alias("id_a"),
                   F.greatest("rep", "leader").alias("id_b")))
    return (met.join(_compared(met.where("id_a != id_b"), reps), ["id_a", "id_b"], "left")
            .withColumn("jaccard", F.coalesce("jaccard", F.lit(1.0))).checkpoint())


def _open_pairs(first: DataFrame, groups: DataFrame, min_jaccard: float) -> DataFrame:
    """(id_a, id_b): members of a bucket in different groups that sizes and first leader allow to be near copies.

    One of them is always outside the leader's group, so the members of that
    group, however many, never meet each other here.
    """
    members = (first.join(groups.select(F.col("node").alias("rep"), F.col("component").alias("own")), "rep", "left")
               .join(groups.select(F.col("node").alias("leader"), F.col("component").alias("home")), "leader", "left")
               .select("bucket", "rep", "n", "jaccard", F.coalesce("own", "rep").alias("own"),
                       F.coalesce("home", "leader").alias("home")).checkpoint())
    x, y = members.where("own != home").alias("x"), members.alias("y")
    possible = ((F.abs(F.col("x.jaccard") - F.col("y.jaccard")) <= 1 - min_jaccard + 1e-9)
                & (F.least("x.n", "y.n") >= F.greatest("x.n", "y.n") * (min_jaccard - 1e-9)))
    return (x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.own") != F.col("y.own")) & possible)
            .select(F.least("x.rep", "y.rep").alias("id_a"), F.greatest("x.rep", "y.rep").alias("id_b")))


def _one_link_per_groups(links: DataFrame, groups: DataFrame) -> DataFrame:
    """The most similar of the links between the same two groups."""
    for side in ("a", "b"):
        links = (links.join(groups.select(F.col("node").alias(f"id_{side}"), F.col("component").alias(f"_{side}")),
                            f"id_{side}", "left")
                 .withColumn(f"_{side}", F.coalesce(f"_{side}", f"id_{side}")))
    return (links.groupBy(F.least("_a", "_b"), F.greatest("_a", "_b"))
            .agg(F.max(F.struct("jaccard", "id_a", "id_b")).alias("best"))
            .select("best.id_a", "best.id_b", "best.jaccard"))


def near_duplicate_pairs(claims: DataFrame, key: str = "id", min_jaccard: float = 0.7,
                         bands: int = 10, rows: int = 5, size: int = 5,
                         sets: DataFrame | None = None) -> DataFrame:
    """Links (id_a < id_b, jaccard) from a text to near copies, at least ``min_jaccard`` alike.

    A near copy is linked to leaders of the buckets it is in, not to every
    other copy; near copies that share a bucket are always connected by links.

    ``sets`` may pass in a persisted :func:`shingle_sets` result, which the
    star and the candidate branches both read. Intermediate results are
    written to the shared checkpoint folder.
    """
    if sets is None:
        sets = shingle_sets(claims, key, size, bands, rows)
    shared_dir(sets.sparkSession)
    band_keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                            lambda b: F.xxhash64(b, F.slice(F.col("sig"), b * rows + 1, rows)))
    sets = sets.withColumn("_sk", F.xxhash64("set"))
    keyed = sets.select("_sk", F.col(key).alias("member"), F.size("set").alias("n"), band_keys.alias("bands")).checkpoint()
    # One class per shingle set; min() combines map-side, so a text copied by a
    # third of the corpus is still one small partial aggregate per task.
    classes = keyed.groupBy("_sk").agg(F.min("member").alias("rep"), F.first("n").alias("n"),
                                       F.first("bands").alias("bands")).checkpoint()
    star = (keyed.select("_sk", "member").join(classes.select("_sk", "rep"), "_sk")
            .where(F.col("member") != F.col("rep"))
            .select(F.col("rep").alias("id_a"), F.col("member").alias("id_b"),
                    F.lit(1.0).alias("jaccard")))
    buckets = classes.select("_sk", "rep", "n", F.explode("bands").alias("bucket"))
    company = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("met"), F.min("rep").alias("leader")).where("met > 1")
    members = buckets.join(company, "bucket").checkpoint()
    reps = _sets_of(members.select("_sk", "rep").distinct(), sets, key)
    leaders, members = members.select("bucket", "leader").distinct(), members.drop("_sk", "leader")
    near = F.col("jaccard") >= min_jaccard
    first = _compared_with_leader(members, leaders, reps)
    most_met = (first.where(~near).select("bucket", "rep")
                .join(members.groupBy("rep").agg(F.sum("met").alias("met")), "rep")
                .groupBy("bucket").agg(F.max(F.struct("met", "rep")).alias("_l")).select("bucket", F.col("_l.rep").alias("leader")))
    second = _compared_with_leader(members, most_met, reps)
    links = (first.unionByName(second).where(near & (F.col("id_a") != F.col("id_b")))
             .select("id_a", "id_b", "jaccard").distinct())
    groups = connected_components(links.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))
    mixed = first.join(second.select("bucket").distinct(), "bucket", "left_semi")
    late = _compared(_open_pairs(mixed, groups, min_jaccard), reps).where(near)
    return star.unionByName(links).unionByName(_one_link_per_groups(late, groups))


def split_text_leakage(ws: DataFrame, train_split: str = "train_silver",
                       others: tuple[str, ...] = ("eval_silver", "pool_unlabeled")) -> DataFrame:
    """Per held-out split: rows, and rows whose text equals some training text exactly."""
    train_texts = ws.where((F.col("split") == train_split) & F.col("text").isNotNull()) \
                    .select("text").distinct().withColumn("_leak", F.lit(1))
    held = ws.where(F.col("split").isin(*others)).select("split", "text")
    j = held.join(train_texts, "text", "left")
    spark = ws.sparkSession
    all_splits = spark.createDataFrame([(s,) for s in others], "split string")
    counts = j.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"), F.count("_leak").alias("n_leaked"))
    return (all_splits.join(counts, "split", "left")
            .select("split", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    F.coalesce("n_leaked", F.lit(0)).cast("bigint").alias("n_leaked")))
