"""Exact, seeded, repeatable sampling and splitting.

``sample``, ``sampleBy`` and ``randomSplit`` give approximate sizes that change
with partitioning, so every operator here ranks rows by a seeded digest of
their key instead (see :func:`claimlab.functions.keys.seeded_digest`).

A plain ``row_number()`` over the whole table would pull every row into one
task. :func:`seeded_rank` avoids that: it buckets rows by the digest's leading
hex digits, counts rows per bucket (a tiny table), turns the counts into
offsets with a running sum, broadcasts them, and numbers rows within each
bucket only. The rank is ``offset + row_number()``, identical to a global
row number ordered by ``(digest, key)``. When only the first ``n`` rows are
wanted, buckets that start past ``n`` are dropped before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlab.functions.keys import seeded_digest
from claimlab.functions.labels import LABEL_COL

SPLIT_NAMES = ("train_silver", "eval_silver", "pool_unlabeled")
#: Order of the splits in the written working set: train, then pool, then eval.
OUTPUT_SPLIT_ORDER = ("train_silver", "pool_unlabeled", "eval_silver")

_H, _B, _N, _OFF, _TOT = "_rk_digest", "_rk_bucket", "_rk_n", "_rk_offset", "_rk_total"


def _with_bucket(df: DataFrame, key: str, seed: int, salt: str, digits: int) -> DataFrame:
    h = seeded_digest(key, seed, salt)
    return (df.withColumn(_H, h)
              .withColumn(_B, F.conv(F.substring(F.col(_H), 1, digits), 16, 10).cast("int")))


def bucket_counts(df: DataFrame, key: str, seed: int, salt: str,
                  by: Sequence[str] = (), digits: int = 4) -> DataFrame:
    """Rows per (group, digest bucket): at most ``len(groups) * 16**digits`` rows."""
    x = _with_bucket(df, key, seed, salt, digits)
    return x.groupBy(*by, _B).agg(F.count(F.lit(1)).alias(_N))


def seeded_rank(df: DataFrame, key: str, seed: int, salt: str, by: Sequence[str] = (),
                limit=None, rank_col: str = "rank", total_col: str | None = None,
                digits: int = 4, counts: DataFrame | None = None) -> DataFrame:
    """Number rows 1..N (per group of ``by``) in seeded digest order, then by key.

    ``by`` must be a low-cardinality grouping (a class label): the broadcast
    offset table holds at most ``groups * 16**digits`` small rows (about 2 MB
    for two classes and four digits), whatever the input size.
    ``limit`` keeps only ranks ``<= limit``; it may be an int or a function of
    the group's total row count (a Column), so exact fractions need no extra
    pass. ``total_col`` names an output column carrying the group's total.
    """
    x = _with_bucket(df, key, seed, salt, digits)
    if counts is None:
        counts = x.groupBy(*by, _B).agg(F.count(F.lit(1)).alias(_N))
    grp = Window.partitionBy(*by)
    running = grp.orderBy(_B).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = (counts
               .withColumn(_OFF, F.sum(_N).over(running) - F.col(_N))
               .withColumn(_TOT, F.sum(_N).over(grp)))
    cut = None
    if limit is not None:
        cut = limit(F.col(_TOT)) if callable(limit) else F.lit(limit)
        offsets = offsets.where(F.col(_OFF) < cut)
    offsets = offsets.select(*by, _B, _OFF, _TOT)
    ranked = (x.join(F.broadcast(offsets), [*by, _B])
               .withColumn(rank_col, F.col(_OFF) + F.row_number().over(
                   Window.partitionBy(*by, _B).orderBy(_H, key))))
    if cut is not None:
        cut = limit(F.col(_TOT)) if callable(limit) else F.lit(limit)
        ranked = ranked.where(F.col(rank_col) <= cut)
    if total_col:
        ranked = ranked.withColumnRenamed(_TOT, total_col)
    return ranked.drop(_H, _B, _OFF, _TOT)


def class_sizes(df: DataFrame, label: str = LABEL_COL) -> dict:
    """Rows per class, as a small dict on the driver (one row per class)."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


#: Rows per class that a balanced sample takes where both classes have as many.
MOST_PER_CLASS = 25000


def balanced_sample(df: DataFrame, label: str = LABEL_COL, key: str = "id",
                    n_per_class: int | None = None, seed: int = 42,
                    classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Exactly ``n_per_class`` rows of each class, without replacement.

    Without a given n, it is ``MOST_PER_CLASS`` or the smallest class's size if
    that is less. A given n is never lowered.

    Within each class rows are ordered by the digest of ``'<seed>:sample:<key>'``,
    then by key, and the first n are kept. Raises ValueError, before any
    output exists, when a class is empty or has fewer than n rows. ``df`` must
    hold one row per key. The class sizes come from the same small bucket-count table
    that places the ranks, so the input is counted once.
    """
    counts = bucket_counts(df, key, seed, "sample", by=[label]).cache()
    sizes = {r[0]: r[1] for r in counts.groupBy(label).agg(F.sum(_N)).collect()}
    if n_per_class is None:
        n_per_class = max(1, min(MOST_PER_CLASS, *(int(sizes.get(c, 0)) for c in classes)))
    short = {c: int(sizes.get(c, 0)) for c in classes if sizes.get(c, 0) < max(1, n_per_class)}
    if short:
        counts.unpersist()
        raise ValueError(f"classes with fewer than {n_per_class} rows: {short}")
    out = seeded_rank(df.where(F.col(label).isin(*classes)), key, seed, "sample", by=[label],
                      limit=n_per_class, rank_col="_sample_rank", counts=counts)
    return out.drop("_sample_rank")


def shuffle_rows(df: DataFrame, key: str = "id", seed: int = 42, out: str = "row_idx") -> DataFrame:
    """Seeded random order numbered 0..N-1 (digest of ``'<seed>:shuffle:<key>'``, then key)."""
    r = seeded_rank(df, key, seed, "shuffle", rank_col=out)
    return r.withColumn(out, (F.col(out) - 1).cast("bigint"))


def round_half_even(x):
    """Round a Column to the nearest integer, halves to even."""
    return F.bround(x, 0).cast("bigint")


def sample_fraction(df: DataFrame, frac: float = 0.70, key: str = "id", seed: int = 42) -> DataFrame:
    """Exactly ``round_half_even(frac * N)`` rows, seeded (salt ``fraction``)."""
    r = seeded_rank(df, key, seed, "fraction", rank_col="_frac_rank",
                    limit=lambda total: round_half_even(F.lit(float(frac)) * total))
    return r.drop("_frac_rank")


def split_sizes(n: int, train: float = 0.70, eval_of_rest: float = 0.50) -> tuple[int, int, int]:
    """(train, eval, pool) sizes for n rows, rounding halves to even."""
    t = round(train * n)
    e = round(eval_of_rest * (n - t))
    return t, e, n - t - e


def assign_splits(df: DataFrame, key: str = "id", train: float = 0.70,
                  eval_of_rest: float = 0.50, seed: int = 42, out: str = "split",
                  rank_col: str | None = None) -> DataFrame:
    """Tag every row 'train_silver', 'eval_silver' or 'pool_unlabeled' with exact sizes.

    Rows are ordered by the digest of ``'<seed>:split:<key>'``, then key; the
    first ``T = round_half_even(train*N)`` are train, the next
    ``round_half_even(eval_of_rest*(N-T))`` eval, the rest pool. Splits are
    not stratified. ``rank_col`` keeps the 1-based position in that order.
    """
    rc = rank_col or "_split_rank"
    r = seeded_rank(df, key, seed, "split", rank_col=rc, total_col="_split_total")
    n = F.col("_split_total")
    t = round_half_even(F.lit(float(train)) * n)
    e = round_half_even(F.lit(float(eval_of_rest)) * (n - t))
    r = r.withColumn(out, F.when(F.col(rc) <= t, SPLIT_NAMES[0])
                           .when(F.col(rc) <= t + e, SPLIT_NAMES[1])
                           .otherwise(SPLIT_NAMES[2]))
    r = r.drop("_split_total")
    return r if rank_col else r.drop(rc)


def exclude_rows(df: DataFrame, taken: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``df`` whose key is not in ``taken``: identity, not content, decides."""
    return df.join(taken.select(key).distinct(), key, "left_anti")


def select_subset(df: DataFrame, col: str, value) -> DataFrame:
    """Rows where ``col`` equals ``value`` (one class, or one split)."""
    return df.where(F.col(col) == F.lit(value))


def concat_parts(parts: dict[str, DataFrame] | Sequence[DataFrame], tag_col: str | None = None) -> DataFrame:
    """Stack tables by column name, keeping duplicates; optionally tag each part.

    ``parts`` may be a mapping of part name to DataFrame (tagged with the name
    when ``tag_col`` is given) or a plain sequence.
    """
    items = list(parts.items()) if isinstance(parts, dict) else [(None, p) for p in parts]
    if not items:
        raise ValueError("concat_parts needs at least one part")
    frames = []
    for name, frame in items:
        if tag_col is not None:
            frame = frame.withColumn(tag_col, F.lit(name))
        frames.append(frame)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
