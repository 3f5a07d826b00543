"""Splits that keep near copies of a text together.

Groups of near copies are drawn into splits whole. The sizes that come closest
to the wanted ones follow from how many groups there are of each size, a small
table, so they are worked out on the driver; the groups themselves never are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlab.functions.text import words
from claimlab.operators.components import connected_components
from claimlab.operators.duplicates import near_duplicate_pairs
from claimlab.operators.sampling import seeded_rank


def near_copy_groups(rows: DataFrame, min_jaccard: float = 0.8, key: str = "id") -> DataFrame:
    """``rows`` with ``group_id``: the smallest key among a text's near copies, direct or through others.

    Null texts have no copies, and texts without a word only equal ones.
    """
    near = near_duplicate_pairs(rows, key, min_jaccard).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    wordless = rows.where(F.size(words("text")) == 0).select(key, "text")
    equal = (wordless.join(wordless.groupBy("text").agg(F.min(key).alias("b")), "text")
             .select(F.col(key).alias("a"), "b").where("a != b"))
    groups = connected_components(near.union(equal)).select(F.col("node").alias(key), F.col("component").alias("_group"))
    return rows.join(groups, key, "left").withColumn("group_id", F.coalesce("_group", key)).drop("_group")


def groups_per_split(sizes: dict[int, int], targets: Sequence[int], seed: int = 42) -> dict[int, list[int]]:
    """How many groups of each size go to each split, given how many there are and how many rows each split wants.

    Every size is shared out in the wanted proportion, with the remainder
    drawn at random. Then single groups change split as long as that brings
    the splits' sizes closer to the wanted ones, so in the end no change does.
    """
    rng = np.random.default_rng(seed)
    bounds = np.cumsum(targets) / max(1, sum(targets))
    placed = {}
    for size, n in sorted(sizes.items()):
        ends = np.floor(bounds * n + rng.random()).astype(int).clip(0, n)
        ends[-1] = n
        placed[size] = np.diff(ends, prepend=0).tolist()
    over = [sum(size * n[k] for size, n in placed.items()) - t for k, t in enumerate(targets)]
    splits = range(len(targets))
    while True:
        gain, size, a, b = max((abs(over[a]) + abs(over[b]) - abs(over[a] - size) - abs(over[b] + size), -size, a, b)
                               for size, n in placed.items() for a in splits for b in splits if a != b and n[a]) \
            if placed else (0, 0, 0, 0)
        if gain <= 0:
            return placed
        placed[-size][a] -= 1
        placed[-size][b] += 1
        over[a] += size
        over[b] -= size


def assign_group_splits(rows: DataFrame, names: Sequence[str], targets: Sequence[int], seed: int = 42,
                        out: str = "split") -> DataFrame:
    """``rows`` (with ``group_id``) and their split; all rows of a group share one.

    Which groups of a size go where follows from the seeded digest of their id.
    """
    groups = rows.groupBy("group_id").agg(F.count(F.lit(1)).alias("_size")).checkpoint()
    sizes = {r["_size"]: r["n"] for r in groups.groupBy("_size").agg(F.count(F.lit(1)).alias("n")).collect()}
    ends = [(size, np.cumsum(n).tolist()) for size, n in groups_per_split(sizes, targets, seed).items()]
    spark = rows.sparkSession
    ends = F.broadcast(spark.createDataFrame(ends, "_size bigint, _ends array<bigint>"))
    ranked = seeded_rank(groups, "group_id", seed, "group-split", by=["_size"], rank_col="_rank").join(ends, "_size")
    split = F.coalesce(*(F.when(F.col("_rank") <= F.col("_ends")[k], F.lit(name)) for k, name in enumerate(names)))
    return rows.join(ranked.select("group_id", split.alias(out)), "group_id")
