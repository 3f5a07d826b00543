"""Picking rows that differ from each other: farthest-first selection in few passes.

Taking the row farthest from all picks so far, again and again, leaves every
row within the smallest distance between two picks. Here each task does this
over its own rows, one batch after the other, and sends at most ``k`` of them;
the same step over these gives the picks. One more pass looks for rows that the
picks leave too far away. They join the pool and the picks are made anew, until
there are none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlab.session import shared_dir, ship_package

#: Rows per task.
TASK_ROWS = 1 << 18
#: A row may be this much farther from the picks than these are from each other.
SLACK = 1.25


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``x`` from the vector ``y``."""
    d = x - y
    return np.sqrt(np.einsum("ij,ij->i", d, d))


def farthest_first(rows: pd.DataFrame, k: int) -> tuple[pd.DataFrame, float]:
    """At most ``k`` of the rows (id, first, x), and the smallest distance between two of them.

    Starts with the row that has the smallest (first, id); rows that are
    equally far go by that order too.
    """
    rows = rows.sort_values(["first", "id"], ignore_index=True)
    if not len(rows):
        return rows, math.inf
    x = np.stack(rows["x"].to_numpy()).astype(np.float64)
    away, picked, gap = np.full(len(rows), math.inf), [], math.inf
    for _ in range(min(k, len(rows))):
        i = int(away.argmax())
        gap = min(gap, away[i])
        picked.append(i)
        away = np.minimum(away, distances(x, x[i]))
        away[picked] = -1
    return rows.iloc[picked], float(gap)


def _task_picks(k: int, near: np.ndarray | None, limit: float):
    """Farthest-first over a task's rows, batch by batch; with ``near``, only over rows farther than ``limit`` from all of it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            if near is not None and len(batch):
                x = np.stack(batch["x"].to_numpy()).astype(np.float64)
                away = np.full(len(x), math.inf)
                for y in near:
                    away = np.minimum(away, distances(x, y))
                batch = batch[away > limit]
            kept, _ = farthest_first(batch if kept is None else pd.concat([kept, batch]), k)
        if kept is not None and len(kept):
            yield kept
    return run


def spread_out(candidates: DataFrame, k: int, features: str = "x", first: str = "u", key: str = "id") -> list:
    """Keys of ``k`` candidates, or all if there are fewer, that lie far from each other.

    With d the smallest distance between two of them, every other candidate is
    within ``SLACK`` * d of one. The one with the largest ``first`` is always
    among them. Equal vectors are only picked together once all different ones
    are. Keys are unique; vectors are finite and of one length.
    """
    spark = candidates.sparkSession
    ship_package(spark)
    shared_dir(spark)
    rows = candidates.select(F.col(key).alias("id"), (-F.col(first)).alias("first"),
                             F.col(features).cast("array<double>").alias("x"))
    rows = rows.checkpoint()
    # The layout follows from the rows alone, so that a rerun picks the same ones.
    rows = rows.repartition(max(1, math.ceil(rows.count() / TASK_ROWS)), "id").sortWithinPartitions("id").checkpoint()

    def pool_of(near: np.ndarray | None = None, limit: float = 0.0) -> pd.DataFrame:
        own = rows.mapInPandas(_task_picks(k, near, limit), rows.schema)
        return own.repartition(1).sortWithinPartitions("id").mapInPandas(_task_picks(k, None, 0.0), rows.schema).toPandas()

    pool = pool_of()
    while True:
        picks, gap = farthest_first(pool, k)
        if len(picks) < k:
            return picks["id"].tolist()
        missed = pool_of(np.stack(picks["x"].to_numpy()), SLACK * gap)
        if not len(missed):
            return picks["id"].tolist()
        pool = pd.concat([pool, missed])
