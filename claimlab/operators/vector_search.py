"""Nearest vectors by cosine, through an inverted file of cells.

Centres learned from a bounded sample cut the space into cells, and every
vector is stored with its cell. A query compares itself only with the cells
whose centres are most like it. How many that takes is measured: a sample of
queries is also searched exactly, and the number of cells is doubled until the
wanted share of true neighbours is found. Vectors are never shuffled; each task
keeps its best matches per query, and only these are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlab.session import new_run_dir, ship_package

#: Vectors that the centres are learned from, and the most centres.
SAMPLE_ROWS, MOST_CELLS = 20_000, 1024
#: Queries compared at a time, and those of them that are also searched exactly.
BLOCK_QUERIES, TRIAL_QUERIES = 2048, 256


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of length 1; they must be finite and not all zeros."""
    x = np.vstack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def learn_centres(sample: np.ndarray, cells: int, rounds: int = 10, seed: int = 42) -> np.ndarray:
    """Centres of length 1 by spherical k-means; a cell left empty keeps its centre."""
    centres = sample[np.random.default_rng(seed).permutation(len(sample))[:cells]].copy()
    for _ in range(rounds):
        own = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        size = np.linalg.norm(sums, axis=1)
        centres[size > 0] = sums[size > 0] / size[size > 0, None]
    return centres


def _best(ids: np.ndarray, queries: np.ndarray, probed: np.ndarray, k: int):
    """Per task: the k most similar stored vectors of each query among the cells it probes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.full((len(ids), k), -np.inf)
        found = np.zeros((len(ids), k), np.int64)
        for rows in batches:
            for cell, at in rows.groupby("cell").indices.items():
                who = np.flatnonzero(probed[:, cell])
                for i in range(0, len(at) if len(who) else 0, 1024):
                    some = rows.iloc[at[i:i + 1024]]
                    both = np.hstack([best[who], queries[who] @ unit_rows(some["x"]).T])
                    names = np.hstack([found[who], np.broadcast_to(some["id"].to_numpy(), (len(who), len(some)))])
                    top = np.argpartition(-both, k - 1, axis=1)[:, :k]
                    best[who], found[who] = np.take_along_axis(both, top, 1), np.take_along_axis(names, top, 1)
        q, place = np.nonzero(best > -np.inf)
        yield pd.DataFrame({"doc_id": ids[q], "neighbour_id": found[q, place], "similarity": best[q, place]})

    return run


def _search(index: DataFrame, ids: np.ndarray, queries: np.ndarray, probed: np.ndarray, k: int) -> DataFrame:
    rows = index.where(F.col("cell").isin(np.flatnonzero(probed.any(axis=0)).tolist()))
    found = rows.mapInPandas(_best(ids, queries, probed, k), "doc_id bigint, neighbour_id bigint, similarity double")
    order = Window.partitionBy("doc_id").orderBy(F.desc("similarity"), "neighbour_id")
    return found.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= k).drop("_place")


def _probed(queries: np.ndarray, centres: np.ndarray, sizes: np.ndarray, cells: int, k: int) -> np.ndarray:
    """Which cells each query compares: its ``cells`` nearest, and more while these hold fewer than k vectors."""
    order = np.argsort(-(queries @ centres.T), axis=1)
    before = np.cumsum(sizes[order], axis=1) - sizes[order]
    chosen = (np.arange(len(centres)) < cells) | (before < k)
    out = np.zeros(chosen.shape, bool)
    np.put_along_axis(out, order, chosen, axis=1)
    return out


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int = 10, min_recall: float = 0.98) -> tuple[DataFrame, float]:
    """((doc_id, neighbour_id, similarity), measured recall): the k candidates most similar to each query.

    Both tables hold one row (id, x) per id, with vectors of one length that
    are finite and not all zeros. Every query gets k rows, or all candidates
    if there are fewer.
    """
    spark = candidates.sparkSession
    ship_package(spark)
    folder = new_run_dir(spark, "vector-index")
    stored, asked, out = f"{folder}/cells", f"{folder}/queries", f"{folder}/neighbours"
    sample = candidates.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("x").toPandas()
    schema = "doc_id bigint, neighbour_id bigint, similarity double"
    if sample.empty:
        return spark.createDataFrame([], schema), 1.0
    sample = unit_rows(sample["x"])
    centres = learn_centres(sample, min(MOST_CELLS, max(1, int(len(sample) ** 0.5))))

    @F.pandas_udf("int")
    def cell(x: pd.Series) -> pd.Series:
        return pd.Series((unit_rows(x) @ centres.T).argmax(axis=1), dtype="int32")

    # Sorted by cell, a file's row groups tell which cells they hold, and a search skips the others.
    candidates.select("id", "x", cell("x").alias("cell")).sortWithinPartitions("cell").write.parquet(stored)
    index = spark.read.parquet(stored)
    sizes = np.zeros(len(centres), np.int64)
    for c, n in index.groupBy("cell").count().collect():
        sizes[c] = n
    blocks = -(-queries.count() // BLOCK_QUERIES)
    block = F.pmod(F.xxhash64("id"), F.lit(max(1, blocks))).alias("block")
    queries.select("id", "x", block).write.parquet(asked)
    cells, recall = max(1, len(centres) // 16), 1.0
    for b in range(blocks):
        rows = spark.read.parquet(asked).where(F.col("block") == b).toPandas()
        if rows.empty:
            continue
        ids, x = rows["id"].to_numpy(), unit_rows(rows["x"])
        if b == 0:
            some = ids[:TRIAL_QUERIES], x[:TRIAL_QUERIES]
            exact = _search(index, *some, np.ones((len(some[0]), len(centres)), bool), k).toPandas()
            last = exact.groupby("doc_id")["similarity"].min()
            while True:
                found = _search(index, *some, _probed(some[1], centres, sizes, cells, k), k).toPandas()
                recall = float((found["similarity"] >= found["doc_id"].map(last) - 1e-9).mean()) if len(found) else 1.0
                if recall >= min_recall or cells >= len(centres):
                    break
                cells *= 2
        _search(index, ids, x, _probed(x, centres, sizes, cells, k), k).write.mode("append").parquet(out)
    return (spark.read.schema(schema).parquet(out) if blocks else spark.createDataFrame([], schema)), recall
