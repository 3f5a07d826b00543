"""Near-duplicate embeddings by binary codes with error bounds.

Each unit vector is turned by a random rotation and encoded once: one sign per
dimension, the turned components in a byte each, and correction factors that
say how well the signs point along the vector and how far an estimate can be
off. The signs of one vector and the bytes of another give an unbiased
estimate of their cosine with a confidence interval. Codes are stored, and
only these are sent out to be compared; the vectors themselves follow only for
pairs whose interval reaches the threshold, and decide in double precision.

Vectors are compared within their label, in blocks of bounded size, so that a
label of any size is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlab.llm.components import connected_components
from claimlab.llm.runtime import prepare
from claimlab.session import new_run_dir

MIN_COSINE = 0.93
BLOCK_ROWS = 2048
#: Width of the confidence interval in standard errors; a pair is missed with a chance below 1e-9.
ERRORS = 6.0
CODE = "bits binary, bytes binary, step double, fit double, slack double"
CODE_FIELDS = ["bits", "bytes", "step", "fit", "slack"]


@lru_cache(maxsize=4)
def rotation(dim: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def encode(vectors: pd.Series) -> pd.DataFrame:
    """The code of each vector.

    ``bits`` holds the signs of the turned vector and ``bytes`` its components
    in multiples of ``step``. ``fit`` is the cosine between the vector and its
    signs, ``slack`` the most that rounding to bytes can change a product with
    any signs.
    """
    out = pd.DataFrame(index=vectors.index, columns=CODE_FIELDS, dtype=object)
    for dim, part in vectors.groupby(vectors.map(len)):
        turned = unit_rows(part) @ rotation(dim)
        step = np.abs(turned).max(axis=1) / 127
        rounded = np.rint(turned / step[:, None]).astype(np.int8)
        fit = np.abs(turned).sum(axis=1) / np.sqrt(dim)
        slack = np.abs(turned - rounded * step[:, None]).sum(axis=1) / np.sqrt(dim)
        out.loc[part.index] = pd.DataFrame({
            "bits": [row.tobytes() for row in np.packbits(turned >= 0, axis=1)],
            "bytes": [row.tobytes() for row in rounded], "step": step, "fit": fit, "slack": slack}, part.index, dtype=object)
    return out.astype({"step": float, "fit": float, "slack": float})


def open_pairs(a: pd.DataFrame, b: pd.DataFrame, min_cosine: float, strip: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (i, j) of the pairs of codes whose interval reaches ``min_cosine``, strip by strip."""
    if not len(a) or not len(b):
        return
    turned = np.frombuffer(b"".join(b["bytes"]), np.int8).reshape(len(b), -1).astype(np.float32).T
    dim = len(turned)
    bits = np.frombuffer(b"".join(a["bits"]), np.uint8).reshape(len(a), -1)
    fit, step, slack = a["fit"].to_numpy(), b["step"].to_numpy(), b["slack"].to_numpy()
    # Where the true cosine is c, the estimate's standard error is this times sqrt(1 - c^2).
    error = np.sqrt((1 - fit ** 2).clip(0) / max(1, dim - 1)) / fit
    lowest = fit * (min_cosine - ERRORS * error * np.sqrt(1 - min_cosine ** 2) - 1e-6)
    for k in range(0, len(a), strip):
        signs = np.unpackbits(bits[k:k + strip], axis=1, count=dim).astype(np.float32) * 2 - 1
        product = (signs @ turned) * (step / np.sqrt(dim))
        i, j = np.nonzero(product + slack >= lowest[k:k + strip, None])
        yield k + i, j


def close_pairs(a: pd.DataFrame, b: pd.DataFrame, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The open pairs of two tables of codes and vectors ``x`` whose cosine is at least ``min_cosine``."""
    if not len(a) or not len(b):
        return
    x, y = unit_rows(a["x"]), unit_rows(b["x"])
    for i, j in open_pairs(a, b, min_cosine):
        exact = np.concatenate([np.einsum("ij,ij->i", x[i[m:m + 65536]], y[j[m:m + 65536]])
                                for m in range(0, len(i), 65536)] or [np.zeros(0)])
        near = exact >= min_cosine
        yield i[near], j[near]


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node of its component) that connect what the links (a, b) connect."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[u], root[v])
        new = root.copy()
        np.minimum.at(new, root[u], low)
        np.minimum.at(new, root[v], low)
        new = new[new]
        if (new == root).all():
            return nodes[root != np.arange(len(nodes))], nodes[root[root != np.arange(len(nodes))]]
        root = new


def _sides(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, bool]:
    """(rows of the lower block, rows of the higher one, whether both are the same block)."""
    low, high = rows["low"].iloc[0], rows["high"].iloc[0]
    own = rows["own"].to_numpy()
    return np.flatnonzero(own == low), np.flatnonzero(own == high), low == high


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, block_rows: int = BLOCK_ROWS, key: str = "vec_id",
                 vector: str = "embedding", group: str = "label") -> DataFrame:
    """(key, n_links, component_id, kept) per row of ``vectors``.

    Two rows are linked if they have the same non-null ``group`` and a cosine
    of at least ``min_cosine``; ``component_id`` is the smallest key reachable.
    A vector that is null, all zero, or holds null or non-finite components has
    no links, nor has one of another length than its partner's. Other columns
    are ignored. Repeated keys count as one node with the links of all its rows.
    A row without a key links with nothing, has no component and is kept. An
    empty table gives an empty result.
    """
    spark = vectors.sparkSession
    prepare(spark)
    usable = (vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("x"),
                             F.col(group).alias("g"), F.size(vector).alias("d"))
              .where(F.col("id").isNotNull() & F.col("g").isNotNull() & F.exists("x", lambda v: v != 0)
                     & F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))))
    stored = new_run_dir(spark, "vector-codes")
    (usable.withColumn("code", F.pandas_udf(encode, CODE)("x")).select("id", "x", "g", "d", "code.*")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(stored))
    coded = spark.read.parquet(stored)
    blocks = coded.groupBy("g", "d").agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("n"))
    block = ["g", "d", "low", "high"]
    placed = (coded.drop("x").join(blocks, ["g", "d"]).withColumn("own", F.pmod(F.xxhash64("id"), F.col("n")))
              .select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)).alias("other"))
              .select("row", "id", *CODE_FIELDS, "g", "d", "own", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high")))

    def undecided(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row")
        first, second, one = _sides(rows)
        ids, hit = rows["id"].to_numpy(), np.zeros(len(rows), bool)
        for i, j in open_pairs(rows.iloc[first], rows.iloc[second], min_cosine):
            i, j = first[i], second[j]
            other = (ids[i] != ids[j]) & ((i < j) | (not one))
            hit[i[other]] = hit[j[other]] = True
        return rows.loc[hit, ["row", "g", "d", "own", "low", "high"]]

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row")
        first, second, one = _sides(rows)
        ids, count = rows["id"].to_numpy(), np.zeros(len(rows), np.int64)
        tree = (np.zeros(0, ids.dtype),) * 2
        for i, j in close_pairs(rows.iloc[first], rows.iloc[second], min_cosine):
            i, j = first[i], second[j]
            other = (ids[i] != ids[j]) & ((i < j) | (not one))
            i, j = i[other], j[other]
            count += np.bincount(i, minlength=len(rows)) + np.bincount(j, minlength=len(rows))
            tree = _forest(np.concatenate([tree[0], ids[i]]), np.concatenate([tree[1], ids[j]]))
        linked = count > 0
        root = dict(zip(*(t.tolist() for t in tree)))
        return pd.DataFrame({"id": ids[linked], "n": count[linked], "root": [root.get(i, i) for i in ids[linked].tolist()]})

    types = dict(coded.dtypes)
    open_rows = placed.groupBy(*block).applyInPandas(
        undecided, f"row bigint, g {types['g']}, d int, own bigint, low bigint, high bigint")
    found = (open_rows.join(coded.drop("g", "d"), "row").groupBy(*block)
             .applyInPandas(link, f"id {types['id']}, n bigint, root {types['id']}").checkpoint())
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    reached = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    component = F.coalesce("component", "_key")
    return (vectors.select(F.col(key).alias("_key")).join(counts, F.col("_key") == F.col("id"), "left")
            .join(reached, F.col("_key") == F.col("node"), "left")
            .select(F.col("_key").alias(key), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("_key") == component, F.lit(True)).alias("kept")))
