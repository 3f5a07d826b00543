"""Many baselines fitted together: one per held-out fold, and per strength of regularisation.

All fits share their passes over the rows. In a pass each task adds up loss,
gradient and Hessian of every fit that is still moving, each without the rows
of its held-out fold, and the driver solves the small Newton systems. So the
number of passes is that of the slowest fit, not the sum over all of them.
The rows are a labelled working set, whose size its sampling bounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlab.functions.labels import LABEL_COL
from claimlab.operators.classifier import LinearModel
from claimlab.operators.sampling import seeded_rank
from claimlab.session import shared_dir, ship_package

FOLDS = 5
#: Halvings of a Newton step before a fit counts as failed, and passes over the rows in all.
HALVINGS, PASSES = 20, 200


def with_folds(rows: DataFrame, folds: int = FOLDS, key: str = "id", seed: int = 42) -> DataFrame:
    """``rows`` with an integer column ``fold`` from 0: equal sizes, the same for the same keys and seed."""
    numbered = seeded_rank(rows, key, seed, "fold", rank_col="_place")
    return numbered.withColumn("fold", ((F.col("_place") - 1) % folds).cast("int")).drop("_place")


def _sums(thetas: dict[int, np.ndarray], fits: Sequence[tuple[int, float]]):
    """Per task and fit: loss, gradient and Hessian of the data term, one after another in a list."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for rows in batches:
            if rows.empty:
                continue
            x = np.vstack(rows["x"].to_numpy()).astype(np.float64)
            x = np.hstack([x, np.ones((len(x), 1))])
            y, fold = rows["y"].to_numpy(np.float64), rows["fold"].to_numpy()
            for i, theta in thetas.items():
                held, strength = fits[i]
                weight = strength * (fold != held)
                margin = x @ theta
                p = 0.5 * (1.0 + np.tanh(0.5 * margin))
                loss = weight @ np.logaddexp(0.0, np.where(y > 0, -margin, margin))
                hessian = (x * (weight * p * (1.0 - p))[:, None]).T @ x
                total[i] = total.get(i, 0.0) + np.concatenate([[loss], x.T @ (weight * (p - y)), hessian.ravel()])
        yield pd.DataFrame({"fit": [*total], "sums": [s.tolist() for s in total.values()]})

    return run


def fit_each(rows: DataFrame, fits: Sequence[tuple[int, float]], features: str = "x", label: str = LABEL_COL) -> list[LinearModel]:
    """The optimum of each (held-out fold, C) in ``fits``, on the rows of all other folds.

    ``rows`` has a column ``fold``, as from :func:`with_folds`. Raises
    ValueError when the rows of any fit hold one class only.
    """
    spark = rows.sparkSession
    ship_package(spark)
    data = rows.select(F.col(features).cast("array<double>").alias("x"), F.col(label).cast("double").alias("y"), "fold")
    sizes = data.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("green"), F.max(F.size("x")).alias("d")).collect()
    for held in {held for held, _ in fits}:
        n, green = (sum(r[c] for r in sizes if r["fold"] != held) for c in ("n", "green"))
        if not 0 < green < n:
            raise ValueError(f"the rows outside fold {held} hold one class only; logistic regression needs two")
    d = max(r["d"] for r in sizes)
    penalty = np.append(np.ones(d), 0.0)
    parts = max(1, min(spark.sparkContext.defaultParallelism, math.ceil(sum(r["n"] for r in sizes) / 4096)))
    data = data.repartition(parts).cache()
    theta = [np.zeros(d + 1) for _ in fits]
    step = [np.zeros(d + 1) for _ in fits]
    lowest, share, moving = [math.inf] * len(fits), [1.0] * len(fits), set(range(len(fits)))
    try:
        for _ in range(PASSES):
            tried = {i: theta[i] - share[i] * step[i] for i in moving}
            found: dict[int, np.ndarray] = {}
            for r in data.mapInPandas(_sums(tried, fits), "fit int, sums array<double>").toLocalIterator():
                found[r["fit"]] = found.get(r["fit"], 0.0) + np.array(r["sums"])
            for i, at in tried.items():
                value = found[i][0] + 0.5 * float(penalty @ (at * at))
                if value > lowest[i] + 1e-12 * max(1.0, abs(lowest[i])):
                    share[i] /= 2
                    if share[i] < 0.5 ** HALVINGS:
                        raise RuntimeError(f"fit {fits[i]} did not converge: no step lowers its objective")
                    continue
                moved = np.abs(at - theta[i]).max()
                if lowest[i] < math.inf and moved <= 1e-9 * max(1.0, np.abs(at).max()):
                    moving.discard(i)
                theta[i], lowest[i], share[i] = at, value, 1.0
                hessian = found[i][d + 2:].reshape(d + 1, d + 1) + np.diag(penalty)
                step[i] = np.linalg.solve(hessian, found[i][1:d + 2] + penalty * at)
            if not moving:
                return [LinearModel(tuple(t[:d].tolist()), float(t[d])) for t in theta]
        raise RuntimeError(f"{len(moving)} fits did not converge in {PASSES} passes")
    finally:
        data.unpersist()


def held_out_probability(models: dict[int, LinearModel], features: str = "x") -> Column:
    """P(green) by the model of a row's own ``fold``, which never saw the row."""
    return F.coalesce(*(F.when(F.col("fold") == fold, model.probability(features)) for fold, model in models.items()))


def suspect_labels(rows: DataFrame, features: str = "x", label: str = LABEL_COL, folds: int = FOLDS, seed: int = 42) -> DataFrame:
    """The rows whose label is probably wrong, with ``p_green`` by a model that did not see them.

    A row is suspect if the other class is likelier and at least as likely as
    it is on average for the rows that carry its label.
    """
    shared_dir(rows.sparkSession)
    rows = with_folds(rows, folds, seed=seed).checkpoint()
    models = dict(enumerate(fit_each(rows, [(k, 1.0) for k in range(folds)], features, label)))
    scored = rows.withColumn("p_green", held_out_probability(models, features))
    green, p = F.col(label) == 1, F.col("p_green")
    usual = scored.agg(F.avg(F.when(green, p)).alias("green"), F.avg(F.when(~green, 1 - p)).alias("other")).first()
    return scored.where((~green & (p > 0.5) & (p >= usual["green"])) | (green & (p < 0.5) & (1 - p >= usual["other"]))).drop("fold")


def compare_strengths(rows: DataFrame, strengths: Sequence[float], features: str = "x", label: str = LABEL_COL,
                      folds: int = FOLDS, seed: int = 42) -> list[tuple[float, float]]:
    """(C, mean F1 over the folds) for each C in ``strengths``, measured on rows that the fit did not see."""
    shared_dir(rows.sparkSession)
    rows = with_folds(rows, folds, seed=seed).checkpoint()
    fits = [(k, c) for c in strengths for k in range(folds)]
    models = dict(zip(fits, fit_each(rows, fits, features, label)))
    guesses = [held_out_probability({k: models[k, c] for k in range(folds)}, features) > 0.5 for c in strengths]
    judged = rows.select("fold", (F.col(label) == 1).alias("green"), *(g.alias(f"g{i}") for i, g in enumerate(guesses)))

    def f1(i: int) -> Column:
        hits, wrong = F.count_if(F.col(f"g{i}") & F.col("green")), F.count_if(F.col(f"g{i}") != F.col("green"))
        return F.coalesce(F.try_divide(2.0 * hits, 2.0 * hits + wrong), F.lit(0.0)).alias(f"f{i}")

    found = judged.groupBy("fold").agg(*map(f1, range(len(strengths)))).collect()
    return [(c, math.fsum(r[f"f{i}"] for r in found) / folds) for i, c in enumerate(strengths)]


def best_strength(compared: Sequence[tuple[float, float]]) -> float:
    """The C of the highest F1; the smallest of those within 1e-9 of it."""
    highest = max(f1 for _, f1 in compared)
    return min(c for c, f1 in compared if f1 >= highest - 1e-9)
