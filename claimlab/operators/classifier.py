"""L2-regularised logistic-regression baseline, and scoring with it.

The objective is ``0.5*|w|^2 + C * sum(log(1 + exp(-y (w.x + b))))`` on
unscaled features with an unpenalised intercept and no class weights. It is
minimised with Newton's method: every iteration is one distributed pass in
which each partition adds up its rows' gradient and Hessian (NumPy on Arrow
batches) and the small per-partition sums are combined on the driver, which
solves the (d+1)-dimensional Newton system. The optimum is unique, and
Newton reaches it to machine precision in a handful of passes, where a
first-order solver (MLlib's L-BFGS) needs hundreds on unscaled,
nearly separable features.

The training set is the labelled working set (a bounded sample), so the
number of partitions, and with it the partial sums collected per pass, is
kept small: one partition per 4,096 rows, at most the cluster's parallelism.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlab.session import ship_package

_PARTIAL_SCHEMA = "n double, loss double, grad array<double>, hess array<double>"


@dataclass(frozen=True)
class LinearModel:
    """Weights and intercept of a fitted binary logistic regression."""

    weights: tuple[float, ...]
    intercept: float

    def margin(self, features: str | Column) -> Column:
        """w.x + b as a JVM-side expression over an array column."""
        col = F.col(features) if isinstance(features, str) else features
        w = F.array(*[F.lit(float(v)) for v in self.weights])
        return F.aggregate(F.zip_with(col, w, lambda x, c: x.cast("double") * c),
                           F.lit(float(self.intercept)), lambda acc, v: acc + v)

    def probability(self, features: str | Column) -> Column:
        """P(class 1) = 1 / (1 + exp(-(w.x + b)))."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin(features)))

    def label(self, features: str | Column) -> Column:
        """1 when P(class 1) > 0.5 strictly, else 0."""
        return (self.probability(features) > 0.5).cast("int")

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """index -1 holds the intercept, 0..d-1 the weights."""
        rows = [(-1, float(self.intercept))] + [(i, float(v)) for i, v in enumerate(self.weights)]
        schema = T.StructType([T.StructField("index", T.IntegerType(), False),
                               T.StructField("value", T.DoubleType(), False)])
        return spark.createDataFrame(rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Keep the model as Parquet at ``path``, replacing an earlier one."""
        self.as_frame(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """The model that :meth:`save` wrote to ``path``."""
        values = [r["value"] for r in spark.read.parquet(path).orderBy("index").collect()]
        return cls(tuple(values[1:]), values[0])


def _partials(theta: np.ndarray, C: float, with_hessian: bool):
    """Per-partition log-loss, gradient and Hessian of the data term at ``theta``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        d1 = theta.shape[0]
        n, loss = 0.0, 0.0
        grad = np.zeros(d1)
        hess = np.zeros((d1, d1)) if with_hessian else None
        for pdf in batches:
            if pdf.empty:
                continue
            X = np.vstack(pdf["x"].to_numpy()).astype(np.float64)
            X = np.hstack([X, np.ones((X.shape[0], 1))])
            y = pdf["y"].to_numpy(dtype=np.float64)
            m = X @ theta
            loss += C * float(np.sum(np.logaddexp(0.0, -np.where(y > 0, m, -m))))
            p = 0.5 * (1.0 + np.tanh(0.5 * m))
            grad += C * (X.T @ (p - y))
            if with_hessian:
                hess += C * ((X * (p * (1.0 - p))[:, None]).T @ X)
            n += X.shape[0]
        yield pd.DataFrame({"n": [n], "loss": [loss], "grad": [grad.tolist()],
                            "hess": [hess.ravel().tolist() if with_hessian else []]})

    return run


def _sum_partials(data: DataFrame, theta: np.ndarray, C: float, with_hessian: bool):
    rows = data.mapInPandas(_partials(theta, C, with_hessian), _PARTIAL_SCHEMA).collect()
    d1 = theta.shape[0]
    loss = sum(r["loss"] for r in rows)
    grad = np.sum([np.asarray(r["grad"]) for r in rows], axis=0)
    hess = (np.sum([np.asarray(r["hess"]).reshape(d1, d1) for r in rows], axis=0)
            if with_hessian else None)
    return loss, grad, hess


def fit_classifier(train: DataFrame, features: str = "vector", label: str = "is_green_silver",
                   C: float = 1.0, max_iter: int = 100, tol: float = 1e-10) -> LinearModel:
    """Fit the baseline; raises ValueError when the rows hold fewer than two classes.

    ``features`` is an array of numbers per row (all of one length); rows with
    a null array must be removed first.
    """
    spark = train.sparkSession
    ship_package(spark)
    data = train.select(F.col(features).cast("array<double>").alias("x"),
                        F.col(label).cast("double").alias("y"))
    stats = data.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("y").alias("k"),
                     F.max(F.size("x")).alias("d"), F.min(F.size("x")).alias("d_min")).first()
    if stats["n"] == 0 or stats["k"] < 2:
        raise ValueError("training rows hold one class only; logistic regression needs two")
    if stats["d"] != stats["d_min"]:
        raise ValueError("feature arrays differ in length")
    d = int(stats["d"])
    parts = max(1, min(spark.sparkContext.defaultParallelism, math.ceil(stats["n"] / 4096)))
    data = data.repartition(parts).cache()
    try:
        theta = np.zeros(d + 1)
        penalty = np.ones(d + 1)
        penalty[d] = 0.0
        loss, grad, hess = _sum_partials(data, theta, C, True)
        converged = False
        for _ in range(max_iter):
            g = grad + penalty * theta
            H = hess + np.diag(penalty)
            step = np.linalg.solve(H, g)
            obj = loss + 0.5 * float(np.sum(penalty * theta * theta))
            t = 1.0
            while True:
                cand = theta - t * step
                c_loss, c_grad, c_hess = _sum_partials(data, cand, C, True)
                c_obj = c_loss + 0.5 * float(np.sum(penalty * cand * cand))
                if c_obj <= obj + 1e-12 * max(1.0, abs(obj)):
                    break
                if t < 1e-6:
                    raise RuntimeError("the classifier did not converge: no step lowers its objective")
                t *= 0.5
            theta, loss, grad, hess = cand, c_loss, c_grad, c_hess
            if np.max(np.abs(t * step)) <= tol * max(1.0, float(np.max(np.abs(theta)))):
                converged = True
                break
        if not converged:
            raise RuntimeError(f"the classifier did not converge in {max_iter} iterations")
        return LinearModel(tuple(float(v) for v in theta[:d]), float(theta[d]))
    finally:
        data.unpersist()


def predict_label(model: LinearModel, df: DataFrame, features: str = "vector",
                  out: str = "prediction") -> DataFrame:
    return df.withColumn(out, model.label(features))


def predict_probability(model: LinearModel, df: DataFrame, features: str = "vector",
                        out: str = "p_green") -> DataFrame:
    return df.withColumn(out, model.probability(features))
