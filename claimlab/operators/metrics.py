"""Counts and binary classification metrics, each one aggregation pass."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, col: str, out: str = "count") -> DataFrame:
    """Rows per value of ``col``, largest first (ties by value); nulls left out."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias(out))
              .orderBy(F.desc(out), F.asc(col)))


def split_label_counts(df: DataFrame, split: str = "split", label: str = "is_green_silver") -> DataFrame:
    """Rows per (split, label) pair present, by split then largest count."""
    return (df.where(F.col(split).isNotNull() & F.col(label).isNotNull())
              .groupBy(split, label).agg(F.count(F.lit(1)).alias("count"))
              .orderBy(F.asc(split), F.desc("count"), F.asc(label)))


def _safe_ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, label: str = "is_green_silver",
                     prediction: str = "prediction", by: list[str] | None = None) -> DataFrame:
    """tp, fp, fn and tn of a 0/1 prediction against a 0/1 label."""
    y, p = F.col(label), F.col(prediction)
    aggs = [F.count_if((p == 1) & (y == 1)).alias("tp"),
            F.count_if((p == 1) & (y == 0)).alias("fp"),
            F.count_if((p == 0) & (y == 1)).alias("fn"),
            F.count_if((p == 0) & (y == 0)).alias("tn")]
    return df.groupBy(*(by or [])).agg(*aggs)


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Positive-class precision, recall and F1; a zero denominator gives 0.0."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return (counts.withColumn("precision", _safe_ratio(tp, tp + fp))
                  .withColumn("recall", _safe_ratio(tp, tp + fn))
                  .withColumn("f1_score", _safe_ratio(2 * tp, 2 * tp + fp + fn)))


def binary_metrics(df: DataFrame, label: str = "is_green_silver",
                   prediction: str = "prediction", by: list[str] | None = None) -> DataFrame:
    """precision = tp/(tp+fp), recall = tp/(tp+fn), f1 = 2tp/(2tp+fp+fn), per group of ``by``."""
    m = metrics_from_counts(confusion_counts(df, label, prediction, by))
    return m.select(*(by or []), "precision", "recall", "f1_score")


def metric_intervals(counts: DataFrame, level: float = 0.95, draws: int = 200_000, seed: int = 42) -> DataFrame:
    """(metric, value, lower, upper) from one row of :func:`confusion_counts`: a bootstrap interval per metric.

    In a Poisson bootstrap every row counts a random number of times with mean
    1. The metrics only need the sums over true positives, false positives and
    false negatives, and a sum of such numbers is a Poisson number with the
    count as its mean. So three draws stand for a resampling of all rows.
    """
    row = counts.select("tp", "fp", "fn").first()
    tp, fp, fn = (np.append(np.random.default_rng((seed, i)).poisson(n, draws), n).astype(float) for i, n in enumerate(row))
    tail, out = (1 - level) / 2, []
    for name, top, bottom in (("precision", tp, tp + fp), ("recall", tp, tp + fn), ("f1_score", 2 * tp, 2 * tp + fp + fn)):
        values = np.divide(top, bottom, out=np.zeros_like(top), where=bottom > 0)
        low, high = np.quantile(values[:-1], [tail, 1 - tail], method="inverted_cdf")
        out.append((name, float(values[-1]), float(low), float(high)))
    return counts.sparkSession.createDataFrame(out, "metric string, value double, lower double, upper double")
