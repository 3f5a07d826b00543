"""The append-only evaluation run log (CSV with a header)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlab.sources.review_csv import READ_OPTIONS, WRITE_OPTIONS
from claimlab.sources.tables import RUN_LOG_SCHEMA

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def log_row(spark: SparkSession, precision: float, recall: float, f1_score: float,
            run_type: str = "baseline", at: dt.datetime | str | None = None) -> DataFrame:
    """One stamped log row, each metric rounded half to even to 4 decimals.

    ``at`` defaults to the local clock; tests pass a fixed time.
    """
    if at is None:
        at = dt.datetime.now()
    stamp = at if isinstance(at, str) else at.strftime("%Y-%m-%d %H:%M:%S")
    row = spark.createDataFrame([(stamp, run_type, float(precision), float(recall), float(f1_score))],
                                RUN_LOG_SCHEMA)
    return row.select("timestamp", "run_type",
                      *[F.bround(F.col(c), 4).alias(c) for c in ("precision", "recall", "f1_score")])


def metrics_log_row(metrics: DataFrame, run_type: str = "baseline", at=None) -> DataFrame:
    """Stamp a one-row metrics DataFrame (precision, recall, f1_score) without collecting it."""
    stamp = at if isinstance(at, str) else (at or dt.datetime.now()).strftime("%Y-%m-%d %H:%M:%S")
    return metrics.select(F.lit(stamp).alias("timestamp"), F.lit(run_type).alias("run_type"),
                          *[F.bround(F.col(c), 4).alias(c) for c in ("precision", "recall", "f1_score")])


def append_run_log(row: DataFrame, path: str) -> None:
    """Append rows to the log at ``path``, creating it (with a header) if absent.

    Earlier rows are never rewritten: each append adds new part files. Every
    part carries its own header, which the reader skips.
    """
    (row.select([f.name for f in RUN_LOG_SCHEMA.fields]).coalesce(1)
        .write.mode("append").options(**WRITE_OPTIONS).csv(path))


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """The whole log, typed by the declared schema."""
    return spark.read.options(**READ_OPTIONS).schema(RUN_LOG_SCHEMA).csv(path)


def run_log_history(log: DataFrame) -> DataFrame:
    """Typed, de-duplicated run history; a malformed time gives a null run_time."""
    parsed = F.try_to_timestamp(F.col("timestamp"), F.lit(TIME_FORMAT))
    well_formed = F.col("timestamp").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    run_time = F.when(well_formed & parsed.isNotNull(), F.try_make_timestamp_ntz(
        F.substring("timestamp", 1, 4).cast("int"), F.substring("timestamp", 6, 2).cast("int"),
        F.substring("timestamp", 9, 2).cast("int"), F.substring("timestamp", 12, 2).cast("int"),
        F.substring("timestamp", 15, 2).cast("int"), F.substring("timestamp", 18, 2).cast("decimal(16,6)")))
    return log.distinct().select(run_time.alias("run_time"), "run_type", "precision", "recall", "f1_score")


def best_run_by_type(log: DataFrame) -> DataFrame:
    """Best F1 per run type (ties: later timestamp text, then higher precision)."""
    runs = log.distinct()
    best = F.max_by(F.struct("timestamp", "precision", "recall", "f1_score"),
                    F.struct("f1_score", "timestamp", "precision"))
    return (runs.groupBy("run_type").agg(F.count(F.lit(1)).alias("n_runs"), best.alias("_b"))
            .select("run_type", "n_runs", "_b.timestamp", "_b.precision", "_b.recall", "_b.f1_score"))
