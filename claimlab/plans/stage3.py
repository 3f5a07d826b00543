"""Stage 3: the judging model pre-labels the review queue; a sheet goes to the reviewer.

Every call is appended to a Parquet call log before anything else reads it,
so the model is called once per queued row even though Spark evaluates
lazily, and a stopped run resumes with the rows that have no logged call.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlab.functions.judging import parse_assessment
from claimlab.operators.judge import call_model
from claimlab.operators.judge_log import pending_calls
from claimlab.session import new_run_dir, shared_dir
from claimlab.sources.review_csv import (REVIEW_QUEUE_SCHEMA, REVIEW_SHEET_SCHEMA, read_review_csv,
                                         write_review_csv)
from claimlab.sources.tables import JUDGE_CALLS_SCHEMA

#: Model calls committed at a time for a review queue; a stop repeats no more than these.
CALLS_PER_COMMIT = 25
SHEET_COLUMNS = [f.name for f in REVIEW_SHEET_SCHEMA.fields]


def _read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """The call log, or None before its first call; any other failure to read it surfaces."""
    try:
        return spark.read.schema(JUDGE_CALLS_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def log_calls(todo: DataFrame, call_log_path: str, make_client: Callable[[], object], model_name: str = "judge",
              temperature: float = 0.0, max_tokens: int = 256, batch_rows: int = CALLS_PER_COMMIT) -> int:
    """Call the model once per row of ``todo`` (run_id, doc_id, text) and append the calls to the log.

    Calls are committed in batches of about ``batch_rows``, so a stopped run
    loses at most one batch. The rows to judge are written once, one folder per
    batch, and each commit reads its own folder alone. Returns the number of
    calls. Earlier log files are never rewritten.
    """
    spark = todo.sparkSession
    todo = todo.select("run_id", "doc_id", "text")
    n = todo.count()
    batch = F.pmod(F.xxhash64("run_id", "doc_id"), F.lit(max(1, math.ceil(n / batch_rows))))
    folder = new_run_dir(spark, "calls-to-make")
    todo.withColumn("batch", batch).repartition("batch").write.partitionBy("batch").parquet(folder)
    schema = todo.schema
    for i in sorted(r["batch"] for r in spark.read.parquet(folder).select("batch").distinct().collect()) if n else ():
        calls = call_model(spark.read.schema(schema).parquet(f"{folder}/batch={i}"), make_client, "doc_id", "text",
                           temperature, max_tokens, keep=["run_id"])
        stamped = calls.withColumns({
            "call_id": F.xxhash64("run_id", "doc_id", F.current_timestamp()), "model": F.lit(model_name),
            "temperature": F.lit(float(temperature)), "max_tokens": F.lit(int(max_tokens)),
            "attempt": F.lit(1), "requested_at": F.current_timestamp()})
        stamped.select(JUDGE_CALLS_SCHEMA.names).write.mode("append").parquet(call_log_path)
    return n


def judge_pending(spark: SparkSession, queue: DataFrame, call_log_path: str,
                  make_client: Callable[[], object], run_id: str, model_name: str = "judge",
                  temperature: float = 0.0, max_tokens: int = 256, batch_rows: int = CALLS_PER_COMMIT) -> int:
    """Call the model for queued docs with no call in ``run_id`` yet; returns how many there were."""
    todo = queue.select(F.lit(run_id).alias("run_id"), "doc_id", "text").dropDuplicates(["doc_id"])
    log = _read_log(spark, call_log_path)
    if log is not None:
        todo = todo.join(log, ["run_id", "doc_id"], "left_anti")
    return log_calls(todo, call_log_path, make_client, model_name, temperature, max_tokens, batch_rows)


def finish_stopped_rounds(spark: SparkSession, items: DataFrame, claims: DataFrame, calls: DataFrame,
                          call_log_path: str, make_client: Callable[[], object], model_name: str = "judge",
                          batch_rows: int = 10_000) -> DataFrame:
    """Judge every queued claim that has no call in its round; returns the calls added.

    ``calls`` holds earlier calls; those at ``call_log_path``, where new ones
    are appended, count as well. ``claims`` must hold one row per id; a queued
    id without a claim gets a failed call.
    """
    log = _read_log(spark, call_log_path)
    done = calls.select("run_id", "doc_id")
    if log is not None:
        done = done.union(log.select("run_id", "doc_id"))
    shared_dir(spark)
    pending = pending_calls(items, done).checkpoint()
    texts = claims.select(F.col("id").alias("doc_id"), "text")
    log_calls(pending.join(texts, "doc_id", "left"), call_log_path, make_client, model_name, batch_rows=batch_rows)
    return _read_log(spark, call_log_path).join(pending, ["run_id", "doc_id"], "left_semi")


def review_sheet(queue: DataFrame, log: DataFrame, run_id: str) -> DataFrame:
    """The queue with the judge's fields (last logged call per doc) before the human columns."""
    last = (log.where(F.col("run_id") == run_id).groupBy("doc_id")
            .agg(F.max_by(F.struct("status", "response", "error"),
                          F.struct("attempt", "requested_at", "call_id")).alias("c"))
            .select("doc_id", parse_assessment("c.response", "c.status", "c.error").alias("a")))
    return (queue.join(last, "doc_id", "left")
            .select("doc_id", "text", "p_green", "u",
                    F.col("a.llm_green_suggested").alias("llm_green_suggested"),
                    F.coalesce(F.col("a.llm_confidence"), F.lit("low")).alias("llm_confidence"),
                    F.col("a.llm_rationale").alias("llm_rationale"),
                    F.lit("").alias("human_label_is_green"), F.lit("").alias("human_notes"),
                    F.coalesce(F.col("a.is_fallback"), F.lit(True)).alias("_fallback")))


def judge_review_queue(spark: SparkSession, queue_path: str, sheet_path: str, call_log_path: str,
                       make_client: Callable[[], object], run_id: str = "round-01",
                       model_name: str = "judge", temperature: float = 0.0,
                       max_tokens: int = 256) -> DataFrame:
    """Whole stage 3: read the queue CSV, judge pending rows, write the review sheet CSV."""
    queue = read_review_csv(spark, queue_path, REVIEW_QUEUE_SCHEMA)
    judge_pending(spark, queue, call_log_path, make_client, run_id, model_name, temperature, max_tokens)
    sheet = review_sheet(queue, _read_log(spark, call_log_path), run_id).cache()
    n_fallback = sheet.where(F.col("_fallback")).count()
    print(f"judged {sheet.count()} rows; {n_fallback} fell back")
    write_review_csv(sheet.drop("_fallback"), sheet_path, order_by=[F.desc_nulls_last("u"), F.asc("doc_id")])
    sheet.unpersist()
    return read_review_csv(spark, sheet_path, REVIEW_SHEET_SCHEMA)
