"""Analyses of the judging model's call log.

Each call attempt is one log row; rows logged twice share a ``call_id`` and are
identical. Aggregations here combine map-side (``max_by``, counts, sums), so a
claim or round holding a large share of the calls never gathers its rows in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlab.functions.judging import parse_assessment, render_prompts

ASSESSMENT_FIELDS = ["llm_green_suggested", "llm_confidence", "llm_rationale", "is_fallback"]


def unique_calls(calls: DataFrame) -> DataFrame:
    """One row per call_id (repeated log lines are identical copies)."""
    return calls.dropDuplicates(["call_id"])


def parse_judge_replies(calls: DataFrame) -> DataFrame:
    """One row per call with the reply's typed fields, or the fallback."""
    return (unique_calls(calls)
            .select("call_id", "doc_id", parse_assessment("response", "status", "error").alias("a"))
            .select("call_id", "doc_id", *[F.col(f"a.{c}").alias(c) for c in ASSESSMENT_FIELDS]))


def final_assessment_per_doc(calls: DataFrame) -> DataFrame:
    """Per (run_id, doc_id), the parsed fields of the last call attempt.

    "Last" is the largest attempt, then latest requested_at, then largest
    call_id, so file order and late-written rows do not matter. Copies of a
    call are harmless: ``max_by`` picks the same values from either.
    """
    order = F.struct("attempt", "requested_at", "call_id")
    payload = F.struct("call_id", parse_assessment("response", "status", "error").alias("a"))
    last = calls.groupBy("run_id", "doc_id").agg(F.max_by(payload, order).alias("_last"))
    return last.select("run_id", "doc_id", F.col("_last.call_id").alias("call_id"),
                       *[F.col(f"_last.a.{c}").alias(c) for c in ASSESSMENT_FIELDS])


def calls_per_doc(calls: DataFrame) -> DataFrame:
    """Per (run_id, doc_id): calls, retries, failed calls, and whether the final answer fell back.

    ``calls`` must hold one row per call_id.
    """
    order = F.struct("attempt", "requested_at", "call_id")
    return calls.groupBy("run_id", "doc_id").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("attempt") > 1).alias("retries"),
        F.count_if(F.col("status") != "ok").alias("failed"),
        F.max_by(parse_assessment("response", "status", "error")["is_fallback"], order).alias("fallback"))


def round_rollup(per_doc: DataFrame) -> DataFrame:
    """Per round: docs, calls, retries, failed calls, fallback docs and their share."""
    return (per_doc.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("calls").cast("bigint").alias("n_calls"),
        F.sum("retries").cast("bigint").alias("n_retries"),
        F.sum("failed").cast("bigint").alias("n_failed_calls"),
        F.count_if(F.col("fallback")).alias("n_fallback"))
        .withColumn("fallback_share", F.col("n_fallback") / F.col("n_docs")))


def judge_fallback_summary(calls: DataFrame) -> DataFrame:
    """Per round: docs, calls, retries, failed calls and docs whose final answer fell back.

    One scan: calls are de-duplicated, summarised per (round, doc), then per round.
    """
    return round_rollup(calls_per_doc(unique_calls(calls)))


def judge_confidence_counts(calls: DataFrame) -> DataFrame:
    """How often final answers carry each confidence level; fallbacks count as 'low'."""
    return (final_assessment_per_doc(calls).groupBy("llm_confidence")
            .agg(F.count(F.lit(1)).alias("count"), F.count_if("is_fallback").alias("n_fallback"))
            .orderBy(F.desc("count"), F.asc("llm_confidence")))


def agreement_by_round(finals: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Per round, how often non-fallback suggestions equal ``labels[label_col]`` (keyed by doc_id)."""
    rows = finals.where(~F.col("is_fallback")).join(labels, "doc_id")
    agree = F.col("llm_green_suggested") == F.col(label_col)
    return (rows.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(agree).alias("n_agree"))
            .withColumn("agree_share", F.col("n_agree") / F.col("n")))


def docs_judged_twice(calls: DataFrame) -> DataFrame:
    """Docs answered (status ok) in two or more rounds, with the rounds ascending."""
    ok = calls.where(F.col("status") == "ok")
    per_doc = ok.groupBy("doc_id").agg(F.array_sort(F.collect_set("run_id")).alias("run_ids"))
    return (per_doc.withColumn("n_rounds", F.size("run_ids").cast("bigint"))
            .where(F.col("n_rounds") >= 2).select("doc_id", "n_rounds", "run_ids"))


def judge_token_usage(calls: DataFrame) -> DataFrame:
    """Tokens per (round, model) and calls whose reply reached the output limit."""
    return (unique_calls(calls).groupBy("run_id", "model").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.coalesce(F.sum("prompt_tokens"), F.lit(0)).cast("bigint").alias("prompt_tokens"),
        F.coalesce(F.sum("completion_tokens"), F.lit(0)).cast("bigint").alias("completion_tokens"),
        F.count_if(F.col("completion_tokens") >= F.col("max_tokens")).alias("n_at_limit")))


def judge_latency_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 call latency per model (timeouts left out).

    ``percentile_approx`` keeps a bounded sketch per model, so its rank error
    is at most n/accuracy however many calls there are.
    """
    lat = unique_calls(calls).where(F.col("latency_ms").isNotNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (lat.groupBy("model").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("model", "n", *[F.col("_q")[i].cast("double").alias(n)
                                    for i, n in enumerate(["p50", "p95", "p99"])]))


def round_review_sheet(calls: DataFrame, claims: DataFrame) -> DataFrame:
    """Each round's sheet from the log: claim text, judge fields, empty human columns."""
    texts = claims.select(F.col("id").alias("doc_id"), "text")
    return (final_assessment_per_doc(calls).join(texts, "doc_id", "left")
            .select("run_id", "doc_id", "text", "llm_green_suggested", "llm_confidence",
                    "llm_rationale", F.lit("").alias("human_label_is_green"),
                    F.lit("").alias("human_notes")))


def pending_calls(queued: DataFrame, calls: DataFrame) -> DataFrame:
    """The distinct (run_id, doc_id) of ``queued`` with no logged call in their round, whatever its status.

    A failed call already yields a fallback, so it counts as done; resuming
    with exactly these pairs judges none twice.
    """
    return queued.select("run_id", "doc_id").distinct().join(calls, ["run_id", "doc_id"], "left_anti")


def claims_not_yet_judged(claims: DataFrame, calls: DataFrame) -> DataFrame:
    """Claims with no judge call at all, matched on id (never on text)."""
    judged = calls.select(F.col("doc_id").alias("id"))
    return claims.select("id", "text").join(judged, "id", "left_anti")


def judge_prompts(calls: DataFrame, claims: DataFrame) -> DataFrame:
    """The two chat messages for each judged claim that is in the corpus."""
    docs = calls.select("doc_id").distinct()
    texts = claims.select(F.col("id").alias("doc_id"), "text")
    return render_prompts(docs.join(texts, "doc_id"), "text").select("doc_id", "system", "user")
