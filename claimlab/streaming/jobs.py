"""Structured Streaming versions of the corpus, vector and judge-log jobs.

Each job reads a table's files as a stream (up to 100 a micro-batch, in file
order), keeps its state in the stream's checkpoint under the shared folder,
and writes results with exactly-once semantics: Spark's file sink for append
outputs, and ``foreachBatch`` writes into a folder per epoch (overwritten if
an epoch is replayed after a failure) for running aggregates. An epoch holds
only the keys that changed in it; reading takes the newest row of each. A restarted
query resumes from its last committed offset, so no row is counted or
written twice. Each job runs until it has caught up (``availableNow``) and
returns the result as a batch DataFrame. Passing the same ``run_dir`` again
resumes the query from its checkpoint.

State grows with the number of distinct keys (claim ids, calls, docs per
round): on a cluster, use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so state spills to disk.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlab.functions.judging import parse_assessment
from claimlab.functions.labels import LABEL_COL, silver_label_expr
from claimlab.operators.judge_log import ASSESSMENT_FIELDS, calls_per_doc, round_rollup
from claimlab.operators.selection import most_uncertain, uncertainty_expr
from claimlab.operators.vectors import VECTOR_ROW_KEY, usable_vector, vector_problem
from claimlab.session import local_path, new_run_dir
from claimlab.sources.tables import SCHEMAS, corpus_schema, table_path


def stream_table(spark: SparkSession, base: str, name: str, files_per_batch: int = 100) -> DataFrame:
    """A stream over table ``name`` of folder ``base`` with its declared schema; claims bring their own flag columns."""
    path = table_path(base, name)
    schema = corpus_schema(spark, path) if name == "claims" else SCHEMAS[name]
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        # A file source watches folders: watch the parent, keep only this file.
        parent, leaf = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", leaf).parquet(parent)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on any Hadoop-compatible file system."""
    lp = local_path(path)
    if lp is not None:
        return os.path.isfile(lp)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def utc_day(ts: str):
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _keep_changes(changes: DataFrame, run: str) -> None:
    """Write the rows of a running aggregate that changed in each epoch."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{run}/out/epoch={epoch_id:012d}")

    _run(changes.writeStream.outputMode("update").foreachBatch(write), f"{run}/checkpoint")


def newest_rows(spark: SparkSession, run: str, keys: list[str]) -> DataFrame:
    """The running aggregate as it stands: the last written row of each key."""
    df = spark.read.parquet(f"{run}/out")
    rest = [c for c in df.columns if c not in (*keys, "epoch")]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*rest), "epoch").alias("_r")).select(*keys, "_r.*")


def known_ids(spark: SparkSession, d: str) -> DataFrame:
    """Distinct claim ids, written once so that no micro-batch scans the claims for them again."""
    out = new_run_dir(spark, "claim-ids")
    claims = spark.read.schema(SCHEMAS["claims"]).parquet(table_path(d, "claims"))
    claims.select(F.col("id").alias("claim_id")).distinct().write.parquet(out)
    return spark.read.parquet(out)


def all_epochs(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).drop("epoch")


# ------------------------------------------------------------------ jobs

def stream_silver_counts(spark: SparkSession, d: str, run_dir: str | None = None) -> DataFrame:
    """Daily (UTC) counts of distinct claims per silver label, late and repeated rows included."""
    run = run_dir or new_run_dir(spark, "stream-silver-counts")
    src = stream_table(spark, d, "claims")
    counts = (src.dropDuplicates(["id"])
              .select(utc_day("ingested_at").alias("day"), silver_label_expr(src.columns).alias(LABEL_COL))
              .groupBy("day", LABEL_COL).agg(F.count(F.lit(1)).alias("n")))
    _keep_changes(counts, run)
    return newest_rows(spark, run, ["day", LABEL_COL])


def stream_dedupe_corpus(spark: SparkSession, d: str, run_dir: str | None = None) -> DataFrame:
    """Each new claim id written once to a Parquet table, however late a repeat arrives."""
    run = run_dir or new_run_dir(spark, "stream-dedupe")
    src = stream_table(spark, d, "claims").select("id", "text", "dataset_split", "ingested_at")
    _run(src.dropDuplicates(["id"]).writeStream.format("parquet").option("path", f"{run}/out")
         .outputMode("append"), f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/out").select("id", "text", "dataset_split", "ingested_at")


def _final_calls(src: DataFrame) -> DataFrame:
    order = F.struct("attempt", "requested_at", "call_id")
    payload = F.struct("call_id", parse_assessment("response", "status", "error").alias("a"))
    return src.groupBy("run_id", "doc_id").agg(F.max_by(payload, order).alias("_last"))


def stream_judge_assessments(spark: SparkSession, d: str, run_dir: str | None = None) -> DataFrame:
    """Current assessment per (round, doc): a later attempt replaces an earlier one."""
    run = run_dir or new_run_dir(spark, "stream-assessments")
    finals = _final_calls(stream_table(spark, d, "judge_calls")).select(
        "run_id", "doc_id", F.col("_last.call_id").alias("call_id"),
        *[F.col(f"_last.a.{c}").alias(c) for c in ASSESSMENT_FIELDS])
    _keep_changes(finals, run)
    return newest_rows(spark, run, ["run_id", "doc_id"])


def stream_judge_fallback_summary(spark: SparkSession, d: str, run_dir: str | None = None) -> DataFrame:
    """Per-round docs, calls, retries, failed calls and fallback docs, kept current."""
    run = run_dir or new_run_dir(spark, "stream-fallbacks")
    per_doc = calls_per_doc(stream_table(spark, d, "judge_calls").dropDuplicates(["call_id"]))
    _keep_changes(per_doc, run)
    return round_rollup(newest_rows(spark, run, ["run_id", "doc_id"])).select(
        "run_id", "n_docs", "n_calls", "n_retries", "n_failed_calls", "n_fallback", "fallback_share")


def stream_uncertain_top_k(spark: SparkSession, d: str, model=None, k: int = 100,
                           run_dir: str | None = None) -> DataFrame:
    """Score arriving v1 vectors with a fixed model; keep the k most uncertain claims.

    State holds one small (embedded_at, p, u) record per claim, not its vector.
    The model defaults to the baseline fitted on the folder's working set.
    """
    if model is None:
        from claimlab.plans import jobs
        model, featured = jobs._fitted(spark, d)
        featured.unpersist()
    run = run_dir or new_run_dir(spark, "stream-top-k")
    ids = known_ids(spark, d)
    vec = (stream_table(spark, d, "claim_vectors")
           .where((F.col("encoder_version") == "v1") & usable_vector())
           .join(ids, "claim_id", "left_semi"))
    scored = vec.select("claim_id", "embedded_at", model.probability("vector").alias("p_green"))
    per_claim = scored.groupBy("claim_id").agg(
        F.max_by(F.struct("p_green"), "embedded_at").alias("s"))

    _keep_changes(per_claim.select("claim_id", "s.p_green"), run)
    rows = newest_rows(spark, run, ["claim_id"]).withColumn("u", uncertainty_expr("p_green"))
    return most_uncertain(rows, "claim_id", k).select("rank", "claim_id", "p_green", "u")


def stream_vector_quarantine(spark: SparkSession, d: str, run_dir: str | None = None) -> DataFrame:
    """Route arriving vectors: valid rows onward, bad rows (first reason) to a quarantine."""
    run = run_dir or new_run_dir(spark, "stream-quarantine")
    ids = known_ids(spark, d).withColumn("_known", F.lit(True))
    # Copies are dropped last: a batch that comes sorted from a large join can't be persisted.
    tagged = (stream_table(spark, d, "claim_vectors").join(ids, "claim_id", "left")
              .withColumn("reason", vector_problem(F.coalesce(F.col("_known"), F.lit(False)))).drop("_known")
              .dropDuplicates(VECTOR_ROW_KEY))

    def route(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        batch.where(F.col("reason").isNull()).drop("reason") \
             .write.mode("overwrite").parquet(f"{run}/valid/epoch={epoch_id:012d}")
        batch.where(F.col("reason").isNotNull()).select("claim_id", "encoder_version", "embedded_at", "reason") \
             .write.mode("overwrite").parquet(f"{run}/quarantine/epoch={epoch_id:012d}")
        batch.unpersist()

    _run(tagged.writeStream.outputMode("append").foreachBatch(route), f"{run}/checkpoint")
    return all_epochs(spark, f"{run}/quarantine")
