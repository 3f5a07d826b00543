"""Stage 2: fit the baseline on stored vectors, evaluate, log, score the pool, export the queue."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlab.functions.labels import LABEL_COL
from claimlab.operators.classifier import LinearModel, fit_classifier
from claimlab.operators.diversity import spread_out
from claimlab.operators.encoders import vector_rows
from claimlab.operators.metrics import binary_metrics
from claimlab.operators.selection import most_uncertain, review_queue, uncertainty_expr, weighted_sample
from claimlab.operators.vectors import latest_claim_vector
from claimlab.session import shared_dir
from claimlab.sources.review_csv import write_review_csv
from claimlab.sources.run_log import append_run_log, metrics_log_row
from claimlab.sources.working_set import read_working_set

QUEUE_SIZE = 100


def with_features(ws: DataFrame, vectors: DataFrame, version: str = "v1") -> DataFrame:
    """Working-set rows that have a valid stored vector of ``version``, as column ``x``."""
    ids = ws.select(F.col("id").alias("claim_id"))
    latest = latest_claim_vector(vectors.where(F.col("encoder_version") == version),
                                 ids.withColumnRenamed("claim_id", "id"))
    return ws.join(latest.select(F.col("claim_id").alias("id"), F.col("vector").alias("x")), "id")


def fit_baseline(featured: DataFrame, C: float = 1.0) -> LinearModel:
    """Fit on the 'train_silver' rows; fails when they hold one class only."""
    return fit_classifier(featured.where(F.col("split") == "train_silver"), "x", LABEL_COL, C=C)


def predictions(model: LinearModel, featured: DataFrame, split: str | None = "eval_silver") -> DataFrame:
    rows = featured if split is None else featured.where(F.col("split") == split)
    return rows.withColumn("prediction", model.label("x"))


def scored(model: LinearModel, featured: DataFrame, split: str | None = "pool_unlabeled") -> DataFrame:
    rows = featured if split is None else featured.where(F.col("split") == split)
    p = model.probability("x")
    return rows.withColumn("p_green", p).withColumn("u", uncertainty_expr("p_green"))


def eval_metrics(model: LinearModel, featured: DataFrame) -> DataFrame:
    return binary_metrics(predictions(model, featured), LABEL_COL, "prediction")


def queue_rows(model: LinearModel, featured: DataFrame, k: int = QUEUE_SIZE) -> DataFrame:
    return review_queue(most_uncertain(scored(model, featured), "id", k))


def train_and_log_baseline(spark: SparkSession, ws_path: str, vectors: DataFrame, log_path: str,
                           run_type: str = "baseline", at=None, C: float = 1.0,
                           featured: DataFrame | None = None) -> tuple[LinearModel, DataFrame]:
    """Stage 2a: fit on train, measure on eval, append one rounded row to the run log.

    Returns the model and the appended row.
    """
    featured = featured if featured is not None else with_features(read_working_set(spark, ws_path), vectors)
    model = fit_baseline(featured, C)
    return model, log_evaluation(spark, model, featured, log_path, run_type, at)


def log_evaluation(spark: SparkSession, model: LinearModel, featured: DataFrame, log_path: str,
                   run_type: str = "baseline", at=None) -> DataFrame:
    """Measure ``model`` on the 'eval_silver' rows and append one rounded row to the run log; returns that row."""
    m = eval_metrics(model, featured).first()
    print(f"Precision: {m['precision']:.4f}\nRecall:    {m['recall']:.4f}\nF1 Score:  {m['f1_score']:.4f}")
    row = metrics_log_row(spark.createDataFrame([m.asDict()], "precision double, recall double, f1_score double"),
                          run_type, at)
    stamped = spark.createDataFrame([row.first()], row.schema)
    append_run_log(stamped, log_path)
    return stamped


def export_review_queue(spark: SparkSession, model: LinearModel, featured: DataFrame, queue_path: str,
                        k: int = QUEUE_SIZE) -> DataFrame:
    """Stage 2b: score the pool, write the k most uncertain rows as one CSV, and return them.

    The k rows are a reviewer's workload and small; they are fixed before they are written.
    """
    q = queue_rows(model, featured, k)
    q = spark.createDataFrame(q.collect(), q.schema)
    write_review_csv(q, queue_path, order_by=[F.desc_nulls_last("u"), F.asc("doc_id")])
    return q


def _export_reviewer_rows(spark: SparkSession, rows: DataFrame, texts: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Add texts and empty human columns to a reviewer's workload (a small table) and write it, most uncertain first."""
    rows = (texts.select("id", "text").join(F.broadcast(rows), "id")
            .select(F.col("id").alias("doc_id"), "text", *columns, F.lit("").alias("human_label_is_green"),
                    F.lit("").alias("human_notes")))
    fixed = spark.createDataFrame(rows.collect(), rows.schema)
    write_review_csv(fixed, path, order_by=[F.desc_nulls_last("u"), F.asc("doc_id")])
    return fixed


def export_diverse_queue(spark: SparkSession, scored: DataFrame, texts: DataFrame, queue_path: str,
                         k: int = QUEUE_SIZE) -> DataFrame:
    """Queue ``k`` claims of ``scored`` (id, x, p_green, u) that lie far from each other; only ids in ``texts`` count.

    Vectors with an infinite value are left out.
    """
    finite = F.forall("x", lambda v: F.abs(v) < float("inf"))
    shared_dir(spark)
    scored = scored.where(finite).join(texts.select("id"), "id", "left_semi").checkpoint()
    queued = spark.createDataFrame([(i,) for i in spread_out(scored, k)], "id bigint")
    return _export_reviewer_rows(spark, scored.join(F.broadcast(queued), "id"), texts, queue_path, ["p_green", "u"])


def export_weighted_sample(spark: SparkSession, scored: DataFrame, labelled: DataFrame, path: str, k: int = QUEUE_SIZE,
                           seed: int = 42) -> DataFrame:
    """Write a review sample of ``scored`` (id, p_green, u) with known chances, unsure claims more often.

    Prints the number of green claims that its silver labels stand for, and the true one.
    """
    shared_dir(spark)
    scored = scored.checkpoint()
    sample = weighted_sample(scored, F.col("u") + 0.1, k, "id", seed)
    guess = sample.join(labelled, "id").agg(F.sum(F.col(LABEL_COL) / F.col("inclusion_p"))).first()[0] or 0.0
    true = labelled.join(scored, "id", "left_semi").agg(F.sum(LABEL_COL)).first()[0] or 0
    print(f"green claims by silver label: {guess:.0f} estimated from the sample, {true} in fact")
    return _export_reviewer_rows(spark, sample, labelled, path, ["p_green", "u", "inclusion_p"])


def train_eval_export(spark: SparkSession, ws_path: str, vectors: DataFrame, log_path: str,
                      queue_path: str, k: int = QUEUE_SIZE, at=None, model_path: str | None = None) -> DataFrame:
    """Whole stage 2 with one fitted model; the features are joined once and cached.

    With ``model_path`` the model is kept there, replacing an earlier one.
    """
    featured = with_features(read_working_set(spark, ws_path), vectors).cache()
    try:
        model, _ = train_and_log_baseline(spark, ws_path, vectors, log_path, at=at, featured=featured)
        if model_path:
            model.save(spark, model_path)
        return export_review_queue(spark, model, featured, queue_path, k)
    finally:
        featured.unpersist()


def train_from_text(spark: SparkSession, ws_path: str, vectors_path: str, make_encoder: Callable[[], object],
                    encoder: str, log_path: str, queue_path: str, k: int = QUEUE_SIZE, at=None) -> DataFrame:
    """Whole stage 2 without stored vectors: encode the working set's texts once, keep the vectors, and train on them."""
    texts = read_working_set(spark, ws_path).select("id", "text").where(F.col("text").isNotNull())
    vector_rows(texts, make_encoder, encoder).write.mode("append").parquet(vectors_path)
    vectors = spark.read.parquet(vectors_path).where(F.col("encoder") == encoder)
    return train_eval_export(spark, ws_path, vectors, log_path, queue_path, k, at)
