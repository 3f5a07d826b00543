"""The next labelling round: the reviewers' labels join the training rows.

A claim that a reviewer labelled trains with that label, wherever it lies in
the corpus, unless it belongs to the evaluation split. Evaluation stays against
silver labels, so that models with and without human labels are comparable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlab.functions.labels import LABEL_COL
from claimlab.operators.classifier import fit_classifier
from claimlab.operators.human_labels import settled_labels
from claimlab.plans import stage2


def training_rows(ws: DataFrame, claims: DataFrame, items: DataFrame) -> DataFrame:
    """(id, label, is_human) of the rows to train on: 'train_silver' and human-labelled claims."""
    human = (settled_labels(items).select(F.col("doc_id").alias("id"), "is_green_human")
             .join(claims.select("id"), "id", "left_semi"))
    rows = ws.select("id", "split", LABEL_COL).join(human, "id", "full")
    is_human = F.col("is_green_human").isNotNull()
    split = F.coalesce("split", F.lit(""))
    return (rows.where((split == "train_silver") | (is_human & (split != "eval_silver")))
            .select("id", F.coalesce("is_green_human", LABEL_COL).alias(LABEL_COL), is_human.alias("is_human")))


def compare_with_human_labels(ws: DataFrame, claims: DataFrame, vectors: DataFrame, items: DataFrame) -> DataFrame:
    """Training size and evaluation metrics of the baseline without and with human labels, one row each."""
    spark = ws.sparkSession
    featured = stage2.with_features(ws, vectors).cache()
    silver = featured.where(F.col("split") == "train_silver").withColumn("is_human", F.lit(False))
    human = stage2.with_features(training_rows(ws, claims, items), vectors)
    rows = []
    for run_type, train in (("baseline", silver), ("human_labels", human)):
        train = train.select("x", LABEL_COL, "is_human").cache()
        n = train.agg(F.count(F.lit(1)), F.count_if("is_human")).first()
        metrics = stage2.eval_metrics(fit_classifier(train, "x", LABEL_COL), featured).first()
        rows.append((run_type, *n, *metrics))
        train.unpersist()
    featured.unpersist()
    return spark.createDataFrame(rows, "run_type string, n_train bigint, n_human bigint, "
                                       "precision double, recall double, f1_score double")


def next_labelling_round(spark: SparkSession, ws: DataFrame, claims: DataFrame, vectors: DataFrame, items: DataFrame,
                         log_path: str, queue_path: str, k: int = stage2.QUEUE_SIZE, at=None) -> DataFrame:
    """Refit with the human labels, log the evaluation, and queue the k most uncertain claims never queued before."""
    featured = stage2.with_features(ws, vectors).cache()
    try:
        model = fit_classifier(stage2.with_features(training_rows(ws, claims, items), vectors), "x", LABEL_COL)
        stage2.log_evaluation(spark, model, featured, log_path, "human_labels", at)
        asked = items.select(F.col("doc_id").alias("id"))
        return stage2.export_review_queue(spark, model, featured.join(asked, "id", "left_anti"), queue_path, k)
    finally:
        featured.unpersist()
