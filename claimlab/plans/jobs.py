"""Ready-to-run jobs over a folder of the workload's tables.

Each function takes a SparkSession and the folder holding ``claims.parquet``,
``claim_vectors.parquet``, ``judge_calls.parquet``, ``review_items.parquet``
and ``eval_runs.parquet``, and returns a DataFrame. Jobs that write files (working sets, logs, CSV
hand-offs, quarantines) write into a fresh folder under the session's shared
checkpoint folder, so runs never overwrite each other. Those that take a
``run_dir`` continue in that folder instead: logs grow, other files are replaced.

The registered stage-1 jobs draw the largest balanced sample the corpus
allows, up to the default 25,000 rows per class: the library's default
(fail when a class is short) is kept for callers that pass ``n_per_class``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlab.functions.labels import LABEL_COL, silver_label_expr
from claimlab.operators import (consensus, corpus_checks, cross_fitting, drift, duplicates, green_share, judge_log, sampling,
                                selection)
from claimlab.operators.classifier import LinearModel, fit_classifier
from claimlab.operators.encoders import HashedTokenEncoder, embed_text
from claimlab.operators.components import connected_components
from claimlab.operators.human_labels import (best_known_labels, reviewed_answers, round_outcomes, settled_labels,
                                             unreadable_labels)
from claimlab.operators.judge import KeywordJudge, PhraseJudge, llm_judge
from claimlab.operators.metrics import (binary_metrics, confusion_counts as confusion, metric_intervals,
                                        split_label_counts as slc, value_counts)
from claimlab.operators.text_features import hashed_text_features as hashed_features
from claimlab.operators.vector_search import nearest_vectors
from claimlab.operators.vectors import (latest_claim_vector as latest_vectors, usable_vector,
                                        validate_claim_vectors as validate_vectors)
from claimlab.plans import retraining, stage1, stage2, stage3
from claimlab.session import new_run_dir, path_exists
from claimlab.sources.review_csv import TEXT_ROWS_SCHEMA, read_review_csv, write_review_csv
from claimlab.sources.run_log import (append_run_log as append_log, best_run_by_type as best_runs,
                                      metrics_log_row, read_run_log, run_log_history as log_history)
from claimlab.sources.tables import (claims_split, load_corpus, read_table, table_path, unique_claims,
                                     work_partitions)
from claimlab.sources.working_set import read_working_set, write_working_set
from claimlab.streaming.jobs import utc_day

QUEUE_SIZE = 100
SEED = 42
#: Strengths of regularisation (C) that tuning compares.
STRENGTHS = (0.01, 0.1, 1.0, 10.0, 100.0)


# ---------------------------------------------------------------- inputs

def _claims(spark: SparkSession, d: str, split: str | None = "train", spread: bool = False) -> DataFrame:
    """Distinct claims; ``spread`` keeps one partition per shuffle partition for CPU-heavy text work."""
    return claims_split(spark, d, split, work_partitions(spark) if spread else None)


def _labelled(spark: SparkSession, d: str, split: str | None = "train") -> DataFrame:
    c = _claims(spark, d, split)
    return c.withColumn(LABEL_COL, silver_label_expr(c.columns))


def _ws(spark: SparkSession, d: str) -> DataFrame:
    corpus = load_corpus(spark, table_path(d, "claims"), "train")
    return stage1.working_set(corpus, seed=SEED)


def _written_ws(spark: SparkSession, d: str, run: str) -> DataFrame:
    return stage1.build_working_set(spark, table_path(d, "claims"), f"{run}/working_set", seed=SEED, verbose=False)


def _vectors(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "claim_vectors")


def _calls(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "judge_calls")


def _items(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "review_items")


def _featured(spark: SparkSession, d: str) -> DataFrame:
    return stage2.with_features(_ws(spark, d), _vectors(spark, d))


def _fitted(spark: SparkSession, d: str):
    featured = _featured(spark, d).cache()
    return stage2.fit_baseline(featured), featured


def _seed_log(spark: SparkSession, d: str, log_path: str) -> None:
    """Start a run log at ``log_path``, unless there is one, holding the existing evaluation log's rows."""
    if not path_exists(spark, log_path):
        append_log(read_table(spark, d, "eval_runs"), log_path)


# ---------------------------------------------------------------- stage 1

def build_working_set(spark: SparkSession, d: str) -> DataFrame:
    """Stage 1 whole job: write the working set and return it as written."""
    out = new_run_dir(spark, "working-set")
    return stage1.build_working_set(spark, table_path(d, "claims"), out, seed=SEED)


def leak_free_working_set(spark: SparkSession, d: str) -> DataFrame:
    """Stage 1 with near copies of a claim kept in one split, so that evaluation isn't flattered."""
    written = stage1.build_working_set(spark, table_path(d, "claims"), new_run_dir(spark, "working-set"), seed=SEED,
                                       leak_free=True)
    last = [LABEL_COL, "split", "group_id"]
    return written.select(*(c for c in written.columns if c not in last), *last)


def load_corpus_split(spark: SparkSession, d: str) -> DataFrame:
    """Every 'train' row of the corpus as delivered (repeats kept)."""
    return load_corpus(spark, table_path(d, "claims"), "train").select("id", "text", "dataset_split")


def silver_label(spark: SparkSession, d: str) -> DataFrame:
    return _labelled(spark, d).select("id", LABEL_COL)


def silver_label_counts(spark: SparkSession, d: str) -> DataFrame:
    return value_counts(_labelled(spark, d), LABEL_COL)


def rows_of_class(spark: SparkSession, d: str, c: int = 1) -> DataFrame:
    return sampling.select_subset(_labelled(spark, d), LABEL_COL, c).select("id", "text", LABEL_COL)


def balanced_sample(spark: SparkSession, d: str) -> DataFrame:
    lab = _labelled(spark, d)
    return sampling.balanced_sample(lab, LABEL_COL, "id", seed=SEED).select("id", "text", LABEL_COL)


def shuffle_rows(spark: SparkSession, d: str) -> DataFrame:
    return sampling.shuffle_rows(_claims(spark, d).select("id"), "id", SEED)


def sample_fraction(spark: SparkSession, d: str, frac: float = 0.70) -> DataFrame:
    return sampling.sample_fraction(_claims(spark, d).select("id", "text"), frac, "id", SEED)


def assign_splits(spark: SparkSession, d: str) -> DataFrame:
    return sampling.assign_splits(_claims(spark, d).select("id"), "id", seed=SEED)


def concat_tagged_parts(spark: SparkSession, d: str) -> DataFrame:
    path = table_path(d, "claims")
    parts = {s: load_corpus(spark, path, s).select("id", "text") for s in ("train", "test")}
    return sampling.concat_parts(parts, tag_col="part")


def split_counts(spark: SparkSession, d: str) -> DataFrame:
    return value_counts(_ws(spark, d), "split")


def split_label_counts(spark: SparkSession, d: str) -> DataFrame:
    return slc(_ws(spark, d))


def working_set_preview(spark: SparkSession, d: str) -> DataFrame:
    top = selection.preview(_ws(spark, d), stage1.output_order(SEED), 5)
    return top.select("position", "id", "split", LABEL_COL, "text")


def working_set_round_trip(spark: SparkSession, d: str, split: str = "eval_silver") -> DataFrame:
    out = new_run_dir(spark, "working-set")
    write_working_set(_ws(spark, d), out)
    return read_working_set(spark, out, split).select("id", "text", LABEL_COL, "split")


# ---------------------------------------------------------------- corpus checks

def flag_quality_audit(spark: SparkSession, d: str) -> DataFrame:
    cols = ["Y02A", "Y02B", "Y02C", "Y02D", "Y02E", "Y02P", "Y02T", "Y02W", "G06F", "H01M", "Y04S", "y02x"]
    return corpus_checks.flag_quality_audit(_claims(spark, d), cols)


def silver_rate_by_applicant(spark: SparkSession, d: str) -> DataFrame:
    return corpus_checks.silver_rate_by_applicant(_labelled(spark, d))


def validate_corpus_rows(spark: SparkSession, d: str) -> DataFrame:
    """Write valid and quarantined rows apart; return the quarantine."""
    out = new_run_dir(spark, "corpus-validation")
    valid, bad = corpus_checks.validate_corpus_rows(_claims(spark, d))
    valid.write.mode("overwrite").parquet(f"{out}/valid")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("id", "reason")


def dedupe_corpus_rows(spark: SparkSession, d: str) -> DataFrame:
    """Merge repeated deliveries into one row per id and write it keyed by id."""
    out = new_run_dir(spark, "corpus")
    merged = unique_claims(load_corpus(spark, table_path(d, "claims"), None))
    merged.sortWithinPartitions("id").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("id", "text", "dataset_split", "ingested_at")


def text_length_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return corpus_checks.text_length_quantiles(_claims(spark, d, None))


def approx_distinct_texts(spark: SparkSession, d: str) -> DataFrame:
    return corpus_checks.approx_distinct_texts(load_corpus(spark, table_path(d, "claims"), None))


def duplicate_text_groups(spark: SparkSession, d: str) -> DataFrame:
    return duplicates.duplicate_text_groups(_claims(spark, d))


def near_duplicate_links(spark: SparkSession, d: str) -> DataFrame:
    """Links between near copies of a claim (similarity 0.8 or more), with the smallest id of the group that they join."""
    out = new_run_dir(spark, "near-duplicates")
    sets = duplicates.shingle_sets(_claims(spark, d, spread=True).select("id", "text")) \
                     .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        duplicates.near_duplicate_pairs(None, min_jaccard=0.8, sets=sets).write.mode("overwrite").parquet(out)
    finally:
        sets.unpersist()
    links = spark.read.parquet(out)
    groups = connected_components(links.select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))
    return (links.join(groups.select(F.col("node").alias("id_a"), F.col("component").alias("group_id")), "id_a")
            .select("id_a", "id_b", "jaccard", "group_id"))


def split_text_leakage(spark: SparkSession, d: str) -> DataFrame:
    return duplicates.split_text_leakage(_ws(spark, d))


def review_csv_round_trip(spark: SparkSession, d: str) -> DataFrame:
    out = new_run_dir(spark, "review-csv")
    rows = _claims(spark, d).select(F.col("id").alias("doc_id"), "text")
    write_review_csv(rows, out, order_by=["doc_id"], single_file=False)
    return read_review_csv(spark, out, TEXT_ROWS_SCHEMA)


# ---------------------------------------------------------------- vectors

def latest_claim_vector(spark: SparkSession, d: str) -> DataFrame:
    return latest_vectors(_vectors(spark, d), _claims(spark, d, None))


def validate_claim_vectors(spark: SparkSession, d: str) -> DataFrame:
    """Write valid vectors and the quarantine apart; return the quarantine."""
    out = new_run_dir(spark, "vector-validation")
    valid, bad = validate_vectors(_vectors(spark, d), _claims(spark, d, None))
    valid.write.mode("overwrite").parquet(f"{out}/valid")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def claims_missing_vectors(spark: SparkSession, d: str) -> DataFrame:
    v = _vectors(spark, d)
    ok = v.where((F.col("encoder_version") == "v1") & usable_vector()).select(F.col("claim_id").alias("id"))
    return _claims(spark, d).select("id").join(ok, "id", "left_anti")


def vector_coverage_by_split(spark: SparkSession, d: str) -> DataFrame:
    v = _vectors(spark, d)
    ok = v.where((F.col("encoder_version") == "v1") & usable_vector()).select("claim_id")
    return corpus_checks.vector_coverage(_labelled(spark, d, None), ok)


def hashed_text_features(spark: SparkSession, d: str) -> DataFrame:
    return hashed_features(_claims(spark, d, spread=True).select("id", "text"))


def embed_claims(spark: SparkSession, d: str) -> DataFrame:
    """Working-set texts through the batched encoder path (hashed-token stand-in, 32 per batch)."""
    ws = _ws(spark, d).select("id", "text")
    return embed_text(ws, lambda: HashedTokenEncoder(), "text", "embedding", batch_size=32)


def embed_claims_hashed(spark: SparkSession, d: str) -> DataFrame:
    """Every training claim through the same path, as exact token counts."""
    claims = _claims(spark, d, spread=True).select("id", "text")
    encoded = embed_text(claims, HashedTokenEncoder, "text", "features", batch_size=32)
    return encoded.select("id", F.col("features").cast("array<double>").alias("features"))


# ---------------------------------------------------------------- baseline

def fit_baseline_classifier(spark: SparkSession, d: str, run_dir: str | None = None) -> DataFrame:
    """Fit the baseline and keep it in the run folder, for ``score_full_corpus`` to read."""
    model, featured = _fitted(spark, d)
    featured.unpersist()
    model.save(spark, f"{run_dir or new_run_dir(spark, 'baseline')}/model")
    return model.as_frame(spark)


def predict_eval_labels(spark: SparkSession, d: str) -> DataFrame:
    model, featured = _fitted(spark, d)
    return stage2.predictions(model, featured).select("id", LABEL_COL, "prediction")


def predict_pool_probability(spark: SparkSession, d: str) -> DataFrame:
    model, featured = _fitted(spark, d)
    return stage2.scored(model, featured).select("id", "p_green")


def eval_metrics(spark: SparkSession, d: str) -> DataFrame:
    model, featured = _fitted(spark, d)
    return stage2.eval_metrics(model, featured)


def confusion_counts(spark: SparkSession, d: str) -> DataFrame:
    model, featured = _fitted(spark, d)
    return confusion(stage2.predictions(model, featured), LABEL_COL, "prediction")


def eval_metric_intervals(spark: SparkSession, d: str) -> DataFrame:
    """How far the baseline's precision, recall and F1 can be trusted."""
    return metric_intervals(confusion_counts(spark, d), seed=SEED)


def metrics_by_split(spark: SparkSession, d: str) -> DataFrame:
    model, featured = _fitted(spark, d)
    p = stage2.predictions(model, featured, None)
    m = binary_metrics(p, LABEL_COL, "prediction", by=["split"])
    n = p.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    return n.join(m, "split").select("split", "n_rows", "precision", "recall", "f1_score")


def uncertainty_scores(spark: SparkSession, d: str) -> DataFrame:
    model, featured = _fitted(spark, d)
    return stage2.scored(model, featured).select("id", "p_green", "u")


def most_uncertain_top_k(spark: SparkSession, d: str, k: int = QUEUE_SIZE) -> DataFrame:
    model, featured = _fitted(spark, d)
    top = selection.most_uncertain(stage2.scored(model, featured), "id", k)
    return top.select("rank", "id", "p_green", "u")


def review_queue_rows(spark: SparkSession, d: str, k: int = QUEUE_SIZE) -> DataFrame:
    model, featured = _fitted(spark, d)
    return stage2.queue_rows(model, featured, k)


def uncertainty_histogram(spark: SparkSession, d: str) -> DataFrame:
    model, featured = _fitted(spark, d)
    return selection.uncertainty_histogram(stage2.scored(model, featured))


def _scored_corpus(spark: SparkSession, d: str, model: LinearModel) -> DataFrame:
    """(id, x, p_green, u) of every claim with a valid v1 vector."""
    v = _vectors(spark, d).where(F.col("encoder_version") == "v1")
    x = latest_vectors(v, _claims(spark, d, None)).select(F.col("claim_id").alias("id"), F.col("vector").alias("x"))
    return x.withColumn("p_green", model.probability("x")).withColumn("u", selection.uncertainty_expr("p_green"))


def score_full_corpus(spark: SparkSession, d: str, run_dir: str | None = None) -> DataFrame:
    """Every corpus claim with a valid v1 vector, scored with the model kept in ``run_dir``, else a new baseline."""
    if run_dir:
        model = LinearModel.load(spark, f"{run_dir}/model")
    else:
        model, featured = _fitted(spark, d)
        featured.unpersist()
    return _scored_corpus(spark, d, model).drop("x")


def correct_scores_for_green_share(spark: SparkSession, d: str) -> DataFrame:
    """The whole corpus's scores, corrected for the share of green claims that it really holds."""
    model, featured = _fitted(spark, d)
    trained = featured.where(F.col("split") == "train_silver").agg(F.avg(LABEL_COL)).first()[0]
    scored = _scored_corpus(spark, d, model).select("id", "p_green")
    share = green_share.green_share(scored, stage2.scored(model, featured, "eval_silver"), trained)
    featured.unpersist()
    return scored.withColumns({"green_share": F.lit(share), "p_corrected": green_share.corrected("p_green", share, trained)})


def delivery_drift(spark: SparkSession, d: str, run_dir: str | None = None) -> DataFrame:
    """How far each month's delivery differs from the one before it in text length and scores.

    With the ``run_dir`` of an earlier run, ``d`` holds new rows only; they are
    compared with the summaries kept there and scored by the model kept there, if any.
    """
    run = run_dir or new_run_dir(spark, "delivery-drift")
    kept = run_dir if run_dir and path_exists(spark, f"{run_dir}/model") else None
    month = F.trunc(utc_day("ingested_at"), "month").alias("month")
    rows = (_claims(spark, d, None).select("id", month, F.length("text").cast("double").alias("text_length"))
            .join(score_full_corpus(spark, d, kept).select("id", "p_green"), "id", "left"))
    measures = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ("text_length", "p_green")))
    drift.store_summaries(rows.select("month", F.inline(measures)), f"{run}/summaries")
    return drift.drift_report(spark, f"{run}/summaries")


def diverse_review_queue(spark: SparkSession, d: str, run_dir: str | None = None) -> DataFrame:
    """Queue unsure claims that differ from each other and that neither training, evaluation nor a reviewer has used."""
    model, featured = _fitted(spark, d)
    used = featured.where(F.col("split").isin("train_silver", "eval_silver")).select("id")
    used = used.union(_items(spark, d).select("doc_id"))
    scored = _scored_corpus(spark, d, model).where(F.col("u") >= 0.5).join(used, "id", "left_anti")
    out = f"{run_dir or new_run_dir(spark, 'diverse-queue')}/queue_csv"
    queue = stage2.export_diverse_queue(spark, scored, _claims(spark, d), out, QUEUE_SIZE)
    featured.unpersist()
    return queue


def weighted_review_sample(spark: SparkSession, d: str, run_dir: str | None = None) -> DataFrame:
    """Draw claims for review with known chances, and report how well they estimate the number of green claims."""
    out = f"{run_dir or new_run_dir(spark, 'review-sample')}/sample_csv"
    return stage2.export_weighted_sample(spark, score_full_corpus(spark, d), _labelled(spark, d, None), out, QUEUE_SIZE, SEED)


def p_green_quantiles_approx(spark: SparkSession, d: str) -> DataFrame:
    qs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    scored = score_full_corpus(spark, d)
    vals = scored.agg(F.percentile_approx("p_green", qs, 10000).alias("v"))
    return vals.select(F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                              F.col("v").alias("value"))).alias("z")) \
               .select(F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def fit_on_hashed_text(spark: SparkSession, d: str) -> DataFrame:
    """Baseline on hashed token counts (stand-in encoder) instead of stored vectors."""
    ws = _ws(spark, d)
    feats = hashed_features(ws.select("id", "text").where(F.col("text").isNotNull()))
    featured = ws.select("id", "split", LABEL_COL).join(feats, "id").cache()
    model = fit_classifier(featured.where(F.col("split") == "train_silver"), "features", LABEL_COL)
    ev = featured.where(F.col("split") == "eval_silver").withColumn("prediction", model.label("features"))
    return binary_metrics(ev, LABEL_COL, "prediction")


def train_and_log_baseline(spark: SparkSession, d: str) -> DataFrame:
    """Stage 2a: write the working set, fit, evaluate, append to a copy of the run log."""
    run = new_run_dir(spark, "stage2a")
    stage1.build_working_set(spark, table_path(d, "claims"), f"{run}/working_set", seed=SEED,
                             verbose=False)
    _seed_log(spark, d, f"{run}/run_log")
    _, row = stage2.train_and_log_baseline(spark, f"{run}/working_set", _vectors(spark, d), f"{run}/run_log")
    return row


def tune_baseline(spark: SparkSession, d: str, run_dir: str | None = None) -> DataFrame:
    """Choose C by cross-validation on the training split, then fit, evaluate and log the baseline with it."""
    run = run_dir or new_run_dir(spark, "tuning")
    featured = _featured(spark, d).cache()
    train = featured.where(F.col("split") == "train_silver")
    compared = cross_fitting.compare_strengths(train, STRENGTHS, seed=SEED)
    best = cross_fitting.best_strength(compared)
    _seed_log(spark, d, f"{run}/run_log")
    stage2.log_evaluation(spark, stage2.fit_baseline(featured, best), featured, f"{run}/run_log", f"baseline_c{best:g}")
    featured.unpersist()
    return spark.createDataFrame([(c, f1, c == best) for c, f1 in compared], "C double, f1_score double, is_best boolean")


def suspect_silver_labels(spark: SparkSession, d: str) -> DataFrame:
    """Working-set claims whose silver label is probably wrong, for a person to correct."""
    suspects = cross_fitting.suspect_labels(_featured(spark, d), seed=SEED)
    return suspects.select("id", "text", LABEL_COL, "p_green")


def export_review_queue(spark: SparkSession, d: str) -> DataFrame:
    """Stage 2b: score the written working set's pool and export the queue CSV."""
    run = new_run_dir(spark, "stage2b")
    stage1.build_working_set(spark, table_path(d, "claims"), f"{run}/working_set", seed=SEED,
                             verbose=False)
    featured = stage2.with_features(read_working_set(spark, f"{run}/working_set"), _vectors(spark, d)).cache()
    model = stage2.fit_baseline(featured)
    return stage2.export_review_queue(spark, model, featured, f"{run}/queue_csv", QUEUE_SIZE)


def train_eval_export(spark: SparkSession, d: str, run_dir: str | None = None) -> DataFrame:
    """Whole stage 2 through files; another run in the same folder adds a log row and replaces the rest."""
    run = run_dir or new_run_dir(spark, "stage2")
    stage1.build_working_set(spark, table_path(d, "claims"), f"{run}/working_set", seed=SEED,
                             verbose=False)
    _seed_log(spark, d, f"{run}/run_log")
    return stage2.train_eval_export(spark, f"{run}/working_set", _vectors(spark, d), f"{run}/run_log",
                                    f"{run}/queue_csv", QUEUE_SIZE, model_path=f"{run}/model")


def train_from_text(spark: SparkSession, d: str, run_dir: str | None = None) -> DataFrame:
    """Whole stage 2 from the working set's texts alone, encoded as hashed token counts."""
    run = run_dir or new_run_dir(spark, "stage2-text")
    stage1.build_working_set(spark, table_path(d, "claims"), f"{run}/working_set", seed=SEED, verbose=False)
    _seed_log(spark, d, f"{run}/run_log")
    return stage2.train_from_text(spark, f"{run}/working_set", f"{run}/claim_vectors", HashedTokenEncoder,
                                  "hashed-tokens", f"{run}/run_log", f"{run}/queue_csv", QUEUE_SIZE)


def append_run_log(spark: SparkSession, d: str) -> DataFrame:
    """Append the baseline's evaluation metrics to a copy of the log; return the whole log."""
    run = new_run_dir(spark, "run-log")
    _seed_log(spark, d, f"{run}/run_log")
    model, featured = _fitted(spark, d)
    row = metrics_log_row(stage2.eval_metrics(model, featured))
    append_log(spark.createDataFrame([row.first()], row.schema), f"{run}/run_log")
    featured.unpersist()
    return read_run_log(spark, f"{run}/run_log")


def run_log_history(spark: SparkSession, d: str) -> DataFrame:
    return log_history(read_table(spark, d, "eval_runs"))


def best_run_by_type(spark: SparkSession, d: str) -> DataFrame:
    return best_runs(read_table(spark, d, "eval_runs"))


# ---------------------------------------------------------------- judging log

def parse_judge_replies(spark: SparkSession, d: str) -> DataFrame:
    return judge_log.parse_judge_replies(_calls(spark, d))


def final_assessment_per_doc(spark: SparkSession, d: str) -> DataFrame:
    return judge_log.final_assessment_per_doc(_calls(spark, d))


def round_review_sheet(spark: SparkSession, d: str) -> DataFrame:
    return judge_log.round_review_sheet(_calls(spark, d), _claims(spark, d, None))


def docs_judged_twice(spark: SparkSession, d: str) -> DataFrame:
    return judge_log.docs_judged_twice(_calls(spark, d))


def judge_fallback_summary(spark: SparkSession, d: str) -> DataFrame:
    return judge_log.judge_fallback_summary(_calls(spark, d))


def judge_confidence_counts(spark: SparkSession, d: str) -> DataFrame:
    return judge_log.judge_confidence_counts(_calls(spark, d))


def judge_agreement_with_silver(spark: SparkSession, d: str) -> DataFrame:
    labels = _labelled(spark, d, None).select(F.col("id").alias("doc_id"), LABEL_COL)
    finals = judge_log.final_assessment_per_doc(_calls(spark, d))
    return judge_log.agreement_by_round(finals, labels, LABEL_COL)


def judge_agreement_with_model(spark: SparkSession, d: str) -> DataFrame:
    model, featured = _fitted(spark, d)
    v = _vectors(spark, d).where(F.col("encoder_version") == "v1")
    x = latest_vectors(v, _claims(spark, d, None))
    labels = x.select(F.col("claim_id").alias("doc_id"), model.label("vector").alias("model_label"))
    finals = judge_log.final_assessment_per_doc(_calls(spark, d))
    return judge_log.agreement_by_round(finals, labels, "model_label")


def judge_token_usage(spark: SparkSession, d: str) -> DataFrame:
    return judge_log.judge_token_usage(_calls(spark, d))


def judge_latency_quantiles_approx(spark: SparkSession, d: str) -> DataFrame:
    return judge_log.judge_latency_quantiles(_calls(spark, d))


def judge_prompts(spark: SparkSession, d: str) -> DataFrame:
    return judge_log.judge_prompts(_calls(spark, d), _claims(spark, d, None))


def claims_not_yet_judged(spark: SparkSession, d: str) -> DataFrame:
    return judge_log.claims_not_yet_judged(_claims(spark, d), _calls(spark, d))


def resume_judge_after_stop(spark: SparkSession, d: str) -> DataFrame:
    """Queued claims of every round that have no call in it yet."""
    return judge_log.pending_calls(_items(spark, d), _calls(spark, d))


def finish_stopped_rounds(spark: SparkSession, d: str, run_dir: str | None = None) -> DataFrame:
    """Judge those claims with the rule-based stand-in, and return the calls logged for them."""
    run = run_dir or new_run_dir(spark, "finished-rounds")
    added = stage3.finish_stopped_rounds(spark, _items(spark, d), _claims(spark, d, None), _calls(spark, d),
                                         f"{run}/call_log", PhraseJudge, "phrases")
    return added.select("run_id", "doc_id", "attempt", "status", "error", "prompt_tokens", "completion_tokens")


def judge_claims_keyword(spark: SparkSession, d: str) -> DataFrame:
    """Every training claim judged once by the rule-based stand-in; prints how many fell back."""
    out = new_run_dir(spark, "judge-calls")
    llm_judge(_claims(spark, d), PhraseJudge, key="id").write.parquet(out)
    judged = spark.read.parquet(out)
    print(f"judged {judged.count()} rows; {judged.where('is_fallback').count()} fell back")
    return judged.select("doc_id", *judge_log.ASSESSMENT_FIELDS)


def judge_claims(spark: SparkSession, d: str) -> DataFrame:
    """The review queue sent to the offline stand-in judge, one call per row."""
    model, featured = _fitted(spark, d)
    queue = stage2.queue_rows(model, featured, QUEUE_SIZE)
    out = new_run_dir(spark, "judge-calls")
    llm_judge(queue, KeywordJudge).write.mode("overwrite").parquet(out)
    featured.unpersist()
    return spark.read.parquet(out)


def judge_review_queue(spark: SparkSession, d: str) -> DataFrame:
    """Stage 3 on a queue CSV written by stage 2 (the judge is the offline stand-in)."""
    run = new_run_dir(spark, "stage3")
    queue_path = f"{run}/queue_csv"
    stage1.build_working_set(spark, table_path(d, "claims"), f"{run}/working_set", seed=SEED,
                             verbose=False)
    featured = stage2.with_features(read_working_set(spark, f"{run}/working_set"), _vectors(spark, d)).cache()
    stage2.export_review_queue(spark, stage2.fit_baseline(featured), featured, queue_path, QUEUE_SIZE)
    featured.unpersist()
    return stage3.judge_review_queue(spark, queue_path, f"{run}/sheet_csv", f"{run}/call_log", KeywordJudge)


def labelling_round(spark: SparkSession, d: str, run_dir: str | None = None) -> DataFrame:
    """One full round through files: working set, baseline + log + queue, judged sheet.

    A rerun in the same folder gives the same files and judges no claim again.
    """
    run = run_dir or new_run_dir(spark, "round")
    stage1.build_working_set(spark, table_path(d, "claims"), f"{run}/working_set", seed=SEED)
    _seed_log(spark, d, f"{run}/run_log")
    stage2.train_eval_export(spark, f"{run}/working_set", _vectors(spark, d), f"{run}/run_log",
                             f"{run}/queue_csv", QUEUE_SIZE)
    return stage3.judge_review_queue(spark, f"{run}/queue_csv", f"{run}/sheet_csv", f"{run}/call_log",
                                     KeywordJudge)


# ---------------------------------------------------------------- human labels

def collect_human_labels(spark: SparkSession, d: str) -> DataFrame:
    """One label per reviewed claim; entries that cannot be read are written apart for the reviewer."""
    items = _items(spark, d)
    write_review_csv(unreadable_labels(items), f"{new_run_dir(spark, 'human-labels')}/unreadable_csv", single_file=False)
    return settled_labels(items)


def neighbours_of_overruled_claims(spark: SparkSession, d: str, k: int = 10) -> DataFrame:
    """The unreviewed claims most like each one where a reviewer overruled the judge; prints the share of true ones found."""
    latest = latest_vectors(_vectors(spark, d).where(F.col("encoder_version") == "v1"), _claims(spark, d, None))
    usable = F.exists("vector", lambda v: v != 0) & F.forall("vector", lambda v: F.abs(v) < float("inf"))
    vectors = latest.where(usable).select(F.col("claim_id").alias("id"), F.col("vector").alias("x"))
    overruled = reviewed_answers(_items(spark, d), _calls(spark, d)).where("is_overruled").select(F.col("doc_id").alias("id")).distinct()
    reviewed = settled_labels(_items(spark, d)).select(F.col("doc_id").alias("id"))
    found, recall = nearest_vectors(vectors.join(overruled, "id", "left_semi"), vectors.join(reviewed, "id", "left_anti"), k)
    print(f"share of true neighbours found: {recall:.4f}")
    return found


def consensus_labels(spark: SparkSession, d: str) -> DataFrame:
    """One label per judged or reviewed claim from all votes on it; prints how far each source can be trusted."""
    labels, trust = consensus.consensus(consensus.votes_per_claim(_labelled(spark, d, None), _calls(spark, d), _items(spark, d)))
    print(f"estimated share of green claims: {trust.share:.4f}")
    for source in consensus.SOURCES:
        print(f"{source}: hit rate {trust.hit[source]:.4f}, false alarms {trust.false_alarm[source]:.4f}")
    return labels


def publish_labelled_corpus(spark: SparkSession, d: str, run_dir: str | None = None) -> DataFrame:
    """Write the whole corpus with the best label known for each claim."""
    out = f"{run_dir or new_run_dir(spark, 'labelled-corpus')}/corpus"
    best_known_labels(_claims(spark, d, None), _items(spark, d)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def round_outcome_report(spark: SparkSession, d: str) -> DataFrame:
    return round_outcomes(_items(spark, d), _calls(spark, d))


def retrain_with_human_labels(spark: SparkSession, d: str) -> DataFrame:
    """Evaluation of the baseline without and with the reviewers' labels."""
    ws = _written_ws(spark, d, new_run_dir(spark, "retraining"))
    return retraining.compare_with_human_labels(ws, _claims(spark, d, None), _vectors(spark, d), _items(spark, d))


def next_labelling_round(spark: SparkSession, d: str, run_dir: str | None = None) -> DataFrame:
    """Refit with the reviewers' labels, log it, and write the next queue of claims nobody was asked about."""
    run = run_dir or new_run_dir(spark, "next-round")
    _seed_log(spark, d, f"{run}/run_log")
    return retraining.next_labelling_round(spark, _written_ws(spark, d, run), _claims(spark, d, None),
                                           _vectors(spark, d), _items(spark, d), f"{run}/run_log", f"{run}/queue_csv",
                                           QUEUE_SIZE)
