"""Reviewers' labels, the rounds built on them, and runs that continue in one folder."""

import datetime as dt
import os
import sys
import tempfile

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from claimlab.operators.classifier import LinearModel
from claimlab.operators.human_labels import settled_labels, unreadable_labels
from claimlab.operators.judge import PhraseJudge
from claimlab.plans import jobs
from claimlab.plans.stage3 import judge_pending
from claimlab.sources.run_log import read_run_log

# Ship this module's stand-in clients to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ITEMS = "doc_id bigint, run_id string, human_label_is_green string, reviewed_at timestamp"


def test_the_latest_readable_label_settles_a_claim(spark):
    # Made-up reviewer entries.
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [(1, "a", "1", late), (1, "b", " 0.0 ", early), (1, "b", " 0.0 ", early), (1, "c", "yes", late),
            (2, "a", "0", None), (2, "b", "1.0", None), (3, "a", " ", late), (3, "b", None, None),
            (4, "a", "\t1", late), (5, "a", "0", early), (5, "b", "1", None)]
    items = spark.createDataFrame(rows, ITEMS)
    got = {r.doc_id: tuple(r)[1:] for r in settled_labels(items).collect()}
    assert got == {1: (1, "a", 2, True), 2: (1, "b", 2, True), 5: (0, "a", 2, True)}
    assert sorted((r.doc_id, r.run_id) for r in unreadable_labels(items).collect()) == [(1, "c"), (4, "a")]


class CountingJudge:
    """Notes every call in a folder, and stops the whole task once ``most`` calls were made (made up for the test)."""

    def __init__(self, folder, most):
        self.folder, self.most = folder, most

    def complete(self, system, user, schema, temperature, max_tokens):
        if len(os.listdir(self.folder)) >= self.most:
            raise SystemExit("stopped")
        tempfile.mkstemp(prefix=user.split("\n")[1] + "-", dir=self.folder)
        return PhraseJudge().complete(system, user, schema, temperature, max_tokens)


def test_a_stopped_run_keeps_its_finished_batches(spark):
    folder = tempfile.mkdtemp(prefix="judge-stop-")
    first, second = f"{folder}/first", f"{folder}/second"
    os.mkdir(first)
    os.mkdir(second)
    queue = spark.createDataFrame([(i, f"claim{i}") for i in range(60)], "doc_id bigint, text string")
    with pytest.raises(Exception):
        judge_pending(spark, queue, f"{folder}/log", lambda: CountingJudge(first, 40), "round-01", batch_rows=10)
    kept = {f"claim{r.doc_id}" for r in spark.read.parquet(f"{folder}/log").collect()}
    assert 0 < len(kept) < 60
    assert judge_pending(spark, queue, f"{folder}/log", lambda: CountingJudge(second, 99), "round-01") == 60 - len(kept)
    again = {name.split("-")[0] for name in os.listdir(second)}
    assert again.isdisjoint(kept) and len(again | kept) == 60
    log = spark.read.parquet(f"{folder}/log")
    assert log.count() == log.select("doc_id").distinct().count() == 60
    assert log.where("prompt_tokens > 0 and completion_tokens = 4").count() == 60


def test_finished_rounds_have_nothing_left_to_judge(spark, data_dir):
    d, run = f"{data_dir}/sf0.01", tempfile.mkdtemp(prefix="finish-")
    assert jobs.finish_stopped_rounds(spark, d, run).count() == jobs.resume_judge_after_stop(spark, d).count() > 0
    calls = spark.read.parquet(f"{run}/call_log").count()
    assert jobs.finish_stopped_rounds(spark, d, run).count() == 0
    assert spark.read.parquet(f"{run}/call_log").count() == calls


def test_a_second_run_adds_one_log_row_and_keeps_the_model(spark, data_dir):
    d, run = f"{data_dir}/sf0.01", tempfile.mkdtemp(prefix="stage2-")
    first = jobs.train_eval_export(spark, d, run).collect()
    before = read_run_log(spark, f"{run}/run_log").collect()
    assert jobs.train_eval_export(spark, d, run).collect() == first
    after = read_run_log(spark, f"{run}/run_log").collect()
    assert len(after) == len(before) + 1 and not set(before) - set(after)
    model = LinearModel.load(spark, f"{run}/model")
    fitted = [r["value"] for r in jobs.fit_baseline_classifier(spark, d).orderBy("index").collect()]
    assert [model.intercept, *model.weights] == pytest.approx(fitted, rel=1e-6, abs=1e-8)
    scored = {r.id: r.p_green for r in jobs.score_full_corpus(spark, d, run).collect()}
    assert all(scored[r.doc_id] == pytest.approx(r.p_green) for r in first)


def test_next_round_asks_about_new_claims_and_trains_on_human_labels(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    queue = jobs.next_labelling_round(spark, d)
    asked = spark.read.parquet(f"{d}/review_items.parquet")
    pool = jobs.build_working_set(spark, d).where("split = 'pool_unlabeled'").select(F.col("id").alias("doc_id"))
    assert 0 < queue.count() <= 100 and queue.join(asked, "doc_id", "left_semi").count() == 0
    assert queue.join(pool, "doc_id", "left_anti").count() == 0
    silver, human = jobs.retrain_with_human_labels(spark, d).orderBy("run_type").collect()
    assert silver.n_human == 0 < human.n_human and silver.n_train < human.n_train
    base = jobs.eval_metrics(spark, d).first()
    assert (silver.precision, silver.recall, silver.f1_score) == pytest.approx(tuple(base))


def test_stage_two_from_text_alone(spark, data_dir):
    d, run = f"{data_dir}/sf0.01", tempfile.mkdtemp(prefix="text-")
    queue = jobs.train_from_text(spark, d, run).collect()
    assert 0 < len(queue) <= 100 and [r.u for r in queue] == sorted((r.u for r in queue), reverse=True)
    vectors = spark.read.parquet(f"{run}/claim_vectors")
    assert vectors.columns == spark.read.parquet(f"{d}/claim_vectors.parquet").columns
    assert vectors.count() == jobs.build_working_set(spark, d).where("text is not null").count()
    logged = read_run_log(spark, f"{run}/run_log").orderBy(F.desc("timestamp")).first()
    assert logged.f1_score == pytest.approx(jobs.fit_on_hashed_text(spark, d).first().f1_score, abs=1e-3)
