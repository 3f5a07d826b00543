"""The three stages run end to end through files."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from claimlab.operators.judge import KeywordJudge
from claimlab.plans import jobs, stage1, stage2, stage3
from claimlab.functions.labels import silver_label
from claimlab.sources.review_csv import read_review_csv
from claimlab.sources.run_log import append_run_log, log_row, read_run_log
from claimlab.sources.tables import load_corpus, read_table, table_path


def test_stage1_fails_before_writing_when_a_class_is_short(spark, data_dir):
    out = tempfile.mkdtemp(prefix="ws-") + "/ws"
    with pytest.raises(ValueError):
        stage1.build_working_set(spark, table_path(f"{data_dir}/sf0.01", "claims"), out, n_per_class=25000)
    assert not os.path.exists(out)


def test_a_short_class_leaves_earlier_output_intact(spark, data_dir):
    out = tempfile.mkdtemp(prefix="ws-") + "/ws"
    path = table_path(f"{data_dir}/sf0.001", "claims")
    stage1.build_working_set(spark, path, out, n_per_class=10, verbose=False)
    with pytest.raises(ValueError):
        stage1.build_working_set(spark, path, out, n_per_class=5000, verbose=False)
    assert spark.read.parquet(out).count() == 20


def test_flag_columns_come_from_the_corpus(spark, data_dir):
    claims = spark.read.parquet(table_path(f"{data_dir}/sf0.001", "claims"))
    flags = [c for c in claims.columns if c.startswith("Y02")]
    base = tempfile.mkdtemp(prefix="flags-")
    claims.drop(*flags).write.parquet(f"{base}/none")
    with pytest.raises(ValueError, match="Y02"):
        stage1.build_working_set(spark, f"{base}/none", f"{base}/ws", verbose=False)
    claims.drop("Y02A").withColumn("Y02Z", F.lit(100)).write.parquet(f"{base}/other")
    corpus = load_corpus(spark, f"{base}/other")
    assert "Y02Z" in corpus.columns and "Y02A" not in corpus.columns
    assert silver_label(corpus).where("is_green_silver = 0").count() == 0


def test_run_log_keeps_spaces_quotes_and_earlier_rows(spark):
    path = tempfile.mkdtemp(prefix="log-") + "/log"
    for kind in (' edge ', 'a "b", c', 'baseline'):
        append_run_log(log_row(spark, 0.5, 0.25, 1 / 3, kind, "2026-01-02 03:04:05"), path)
    rows = sorted(tuple(r) for r in read_run_log(spark, path).collect())
    assert rows == sorted(("2026-01-02 03:04:05", k, 0.5, 0.25, 0.3333) for k in (' edge ', 'a "b", c', 'baseline'))


def test_stage1_rerun_gives_the_same_rows(spark, data_dir):
    base = tempfile.mkdtemp(prefix="ws-")
    path = table_path(f"{data_dir}/sf0.01", "claims")
    a = stage1.build_working_set(spark, path, f"{base}/a", n_per_class=200, verbose=False)
    rows_a = sorted((r.id, r.split) for r in a.collect())
    b = stage1.build_working_set(spark, path, f"{base}/a", n_per_class=200, verbose=False)
    assert len(rows_a) == 400
    assert rows_a == sorted((r.id, r.split) for r in b.collect())


def test_stages_two_and_three(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    run = tempfile.mkdtemp(prefix="round-")
    stage1.build_working_set(spark, table_path(d, "claims"), f"{run}/ws", n_per_class=200, verbose=False)
    read_table(spark, d, "eval_runs").write.option("header", "true").csv(f"{run}/log")
    queue = stage2.train_eval_export(spark, f"{run}/ws", read_table(spark, d, "claim_vectors"),
                                     f"{run}/log", f"{run}/queue", k=100)
    q = queue.collect()
    assert len(read_run_log(spark, f"{run}/log").collect()) == 44
    assert 0 < len(q) <= 100 and len({r.doc_id for r in q}) == len(q)
    assert [r.u for r in q] == sorted((r.u for r in q), reverse=True)
    assert all(r.human_label_is_green == r.human_notes == "" for r in q)
    written = read_review_csv(spark, f"{run}/queue").collect()
    assert len(written) == len(q) and all(r.human_label_is_green is None for r in written)
    sheet = stage3.judge_review_queue(spark, f"{run}/queue", f"{run}/sheet", f"{run}/calls", KeywordJudge)
    s = sheet.collect()
    assert sheet.columns == stage3.SHEET_COLUMNS
    assert sorted(r.doc_id for r in s) == sorted(r.doc_id for r in q)
    assert {r.doc_id: r.text for r in s} == {r.doc_id: r.text for r in q}
    assert all(r.llm_confidence in ("low", "medium", "high") for r in s)
    # A rerun of stage 3 calls the model for nobody.
    again = stage3.judge_pending(spark, queue, f"{run}/calls", KeywordJudge, "round-01")
    assert again == 0
    assert spark.read.parquet(f"{run}/calls").count() == len(q)


def test_registered_round_runs(spark, data_dir):
    sheet = jobs.labelling_round(spark, f"{data_dir}/sf0.001")
    rows = sheet.collect()
    assert 0 < len(rows) <= 100
    assert sheet.where(F.col("llm_rationale").isNull()).count() == 0


def test_corpus_merge_is_idempotent(spark, data_dir):
    from claimlab.sources.tables import load_corpus, merge_deliveries

    raw = load_corpus(spark, table_path(f"{data_dir}/sf0.01", "claims"), None).select("id", "text", "dataset_split")
    merged = jobs.dedupe_corpus_rows(spark, f"{data_dir}/sf0.01").select("id", "text", "dataset_split")
    once = sorted(map(tuple, merged.collect()))
    assert len(once) == raw.select("id").distinct().count()
    again = merge_deliveries(merged, raw.where("id % 3 = 0"))
    assert sorted(map(tuple, again.collect())) == once
    assert sorted(map(tuple, merge_deliveries(merged, merged).collect())) == once
