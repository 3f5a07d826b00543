"""Streaming jobs resume from their checkpoint without counting or writing a row twice."""

import tempfile

from pyspark.sql import functions as F

from claimlab.operators import vectors
from claimlab.plans import jobs
from claimlab.sources.tables import CLAIM_VECTORS_SCHEMA, CLAIMS_SCHEMA, JUDGE_CALLS_SCHEMA, read_table
from claimlab.streaming import jobs as stream_jobs


def _deliver(spark, src, folder, name, schema, where):
    spark.read.schema(schema).parquet(f"{src}/{name}.parquet").where(where) \
         .coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_dedupe_and_counts_resume_after_stop(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    folder = tempfile.mkdtemp(prefix="deliveries-")
    run_a, run_b = tempfile.mkdtemp(prefix="dedupe-"), tempfile.mkdtemp(prefix="counts-")
    _deliver(spark, src, folder, "claims", CLAIMS_SCHEMA, F.col("id") % 2 == 0)
    first = stream_jobs.stream_dedupe_corpus(spark, folder, run_dir=run_a).count()
    stream_jobs.stream_silver_counts(spark, folder, run_dir=run_b).count()
    # The second delivery repeats every row of the first one and adds the rest.
    _deliver(spark, src, folder, "claims", CLAIMS_SCHEMA, F.lit(True))
    out = stream_jobs.stream_dedupe_corpus(spark, folder, run_dir=run_a)
    assert first < out.count() == out.select("id").distinct().count()
    want = jobs.dedupe_corpus_rows(spark, src).collect()
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, want))
    counts = stream_jobs.stream_silver_counts(spark, folder, run_dir=run_b)
    assert counts.agg(F.sum("n")).first()[0] == len(want)


def test_assessments_update_when_a_later_attempt_arrives(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    folder = tempfile.mkdtemp(prefix="calls-")
    run = tempfile.mkdtemp(prefix="assess-")
    _deliver(spark, src, folder, "judge_calls", JUDGE_CALLS_SCHEMA, F.col("attempt") == 1)
    stream_jobs.stream_judge_assessments(spark, folder, run_dir=run).count()
    _deliver(spark, src, folder, "judge_calls", JUDGE_CALLS_SCHEMA, F.col("attempt") > 1)
    got = stream_jobs.stream_judge_assessments(spark, folder, run_dir=run)
    want = jobs.final_assessment_per_doc(spark, src)
    # The second delivery wrote the assessments that it changed, and no others.
    epochs = spark.read.parquet(f"{run}/out")
    changed = epochs.where(F.col("epoch") == epochs.agg(F.max("epoch")).first()[0])
    assert changed.count() == want.count() - want.join(changed, ["run_id", "doc_id"], "left_anti").count() < want.count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_top_k_matches_batch_scoring(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    model, featured = jobs._fitted(spark, src)
    got = stream_jobs.stream_uncertain_top_k(spark, src, model=model).orderBy("rank").collect()
    scored = jobs.score_full_corpus(spark, src).orderBy(F.desc("u"), "id").limit(100).collect()
    assert [r.claim_id for r in got] == [r.id for r in scored]
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


def test_vectors_are_routed_once_when_the_claims_are_too_many_to_broadcast(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    folder = tempfile.mkdtemp(prefix="vectors-")
    run = tempfile.mkdtemp(prefix="quarantine-")
    _deliver(spark, src, folder, "claims", CLAIMS_SCHEMA, F.lit(True))
    _deliver(spark, src, folder, "claim_vectors", CLAIM_VECTORS_SCHEMA, F.col("claim_id") % 2 == 0)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        first = stream_jobs.stream_vector_quarantine(spark, folder, run_dir=run).count()
        # The second delivery repeats every row of the first one and adds the rest.
        _deliver(spark, src, folder, "claim_vectors", CLAIM_VECTORS_SCHEMA, F.lit(True))
        got = stream_jobs.stream_vector_quarantine(spark, folder, run_dir=run).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    valid, bad = vectors.validate_claim_vectors(read_table(spark, src, "claim_vectors"), read_table(spark, src, "claims"))
    assert 0 < first < len(got)
    assert sorted(map(tuple, got)) == sorted(map(tuple, bad.collect()))
    assert spark.read.parquet(f"{run}/valid").count() == valid.count()
