"""Overdue alerts: raised on time, withdrawn by late calls, kept over a restart, and equal to a batch query."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from claimlab.sources.tables import JUDGE_CALLS_SCHEMA, REVIEW_ITEMS_SCHEMA, read_table
from claimlab.streaming.overdue import stream_overdue_judgements

START = dt.datetime(2024, 5, 1, 12)


def _at(hours):
    return START + dt.timedelta(hours=hours)


def _write(spark, folder, table, schema, rows):
    """Append rows, given as the columns that matter; the others stay null."""
    full = [tuple(r.get(f.name) for f in schema) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def _queue(spark, folder, *rows):
    _write(spark, folder, "review_items", REVIEW_ITEMS_SCHEMA,
           [{"run_id": "r", "doc_id": doc, "queued_at": _at(h)} for doc, h in rows])


def _calls(spark, folder, *rows):
    _write(spark, folder, "judge_calls", JUDGE_CALLS_SCHEMA,
           [{"run_id": "r", "doc_id": doc, "call_id": call, "status": status, "requested_at": _at(h)}
            for doc, call, status, h in rows])


def _written(spark, run):
    return {(r.epoch, r.doc_id): r.status for r in spark.read.parquet(f"{run}/out").collect()}


def test_alerts_follow_the_clock_and_late_calls_withdraw_them(spark):
    folder, run = tempfile.mkdtemp(prefix="queue-"), tempfile.mkdtemp(prefix="overdue-")

    def result():
        return {r.doc_id: (r.queued_at, r.n_failed) for r in stream_overdue_judgements(spark, folder, run_dir=run).collect()}

    _queue(spark, folder, (1, 0), (2, 0), (3, 0), (3, 0), (4, 20))
    _calls(spark, folder, (2, 11, "ok", 24), (3, 12, "error", 1), (3, 12, "error", 1), (3, 13, "ok", 24.1), (9, 14, "ok", 1))
    assert result() == {1: (_at(0), 0), 3: (_at(0), 1), 4: (_at(20), 0)}
    status = {doc: s for (_, doc), s in sorted(_written(spark, run).items())}
    assert status == {1: "overdue", 2: "answered", 3: "overdue", 4: "waiting"}  # the clock stands at 24.1 hours
    before = _written(spark, run)

    # Claim 1 was answered in time after all, though the log says so late; the clock passes the deadline of claim 4.
    _calls(spark, folder, (1, 15, "ok", 2), (8, 16, "ok", 60))
    assert result() == {3: (_at(0), 1), 4: (_at(20), 0)}
    new = {k[1]: s for k, s in _written(spark, run).items() if k not in before}
    assert new == {1: "answered", 4: "overdue"}  # and no alert is repeated


def test_result_equals_a_batch_query(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    queue = read_table(spark, src, "review_items").select("run_id", "doc_id", "queued_at").distinct()
    calls = read_table(spark, src, "judge_calls").dropDuplicates(["call_id"]).select("run_id", "doc_id", "status", "requested_at")
    in_time = F.col("requested_at") <= F.col("queued_at") + F.expr("interval 24 hours")
    want = (queue.join(calls, ["run_id", "doc_id"], "left").groupBy("run_id", "doc_id", "queued_at")
            .agg(F.count_if(in_time).alias("n_failed"), F.count_if(in_time & (F.col("status") == "ok")).alias("n_ok"))
            .where("n_ok = 0").drop("n_ok"))
    got = stream_overdue_judgements(spark, src)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) != []
