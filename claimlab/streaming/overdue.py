"""Alerts for queued claims that the judging model has not answered in time.

Queue and call log are read as one stream of rows per claim, and a timer per
claim goes off once the stream's clock has passed its deadline. The clock is
the watermark over the times in both tables. Spark drops rows older than the
watermark before a stateful step, yet a call written late must still count, as
it can refute an alert. So the clock comes from a branch of its own, of which
no row goes on, and the rows themselves are never late.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from claimlab.session import new_run_dir, ship_package
from claimlab.streaming.jobs import _keep_changes, newest_rows, stream_table

WAITING, OVERDUE, ANSWERED = "waiting", "overdue", "answered"
HOUR = 3_600_000_000  # microseconds
NEVER_LATE = "2200-01-01"  # pandas ends in 2262
BEFORE_ALL = "0001-01-01"

STATUS_SCHEMA = "run_id string, doc_id bigint, queued_us bigint, n_failed bigint, status string"
STATE_SCHEMA = "queued_us bigint, call_ids array<string>, call_us array<bigint>, call_ok array<boolean>, n_failed bigint, status string"


def claim_status(queued_us: int, calls: dict[str, tuple[int, bool]], now_us: int, wait_us: int) -> tuple[int, str]:
    """(calls requested in time, status) of a queued claim at the time ``now_us``."""
    in_time = [ok for at, ok in calls.values() if at <= queued_us + wait_us]
    if any(in_time):
        return len(in_time), ANSWERED
    return len(in_time), OVERDUE if now_us > queued_us + wait_us else WAITING


def _follow(wait_us: int):
    """The stateful step: one claim's new rows, or its timer, to its status if that changed."""
    def step(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        queued, calls, before = None, {}, (None, None)
        if state.exists:
            queued, ids, times, oks, *before = state.get
            calls = dict(zip(ids, zip(times, oks)))
        if not state.hasTimedOut:
            for rows in parts:
                for queued_us, call_id, call_us, ok in rows[["queued_us", "call_id", "call_us", "ok"]].itertuples(index=False):
                    if pd.isna(call_us):
                        queued = int(queued_us) if queued is None else min(queued, int(queued_us))
                    else:
                        calls[call_id] = (int(call_us), bool(ok))
        now = state.getCurrentWatermarkMs()
        after = (None, None)
        if queued is not None:
            after = claim_status(queued, calls, now * 1000, wait_us)
            if after[1] == WAITING:
                state.setTimeoutTimestamp(max(now, (queued + wait_us) // 1000) + 1)
        state.update((queued, list(calls), [c[0] for c in calls.values()], [c[1] for c in calls.values()], *after))
        if after != tuple(before):
            yield pd.DataFrame({"run_id": [key[0]], "doc_id": [key[1]], "queued_us": [queued], "n_failed": [after[0]],
                                "status": [after[1]]})
    return step


def follow_queue(queue: DataFrame, calls: DataFrame, hours: float = 24) -> DataFrame:
    """A stream of status changes per queued claim (``run_id``, ``doc_id``), from streams of the queue and the call log.

    A claim is ``waiting`` until ``hours`` after it was queued, then
    ``overdue``, unless a call with status ``ok`` was requested by then:
    ``answered``. An overdue claim becomes answered if such a call is written
    late. Repeated rows count once, and so does a claim queued twice, from its
    earliest time. Calls for claims that are not queued yield nothing.
    """
    none = F.lit(None)
    rows = (queue.select("run_id", "doc_id", F.unix_micros("queued_at").alias("queued_us"), none.cast("string").alias("call_id"),
                         none.cast("bigint").alias("call_us"), none.cast("boolean").alias("ok"))
            .unionByName(calls.select("run_id", "doc_id", none.cast("bigint").alias("queued_us"),
                                      F.col("call_id").cast("string").alias("call_id"),
                                      F.unix_micros("requested_at").alias("call_us"), (F.col("status") == "ok").alias("ok")))
            .withColumn("at", F.lit(NEVER_LATE).cast("timestamp")))
    times = queue.select(F.col("queued_at").alias("at")).union(calls.select("requested_at"))
    clock = times.withWatermark("at", "0 seconds").where(F.col("at") < F.lit(BEFORE_ALL).cast("timestamp"))
    return (clock.select(*[none.cast(t).alias(c) for c, t in rows.dtypes if c != "at"], "at").unionByName(rows)
            .groupBy("run_id", "doc_id")
            .applyInPandasWithState(_follow(int(hours * HOUR)), STATUS_SCHEMA, STATE_SCHEMA, "update",
                                    GroupStateTimeout.EventTimeTimeout))


def stream_overdue_judgements(spark: SparkSession, d: str, run_dir: str | None = None, hours: float = 24,
                              files_per_batch: int = 100) -> DataFrame:
    """Queued claims without an answer from the judge within ``hours``, and how many calls for each failed in that time.

    Alerts are written to the run's folder as their deadlines pass. Once the
    streams have caught up, claims still waiting count as overdue too.
    """
    run = run_dir or new_run_dir(spark, "stream-overdue")
    ship_package(spark)
    queue, calls = (stream_table(spark, d, name, files_per_batch) for name in ("review_items", "judge_calls"))
    _keep_changes(follow_queue(queue, calls, hours), run)
    return (newest_rows(spark, run, ["run_id", "doc_id"]).where(F.col("status") != ANSWERED)
            .select("run_id", "doc_id", F.timestamp_micros("queued_us").alias("queued_at"), "n_failed"))
