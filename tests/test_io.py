"""CSV hand-off files and the run log survive a write and a read."""

import datetime as dt
import tempfile

from claimlab.sources.review_csv import TEXT_ROWS_SCHEMA, read_review_csv, write_review_csv
from claimlab.sources.run_log import append_run_log, log_row, read_run_log, run_log_history

# Awkward texts made up for the test.
AWKWARD = ["a, b", 'say "hi"', "line1\nline2", "crlf\r\nend", "back\\slash", "  edge spaces  ",
           "tab\there", "°C µm ≥ — CO₂ é", "NA", "007", "-", " nbsp​"]


def test_review_csv_round_trip(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    rows = [(i, t) for i, t in enumerate(AWKWARD)] + [(100, ""), (101, None)]
    df = spark.createDataFrame(rows, TEXT_ROWS_SCHEMA)
    write_review_csv(df, path, order_by=["doc_id"])
    write_review_csv(df, path, order_by=["doc_id"])
    back = {r.doc_id: r.text for r in read_review_csv(spark, path, TEXT_ROWS_SCHEMA).collect()}
    assert len(back) == len(rows)
    for i, t in enumerate(AWKWARD):
        assert back[i] == t
    assert back[100] is None and back[101] is None


def test_run_log_appends_and_rounds_half_to_even(spark):
    path = tempfile.mkdtemp(prefix="log-") + "/log"
    at = dt.datetime(2026, 5, 1, 12, 0, 0)
    append_run_log(log_row(spark, 0.03125, 0.66666, 0.5, at=at), path)
    append_run_log(log_row(spark, 0.03125, 0.66666, 0.5, at=at), path)
    rows = read_run_log(spark, path).collect()
    assert len(rows) == 2
    assert tuple(rows[0]) == ("2026-05-01 12:00:00", "baseline", 0.0312, 0.6667, 0.5)


def test_run_log_history_keeps_malformed_times(spark):
    df = spark.createDataFrame([("2026-01-02 01:35:43", "b", 0.1, 0.2, 0.3), ("2026-01-02 01:35:43", "b", 0.1, 0.2, 0.3),
                                ("Jan 2", "b", 0.0, 0.0, 0.0)],
                               "timestamp string, run_type string, precision double, recall double, f1_score double")
    rows = sorted(run_log_history(df).collect(), key=lambda r: r.precision)
    assert len(rows) == 2 and rows[0].run_time is None
    assert rows[1].run_time == dt.datetime(2026, 1, 2, 1, 35, 43)
