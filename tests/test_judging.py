"""Strict validation of judge replies, prompts, and one model call per queued row."""

import json
import sys
import tempfile

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from claimlab.functions.judging import FALLBACK_PREFIX, SYSTEM_PROMPT, parse_assessments, render_prompts
from claimlab.operators.judge import llm_judge
from claimlab.plans.stage3 import judge_pending

# Ship this module's stand-in client to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Judge replies below are made up for the test.
VALID = {"llm_green_suggested": 1, "llm_confidence": "high", "llm_rationale": "r"}


def _with(**changes):
    d = dict(VALID)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


OK = (1, "high", "r", False)
CASES = [
    (json.dumps(VALID), OK),
    (_with(extra="x"), OK),
    (_with(llm_green_suggested="1"), OK),
    (_with(llm_green_suggested=1.0), OK),
    (_with(llm_green_suggested=True), OK),
    (_with(llm_green_suggested=7), (7, "high", "r", False)),
    (_with(llm_green_suggested=0.5), None),
    (_with(llm_green_suggested="green"), None),
    (_with(llm_green_suggested=None), None),
    (_with(llm_confidence="HIGH"), None),
    (_with(llm_confidence="certain"), None),
    (_with(llm_rationale=KeyError), None),
    (_with(llm_rationale=5), None),
    (json.dumps(VALID)[:30], None),
    ("{'llm_green_suggested': 1, 'llm_confidence': 'high', 'llm_rationale': 'r'}", None),
    ("The claim is about wind power.", None),
    ("```json\n" + json.dumps(VALID) + "\n```", None),
    (json.dumps(VALID, indent=2), OK),
    ('{"llm_green_suggested": 1, "llm_confidence": "\\u0068igh", "llm_rationale": "r"}', OK),
    ("  " + json.dumps(VALID) + "\n", OK),
]


@pytest.mark.parametrize("reply,want", CASES)
def test_reply_cases(spark, reply, want):
    df = spark.createDataFrame([("ok", reply, None)], "status string, response string, error string")
    r = parse_assessments(df).first()
    got = (r.llm_green_suggested, r.llm_confidence, r.llm_rationale, r.is_fallback)
    if want is None:
        assert got[0] is None and got[1] == "low" and got[2].startswith(FALLBACK_PREFIX) and got[3]
    else:
        assert got == want


def test_anything_after_the_object_is_a_fallback(spark):
    # Made-up replies: one valid object, then the same with something behind it.
    good = json.dumps({"llm_green_suggested": 1, "llm_confidence": "high", "llm_rationale": "a } ] b"})
    tails = ["", " \n", " Hope this helps", good, "," + good, "}", "]", "\n```", "], [1"]
    df = spark.createDataFrame([(i, "ok", good + t, None) for i, t in enumerate(tails)],
                               "i int, status string, response string, error string")
    assert [r.is_fallback for r in parse_assessments(df).orderBy("i").collect()] == [False, False] + [True] * 7


def test_failed_call_falls_back_with_its_error(spark):
    df = spark.createDataFrame([("timeout", None, "Request timed out.")], "status string, response string, error string")
    r = parse_assessments(df).first()
    assert (r.llm_green_suggested, r.llm_confidence, r.llm_rationale, r.is_fallback) == \
        (None, "low", FALLBACK_PREFIX + "Request timed out.", True)


def test_prompts_keep_text_unchanged(spark):
    df = spark.createDataFrame([(1, "  a,\r\nb  "), (2, None)], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in render_prompts(df).collect()}
    assert rows[1].system == SYSTEM_PROMPT and rows[1].user == "Claim Text:\n  a,\r\nb  "
    assert rows[2].user is None


class FlakyJudge:
    """Stand-in client: fails on texts containing 'boom', answers otherwise (made up for the test)."""

    def complete(self, system, user, schema, temperature, max_tokens):
        if "boom" in user:
            raise RuntimeError("boom")
        return json.dumps({"llm_green_suggested": 0, "llm_confidence": "low", "llm_rationale": "ok"})


def test_a_failing_row_never_fails_the_job(spark):
    df = spark.createDataFrame([(1, "fine"), (2, "boom"), (3, "also fine")], "doc_id bigint, text string")
    out = {r.doc_id: r for r in llm_judge(df, FlakyJudge).collect()}
    assert len(out) == 3
    assert out[2].is_fallback and out[2].llm_rationale == FALLBACK_PREFIX + "boom"
    assert not out[1].is_fallback and out[1].llm_green_suggested == 0


def test_resume_judges_only_pending_rows(spark):
    log = tempfile.mkdtemp(prefix="judge-log-") + "/calls"
    q1 = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id bigint, text string")
    assert judge_pending(spark, q1, log, FlakyJudge, "round-01") == 2
    q2 = spark.createDataFrame([(1, "a"), (2, "b"), (3, "boom")], "doc_id bigint, text string")
    assert judge_pending(spark, q2, log, FlakyJudge, "round-01") == 1
    assert judge_pending(spark, q2, log, FlakyJudge, "round-01") == 0
    calls = spark.read.parquet(log)
    assert calls.count() == 3 and calls.select("doc_id").distinct().count() == 3
    assert calls.where(F.col("status") == "error").count() == 1
