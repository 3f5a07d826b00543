"""Binary metrics, uncertainty and top-k selection."""

import pytest

from claimlab.operators.metrics import binary_metrics, confusion_counts, value_counts
from claimlab.operators.selection import most_uncertain, review_queue, uncertainty, uncertainty_histogram


def _rows(tp, fp, fn, tn):
    return [(1, 1)] * tp + [(0, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn


@pytest.mark.parametrize("counts,want", [((3, 1, 2, 4), (0.75, 0.6, 0.6667)),
                                         ((0, 0, 2, 3), (0.0, 0.0, 0.0)),
                                         ((0, 0, 0, 5), (0.0, 0.0, 0.0))])
def test_binary_metrics(spark, counts, want):
    df = spark.createDataFrame(_rows(*counts), "is_green_silver int, prediction int")
    m = binary_metrics(df).first()
    assert (m.precision, m.recall, round(m.f1_score, 4)) == pytest.approx(want)
    c = confusion_counts(df).first()
    assert (c.tp, c.fp, c.fn, c.tn) == counts


def test_value_counts_drops_nulls_and_orders(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "split string")
    assert [tuple(r) for r in value_counts(df, "split").collect()] == [("b", 2), ("a", 1)]


def test_uncertainty_ranking_with_ties_and_nan(spark):
    rows = [(1, 0.0), (2, 0.75), (3, 0.5), (4, 0.25), (5, 1.0), (6, float("nan"))]
    df = uncertainty(spark.createDataFrame(rows, "id bigint, p_green double"))
    top = most_uncertain(df, "id", k=10).orderBy("rank").collect()
    assert [r.id for r in top] == [3, 2, 4, 1, 5, 6]
    assert [r.u for r in top][:5] == [1.0, 0.5, 0.5, 0.0, 0.0]
    assert top[-1].u is None
    assert [r.id for r in most_uncertain(df, "id", k=2).collect()] == [3, 2]


def test_review_queue_shape(spark):
    df = uncertainty(spark.createDataFrame([(7, "t", 0.4, 1)], "id bigint, text string, p_green double, is_green_silver int"))
    q = review_queue(most_uncertain(df, "id", 5))
    assert q.columns == ["doc_id", "text", "p_green", "u", "human_label_is_green", "human_notes"]
    r = q.first()
    assert (r.doc_id, r.human_label_is_green, r.human_notes) == (7, "", "")


def test_uncertainty_histogram_has_every_bucket(spark):
    df = spark.createDataFrame([(0.0,), (0.05,), (0.95,), (1.0,), (None,)], "u double")
    got = {r.bucket: r.n for r in uncertainty_histogram(df).collect()}
    assert len(got) == 10 and got[0] == 2 and got[9] == 2 and sum(got.values()) == 4
