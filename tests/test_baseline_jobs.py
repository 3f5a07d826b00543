"""The baseline's jobs against the same work done with DuckDB and NumPy."""

import math

import duckdb
import numpy as np
import pytest

from claimlab.operators.classifier import LinearModel
from claimlab.plans import jobs
from claimlab.plans.reference_sql import BUILD_WORKING_SET_SQL


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def expected(folder):
    """The working set's rows with a valid vector: id, split, label, text and P(green) of the exact optimum."""
    con = duckdb.connect()
    for t in ("claims", "claim_vectors"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    ws = con.execute(f"SELECT id, split, is_green_silver, text FROM ({BUILD_WORKING_SET_SQL})").fetchall()
    vectors = {}
    for i, at, v, dim in con.execute("SELECT claim_id, embedded_at, vector, dim FROM claim_vectors WHERE encoder_version = 'v1'").fetchall():
        if v is not None and len(v) == dim and not any(math.isnan(x) for x in v) and (i not in vectors or at > vectors[i][0]):
            vectors[i] = at, v
    rows = [(*r, vectors[r[0]][1]) for r in ws if r[0] in vectors]
    x = np.hstack([np.array([r[4] for r in rows]), np.ones((len(rows), 1))])
    y = np.array([r[2] for r in rows], float)
    train = np.array([r[1] == "train_silver" for r in rows])
    penalty, w = np.append(np.ones(x.shape[1] - 1), 0), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x[train] @ w))
        w -= np.linalg.solve((x[train] * (p * (1 - p))[:, None]).T @ x[train] + np.diag(penalty), x[train].T @ (p - y[train]) + penalty * w)
    return [(*r[:4], float(p)) for r, p in zip(rows, 1 / (1 + np.exp(-x @ w)))]


def of_split(expected, split):
    return {r[0]: r for r in expected if r[1] == split}


def test_predicted_labels_of_the_evaluation_split(spark, folder, expected):
    want = {i: (label, int(p > 0.5)) for i, (_, _, label, _, p) in of_split(expected, "eval_silver").items()}
    assert {r.id: (r.is_green_silver, r.prediction) for r in jobs.predict_eval_labels(spark, folder).collect()} == want


def test_probabilities_and_uncertainty_of_the_pool(spark, folder, expected):
    want = {i: r[4] for i, r in of_split(expected, "pool_unlabeled").items()}
    assert {r.id: r.p_green for r in jobs.predict_pool_probability(spark, folder).collect()} == pytest.approx(want, rel=1e-6)
    scores = {r.id: r.u for r in jobs.uncertainty_scores(spark, folder).collect()}
    assert scores == pytest.approx({i: 1 - 2 * abs(p - 0.5) for i, p in want.items()}, abs=1e-8)


def test_most_uncertain_claims_and_the_review_queue(spark, folder, expected):
    pool = of_split(expected, "pool_unlabeled")
    want = sorted(pool, key=lambda i: (abs(pool[i][4] - 0.5), i))
    assert [r.id for r in jobs.most_uncertain_top_k(spark, folder, 20).orderBy("rank").collect()] == want[:20]
    queue = jobs.review_queue_rows(spark, folder, 20).collect()
    assert [(r.doc_id, r.text, r.human_label_is_green) for r in queue] == [(i, pool[i][3], "") for i in want[:20]]


def test_metrics_of_every_split(spark, folder, expected):
    found = {r.split: r for r in jobs.metrics_by_split(spark, folder).collect()}
    for split in ("train_silver", "eval_silver", "pool_unlabeled"):
        rows = of_split(expected, split).values()
        tp, fp, fn = (sum((r[2], int(r[4] > 0.5)) == pair for r in rows) for pair in ((1, 1), (0, 1), (1, 0)))
        r = found[split]
        assert (r.n_rows, r.precision, r.recall, r.f1_score) == pytest.approx(
            (len(rows), tp / (tp + fp), tp / (tp + fn), 2 * tp / (2 * tp + fp + fn)))


def test_a_probability_of_exactly_one_half_is_not_green(spark):
    rows = spark.createDataFrame([([1.0, 2.0],), ([2.0, 1.0],), ([3.0, 1.0],)], "x array<double>")
    model = LinearModel((1.0, -2.0), 0.0)
    found = rows.select(model.probability("x").alias("p"), model.label("x").alias("y")).collect()
    assert [(r.p, r.y) for r in found] == [(pytest.approx(1 / (1 + math.exp(3))), 0), (0.5, 0), (pytest.approx(1 / (1 + math.exp(-1))), 1)]
