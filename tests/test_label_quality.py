"""Cross-fitted models, the share of green claims, drift and nearest vectors, against plain versions."""

import hashlib
import math
import tempfile

import numpy as np
import pytest

from claimlab.operators import cross_fitting, drift, green_share, vector_search

IDS = range(100, 400)


def newton(x, y, strength):
    x, penalty = np.hstack([x, np.ones((len(x), 1))]), np.append(np.ones(x.shape[1]), 0)
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(strength * (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), strength * x.T @ (p - y) + penalty * w)
    return w


@pytest.fixture(scope="module")
def labelled():
    """Made-up vectors whose first part decides the label; some labels are turned round."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(len(IDS), 5))
    y = (x[:, 0] + 0.3 * rng.normal(size=len(x)) > 0).astype(int)
    y[:12] = 1 - y[:12]
    order = sorted(range(len(x)), key=lambda i: (hashlib.md5(f"42:fold:{IDS[i]}".encode()).hexdigest(), IDS[i]))
    fold = np.zeros(len(x), int)
    fold[order] = np.arange(len(x)) % 5
    return x, y, fold


@pytest.fixture(scope="module")
def rows(spark, labelled):
    x, y, _ = labelled
    return spark.createDataFrame([(i, v.tolist(), int(g)) for i, v, g in zip(IDS, x, y)],
                                 "id bigint, x array<double>, is_green_silver int").repartition(4)


def held_out(labelled, strength):
    x, y, fold = labelled
    p = np.zeros(len(x))
    for k in range(5):
        w = newton(x[fold != k], y[fold != k], strength)
        p[fold == k] = 1 / (1 + np.exp(-x[fold == k] @ w[:-1] - w[-1]))
    return p


def test_suspect_labels_by_models_that_did_not_see_them(rows, labelled):
    p, y = held_out(labelled, 1.0), labelled[1]
    green, other = p[y == 1].mean(), (1 - p[y == 0]).mean()
    want = {i: v for i, v, g in zip(IDS, p, y) if (v > 0.5 and v >= green if g == 0 else v < 0.5 and 1 - v >= other)}
    assert {r.id: r.p_green for r in cross_fitting.suspect_labels(rows).collect()} == pytest.approx(want, rel=1e-6)
    assert len(want) >= 8


def test_strengths_are_compared_on_held_out_rows(rows, labelled):
    _, y, fold = labelled
    strengths = (0.001, 0.1, 10.0)
    want = []
    for c in strengths:
        guess = held_out(labelled, c) > 0.5
        want.append(np.mean([2 * (guess & (y == 1))[fold == k].sum() / (guess[fold == k].sum() + y[fold == k].sum()) for k in range(5)]))
    assert cross_fitting.compare_strengths(rows, strengths) == [(c, pytest.approx(f)) for c, f in zip(strengths, want)]
    assert cross_fitting.best_strength([(10.0, 0.5), (0.1, 0.5 - 1e-12), (1.0, 0.4)]) == 0.1


def test_a_fit_on_one_class_fails(spark):
    rows = spark.createDataFrame([(i, [float(i)], int(i == 3), i % 2) for i in range(8)], "id int, x array<double>, is_green_silver int, fold int")
    with pytest.raises(ValueError, match="one class"):
        cross_fitting.fit_each(rows, [(0, 1.0), (1, 1.0)])


def test_share_of_green_claims_and_corrected_scores(spark):
    rng = np.random.default_rng(9)
    # Made-up scores: green claims score high; the corpus holds far fewer of them than the labelled rows.
    def scores(green, other):
        return [*((float(p), 1) for p in rng.beta(4, 2, green)), *((float(p), 0) for p in rng.beta(2, 4, other))]

    schema = "p_green double, is_green_silver int"
    corpus, seen = scores(600, 5400) + [(1.0, 1), (None, 0)], scores(1500, 1500)
    share = green_share.green_share(spark.createDataFrame(corpus, schema), spark.createDataFrame(seen, schema), 0.5)
    n, g, h = np.zeros(10), np.ones(10), np.ones(10)
    for p, _ in corpus[:-1]:
        n[min(9, int(p * 10))] += 1
    for p, label in seen:
        (g if label else h)[min(9, int(p * 10))] += 1
    grid = np.linspace(0, 1, 20001)[:, None]
    assert share == pytest.approx(grid[(n * np.log(grid * g / g.sum() + (1 - grid) * h / h.sum())).sum(axis=1).argmax(), 0], abs=1e-4)
    assert share == pytest.approx(0.1, abs=0.03)
    row = spark.createDataFrame([(0.8,)], "p double").select(*(green_share.corrected("p", s, 0.4) for s in (0.1, 0.0, 1.0))).first()
    assert tuple(row) == pytest.approx((0.8 * 0.25 / (0.8 * 0.25 + 0.2 * 1.5), 0.0, 1.0))


def test_extreme_and_undecided_shares():
    assert green_share.likeliest_share([5, 0], [0.9, 0.1], [0.1, 0.9], 0.5) == 1.0
    assert green_share.likeliest_share([0, 5], [0.9, 0.1], [0.1, 0.9], 0.5) == 0.0
    assert green_share.likeliest_share([3, 5], [0.5, 0.5], [0.5, 0.5], 0.3) == 0.3


def test_drift_between_stored_deliveries(spark):
    rng = np.random.default_rng(1)
    # Made-up lengths with many ties; the last delivery comes in two parts, and one measure skips a month.
    months = {"2024-01-01": rng.poisson(30, 9000), "2024-02-01": rng.poisson(33, 7000), "2024-04-01": rng.poisson(20, 8000)}
    path = tempfile.mkdtemp(prefix="summaries-") + "/table"
    for part in range(2):
        values = [(m, "length", float(v)) for m, x in months.items() for v in (x[part::2] if m == "2024-04-01" else x[:0] if part else x)]
        values += [("2024-02-01", "score", None), ("2024-02-01", "score", math.nan), ("2024-04-01", "score", 0.5)]
        drift.store_summaries(spark.createDataFrame(values, "month string, measure string, value double"), path)
    found = {(r.month, r.measure): r for r in drift.drift_report(spark, path).collect()}
    assert set(found) == {(m, "length") for m in months} | {("2024-04-01", "score")}
    assert (found["2024-04-01", "score"].n, found["2024-04-01", "score"].drift) == (2, None)
    before = None
    for month, x in months.items():
        r = found[month, "length"]
        assert r.n == len(x) and np.mean(x < r.p50) <= 0.51 and np.mean(x <= r.p50) >= 0.49
        if before is None:
            assert r.drift is None
        else:
            assert r.drift == pytest.approx(max(abs(np.mean(x <= v) - np.mean(before <= v)) for v in range(80)), abs=0.01)
        before = x


def test_nearest_vectors_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 16)
    rng = np.random.default_rng(7)
    # Made-up vectors around a few centres, one of them with most rows, and copies of one vector.
    centres = rng.normal(size=(12, 8)) * 3
    x = centres[np.where(rng.random(3000) < 0.5, 0, rng.integers(0, 12, 3000))] + rng.normal(size=(3000, 8))
    x[100:130] = x[100]
    x[5] *= 1e200
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id bigint, x array<double>").repartition(5)
    found, recall = vector_search.nearest_vectors(table.where("id < 40"), table.where("id >= 40"))
    rows = found.collect()
    unit = x / np.abs(x).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit[:40] @ unit[40:].T
    tenth = np.sort(near, axis=1)[:, -10]
    assert len({(r.doc_id, r.neighbour_id) for r in rows}) == len(rows) == 400
    assert all(r.similarity == pytest.approx(near[r.doc_id, r.neighbour_id - 40]) for r in rows)
    assert recall >= 0.98 and np.mean([r.similarity >= tenth[r.doc_id] - 1e-9 for r in rows]) >= 0.95
    few, _ = vector_search.nearest_vectors(table.where("id < 3"), table.where("id >= 2996"))
    assert few.count() == 12
    assert vector_search.nearest_vectors(table.where("id < 3"), table.where("id < 0"))[0].count() == 0
    assert vector_search.nearest_vectors(table.where("id < 0"), table)[0].count() == 0
