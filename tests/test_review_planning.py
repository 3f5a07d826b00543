"""Splits without leakage, diverse and weighted review samples, consensus labels and metric intervals, against plain versions."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlab.operators import consensus, diversity, group_splits
from claimlab.operators.metrics import metric_intervals
from claimlab.operators.selection import weighted_sample
from claimlab.plans import jobs

SPLITS = ("train", "eval", "pool")


def shingles(text):
    words = [w.lower() for w in re.findall(r"[^\W_]+", text)]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_share_a_group_and_a_split(spark):
    # Made-up claims: families of slightly changed copies, exact copies, and texts that only share their start.
    rng = random.Random(3)
    texts = []
    for family in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(120)]
        texts += [" ".join(base[:k] + ["new"] + base[k + 1:]) for k in rng.sample(range(120), rng.randint(1, 6))]
        texts.append(" ".join(base[:60] + [f"v{rng.randrange(5000)}" for _ in range(60)]))
    texts += [texts[0], texts[0].upper(), None, None, "", "", " ", "!?", "!?", "one word", "One, word"]
    texts += [f"claim {i} of its own, about part {i * 7} and {i * 11}" for i in range(150)]
    table = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "id bigint, text string").repartition(4)
    rows = group_splits.near_copy_groups(table).checkpoint()
    group = {r.id // 3: r.group_id // 3 for r in rows.collect()}
    sets = [shingles(t or "") for t in texts]
    for i, a in enumerate(texts):
        assert group[i] <= i and group[group[i]] == group[i]
        for j in range(i):
            alike = len(sets[i] & sets[j]) / len(sets[i] | sets[j]) if sets[i] and sets[j] else float(a is not None and a == texts[j])
            if alike >= 0.9:
                assert group[i] == group[j]
            elif alike < 0.3:
                assert group[i] != group[j]
    targets = (140, 30, len(texts) - 170)
    split = {r.id // 3: r.split for r in group_splits.assign_group_splits(rows, SPLITS, targets).collect()}
    assert len(split) == len(texts) and all(split[i] == split[group[i]] for i in split)
    assert Counter(split.values()) == dict(zip(SPLITS, targets))  # there are enough groups of one
    again = {r.id // 3: r.split for r in group_splits.assign_group_splits(rows.repartition(7), SPLITS, targets).collect()}
    assert again == split


def test_no_change_of_one_group_brings_sizes_closer():
    rng = random.Random(6)
    for _ in range(100):
        sizes = {rng.randint(1, 60): rng.randint(1, 20) for _ in range(rng.randint(1, 6))}
        n = sum(s * k for s, k in sizes.items())
        targets = [round(0.7 * n), round(0.15 * n), n - round(0.7 * n) - round(0.15 * n)]
        placed = group_splits.groups_per_split(sizes, targets, rng.randint(0, 99))
        assert {s: sum(k) for s, k in placed.items()} == sizes
        over = [sum(s * k[i] for s, k in placed.items()) - t for i, t in enumerate(targets)]
        for size, counts in placed.items():
            for a in range(3):
                for b in range(3):
                    if a != b and counts[a]:
                        assert abs(over[a] - size) + abs(over[b] + size) >= abs(over[a]) + abs(over[b])
    assert group_splits.groups_per_split({}, [0, 0, 0]) == {}


def test_a_working_set_without_leakage_has_the_usual_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    usual, rows = jobs.build_working_set(spark, folder).collect(), jobs.leak_free_working_set(spark, folder).collect()
    assert sorted(r.id for r in rows) == sorted(r.id for r in usual)
    assert Counter(r.split for r in rows) == Counter(r.split for r in usual)
    splits = {}
    for r in rows:
        splits.setdefault(r.text if r.text is not None else r.id, set()).add(r.split)
    assert all(len(s) == 1 for s in splits.values())


@pytest.mark.parametrize("distinct", [500, 30, 12])
def test_picks_are_spread_out(spark, monkeypatch, distinct):
    monkeypatch.setattr(diversity, "TASK_ROWS", 100)
    rng = np.random.default_rng(distinct)
    x = rng.normal(size=(distinct, 3))[rng.integers(0, distinct, 500)]  # many equal vectors
    rows = [(i, float(u), v.tolist()) for i, (u, v) in enumerate(zip(rng.random(500), x))]
    picks = diversity.spread_out(spark.createDataFrame(rows, "id bigint, u double, x array<double>").repartition(5), 20)
    assert len(set(picks)) == 20 and max(rows, key=lambda r: r[1])[0] in picks
    away = np.linalg.norm(x[:, None] - x[picks], axis=2)
    gap = min(away[i, k] for k in range(20) for i in picks if i != picks[k])
    assert away.min(axis=1).max() <= 1.25 * gap + 1e-12
    assert diversity.spread_out(spark.createDataFrame(rows[::-1], "id bigint, u double, x array<double>"), 20) == picks
    few = spark.createDataFrame(rows[:7], "id bigint, u double, x array<double>")
    assert sorted(diversity.spread_out(few, 20)) == list(range(7)) and diversity.spread_out(few.limit(0), 20) == []


def test_consensus_equals_the_estimate_claim_by_claim(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    votes = consensus.votes_per_claim(jobs._labelled(spark, folder, None), jobs._calls(spark, folder), jobs._items(spark, folder))
    of = {r.id: [(s, v) for s in consensus.SOURCES for v in (1, 0) for _ in range(r[f"{s}_{v}"])] for r in votes.collect()}
    p = {i: sum(v for _, v in cast) / len(cast) for i, cast in of.items()}
    moved = 1.0
    while moved > 1e-9:
        share = (1 + sum(p.values())) / (2 + len(p))
        rate = {}
        for s in consensus.SOURCES:
            own = [(i, v) for i, cast in of.items() for t, v in cast if t == s]
            rate[s] = [(1 + sum(w(i) for i, v in own if v)) / (2 + sum(w(i) for i, _ in own)) for w in (lambda i: p[i], lambda i: 1 - p[i])]
        new = {}
        for i, cast in of.items():
            green, other = share, 1 - share
            for s, v in cast:
                green *= rate[s][0] if v else 1 - rate[s][0]
                other *= rate[s][1] if v else 1 - rate[s][1]
            new[i] = green / (green + other)
        moved, p = max(abs(new[i] - p[i]) for i in p), new
    found = jobs.consensus_labels(spark, folder).collect()
    assert {r.id: r.p_green for r in found} == pytest.approx(p, abs=1e-7)
    assert all(r.is_green == int(r.p_green > 0.5) and r.n_votes == len(of[r.id]) for r in found)


def test_weighted_sample_takes_the_shortest_waits_and_is_unbiased(spark):
    weights = [0.1 + (i % 17) / 16 for i in range(800)]

    def draw(seed, k=60):
        waits = []
        for i, w in enumerate(weights):
            digits = int(hashlib.md5(f"{seed}:weighted:{i}".encode()).hexdigest()[:13], 16)
            waits.append((-math.log((digits + 0.5) / 2 ** 52) / w, i))
        waits.sort()
        return {i: -math.expm1(-waits[k][0] * weights[i]) for _, i in waits[:k]}

    table = spark.createDataFrame([(i, w) for i, w in enumerate(weights)], "id bigint, w double").repartition(6)
    assert {r.id: r.inclusion_p for r in weighted_sample(table, F.col("w"), 60).collect()} == pytest.approx(draw(42))
    assert {r.inclusion_p for r in weighted_sample(table, F.col("w"), 800).collect()} == {1.0}
    totals = [sum(1 / p for p in draw(seed).values()) for seed in range(150)]
    assert np.mean(totals) == pytest.approx(800, rel=0.03)


def test_intervals_equal_those_of_resampled_rows(spark):
    counts = {"tp": 40, "fp": 15, "fn": 25, "tn": 100}
    found = {r.metric: r for r in metric_intervals(spark.createDataFrame([tuple(counts.values())], list(counts))).collect()}
    rows = np.repeat(np.arange(4), list(counts.values()))
    times = np.random.default_rng(1).poisson(1, (20_000, len(rows)))
    tp, fp, fn = (times[:, rows == i].sum(axis=1) for i in range(3))
    for name, value, drawn in (("precision", 40 / 55, tp / (tp + fp)), ("recall", 40 / 65, tp / (tp + fn)),
                               ("f1_score", 80 / 120, 2 * tp / (2 * tp + fp + fn))):
        assert found[name]["value"] == pytest.approx(value)
        assert (drawn < found[name].lower).mean() == pytest.approx(0.025, abs=0.006)
        assert (drawn > found[name].upper).mean() == pytest.approx(0.025, abs=0.006)
    none = metric_intervals(spark.createDataFrame([(0, 0, 0, 5)], list(counts))).collect()
    assert [tuple(r)[1:] for r in none] == [(0.0, 0.0, 0.0)] * 3
