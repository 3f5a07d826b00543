"""Solver parity, encoders, near duplicates and approximate aggregates against brute force."""

import hashlib
import math
import random
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlab.operators.classifier import fit_classifier
from claimlab.operators.encoders import HashedTokenEncoder, embed_text
from claimlab.operators import duplicates
from claimlab.plans import jobs
from claimlab.session import shared_dir


def _newton(X, y, C=1.0):
    n, d = X.shape
    Xa = np.hstack([X, np.ones((n, 1))])
    w = np.zeros(d + 1)
    pen = np.ones(d + 1)
    pen[d] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(-(Xa @ w)))
        g = C * Xa.T @ (p - y) + pen * w
        H = C * (Xa * (p * (1 - p))[:, None]).T @ Xa + np.diag(pen)
        step = np.linalg.solve(H, g)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


def test_fit_matches_single_machine_newton(spark, data_dir):
    featured = jobs._featured(spark, f"{data_dir}/sf0.01").where(F.col("split") == "train_silver")
    rows = featured.select("x", "is_green_silver").collect()
    X = np.array([r.x for r in rows], dtype=np.float64)
    y = np.array([r.is_green_silver for r in rows], dtype=np.float64)
    want = _newton(X, y)
    model = fit_classifier(featured, "x")
    got = np.append(np.array(model.weights), model.intercept)
    assert np.allclose(got, want, rtol=1e-6, atol=1e-8)


def test_fit_one_feature_known_optimum(spark, data_dir):
    # With the silver label as target and x = 10 * (share of 'th' in the text), the L2 fit on
    # the 1,000 documents of sf0.01 has weight -3.171207 and intercept 0.782363.
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    x = (F.lit(10.0) * (F.length("text") - F.length(F.replace("text", F.lit("th"), F.lit("")))) / F.length("text"))
    y = ((F.col("lang") == "de") | (F.col("lang") == "fr") | (F.col("doc_id") % 10 == 0)).cast("int")
    df = docs.select(F.array(x).alias("f"), y.alias("is_green_silver"))
    m = fit_classifier(df, "f")
    assert m.weights[0] == pytest.approx(-3.171207, abs=1e-5)
    assert m.intercept == pytest.approx(0.782363, abs=1e-5)


def test_one_class_training_fails(spark):
    df = spark.createDataFrame([([1.0, 2.0], 1), ([0.5, 0.1], 1)], "x array<double>, is_green_silver int")
    with pytest.raises(ValueError):
        fit_classifier(df, "x")


def test_batched_encoder_equals_spark_hashing(spark, data_dir):
    claims = jobs._claims(spark, f"{data_dir}/sf0.01").select("id", "text")
    py = {r.id: r.embedding for r in embed_text(claims, HashedTokenEncoder, batch_size=32).collect()}
    jvm = {r.id: r.features for r in jobs.hashed_text_features(spark, f"{data_dir}/sf0.01").collect()}
    assert py.keys() == jvm.keys()
    for k, v in jvm.items():
        if v is None:
            assert py[k] is None
        else:
            assert [float(a) for a in py[k]] == v


def _words(t):
    return re.findall(r"[^\W_]+", t.lower())


def _shingles(t):
    w = _words(t)
    if not w:
        return set()
    if len(w) < 5:
        return {" ".join(w)}
    return {" ".join(w[i:i + 5]) for i in range(len(w) - 4)}


def test_near_duplicates_against_all_pairs(spark, data_dir):
    claims = jobs._claims(spark, f"{data_dir}/sf0.01").select("id", "text").collect()
    sets = {r.id: frozenset(_shingles(r.text)) for r in claims if r.text is not None}
    sets = {k: v for k, v in sets.items() if v}
    rows = jobs.near_duplicate_links(spark, f"{data_dir}/sf0.01").collect()
    got = {(r.id_a, r.id_b): r.jaccard for r in rows}
    for (a, b), j in got.items():
        exact = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert a < b and exact >= 0.8 and j == pytest.approx(exact)
    group = {k: k for k in sets}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for a, b in got:
        group[max(root(a), root(b))] = min(root(a), root(b))
    assert all(r.group_id == root(r.id_a) for r in rows)
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.9:
                assert root(a) == root(b), (a, b)


def test_near_duplicate_links_grow_with_the_copies(spark):
    # Made up: one template with a different last word in each copy.
    template = " ".join(f"word{i}" for i in range(60))
    rows = spark.range(2000).select("id", F.concat(F.lit(template + " end"), F.col("id").cast("string")).alias("text"))
    links = duplicates.near_duplicate_pairs(rows)
    assert 1999 <= links.count() <= 10 * 2000


def test_only_keys_are_kept_of_texts_without_near_copies(spark):
    # Made up: 600 unlike texts of 500 words, and a near copy of the first.
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(500)), lambda i: F.concat(F.lit("w"), F.col("id") * 1000 + i)), " ")
    rows = spark.range(600).select("id", text.alias("text"))
    rows = rows.union(rows.where("id = 0").select(F.lit(600), F.concat("text", F.lit(" end"))))
    shared_dir(spark)
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = {*folder.rglob("part-*")}
    assert [(r.id_a, r.id_b) for r in duplicates.near_duplicate_pairs(rows).collect()] == [(0, 600)]
    written = sum(f.stat().st_size for f in {*folder.rglob("part-*")} - before)
    assert 0 < written < 601 * 496 * 8 / 4  # a quarter of all shingle sets


def test_near_copies_are_linked_within_a_family_of_less_similar_texts(spark):
    # Made up: 40 texts with smaller ids differ from each template in 8 words (similarity below 0.7), one in its last word.
    rng = random.Random(6)
    templates = [[f"t{k}w{i}" for i in range(150)] for k in range(10)]
    texts = []
    for n in range(400):
        changed = set(rng.sample(range(4, 146), 8))
        texts.append([f"n{n}w{i}" if i in changed else w for i, w in enumerate(templates[n % 10])])
    for t in templates:
        texts += [t, [*t[:-1], "end"]]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "id bigint, text string").repartition(4)
    links = {(r.id_a, r.id_b) for r in duplicates.near_duplicate_pairs(rows).collect()}
    assert links == {(i, i + 1) for i in range(400, 420, 2)}


def _within_rank(values, q, got, n):
    s = sorted(values)
    target = math.ceil(q * n)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(s) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_text_length_quantiles_within_rank_error(spark, data_dir):
    claims = jobs._claims(spark, f"{data_dir}/sf0.01", None).collect()
    for r in jobs.text_length_quantiles(spark, f"{data_dir}/sf0.01").collect():
        lens = [len(c.text) for c in claims if c.dataset_split == r.dataset_split and c.text is not None]
        assert r.n == len(lens) and r.max_len == max(lens)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _within_rank(lens, q, v, len(lens))


def test_latency_quantiles_within_rank_error(spark, data_dir):
    calls = spark.read.parquet(f"{data_dir}/sf0.01/judge_calls.parquet").dropDuplicates(["call_id"]).collect()
    for r in jobs.judge_latency_quantiles_approx(spark, f"{data_dir}/sf0.01").collect():
        lat = [c.latency_ms for c in calls if c.model == r.model and c.latency_ms is not None]
        assert r.n == len(lat)
        for q, v in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            assert _within_rank(lat, q, v, len(lat))


def test_approx_distinct_within_five_percent(spark, data_dir):
    claims = spark.read.parquet(f"{data_dir}/sf0.1/claims.parquet").collect()
    for r in jobs.approx_distinct_texts(spark, f"{data_dir}/sf0.1").collect():
        texts = [c.text for c in claims if c.dataset_split == r.dataset_split and c.text is not None]
        assert r.n_rows == len(texts)
        assert abs(r.approx_distinct - len(set(texts))) <= 0.05 * len(set(texts))


def test_md5_bucket_rule():
    tok = "turbine"
    want = int(hashlib.md5(tok.encode()).hexdigest()[:8], 16) % 256
    assert HashedTokenEncoder().encode([tok])[0][want] == 1.0
