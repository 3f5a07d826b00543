"""Near-duplicate operators and components against brute force, and empty tables for every operator."""

import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from claimlab.llm import (chat_format, compression_quality, license_scan, minhash_dedup, sequence_packing, token_counts,
                          url_rules, vector_dedup)
from claimlab.llm.components import connected_components


def roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    chain = list(range(100, 160))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *((1, k) for k in range(2, 40)), (50, 51), (51, 52), (52, 50), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {n: r for n, r in roots({x for p in links for x in p}, links).items()}


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 32))
    rows = [(i, (centres[i % 12] + rng.standard_normal(32) * 0.25).tolist(), i % 3) for i in range(240)]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, rows[0][1][:8], rows[0][1]]
    rows += [(1000 + i, v, 0 if i < 5 else None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").repartition(4)
    got = {r[0]: tuple(r)[1:] for r in vector_dedup.near_vectors(table, block_rows=50).collect()}
    links = []
    for i, v, g in rows[:240]:
        for j, w, h in rows[:i]:
            if g == h and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                links.append((j, i))
    root = roots([r[0] for r in rows], links)
    assert links and got == {n: (sum(n in p for p in links), root[n], root[n] == n) for n in root}


def test_codes_leave_only_pairs_near_the_threshold_open():
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((20, 256))
    x = pd.Series([centres[i % 20] + rng.standard_normal(256) * rng.choice([0.2, 0.3, 0.6]) for i in range(400)])
    code = vector_dedup.encode(x)
    unit = vector_dedup.unit_rows(x)
    cosine = unit @ unit.T
    opened = np.zeros(cosine.shape, bool)
    for i, j in vector_dedup.open_pairs(code, code, 0.93):
        opened[i, j] = True
    assert opened[cosine >= 0.93].all() and (cosine >= 0.93).sum() > 800
    assert not opened[cosine < 0.7].any() and (cosine < 0.7).any()
    near = np.zeros(cosine.shape, bool)
    for i, j in vector_dedup.close_pairs(code.assign(x=x), code.assign(x=x), 0.93):
        near[i, j] = True
    assert (near == (cosine >= 0.93)).all()


def test_vectors_with_a_plain_key_name_missing_keys_and_other_columns(spark):
    rows = [(1, [1.0, 0.0], "a", 5), (2, [2.0, 0.01], "a", 6), (None, [1.0, 0.0], "a", 7), (3, [1.0, 0.0], "b", 8),
            (4, [1.0], "a", 9), (4, [-3.0], "a", 9)]
    table = spark.createDataFrame(rows, "id bigint, x array<double>, g string, n int")
    got = vector_dedup.near_vectors(table, key="id", vector="x", group="g").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(
        [(1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True), (3, 0, 3, True), (4, 0, 4, True), (4, 0, 4, True)], key=repr)


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(1)
    words = [f"w{rng.randrange(40)}" for _ in range(600)]
    texts = [" ".join(words).encode(), " ".join(words[:480] + ["z"] * 120).encode()]
    owner, shingle, count = minhash_dedup.shingle_bags(texts)
    agree = np.equal(*minhash_dedup.signatures(owner, shingle, count, 2, 4000)).mean()
    bags = [shingle[owner == k].tobytes() + count[owner == k].astype("<i4").tobytes() for k in (0, 1)]
    assert agree == pytest.approx(minhash_dedup.weighted_jaccard(*bags), abs=0.03)


def test_near_copies_group_and_others_stay_alone(spark):
    # Made-up documents: one original with many edited copies, exact copies, and unrelated texts.
    rng = random.Random(2)

    def text(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    original = text(200)
    edited = [original[:k] + ["new"] + original[k + 1:] for k in rng.sample(range(200), 60)]
    texts = [" ".join(t) for t in (original, *edited, *(text(80) for _ in range(50)))] + [" ".join(original).upper()] * 2
    texts += [None, "", " ", "two words", "two words"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    got = {r.doc_id: r.component_id for r in minhash_dedup.near_duplicates(table).collect()}
    n = len(texts)
    want = {i: 0 if i <= 60 or i in (111, 112) else i for i in range(n)}
    want[n - 1] = n - 2
    assert got == want
    assert minhash_dedup.keep_first_of_group(table).count() == len(set(want.values()))


def test_groups_equal_those_of_all_pairs(spark):
    # Made-up documents that share a long passage and differ in their endings: alike, but few of them alike enough.
    rng = random.Random(4)
    blocks = [[f"b{k}w{i}" for i in range(10)] for k in range(12)]
    passage = [f"p{i}" for i in range(150)]
    texts = [passage + sum((blocks[k] for k in sorted(rng.sample(range(12), 5))), []) for _ in range(60)]
    bags = [Counter(zip(*(t[j:] for j in range(5)))) for t in texts]
    links = [(i, j) for j in range(60) for i in range(j) if (bags[i] & bags[j]).total() >= 0.8 * (bags[i] | bags[j]).total()]
    want = roots(range(60), links)
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: r.component_id for r in minhash_dedup.near_duplicates(table).collect()}
    assert 2 < len(set(want.values())) < 40 and got == want


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert minhash_dedup.near_duplicates(docs).count() == 0
    assert compression_quality.quality_report(docs).count() == 0
    assert license_scan.scan_licenses(docs).count() == 0
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id bigint, url string")).count() == 0
    assert vector_dedup.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0
    turns = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert chat_format.read_back(chat_format.format_conversations(turns)).count() == 0
    if folder := os.environ.get("TOKENIZER_DIR"):
        assert token_counts.count_tokens(docs, f"{folder}/piece_bpe_32k.model").count() == 0
        assert sequence_packing.pack_documents(docs, f"{folder}/byte_bpe_50k.json").count() == 0


def test_components_leave_no_shuffle_files_of_their_steps(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {name for f in disk.getAllFiles().mkString("\n").split("\n") if (name := f.rsplit("/", 1)[-1]).startswith("shuffle_")}

    old = shuffle_files()
    groups = connected_components(spark.range(40).selectExpr("id AS a", "id + 1 AS b"))
    assert not shuffle_files() - old
    assert spark.conf.get(setting) == before
    assert {(r.node, r.component) for r in groups.collect()} == {(i, 0) for i in range(41)}
