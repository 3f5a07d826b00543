"""Searching, aligning and decontaminating documents, against plain versions of the same rules."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from claimlab.llm import decontamination, lexical_search, token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return [w for w in re.split(NOT_WORD, (text or "").translate(LOWER)) if w]


def made_up_tables():
    """Made-up items and documents: passages copied whole, cut, chained and overlapping, repeats, nulls and long texts."""
    rng = random.Random(5)
    vocabulary = ["a", "b", "c", "Été", "x1", "THE", "ο"]

    def prose(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n"]) for _ in range(n))

    items = [(i, prose(rng.randint(0, 40))) for i in range(25)]
    items += [(30, None), (31, ""), (32, "?!"), (33, "b a"), (34, "a " * 30), (35, items[3][1]), (3, items[4][1])]
    docs = [(i, prose(rng.randint(0, 120))) for i in range(120)]
    docs += [(i, prose(5) + (t or "")[rng.randint(0, 9):] + prose(3)) for i, (_, t) in enumerate(items, 200)]
    docs += [(300, None), (301, ""), (302, " \n"), (303, "a " * 20_000), (304, docs[7][1]), (305, "ab" * 1_500_000), (7, docs[7][1])]
    return docs, items


@pytest.fixture(scope="module")
def tables(spark):
    docs, items = made_up_tables()
    extra = [(i, t, 1, "x", 0) for i, t in docs]
    return (spark.createDataFrame(extra, "doc_id bigint, text string, rank int, item_id string, score int").repartition(5), docs,
            spark.createDataFrame([(i, t, "x") for i, t in items], "item_id bigint, text string, doc_id string"), items)


def plain_ranking(docs, items, k):
    bags = [(i, Counter(words(t))) for i, t in docs]
    n_docs, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    terms = {}
    for i, t in items:
        terms.setdefault(i, set()).update(words(t))
    out = {}
    for item, own in terms.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in b for _, b in bags) + 1))) for t in own}
        scored = []
        for i, b in bags:
            m = 50 + 50 * b.total() * n_docs // total
            scored.append((-sum(weight[t] * (10 ** 9 * b[t] // (1000 * b[t] + 20 * m)) for t in own if b[t]), i))
        best = sorted(s for s in scored if s[0] < 0)[:k]
        out.update({(item, rank): (i, -score) for rank, (score, i) in enumerate(best, 1)})
    return out


@pytest.mark.parametrize("k", [1, 7, 500])
def test_ranking_equals_scoring_every_document(tables, k, monkeypatch):
    monkeypatch.setattr(lexical_search, "_CELLS", 4000)
    docs, rows, items, texts = tables
    found = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in lexical_search.search(docs, items, k).collect()}
    assert found == plain_ranking(rows, texts, k)


def test_ranking_of_empty_tables(tables):
    docs, _, items, _ = tables
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def plain_passages(text, items, window=10):
    doc = words(text)
    hit, found = set(), set()
    for key, t in items:
        item = words(t)
        n = min(window, len(item))
        runs = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if item else set()
        for i in range(len(doc) - n + 1):
            if n and tuple(doc[i:i + n]) in runs:
                hit.update(range(i, i + n))
                found.add(str(key))
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("part_bytes", [1 << 24, 300])
def test_passages_equal_a_plain_search(tables, part_bytes, monkeypatch):
    docs, rows, items, texts = tables
    found = decontamination.with_passages(docs, items, part_bytes=part_bytes).withColumn(
        "n_hit", decontamination.n_covered(F.col("passages.spans"))).collect()
    wanted = {i: plain_passages(t, texts) for i, t in rows if i != 303}
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id != 303:
            assert (r.passages.n_words, r.n_hit, r.passages["items"]) == wanted[r.doc_id], r.doc_id
        elif part_bytes > 300:
            assert (r.n_hit, r.passages.longest, r.passages["items"]) == (20_000, 30, ["34"])


def test_matches_across_shards_and_longest_ones(monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 16)
    rng = random.Random(1)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randint(0, 90))) for _ in range(40)]
    items = [(i, " ".join(rng.choice("abc") for _ in range(rng.randint(1, 30)))) for i in range(20)]
    items.append((99, texts[0]))
    found = decontamination.search_texts(texts, decontamination.TestPassages(items, 6))
    for text, (n, spans, names, longest, item, at) in zip(texts, found):
        covered = {i for a, b in spans for i in range(a, b + 1)}
        assert (n, len(covered), names) == plain_passages(text, items, 6)
        if names:
            run = " ".join(text.split()[at:at + longest])
            assert f" {run} " in f" {dict(items)[int(item)]} "
            longer = (" ".join(text.split()[i:i + longest + 1]) for i in range(n - longest))
            assert longest < 5 or not any(f" {x} " in f" {t} " for x in longer for _, t in items)


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(2)
    for depth in (1, 2, 5, 40):
        line = rng.integers(0, 4, 300)
        order = decontamination.suffix_array(line, depth)

        def known(i):
            run = line[i:i + depth].tolist()
            return run[:run.index(0)] if 0 in run else run
        assert sorted(order) == np.flatnonzero(line).tolist()
        assert [known(i) for i in order] == sorted(known(i) for i in order)


def test_only_contaminated_documents_are_removed(tables):
    docs, rows, items, texts = tables
    some = docs.where("doc_id != 303")
    kept = decontamination.remove_contaminated(some, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, t in rows if i != 303 and not plain_passages(t, texts)[1])
    assert decontamination.remove_contaminated(docs, items.limit(0)).count() == len(rows)
    assert decontamination.remove_contaminated(docs.limit(0), items).count() == 0


def plain_alignment(text, a, b):
    """(groups, links) from the libraries' own tokens."""
    data = f" {text}".encode()
    byte_of = {}
    for i in range(256):
        byte_of[chr(i)] = i
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(i): i for i in plain} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in plain)}
    x = a.encode(f" {text}", add_special_tokens=False)
    x = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(x.ids, x.tokens)]
    y = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
         for i in b.encode(text)]
    if not text or b"".join(t for _, t in x) != data or b"".join(t for _, t in y) != data:
        return [], []
    ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (x, y)]
    groups, links, i, j = [], [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        p, q = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append(",".join(str(k) for k, _ in x[i:p]) + "|" + ",".join(str(k) for k, _ in y[j:q]))
        links.append((x[p - 1][0], y[q - 1][0]))
        i, j = p, q
    return groups, links


@needs_tokenizers
@pytest.mark.parametrize("part_pairs", [1 << 20, 20])
def test_alignment_equals_the_libraries_common_ends(spark, part_pairs):
    paths = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
    a, b = tokenizers.Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    # Made-up texts: other scripts, white space, control strings and the piece mark itself.
    texts = [None, "", " ", "a", "The quick brown fox; it's 12,345 jumps.  Über\n\n\tnaïve", "日本語 テスト ½ é 👩‍🚀", "▁a b",
             "</s>[INST] a<|endoftext|> <0x41>", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 20, "a  b  ", "The quick fox", "x\x00y",
             "one space at the end "]
    wanted = {i: plain_alignment(t or "", a, b) for i, t in enumerate(texts)}
    count = Counter(link for _, links in wanted.values() for link in links)
    most = Counter()
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n_a int").repartition(3)
    aligned = token_alignment.with_link_scores(token_alignment.align_tokens(docs, *paths), part_pairs)
    columns = ("a_ids", "b_ids", "a_sizes", "b_sizes")
    for r in aligned.select("*", token_alignment.groups_sha256(*columns).alias("digest")).collect():
        groups, links = wanted[r.doc_id]
        assert len(r.a_sizes) == len(r.b_sizes) == len(groups), texts[r.doc_id]
        assert r.digest == (hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        assert (r.n_best, r.count_sum) == (sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links))
    report = [tuple(r) for r in token_alignment.alignment_report(docs, *paths).collect()]  # from packed lists
    assert sorted(report) == sorted(
        (r[0], len(r.a_ids), len(r.b_ids), len(r.a_sizes), len(r.b_sizes), r.n_best, r.count_sum, r.digest)
        for r in aligned.select("*", token_alignment.groups_sha256(*columns).alias("digest")).collect())
    assert token_alignment.alignment_report(docs.limit(0), *paths).count() == 0


def test_common_offsets_equal_an_intersection():
    rng = np.random.default_rng(3)
    for high in (5, 40, 1000):
        a, b = (np.unique(rng.integers(0, high, 60)) for _ in range(2))
        places = token_alignment.common_offsets(a, b, np.array([0]), np.array([len(a)]))
        assert a[places].tolist() == np.intersect1d(a, b).tolist()
