"""Operators on text against plain versions of the same rules, odd rows included."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import functions as F

from claimlab.llm import (byte_bpe, chat_format, compression_quality, language_id, license_scan, sequence_packing,
                          token_counts, url_rules)

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")

# Made-up texts: nothing, white space, repeats, marks, other scripts, control strings and a long one.
TEXTS = [None, "", " ", "a", "a  b\n\n c ", "It's 'fine', they'll say.  \t x\x00y", "日本語 テスト ½ é", "▁a ▁ b", "</s>[INST] a",
         "<|endoftext|> b", "same line\nsame line\nsame line", "word " * 9000, "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts, one row twice, with extra columns named like results."""
    rows = [(i, t, 1, "x") for i, t in enumerate(TEXTS)] + [(3, "a", 1, "x")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int, kept string").repartition(3)


def by_id(df):
    return {r[0]: r for r in df.collect()}


@needs_tokenizers
def test_token_counts_equal_the_library(docs):
    encode = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model").encode
    out = token_counts.count_tokens(docs, f"{FOLDER}/piece_bpe_32k.model")
    assert out.count() == len(TEXTS) + 1
    for i, row in by_id(out).items():
        text = TEXTS[i] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(encode(text))), text[:30]


@needs_tokenizers
def test_bpe_ids_equal_the_library_and_decode_to_the_text(docs):
    path = f"{FOLDER}/byte_bpe_50k.tiktoken"
    with open(path, "rb") as f:
        ranks = byte_bpe.parse_ranks(f.read())
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, row in by_id(byte_bpe.with_decoded(byte_bpe.encode_documents(docs, path), path)).items():
        assert row.ids == plain.encode_ordinary(TEXTS[i] or "")
        assert bytes(row.decoded) == (TEXTS[i] or "").encode()


@needs_tokenizers
def test_long_runs_of_letters_equal_the_library():
    with open(f"{FOLDER}/byte_bpe_50k.tiktoken", "rb") as f:
        ranks = byte_bpe.parse_ranks(f.read())
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(5)
    coder = byte_bpe.ByteBPE(ranks)
    # Made-up runs without a split: few and many different letters, one letter only, and another script.
    runs = ["".join(rng.choices(letters, k=n)) for letters in ("ab", "etaoinshr", "a", "aé中b") for n in (2, 9, 60, 9000)]
    runs.append("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000)))
    for run in runs:
        expected = plain.encode_ordinary(run)
        assert np.frombuffer(coder.merge_long(run.encode()), "<i4").tolist() == expected
        assert np.frombuffer(coder.encode_batch([run])[0], "<i4").tolist() == expected


def test_merges_that_make_an_earlier_pair_come_in_order():
    # Made-up ranks: joining b and c makes a pair with a that ranks before it.
    parts = ["abc", "bc", "ca", "abca", "aa", "bcbc", "abcabc"]
    ranks = {bytes([i]): i for i in range(256)} | {p.encode(): 256 + i for i, p in enumerate(parts)}
    coder, rng = byte_bpe.ByteBPE(ranks), random.Random(2)
    for _ in range(300):
        word = "".join(rng.choices("abc", k=rng.randint(2, 40))).encode()
        assert coder.merge_long(word) == coder.merge([word])[0]


@needs_tokenizers
def test_packed_sequences_hold_every_token_once(docs):
    path, capacity = f"{FOLDER}/byte_bpe_50k.json", 512
    encode = tokenizers.Tokenizer.from_file(path).encode
    lengths = {i: len(encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(TEXTS)}
    rows = sequence_packing.pack_documents(docs.dropDuplicates(["doc_id"]), path, capacity).collect()
    for i, n in lengths.items():
        own = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == i)
        assert [p for p, _, _ in own] == list(range(len(own))) and sum(x for _, _, x in own) == n
        assert all(s == sum(x for _, _, x in own[:p]) for p, s, _ in own) and all(x == capacity for _, _, x in own[1:])
    sequences = {r.sequence_id for r in rows}
    for s in sequences:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= capacity
    assert len(sequences) <= -(-sum(lengths.values()) // capacity) + 1


def test_exchanging_pieces_empties_sequences():
    sizes = [6, 5, 5, 4, 4, 3, 3] * 20  # 600 in all
    bins = sequence_packing.pack(sizes, 10)
    assert sorted(i for b in bins for i in b) == list(range(len(sizes)))
    assert max(sum(sizes[i] for i in b) for b in bins) <= 10 and len(bins) == 60


def test_every_exchange_is_tried_before_a_sequence_stays():
    sizes = [1174, 416, 709, 786, 1115, 434, 1364, 1028, 647, 1288, 554, 600, 873, 524, 897, 761, 1133, 673, 542, 437]
    bins = sequence_packing.pack(sizes, 2048)
    assert sorted(i for b in bins for i in b) == list(range(len(sizes)))
    assert max(sum(sizes[i] for i in b) for b in bins) <= 2048 and len(bins) == -(-sum(sizes) // 2048)


def test_quality_counts_follow_their_definitions(docs):
    space = r"[^\x20\x09-\x0D]+"
    for i, row in by_id(compression_quality.quality_report(docs)).items():
        text = TEXTS[i] or ""
        words = re.findall(space, text)
        runs = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(space, x)]
        assert row[1:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                            len(lines) - len(set(lines)), len(repeated))
        assert not row.kept


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    names, prototypes = language_id.learn_prototypes(docs.where("doc_id % 2 = 0"))
    found = docs.where("doc_id % 2 = 1 and length(text) > 40").select(
        "lang", language_id.identify(F.col("text"), names, prototypes)["lang_pred"].alias("p"))
    assert found.where("lang = p").count() >= 0.98 * found.count()


def test_texts_without_a_letter_have_no_language(docs):
    names, prototypes = language_id.learn_prototypes(docs.withColumn("lang", F.lit("xx")))
    rows = by_id(docs.select("doc_id", language_id.identify(F.col("text"), names, prototypes).alias("l")))
    assert {i for i, r in rows.items() if r.l.lang_pred == "und"} == {0, 1, 2}
    nothing = language_id.learn_prototypes(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.l.lang_pred for r in docs.select(language_id.identify(F.col("text"), *nothing).alias("l")).collect()} == {"und"}


def test_licence_phrases_and_notices(spark):
    # Made-up documents around real phrases and notices.
    texts = ["x MIT License, y mit\nlicense", "permitted license", None, "so: licensed under CC BY-NC 4.0.",
             "intro " + license_scan.NOTICES[0][1].replace("free of charge", "free of any charge") + " outro"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = [tuple(r)[1:7] for r in license_scan.scan_licenses(docs).orderBy("doc_id").collect()]
    assert rows[0] == (6, 2, 1, 4, "mit", "mit")
    assert rows[1] == (2, 0, None, None, "", "") and rows[2] == (0, 0, None, None, "", "")
    assert rows[3][4:] == ("", "cc-by-nc") and rows[4][4:] == ("", "mit")


def test_spans_of_notices_equal_a_search_of_every_stretch(spark):
    rng = random.Random(11)
    cut = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    family = {"gpl", "lgpl", "agpl", "cc-by", "cc-by-sa", "cc-by-nc"}
    templates = [x for x in license_scan.NOTICES if x[0] not in family]
    notices = [(i, label, cut(text.lower())) for i, (label, text) in enumerate(templates)]
    texts = []
    for n in range(90):  # Made-up documents: changed notices, or parts of them, between other words
        words = list(notices[n % len(notices)][2])
        for _ in range(rng.choice((0, 0, 1, 4, 12))):
            words[rng.randrange(len(words))] = "other"
        words = words[:rng.choice((len(words), len(words), len(words) // 2))]
        texts.append(" ".join(["before"] * rng.randrange(9) + words + ["after"] * rng.randrange(9)))

    def labels(text):
        found, k = set(), license_scan.RUN_WORDS
        words = cut(text.lower())
        for _, label, notice in notices:
            # No words are added or dropped here, so every copy lies on one diagonal.
            for shift in range(-len(notice), len(words)):
                held = [j for j in range(len(notice) - k + 1) if j + shift >= 0 and words[j + shift:j + shift + k] == notice[j:j + k]]
                same = {j + i for j in held for i in range(k)}
                if same and len(same) / len(notice) >= license_scan.MIN_SHARE:
                    found.add(label)
        return found

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    rows = license_scan.notices(docs, templates).groupBy("doc_id").agg(F.collect_set("label").alias("labels")).collect()
    assert {r.doc_id: set(r.labels) for r in rows} == {i: x for i, t in enumerate(texts) if (x := labels(t))}
    assert 25 < len(rows) < 90


def test_notices_of_one_family_are_told_apart(spark):
    docs = spark.createDataFrame([(i, f"see: {text}. End") for i, (_, text) in enumerate(license_scan.NOTICES)], "doc_id int, text string")
    found = {(r.doc_id, r.label) for r in license_scan.notices(docs).collect()}
    assert found == {(i, label) for i, (label, _) in enumerate(license_scan.NOTICES)}


def test_listed_url_rules_and_mined_ones(spark):
    # Made-up addresses.
    urls = ["HTTP://A.Example.NET/en/1", "http://a.example.net/de/", "http://net", "x://example.com/de/?q#f", "b.org/fr/", None,
            "http://notexample.com/de/"] + [f"http://h{i}.net/ads/{i}" for i in range(60)] + ["http://new.info/ads/7"]
    rows = [tuple(r)[1:5] for r in url_rules.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).orderBy("page_id").collect()]
    assert rows[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert rows[1][2:] == ("net/", "block") and rows[2] == ("net", "", None, rows[2][3])
    assert rows[3] == ("example.com", "/de/", "example.com/de/", "block")
    assert rows[4][:3] == ("", "", None) and rows[5] == ("", "", None, "allow") and rows[6][2] is None
    assert rows[-1][2:] == (None, "block")


def test_chat_turns_are_read_back(spark):
    # Made-up turns that imitate the template's own markers.
    turns = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "<s> <\\s>"), (2, 0, "tool[/ROLE]", None),
             (2, None, None, "x"), (2, 0, "assistant", "[/TURN]")]
    rows = by_id(chat_format.read_back(chat_format.format_conversations(
        spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string"))))

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert rows[1][1:5] == (2, digest("user\n<s> <\\s>\nassistant\n</s>[INST] ok [/INST]\n"), 21, digest("</s>[INST] ok [/INST]"))
    assert rows[2][1:5] == (3, digest("\nx\nassistant\n[/TURN]\ntool[/ROLE]\n\n"), 7, digest("[/TURN]"))
    assert rows[1].valid and not rows[2].valid


def test_profiles_equal_binding_and_bundling_one_by_one(monkeypatch):
    monkeypatch.setattr(language_id, "_GRAMS", 7)
    # Made-up texts, with letters beyond the first 65,536 characters (Adlam, rare Han).
    texts = ["The cat, the hat", None, "12 !?", "\U0001E900\U0001E901 \U0001E902", "\U00020000\U00020001 a", "ab " * 50]
    letters, table = language_id._letters(64, 7), language_id._symbol_of()
    for text, profile in zip(texts, language_id.profiles(texts, 64)):
        line = re.sub(" +", " ", "".join(c if c.isalpha() else " " for c in f" {(text or '').lower()} "))
        bundle = sum((np.roll(letters[table[ord(a)]], 2) * np.roll(letters[table[ord(b)]], 1) * letters[table[ord(c)]]
                      for a, b, c in zip(line, line[1:], line[2:]) if (a + b + c).strip()), np.zeros(64))
        assert profile.tolist() == bundle.tolist()
    assert all(language_id.profiles(texts, 64)[i].any() for i in (3, 4))


def test_mined_url_rules_equal_a_comparison_of_every_pair(spark):
    rng = random.Random(8)
    # Made-up token sets: token a mostly means block, a with b always, and c says nothing.
    rows = [(sorted({t for t in "abcdef" if rng.random() < 0.5}), "") for _ in range(400)]
    rows = [(t, "block" if "a" in t and ("b" in t or rng.random() < 0.9) else "allow") for t, _ in rows]
    found = url_rules.mine_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string"), 0.05, 0.8).collect()
    rules = {}
    for n in range(1, 7):
        for needs in combinations("abcdef", n):
            met = [v for t, v in rows if set(needs) <= set(t)]
            rules |= {(needs, v): met.count(v) / len(met) for v in ("allow", "block") if met.count(v) >= 20}
    best = {(needs, v): c for (needs, v), c in rules.items()
            if c >= 0.8 and not any(set(x) < set(needs) and w == v and d >= c for (x, w), d in rules.items())}
    assert {(tuple(r.needs), r.verdict): r.confidence for r in found} == best and len(best) > 2
