"""The stages from raw documents to packed sequences, on odd rows."""

import os
import random

import pytest

import corpus_pipeline

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder")
#: Made-up languages: each draws its words from letters of its own.
LETTERS = {"en": "eeettaoinshrdlwy", "de": "eeennisratdhuläöüß"}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(LETTERS[lang], k=rng.randint(2, 9))) for _ in range(n)) + "."


def write(spark, folder, rows):
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, `a.b` int, kept string").repartition(3).write.parquet(
        f"{folder}/documents.parquet")
    return str(folder)


@needs_tokenizers
def test_stages_keep_one_clean_copy_of_each_text(spark, tmp_path):
    rng = random.Random(4)
    texts = {i: (prose(rng, "en" if i % 2 else "de", 150), "en" if i % 2 else "de") for i in range(40)}
    rows = [(i, t, lang, i, "x") for i, (t, lang) in texts.items()]
    rows += [(100, texts[3][0], None, 0, "x"), (101, texts[4][0] + " neu", "de", 0, "x")]  # copies under other keys
    rows += [rows[5], rows[5]]                                                            # one delivered three times
    long_text = prose(rng, "en", 40_000)
    rows += [(200, None, "en", 0, "x"), (201, "", None, 0, None), (202, "too short", "en", 0, "x"),
             (203, "same words again " * 200, "en", 0, "x"), (204, "12 34 " * 100, "en", 0, "x"), (205, long_text, "en", 0, "x")]
    folder = write(spark, tmp_path, rows)
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "a.b", "kept"], name
        left.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    clean = [*range(40), 205]
    assert left[0] == left[1] == sorted([*clean, 5, 5, 100, 101])
    assert left[2] == clean
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sorted({r.doc_id for r in packed}) == clean
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048


@needs_tokenizers
def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [])).count() == 0
