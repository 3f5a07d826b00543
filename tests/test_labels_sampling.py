"""Silver labels, exact seeded sampling and splits."""

import math

import pytest
from pyspark.sql import functions as F

from claimlab.functions.labels import silver_label
from claimlab.operators import sampling

FLAG_SCHEMA = "id bigint, Y02A bigint, Y02E double, y02x bigint, G06F bigint"


def test_silver_label_hand_cases(spark):
    nan = float("nan")
    rows = [(1, 1, 0.0, 0, 0, 1), (2, 1, 1.0, 0, 0, 1), (3, 0, 0.0, 1, 1, 0), (4, None, 1.0, 0, 0, 1),
            (5, None, None, 0, 0, 0), (6, 0, nan, 0, 0, 0), (7, 1, -1.0, 0, 0, 0), (8, 2, 0.0, 0, 0, 1)]
    df = spark.createDataFrame([r[:5] for r in rows], FLAG_SCHEMA)
    got = {r.id: r.is_green_silver for r in silver_label(df).collect()}
    assert got == {r[0]: r[5] for r in rows}


def test_silver_label_needs_a_flag_column(spark):
    df = spark.createDataFrame([(1, 1)], "id bigint, y02x bigint")
    with pytest.raises(ValueError):
        silver_label(df)


@pytest.mark.parametrize("n,sizes", [(10, (7, 2, 1)), (30, (21, 4, 5)), (1, (1, 0, 0)),
                                     (50000, (35000, 7500, 7500))])
def test_split_sizes(spark, n, sizes):
    assert sampling.split_sizes(n) == sizes
    if n <= 100:
        got = sampling.assign_splits(spark.range(n), "id").groupBy("split").count().collect()
        counts = {r["split"]: r["count"] for r in got}
        assert tuple(counts.get(s, 0) for s in sampling.SPLIT_NAMES) == sizes


def test_rank_is_global_and_partition_independent(spark):
    df = spark.range(5000).withColumn("g", (F.col("id") % 3 == 0).cast("int"))
    a = sampling.shuffle_rows(df.repartition(1), "id").orderBy("id").collect()
    b = sampling.shuffle_rows(df.repartition(7), "id").orderBy("id").collect()
    assert a == b
    idx = sorted(r.row_idx for r in a)
    assert idx == list(range(5000))
    brute = sorted(range(5000), key=lambda i: (__import__("hashlib").md5(f"42:shuffle:{i}".encode()).hexdigest(), i))
    assert [r.id for r in sorted(a, key=lambda r: r.row_idx)] == brute


def test_balanced_sample_exact_and_short_class(spark):
    df = spark.range(1000).withColumn("is_green_silver", (F.col("id") % 5 == 0).cast("int"))
    s = sampling.balanced_sample(df.repartition(3), n_per_class=150)
    counts = {r[0]: r[1] for r in s.groupBy("is_green_silver").count().collect()}
    assert counts == {0: 150, 1: 150}
    assert s.select("id").distinct().count() == 300
    again = sampling.balanced_sample(df.repartition(5), n_per_class=150)
    assert sorted(r.id for r in s.collect()) == sorted(r.id for r in again.collect())
    with pytest.raises(ValueError):
        sampling.balanced_sample(df, n_per_class=201)


def test_sample_fraction_rounds_half_to_even(spark):
    assert sampling.sample_fraction(spark.range(10), 0.70).count() == 7
    assert sampling.sample_fraction(spark.range(3), 0.5).count() == 2
    assert sampling.sample_fraction(spark.range(5), 0.5).count() == round(2.5)


def test_exclude_rows_matches_identity_not_content(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id bigint, text string")
    taken = spark.createDataFrame([(1, "zzz")], "id bigint, text string")
    assert sorted(r.id for r in sampling.exclude_rows(df, taken).collect()) == [2, 3]


def test_concat_parts_tags_and_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id bigint, text string")
    b = spark.createDataFrame([("y", 2)], "text string, id bigint")
    out = sampling.concat_parts({"train": a, "test": b}, tag_col="part").collect()
    assert sorted((r.id, r.part) for r in out) == [(1, "train"), (1, "train"), (2, "test")]
    assert math.isclose(len(out), 3)
