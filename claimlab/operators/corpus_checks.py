"""Data-quality checks and profiles of the claim corpus, before labelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlab.functions.labels import GREEN_PREFIX, LABEL_COL
from claimlab.functions.text import is_blank


def validate_corpus_rows(claims: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined (id, reason)): 'null_text' or 'blank_text'.

    Short texts such as 'NA', '007' or a dash are valid.
    """
    reason = (F.when(F.col("text").isNull(), F.lit("null_text"))
               .when(is_blank("text"), F.lit("blank_text")))
    tagged = claims.withColumn("_reason", reason)
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).select(key, F.col("_reason").alias("reason"))
    return valid, bad


def flag_quality_audit(claims: DataFrame, columns: list[str], prefix: str = GREEN_PREFIX) -> DataFrame:
    """Per flag column: nulls, NaN, positives, negatives and values other than 0/1.

    One aggregation pass computes every count (a single partial aggregate per
    task), then the one-row result is unpivoted into a row per column.
    """
    aggs, rows = [], []
    for i, c in enumerate(columns):
        v = F.col(f"`{c}`").cast("double")
        num = v.isNotNull() & ~F.isnan(v)
        aggs += [F.count_if(v.isNull()).alias(f"n{i}_null"),
                 F.count_if(v.isNotNull() & F.isnan(v)).alias(f"n{i}_nan"),
                 F.count_if(num & (v > 0)).alias(f"n{i}_pos"),
                 F.count_if(num & (v < 0)).alias(f"n{i}_neg"),
                 F.count_if(num & ~v.isin(0.0, 1.0)).alias(f"n{i}_other")]
        rows.append(F.struct(F.lit(c).alias("column_name"),
                             F.lit(c.startswith(prefix)).alias("is_green_flag"),
                             *[F.col(f"n{i}_{s}").alias(f"n_{t}") for s, t in
                               [("null", "null"), ("nan", "nan"), ("pos", "positive"),
                                ("neg", "negative"), ("other", "other")]]))
    return claims.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def silver_rate_by_applicant(labelled: DataFrame, label: str = LABEL_COL) -> DataFrame:
    """Silver-positive share per applicant exactly as stored (null is one group).

    A dominant applicant is just one hash-aggregation key: the partial
    aggregate collapses its rows in every task before the shuffle.
    """
    return (labelled.groupBy("applicant")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(label) == 1).alias("n_green"))
            .withColumn("green_share", F.col("n_green") / F.col("n_rows")))


def text_length_quantiles(claims: DataFrame, by: str = "dataset_split", accuracy: int = 10000) -> DataFrame:
    """Per split: texts counted, exact longest, and approximate p50/p90/p99 in code points."""
    n = F.length("text")
    q = F.percentile_approx(n, [0.5, 0.9, 0.99], accuracy)
    return (claims.where(F.col("text").isNotNull()).groupBy(by)
            .agg(F.count(F.lit(1)).alias("n"), F.max(n).cast("bigint").alias("max_len"), q.alias("_q"))
            .select(by, "n", "max_len", *[F.col("_q")[i].cast("double").alias(c)
                                           for i, c in enumerate(["p50", "p90", "p99"])]))


def approx_distinct_texts(claims: DataFrame, by: str = "dataset_split", rsd: float = 0.01) -> DataFrame:
    """Per split: rows with a text (exact) and an HyperLogLog++ estimate of distinct texts."""
    return (claims.where(F.col("text").isNotNull()).groupBy(by)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("text", rsd).cast("bigint").alias("approx_distinct")))


def vector_coverage(labelled: DataFrame, covered_ids: DataFrame, label: str = LABEL_COL) -> DataFrame:
    """Share of claims with a usable vector per (dataset_split, silver label)."""
    cov = covered_ids.select(F.col("claim_id").alias("id")).distinct().withColumn("_cov", F.lit(1))
    j = labelled.select("id", "dataset_split", label).join(cov, "id", "left")
    return (j.groupBy("dataset_split", label)
            .agg(F.count(F.lit(1)).alias("n_claims"), F.count("_cov").alias("n_covered"))
            .withColumn("covered_share", F.col("n_covered") / F.col("n_claims")))
