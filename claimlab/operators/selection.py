"""Uncertainty sampling: score, rank and shape the reviewer's queue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlab.functions.keys import seeded_digest


def uncertainty_expr(p: str | Column = "p_green") -> Column:
    """1 - 2|p - 0.5|: 1 at p = 0.5, 0 at p = 0 or 1; null for a null or NaN p."""
    col = F.col(p) if isinstance(p, str) else p
    return F.when(col.isNull() | F.isnan(col), F.lit(None).cast("double")) \
            .otherwise(F.lit(1.0) - F.lit(2.0) * F.abs(col - F.lit(0.5)))


def uncertainty(df: DataFrame, p: str = "p_green", out: str = "u") -> DataFrame:
    return df.withColumn(out, uncertainty_expr(p))


def most_uncertain(scored: DataFrame, key: str = "id", k: int = 100, u: str = "u",
                   rank_col: str = "rank") -> DataFrame:
    """The k rows with the highest ``u`` (null last), ties by key, numbered 1..k.

    The order-and-limit runs as a distributed top-k (each partition keeps its
    own k best before one merge), so only k rows ever meet in one task.
    """
    top = scored.orderBy(F.desc_nulls_last(u), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc_nulls_last(u), F.asc(key))
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def uncertainty_histogram(scored: DataFrame, u: str = "u", buckets: int = 10) -> DataFrame:
    """Rows per bucket b of ``b/10 <= u < (b+1)/10`` (u = 1 in the last); all buckets shown."""
    spark = scored.sparkSession
    b = F.least(F.floor(F.col(u) * buckets), F.lit(buckets - 1)).cast("int")
    counts = scored.where(F.col(u).isNotNull()).groupBy(b.alias("bucket")) \
                   .agg(F.count(F.lit(1)).alias("n"))
    all_b = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return (all_b.join(counts, "bucket", "left")
                 .select("bucket", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
                 .orderBy("bucket"))


def review_queue(top: DataFrame, id_col: str = "id", rank_col: str = "rank") -> DataFrame:
    """The reviewer's queue: doc_id, text, p_green, u and two empty human columns.

    The silver label is left out on purpose: the reviewer must not see it.
    """
    return (top.orderBy(rank_col)
               .select(F.col(id_col).alias("doc_id"), "text", "p_green", "u",
                       F.lit("").alias("human_label_is_green"), F.lit("").alias("human_notes")))


def preview(df: DataFrame, order_by: list, n: int = 5, position: str = "position") -> DataFrame:
    """The first n rows in ``order_by`` order, numbered from 0."""
    top = df.orderBy(*order_by).limit(n)
    return top.withColumn(position, (F.row_number().over(Window.orderBy(*order_by)) - 1).cast("int"))


def weighted_sample(df: DataFrame, weight: Column, k: int = 100, key: str = "id", seed: int = 42,
                    out: str = "inclusion_p") -> DataFrame:
    """``k`` rows drawn without replacement, heavier ones more often, with each one's chance; all rows if there are no more.

    Every row waits for an exponential time at the rate of its weight, drawn
    from the seeded digest of its key, and the ``k`` shortest waits are taken.
    With t the shortest wait left out, a row's chance is 1 - exp(-t * weight),
    and dividing by it makes sums over the sample unbiased for sums over all
    rows. Weights must be above 0. Each task keeps its own k + 1 shortest waits.
    """
    digits = F.conv(F.substring(seeded_digest(key, seed, "weighted"), 1, 13), 16, 10).cast("double")
    wait = -F.log((digits + 0.5) / 2.0 ** 52) / weight
    first = df.withColumn("_wait", wait).orderBy("_wait", key).limit(k + 1).checkpoint()
    waits = sorted(r["_wait"] for r in first.select("_wait").collect())
    if len(waits) <= k:
        return first.drop("_wait").withColumn(out, F.lit(1.0))
    return first.where(F.col("_wait") < waits[k]).withColumn(out, -F.expm1(-F.lit(waits[k]) * weight)).drop("_wait")
