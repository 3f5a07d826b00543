"""Drift between deliveries, from stored summaries that merge.

A summary is a KLL quantile sketch: a few kilobytes per delivery and measure,
whatever the number of values. Rows that arrive late for a delivery add
another summary of it, and reading merges them. So a new delivery is compared
with earlier ones without reading their rows again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Size parameter of the sketches; ranks are then off by less than 0.1% of the values.
SKETCH_K = 4096
#: Quantiles by which two deliveries are compared; their shares are then off by at most one part in as many.
POINTS = 400


def store_summaries(values: DataFrame, path: str) -> None:
    """Append one summary per delivery and measure of ``values`` (month, measure, value) to the table at ``path``."""
    (values.where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("month", "measure")
     .agg(F.kll_sketch_agg_double("value", F.lit(SKETCH_K)).alias("sketch")).write.mode("append").parquet(path))


def drift_report(spark: SparkSession, path: str) -> DataFrame:
    """(month, measure, n, p50, drift) per delivery and measure with stored summaries.

    ``drift`` is the largest difference between the shares of values up to x
    in this delivery and in the one before it that has the measure, over all
    x; null for the first. It reads one small row per delivery.
    """
    merged = spark.read.parquet(path).groupBy("month", "measure").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    quantiles = F.array(*(F.lit(i / POINTS) for i in range(1, POINTS + 1)))
    now = merged.select("month", "measure", F.kll_sketch_get_n_double("sketch").alias("n"),
                        F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("p50"),
                        F.kll_sketch_get_quantile_double("sketch", quantiles).alias("now"))
    both = now.withColumn("before", F.lag("now").over(Window.partitionBy("measure").orderBy("month")))

    def share(quantiles: str, x: Column) -> Column:
        return F.size(F.filter(quantiles, lambda q: q <= x)) / POINTS

    apart = F.transform(F.array_union("now", "before"), lambda x: F.abs(share("now", x) - share("before", x)))
    return both.select("month", "measure", "n", "p50", F.array_max(apart).alias("drift"))
