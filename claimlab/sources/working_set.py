"""Parquet storage of the working set, partitioned by split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlab.functions.labels import LABEL_COL
from claimlab.sources.tables import CLAIMS_SCHEMA


def write_working_set(df: DataFrame, path: str) -> None:
    """Write all columns as Parquet partitioned by ``split``, replacing earlier output."""
    df.write.mode("overwrite").partitionBy("split").parquet(path)


def read_working_set(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """Scan the working set; a split filter prunes to that split's folder."""
    df = spark.read.parquet(path)
    if split is not None:
        df = df.where(F.col("split") == split)
    cols = [f.name for f in CLAIMS_SCHEMA.fields if f.name in df.columns]
    rest = [c for c in df.columns if c not in cols and c not in (LABEL_COL, "split")]
    return df.select(*cols, *rest, F.col(LABEL_COL).cast("int"), F.col("split"))
