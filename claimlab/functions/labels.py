"""Weak ("silver") green-technology labels from classification-code flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GREEN_PREFIX = "Y02"
LABEL_COL = "is_green_silver"


def flag_columns(columns: list[str], prefix: str = GREEN_PREFIX) -> list[str]:
    """Column names starting with ``prefix``, case-sensitively (``y02x`` is not ``Y02``)."""
    return [c for c in columns if c.startswith(prefix)]


def flag_sum(columns: list[str]) -> Column:
    """Sum of the flag columns with each null or NaN taken as 0.

    Built as one ``aggregate`` over an array so that a family of hundreds of
    flags stays a flat expression instead of a deep chain of ``+``.
    """
    vals = [F.coalesce(F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(0.0)), F.lit(0.0))
            for c in columns]
    return F.aggregate(F.array(*vals), F.lit(0.0), lambda acc, x: acc + x)


def silver_label_expr(columns: list[str], prefix: str = GREEN_PREFIX) -> Column:
    """1 when the flags starting with ``prefix`` sum above zero, else 0."""
    cols = flag_columns(columns, prefix)
    if not cols:
        raise ValueError(f"no column name starts with {prefix!r}; cannot derive a silver label")
    return (flag_sum(cols) > 0).cast("int")


def silver_label(df: DataFrame, prefix: str = GREEN_PREFIX, out: str = LABEL_COL) -> DataFrame:
    """Add the silver label column ``out``; raises ValueError when no flag column exists."""
    return df.withColumn(out, silver_label_expr(df.columns, prefix))
