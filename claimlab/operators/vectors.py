"""Validation and selection of stored encoder vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARANTINE_REASONS = ("unknown_claim", "null_vector", "wrong_length", "nan_value")
#: Columns that identify one stored vector row; rows equal in them are copies.
VECTOR_ROW_KEY = ["claim_id", "encoder", "encoder_version", "embedded_at"]


def has_nan(vector: Column) -> Column:
    return F.exists(vector, lambda x: F.isnan(x))


def usable_vector(vector: str = "vector", dim: str = "dim") -> Column:
    """Not null, exactly ``dim`` elements, no NaN."""
    v = F.col(vector)
    return v.isNotNull() & (F.size(v) == F.col(dim)) & ~has_nan(v)


def vector_problem(known: Column, vector: str = "vector", dim: str = "dim") -> Column:
    """The first reason that applies, in quarantine order, or null for a valid row."""
    v = F.col(vector)
    return (F.when(~known, F.lit("unknown_claim"))
             .when(v.isNull(), F.lit("null_vector"))
             .when(F.size(v) != F.col(dim), F.lit("wrong_length"))
             .when(has_nan(v), F.lit("nan_value")))


def claim_ids(claims: DataFrame, key: str = "id") -> DataFrame:
    return claims.select(F.col(key).alias("claim_id")).distinct()


def tag_vector_rows(vectors: DataFrame, ids: DataFrame) -> DataFrame:
    """Distinct vector rows with a ``reason`` column (null when valid)."""
    known = ids.select("claim_id", F.lit(True).alias("_known"))
    rows = vectors.dropDuplicates(VECTOR_ROW_KEY)
    tagged = rows.join(known, "claim_id", "left")
    return tagged.withColumn("reason", vector_problem(F.coalesce(F.col("_known"), F.lit(False)))) \
                 .drop("_known")


def validate_claim_vectors(vectors: DataFrame, claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored vectors into (valid rows, quarantined rows with their reason)."""
    tagged = tag_vector_rows(vectors, claim_ids(claims))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull()) \
                .select("claim_id", "encoder_version", "embedded_at", "reason")
    return valid, bad


def latest_claim_vector(vectors: DataFrame, claims: DataFrame) -> DataFrame:
    """One valid vector per (claim_id, encoder_version): the latest embedded one.

    The semi join partitions by claim id, and the aggregation reuses that
    partitioning; ``max_by`` combines map-side, so a claim re-encoded many
    times never gathers its rows in one place.
    """
    valid = vectors.where(usable_vector()).join(claim_ids(claims), "claim_id", "left_semi")
    latest = valid.groupBy("claim_id", "encoder_version").agg(
        F.max_by(F.struct("embedded_at", "vector"), "embedded_at").alias("_v"))
    return latest.select("claim_id", "encoder_version", "_v.vector", "_v.embedded_at")


def features_of_version(vectors: DataFrame, claims: DataFrame, version: str = "v1") -> DataFrame:
    """(claim_id, vector) for the latest valid vector of one encoder version."""
    return (latest_claim_vector(vectors.where(F.col("encoder_version") == version), claims)
            .select("claim_id", "vector"))
