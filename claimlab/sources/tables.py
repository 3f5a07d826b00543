"""Declared schemas and readers for the workload's tables.

Every read declares its schema, so a changed file is an error rather than a
silently re-typed column, and Parquet scans prune to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLAIMS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("publication_number", T.StringType()),
    T.StructField("claim_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("Y02A", T.LongType()),
    T.StructField("Y02B", T.LongType()),
    T.StructField("Y02C", T.LongType()),
    T.StructField("Y02D", T.LongType()),
    T.StructField("Y02E", T.LongType()),
    T.StructField("Y02P", T.LongType()),
    T.StructField("Y02T", T.LongType()),
    T.StructField("Y02W", T.DoubleType()),
    T.StructField("G06F", T.LongType()),
    T.StructField("H01M", T.LongType()),
    T.StructField("Y04S", T.LongType()),
    T.StructField("y02x", T.IntegerType()),
    T.StructField("applicant", T.StringType()),
    T.StructField("filing_date", T.DateType()),
    T.StructField("dataset_split", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

CLAIM_VECTORS_SCHEMA = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("encoder", T.StringType()),
    T.StructField("encoder_version", T.StringType()),
    T.StructField("dim", T.IntegerType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
    T.StructField("embedded_at", T.TimestampType()),
])

JUDGE_CALLS_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("max_tokens", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("latency_ms", T.LongType()),
    T.StructField("response", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("prompt_tokens", T.IntegerType()),
    T.StructField("completion_tokens", T.IntegerType()),
])

REVIEW_ITEMS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("queued_at", T.TimestampType()),
    T.StructField("human_label_is_green", T.StringType()),
    T.StructField("human_notes", T.StringType()),
    T.StructField("reviewed_at", T.TimestampType()),
])

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("run_type", T.StringType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1_score", T.DoubleType()),
])

SCHEMAS = {
    "claims": CLAIMS_SCHEMA,
    "claim_vectors": CLAIM_VECTORS_SCHEMA,
    "judge_calls": JUDGE_CALLS_SCHEMA,
    "review_items": REVIEW_ITEMS_SCHEMA,
    "eval_runs": RUN_LOG_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one Parquet dataset per table."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def corpus_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType:
    """The declared schema with the ``Y02`` flag columns that the corpus itself has.

    Deliveries differ in their flag columns: those declared but absent are left
    out, and others are added with the type they are stored in.
    """
    found = spark.read.format(fmt).load(path).schema
    kept = [f for f in CLAIMS_SCHEMA if not f.name.startswith("Y02") or f.name in found.names]
    return T.StructType(kept + [f for f in found if f.name.startswith("Y02") and f.name not in CLAIMS_SCHEMA.names])


def load_corpus(spark: SparkSession, path: str, split: str | None = "train",
                fmt: str = "parquet") -> DataFrame:
    """Scan one named split of the claim corpus with the declared schema.

    ``split`` is compared exactly (case-sensitive); ``None`` keeps every split.
    Rows delivered twice stay twice: this is a scan, not a cleanup. The
    filter reaches the Parquet reader as a pushed predicate.
    """
    df = spark.read.format(fmt).schema(corpus_schema(spark, path, fmt)).load(path)
    if split is not None:
        df = df.where(F.col("dataset_split") == F.lit(split))
    return df


def unique_claims(df: DataFrame, key: str = "id", partitions: int | None = None) -> DataFrame:
    """One row per claim id. Rows sharing an id are repeated deliveries of the
    same row, so any one of them serves; the aggregation combines map-side.

    ``partitions`` fixes the number of hash partitions by id. CPU-heavy text
    steps pass it so that adaptive execution, which sizes partitions by bytes,
    does not merge a small but costly input into a single task; the
    de-duplication and any later aggregation by id reuse that partitioning.
    """
    if partitions:
        df = df.repartition(partitions, key)
    return df.dropDuplicates([key])


def merge_deliveries(existing: DataFrame, delivery: DataFrame, key: str = "id") -> DataFrame:
    """The merged corpus after a new delivery: one row per id, by column name.

    Idempotent: merging a delivery whose ids are already present (a repeated
    delivery) gives the same table, since rows sharing an id are identical.
    """
    return unique_claims(existing.unionByName(delivery.select(*existing.columns)), key)


def work_partitions(spark: SparkSession) -> int:
    """Partition count for CPU-heavy per-row work: the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def claims_split(spark: SparkSession, base: str, split: str | None = "train",
                 partitions: int | None = None) -> DataFrame:
    """Distinct claims of one dataset split read from a table folder."""
    return unique_claims(load_corpus(spark, table_path(base, "claims"), split), "id", partitions)
