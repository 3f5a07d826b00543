"""CSV hand-off files for human reviewers.

CSV is used only where a person opens the file; everything else stays in
Parquet. The options make text survive a write and a read unchanged: quotes
are doubled rather than backslash-escaped, edge spaces are kept, and quoted
fields may span lines (CR, LF or CRLF inside a quoted field are kept as is).
Multi-line CSV cannot be split between tasks on read, which is acceptable for
a reviewer-sized file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REVIEW_QUEUE_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("p_green", T.DoubleType()),
    T.StructField("u", T.DoubleType()),
    T.StructField("human_label_is_green", T.StringType()),
    T.StructField("human_notes", T.StringType()),
])

REVIEW_SHEET_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("p_green", T.DoubleType()),
    T.StructField("u", T.DoubleType()),
    T.StructField("llm_green_suggested", T.IntegerType()),
    T.StructField("llm_confidence", T.StringType()),
    T.StructField("llm_rationale", T.StringType()),
    T.StructField("human_label_is_green", T.StringType()),
    T.StructField("human_notes", T.StringType()),
])

TEXT_ROWS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
])

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def write_review_csv(df: DataFrame, path: str, order_by: list | None = None,
                     single_file: bool = True) -> None:
    """Write ``df`` as CSV with a header, replacing earlier output at ``path``.

    ``single_file`` gives a reviewer one file in ``order_by`` order (for a
    queue of bounded size); large outputs should pass ``single_file=False``
    and keep one part per partition.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_review_csv(spark: SparkSession, path: str, schema: T.StructType = REVIEW_QUEUE_SCHEMA) -> DataFrame:
    """Read a reviewer CSV with a declared schema; empty fields read back as null."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
