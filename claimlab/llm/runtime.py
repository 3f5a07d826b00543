"""What the text operators need from a Spark session."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlab.session import shared_dir, ship_package

#: Documents are large rows: a default Arrow batch of them would take hundreds of megabytes in each Python worker.
ARROW_BATCH_BYTES = 8 << 20
_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare(spark: SparkSession, batch_bytes: int = ARROW_BATCH_BYTES) -> None:
    """Make this package importable on executors, set the checkpoint folder, and keep Arrow batches small."""
    ship_package(spark)
    shared_dir(spark)
    spark.conf.set(_BATCH_CONF, str(batch_bytes))


#: Texts of reference items that are collected and broadcast at a time.
PART_BYTES = 16 << 20


def item_parts(items: DataFrame, key: str, text: str, part_bytes: int = PART_BYTES) -> Iterator[list[tuple]]:
    """Distinct rows (key, text) in lists of about ``part_bytes``, so that a table of any size is handled part by part.

    All rows of a key are in the same part. Null texts are left out. There is
    at least one list, perhaps empty.
    """
    rows = items.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null").distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-size // part_bytes))
    for i in range(n):
        yield [tuple(r) for r in rows.where(F.pmod(F.xxhash64("key"), F.lit(n)) == i).collect()]
