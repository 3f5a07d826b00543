"""Seeded, partition-independent ordering keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_digest(key: str, seed: int, salt: str) -> Column:
    """Lower-case hex MD5 of ``'<seed>:<salt>:<key>'``.

    Ordering rows by this digest (then by key) is a seeded random order that
    depends only on the key, never on input order or partitioning. Each use
    takes its own salt so that, for example, the order that picks a sample is
    unrelated to the order that splits it.
    """
    return F.md5(F.concat(F.lit(f"{seed}:{salt}:"), F.col(key).cast("string")))
