"""Hashed token counts: a deterministic stand-in encoder that runs inside Spark.

Words are split and hashed by built-in expressions; one Arrow function then
counts each text's buckets for a whole batch at once. No row is made per word
and nothing is shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlab.functions.text import token_bucket, words

N_FEATURES = 256


def hashed_text_features(df: DataFrame, key: str = "id", text: str = "text",
                         n_features: int = N_FEATURES, out: str = "features") -> DataFrame:
    """(key, features): element b counts the text's tokens whose MD5 bucket is b.

    A null text gives a null array; an empty or blank text gives all zeros.
    """

    def count(buckets: pa.Array) -> pa.Array:
        n = len(buckets)
        sizes = buckets.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        cells = np.repeat(np.arange(n), sizes) * n_features + buckets.flatten().to_numpy(zero_copy_only=False)
        counts = np.bincount(cells, minlength=n * n_features).astype(np.float64)
        ends = np.arange(0, n * n_features + 1, n_features, dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(counts), mask=buckets.is_null())

    counted = F.arrow_udf(count, T.ArrayType(T.DoubleType()))
    return df.select(key, counted(F.transform(words(text), lambda w: token_bucket(w, n_features))).alias(out))
