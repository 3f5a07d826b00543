"""Text embedding with a pluggable, frozen encoder, batched on executors.

``embed_text`` wraps any encoder in ``predict_batch_udf``: each Python worker
builds the encoder once (the factory runs on the executor, not the driver)
and feeds it Arrow batches of ``batch_size`` texts. Null texts are not sent
to the encoder and get a null vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlab.operators.text_features import N_FEATURES
from claimlab.session import ship_package


class HashedTokenEncoder:
    """Deterministic stand-in encoder: hashed token counts of each text.

    Tokens are maximal runs of Unicode letters or digits, lower-cased; token t
    adds 1 to element ``int(md5(t)[:8], 16) % dim``. The same rule as
    :func:`claimlab.operators.text_features.hashed_text_features`, evaluated
    in Python so it can stand in for a neural encoder in the batch UDF path.
    """

    def __init__(self, dim: int = N_FEATURES):
        import regex

        self.dim = dim
        self._token = regex.compile(r"[\p{L}\p{N}]+")

    def encode(self, texts) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for i, text in enumerate(texts):
            for tok in self._token.findall(str(text)):
                b = int(hashlib.md5(tok.lower().encode("utf-8")).hexdigest()[:8], 16) % self.dim
                out[i, b] += 1.0
        return out


class SentenceTransformerEncoder:
    """Adapter for a sentence-transformers model (imported lazily; needs the package
    and the model's weights on every executor). Not exercised by the test suite."""

    def __init__(self, model_name: str, device: str | None = None):
        from sentence_transformers import SentenceTransformer

        self._model = SentenceTransformer(model_name, device=device)

    def encode(self, texts) -> np.ndarray:
        return np.asarray(self._model.encode(list(texts), batch_size=len(texts)), dtype=np.float32)


def embed_text(df: DataFrame, make_encoder: Callable[[], object], text: str = "text",
               out: str = "embedding", batch_size: int = 32) -> DataFrame:
    """Add ``out`` (array<float>) computed by ``make_encoder().encode(texts)`` in batches."""

    def make_predict_fn():
        encoder = make_encoder()

        def predict(texts: np.ndarray) -> np.ndarray:
            return encoder.encode(texts.tolist())

        return predict

    ship_package(df.sparkSession)
    udf = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.FloatType()),
                            batch_size=batch_size)
    encoded = udf(F.coalesce(F.col(text), F.lit("")))
    return df.withColumn(out, F.when(F.col(text).isNotNull(), encoded))


def vector_rows(claims: DataFrame, make_encoder: Callable[[], object], encoder: str, version: str = "v1") -> DataFrame:
    """Encode (id, text) rows and shape them as rows of the stored vectors table."""
    encoded = embed_text(claims.select(F.col("id").alias("claim_id"), "text"), make_encoder, out="vector")
    return encoded.select("claim_id", F.lit(encoder).alias("encoder"), F.lit(version).alias("encoder_version"),
                          F.size("vector").alias("dim"), "vector", F.current_timestamp().alias("embedded_at"))
