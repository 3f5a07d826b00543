"""The real share of green claims in a corpus, and scores corrected for it.

The baseline learns from as many green claims as others, so its ``p_green`` is
too high in a corpus with fewer. How scores spread within each class is known
from labelled rows. The share is the one under which the mixture of both
spreads explains the corpus's scores best. Only counts per bin leave Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlab.functions.labels import LABEL_COL

BINS = 10


def _bin(p: str, bins: int) -> Column:
    return F.least(F.floor(F.col(p) * bins), F.lit(bins - 1)).cast("int").alias("bin")


def likeliest_share(counts: Sequence[int], green: Sequence[float], other: Sequence[float], default: float) -> float:
    """The share s that makes ``counts`` likeliest when a bin's chance is s * green + (1 - s) * other.

    The log-likelihood is concave in s, so its slope is bisected. ``default``
    is returned if both spreads are equal, as then every s fits equally well.
    """
    if all(g == h for g, h in zip(green, other)):
        return default

    def slope(s: float) -> float:
        return sum(n * (g - h) / (s * g + (1 - s) * h) for n, g, h in zip(counts, green, other))

    low, high = 0.0, 1.0
    if slope(low) <= 0:
        return low
    if slope(high) >= 0:
        return high
    while (middle := (low + high) / 2) not in (low, high):
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    return middle


def green_share(scored: DataFrame, labelled: DataFrame, trained_share: float, bins: int = BINS) -> float:
    """The share of green claims in ``scored`` (p_green), given how ``labelled`` (p_green, label) rows score.

    One row is added to every bin of each class, so that no bin is impossible.
    """
    n = dict(scored.where(F.col("p_green").isNotNull()).groupBy(_bin("p_green", bins)).count().collect())
    seen = {(r[0], r[1]): r[2] for r in labelled.groupBy(_bin("p_green", bins), LABEL_COL).count().collect()}
    spread = []
    for label in (1, 0):
        own = [seen.get((b, label), 0) for b in range(bins)]
        spread.append([(1 + k) / (bins + sum(own)) for k in own])
    return likeliest_share([n.get(b, 0) for b in range(bins)], *spread, default=trained_share)


def corrected(p: str, share: float, trained_share: float) -> Column:
    """``p`` of a model trained with ``trained_share`` of green rows, for a corpus with ``share`` of them."""
    if share in (0.0, 1.0):
        return F.when(F.col(p).isNotNull(), F.lit(share))
    green = F.col(p) * (share / trained_share)
    return green / (green + (1 - F.col(p)) * ((1 - share) / (1 - trained_share)))
