"""One label per claim from sources that err: flags, the judging model and reviewers.

How often each source says green of green claims (hit) and of others (false
alarm) isn't known, nor is the truth. Expectation-maximisation estimates both
in turn. Claims with the same votes are alike to it, and there are only as many
kinds of votes as rounds allow. So Spark counts the claims of each kind, the
estimate runs over that small table, and its result goes back to the claims.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlab.functions.labels import LABEL_COL
from claimlab.operators.human_labels import human_label, unique_items
from claimlab.operators.judge_log import final_assessment_per_doc

SOURCES = ("flags", "judge", "reviewer")


@dataclass(frozen=True)
class Reliability:
    """Estimated share of green claims, and each source's rates."""

    share: float
    hit: dict[str, float]
    false_alarm: dict[str, float]


def votes_per_claim(labelled: DataFrame, calls: DataFrame, items: DataFrame) -> DataFrame:
    """(id, flags_1, flags_0, judge_1, ...): how often each source voted 1 and 0 on claims that judge or reviewers saw.

    ``labelled`` holds one row per id with its silver label. The judge and the
    reviewers have one vote per round; answers other than 1 and 0 are none.
    """
    judged = final_assessment_per_doc(calls).select("doc_id", F.col("llm_green_suggested").alias("vote"), F.lit("judge").alias("source"))
    reviewed = unique_items(items).select("doc_id", human_label().alias("vote"), F.lit("reviewer").alias("source"))
    votes = judged.union(reviewed).where(F.col("vote").isin(0, 1))
    counts = votes.groupBy(F.col("doc_id").alias("id")).agg(*(
        F.count_if((F.col("source") == s) & (F.col("vote") == v)).alias(f"{s}_{v}") for s in SOURCES[1:] for v in (1, 0)))
    flags = labelled.select("id", F.col(LABEL_COL).cast("bigint").alias("flags_1"), (1 - F.col(LABEL_COL)).cast("bigint").alias("flags_0"))
    return flags.join(counts, "id")


def estimate(votes: np.ndarray, n: np.ndarray, tolerance: float = 1e-9) -> tuple[np.ndarray, Reliability]:
    """Probability of green for each kind of votes (rows; columns: 1 and 0 per source), and the sources' reliability.

    ``n`` is the number of claims of each kind. Starts from the share of votes
    for green and ends when no probability moves by more than ``tolerance``.
    """
    ones, zeros = votes[:, 0::2].astype(float), votes[:, 1::2].astype(float)
    p = ones.sum(axis=1) / votes.sum(axis=1)
    while True:
        share = (1 + n @ p) / (2 + n.sum())
        hit = (1 + (n * p) @ ones) / (2 + (n * p) @ (ones + zeros))
        alarm = (1 + (n * (1 - p)) @ ones) / (2 + (n * (1 - p)) @ (ones + zeros))
        odds = (np.log(share) - np.log1p(-share) + ones @ (np.log(hit) - np.log(alarm))
                + zeros @ (np.log1p(-hit) - np.log1p(-alarm)))
        new = 0.5 * (1 + np.tanh(odds / 2))
        moved, p = np.abs(new - p).max(initial=0), new
        if moved <= tolerance:
            return p, Reliability(float(share), dict(zip(SOURCES, hit.tolist())), dict(zip(SOURCES, alarm.tolist())))


def consensus(votes: DataFrame) -> tuple[DataFrame, Reliability]:
    """(id, n_votes, p_green, is_green) from :func:`votes_per_claim`, and how far each source can be trusted."""
    columns = [f"{s}_{v}" for s in SOURCES for v in (1, 0)]
    votes = votes.select("id", *columns).checkpoint()
    kinds = votes.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).toPandas()
    p, reliability = estimate(kinds[columns].to_numpy(), kinds["n"].to_numpy(dtype=float))
    spark = votes.sparkSession
    rows = [(*kind, float(x)) for kind, x in zip(kinds[columns].to_numpy().tolist(), p)]
    known = spark.createDataFrame(rows, ", ".join(f"{c} bigint" for c in columns) + ", p_green double")
    n_votes = sum((F.col(c) for c in columns[1:]), F.col(columns[0]))
    return votes.join(F.broadcast(known), columns).select(
        "id", n_votes.alias("n_votes"), "p_green", (F.col("p_green") > 0.5).cast("int").alias("is_green")), reliability
