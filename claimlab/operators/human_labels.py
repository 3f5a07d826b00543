"""The reviewers' labels: read what they typed, settle one label per claim, and use it.

A reviewer types into a free text column, so only clear entries count: ``1`` or
``1.0`` and ``0`` or ``0.0``, with or without spaces around them. Anything else
that is not blank is unreadable and goes back to the reviewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlab.functions.labels import silver_label
from claimlab.operators.judge_log import final_assessment_per_doc


def human_label(typed: str = "human_label_is_green") -> Column:
    """1, 0, or null when nothing readable was typed."""
    entry = F.trim(F.col(typed))
    return F.when(entry.isin("1", "1.0"), F.lit(1)).when(entry.isin("0", "0.0"), F.lit(0))


def unreadable_labels(items: DataFrame) -> DataFrame:
    """Review items whose label is neither blank nor a clear 1 or 0."""
    return unique_items(items).where((F.trim("human_label_is_green") != "") & human_label().isNull())


def unique_items(items: DataFrame) -> DataFrame:
    """One row per claim and round; repeated rows are identical copies."""
    return items.dropDuplicates(["run_id", "doc_id"])


def settled_labels(items: DataFrame) -> DataFrame:
    """One label per claim that has a readable one: the latest reviewed decides.

    An unknown review time counts as the earliest; ties go to the larger round
    name. ``is_disputed`` tells that reviewers gave both labels.
    """
    rows = unique_items(items).withColumn("_label", human_label()).where(F.col("_label").isNotNull())
    return (rows.groupBy("doc_id").agg(
        F.max_by(F.struct("_label", "run_id"),
                 F.struct(F.col("reviewed_at").isNotNull(), "reviewed_at", "run_id")).alias("_last"),
        F.count(F.lit(1)).alias("n_labels"),
        (F.min("_label") != F.max("_label")).alias("is_disputed"))
        .select("doc_id", F.col("_last._label").alias("is_green_human"), F.col("_last.run_id").alias("run_id"),
                "n_labels", "is_disputed"))


def best_known_labels(claims: DataFrame, items: DataFrame) -> DataFrame:
    """(id, text, is_green, label_source): the reviewer's label where there is one, else the silver label.

    ``claims`` must hold one row per id. Labels go by id, never by text.
    """
    human = settled_labels(items).select(F.col("doc_id").alias("id"), "is_green_human")
    return (silver_label(claims).join(human, "id", "left")
            .select("id", "text", F.coalesce("is_green_human", "is_green_silver").alias("is_green"),
                    F.when(F.col("is_green_human").isNotNull(), "human").otherwise("silver").alias("label_source")))


def reviewed_answers(items: DataFrame, calls: DataFrame) -> DataFrame:
    """(run_id, doc_id, _human, is_fallback, is_compared, is_overruled) per queued claim and round.

    The judge's answer is compared with the reviewer's if both gave one, fallbacks aside.
    """
    finals = final_assessment_per_doc(calls).select("run_id", "doc_id", "llm_green_suggested", "is_fallback")
    rows = (unique_items(items).select("run_id", "doc_id", human_label().alias("_human"))
            .join(finals, ["run_id", "doc_id"], "left"))
    compared = F.col("_human").isNotNull() & ~F.col("is_fallback")
    return rows.select("run_id", "doc_id", "_human", "is_fallback", compared.alias("is_compared"),
                       (compared & (F.col("llm_green_suggested") != F.col("_human"))).alias("is_overruled"))


def round_outcomes(items: DataFrame, calls: DataFrame) -> DataFrame:
    """Per round: claims queued, judged, reviewed and compared, and how often the reviewer overruled the judge."""
    return (reviewed_answers(items, calls).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_queued"), F.count("is_fallback").alias("n_judged"),
        F.count("_human").alias("n_reviewed"), F.count_if("is_compared").alias("n_compared"),
        F.count_if("is_overruled").alias("n_overruled"))
        .withColumn("overruled_share", F.try_divide(F.col("n_overruled").cast("double"), F.col("n_compared"))))
