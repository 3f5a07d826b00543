"""Stage 1: corpus -> silver labels -> balanced sample -> train/eval/pool working set."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlab.functions.keys import seeded_digest
from claimlab.functions.labels import GREEN_PREFIX, LABEL_COL, flag_columns, silver_label
from claimlab.operators import sampling
from claimlab.operators.group_splits import assign_group_splits, near_copy_groups
from claimlab.operators.metrics import split_label_counts, value_counts
from claimlab.session import shared_dir
from claimlab.sources.tables import load_corpus, unique_claims
from claimlab.sources.working_set import read_working_set, write_working_set

#: Chosen ids are broadcast up to this number, a few megabytes.
MOST_BROADCAST_IDS = 200_000
DEFAULT_SEED = 42


def labelled_corpus(corpus: DataFrame, prefix: str = GREEN_PREFIX) -> DataFrame:
    """One row per claim id with its silver label."""
    return silver_label(unique_claims(corpus), prefix)


def label_deliveries(deliveries: Sequence[DataFrame], prefix: str = GREEN_PREFIX) -> DataFrame:
    """One labelled corpus from deliveries whose flag columns differ; a column that one lacks is null in its rows."""
    corpus = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), deliveries)
    return labelled_corpus(corpus, prefix)


def working_set(corpus: DataFrame, n_per_class: int | None = None, seed: int = DEFAULT_SEED,
                prefix: str = GREEN_PREFIX) -> DataFrame:
    """The labelled, balanced, split working set (every corpus column, plus label and split).

    Without ``n_per_class`` a class gives up to 25,000 rows, as many as the
    smaller one has. Raises ValueError when no flag column exists, or when a
    class is empty or shorter than a given ``n_per_class``.

    Rows are chosen from ids and flags alone, so texts that are not chosen are
    never shuffled.
    """
    flags = corpus.select("id", *(F.col(f"`{c}`") for c in flag_columns(corpus.columns, prefix)))
    sample = sampling.balanced_sample(labelled_corpus(flags, prefix), LABEL_COL, "id", n_per_class, seed)
    chosen = sampling.assign_splits(sample.select("id", LABEL_COL), "id", seed=seed)
    if 2 * (n_per_class or sampling.MOST_PER_CLASS) <= MOST_BROADCAST_IDS:
        chosen = F.broadcast(chosen)
    return unique_claims(corpus.join(chosen, "id")).select(*corpus.columns, LABEL_COL, "split")


def leak_free_working_set(corpus: DataFrame, n_per_class: int | None = None, seed: int = DEFAULT_SEED,
                          prefix: str = GREEN_PREFIX) -> DataFrame:
    """The same rows as :func:`working_set`, split anew so that near copies of a text share a split, and their ``group_id``.

    Splits are as close to the usual sizes as whole groups allow.
    """
    shared_dir(corpus.sparkSession)
    ws = working_set(corpus, n_per_class, seed, prefix).drop("split").checkpoint()
    split = assign_group_splits(near_copy_groups(ws), sampling.SPLIT_NAMES, sampling.split_sizes(ws.count()), seed)
    return split.select(*ws.columns, "split", "group_id")


def output_order(seed: int = DEFAULT_SEED) -> list:
    """The working set's row order: train, pool, eval; by split digest within each."""
    split_pos = F.array_position(F.array(*[F.lit(s) for s in sampling.OUTPUT_SPLIT_ORDER]), F.col("split"))
    return [split_pos, seeded_digest("id", seed, "split"), F.col("id")]


def report(ws: DataFrame) -> dict:
    """Rows per split, per label, and per split and label (small, collected)."""
    return {
        "split": [tuple(r) for r in value_counts(ws, "split").collect()],
        "label": [tuple(r) for r in value_counts(ws, LABEL_COL).collect()],
        "split_label": [tuple(r) for r in split_label_counts(ws).collect()],
    }


def build_working_set(spark: SparkSession, corpus_path: str, out_path: str,
                      n_per_class: int | None = None, seed: int = DEFAULT_SEED,
                      split: str = "train", prefix: str = GREEN_PREFIX, verbose: bool = True,
                      leak_free: bool = False) -> DataFrame:
    """Whole stage 1: read the corpus split, write the working set, print counts.

    With ``leak_free`` near copies of a text never stand in different splits.

    Nothing is written when labelling or sampling fails. The output is a pure
    function of the corpus and the parameters, so a rerun after a stop
    rewrites the same rows. Returns the working set as written.
    """
    corpus = load_corpus(spark, corpus_path, split)
    ws = (leak_free_working_set if leak_free else working_set)(corpus, n_per_class, seed, prefix)
    write_working_set(ws, out_path)
    written = read_working_set(spark, out_path)
    if verbose:
        for name, rows in report(written).items():
            print(f"working set rows per {name}: {rows}")
    return written
