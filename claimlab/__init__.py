"""claimlab: a Spark-native human-in-the-loop labelling workbench for patent claims.

The library turns a claim corpus with classification-code flags into weak
("silver") green-technology labels, draws exact seeded class-balanced samples and
train/eval/pool splits, fits and evaluates a logistic-regression baseline on
stored sentence-encoder vectors, ranks unlabelled claims by model uncertainty,
and has a pluggable chat model pre-label the most uncertain ones for human
review. Every step is a DataFrame transformation, so the same code runs on a
laptop and on a cluster.
"""

__version__ = "0.1.0"
