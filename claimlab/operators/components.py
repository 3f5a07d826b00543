"""Connected components of a graph whose edges do not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlab.session import shuffle_files_dropped


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node that has an edge (a, b).

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour, then its smaller neighbours and the
    node itself are. Paths shorten with each pass, so long chains take
    a number of passes that grows with the logarithm of their length. Minimums
    are combined before the shuffle, and the joins that hand them out can be
    split, so a node with very many links does not land in one task. Each pass
    is written to the shared checkpoint folder.
    """
    with shuffle_files_dropped(edges.sparkSession):
        links = (edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                 .where(F.col("u") != F.col("v")).distinct().checkpoint())
        state = None
        while True:
            both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
            least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
            larger = (both.where(F.col("v") > F.col("u")).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .where(F.col("u") != F.col("v")).distinct())
            least = larger.groupBy("u").agg(F.min("v").alias("m"))
            links = (larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                     .union(least.select("u", F.col("m").alias("v"))).where(F.col("u") != F.col("v")).distinct().checkpoint())
            now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
            if now == state:
                break
            state = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
