"""Licence notices in documents: named phrases, and notices recognised by diagonal voting.

Every run of ``k`` words of a document is hashed and joined with the places of
equal runs in the notice templates. Hits whose distance between document and
template place is equal lie on one diagonal; a copied notice puts nearly all
its hits on one, or on a few neighbours where words were added or dropped.
The words of a run are compared too, so the votes of a span show which of the
notice's words it really holds.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlab.llm.license_notices import NOTICES

#: Anything but digits, letters a-z and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
RUN_WORDS = 4
#: Places by which neighbouring diagonals may differ, and the share of words that a span and a template must have in common.
DRIFT, MIN_SHARE = 3, 0.8


def words(text: Column) -> Column:
    """Lower-cased words of a text; a null text has none."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS)
    lead = (F.element_at(parts, 1) == "").cast("int")
    tail = (F.element_at(parts, -1) == "").cast("int")
    return F.slice(parts, lead + 1, F.greatest(F.size(parts) - lead - tail, F.lit(0)))


def phrase_places(found: str, phrase: str) -> Column:
    """Places (from 0) where the phrase's words stand consecutively in array column ``found``."""
    wanted = phrase.split(" ")
    starts = F.filter(
        F.sequence(F.lit(0), F.size(found) - len(wanted)),
        lambda i: reduce(and_, (F.get(F.col(found), i + j) == w for j, w in enumerate(wanted))))
    possible = reduce(and_, (F.array_contains(F.col(found), w) for w in wanted), F.size(found) >= len(wanted))
    return F.when(possible, starts).otherwise(F.array().cast("array<int>"))


def labelled_places(found: str, phrase: str, label: str) -> Column:
    """:func:`phrase_places` as structs (place, label)."""
    return F.transform(phrase_places(found, phrase), lambda i: F.struct(i.alias("place"), F.lit(label).alias("label")))


def runs(found: str, k: int = RUN_WORDS) -> Column:
    """Every run of ``k`` words as an array of structs, in order."""
    n = F.greatest(F.size(found) - k + 1, F.lit(0))
    return F.arrays_zip(*(F.slice(F.col(found), j + 1, n).alias(f"w{j}") for j in range(k)))


def template_places(spark, templates=NOTICES, k: int = RUN_WORDS) -> DataFrame:
    """(hash, same, template, label, place, n_words): where each run ``same`` of ``k`` words stands in a template."""
    texts = F.array(*(F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"), F.lit(text).alias("text"))
                      for i, (label, text) in enumerate(templates)))
    return (spark.range(1).select(F.explode(texts).alias("t")).select("t.*", words(F.col("t.text")).alias("w"))
            .select("template", "label", F.size("w").alias("n_words"), F.posexplode(runs("w", k)).alias("place", "same"))
            .select(F.xxhash64("same").alias("hash"), "same", "template", "label", "place", "n_words"))


def notices(docs: DataFrame, templates=NOTICES, k: int = RUN_WORDS, min_share: float = MIN_SHARE,
            key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, label, first_word, last_word, share): spans that have at least ``min_share`` of their words from a template.

    ``share`` is the number of the template's words found there, over the
    longer of template and span. Of spans that end at the same word only the
    best counts, as licences of one family differ in few words. The template table is broadcast; its size is
    that of ``templates``, not of the data. Only hits are shuffled.
    """
    places = F.broadcast(template_places(docs.sparkSession, templates, k))
    hits = (docs.select(F.col(key), words(F.col(text)).alias("w"))
            .select(key, F.posexplode(runs("w", k)).alias("at", "run"))
            .select(key, "at", "run", F.xxhash64("run").alias("hash")).join(places, "hash").where("run = same"))
    diagonals = (hits.groupBy(key, "template", "label", "n_words", (F.col("at") - F.col("place")).alias("diagonal"))
                 .agg(F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last")))
    across = Window.partitionBy(key, "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(across) > DRIFT, F.lit(True)).cast("int")
    spans = (diagonals.withColumn("_apart", apart).withColumn("span", F.sum("_apart").over(across))
             .groupBy(key, "template", "label", "n_words", "span")
             .agg(F.flatten(F.collect_list("places")).alias("places"), F.min("first").alias("first_word"),
                  (F.max("last") + k - 1).alias("last_word")))
    common = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + k - 1)))))
    length = F.greatest(F.col("n_words"), F.col("last_word") - F.col("first_word") + 1)
    best = F.max("share").over(Window.partitionBy(key, "last_word"))
    return (spans.withColumn("share", common / length).where(F.col("share") >= min_share)
            .withColumn("_best", best).where(F.col("share") == F.col("_best")).select(key, "label", "first_word", "last_word", "share"))


def scan_licenses(docs: DataFrame, phrases=PHRASES, templates=NOTICES, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """(key, n_words, n_base, first_word, last_word, base_labels, labels, score) per document.

    ``n_base`` counts the places of all phrases, ``first_word`` and
    ``last_word`` are the smallest and largest such place. ``labels`` adds those
    of recognised notices. ``score`` is 1 where a phrase stands, else the best
    notice's share, else 0. A null text has no words. Rows that repeat a key
    share their notices; other columns are ignored; an empty table gives an
    empty result.
    """
    found = (notices(docs, templates, key=key, text=text).groupBy(key)
             .agg(F.collect_set("label").alias("_more"), F.max("share").alias("_share")))
    named = F.concat(*(labelled_places("w", phrase, label) for phrase, label in phrases))
    counted = (docs.select(F.col(key), words(F.col(text)).alias("w"))
               .select(key, F.size("w").cast("bigint").alias("n_words"), named.alias("_named")))
    base = F.array_distinct(F.col("_named.label"))
    both = F.array_union(base, F.coalesce("_more", F.array().cast("array<string>")))
    return counted.join(found, key, "left").select(
        key, "n_words", F.size("_named").cast("bigint").alias("n_base"),
        F.array_min("_named.place").cast("bigint").alias("first_word"),
        F.array_max("_named.place").cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"), F.array_join(F.array_sort(both), ",").alias("labels"),
        F.when(F.size("_named") > 0, 1.0).otherwise(F.coalesce("_share", F.lit(0.0))).alias("score"))
