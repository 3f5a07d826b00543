"""URL filtering by listed rules, and by association rules mined where the list is silent.

The list gives a verdict for hosts and paths. URLs that it covers serve as
labels: FP-growth finds token combinations that almost always come with one
verdict, and these judge the URLs that the list does not cover.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlab.llm.runtime import prepare

#: (verdict, host, path prefix)
DEFAULT_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
                 ("allow", "org", "/fr/"))
#: A mined rule must hold this share of the covered URLs, and this many of them, with this confidence.
MIN_SUPPORT, MIN_ROWS, MIN_CONFIDENCE = 0.005, 20, 0.95
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(rules=DEFAULT_RULES) -> Column:
    """Struct (rule, verdict) of the longest rule that fits columns host and path; null if none does.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    def fits(name: str, prefix: str) -> Column:
        return ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(prefix)

    longest = sorted(rules, key=lambda r: len(r[1] + r[2]), reverse=True)
    found = [F.when(fits(name, prefix), F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict")))
             for verdict, name, prefix in longest]
    return F.coalesce(*found)


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL, each naming its part; digits are masked so that numbered pages agree."""
    def named(kind: str, parts: Column) -> Column:
        some = F.filter(parts, lambda p: p != "")
        return F.transform(some, lambda p: F.concat(F.lit(kind + ":"), F.regexp_replace(p, "[0-9]+", "0")))

    query = F.regexp_extract(url, "://[^?#]*[?]([^#]*)", 1)
    keys = F.transform(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1))
    tokens = F.concat(named("scheme", F.array(F.regexp_extract(url, "^([^:/?#]*)://", 1))),
                      named("host", F.split(F.col("host"), "[.]")), named("path", F.split(F.col("path"), "/")),
                      named("query", keys))
    return F.array_sort(F.array_distinct(F.coalesce(tokens, F.array().cast("array<string>"))))


def rules_met(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """(tokens, rule columns) where all of a rule's ``needs`` are in ``tokens``, by an index from token to rules."""
    index = rules.select("*", F.explode("needs").alias("token"))
    hits = sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
    return (hits.groupBy("tokens", *rules.columns).agg(F.count(F.lit(1)).alias("_hits"))
            .where(F.col("_hits") == F.size("needs")).drop("_hits"))


def _better_parts(rules: DataFrame) -> DataFrame:
    """``rules`` with the best confidence that a part of a rule's tokens gives the same verdict with; null without parts.

    Every part of a frequent combination is frequent too. So it is enough to
    go from small combinations to large ones and hand on the best confidence
    from those with one token less: one row per token and combination.
    """
    longest = rules.agg(F.max(F.size("needs"))).first()[0] or 0
    none = F.lit(None).cast("double")
    level = rules.where(F.size("needs") == 1).withColumn("part", none)
    done = level
    for n in range(2, longest + 1):
        smaller = level.select("needs", "verdict", F.greatest("confidence", "part").alias("part"))
        of = (rules.where(F.size("needs") == n).select("needs", "verdict", F.explode("needs").alias("left_out"))
              .select(F.col("needs").alias("all"), "verdict", F.array_remove("needs", F.col("left_out")).alias("needs")))
        best = (of.join(smaller, ["needs", "verdict"]).groupBy(F.col("all").alias("needs"), "verdict")
                .agg(F.max("part").alias("part")))
        level = rules.where(F.size("needs") == n).join(best, ["needs", "verdict"], "left").select(done.columns).checkpoint()
        done = done.union(level)
    return done


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(needs, verdict, confidence, support) from ``labelled`` rows (tokens, verdict).

    A rule needs ``MIN_ROWS`` rows as well as ``min_support``, and is left out
    if part of its tokens already gives the same verdict with the same
    confidence or more.
    """
    n_rows = labelled.count()
    needed = min(1.0, max(min_support, MIN_ROWS / max(1, n_rows)))
    baskets = labelled.select(F.array_append(F.col("tokens"), F.concat(F.lit("verdict="), F.col("verdict"))).alias("items"))
    found = FPGrowth(minSupport=needed).fit(baskets).freqItemsets
    named = F.filter("items", lambda t: t.startswith("verdict="))
    sets = found.select(F.array_sort(F.array_except("items", named)).alias("needs"),
                        F.substring_index(F.get(named, F.lit(0)), "=", -1).alias("verdict"), "freq").checkpoint()
    all_rows = sets.where("verdict is null").select("needs", F.col("freq").alias("n"))
    rules = (sets.where("verdict is not null").join(all_rows, "needs")
             .select("needs", "verdict", (F.col("freq") / F.col("n")).alias("confidence"),
                     (F.col("freq") / n_rows).alias("support")).checkpoint())
    return (_better_parts(rules).where((F.col("confidence") >= min_confidence)
                                       & (F.col("part").isNull() | (F.col("part") < F.col("confidence")))).drop("part"))


def judge_urls(pages: DataFrame, rules=DEFAULT_RULES, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE, key: str = "page_id", url: str = "url") -> DataFrame:
    """(key, host, path, rule, verdict, confidence) per page.

    ``rule`` is the listed rule, else null; ``confidence`` is that of the mined
    rule which decided, else null. A URL that no rule covers, null ones
    included, is allowed. Other columns are ignored, repeated rows give
    repeated results, and an empty table an empty result.
    """
    prepare(pages.sparkSession)
    judged = (pages.select(F.col(key), F.col(url).alias("_url"))
              .withColumns({"host": host(F.col("_url")), "path": path(F.col("_url"))})
              .withColumns({"_listed": listed_rule(rules), "tokens": url_tokens(F.col("_url"))})
              .select(key, "host", "path", "_listed", "tokens"))
    labelled = judged.where(F.col("_listed").isNotNull()).select("tokens", "_listed.verdict")
    open_sets = judged.where(F.col("_listed").isNull()).select("tokens").distinct()
    mined = mine_rules(labelled, min_support, min_confidence)
    best = (rules_met(open_sets, mined).groupBy("tokens")
            .agg(F.max(F.struct("confidence", "support", "verdict")).alias("_mined")))
    silent = F.col("_listed").isNull()
    return (judged.join(best, "tokens", "left")
            .select(key, "host", "path", F.col("_listed.rule").alias("rule"),
                    F.coalesce("_listed.verdict", "_mined.verdict", F.lit("allow")).alias("verdict"),
                    F.when(silent, F.col("_mined.confidence")).alias("confidence")))
