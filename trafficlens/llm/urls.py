"""Allowing and blocking web pages by their address.

Rules decide first: the longest one whose host and path fit. Addresses without
a rule are judged by two character models, one of the allowed and one of the
blocked addresses that the rules found. Each predicts a character from up to
three before it; what a long context has seen too rarely is smoothed by the
next shorter one. The mean log ratio of the two models, per character, is held
against a cutoff between the ratios of known addresses of both kinds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.storage import stored

ORDER = 4
LETTERS = 65536
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """`pages` with `host` and `path` of `url`; both empty if it is null or has no ``://``."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return pages.withColumn("host", F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)).withColumn(
        "path", F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    )


def with_rule(pages: DataFrame, rules=RULES) -> DataFrame:
    """Adds `rule` (host and path) and `ruling` of the longest rule that fits, else null."""
    rule = ruling = F.lit(None).cast("string")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, ruling = F.when(fits, host + path).otherwise(rule), F.when(fits, verdict).otherwise(ruling)
    return pages.withColumns({"rule": rule, "ruling": ruling})


def _runs(urls: DataFrame) -> DataFrame:
    """One row per character of each `url`, with up to ORDER - 1 before it: column `run`."""
    padded = F.concat(F.lit("\x02" * (ORDER - 1)), F.col("url"), F.lit("\x03"))
    places = F.sequence(F.lit(1), F.char_length("url") + 1)
    return urls.withColumn("padded", padded).select(
        *urls.columns, F.explode(F.transform(places, lambda i: F.substring(F.col("padded"), i, F.lit(ORDER)))).alias("run")
    )


def model_ratios(known: DataFrame) -> DataFrame:
    """(run, ratio): log ratio of the allow to the block model for every run in `known`.

    `known` has url, ruling and uses; each model smooths a context of n
    characters by the one of n - 1, in proportion to how many different
    characters have followed it.
    """
    counts = _runs(known).groupBy("run").agg(
        *(F.sum(F.when(F.col("ruling") == side, F.col("uses")).otherwise(0)).alias(side) for side in ("allow", "block"))
    )
    counts = stored(counts, "url-runs")
    shorter = None
    for size in range(1, ORDER + 1):
        level = counts.groupBy(F.right("run", F.lit(size)).alias("run")).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        context = Window.partitionBy(F.left("run", F.lit(size - 1)))
        if shorter is None:
            level = level.withColumns({"allow_less": F.lit(1 / LETTERS), "block_less": F.lit(1 / LETTERS)})
        else:
            less = shorter.toDF("less", "allow_less", "block_less")
            level = level.join(less, F.right("run", F.lit(size - 1)) == F.col("less"))
        chances = []
        for side in ("allow", "block"):
            total = F.sum(side).over(context)
            followers = F.sum((F.col(side) > 0).cast("int")).over(context)
            smoothed = (F.col(side) + followers * F.col(f"{side}_less")) / (total + followers)
            chances.append(F.when(total > 0, smoothed).otherwise(F.col(f"{side}_less")).alias(side))
        shorter = level.select("run", *chances)
    return stored(shorter.select("run", (F.log("allow") - F.log("block")).alias("ratio")), "url-model")


def judged(pages: DataFrame, rules=RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) of every row of `pages(page_id, url, ...)`.

    `verdict` is the rule's, else `allow` if the score reaches the cutoff. A null
    url has no characters to judge and is allowed, and so is everything when the
    rules find no address of one of the two kinds. Repeated rows stay.
    """
    ruled = with_rule(with_host_and_path(pages.select("page_id", "url")), rules)
    urls = ruled.where("url is not null").groupBy("url", "ruling").agg(F.count("*").alias("uses"))
    urls = stored(urls, "urls")
    ratios = model_ratios(urls)
    scores = _runs(urls.select("url", "ruling")).join(ratios, "run").groupBy("url", "ruling").agg(F.avg("ratio").alias("score"))
    scores = stored(scores, "url-scores")
    known = scores.groupBy("ruling").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("spread")).collect()
    known = {r.ruling: r for r in known}
    cutoff = float("-inf")
    if "allow" in known and "block" in known:
        a, b = known["allow"], known["block"]
        a_share = b.spread / (a.spread + b.spread) if a.spread + b.spread else 0.5
        cutoff = a_share * a.mean + (1 - a_share) * b.mean
    own = F.when(F.coalesce("score", F.lit(0.0)) >= cutoff, "allow").otherwise("block")
    own = F.when(F.col("url").isNull(), "allow").otherwise(own)
    return ruled.join(scores.select("url", "score"), "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruling", own).alias("verdict"), "score"
    )


def page_verdicts(spark, folder: str) -> DataFrame:
    """Verdict on the address of every page."""
    return judged(spark.read.parquet(f"{folder}/pages.parquet"))
