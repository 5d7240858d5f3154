"""Allow or block pages by their URL.

Rules for hosts and paths decide what they fit.  The URLs they decide are the
labels from which gradient-boosted trees learn to judge the others, by how a
URL is written: lengths, depth, digits, entropy, parameters, and how often its
host ending and first folder were blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .rows import stored

ALLOW, BLOCK = "allow", "block"

TRAINING_URLS = 20_000  # labelled URLs the trees learn from, chosen by hash
TREES, DEPTH = 10, 4
PRIOR_WEIGHT = 10       # URLs that an ending's blocked share starts from


class Rule(NamedTuple):
    """Verdict for a host, its subdomains, and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
]

FEATURES = {
    "url_length": "length(address)",
    "host_length": "length(host)",
    "host_parts": "size(split(host, '[.]'))",
    "host_hyphens": "length(host) - length(replace(host, '-', ''))",
    "depth": "length(path) - length(replace(path, '/', ''))",
    "digit_ratio": "length(regexp_replace(address, '[^0-9]', '')) / greatest(length(address), 1)",
    "parameters": "length(address) - length(translate(address, '&=', ''))",
    "entropy": "aggregate(transform(array_distinct(split(address, '')), c -> (length(address) - length(replace(address, c, ''))) / greatest(length(address), 1)), "
               "0D, (sum, p) -> sum - if(p > 0, p * log2(p), 0D))",
}
STATISTICS = {"ending": "substring_index(host, '.', -1)", "folder": "split_part(path, '/', 2)"}


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of ``rule`` and ``verdict``; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):  # later ones win
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def described(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` (unique column names are up to the caller) with host, path and the features a URL has by itself."""
    parts = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url)), "address": F.coalesce(url, F.lit(""))})
    return parts.withColumns({name: F.expr(f"cast({rule} as double)") for name, rule in FEATURES.items()} |
                             {name: F.expr(rule) for name, rule in STATISTICS.items()})


class UrlModel:
    """Trees over URL features, with the blocked share per host ending and first folder."""

    def __init__(self, labelled: DataFrame):
        """Learn from described URLs with a ``label`` (1: block).

        Shares are counted over all of them; only the trees are fitted to a
        sample, of at most ``TRAINING_URLS``.
        """
        n, blocked = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        self.prior = blocked / n if n else 0.0
        self.shares = {name: stored(labelled.groupBy(name).agg(
            ((F.sum("label") + PRIOR_WEIGHT * self.prior) / (F.count("*") + PRIOR_WEIGHT)).alias(f"{name}_blocked")), f"{name}-shares")
            for name in STATISTICS}
        self.trees = None
        if 0 < blocked < n:
            sample = stored(labelled.orderBy(F.xxhash64("address"), "address").limit(TRAINING_URLS), "labelled-urls")
            assembler = VectorAssembler(inputCols=[*FEATURES, *(f"{name}_blocked" for name in STATISTICS)], outputCol="features")
            trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(assembler.transform(self._with_shares(sample)))
            self.trees = PipelineModel([assembler, trees])

    def _with_shares(self, urls: DataFrame) -> DataFrame:
        for name, shares in self.shares.items():
            urls = urls.join(shares, name, "left").fillna(self.prior, [f"{name}_blocked"])
        return urls

    def judge(self, urls: DataFrame) -> DataFrame:
        """Described URLs with ``judged``: allow or block.  Labels of one kind only give that verdict, none allow."""
        if self.trees is None:
            return urls.withColumn("judged", F.lit(BLOCK if self.prior == 1 else ALLOW))
        return self.trees.transform(self._with_shares(urls)).withColumn("judged", F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW))


def filter_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """For every page: ``key``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    Null URLs and such without ``://`` have an empty host and path and are
    judged by the trees like any other.  Other columns are not looked at.
    """
    urls = described(pages.select(F.col(key).alias("key"), F.col(url).alias("url"))).withColumn("decided", matching_rule(rules))
    labelled = urls.where("decided is not null").withColumn("label", (F.col("decided.verdict") == BLOCK).cast("double"))
    return UrlModel(labelled).judge(urls).select(
        F.col("key").alias(key), "host", "path", "decided.rule", F.coalesce("decided.verdict", "judged").alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the URL of every page."""
    return filter_urls(read_table(spark, sf_dir, "pages"), RULES)
