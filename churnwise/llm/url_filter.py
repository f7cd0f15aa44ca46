"""Allow or block web pages by their addresses: a short list of rules first, boosted trees for all that no rule covers.

The trees see what an address looks like, not its words: its length, folder depth, share of digits, entropy and number of
parameters, and how often addresses with the same host ending or the same first folder were blocked among
the labelled ones.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import saved

SAMPLE_ROWS = 20_000  # labelled addresses that the trees are fitted on
TREES, DEPTH, SEED = 20, 4, 13
DOUBT = 20  # labelled addresses that an ending or folder needs to outweigh the share of all
LEXICAL = ["length", "depth", "digits", "entropy", "parameters"]
SHARES = {"suffix": "suffix_blocked", "folder": "folder_blocked"}

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Decides about addresses on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both are empty without ``://`` or for a null."""
    rest = F.substring_index(url, "://", 1)
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.length(rest) + 4, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def deciding_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null. Each rule is one comparison for each address, so keep the list short."""
    longest_first = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in longest_first]
    found = [F.when(fit, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for fit, r in zip(fits, longest_first)]
    return F.coalesce(*found, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _count(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def add_features(rows: DataFrame) -> DataFrame:
    """``rows`` (url and others) with the lexical features, the host's ending and the first folder. A null counts as an empty address."""
    host, path = address_parts(F.col("url"))
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    times = F.transform(F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size)
    return rows.withColumns({
        "length": F.length(url).cast("double"),
        "depth": _count(path, "/").cast("double"),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / size,
        "entropy": F.aggregate(times, F.lit(0.0), lambda total, share: total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)),
        "parameters": F.when(query == "", 0.0).otherwise(_count(query, "&") + 1.0),
        "suffix": F.substring_index(host, ".", -1),
        "folder": F.regexp_extract(path, "^/([^/]*)/", 1),
    })


class UrlFilter(NamedTuple):
    """What was learned: the trees, or ``always`` where the labels don't differ, and how often each ending and folder was blocked."""

    trees: GBTClassificationModel | None
    always: str | None
    share: float
    seen: dict[str, DataFrame]

    def verdicts(self, rows: DataFrame) -> DataFrame:
        """``rows`` (url and others) with ``verdict``: "allow" or "block"."""
        if self.trees is None:
            return rows.withColumn("verdict", F.lit(self.always))
        own = rows.columns
        found = self.trees.transform(_vectors(add_features(rows), self.share, self.seen))
        return found.select(*own, F.when(F.col("prediction") == 1, "block").otherwise("allow").alias("verdict"))


def _vectors(rows: DataFrame, share: float, seen: dict[str, DataFrame]) -> DataFrame:
    for key, name in SHARES.items():
        rows = rows.join(seen[key], key, "left").fillna(share, [name])
    return VectorAssembler(inputCols=[*LEXICAL, *SHARES.values()], outputCol="features").transform(rows)


def fit_url_filter(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> UrlFilter:
    """Learn from ``labelled`` (url, blocked 0 or 1).

    Shares of blocked addresses count all labelled rows; the trees are fitted on at most ``sample_rows`` of them, those
    with the smallest hashes. Rows with a null are left out. If no row is labelled everything is allowed, and if all
    labels are equal they hold for every address.
    """
    labelled = add_features(labelled.select("url", F.col("blocked").cast("double").alias("blocked")).dropna())
    n, blocked = labelled.agg(F.count("blocked"), F.sum("blocked")).first()
    if not blocked or blocked == n:
        return UrlFilter(None, "block" if blocked else "allow", 0.0, {})
    share = blocked / n
    seen = {
        key: saved(labelled.groupBy(key).agg(((F.sum("blocked") + DOUBT * share) / (F.count("blocked") + DOUBT)).alias(name)), "url_filter")
        for key, name in SHARES.items()
    }
    sample = labelled.orderBy(F.xxhash64("url"), "url", "blocked").limit(sample_rows)
    sample = saved(_vectors(sample, share, seen).select("features", "blocked"), "url_filter")
    trees = GBTClassifier(labelCol="blocked", featuresCol="features", maxIter=TREES, maxDepth=DEPTH, seed=SEED)
    return UrlFilter(trees.fit(sample), None, share, seen)


def judge_pages(pages: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of their ``url``.

    The longest rule that fits decides. The addresses that a rule decides also are the labelled ones from which
    the trees learn to judge the others, for which ``rule`` is null. Null and malformed addresses have an empty host and path and are judged
    by the trees. Every row gets its verdict, repeated ones too; columns with the added names are replaced.
    """
    host, path = address_parts(F.col("url"))
    decided = pages.select(F.struct("*").alias("own"), "url", deciding_rule(host, path, rules).alias("decided"))
    blocked = (F.col("decided.verdict") == "block").cast("int").alias("blocked")
    known = pages.select("url", deciding_rule(host, path, rules).alias("decided")).select("url", blocked)
    judged = fit_url_filter(known, sample_rows).verdicts(decided)
    added = ("host", "path", "rule", "verdict")
    own = [F.col("own")[c].alias(c) for c in pages.columns if c.lower() not in added]
    return judged.select(*own, host.alias("host"), path.alias("path"), F.col("decided.rule").alias("rule"), F.coalesce("decided.verdict", "verdict").alias("verdict"))
