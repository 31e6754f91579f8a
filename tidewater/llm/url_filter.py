"""URL filter: hand-written rules first, then the reputation that a host's pages earned.

Some pages are known to be good or bad.  A host with many known pages is judged by
them, one with few mostly by its registered domain, and that by its suffix: each level
is a beta prior for the one below, whose weight follows from how much the units of
that level differ (beta-binomial, fitted by moments).  A host is blocked only if its
share of bad pages exceeds the limit almost surely, so that hosts of which little is
known stay.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import stored

ALLOW, BLOCK = "allow", "block"
#: Suffixes of two labels under which domains are registered; all others have one label.
WIDE_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.ar", "com.au", "com.br", "com.cn",
                 "com.mx", "com.tr", "com.tw", "gov.uk", "ne.jp", "or.jp", "org.au", "org.br", "org.uk")
#: Weight of a prior, in pages, at least and at most, and pages by which a unit counts for the one above at most.
LEAST_WEIGHT, MOST_WEIGHT = 1.0, 50.0
VOICE = 5


@dataclass(frozen=True)
class Rule:
    """What happens to urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """The part after the first ``://``, A to Z in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """The part between host and query; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[Rule], host: str = "host", path: str = "path") -> Column:
    """``rule, verdict`` of the longest rule that fits, null if none does; of equally long ones that of the longer host.

    The rules become one expression, so they should be hundreds at most.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), len(r.host), r.verdict == BLOCK)):
        fits = F.endswith(F.concat(F.lit("."), F.col(host)), F.lit(f".{rule.host}")) & F.startswith(F.col(path), F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def text_digest(text: Column) -> Column:
    """A digest of a text's letters and digits, the same whatever its spacing and punctuation."""
    return F.md5(F.regexp_replace(text, r"[^\p{L}\p{N}]++", ""))


def article_digest(html: Column) -> Column:
    """The digest of a web page's article without its headline; null if it has none."""
    article = F.regexp_extract(html, r"(?s)<article\b[^>]*>(.*?)</article>", 1)
    body = F.regexp_replace(article, r"(?s)<h1\b.*?</h1>|<[^>]*>|&(?:amp|lt|gt|quot|apos|nbsp|#39);", " ")
    return F.when(F.length(article) > 0, text_digest(body))


def page_outcomes(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``host, bad`` of every page whose article is a labelled document.

    A document is bad if it is toxic or of low quality.  If a text was labelled more
    than once, more than half of its labels must say so.  Labels without a value count
    as good in that respect.
    """
    bad = (F.coalesce(F.col("toxic"), F.lit(0)) == 1) | (F.coalesce(F.col("quality"), F.lit(1)) == 0)
    texts = documents.where(F.length("text") > 0).select("doc_id", text_digest(F.col("text")).alias("digest"))
    known = stored(texts.join(labels.select("doc_id", bad.alias("bad")), "doc_id").groupBy("digest").agg(
        (F.avg(F.col("bad").cast("int")) > 0.5).alias("bad")), "labelled-texts")
    articles = stored(pages.select(host_of(F.col("url")).alias("host"), article_digest(F.col("html")).alias("digest"))
                      .where("digest is not null"), "articles")
    return articles.join(known, "digest").select("host", "bad")


def judge(pages: DataFrame, rules: Sequence[Rule], outcomes: DataFrame, most_bad: float = 0.5, certainty: float = 0.95,
          page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Allow or block every url.

    Returns ``page_id, host, path, rule, verdict, bad_share`` with one row per input
    row.  A fitting rule decides.  Otherwise the host's reputation does: it is blocked
    if more than ``most_bad`` of its pages are bad with a probability of at least
    ``certainty``.  ``bad_share`` is the expected share.  Urls without a host are judged together,
    as if they had one.  ``outcomes`` holds ``host, bad`` of the known pages; without
    any, every host is allowed.
    """
    split = stored(pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")), "urls")
    hosts = stored(reputations(split.select("host").distinct(), outcomes, most_bad), "hosts")
    judged = split.join(hosts, "host").withColumn("found", matching_rule(rules))
    own = F.when(F.col("surely_bad") >= certainty, F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", own).alias("verdict"), "bad_share")


def reputations(hosts: DataFrame, outcomes: DataFrame, most_bad: float) -> DataFrame:
    """``host, bad_share, surely_bad``: expected share of bad pages, and probability that it exceeds ``most_bad``."""
    known = outcomes.groupBy("host").agg(F.count("*").alias("n"), F.count_if("bad").alias("k"))
    labels = F.split(F.regexp_replace("host", r":\d*$|\.$", ""), r"\.")
    ending = lambda length: F.array_join(F.slice(labels, -F.least(length, F.size(labels)), F.least(length, F.size(labels))), ".")
    last = F.when(ending(F.lit(2)).isin(*WIDE_SUFFIXES), 2).otherwise(1)
    levels = [stored(hosts.join(known, "host", "full").select(
        ending(last).alias("suffix"), ending(last + 1).alias("domain"), "host",
        F.coalesce("n", F.lit(0)).cast("double").alias("n"), F.coalesce("k", F.lit(0)).cast("double").alias("k")), "host-counts")]
    for above in (["suffix", "domain"], ["suffix"]):
        levels.insert(0, stored(levels[0].groupBy(*above).agg(F.sum(_voice("n")).alias("n"), F.sum(_voice("k")).alias("k")), "counts"))
    total = levels[0].agg(F.sum(_voice("n")).alias("n"), F.sum(_voice("k")).alias("k")).first()
    # One good and one bad page more than known, so that no share is ever 0 or 1.
    bad, all_ = (total["k"] or 0.0) + 1, (total["n"] or 0.0) + 2
    judged = levels[0].select("suffix", F.lit(bad).alias("bad"), F.lit(all_).alias("all")).distinct()
    for level in levels:
        shared = [c for c in judged.columns if c in level.columns]
        # What is known of the unit above without this unit's own part in it.
        rest = F.col("all") - _voice("n")
        units = stored(level.join(judged, shared).withColumns({"rest": rest, "prior": (F.col("bad") - _voice("k")) / rest}).drop("bad", "all"), "units")
        weight = F.least(F.lit(prior_weight(units)), "rest")
        judged = units.withColumns({"bad": F.col("prior") * weight + F.col("k"), "all": weight + F.col("n")}).drop("n", "k", "rest", "prior")
    return judged.select("host", (F.col("bad") / F.col("all")).alias("bad_share"),
                         _share_above(most_bad)("bad", F.col("all") - F.col("bad")).alias("surely_bad"))


def _voice(count: str) -> Column:
    """A unit's pages as they count for the unit above, of which no single one should decide."""
    return F.when(F.col("n") > VOICE, F.col(count) * VOICE / F.col("n")).otherwise(F.col(count))


def prior_weight(units: DataFrame) -> float:
    """How many pages a prior counts as, from how far the units' shares of bad pages lie from their ``prior``.

    ``n`` pages with ``k`` bad ones vary by n p (1 - p) (1 + (n - 1) r) if shares differ
    between units by the correlation r = 1 / (weight + 1).
    """
    p, n, k = F.col("prior"), F.col("n"), F.col("k")
    sums = units.where(n > 0).agg(F.sum((k - n * p) ** 2 - n * p * (1 - p)).alias("excess"), F.sum(n * (n - 1) * p * (1 - p)).alias("scale")).first()
    if not sums["scale"] or sums["excess"] <= 0:
        return MOST_WEIGHT
    return min(max(sums["scale"] / sums["excess"] - 1, LEAST_WEIGHT), MOST_WEIGHT)


def _share_above(limit: float):
    @F.pandas_udf("double")
    def probability(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(beta_above(a.to_numpy(), b.to_numpy(), limit))
    return probability


def beta_above(a: np.ndarray, b: np.ndarray, limit: float) -> np.ndarray:
    """Probability that a beta variable exceeds ``limit``, by the continued fraction of the incomplete beta function."""
    if not len(a):
        return np.zeros(0)
    # The fraction converges fast below the mean; above it, the mirrored variable is used.
    mirrored = limit > (a + 1) / (a + b + 2)
    p, q = np.where(mirrored, b, a), np.where(mirrored, a, b)
    x = np.where(mirrored, 1 - limit, limit)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    front = np.exp(log_gamma(p + q) - log_gamma(p) - log_gamma(q) + p * np.log(x) + q * np.log1p(-x)) / p
    # Evaluated from its end: the number of terms needed grows with the root of the larger parameter.
    terms = 50 + int(4 * np.sqrt(np.maximum(a, b).max()))
    value = np.ones_like(front)
    for m in range(terms, 0, -1):
        even = m * (q - m) * x / ((p + 2 * m - 1) * (p + 2 * m))
        odd = -(p + m - 1) * (p + q + m - 1) * x / ((p + 2 * m - 2) * (p + 2 * m - 1))
        value = 1 + odd / (1 + even / value)
    below = front / value
    return np.clip(np.where(mirrored, below, 1 - below), 0.0, 1.0)
