"""Judge urls by rules first and by the reputation of their host otherwise.

Reputation is an empirical-Bayes estimate of how often a host's pages are bad. Counts
of labelled pages are shrunk through a chain of beta-binomial priors: all pages, public
suffix, registered domain, host. Each level's estimate is the prior mean of the next,
so a host with few labelled pages is judged mostly by its domain. A host is blocked
when the lower bound of its bad rate is above a limit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.llm.storage import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Suffixes of two labels under which names are registered; all others have one label.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "com.br", "co.jp", "co.in", "co.nz", "co.za")


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with all its subdomains below a path: ``example.com/de/``."""

    verdict: str
    where: str

    @property
    def host(self) -> str:
        return self.where.partition("/")[0]

    @property
    def path(self) -> str:
        return self.where[len(self.host):]


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """From the host's end up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as ``struct(rule, verdict)``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.where), len(r.host), r.where)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.where).alias("rule"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _shrink(counts: DataFrame, key: str, parent: DataFrame | None, parent_key: str | None,
            max_strength: float) -> DataFrame:
    """Posterior mean of each ``key`` with its parent's mean as the prior mean.

    The prior's strength (its pseudo-count) comes from how much the rates of siblings
    vary beyond binomial noise, by the method of moments over all keys of the level.
    """
    keys = [key] + ([parent_key] if parent_key else [])
    level = counts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    if parent is None:
        overall = level.agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("prior"))
        prior = overall.first()["prior"]
        level = level.withColumn("prior", F.lit(0.5 if prior is None else prior))
    else:
        level = level.join(parent.select(parent_key, F.col("mean").alias("prior")), parent_key)
    level = saved(level, "reputation-counts")
    noise = F.col("prior") * (1 - F.col("prior"))
    spread = level.agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("prior"), 2) - F.col("n") * noise).alias("excess"),
        F.sum((F.col("n") * F.col("n") - F.col("n")) * noise).alias("pairs")).first()
    # Excess / pairs estimates the correlation of two pages of one key: 1 / (strength + 1).
    related = (spread["excess"] or 0.0) / spread["pairs"] if spread["pairs"] else 0.0
    strength = max_strength if related <= 1 / (max_strength + 1) else max(1 / min(related, 0.999) - 1, 0.01)
    return level.withColumn("strength", F.lit(float(strength))).withColumn(
        "mean", (F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength))


def host_reputation(outcomes: DataFrame, *, bound: float = 1.645, max_strength: float = 1000.0,
                    two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES) -> DataFrame:
    """Bad-page rate of every host: ``host, n, bad, mean, lower``.

    ``outcomes`` has ``host`` and ``bad`` (1 bad, 0 good, null not labelled). Hosts
    without labelled pages are listed too, with what their domain suggests. ``lower``
    lies ``bound`` posterior standard deviations below the mean.
    """
    name = F.regexp_replace(F.regexp_replace("host", "^.*@", ""), ":[0-9]*$", "")
    two = F.substring_index(name, ".", -2)
    deep = two.isin(*two_label_suffixes) if two_label_suffixes else F.lit(False)
    counts = saved(outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
                   .withColumn("domain", F.when(deep, F.substring_index(name, ".", -3)).otherwise(two))
                   .withColumn("suffix", F.when(deep, two).otherwise(F.substring_index(name, ".", -1))),
                   "reputation-hosts")
    suffixes = _shrink(counts, "suffix", None, None, max_strength)
    domains = _shrink(counts, "domain", suffixes, "suffix", max_strength)
    hosts = _shrink(counts, "host", domains, "domain", max_strength)
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("n") + F.col("strength") + 1))
    return hosts.select("host", "n", "bad", "mean", (F.col("mean") - bound * deviation).alias("lower"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], *, url: str = "url", bad: str = "bad",
               block_above: float = 0.3) -> DataFrame:
    """Add ``host, path, rule, verdict, bad_rate, bad_rate_lower`` to ``pages``.

    ``bad`` is 1 or 0 for pages with a known outcome and null for others. Null and
    malformed urls have an empty host and path; they share one reputation. Columns of
    ``pages`` with the names above are replaced. An empty table stays empty.
    """
    added = ("host", "path", "rule", "verdict", "bad_rate", "bad_rate_lower")
    rest = [c for c in pages.columns if c not in added]
    named = pages.select(*rest, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    known = saved(host_reputation(named.select("host", F.col(bad).alias("bad"))), "reputation").select(
        "host", F.col("mean").alias("bad_rate"), F.col("lower").alias("bad_rate_lower"))
    by_rule = match_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.col("bad_rate_lower") > block_above, F.lit("block")).otherwise(F.lit("allow"))
    return named.join(known, "host").withColumn("_rule", by_rule).select(
        *rest, "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), own).alias("verdict"), "bad_rate", "bad_rate_lower")
