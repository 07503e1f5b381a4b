"""URL filtering by rules and by the reputation of hosts.

A host's reputation is the share of good pages among its labelled ones. Few
pages are labelled, so each host is shrunk towards its registered domain, each
domain towards its suffix, and each suffix towards all pages: the level above
gives the mean of a beta prior, and how much groups differ there gives its
weight. A host is blocked if even the upper bound of its posterior share is low.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustlens.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Labels under which countries register domains, as in co.uk, com.mx or go.jp.
COUNTRY_GROUPS = ("ac", "co", "com", "edu", "go", "gob", "gouv", "gov", "govt", "gv", "mil", "ne", "net", "nom", "or", "org", "sch")
#: Candidates for how much groups differ: the correlation of two pages of one group, from 0.001 to 0.5.
SPREADS = [0.001 * 500 ** (k / 48) for k in range(49)]


class UrlRule(NamedTuple):
    """``verdict`` for ``host`` and its subdomains where the url's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; '' without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _site(name: Column) -> Column:
    """A host name without user, port and final dot."""
    return F.regexp_replace(F.regexp_replace(name, r"^.*@", ""), r"\.?(:\d*)?$", "")


def _is_address(site: Column) -> Column:
    return site.rlike(r"^(\d{1,3}(\.\d{1,3}){3}|\[.*\])$")


def suffix(name: Column, more: tuple[str, ...] = ()) -> Column:
    """The public suffix of a host name; an IP address is its own.

    It is the last label, or the last two where a country groups its domains
    (``COUNTRY_GROUPS`` under a two-letter label) or ``more`` lists them.
    """
    site = _site(name)
    two = F.substring_index(site, ".", -2)
    long = two.rlike(rf"^({'|'.join(COUNTRY_GROUPS)})\.[a-z]{{2}}$") | two.isin(*more)
    return F.when(_is_address(site), site).when(long, two).otherwise(F.substring_index(site, ".", -1))


def registered_domain(name: Column, more: tuple[str, ...] = ()) -> Column:
    """The suffix and one more label."""
    site, end = _site(name), suffix(name, more)
    longer = F.when(F.contains(end, F.lit(".")), F.substring_index(site, ".", -3)).otherwise(F.substring_index(site, ".", -2))
    return F.when(_is_address(site), site).otherwise(longer)


def matching_rule(name: Column, at: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits host ``name`` and path ``at``, as a struct; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r)):
        fits = ((name == r.host) | name.endswith("." + r.host)) & at.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _prior_weight(groups: DataFrame) -> float:
    """Weight of the beta prior, in labelled pages: the most likely one of ``SPREADS``.

    ``groups`` has ``good`` of ``n`` pages per group and the prior ``mean``. A
    group's count varies by ``1 + (n - 1) * spread`` times what chance gives, so
    under a normal likelihood a group of any size counts as about one observation.
    """
    surprise = (F.col("good") - F.col("n") * F.col("mean")) ** 2 / (F.col("n") * F.col("mean") * (1 - F.col("mean")))
    factors = [1 + (F.col("n") - 1) * spread for spread in SPREADS]
    costs = groups.where("n > 1").select("n", surprise.alias("surprise")).agg(
        *[F.sum(F.log(factor) + F.col("surprise") / factor) for factor in factors]).first()
    if costs[0] is None:
        return 10.0
    return 1 / min(zip(costs, SPREADS))[1] - 1


def host_reputation(outcomes: DataFrame, hosts: DataFrame, more_suffixes: tuple[str, ...] = ()) -> DataFrame:
    """Posterior of every host in ``hosts(host)``: ``share``, ``lower`` and ``upper`` of good pages.

    ``outcomes(host, good)`` has one row per labelled page; a null ``good``
    doesn't count. The bounds lie two standard deviations from the mean.
    Hosts without labelled pages have the posterior of their domain as prior.
    """
    counted = outcomes.where(F.col("good").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("good").cast("double")).alias("good"))
    level = materialize(hosts.select("host").distinct().join(counted, "host", "left").na.fill(0, ["n", "good"]).select(
        "host", registered_domain(F.col("host"), more_suffixes).alias("domain"), suffix(F.col("host"), more_suffixes).alias("suffix"), "n", "good"))
    totals = level.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = ((totals["good"] or 0) + 1) / ((totals["n"] or 0) + 2)
    above = None
    for key, parent in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [key] if parent is None else [key, parent]
        groups = level.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        groups = (groups.withColumn("mean", F.lit(overall)) if above is None
                  else groups.join(above.select(F.col(parent), F.col("share").alias("mean")), parent))
        weight = _prior_weight(groups)
        above = groups.withColumn("weight", F.col("n") + weight).withColumn(
            "share", (F.col("good") + weight * F.col("mean")) / F.col("weight"))
    spread = 2 * F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return above.select("host", "n", "share", F.greatest(F.lit(0.0), F.col("share") - spread).alias("lower"),
                        F.least(F.lit(1.0), F.col("share") + spread).alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[UrlRule], url_col: str = "url",
               least_good: float = 0.5, more_suffixes: tuple[str, ...] = ()) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``share``; columns so named are replaced.

    The longest fitting rule decides. Otherwise a host is blocked if the upper
    bound of its share of good pages is below ``least_good``. A url that is
    null or has no ``://`` has an empty host and path, and is judged as the host ''.
    ``more_suffixes`` lists two-label suffixes beside the usual country ones.
    """
    names = ["host", "path", "rule", "verdict", "share"]
    page = F.struct(F.lit(0).alias("_"), *[c for c in pages.columns if c not in names])
    rows = pages.select(page.alias("page"), host(F.col(url_col)).alias("host"), path(F.col(url_col)).alias("path"))
    judged = host_reputation(outcomes, rows, more_suffixes).select(
        "host", "share", F.when(F.col("upper") < least_good, "block").otherwise("allow").alias("by_host"))
    ruled = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    return ruled.join(judged, "host").select("page.*", "host", "path", F.col("found.rule").alias("rule"),
                                             F.coalesce("found.verdict", "by_host").alias("verdict"), "share").drop("_")
