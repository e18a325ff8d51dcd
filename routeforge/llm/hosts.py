"""URL filtering by host reputation, with explicit rules on top.

A host with few labelled pages says little about itself, so its share of good
pages is shrunk towards that of its registered domain, and the domain's
towards that of its suffix, by beta-binomial priors. The strength of each
prior is estimated from the labelled pages themselves: it is low where hosts
of a domain differ much and high where they are alike. A page is blocked if
even an upper bound of its host's share of good pages is too low.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeforge.session import materialize

#: Second-level labels under which country registries sell names.
SHARED_SUFFIXES = ("ac", "co", "com", "edu", "gov", "net", "org")


@dataclass(frozen=True)
class Rule:
    """``place`` is a host and a path, such as ``example.com/en/``; it holds for all subdomains."""

    verdict: str
    place: str


def url_host(url: Column) -> Column:
    """What stands between the first "://" and the path, query or fragment, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def without_port(host: Column) -> Column:
    """The name that all ports of a host share."""
    return F.regexp_replace(host, r":\d*$", "")


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    """The last label, or the last two where a country registry sells names one level down."""
    shared = rf"\.(?:{'|'.join(SHARED_SUFFIXES)})\.[a-z]{{2}}$"
    return F.when(host.rlike(shared), F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column) -> Column:
    """The suffix and one label more."""
    return F.when(F.contains(suffix_of(host), F.lit(".")), F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Place and verdict of the longest rule that fits, or nulls."""
    place = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.place), r.place)):
        name, slash, rest = rule.place.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        place, verdict = F.when(fits, F.lit(rule.place)).otherwise(place), F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return place, verdict


def shrunk(groups: DataFrame, parent: list[str]) -> DataFrame:
    """Posterior counts of groups (n, good, prior_mean) with one prior strength for each parent level.

    The spread of the groups' shares beyond what chance explains gives the
    strength by the method of moments: M = (1 - rho) / rho, where rho is the
    share of variance between groups.
    """
    mean = F.col("prior_mean")
    level = groups.agg(
        F.count("*").alias("k"),
        F.sum("n").alias("n_all"),
        F.sum(F.col("n") * mean * (1 - mean)).alias("chance"),
        F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - mean, 2)).alias("spread"),
    )
    # E[spread] = chance / n_all * (k + rho * (n_all - k)) for groups that share a mean
    per_row = F.col("chance") / F.col("n_all")
    # groups of one page each tell nothing of their spread
    rho = F.try_divide(F.col("spread") / per_row - F.col("k"), F.col("n_all") - F.col("k"))
    bounded = F.least(F.greatest(F.coalesce(rho, F.lit(0.01)), F.lit(0.001)), F.lit(0.9))
    strength = level.select(((1 - bounded) / bounded).alias("strength"))
    return (
        groups.crossJoin(F.broadcast(strength))
        .withColumn("a", F.col("good") + mean * F.col("strength"))
        .withColumn("b", F.col("n") - F.col("good") + (1 - mean) * F.col("strength"))
        .select(*parent, (F.col("a") / (F.col("a") + F.col("b"))).alias("mean"), (F.col("a") + F.col("b")).alias("weight"))
    )


def host_reputation(outcomes: DataFrame) -> dict[str, DataFrame]:
    """Reputation of each suffix, domain and host from labelled pages (url, good).

    Returns a table for each level with its key, ``mean`` and ``weight`` (the
    beta posterior's mean and total count), and under "all" one row for all
    pages. Rows without a url or label are left out; repeated rows count each
    time, and the ports of a host count together. Each level is written once, since
    the next one and the spread of its own groups both read it.
    """
    host = without_port(url_host(F.col("url")))
    hosts = materialize(
        outcomes.where("url is not null and good is not null")
        .select(host.alias("host"), F.col("good").cast("int").alias("good"))
        .groupBy("host")
        .agg(F.count("*").alias("n"), F.sum("good").alias("good"))
        .withColumn("domain", domain_of(F.col("host")))
        .withColumn("suffix", suffix_of(F.col("host")))
    )
    total = materialize(hosts.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("mean"), (F.sum("n") + 2).cast("double").alias("weight")))
    suffixes = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good")).crossJoin(F.broadcast(total.select(F.col("mean").alias("prior_mean"))))
    suffix = materialize(shrunk(suffixes, ["suffix"]))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    domain = materialize(shrunk(domains.join(suffix.select("suffix", F.col("mean").alias("prior_mean")), "suffix"), ["domain"]))
    by_host = materialize(shrunk(hosts.join(domain.select("domain", F.col("mean").alias("prior_mean")), "domain"), ["host"]))
    return {"all": total, "suffix": suffix, "domain": domain, "host": by_host}


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule] = (), least_good: float = 0.5, z: float = 1.645) -> DataFrame:
    """Judge the url of every page.

    ``pages`` has page_id and url, ``outcomes`` has url and good for labelled
    pages. Returns page_id, host, path, rule (the longest that fits, else
    null), verdict (the rule's, else by reputation: block if the upper bound
    of the share of good pages is below ``least_good``) and good_share. A host
    without labelled pages takes its domain's reputation, then its suffix's,
    then that of all pages; with no outcomes at all, every page passes. Null
    urls have an empty host and path. Repeated pages stay repeated.
    """
    name = without_port(F.col("host"))
    place, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    found = (
        pages.select("page_id", url_host(pages["url"]).alias("host"), url_path(pages["url"]).alias("path"))
        .withColumns({"rule": place, "ruled": verdict, "name": name, "domain": domain_of(name), "suffix": suffix_of(name)})
    )
    levels = host_reputation(outcomes)
    found = found.crossJoin(F.broadcast(levels.pop("all").select(F.struct("mean", "weight").alias("all_found"))))
    for level, table in levels.items():
        known = table.select(F.col(level).alias("name" if level == "host" else level), F.struct("mean", "weight").alias(f"{level}_found"))
        found = found.join(known, known.columns[0], "left")
    best = F.coalesce("host_found", "domain_found", "suffix_found", "all_found")
    mean = best["mean"]
    upper = mean + z * F.sqrt(mean * (1 - mean) / (best["weight"] + 1))
    return found.select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(upper < least_good, "block").otherwise("allow")).alias("verdict"),
        mean.alias("good_share"),
    )
