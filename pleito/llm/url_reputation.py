"""Allow or block web pages by written rules, else by their host's reputation.

Reputation is the share of bad pages, estimated with beta priors that pass
down from the public suffix to the registered domain to the host: a host with
few labelled pages is judged mostly by its surroundings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pleito.llm.shared import save

#: (start of host and path, verdict); a rule fits its host and all subdomains.
RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]

#: Terms that mark a page address as spam.
SPAM_TERMS = ["spam", "casino", "pills", "free-bets", "ads-track"]

#: Suffixes of two labels under which names are registered.
LONG_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "com.au", "com.br", "com.mx", "co.jp", "co.in", "co.nz", "co.za"]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What stands between the host and the query, fragment or end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as struct<rule, verdict>; null if none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def junk_page(html: Column, url: Column) -> Column:
    """Whether a page's own content marks it as bad: a spam term in its address, or over
    one in ten of its words holding runs of symbols; null (no label) if it has neither
    address nor content."""
    words = F.length(html) - F.length(F.translate(html, " ", "")) + 1
    runs = F.regexp_count(html, F.lit(r"[*$%#]{3}|(?:&amp;){3}"))
    spam = F.coalesce(url, F.lit("")).rlike("(?i)" + "|".join(SPAM_TERMS))
    return F.when(url.isNull() & html.isNull(), F.lit(None)).otherwise(
        spam | F.coalesce(runs * 10 > words, F.lit(False)))


def _shrink(own: str, parent_mean: Column, strength: float) -> tuple[Column, Column]:
    """Beta parameters of ``own`` counts under a prior with the parent's mean."""
    return (F.col(f"{own}_bad") + strength * parent_mean, F.col(f"{own}_all") - F.col(f"{own}_bad") + strength * (1 - parent_mean))


def host_reputation(outcomes: DataFrame, strength: float = 8.0, width: float = 1.645) -> DataFrame:
    """Bounds of each host's share of bad pages.

    ``outcomes`` has ``host`` and ``bad`` (boolean; null is unlabelled).  The
    prior of each level has the mean of the level above and the weight of
    ``strength`` pages.  Returns host, pages, mean, low (``width`` standard
    deviations below the mean).  Counts combine before they shuffle, so a
    host may hold any share of the pages.
    """
    hosts = outcomes.groupBy("host").agg(
        F.count("bad").alias("host_all"), F.count_if("bad").alias("host_bad"))
    labels = F.split("host", r"\.")
    long_suffix = F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".").isin(LONG_SUFFIXES)
    depth = F.when(long_suffix, 2).otherwise(1)
    tail = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    hosts = save(hosts.withColumns({"suffix": tail(depth), "domain": tail(depth + 1)}), "hosts")
    domains = hosts.groupBy("suffix", "domain").agg(
        F.sum("host_all").alias("domain_all"), F.sum("host_bad").alias("domain_bad"))
    suffixes = domains.groupBy("suffix").agg(
        F.sum("domain_all").alias("suffix_all"), F.sum("domain_bad").alias("suffix_bad"))
    overall = hosts.agg((F.sum("host_bad") + 1) / (F.sum("host_all") + 2)).first()[0] or 0.5
    mean = lambda pair: pair[0] / (pair[0] + pair[1])
    suffixes = suffixes.select("suffix", mean(_shrink("suffix", F.lit(overall), strength)).alias("suffix_mean"))
    domains = domains.join(suffixes, "suffix").select(
        "domain", mean(_shrink("domain", F.col("suffix_mean"), strength)).alias("domain_mean"))
    a, b = _shrink("host", F.col("domain_mean"), strength)
    return hosts.join(domains, "domain").select(
        "host", F.col("host_all").alias("pages"), a.alias("a"), b.alias("b")).select(
        "host", "pages", (F.col("a") / (F.col("a") + F.col("b"))).alias("mean"),
        (F.col("a") / (F.col("a") + F.col("b")) - width * F.sqrt(
            F.col("a") * F.col("b") / (F.pow(F.col("a") + F.col("b"), 2) * (F.col("a") + F.col("b") + 1)))).alias("low"))


def judge_pages(pages: DataFrame, bad: Column, rules: list[tuple[str, str]] = RULES, most_bad: float = 0.5) -> DataFrame:
    """Verdict for every row of ``pages`` (page_id, url and what ``bad`` reads).

    A page is blocked by its rule, or without one if its host's share of bad
    pages surely exceeds ``most_bad``.  A null url, or one without ``://``,
    has an empty host, which is judged like any other.  Repeated rows keep
    their own result row; an empty table gives an empty result.
    """
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), bad.alias("bad"))
    known = host_reputation(rows.select("host", "bad"))
    rule = rule_of(F.col("host"), F.col("path"), rules)
    return rows.select("page_id", "host", "path", rule.alias("found")).join(known, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("low") > most_bad, "block").otherwise("allow")).alias("verdict"),
        F.col("mean").alias("bad_share"))
