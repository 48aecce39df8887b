"""Filtering web addresses by rules and by the reputation of their hosts.

Hosts with few labelled pages tell little by themselves. Each level's share of
bad pages is therefore shrunk towards the level above: hosts towards their
registered domain, domains towards their suffix, suffixes towards the whole.
How strongly is learned from how much the shares differ (an empirical
beta-binomial prior). A host is blocked if even the lower bound of its posterior
share is too high.

Pages carry no labels of their own. A page's article is the whole text of the
document it was made from, so the labels of documents with that text are taken
as the page's.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.staging import staged


class UrlRule(NamedTuple):
    """A verdict for a host with its subdomains, on paths that start alike."""

    host: str
    path: str
    verdict: str


RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)

#: Share of bad pages that a host may have.
MAX_BAD = 0.5
#: Standard deviations between the posterior mean and its lower bound.
DEVIATIONS = 1.645
#: Second-level labels under which countries register domains.
_SHARED_LABELS = "ac|co|com|edu|gov|net|org"


def host_of(url: Column) -> Column:
    """The host in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """The path up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def levels(host: Column) -> dict[str, Column]:
    """The host's suffix and registered domain, without port; an IP address is both itself."""
    name = F.regexp_replace(host, r"^.*@|:[0-9]*$|\.$", "")
    address = name.rlike(r"^(\[.*|[0-9]+(\.[0-9]+){3})$")
    suffix = rf"(?:{_SHARED_LABELS})\.[a-z][a-z]|[^.]*"
    patterns = {"suffix": rf"(?:^|\.)({suffix})$", "domain": rf"(?:^|\.)([^.]+\.(?:{suffix})|[^.]*)$"}
    return {level: F.when(address, name).otherwise(F.regexp_extract(name, pattern, 1)) for level, pattern in patterns.items()}


def _text_key(text: Column) -> Column:
    """A hash of the text without white space, which markup doesn't keep."""
    return F.sha2(F.regexp_replace(text, r"\s+", ""), 256)


def _article_key(html: Column) -> Column:
    """The key of the text in the page's article, without its headline; null if it has none."""
    article = F.nullif(F.regexp_extract(html, "(?s)<article>.*</article>", 0), F.lit(""))
    text = F.regexp_replace(article, "(?s)<h1>.*?</h1>|<[^>]*>", "")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return _text_key(text)


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(host, bad, n)``: labelled pages by host, and those of poor quality or toxic.

    Of documents with the same text one bad label is enough. Pages without an
    article, and texts without labels, do not count.
    """
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    known = (
        docs.select("doc_id", _text_key(F.col("text")).alias("shown"))
        .join(labels.filter(bad.isNotNull()).select("doc_id", bad.cast("int").alias("bad")), "doc_id")
        .groupBy("shown")
        .agg(F.max("bad").alias("bad"))
    )
    # Pages that show the same text on the same host are counted before they meet its label.
    shown = pages.groupBy(host_of(F.col("url")).alias("host"), _article_key(F.col("html")).alias("shown")).agg(F.count("*").alias("n"))
    return shown.join(known, "shown").groupBy("host").agg(F.sum(F.col("bad") * F.col("n")).alias("bad"), F.sum("n").alias("n"))


def _shrunk(children: DataFrame, key: str) -> DataFrame:
    """``(key, mean, strength)``: posterior of each key, given its parent's mean as ``prior``.

    The prior's strength comes from the spread of the shares around their
    priors beyond what chance gives (moments of the beta-binomial).
    """
    share = F.col("bad") / F.col("n")
    chance = F.col("prior") * (1 - F.col("prior"))
    spread = children.agg(
        F.sum(F.col("n") * (share - F.col("prior")) ** 2).alias("seen"),
        F.sum(chance).alias("by_chance"),
        F.sum((F.col("n") - 1) * chance).alias("extra"),
    ).select(F.greatest(F.lit(1e-3), F.least(F.lit(1.0), F.expr("try_divide(seen - by_chance, extra)"))).alias("overlap"))
    strength = 1 / F.coalesce(spread.scalar(), F.lit(1e-3)) - 1 + 1e-3
    return children.select(
        key,
        ((F.col("bad") + strength * F.col("prior")) / (F.col("n") + strength)).alias("mean"),
        (F.col("n") + strength).alias("strength"),
    )


def host_reputation(outcomes: DataFrame) -> dict[str, DataFrame]:
    """Posteriors by ``suffix``, ``domain`` and ``host`` from ``outcomes(host, bad, n)``.

    ``bad`` of ``n`` labelled pages of a host were bad. Each frame has the
    level's key, ``mean`` and ``strength``; a level holds only keys with labels.
    """
    # Every level is written before the next reads it, or each plan would hold all plans above it several times.
    hosts = outcomes.groupBy("host").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).filter("n > 0")
    hosts = staged(hosts.withColumns(levels(F.col("host"))), "host-outcomes")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    suffixes = domains.groupBy("suffix").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    # Half a bad and half a good page keep the overall share off 0 and 1.
    whole = suffixes.agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("prior"))
    of_suffix = staged(_shrunk(suffixes.withColumn("prior", whole.scalar()), "suffix"), "suffix-reputation")
    of_domain = domains.join(of_suffix.select("suffix", F.col("mean").alias("prior")), "suffix")
    of_domain = staged(_shrunk(of_domain, "domain"), "domain-reputation")
    of_host = hosts.join(of_domain.select("domain", F.col("mean").alias("prior")), "domain")
    of_host = staged(_shrunk(of_host, "host"), "host-reputation")
    return {"suffix": of_suffix, "domain": of_domain, "host": of_host}


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules=RULES, max_bad: float = MAX_BAD) -> DataFrame:
    """``(page_id, host, path, rule, verdict, bad_share, bad_share_bound)`` for each row of ``pages(page_id, url)``.

    A rule's verdict goes first. Otherwise the host's posterior decides, or
    that of its domain or suffix if it has no labelled page; without any, the
    page is allowed. Repeated rows are judged alike, and other columns ignored.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parts.withColumns({"found": matching_rule(F.col("host"), F.col("path"), rules), **levels(F.col("host"))})
    means, strengths = [], []
    for level, posterior in reversed(host_reputation(outcomes).items()):
        judged = judged.join(posterior.withColumnsRenamed({"mean": f"{level}_mean", "strength": f"{level}_strength"}), level, "left")
        means.append(F.col(f"{level}_mean"))
        strengths.append(F.col(f"{level}_strength"))
    mean, strength = F.coalesce(*means), F.coalesce(*strengths)
    bound = F.greatest(F.lit(0.0), mean - DEVIATIONS * F.sqrt(mean * (1 - mean) / (strength + 1)))
    by_host = F.when(bound > max_bad, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_host).alias("verdict"),
        mean.alias("bad_share"), bound.alias("bad_share_bound"),
    )
