"""Filter pages by the reputation of their host.

Every page has an outcome: good or bad. A host with few pages says little by itself, so its
share of good pages is shrunk towards that of its registered domain, the domain's towards
that of its public suffix, and the suffix's towards the share of all pages. Each step is a
beta-binomial model whose prior strength is estimated from how much the groups of that
level really differ (empirical Bayes). A page is blocked when even the upper bound of its
host's posterior is poor. Rules for hosts and paths come first.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.session import small_side, stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Public suffixes of two labels in common use; a suffix not listed is the last label. The full
# public suffix list can be passed instead, with its rules for any label (*.ck) and exceptions (!www.ck).
SUFFIXES = (
    "ac.il", "co.il", "gov.il", "org.il", "ac.in", "co.in", "gov.in", "net.in", "org.in", "ac.jp", "co.jp", "go.jp", "ne.jp", "or.jp",
    "ac.kr", "co.kr", "go.kr", "or.kr", "ac.nz", "co.nz", "govt.nz", "net.nz", "org.nz", "ac.uk", "co.uk", "gov.uk", "me.uk", "org.uk",
    "ac.za", "co.za", "gov.za", "org.za", "com.ar", "com.au", "edu.au", "gov.au", "net.au", "org.au", "com.br", "gov.br", "net.br", "org.br",
    "com.cn", "edu.cn", "gov.cn", "net.cn", "org.cn", "com.co", "com.hk", "co.id", "com.mx", "gob.mx", "org.mx", "com.my", "com.ph", "com.pl",
    "com.sg", "edu.sg", "gov.sg", "org.sg", "co.th", "com.tr", "edu.tr", "gov.tr", "org.tr", "com.tw", "com.ua", "com.vn",
)
# (host and path, verdict)
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
LEVELS = ("suffix", "domain", "host")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower
    case; empty for null and for urls without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, CAPITALS, SMALL), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def clean_page(html: Column) -> Column:
    """Outcome of a page by its content: bad with runs of symbols or of one word, or empty."""
    junk = html.rlike(r"[#*$%|]{3}") | html.rlike(r"(?: |>)([^\s<>]{1,40})(?: \1){4}")
    return F.coalesce((F.length(html) > 0) & ~junk, F.lit(False))


def site_levels(host: Column, suffixes: Collection[str] = SUFFIXES) -> dict[str, Column]:
    """The public suffix and the registered domain of a host, by level; ports and user names
    are left out, and a numeric address is its own suffix and domain.

    The longest fitting rule of ``suffixes`` decides, and an exception over all others."""
    name = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r":\d*$", "")
    numeric = name.rlike(r"^\[|^[0-9.]+$")
    labels = F.split(name, r"\.")

    def last(n: int | Column) -> Column:
        n = F.least(F.size(labels), F.lit(n) if isinstance(n, int) else n)
        return F.array_join(F.slice(labels, F.size(labels) - n + 1, n), ".")

    length = F.lit(1)
    sizes = sorted({rule.count(".") + 1 for rule in suffixes})
    of = lambda n, mark: [rule.removeprefix(mark) for rule in suffixes if rule.count(".") + 1 == n and rule.startswith(mark)]
    for n in sizes:
        any_label = (F.size(labels) >= n) & last(n - 1).isin(of(n, "*."))
        length = F.when(last(n).isin(of(n, "")) | any_label, n).otherwise(length)
    for n in sizes:
        length = F.when(last(n).isin(of(n, "!")), n - 1).otherwise(length)
    return {"suffix": F.when(numeric, name).otherwise(last(length)), "domain": F.when(numeric, name).otherwise(last(length + 1))}


def host_reputation(outcomes: DataFrame, bound: float = 1.64, suffixes: Collection[str] = SUFFIXES) -> DataFrame:
    """``(host, pages, good, mean, upper)`` from ``outcomes`` of ``host, ok``.

    ``mean`` is the posterior share of good pages and ``upper`` lies ``bound`` posterior
    standard deviations above it, at most 1. Rows with a null outcome count as bad.
    """
    counts = outcomes.groupBy("host").agg(F.count("*").alias("n"), F.count_if("ok").alias("k"))
    hosts = stored(counts.select("host", *[c.alias(level) for level, c in site_levels(F.col("host"), suffixes).items()], "n", "k"), "hosts")
    total, good = hosts.agg(F.sum("n"), F.sum("k")).first()
    prior = F.lit(((good or 0) + 1.0) / ((total or 0) + 2.0))
    table, keys = None, []
    for level in LEVELS:
        keys = [*keys, level]
        group = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
        if table is not None:
            group = group.join(small_side(table, 100_000), keys[:-1])
        group = stored(group.withColumn("prior", prior), level)
        strength = _prior_strength(group)
        size = F.col("n") + strength
        mean = (F.col("k") + F.col("prior") * strength) / size
        table = stored(group.select(*keys, "n", "k", mean.alias("mean"), F.sqrt(mean * (1 - mean) / (size + 1)).alias("sd")), "posterior")
        if level != LEVELS[-1]:
            table = table.select(*keys, F.col("mean").alias("parent"))
        prior = F.col("parent")
    upper = F.least(F.lit(1.0), F.col("mean") + bound * F.col("sd"))
    return table.select("host", F.col("n").alias("pages"), F.col("k").alias("good"), "mean", upper.alias("upper"))


def _prior_strength(group: DataFrame) -> float:
    """How many pages the prior counts for, by the method of moments.

    The groups' squared distance from their priors exceeds binomial noise by the real
    spread between groups; a small spread makes the prior strong. Kept within 1 to 1000.
    """
    share, p = F.col("k") / F.col("n"), F.col("prior")
    distance, noise, weight, spread = group.agg(
        F.sum(F.col("n") * (share - p) ** 2), F.sum(p * (1 - p)), F.sum("n") - F.count("*"), F.avg(p * (1 - p))
    ).first()
    if not weight or not spread:
        return 1000.0
    variance = (distance - noise) / float(weight)
    return float(min(max(spread / variance - 1, 1.0), 1000.0)) if variance > 0 else 1000.0


def judge_urls(
    pages: DataFrame,
    url: str = "url",
    html: str = "html",
    page_id: str = "page_id",
    rules: tuple[tuple[str, str], ...] = RULES,
    worst: float = 0.5,
    outcomes: DataFrame | None = None,
    suffixes: Collection[str] = SUFFIXES,
) -> DataFrame:
    """``(page_id, host, path, rule, verdict, reputation, upper)``, one row per row of ``pages``.

    A rule fits its host and all subdomains if the path starts with the rule's path; the
    longest fitting rule decides. Without one, a page is blocked if the upper bound of its
    host's share of good pages is below ``worst``. ``outcomes`` holds labelled pages as
    ``url, ok``, for example verdicts of people or of an earlier crawl; without it, ``pages`` are
    judged by their content. A host without outcomes has no reputation and is allowed. Pages
    without a host are judged together, as those of the host "". Repeated rows count each time.
    """
    known = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    if outcomes is None:
        outcomes = pages.select(F.col(url).alias("url"), clean_page(F.col(html)).alias("ok"))
    judged = host_reputation(outcomes.select(url_host(F.col("url")).alias("host"), "ok"), suffixes=suffixes)
    reputation = small_side(stored(judged, "reputation"), 100_000)
    rule = verdict = F.lit(None).cast("string")
    for pattern, decision in sorted(rules, key=lambda r: len(r[0])):
        site, _, start = pattern.partition("/")
        fits = ((F.col("host") == site) | F.col("host").endswith(f".{site}")) & F.col("path").startswith(f"/{start}")
        rule, verdict = F.when(fits, pattern).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    method = F.when(F.col("upper") < worst, "block").otherwise("allow")
    return known.join(reputation, "host", "left").select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, method).alias("verdict"), F.col("mean").alias("reputation"), "upper")
