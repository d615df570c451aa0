"""URL filtering by rules and by the reputation of hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstat.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Kinds of sites under which countries register domains, as in gov.br; other suffixes have one label.
REGISTRIES = ("ac", "asn", "co", "com", "edu", "firm", "gen", "go", "gob", "gouv", "gov", "govt", "gv", "id", "ind", "info", "jus", "leg", "ltd",
              "me", "mil", "mp", "ne", "net", "nhs", "nom", "or", "org", "plc", "police", "re", "res", "sch", "school", "web")
TWO_LABELS = rf"(^|\.)({'|'.join(REGISTRIES)})\.[a-z]{{2}}$"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, query or fragment, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _suffix(host: Column) -> Column:
    two = F.substring_index(host, ".", -2)
    return F.when(host.rlike(TWO_LABELS), two).otherwise(F.substring_index(host, ".", -1))


def _domain(host: Column) -> Column:
    """The registered domain: the suffix and one label more."""
    two = F.substring_index(host, ".", -2)
    return F.when(host.rlike(TWO_LABELS), F.substring_index(host, ".", -3)).otherwise(two)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host or a subdomain, and the start of the path."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _prior_strength(counts: DataFrame, share: float) -> float:
    """Pages that a prior weighs as much as, from how much groups differ beyond chance."""
    row = counts.where("n > 0").agg(
        F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("n") * (F.col("good") / F.col("n") - share) ** 2).alias("spread")).first()
    room = share * (1 - share)
    if not row["n"] or row["groups"] < 2 or room == 0:
        return 100.0
    beyond = row["spread"] / room - (row["groups"] - 1)
    most = row["n"] - row["squares"] / row["n"] - (row["groups"] - 1)
    return min(max(most / beyond - 1, 2.0), 1000.0) if beyond > 0 and most > 0 else 1000.0


def judge_urls(pages: DataFrame, rules: dict[str, str], least_good: float = 0.5, deviations: float = 1.645) -> DataFrame:
    """Allow or block every page by its URL.

    ``pages`` has ``page_id``, ``url`` and ``good``: true or false for pages
    whose quality is known, else null. ``rules`` maps patterns such as
    ``org/`` or ``example.org/es/`` to ``allow`` or ``block``; the longest that
    fits decides. Elsewhere the host's share of good pages does: its own
    outcomes are weighed with the share of its registered domain, that with
    the share of its suffix, and that with the overall share. A host is
    blocked when even the upper bound of its share, ``deviations`` standard
    deviations up, is under ``least_good``. A missing or malformed URL has an
    empty host, judged like any other.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``,
    ``good_share`` and ``good_bound``.
    """
    parsed = pages.select(pages["page_id"], url_host(pages["url"]).alias("host"), url_path(pages["url"]).alias("path"),
                          pages["good"].cast("int").alias("good"))
    hosts = stored(parsed.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
             .withColumn("domain", _domain(F.col("host"))).withColumn("suffix", _suffix(F.col("host"))), "hosts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    share = (total["good"] + 1) / (total["n"] + 2) if total["n"] else 0.5

    means = F.lit(share)
    frame = hosts
    for level, above in (("suffix", means), ("domain", F.col("suffix_share"))):
        counts = hosts.groupBy(level).agg(F.sum("n").alias("level_n"), F.sum("good").alias("level_good"))
        strength = _prior_strength(counts.select(F.col("level_n").alias("n"), F.col("level_good").alias("good")), share)
        frame = frame.join(counts, level).withColumn(
            f"{level}_share", (above * strength + F.col("level_good")) / (strength + F.col("level_n"))).drop("level_n", "level_good")
    strength = _prior_strength(hosts, share)
    a = F.col("domain_share") * strength + F.col("good")
    b = (1 - F.col("domain_share")) * strength + F.col("n") - F.col("good")
    spread = F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1)))
    reputation = frame.select("host", (a / (a + b)).alias("good_share"),
                              F.least(F.lit(1.0), a / (a + b) + deviations * spread).alias("good_bound"))

    rule = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = F.coalesce(*(F.when(F.col("rule") == name, F.lit(action)) for name, action in rules.items())) if rules else F.lit(None)
    learned = F.when(F.col("good_bound") < least_good, "block").otherwise("allow")
    return (parsed.drop("good").join(reputation, "host").withColumn("rule", rule)
            .withColumn("verdict", F.coalesce(ruled, learned))
            .select("page_id", "host", "path", "rule", "verdict", "good_share", "good_bound"))
