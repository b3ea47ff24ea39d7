"""Allow and block rules for URLs, looked up by short hashes.

Every URL is expanded into the expressions that a rule for it could have:
each suffix of its host with each prefix of its path. Expressions and rules
meet in an equi-join on the first hex digits of their SHA-256, full digests
confirm a match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hex digits of a digest that the join compares.
SHORT_DIGITS = 8

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, _UPPER, _UPPER.lower()), path


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, verdict)`` for the distinct addresses that a rule fits.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    A rule fits its host and all subdomains if the path starts with the
    rule's. The longest rule wins, then the one with the longer host; of two
    verdicts for one rule, ``block`` wins.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null")
    # At most as many lengths as a path has characters.
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]
    if not lengths:
        return addresses.select("host", "path", F.lit(None).cast("string").alias("rule"), F.lit("").alias("verdict")).limit(0)
    whole = F.concat("host", "path")
    rules = rules.select(
        whole.alias("rule"), F.length("host").alias("host_length"), "verdict", F.sha2(whole, 256).alias("rule_digest")
    ).withColumn("short", F.substring("rule_digest", 1, SHORT_DIGITS))
    labels = F.split("host", "\\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    usable = F.filter(F.array(*[F.lit(n) for n in sorted(lengths)]), lambda n: n <= F.length("path"))
    expanded = (
        addresses.select("host", "path")
        .where("host != ''")
        .distinct()
        .withColumn("suffix", F.explode(hosts))
        .withColumn("n", F.explode(usable))
        .withColumn("digest", F.sha2(F.concat("suffix", F.substring(F.col("path"), F.lit(1), F.col("n"))), 256))
        .withColumn("short", F.substring("digest", 1, SHORT_DIGITS))
    )
    fitting = expanded.join(rules, "short").where("digest = rule_digest")
    rank = F.struct(F.length("rule"), F.col("host_length"), F.col("verdict") == "block")
    best = F.max_by(F.struct("rule", "verdict"), rank)
    return fitting.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")


def filter_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    Addresses that no rule fits, null URLs among them, get a null rule and
    the verdict ``otherwise``.
    """
    host, path = url_parts(F.col("url"))
    addressed = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = addressed.join(match_rules(addressed, rules), ["host", "path"], "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
