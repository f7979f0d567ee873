"""Allow and block lists of hosts and paths, applied to page addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hex characters of a digest that rules and addresses are joined on; the whole
# digest is compared afterwards.
PREFIX_CHARS = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; empty for NULL and for text without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _folder(path: Column) -> Column:
    """``path`` up to and with its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url",
               default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` (both in the form of :func:`url_host` and
    :func:`url_path`) and ``verdict``.  A rule fits its host and all hosts
    below it, for addresses whose path starts with the rule's path.  The
    longest rule wins, then the one with the longer host, then the smaller
    verdict by name.  Without a rule, ``rule`` is NULL and the verdict is
    ``default``; that also holds for NULL and malformed addresses.

    Every distinct address is expanded into its host suffixes and folder
    prefixes, no deeper than the deepest rule goes.  These are joined to the
    rules on a short prefix of their digest, and the full digest and the rest
    of the path are compared afterwards.  Neither side is forced into memory:
    Spark picks the join by size, and splits frequent digests.  Repeated rows
    of ``pages`` stay.
    """
    clash = {"host", "path", "rule", "verdict"} & {c.lower() for c in pages.columns}
    if clash:
        raise ValueError(f"columns {sorted(clash)} are written by the rules; rename them first")
    known = rules.where(F.col("host").isNotNull() & (F.col("host") != "")).select(
        F.col("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"),
        "verdict").distinct()
    known = known.withColumn("digest", F.sha2(
        F.concat("rule_host", F.lit("\n"), _folder(F.col("rule_path"))), 256))
    deepest = known.agg(F.max(_labels(F.col("rule_host"))).alias("labels"),
                        F.max(_slashes(F.col("rule_path"))).alias("slashes")).first()
    labels, slashes = deepest["labels"] or 0, deepest["slashes"] or 0

    judged = pages.withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url)))
    addresses = judged.select("host", "path").where(F.col("host") != "").distinct()
    suffixes = addresses.select("host", "path", F.explode(F.sequence(
        F.lit(1), F.least(F.lit(max(labels, 1)), _labels(F.col("host"))))).alias("k")).select(
        "host", "path", F.expr("substring_index(host, '.', -k)").alias("suffix"))
    expressions = suffixes.select("host", "path", "suffix", F.explode(F.sequence(
        F.lit(0), F.least(F.lit(slashes), _slashes(F.col("path"))))).alias("d")).select(
        "host", "path", F.sha2(F.concat("suffix", F.lit("\n"), F.when(
            F.col("d") == 0, "").otherwise(F.expr("substring_index(path, '/', d) || '/'"))),
            256).alias("seen"))
    short = lambda digest: F.substring(digest, 1, PREFIX_CHARS)
    fits = expressions.withColumn("prefix", short("seen")).join(
        known.withColumn("prefix", short("digest")), "prefix").where(
        (F.col("seen") == F.col("digest")) & F.startswith("path", "rule_path"))
    size = F.length("rule_host") + F.length("rule_path")
    best = fits.groupBy("host", "path").agg(F.min(F.struct(
        (-size).alias("size"), (-F.length("rule_host")).alias("depth"), "verdict",
        F.concat("rule_host", "rule_path").alias("rule"))).alias("best"))
    return judged.join(best, ["host", "path"], "left").select(
        *[judged[c] for c in pages.columns], "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
