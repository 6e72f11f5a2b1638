"""Allow and block rules for URLs.

A rule names a host and a path. It fits its host and every subdomain when the
URL's path starts with the rule's path; of all fitting rules the longest
decides. Every URL is expanded into (host suffix, path prefix) expressions;
their short hash prefixes are equi-joined with those of the rules, and the
full digests confirm each hit, so a rule list of any size is matched without
comparing URLs with rules one by one.

Defined cases: a null URL or one without ``://`` has an empty host and path
and fits no rule. Repeated rules count once; when one rule is listed both as
``allow`` and ``block``, ``block`` wins. Repeated and empty inputs keep their
row count. Other columns pass through, except those named like the columns
added here, which are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm.expressions import free_name

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
#: Hex digits of the digest that the join compares.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """The text between the first ``://`` and the path, in ASCII lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The path, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def _expressions(host: Column, path: Column, labels: list[int], lengths: list[int], ragged: list[int]) -> Column:
    """Every (host suffix + path prefix) of a URL that could equal a rule.

    Suffixes have as many labels and prefixes as many characters as some
    rule. A prefix ends in a slash, unless a rule of its length doesn't.
    """
    n_labels = F.size(F.split(host, r"\.", -1))
    suffixes = F.array_compact(F.array(*[F.when(n_labels >= n, F.substring_index(host, ".", -n)) for n in labels]))
    cuts = F.filter(
        F.array(*[F.lit(n) for n in lengths]),
        lambda n: (n <= F.length(path)) & ((F.substring(path, n, F.lit(1)) == "/") | n.isin(ragged) | (n == 0)),
    )
    prefixes = F.transform(cuts, lambda n: F.substring(path, F.lit(1), n))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def _hashed(df: DataFrame, expression: Column) -> DataFrame:
    df = df.withColumn("digest", F.sha2(expression, 256))
    return df.withColumn("digest_prefix", F.substring("digest", 1, PREFIX_DIGITS))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``action`` (``allow`` or
    ``block``). ``rule`` is the deciding rule's host and path, or null where
    none fits and ``default`` is the verdict.
    """
    rules = rules.where("host is not null and host <> '' and path is not null").distinct()
    # Three short lists of small numbers, bounded by the length of a URL.
    shape = rules.agg(
        F.sort_array(F.collect_set(F.size(F.split("host", r"\.", -1)))).alias("labels"),
        F.sort_array(F.collect_set(F.length("path"))).alias("lengths"),
        F.sort_array(F.collect_set(F.when(~F.col("path").endswith("/"), F.length("path")))).alias("ragged"),
    ).first()
    parts = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))}).drop("rule", "verdict")
    if not shape.labels:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    # Repeated URLs are judged once: one popular page doesn't weigh on the join.
    urls = parts.where("host <> ''").select("host", "path").distinct()
    looked_up = _hashed(
        urls.withColumn("expression", F.explode(_expressions(F.col("host"), F.col("path"), shape.labels, shape.lengths, shape.ragged))),
        F.col("expression"),
    ).drop("expression")
    listed = _hashed(rules.withColumn("rule", F.concat("host", "path")), F.col("rule")).select(
        F.col("digest_prefix"), F.col("digest").alias("rule_digest"), "rule", "action", F.length("host").alias("host_length")
    )
    hits = looked_up.join(listed, "digest_prefix").where(F.col("digest") == F.col("rule_digest"))
    best = free_name(parts.columns, "best")
    decided = hits.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("n"), "host_length", "action", "rule")).alias(best))
    return (
        parts.join(decided, ["host", "path"], "left")
        .withColumns({"rule": F.col(f"{best}.rule"), "verdict": F.coalesce(f"{best}.action", F.lit(default))})
        .select(*parts.columns, "rule", "verdict")
    )
