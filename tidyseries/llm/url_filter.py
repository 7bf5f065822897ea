"""Judges URLs by pattern rules that are indexed by their rarest literal token.

Rules are regular expressions over ``host + path``.  A rule names the tokens
(runs of letters and digits) that every URL it matches must hold; it is filed
under the one that the fewest of the given URLs hold.  The tokens of a URL
fetch candidate rules, and only those run their expressions, so the work
hardly grows with the number of rules.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` decides over URLs that hold all ``tokens``; of several rules that match, the highest ``rank`` holds."""

    name: str
    pattern: str
    verdict: str
    tokens: tuple[str, ...] = ()
    rank: int = 0


#: Added to the rank of host rules, so that they overrule patterns.
HOST_RANK = 1_000_000


def host_rule(verdict: str, prefix: str) -> UrlRule:
    """A rule such as ``example.com/de/``: that host and its subdomains, paths that begin so; longer rules rank higher."""
    # A token at the open end may go on in the URL, so it can't be looked up.
    closed = re.sub(r"[0-9A-Za-z]+$", "", prefix)
    return UrlRule(prefix, r"\A(?:[^/]*\.)?" + re.escape(prefix), verdict,
                   tuple(re.findall(r"[0-9a-z]+", closed.lower())), HOST_RANK + len(prefix))


def word_rule(verdict: str, word: str) -> UrlRule:
    """URLs that hold ``word`` as a whole token anywhere in host or path."""
    return UrlRule(f"*{word}*", rf"(?i)(?<![0-9a-z]){re.escape(word)}(?![0-9a-z])", verdict, (word.lower(),))


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(text: Column) -> Column:
    # The empty token, which every URL gets, fetches the rules that name none.
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.lower(text), "[^0-9a-z]+"))).alias("token")


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow") -> DataFrame:
    """``pages (url, ...)`` with ``host``, ``path``, the name of the ``rule`` that holds (or null) and the ``verdict``.

    Null URLs and those without ``://`` have an empty host and path, and get
    ``default`` unless a rule matches the empty text.  Repeated URLs are judged
    once.  Columns of ``pages`` with the names of new ones are replaced.
    """
    spark = pages.sparkSession
    pages = pages.drop("rule", "verdict").withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    places = pages.select("host", "path").distinct()
    tokens = places.select("host", "path", F.explode(_tokens(F.concat("host", F.lit("/"), "path"))).alias("token"))
    known = spark.createDataFrame([(r.name, r.pattern, r.verdict, list(r.tokens) or [""], r.rank) for r in rules],
                                  "rule string, pattern string, verdict string, tokens array<string>, rank int")
    named = known.withColumn("token", F.explode("tokens"))
    seen = tokens.join(F.broadcast(named.select("token").distinct()), "token").groupBy("token").count()
    filed = (named.join(seen, "token", "left").groupBy("rule", "pattern", "verdict", "rank")
             .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")))
    fits = (tokens.join(filed, "token").where(F.expr("concat(host, path) rlike pattern"))
            .groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), F.struct("rank", "rule")).alias("_best")))
    return (pages.join(fits, ["host", "path"], "left")
            .select(*pages.columns, F.col("_best.rule").alias("rule"),
                    F.coalesce("_best.verdict", F.lit(default)).alias("verdict")))
