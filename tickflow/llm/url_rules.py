"""Allow and block rules for URLs, found through their rarest word.

Trying every rule's regular expression on every URL costs rules times URLs.
Instead each rule is filed under one word that any URL it fits must contain:
the one that the fewest URLs of this corpus have.  A URL's own words then fetch
the few rules worth trying.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from tickflow.llm.rows import in_line

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD_BREAK = "[^0-9A-Za-z]+"


class UrlRule(NamedTuple):
    """``pattern`` is searched in a URL's host and path; every URL that it fits
    contains all of ``words``.  The greatest ``weight`` decides."""

    name: str | None
    verdict: str
    pattern: str
    words: tuple[str, ...]
    weight: int


def place_rule(host: str, path: str, verdict: str) -> UrlRule:
    """A rule for a host, its subdomains and all paths that start with ``path``;
    the longest rule that fits a URL decides."""
    whole = re.split(WORD_BREAK, path)[:-1]  # the last word may go on in the URL
    return UrlRule(host + path, verdict, rf"^([^/]*\.)?{re.escape(host)}{re.escape(path)}",
                   tuple(w for w in re.split(WORD_BREAK, host) + whole if w), 1000 + len(host + path))


def site_word_rule(phrase: str, verdict: str) -> UrlRule:
    """A nameless rule for hosts with ``phrase`` in a label; place rules come first."""
    return UrlRule(None, verdict, rf"^([^/]*[.-])?{re.escape(phrase)}[.-]", tuple(re.split(WORD_BREAK, phrase)), 1)


#: Words in the host names of sites that carry no text worth keeping.
JUNK_SITES = tuple(site_word_rule(p, "block") for p in (
    "ads-track", "ad-server", "adserver", "casino", "cheap-pills", "free-money", "porn", "spam-farm", "viagra", "xxx"))


def host_of(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow") -> DataFrame:
    """``pages`` (with a ``url`` column) plus ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the name of the rule that decided, null for a nameless one or
    none; without any, ``default`` is the verdict.  Each distinct URL is judged
    once.  A null URL, or one without ``://``, has an empty host and path.
    Columns of ``pages`` with the names of new ones are replaced.
    """
    spark = pages.sparkSession
    pages = pages.drop("host", "path", "rule", "verdict")
    urls = pages.groupBy("url").agg(F.count("*").alias("n")).select(
        "url", "n", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    place = F.concat("host", "path")
    words = urls.select("url", "n", place.alias("place"),
                        F.explode(F.array_distinct(F.split(place, WORD_BREAK))).alias("word"))

    wanted = sorted({w for r in rules for w in r.words})
    seen = dict(words.where(F.col("word").isin(wanted)).groupBy("word").agg(F.sum("n")).collect()) if wanted else {}
    filed = [F.struct(F.lit(min(r.words, key=lambda w: (seen.get(w, 0), w))).alias("word"),
                      F.lit(r.pattern).alias("pattern"), F.lit(r.weight).alias("weight"),
                      F.lit(r.name).cast("string").alias("name"), F.lit(r.verdict).alias("decides")) for r in rules]
    if not filed:
        return urls.drop("n").join(pages, urls.url.eqNullSafe(pages.url)).select(
            pages["*"], "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    best = (words.join(in_line(spark, filed), "word").where(F.expr("place rlike pattern"))
            .groupBy("url").agg(F.max(F.struct("weight", "name", "decides")).alias("best"))
            .select(F.col("url").alias("judged_url"), "best"))
    judged = urls.join(best, urls.url == best.judged_url, "left").select(
        F.col("url").alias("judged_url"), "host", "path", F.col("best.name").alias("rule"),
        F.coalesce("best.decides", F.lit(default)).alias("verdict"))
    return pages.join(judged, pages.url.eqNullSafe(judged.judged_url), "left").drop("judged_url")
