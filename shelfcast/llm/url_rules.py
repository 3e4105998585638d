"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

Every URL is expanded into the expressions that a rule could be written as.
Expressions and rules meet in an equi-join on the first bytes of their SHA-256
digests; the full digest then confirms the match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import ascii_lower

#: Hexadecimal digits of the digest that the join compares: four bytes.
PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _expressions(shapes: list[tuple[int, int]]) -> Column:
    """The URL's last labels with its first path characters, for each (labels, characters) that rules have."""
    wanted = F.array(*(F.struct(F.lit(a).alias("labels"), F.lit(b).alias("chars")) for a, b in shapes))
    fits = F.filter(wanted, lambda s: (s["labels"] <= _labels(F.col("host"))) & (s["chars"] <= F.length("path")))
    return F.transform(
        fits,
        lambda s: F.concat(F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"]), F.substring(F.col("path"), F.lit(1), s["chars"])),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """The rule and verdict of every URL: columns id, host, path, rule, verdict.

    ``rules`` has the columns host, path and action (``allow`` or ``block``). A
    rule fits its host and all subdomains of it if the path starts with the
    rule's. The longest rule decides, then the one with the longer host; of two
    equal ones the block. Without a rule the verdict is ``default``.

    Each input row gives one row, repeated ids included. A null URL, or one
    without ``://``, has an empty host and path. Rules with a null are ignored;
    an empty table of rules leaves every URL with the default.
    """
    rules = rules.select("host", "path", "action").dropna()
    shapes = [(r[0], r[1]) for r in rules.select(_labels(F.col("host")), F.length("path")).distinct().collect()]
    parsed = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    if not shapes:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    digest = F.sha2("expression", 256)
    listed = (
        rules.withColumn("expression", F.concat("host", "path"))
        .withColumns({"full": digest, "start": F.substring(digest, 1, PREFIX_DIGITS)})
        .select("start", "full", "action", F.col("expression").alias("rule"), F.length("host").alias("host_chars"))
    )
    asked = (
        parsed.select("host", "path").distinct()
        .select("host", "path", F.explode(_expressions(shapes)).alias("expression"))
        .withColumns({"asked": digest, "start": F.substring(digest, 1, PREFIX_DIGITS)})
    )
    first = F.struct(F.length("rule"), "host_chars", F.col("action") == "block", "rule", "action")
    decided = (
        asked.join(listed, "start").where(F.col("asked") == F.col("full"))
        .groupBy("host", "path").agg(F.max(first).alias("best"))
        .select("host", "path", "best.rule", "best.action")
    )
    return parsed.join(decided, ["host", "path"], "left").select(
        id_col, "host", "path", "rule", F.coalesce("action", F.lit(default)).alias("verdict")
    )
