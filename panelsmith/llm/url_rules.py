"""Judge URLs by host and path rules with a sort-merge range join.

Hosts are compared by their labels in reverse order, so a rule's host and all of
its subdomains are the keys that start with one prefix, and these are an interval
of the sorted keys. Intervals of prefixes lie inside each other or apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .numbering import in_sorted_chunks, with_total_before

_START, _POINT, _END = 0, 1, 2


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path of a URL, both
    without query and fragment; empty for a NULL or a text without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.substring_index(F.substring_index(rest, "#", 1), "?", 1)
    host = F.substring_index(rest, "/", 1)
    return _lower(host), F.substring(rest, F.length(host) + 1, F.length(rest))


def host_key(host: Column) -> Column:
    """``www.example.org`` as ``org.example.www.``, so that a host's key starts
    with the keys of the domains it belongs to, and with no others."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def with_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Each row of ``points`` (key and others) as ``point`` with each row of
    ``prefixes`` (prefix and others) that its key starts with as ``found``.

    Points and the two ends of every prefix's interval are sorted together. A
    sweep keeps a stack of the intervals that are open: one that opens while n
    others are open lies on level n + 1, so a point inside n intervals is in the
    last one opened on each of the levels 1 to n. The sweep runs in ranges of
    keys; counts and the last interval of each level are handed on between them.
    """
    low = F.col("prefix").cast("binary")
    none, nothing = F.lit(None).cast(points.schema), F.lit(None).cast(prefixes.schema)
    # No text holds a byte of 255, so it follows everything that starts with the prefix.
    high = F.concat(low, F.lit(b"\xff"))
    events = points.select(
        F.col("key").cast("binary").alias("at"), F.lit(_POINT).alias("kind"), F.xxhash64("*").alias("tie"),
        F.struct("*").alias("point"), nothing.alias("found"),
    )
    for at, kind in ((low, _START), (high, _END)):
        side = prefixes.select(at.alias("at"), F.lit(kind).alias("kind"), F.xxhash64("*").alias("tie"), none.alias("point"), F.struct("*").alias("found"))
        events = events.union(side)
    order = ["at", "kind", "tie"]
    step = F.when(F.col("kind") == _START, 1).when(F.col("kind") == _END, -1).otherwise(0)
    swept = with_total_before(in_sorted_chunks(events, *order), "open", "_chunk", order, size=step)
    swept = swept.where((F.col("kind") == _START) | ((F.col("kind") == _POINT) & (F.col("open") > 0)))
    one = F.lit(1).cast("long")
    swept = swept.withColumn("level", F.explode(F.when(F.col("kind") == _START, F.array(F.col("open") + 1)).otherwise(F.sequence(one, F.greatest("open", one)))))

    opened = F.when(F.col("kind") == _START, F.col("found"))
    before = Window.partitionBy("level").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("level", "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    last = swept.groupBy("level", "_chunk").agg(F.max_by(opened, F.when(F.col("kind") == _START, F.struct("at", "tie"))).alias("last"))
    handed_on = last.select("level", "_chunk", F.last("last", ignorenulls=True).over(before).alias("earlier"))
    here = swept.withColumn("here", F.last(opened, ignorenulls=True).over(inside)).where(F.col("kind") == _POINT)
    return here.join(handed_on, ["level", "_chunk"]).select("point", F.coalesce("here", "earlier").alias("found"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``pages`` (url and others) with ``host``, ``path``, the ``rule`` that
    decides and its ``verdict``.

    ``rules`` has ``rule``, a host and the start of a path such as
    ``example.org/es/``, and ``verdict``. A rule fits its host and all
    subdomains if the path starts with the rule's. The longest one decides (of
    equally long ones that with the longer host; of equal ones the verdict that
    comes last in the alphabet). Without a fitting rule, ``rule`` is NULL and
    the verdict ``otherwise``; so it is for URLs that are NULL or have no host.

    Each distinct host and path is judged once, so repeated URLs cost nothing
    but the last join. All rows stay; columns of ``pages`` named like the new
    ones are replaced. Select only the columns to carry.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    distinct = rows.select("host", "path").distinct()
    rule_host = _lower(F.substring_index("rule", "/", 1))
    rules = rules.where("rule is not null").select(
        F.concat(host_key(rule_host), F.lit("/"), F.substring(F.col("rule"), F.length(rule_host) + 1, F.length("rule"))).alias("prefix"),
        "rule", "verdict", F.length("rule").alias("size"), F.length(rule_host).alias("host_size"), host_key(rule_host).alias("host_key"),
    )
    under = with_prefixes(distinct.select(host_key(F.col("host")).alias("key"), "*"), rules.select(F.col("host_key").alias("prefix")).distinct())
    keys = under.select(F.concat("found.prefix", F.lit("/"), "point.path").alias("key"), "point.host", "point.path")
    fitting = with_prefixes(keys, rules.drop("host_key"))
    longest = F.max(F.struct("found.size", "found.host_size", "found.verdict", "found.rule")).alias("best")
    judged = fitting.groupBy("point.host", "point.path").agg(longest)
    carried = [F.col("row")[name].alias(name) for name in pages.columns if name not in ("host", "path", "rule", "verdict")]
    return rows.join(judged, ["host", "path"], "left").select(
        *carried, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
