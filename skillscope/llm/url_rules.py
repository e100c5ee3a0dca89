"""Allow and block rules for URLs as a sort-merge range join.

A rule names a host, which stands for all its subdomains too, and the start of a
path. With the host's labels reversed, rule and URL become keys such as
``com.example?/en/``, and the keys that a rule covers are the interval of strings
that start with it. The mark ``?``, which neither part can hold, ends the host. Such intervals nest or are disjoint. In sorted order the last
rule before a URL therefore carries the stack of all rules that may still be open there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """From after the first :// up to /, ?, # or the end, with A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From after the host up to ?, # or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Each rule key with all rules whose interval holds it, outermost first: (key, stack).

    Of rules with the same host and path, a blocking one counts.
    """
    keyed = rules.select(F.concat(F.array_join(reversed_labels(F.col("host")), "."), F.lit("?"), "path").alias("key"),
                         F.concat("host", "path").alias("rule"), "verdict").where("key is not null").groupBy("key").agg(
        F.max(F.struct("verdict", "rule")).alias("own"))
    keyed = keyed.select("key", F.struct(F.char_length("key").alias("length"), "key", "own.rule", "own.verdict").alias("own"))
    starts = keyed.select("key", F.explode(F.transform(F.sequence(F.lit(1), F.char_length("key")), lambda n: F.substr("key", F.lit(1), n))).alias("start"))
    outer = keyed.select(F.col("key").alias("start"), "own")
    return starts.join(outer, "start").groupBy("key").agg(F.sort_array(F.collect_list("own")).alias("stack"))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", shares: int | None = None) -> DataFrame:
    """Verdict on the url of every page: (page_id, host, path, rule, verdict).

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains of it
    if the URL's path starts with the rule's path; the longest fitting rule wins, of equally
    long ones that with the longer path. Without one, ``rule`` is null and the verdict is ``default``. A null url, or one without ``://``, has an
    empty host and path. Repeated pages stay.

    URLs are dealt by hash over ``shares`` sorted sweeps (the session's number of
    shuffle partitions), each with all rules, so a common host is no hot spot and no
    rule list has to fit in memory.
    """
    shares = shares or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.groupBy("page_id", "host", "path").agg(F.count("*").alias("copies"))
    labels = reversed_labels(F.col("host"))
    # A URL is looked up under its host and under every parent domain.
    points = urls.select("page_id", "host", "path", "copies", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit("?"), "path"))).alias("key"))
    points = points.withColumn("share", F.pmod(F.xxhash64("page_id", "key"), F.lit(shares)).cast("int")).withColumn("stack", F.lit(None))
    opened = rule_stacks(rules).select(F.lit(None).alias("page_id"), F.lit(None).alias("host"), F.lit(None).alias("path"), F.lit(None).alias("copies"),
                                       "key", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), "stack")
    sweep = Window.partitionBy("share").orderBy("key", F.col("copies").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = opened.unionByName(points).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep)).where("copies is not null")
    fitting = F.filter("stack", lambda r: F.startswith("key", r["key"]))
    best = swept.withColumn("best", F.element_at(F.when(F.size(fitting) > 0, fitting), -1)).groupBy("page_id", "host", "path").agg(
        F.first("copies").alias("copies"), F.max("best").alias("best"))
    return best.select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
                       F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).drop("copy")
