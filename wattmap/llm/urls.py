"""Allow and block lists for URLs, applied with a sort-merge range join.

A host's labels in reverse order (``com.example.www.``) form a key under which
a rule's host and all its subdomains are one interval. Hosts and rules are
sorted together and swept once: every rule carries the stack of rules whose
intervals enclose it, so the last rule before a host names all candidates.
Only distinct hosts are sorted; the pages then look up their host's rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmap.llm.expressions import let

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def _key(host: Column) -> Column:
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def _stacks(rules: DataFrame) -> DataFrame:
    """``(key, stack)`` per rule host: its own rules and those of every host that encloses it."""
    own = (
        rules.select(
            _key(F.lower("host")).alias("key"), F.col("path"), F.col("verdict"),
            F.concat(F.lower("host"), "path").alias("rule"),
        )
        .groupBy("key", "path", "rule").agg(F.max("verdict").alias("verdict"))
        .groupBy("key")
        .agg(F.collect_list(F.struct(
            F.length("key").alias("host_length"), F.length("path").alias("path_length"), "key", "path", "rule", "verdict"
        )).alias("own"))
    )
    labels = F.split(F.col("key"), r"\.")
    outer = let(labels, lambda x: F.transform(
        F.sequence(F.lit(0), F.size(x) - 1),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(x, 1, n), "."), F.lit("."))),
    ))
    enclosing = own.select("key", F.explode(F.array_distinct(outer)).alias("outer"))
    found = own.select(F.col("key").alias("outer"), "own")
    return enclosing.join(found, "outer").groupBy("key").agg(F.flatten(F.collect_list("own")).alias("stack"))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, rules)`` for the distinct ``hosts(host)`` that lie inside a rule's interval."""
    events = (
        hosts.select("host", _key(F.col("host")).alias("key"), F.lit(None).alias("stack"))
        .unionByName(_stacks(rules).withColumn("host", F.lit(None).cast("string")))
        .repartitionByRange("key")
        .withColumn("range", F.spark_partition_id())
        .checkpoint()
    )
    in_order = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: the stack that is open where the range begins.
    opened = (
        events.groupBy("range").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("last"))
        .select("range", F.last("last", ignorenulls=True).over(in_order).alias("opened"))
    )
    so_far = Window.partitionBy("range").orderBy("key", F.col("host").isNotNull())
    swept = events.withColumn("stack", F.last("stack", ignorenulls=True).over(so_far)).where("host is not null")
    active = F.filter(F.coalesce("stack", "opened"), lambda r: F.startswith(F.col("key"), r["key"]))
    return swept.join(opened, "range").select("host", active.alias("rules")).where(F.size("rules") > 0)


def judge(pages: DataFrame, rules: DataFrame, url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict (which replace columns of these names).

    ``rules(host, path, verdict)``: a rule fits its host and all subdomains if
    the URL's path starts with the rule's path. The longest host wins, then the
    longest path; of two verdicts for one rule the greater by name (block). A
    URL that no rule fits gets the verdict ``otherwise`` and a null rule, as do
    null and malformed URLs, whose host and path are empty.
    """
    rest = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(
        F.struct(*rest).alias("page"), host_of(F.col(url_column)).alias("host"), path_of(F.col(url_column)).alias("path")
    )
    found = rules_by_host(split.select("host").distinct(), rules).checkpoint()
    best = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])))
    return split.join(found, "host", "left").select("page", "host", "path", best.alias("best")).select(
        "page.*", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )
