"""Allow or block URLs by host and path rules, as a sort-merge range join.

Hosts are compared by their labels from the right (`www.example.com` becomes
`com.example.www.`).  A rule for a host and its subdomains then covers one
interval of the sorted keys, and the intervals of all rules are nested or
disjoint.  Rule events (where an interval starts or ends) and URLs are sorted
together; the stack of rules active after the last event holds every rule that
fits the URL's host, and the longest one whose path fits decides.

URLs are dealt out evenly, whatever their hosts, and every slice sweeps all
events, so one host with most of the URLs costs no more than any other.  The
events are twice as many as rule hosts; rules are a curated list, not a log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(labels: Column) -> Column:
    """Labels from the right, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("."))


def rule_events(rules: DataFrame) -> DataFrame:
    """`key, active`: after each key, the rules whose intervals are open, longest first."""
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rules = rules.where("host <> '' and verdict is not null").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    hosts = rules.select("host", host_key(labels).alias("key"), above.alias("open")).distinct()
    starts = hosts.select("key", "open")
    ends = hosts.select(F.regexp_replace("key", r"\.$", "/").alias("key"), F.array_remove("open", F.col("host")).alias("open"))
    rule = F.struct(
        (-F.length("host") - F.length("path")).alias("order"),
        (-F.length("host")).alias("host_order"),
        F.when(F.col("verdict") == "block", 0).otherwise(1).alias("kind"),
        F.concat("host", "path").alias("rule"),
        "path",
        "verdict",
    )
    events = starts.union(ends)
    opened = events.select("key", F.explode("open").alias("host")).join(rules, "host").groupBy("key").agg(F.sort_array(F.collect_list(rule)).alias("active"))
    return events.select("key").join(opened, "key", "left").select("key", F.coalesce("active", F.array().cast(opened.schema["active"].dataType)).alias("active"))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to rows that have a `url`.

    rules: `host, path, verdict`.  A rule fits its host and all subdomains if
    the URL's path starts with the rule's; the longest (host and path together,
    then host) wins, and `block` wins between equals.  Where none fits, `rule`
    is null and `default` holds.  A url that is null or has no `://` has an
    empty host and path.  Columns of those four names are replaced.
    """
    spark = urls.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own = [c for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    events = rule_events(rules).select(F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "key", "active")
    host = url_host(F.col("url"))
    row = F.struct(*own, host.alias("host"), url_path(F.col("url")).alias("path")).alias("row")
    asked = urls.select(*own).select(
        F.pmod(F.monotonically_increasing_id(), F.lit(slices)).cast("int").alias("slice"), host_key(F.split(host, r"\.")).alias("key"), row
    )
    sweep = Window.partitionBy("slice").orderBy("key", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = events.unionByName(asked, allowMissingColumns=True).withColumn("active", F.last("active", ignorenulls=True).over(sweep)).where("row is not null")
    best = F.get(F.filter("active", lambda r: F.startswith(F.col("row.path"), r["path"])), F.lit(0))
    judged = swept.select("row.*", best.alias("_best"))
    return judged.select(*own, "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
