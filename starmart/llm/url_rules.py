"""Allow and block rules for URLs, applied by a sorted sweep over nested intervals.

A rule covers a host with all its subdomains and the paths that start with its
path.  With the host's labels reversed, what a rule covers under one host is an
interval of sorted keys: all that start with `com.example/en/`.  Each URL is
looked up once under its own host and once under each parent domain.  Intervals
of prefixes nest, so a sweep over the sorted keys needs only a stack of the
rules that are open, of which the last is the longest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Host, path and verdict of each rule.
SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Verdict where no rule fits.
NO_RULE = "allow"
#: Sorts after every character of a URL.
LAST = "\U0010FFFF"


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...] = SITE_RULES) -> DataFrame:
    """Rules as a DataFrame (host, path, verdict)."""
    columns = ("host", "path", "verdict")
    return spark.range(1).select(F.inline(F.array(*(
        F.struct(*(F.lit(x).alias(name) for name, x in zip(columns, rule))) for rule in rules))))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring({0}, instr({0}, '://') + 3)".format("url")))
    rest = F.split(F.coalesce(rest, F.lit("")), "[?#]", 2)[0]
    host = F.substring_index(rest, "/", 1)
    return lower_ascii(host), F.substring(rest, F.length(host) + 1, F.length(rest))


def reversed_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, "\\.")), ".")


def open_rules(rules: DataFrame) -> DataFrame:
    """Where the stack of open rules changes: (key, turn, stack), the stack in order of length.

    A rule's interval starts at its own key and ends before the key with LAST
    behind it; both rows carry the stack that holds from there on.
    """
    keyed = rules.select(F.concat(reversed_host(lower_ascii(F.col("host"))), "path").alias("key"),
                         F.concat(lower_ascii(F.col("host")), "path").alias("rule"), "verdict")
    keyed = keyed.where("key is not null").groupBy("key", "rule").agg(F.max("verdict").alias("verdict"))
    prefixes = keyed.select("key", F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n"))
    outer = prefixes.select("key", F.expr("substring(key, 1, n)").alias("outer")).join(
        keyed.select(F.col("key").alias("outer"), "rule", "verdict"), "outer")
    stacks = outer.groupBy("key").agg(F.sort_array(F.collect_list(F.struct(
        F.length("outer").alias("size"), "rule", "verdict"))).alias("stack"))
    return stacks.select("key", F.lit(1).alias("turn"), "stack").union(stacks.select(
        F.concat("key", F.lit(LAST)), F.lit(0), F.slice("stack", 1, F.size("stack") - 1)))


def judge_urls(pages: DataFrame, rules: DataFrame, sweeps: int = 256) -> DataFrame:
    """Verdict on each url of `pages` (page_id, url): (page_id, host, path, rule, verdict).

    `rules` has columns host, path and verdict; the longest rule that fits
    wins, and of equal rules with different verdicts the block.  rule is null
    where none fits and the verdict then NO_RULE; so for null, empty and
    malformed URLs.  Rules with a null host or path fit nothing.  Repeated
    pages are repeated; other columns are ignored.  `sweeps` is the number of
    sweeps that run side by side; each holds all rules and a share of the URLs,
    so use more than the cluster has cores.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    # Each distinct host and path is judged once, however many pages share it.
    urls = pages.where("host <> ''").select("host", "path").distinct()
    labels = F.split("host", "\\.")
    parents = urls.select("host", "path", F.explode(F.sequence(F.lit(1), F.size(labels))).alias("n"), labels.alias("labels"))
    keys = parents.select(
        F.pmod(F.xxhash64("host", "path"), F.lit(sweeps)).alias("sweep"),
        F.concat(F.array_join(F.slice(F.reverse("labels"), 1, F.col("n")), "."), "path").alias("key"),
        F.lit(2).alias("turn"), F.lit(None).cast(open_rules(rules).schema["stack"].dataType).alias("stack"), "host", "path")
    turns = open_rules(rules).select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sweeps - 1).cast("long"))).alias("sweep"),
                                     "key", "turn", "stack", F.lit(None).cast("string").alias("host"),
                                     F.lit(None).cast("string").alias("path"))
    sweep = Window.partitionBy("sweep").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, 0)
    swept = keys.union(turns).withColumn("open", F.last("stack", ignorenulls=True).over(sweep)).where("turn = 2")
    longest = F.try_element_at("open", F.lit(-1))
    judged = swept.select("host", "path", longest.alias("last")).where("last is not null").groupBy("host", "path").agg(
        F.max(F.struct(F.length("last.rule").alias("size"), "last.rule", "last.verdict")).alias("last"))
    return pages.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("last.rule").alias("rule"),
        F.coalesce("last.verdict", F.lit(NO_RULE)).alias("verdict"))
