"""Judge urls by allow and block rules on hosts and path prefixes.

A host is written from its last label to its first (``org.example.``), so a
rule for a host and its subdomains covers one interval of the sorted hosts, and
a rule for a path prefix covers one interval below it.  Intervals of prefixes
nest or are disjoint.  One sorted sweep over rules and urls therefore needs only
the rule that started last and the rules enclosing it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.llm.storage import placed_in_order

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or a text without ``://``."""
    start = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, UPPER.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _with_enclosing(prefixes: DataFrame) -> DataFrame:
    """Distinct ``key`` with ``open``: itself and every other key that is a prefix of it, shortest first."""
    keys = prefixes.select("key").distinct()
    starts = keys.select("key", F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n"))
    starts = starts.select("key", F.col("key").substr(F.lit(1), F.col("n")).alias("start"))
    return (starts.join(keys.select(F.col("key").alias("start")), "start")
            .groupBy("key").agg(F.array_sort(F.collect_set("start")).alias("open")))


def sweep(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``open`` to ``points``: the keys of ``prefixes`` that are prefixes of the point's ``key``, shortest first.

    Points and prefixes are sorted together over the cluster.  Each part starts
    with the prefix that started last before it.
    """
    names = [c for c in points.columns if c != "key"]
    starts = _with_enclosing(prefixes).select("key", F.lit(0).alias("kind"), "open", F.lit(None).alias("row"))
    row = F.struct(*names)
    events = starts.withColumn("row", F.lit(None).cast(points.select(row).schema[0].dataType)).unionByName(
        points.select("key", F.lit(1).alias("kind"), F.lit(None).cast("array<string>").alias("open"), row.alias("row")))
    placed = placed_in_order(events, "key", "kind", "row")
    latest = placed.groupBy("part").agg(F.max(F.when(F.col("kind") == 0, F.struct("key", "open"))).alias("last"))
    # One row per part: the prefix in force where the part begins.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = latest.select("part", F.last("last", ignorenulls=True).over(earlier)["open"].alias("carried"))
    order = Window.partitionBy("part").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    started = placed.withColumn("open", F.last("open", ignorenulls=True).over(order)).where("kind = 1")
    joined = started.join(F.broadcast(begins), "part").select(
        "key", "row.*", F.coalesce("open", "carried", F.array().cast("array<string>")).alias("open"))
    return joined.withColumn("open", F.filter("open", lambda p: F.col("key").startswith(p)))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with a column ``judged``: host, path, rule and verdict.

    ``rules`` has ``rule`` (host followed by a path, such as ``example.org/es/``) and ``verdict``.  A rule fits
    its host and all subdomains if the path starts with the rule's.  The longest rule wins; of equally long ones,
    the last in alphabetical order.  Urls without a rule get ``default`` and a null rule; so do null urls and texts without ``://``, whose host and path are empty.
    A rule given twice counts with its smallest verdict.  Repeated rows and all other columns are kept; a column
    named ``judged`` is replaced.
    """
    host, path = host_and_path(F.col(f"`{url}`"))
    pages = pages.withColumn("judged", F.struct(host.alias("host"), path.alias("path")))
    split = F.instr("rule", "/")
    rules = rules.groupBy("rule").agg(F.min("verdict").alias("verdict")).select(
        "rule", "verdict", host_key(F.col("rule").substr(F.lit(1), split - 1)).alias("host_key"),
        F.col("rule").substr(split, F.length("rule")).alias("rule_path"))
    rules = rules.withColumn("key", F.concat("host_key", "rule_path"))

    urls = pages.select("judged.host", "judged.path").distinct()
    hosts = urls.select("host").distinct().select(host_key(F.col("host")).alias("key"), "host")
    ruled = (sweep(hosts, rules.select(F.col("host_key").alias("key")))
             .select("host", F.explode("open").alias("host_key")))
    points = urls.join(ruled, "host").select(F.concat("host_key", "path").alias("key"), "host", "path", "host_key")
    found = (sweep(points, rules).select("host", "path", F.element_at("open", F.when(F.size("open") > 0, -1)).alias("key"))
             .join(rules.select("key", "rule", "verdict"), "key")
             .groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best")))
    joined = pages.alias("p").join(
        found.alias("f"), (F.col("p.judged.host") == F.col("f.host")) & (F.col("p.judged.path") == F.col("f.path")), "left")
    judged = F.struct("p.judged.host", "p.judged.path", F.col("f.best.rule").alias("rule"),
                      F.coalesce("f.best.verdict", F.lit(default)).alias("verdict"))
    return joined.select(*[F.col(f"p.`{c}`") for c in pages.columns if c != "judged"], judged.alias("judged"))
