"""Allow and block rules on URL prefixes, matched with one sorted sweep.

A rule names a host and a path prefix, and holds for that host and every
subdomain. With the host's labels reversed, a rule becomes the interval of all
keys that start with it, and intervals of prefixes are either nested or apart.
Sorting URL keys together with the intervals' starts and ends therefore visits
the rules as a stack: the number of open intervals is the stack's height, and
the rule on top is the last one that was opened at that height.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.llm.tables import read

#: (host, path prefix, verdict)
RULES: tuple[tuple[str, str, str], ...] = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Range boundaries kept on the driver; the only use of the sample they come from is balance.
BOUNDARIES = 256
SAMPLE_KEYS = 20_000


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    # A slash, which no host holds, ends the host: no prefix can end inside a label.
    return F.concat(F.array_join(labels, "."), F.lit("/"), path).cast("binary")


def _slot(key: Column, cuts: list[bytes], below: bool = False) -> Column:
    """How many of the sorted ``cuts`` are at most ``key`` (or below it), by bisection."""
    if not cuts:
        return F.lit(0)
    bounds = F.array(*map(F.lit, cuts))
    steps = [1 << b for b in reversed(range(len(cuts).bit_length()))]

    def take(at: Column, step: Column) -> Column:
        bound = F.get(bounds, at + step - 1)
        return F.when((at + step <= len(cuts)) & (bound < key if below else bound <= key), at + step).otherwise(at)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), take)


def _boundaries(keys: DataFrame) -> list[bytes]:
    """Quantiles of at most SAMPLE_KEYS keys chosen by hash."""
    sample = [bytes(r[0]) for r in keys.orderBy(F.xxhash64("key")).limit(SAMPLE_KEYS).collect()]
    sample.sort()
    return [sample[i * len(sample) // BOUNDARIES] for i in range(1, BOUNDARIES)] if sample else []


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each distinct (host, path) of ``urls`` that has one.

    ``rules`` has host, path and verdict. Of repeated rules one that blocks
    holds; of equally long ones that with the longer host, then one that blocks.
    Rules with a NULL host or path never fit.
    """
    spark = urls.sparkSession
    rules = (rules.where("host is not null and path is not null").groupBy("host", "path")
             .agg(F.max("verdict").alias("verdict"))
             .withColumn("rule", F.concat("host", "path"))
             .withColumn("lo", _key(F.reverse(F.split("host", r"\.")), F.col("path")))
             .withColumn("hi", F.concat("lo", F.unhex(F.lit("FF")))))
    hosts = urls.where("host != ''").select("host", "path").distinct()
    labels = hosts.withColumn("labels", F.reverse(F.split("host", r"\.")))
    # One key for the host itself and one for each domain above it.
    keyed = labels.select("host", "path", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("labels")), lambda n: _key(F.slice("labels", 1, n), F.col("path")))).alias("key"))
    cuts = _boundaries(keyed.select("key"))
    # A rule takes part in every range of keys that its interval meets. A key so common
    # that it is several boundaries has as many ranges, and its rows are dealt over them.
    first, last = _slot(F.col("key"), cuts, below=True), _slot(F.col("key"), cuts)
    dealt = first + F.pmod(F.hash("host"), last - first + 1)
    spread = rules.withColumn("slot", F.explode(F.sequence(_slot(F.col("lo"), cuts, below=True),
                                                           _slot(F.col("hi"), cuts))))
    kinds = [("lo", 0, 1), ("hi", 2, -1)]
    events = [spread.select("slot", F.col(at).alias("key"), F.lit(order).alias("kind"), F.lit(step).alias("step"),
                            F.struct(F.length("rule").alias("size"), F.length("host").alias("host_size"),
                                     "verdict", "rule").alias("opened"),
                            F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("path"))
              for at, order, step in kinds]
    visits = keyed.select(dealt.alias("slot"), "key", F.lit(1).alias("kind"), F.lit(0).alias("step"),
                          F.lit(None).cast(events[0].schema["opened"].dataType).alias("opened"), "host", "path")
    sweep = Window.partitionBy("slot").orderBy("key", "kind")
    height = F.sum("step").over(sweep.rowsBetween(Window.unboundedPreceding, 0))
    at_height = Window.partitionBy("slot", "height").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    top = F.last(F.when(F.col("kind") == 0, F.col("opened")), ignorenulls=True).over(at_height)
    found = (events[0].unionByName(events[1]).unionByName(visits)
             .withColumn("height", height).withColumn("top", top)
             .where("kind = 1 and height > 0"))
    return (found.groupBy("host", "path").agg(F.max("top").alias("top"))
            .select("host", "path", F.col("top.rule").alias("rule"), F.col("top.verdict").alias("verdict")))


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to each row of ``pages``, judged by its ``url``.

    Columns of those names are replaced; all other columns and all rows stay,
    repeated ones too. A URL that is NULL or has no ``://`` has an empty host
    and path, no rule, and the ``default`` verdict, as has one that no rule fits.
    """
    judged = pages.withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
    judged = judged.drop("rule", "verdict")
    found = match_rules(judged.select("host", "path"), rules)
    return (judged.join(found, ["host", "path"], "left")
            .withColumn("verdict", F.coalesce("verdict", F.lit(default))))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict of every page under RULES."""
    pages = read(spark, source_dir, "pages").select("page_id", "url")
    return filter_urls(pages, rule_table(spark, RULES)).select("page_id", "host", "path", "rule", "verdict")
