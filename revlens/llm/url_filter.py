"""Allow and block rules for urls, matched by a sort-merge range join.

A rule names a host, which stands for its subdomains too, and the start of a path.  With the host's
labels reversed, the rule becomes a prefix, and so an interval of the sorted keys.  Rules and urls
are sorted together; one sweep over each range of keys keeps the rules whose intervals are open on a
stack, nested one in the other, and the top of the stack is the longest rule that fits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.corpus import read_table, stored
from revlens.session import checkpoint_root

#: Verdict, host and path of each rule.
RULES = (
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
)
#: For urls that no rule fits.
DEFAULT_VERDICT = "allow"
#: Ends the host in a key; sorts before everything that a host or path holds.
_END = "\0"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in lower case."""
    host = F.regexp_extract(_after_scheme(url), r"\A[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    scheme = F.locate("://", url)
    return F.when(scheme > 0, F.substring(url, scheme + 3, F.length(url))).otherwise("")


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``verdict, host, path`` rows from tuples."""
    return spark.createDataFrame(list(rules), "verdict string, host string, path string")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``id, rule, rule_verdict``: the longest rule that fits, for each url that one fits.

    ``urls`` has ``id, host, path``; ``rules`` has ``verdict, host, path``.  Of rules with the same host
    and path, a block wins.
    """
    known = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(
        F.concat(F.array_join(_labels(F.col("host")), "."), F.lit(_END), F.col("path")).alias("key"),
        F.concat("host", "path").alias("rule"), "verdict", F.size(_labels(F.col("host"))).alias("depth"))
    # A url is looked up under its host and the parent domains, at the depths that rules have.
    limits = known.agg(F.collect_set("depth"), F.max(F.length("key"))).first()
    depths, longest = sorted(limits[0]), limits[1] or 0
    labels = _labels(F.col("host"))
    looked_up = F.filter(F.array(*[F.lit(d) for d in depths]).cast("array<int>"), lambda d: d <= F.size(labels))
    keys = urls.where(F.col("host") != "").select("id", "path", labels.alias("labels"), F.explode(looked_up).alias("depth")) \
        .select(F.concat(F.array_join(F.slice("labels", F.lit(1), F.col("depth")), "."), F.lit(_END), "path").alias("key"), "id")
    events = known.select("key", F.lit(-1).cast("long").alias("id"), "rule", "verdict").unionByName(
        keys.select("key", "id", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict")))
    checkpoint_root(urls.sparkSession)
    ranges = events.repartitionByRange("key", "id").sortWithinPartitions("key", "id") \
        .withColumn("range", F.spark_partition_id()).checkpoint()

    # Rules that are open where a range begins: those among the prefixes of its first key.
    firsts = ranges.groupBy("range").agg(F.min("key").alias("first"))
    prefixes = firsts.select(F.col("range").alias("into"), F.explode(F.transform(
        F.sequence(F.lit(1), F.least(F.length("first"), F.lit(max(longest, 1)))), lambda n: F.substring("first", F.lit(1), n))).alias("key"))
    carried = defaultdict(list)
    opened = ranges.where(F.col("rule").isNotNull()).join(prefixes, "key").where(F.col("range") < F.col("into"))
    for row in opened.select("into", "key", "rule", "verdict").collect():  # a few for each range
        carried[row["into"]].append((row["key"], row["rule"], row["verdict"]))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[tuple[str, str, str]] | None = None
        for batch in batches:
            found = []
            columns = [batch.column(i).to_pylist() for i in range(5)]
            for key, url, rule, verdict, range_ in zip(*columns):
                if stack is None:
                    stack = sorted(carried.get(range_, ()))
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if rule is not None:
                    stack.append((key, rule, verdict))
                elif stack:
                    found.append((url, stack[-1][1], stack[-1][2]))
            ids, names, verdicts = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(names, pa.string()), pa.array(verdicts, pa.string())],
                ["id", "rule", "rule_verdict"])

    fits = ranges.mapInArrow(sweep, "id long, rule string, rule_verdict string")
    longest_rule = F.max(F.struct(F.length("rule").alias("length"), "rule", "rule_verdict")).alias("best")
    return fits.groupBy("id").agg(longest_rule).select("id", "best.rule", "best.rule_verdict")


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    The longest fitting rule decides; without one, ``rule`` is null and the verdict
    :data:`DEFAULT_VERDICT`.  A url that is null or has no ``://`` has an empty host and path.
    Repeated rows are judged each; an empty table gives no rows; other columns are ignored.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    urls = stored(pages.select(F.monotonically_increasing_id().alias("id"), "page_id",
                               url_host(url).alias("host"), url_path(url).alias("path")), "url-parts")
    return urls.join(match_rules(urls, rules), "id", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))


def judge_urls_job(spark: SparkSession, source: str) -> DataFrame:
    """The verdict of :data:`RULES` on every page's url."""
    return judge_urls(read_table(spark, source, "pages"), rule_table(spark, RULES))
