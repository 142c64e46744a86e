"""Allow and block rules for URLs, matched by hashes of host suffixes and path prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldscan.llm.tables import read_text_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Hexadecimal digits of the digest that the join runs on; full digests confirm.
PREFIX_DIGITS = 8

# Rules of the page filter: verdict, host (with its subdomains) and start of the path.
PAGE_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge the ``url`` of each row by the longest rule that fits it.

    ``rules`` has ``verdict``, ``host`` and ``path``.  A rule fits its host and all
    subdomains if the URL's path starts with the rule's.  Of equally long rules the one with
    the longer host wins, then a block.  The host runs from the first ``://`` to the next
    ``/``, ``?`` or ``#``, with A-Z lowered; the path from there to ``?`` or ``#``.  Both are
    empty in a null URL or one without ``://``.  Returns ``page_id``, ``url``, ``host``,
    ``path``, ``rule`` (null if none fits) and ``verdict``, a row per input row.
    """
    rules = rules.where("host is not null and path is not null").select(
        F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict", "host", "path"
    )
    # Only host suffixes and path prefixes of the sizes that rules have can match.
    sizes = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))).alias("labels"), F.collect_set(F.length("path")).alias("lengths")
    ).first()
    hashed = rules.withColumn("digest", F.sha2("rule", 256)).select(
        F.substring("digest", 1, PREFIX_DIGITS).alias("prefix"), "digest", "rule", "host_length", "verdict"
    )
    after = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    parsed = (
        pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", after.alias("after"))
        .withColumn("host", F.regexp_extract("after", "^[^/?#]*", 0))
        .withColumn("path", F.regexp_extract(F.expr("substring(after, length(host) + 1)"), "^[^?#]*", 0))
        .withColumn("host", F.translate("host", UPPER, LOWER))
        .drop("after")
    )
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.filter(F.lit(sizes.labels or [0]), lambda n: (n > 0) & (n <= F.size(labels))),
        lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."),
    )
    prefixes = F.transform(
        F.filter(F.lit(sizes.lengths or [0]), lambda n: n <= F.length("path")), lambda n: F.substring("path", F.lit(1), n)
    )
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.sha2(F.concat(s, p), 256))))
    matched = (
        parsed.withColumn("expression", F.explode_outer(expressions))
        .withColumn("prefix", F.substring("expression", 1, PREFIX_DIGITS))
        .join(hashed, "prefix", "left")
        .withColumn(
            "match",
            F.when(
                F.col("expression") == F.col("digest"),
                F.struct(F.length("rule").alias("length"), "host_length", (F.col("verdict") == "block").alias("blocks"), "rule", "verdict"),
            ),
        )
    )
    return (
        matched.groupBy("row")
        .agg(*(F.first(c).alias(c) for c in ("page_id", "url", "host", "path")), F.max("match").alias("match"))
        .select("page_id", "url", "host", "path", "match.rule", F.coalesce("match.verdict", F.lit(default)).alias("verdict"))
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the page filter for every page."""
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    return judge_urls(read_text_table(spark, data_dir, "pages"), rules).drop("url")
