"""Filter URLs by rules and by an empirical-Bayes reputation of their hosts.

The share of good pages of a host is estimated from its labelled pages.  Few
labels say little, so each host is shrunk towards its registered domain, each
domain towards its suffix and each suffix towards all pages, by beta-binomial
priors whose strength comes from how much the members of a level differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import shared_root

#: (host, path prefix, verdict): a rule fits its host and all subdomains; the longest that fits wins.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise("")
    host = F.regexp_extract(after, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(after, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(rules: list[tuple[str, str, str]]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits ``host`` and ``path``, or NULL."""
    ordered = sorted(rules, key=lambda rule: (len(rule[0] + rule[1]), rule), reverse=True)
    return F.coalesce(*(F.when(
        ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(path)),
        F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))) for host, path, verdict in ordered))


#: Labels that belong to the suffix when a country code follows, as in co.uk.
SECOND_LEVEL = """ac asso co com edu gob go gouv gov govt gv info ltd me mil ne net nhs nic nom or org plc police sch school web""".split()


def with_domains(hosts: DataFrame) -> DataFrame:
    """Adds ``suffix`` (the last label, or two as in co.uk) and ``domain`` (one label more) of ``host``.

    User, port and a final dot are no part of them.  An IP address is its own domain and suffix.
    """
    name = F.regexp_replace("host", r"^.*@|:[0-9]*$", "")
    address = name.rlike(r"^([0-9]+(\.[0-9]+){3}|\[.*)\.?$")
    name = F.regexp_replace(name, r"\.+$", "")
    labels = F.when(address, F.array(name)).otherwise(F.split(name, r"\."))
    two = (F.length(F.element_at(labels, -1)) == 2) & F.get(labels, F.size(labels) - 2).isin(*SECOND_LEVEL)
    taken = F.least(F.size(labels), F.when(two, 2).otherwise(1))

    def last(n: Column) -> Column:
        return F.array_join(F.slice(labels, F.size(labels) - n + 1, n), ".")

    return hosts.withColumn("suffix", last(taken)).withColumn("domain", last(F.least(F.size(labels), taken + 1)))


def _prior_strength(level: DataFrame) -> float:
    """How many pages a prior counts for, fitted by moments over ``level(n, good, prior)``.

    The more the members differ from their priors beyond chance, the fewer.
    """
    n, expected = F.col("n"), F.col("prior") * (1 - F.col("prior"))
    seen = level.agg(F.sum(F.pow(F.col("good") - n * F.col("prior"), 2) - n * expected).alias("excess"),
                     F.sum(n * (n - 1) * expected).alias("pairs")).first()
    alike = seen.excess / seen.pairs if seen.pairs else 0.0
    return 1 / min(0.5, max(0.001, alike)) - 1


def host_reputation(pages: DataFrame) -> DataFrame:
    """``(host, n, good, rate, lower, upper)`` for every host of ``pages(host, good)``.

    ``good`` is 1, 0 or NULL (not labelled).  ``rate`` is the posterior mean of
    the host's share of good pages; the bounds lie 1.96 posterior deviations
    from it.  A host without labels has the rate of its domain and wide bounds.
    """
    shared_root(pages.sparkSession)
    hosts = with_domains(pages.groupBy("host").agg(
        F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))).checkpoint()
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    everywhere = ((total.good or 0) + 1) / ((total.n or 0) + 2)
    level, strength = None, 0.0
    for keys in (["suffix"], ["suffix", "domain"], ["suffix", "domain", "host"]):
        counts = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        level = counts.withColumn("prior", F.lit(everywhere)) if level is None else \
            counts.join(level.select(*keys[:-1], F.col("rate").alias("prior")), keys[:-1])
        strength = _prior_strength(level)
        level = level.withColumn("rate", (F.col("good") + strength * F.col("prior")) / (F.col("n") + strength))
    deviation = 1.96 * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + strength + 1))
    return level.select("host", "n", "good", "rate", F.greatest(F.lit(0.0), F.col("rate") - deviation).alias("lower"),
                        F.least(F.lit(1.0), F.col("rate") + deviation).alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]] = RULES,
               floor: float = 0.5) -> DataFrame:
    """``(page_id, host, path, rule, verdict, rate, upper)`` for every row of ``pages(page_id, url)``.

    ``outcomes(page_id, good)`` labels some pages.  Where no rule fits, a page is
    blocked if even the upper bound of its host's share of good pages is below
    ``floor``.  URLs that are NULL or lack ``://`` share the empty host.  Repeated
    rows return each; of several outcomes of a page the worst counts.
    """
    host, path = url_parts("url")
    urls = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    worst = outcomes.where(F.col("good").isNotNull()).groupBy("page_id").agg(F.min("good").alias("good"))
    known = host_reputation(urls.select("page_id", "host").join(worst, "page_id", "left"))
    verdict = F.when(F.col("upper") < floor, "block").otherwise("allow")
    return urls.join(known, "host").withColumn("fit", matching_rule(rules)).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", verdict).alias("verdict"), "rate", "upper")


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every page's URL; the quality label of a page's id is its outcome."""
    outcomes = spark.read.parquet(f"{sf_dir}/labels.parquet").select(
        F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), outcomes)
