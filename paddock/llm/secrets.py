"""Find secrets, and tell live credentials from examples that everybody copies.

Whether a string is a secret shows in who has it: a documentation key turns up
with many owners, a live credential with one or a few.  Every candidate of the
corpus is hashed, and the hashes are counted by distinct repositories and owners.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.batches import add_columns
from paddock.llm.personal_data import count_of, listed
from paddock.session import shared_root

#: In this order where two spans start at the same place.
KINDS = ["assign", "access", "hex", "service", "web_token", "private_key", "login", "random"]

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Formats that are proposed besides.
_PROPOSED = {
    "service": re.compile(r"(?:gh[pousr]_|xox[abprs]-|sk_live_|glpat-|AIza)[A-Za-z0-9_-]{16,}"),
    "web_token": re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    "private_key": re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"),
    "login": re.compile(r"://[^\s/:@]{1,64}:([^\s/:@]{4,64})@"),
    "random": re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{32,}={0,2}(?![A-Za-z0-9+/_=-])"),
}
#: What a text must hold for a proposed format to occur in it.
_MARKS = {"service": ("gh", "xox", "sk_live_", "glpat-", "AIza"), "web_token": ("eyJ",), "private_key": ("PRIVATE KEY",),
          "login": ("://",), "random": ("",)}


def entropy(value: str) -> float:
    """Bits per character."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def candidates(text: str | None) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, secret part)`` of every candidate, by start and then kind."""
    text = text or ""
    found = [("assign", *m.span(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]
    for kind, pattern in _PROPOSED.items():
        if any(mark in text for mark in _MARKS[kind]):
            for m in pattern.finditer(text):
                value = m[m.lastindex or 0]
                mixed = any(c.isdigit() for c in value) and any(c.isupper() for c in value) and any(c.islower() for c in value)
                if kind != "random" or mixed and entropy(value) >= 4:
                    found.append((kind, *m.span(), value))
    return sorted(found, key=lambda c: (c[1], KINDS.index(c[0]), c[2]))


_CANDIDATES = "array<struct<kind:string,start:int,end:int,hash:binary>>"
_FORMATTED = ("assign", "access", "hex")


def find_secrets(docs: DataFrame, repository: str, owner: str, text: str = "text", doc_id: str = "doc_id",
                 most_owners: int = 3) -> DataFrame:
    """``(doc_id, secrets)`` for every row of ``docs``.

    ``secrets`` has ``kind, start, end, owners, repositories, live`` of each span,
    by start and then kind; starts and ends count code points, ends exclusive.
    Every candidate is listed.  It is live unless more than ``most_owners`` owners
    hold it, in any number of their repositories; for this, all copies of one text
    count as one owner's, while ``owners`` and ``repositories`` count every holder.
    Only hashes of the secrets leave the tasks that read the texts.  A NULL owner or repository counts as one of its own.
    NULL and empty texts have an empty list.  Repeated rows return each.
    """
    shared_root(docs.sparkSession)
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                         F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
                         F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
                         F.xxhash64(text).alias("copy"))

    def row(value):
        return [{"kind": kind, "start": start, "end": end, "hash": hashlib.sha256(secret.encode()).digest()[:16]}
                for kind, start, end, secret in candidates(value)],

    scanned = add_columns(narrow, ["text"], f"found {_CANDIDATES}", lambda: row).drop("text") \
        .withColumn("row", F.monotonically_increasing_id()).checkpoint()
    spans = scanned.select("row", "repository", "owner", "copy", F.explode("found").alias("span")) \
        .select("row", "repository", "owner", "copy", "span.*")
    places = spans.groupBy("hash", "owner", "repository").agg(F.lit(1).alias("_")) \
        .groupBy("hash", "owner").agg(F.count("*").alias("repositories")) \
        .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    sources = spans.groupBy("hash", "copy").agg(F.min("owner").alias("owner")) \
        .groupBy("hash", "owner").agg(F.lit(1).alias("_")).groupBy("hash").agg(F.count("*").alias("sources"))
    live = F.col("sources") <= most_owners
    judged = spans.join(places.join(sources, "hash"), "hash").groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct(
            "start", F.array_position(F.lit(KINDS), F.col("kind")).alias("rank"), "end", "kind",
            "owners", "repositories", live.alias("live")))).alias("spans"))
    listed_spans = F.transform("spans", lambda s: F.struct(
        *(s[name].alias(name) for name in ("kind", "start", "end", "owners", "repositories", "live"))))
    return scanned.select("row", "doc_id").join(judged, "row", "left").select(
        "doc_id", F.coalesce(listed_spans, F.array().cast(
            "array<struct<kind:string,start:int,end:int,owners:bigint,repositories:bigint,live:boolean>>")).alias("secrets"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document; a source stands for an owner, with a repository per language."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("repository", F.concat_ws("/", "source", "lang"))
    found = find_secrets(docs, "repository", "source") \
        .withColumn("formatted", F.filter("secrets", lambda s: s["kind"].isin(*_FORMATTED)))
    counts = [count_of("formatted", kind) for kind in _FORMATTED]
    return found.select(
        "doc_id", *counts, F.sha2(listed("formatted"), 256).alias("base_sha256"), listed("secrets").alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("bigint").alias("n_live"))
