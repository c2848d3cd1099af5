"""Near duplicates by SimHash: fingerprints that differ in few bits, found by deletion variants.

A 64-bit fingerprint is cut into so few segments that two fingerprints within
the allowed distance have one segment that differs by one bit at most.  Every
segment is indexed once per bit with that bit left out; two such segments then
share a key, so an equality join finds every pair, which is verified on the
whole fingerprints.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.batches import add_columns
from paddock.llm.components import components
from paddock.session import shared_root

#: Shingles whose bits are counted at once.
_BLOCK = 1 << 16


def fingerprint_of(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of a text as a signed 64-bit integer; zero without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0] + [end + 1 for end in ends[:-1]]
    last = min(shingle_words, len(words)) - 1
    digest, ones, n = xxhash.xxh64_intdigest, np.zeros(64, np.int64), len(words) - last
    for at in range(0, n, _BLOCK):
        spans = zip(starts[at:min(at + _BLOCK, n)], ends[at + last:at + last + _BLOCK])
        hashes = np.array([digest(joined[start:end], 42) for start, end in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 4) -> DataFrame:
    """``docs`` with ``fingerprint`` (bigint): the majority of the XXH64 bits (seed 42) of its word shingles.

    A-Z are lower-cased and words are split at ASCII white space.  A text with
    fewer words than a shingle has one shingle, one without words (or NULL) has
    fingerprint zero.  An input column named ``fingerprint`` is replaced.
    """
    return add_columns(docs, [text], "fingerprint bigint",
                       lambda: lambda value: (fingerprint_of(value, shingle_words),))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """First and end bit of segments of which one holds at most one of ``max_bits`` differing bits."""
    n = max_bits // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return list(zip(cuts, cuts[1:]))


def _masked(value: F.Column, mask: int) -> F.Column:
    return value.bitwiseAND(F.lit(mask - (1 << 64) if mask >= 1 << 63 else mask))


def _with_keys(prints: DataFrame, max_bits: int) -> DataFrame:
    """A row for each fingerprint and left-out bit: ``bit`` and ``rest``, the other bits of its segment."""
    keys = [F.struct(F.lit(bit).cast("tinyint").alias("bit"),
                     _masked(F.col("fingerprint"), ((1 << high) - (1 << low)) & ~(1 << bit)).alias("rest"))
            for low, high in _segments(max_bits) for bit in range(low, high)]
    return prints.select("*", F.inline(F.array(*keys)))


def _near(left: str, right: str, max_bits: int) -> F.Column:
    """Whether two fingerprints are linked, true only under the first of the keys that they share."""
    differing = F.col(left).bitwiseXOR(F.col(right))
    first, earlier = F.lit(False), F.lit(True)
    for low, high in _segments(max_bits):
        bits = F.bit_count(_masked(differing, (1 << high) - (1 << low)))
        first |= earlier & F.col("bit").between(low, high - 1) & ((bits == 1) | (F.col("bit") == low))
        earlier &= bits > 1
    return (F.bit_count(differing) <= max_bits) & first


def fingerprint_groups(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """``(fingerprint, label)`` for each fingerprint linked to another one within ``max_bits`` bits.

    The label is the smallest fingerprint reachable over such links.  A dense
    group is not expanded into its pairs: first each fingerprint is put under the
    smallest one that heads one of its keys within the distance, and that one's
    head in turn.  Then only fingerprints under different heads are compared, and
    under each key only with those outside the largest head's group there.  The
    groups are the same as from all pairs.
    """
    spark = prints.sparkSession
    shared_root(spark)
    # Each row becomes 64, so it takes more tasks than the size of the fingerprints suggests.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = prints.select("fingerprint").distinct().repartition(tasks, "fingerprint").checkpoint()
    keyed = _with_keys(distinct, max_bits)
    hubs = keyed.groupBy("bit", "rest").agg(F.min("fingerprint").alias("hub"))
    heads = keyed.join(hubs, ["bit", "rest"]).where((F.col("fingerprint") > F.col("hub")) & _near("fingerprint", "hub", max_bits)) \
        .groupBy("fingerprint").agg(F.min("hub").alias("head")).checkpoint()
    above = heads.select(F.col("fingerprint").alias("head"), F.col("head").alias("above"))
    heads = heads.join(above, "head", "left").select("fingerprint", F.coalesce("above", "head").alias("head"))
    headed = distinct.join(heads, "fingerprint", "left").withColumn("head", F.coalesce("head", "fingerprint"))
    sizes = headed.groupBy("head").agg(F.count("*").alias("size"))
    headed = headed.join(sizes, "head").repartition(tasks, "fingerprint").checkpoint()
    placed = _with_keys(headed, max_bits)
    leads = placed.where("size > 1").groupBy("bit", "rest").agg(F.max(F.struct("size", "head"))["head"].alias("lead"))
    apart = placed.join(leads, ["bit", "rest"], "left").where("lead is null or head != lead") \
        .select("bit", "rest", F.col("fingerprint").alias("other"), F.col("head").alias("other_head"))
    bridges = placed.join(apart, ["bit", "rest"]) \
        .where((F.col("head") != F.col("other_head")) & _near("fingerprint", "other", max_bits)) \
        .select(F.col("head").alias("a"), F.col("other_head").alias("b"))
    under = headed.where("head != fingerprint").select(F.col("fingerprint").alias("a"), F.col("head").alias("b"))
    return components(bridges.union(under)).select(F.col("node").alias("fingerprint"), "label")


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``(doc_id, version, fingerprint, label, component_id)`` per row; version is a hash of the text."""
    shared_root(docs.sparkSession)
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("version"))
    prints = fingerprints(narrow, "text", shingle_words).drop("text").checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    labelled = firsts.join(fingerprint_groups(prints, max_bits), "fingerprint", "left") \
        .withColumn("label", F.coalesce("label", "fingerprint")).checkpoint()
    roots = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return prints.join(labelled.join(roots, "label").drop("first_id"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest doc_id reachable, itself included.
    Texts without words share fingerprint zero and are linked like any others.
    Repeated rows each return; NULL ids never name a group that has another id.
    Other input columns are ignored.  An empty table gives an empty result.
    """
    return _grouped(docs, doc_id, text, shingle_words, max_bits).select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id.

    Of repeated rows one stays; a group with only NULL ids keeps one row too.
    """
    kept = _grouped(docs, doc_id, text, shingle_words, max_bits) \
        .where(F.col("doc_id").eqNullSafe(F.col("component_id"))) \
        .groupBy("label").agg(F.min(F.struct("doc_id", "version")).alias("row")) \
        .select(F.col("row.doc_id").alias("kept_id"), F.col("row.version").alias("kept_version"))
    same = docs[doc_id].eqNullSafe(kept.kept_id) & (F.xxhash64(docs[text]) == kept.kept_version)
    return docs.join(kept, same, "left_semi").dropDuplicates([doc_id, text])


def document_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
