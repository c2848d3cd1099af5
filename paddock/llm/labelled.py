"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on, about.
SAMPLE_ROWS = 10_000


def chosen_by_hash(key: str, rows: int, of: int) -> Column:
    """Whether a row is among about ``rows`` of ``of``, by a 63-bit hash of its key."""
    return F.shiftrightunsigned(F.xxhash64(key), 1) <= F.lit(min(2**63 * rows // max(of, 1), 2**63 - 1)).cast("bigint")


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``(doc_id, label)`` of every document with an id and a label; of several labels for an id the highest counts."""
    return labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()) \
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``(text, label)`` of about ``rows`` labelled documents, chosen by a hash of the id, or of all if there are fewer.

    Rows without a label or an id are left out; with several labels for an id the highest counts.
    """
    known = known_labels(labels, label)
    chosen = known.where(chosen_by_hash("doc_id", rows, known.count()))
    # The broadcast side has two numbers for each of about `rows` documents.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
