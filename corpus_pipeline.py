"""Clean a corpus of documents for training, stage by stage.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame.  ``run``
writes each stage's result as Parquet and gives it to the next.  Started again
with the same run id, a stopped run goes on after the last finished stage.

NULL and empty texts are kept by the toxicity and benchmark stages, are near
duplicates of each other, hold no personal data and have no tokens.  Of equal
rows the near-duplicate stage keeps one.  An empty table stays empty.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import benchmark_filter, bpe, personal_data, simhash_dedup, toxicity
from paddock.session import new_work_dir, shared_root
from paddock.sources.tables import path_exists, rename


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.keep_one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return benchmark_filter.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data redacted and the text length, if there is one, brought up to date."""
    clean = personal_data.redact_personal_data(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their token ids."""
    return bpe.encode(docs, bpe.default_ranks())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str, run_id: str | None = None) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's result.

    Results lie in the shared folder of the session, under ``run_id`` if one is given.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_root(spark)}/paddock/corpus-{run_id}" if run_id else new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        if not path_exists(spark, path):
            # Written beside its place, so that what has the name is complete.
            part = f"{path}-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, sf_dir).write.parquet(part)
            rename(spark, part, path)
        docs = spark.read.parquet(path)
    return docs
