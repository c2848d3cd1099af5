"""Mix the sources of a corpus to target weights by weighted fair queueing.

Every document of a source gets, in shuffled order, a virtual finish time: the
words of the source up to its end, divided by the source's target.  All
documents stand in one queue by that time, and the queue is cut where the total
budget is used up, so at any point of it each source has had its share.  A
source that needs more words than it has starts again from its first document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.session import new_work_dir

#: Rows of a source that are added up in one window, about.
WINDOW_ROWS = 100_000
#: Ranges of finish times that are told apart in one pass over the queue.
RANGES = 1000


def word_count(text: str) -> Column:
    """Words that white space separates; none in NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, budget: int | None = None, repeats: int = 3) -> DataFrame:
    """``sources(source, source_size, weight)`` with ``target``: shares of ``budget`` words by weight.

    No target is above ``repeats`` times the source's size; what is left over is
    shared among the others by weight, again and again until none is above.
    Without a budget, the sizes' total is shared.  Sources without a positive
    weight get nothing.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    most = (repeats * F.col("source_size")).cast("double")
    share, full = 0.0, F.lit(False)  # words per unit of weight; sources that have all they can
    while True:
        sums = sources.agg(F.sum("source_size").alias("words"), F.sum(F.when(full, most)).alias("full"),
                           F.sum(F.when(~full, weight)).alias("weight")).first()
        left = (sums["words"] or 0 if budget is None else budget) - (sums["full"] or 0)
        if not sums["weight"] or left / sums["weight"] <= share:
            return sources.withColumn("target", F.when(full, most).otherwise(share * weight))
        share = left / sums["weight"]
        full = (weight > 0) & (most <= share * weight)


def _upto(rows: DataFrame, parts: int) -> DataFrame:
    """``rows`` with ``upto``: the words of the source up to the end of each row, in shuffled order."""
    rows = rows.withColumn("part", F.pmod("place", F.lit(parts)))
    so_far = (Window.unboundedPreceding, Window.currentRow)
    sums = rows.groupBy("source", "part").agg(F.sum("size").alias("own"))
    before = sums.select(F.col("source").alias("s"), F.col("part").alias("p"), (F.sum("own").over(
        Window.partitionBy("source").orderBy("part").rowsBetween(*so_far)) - F.col("own")).alias("before"))
    within = F.sum("size").over(Window.partitionBy("source", "part").orderBy("place", "size").rowsBetween(*so_far))
    return rows.withColumn("within", within) \
        .join(before, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))) \
        .withColumn("upto", F.col("before") + F.col("within")).drop("part", "within", "s", "p", "before")


def _cut(queue: DataFrame, budget: float) -> float:
    """The latest ``finish`` up to which ``queue(finish, size)`` holds no more than ``budget`` words; -1 for none.

    The range in which the budget runs out is split again until it is a single finish time.
    """
    low, used = -1.0, 0
    high = queue.agg(F.max("finish")).first()[0]
    while high is not None:
        part = F.least(F.floor((F.col("finish") - low) / (high - low) * RANGES), F.lit(RANGES))
        # A row for each range, RANGES + 1 at most.
        ranges = queue.where((F.col("finish") > low) & (F.col("finish") <= high)).groupBy(part.alias("part")).agg(
            F.sum("size").alias("size"), F.min("finish").alias("first"), F.max("finish").alias("last")).orderBy("part").collect()
        for row in ranges:
            if used + row["size"] > budget:
                break
            low, used = row["last"], used + row["size"]
        else:
            return low
        if row["first"] == row["last"]:
            return low
        high = row["last"]
    return low


def mix_sources(rows: DataFrame, weights: DataFrame, budget: int | None = None, repeats: int = 3, seed: int = 0) -> DataFrame:
    """``rows`` with ``source_size``, ``target``, ``finishes`` and ``taken``.

    ``rows`` has a row per document with its ``source`` and ``size`` in words, and
    columns that tell the documents apart; texts are better joined afterwards.
    ``weights(source, weight)`` has a row per source; NULL is a source too, and one that
    is not listed gets nothing.  ``finishes`` has the place in the queue of every copy
    that the mix takes, ``repeats`` at most, and ``taken`` their words.
    The order follows from a hash of the row and ``seed``, so reruns agree; of
    equal rows one may be taken more often.  Rows of size 0 or NULL cost nothing.
    No rows give no rows.  Input columns named like the added ones are replaced.
    """
    spark = rows.sparkSession
    folder = new_work_dir(spark, "mix")
    kept = [c for c in rows.columns if c.lower() not in ("size", "source_size", "target", "finishes", "taken")]
    rows.select(F.struct(*kept).alias("row"), "source", F.coalesce("size", F.lit(0)).cast("bigint").alias("size"),
                F.xxhash64(F.lit(seed), *kept, "size").alias("place")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    listed = weights.select(F.col("source").alias("s"), "weight")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    sources.join(listed, F.col("source").eqNullSafe(F.col("s")), "left").drop("s").write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")
    targets = source_targets(sources, budget, repeats).select(F.col("source").alias("s"), "source_size", "target")
    largest = sources.agg(F.max("rows")).first()[0] or 0

    earlier = F.sequence(F.lit(0), F.lit(repeats - 1))
    finishes = F.when(F.col("target") > 0, F.transform(
        earlier, lambda n: (n * F.col("source_size") + F.col("upto")) / F.col("target"))).otherwise(F.array().cast("array<double>"))
    _upto(rows, largest // WINDOW_ROWS + 1).join(targets, F.col("source").eqNullSafe(F.col("s"))) \
        .withColumn("finishes", finishes).write.parquet(f"{folder}/queue")
    rows = spark.read.parquet(f"{folder}/queue")

    words = budget if budget is not None else sources.agg(F.sum("source_size")).first()[0] or 0
    last = _cut(rows.where("size > 0").select("size", F.explode("finishes").alias("finish")), words)
    return rows.withColumn("finishes", F.filter("finishes", lambda f: f <= last)).select(
        "row.*", "size", "source_size", "target", "finishes", (F.col("size") * F.size("finishes")).alias("taken"))


def in_order(mixed: DataFrame) -> DataFrame:
    """A row for every copy that the mix takes, sorted by its ``finish`` time."""
    return mixed.withColumn("finish", F.explode("finishes")).drop("finishes").orderBy("finish")


def weights_in_turn(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """``(source, weight)``: the distinct sources by code point, NULL last, with the weights in turn."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % len(weights)
    weight = reduce(lambda rest, at: F.when(turn == (at + 1) % len(weights), weights[at]).otherwise(rest), range(len(weights)), F.lit(None))
    return sources.select("source").distinct().select("source", weight.alias("weight"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which the sources weigh 5, 2 and 1 in turn."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(docs.select("doc_id", "source", word_count("text").alias("size")), weights_in_turn(docs)) \
        .select("doc_id", "size", "source_size", "target", "taken")
