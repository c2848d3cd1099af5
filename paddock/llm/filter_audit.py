"""Count how quality filters act on each other, whatever order they run in.

Documents arrive as a stream of files.  Which of the filters a text fails
follows from the text, save for one: a copy fails only if a document with a
smaller id has the same text.  So the stream keeps the smallest id of every text,
and takes back what it has counted for a document when a smaller id arrives.
The counts of each set of failed filters then answer for every order at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from paddock.llm.batches import add_columns
from paddock.session import new_work_dir
from paddock.sources.tables import path_exists

#: Letter of each filter: short, repetitive, capitals, symbols, copy.
FILTERS = "ABCDE"
COPY = "E"

#: Texts whose smallest ids are kept in one row of the stream's state, about.
TEXTS_IN_STATE = 1000

_COUNTED = ["part", "failed", "good", "toxic"]
_CAPITALS = bytes(range(65, 91))


def failed_by_text(text: str) -> tuple[str]:
    """The letters of the filters that a text fails by itself."""
    data = text.encode()
    words, capitals = data.split(), len(data) - len(data.translate(None, _CAPITALS))
    fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text),
             any(symbol in text for symbol in "#$%&*|"))
    return "".join(letter for letter, failed in zip(FILTERS, fails) if failed),


def _combined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fewer rows for texts that occur often in a batch: only the smallest id can still turn out to be no copy."""
    for frame in frames:
        least = frame[frame["open"]].groupby("text_id")["doc_id"].min()
        copy = frame["open"] & (frame["doc_id"] > frame["text_id"].map(least).fillna(0).astype("int64"))
        frame.loc[copy, "failed"] += COPY
        frame.loc[copy, ["open", "doc_id"]] = [False, 0]
        yield frame.groupby(["text_id", "doc_id", "open", *_COUNTED], sort=False).size().reset_index(name="n")


def _changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the rows of some texts add to the counts, and take back from them."""
    held: dict[str, tuple[int, list]] = {}
    for text_id, doc_id, *row in state.get[0] if state.exists else []:
        held.setdefault(text_id, (doc_id, []))[1].append(row)
    counts: Counter = Counter()
    for frame in frames:
        for text_id, doc_id, is_open, part, failed, good, toxic, n in frame.drop(columns="group").itertuples(index=False, name=None):
            if is_open:
                least, originals = held.get(text_id, (None, []))
                if least is None or doc_id < least:
                    for was_part, was_failed, was_good, was_toxic, was_n in originals:
                        counts[was_part, was_failed, was_good, was_toxic] -= was_n
                        counts[was_part, was_failed + COPY, was_good, was_toxic] += was_n
                    least, originals = held[text_id] = (doc_id, [])
                if doc_id == least:
                    originals.append((part, failed, good, toxic, n))
                else:
                    failed += COPY
            counts[part, failed, good, toxic] += n
    state.update(([(text_id, doc_id, *row) for text_id, (doc_id, rows) in held.items() for row in rows],))
    yield pd.DataFrame([(*counted, n) for counted, n in counts.items() if n], columns=[*_COUNTED, "n"])


def start_audit(docs: DataFrame, labels: DataFrame, folder: str, groups: int) -> StreamingQuery:
    """Read what the stream ``docs(doc_id, text, part)`` has now, and write changes of the counts to ``folder/changes``.

    ``labels(doc_id, quality, toxic)`` is a table at rest.  Started again with the
    same folder, a stopped audit goes on where it was, and one that was finished
    takes in the files that are new.  The smallest ids of the texts are kept in ``groups``
    rows of state, a number that must stay the same for a folder.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.sha2(text, 256).alias("text_id"),
                       F.coalesce("part", F.lit("")).alias("part"), text.alias("failed"))
    # The letters take the place of the text, which is needed no more.
    rows = add_columns(rows, ["failed"], "failed string", lambda: failed_by_text)
    rows = rows.join(marks, "doc_id", "left").withColumn("open", F.col("doc_id").isNotNull()).fillna(0, ["doc_id", "good", "toxic"])
    counted = "part string, failed string, good int, toxic int, n bigint"
    combined = rows.mapInPandas(_combined, f"text_id string, doc_id bigint, open boolean, {counted}")
    held = "held array<struct<text_id:string,doc_id:bigint,part:string,failed:string,good:int,toxic:int,n:bigint>>"
    changes = combined.withColumn("group", F.pmod(F.xxhash64("text_id"), F.lit(groups))).groupBy("group") \
        .applyInPandasWithState(_changes, counted, held, "append", GroupStateTimeout.NoTimeout)
    return changes.writeStream.format("parquet").option("path", f"{folder}/changes") \
        .option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start()


def interactions(changes: DataFrame) -> DataFrame:
    """A row per part, order of the filters and step: what the step's filter removes, and what it would without the others.

    ``kept`` documents are left after the step, which has ``removed`` some;
    ``redundant`` ones fail its filter but had gone before, ``unique_fails`` fail no other
    filter.  ``good_lost`` and ``toxic_lost`` are the removed ones labelled so, and
    ``shapley`` is the sum of what the filter removes over all orders.
    """
    counts = changes.groupBy(*_COUNTED).agg(F.sum("n").alias("n")).where("n <> 0")
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))) \
        .withColumn("own", F.expr("substring(filter_order, step, 1)")) \
        .withColumn("gone", F.expr("translate(failed, left(filter_order, step - 1), '') <> failed")) \
        .withColumn("fails", F.expr("contains(failed, own)"))
    now = F.col("fails") & ~F.col("gone")

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    report = steps.groupBy("part", "filter_order", "step", "own").agg(
        total(~F.col("fails") & ~F.col("gone")).alias("kept"), total(now).alias("removed"),
        total(F.col("fails") & F.col("gone")).alias("redundant"), total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(now & (F.col("good") == 1)).alias("good_lost"), total(now & (F.col("toxic") == 1)).alias("toxic_lost"))
    return report.withColumn("shapley", F.expr("sum(removed) OVER (PARTITION BY part, own)")).drop("own")


def audit_files(spark: SparkSession, path: str, labels: DataFrame, part: str = "lang", files_per_batch: int | None = None,
                folder: str | None = None) -> DataFrame:
    """The interactions of the filters over all Parquet files of documents at ``path``, for each value of ``part``.

    Files are read in batches, by default four for each core.  NULL texts are
    empty, a NULL part is the empty one, and a document without an id is neither a copy nor the
    original of one.  Rows with one id do not make each other copies.  No
    documents give no rows.
    """
    path = path.rstrip("/")
    files = spark.read.parquet(path).select("doc_id", "text", part)
    folder = folder or new_work_dir(spark, "filter-audit")
    if not path_exists(spark, f"{folder}/groups/_SUCCESS"):
        files.agg((F.count("*") / TEXTS_IN_STATE + 1).cast("bigint").alias("groups")).write.mode("append").parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups").first().groups
    # As a pattern the path may also name a single file.
    docs = spark.readStream.schema(files.schema).option(
        "maxFilesPerTrigger", files_per_batch or 4 * spark.sparkContext.defaultParallelism).parquet(f"{path[:-1]}[{path[-1]}]")
    start_audit(docs.withColumnRenamed(part, "part"), labels, folder, groups).awaitTermination()
    return interactions(spark.read.parquet(f"{folder}/changes"))


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How five quality filters act on each other on the documents of every language."""
    return audit_files(spark, f"{sf_dir}/documents.parquet", spark.read.parquet(f"{sf_dir}/labels.parquet"))
