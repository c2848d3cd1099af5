"""Find benchmark passages in training documents with a distributed positional inverted index.

The index is cut into segments of whole documents.  A segment has one posting
list per word: the sorted places of the word in the segment's numbered words.
A phrase goes only to segments that hold the rarest word of one of its windows.
There it is found by intersecting the lists of its words, each moved back by
the word's place in the phrase, from the rarest word on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.batches import unused_name
from paddock.session import new_work_dir

#: Every ASCII byte but letters and digits separates words; A-Z become a-z.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

#: Words of documents after which an index segment is closed; a document is never cut.
SEGMENT_WORDS = 1_000_000

#: Words of the benchmark that one task searches for in a segment.
BLOCK_WORDS = 500_000

#: Words of a window, rarest first, that must fit before all words are looked up.
RAREST = 3


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


def build_index(docs: DataFrame, path: str, gap: int = 10, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the positional index of every whole text of ``docs`` to ``path``.

    ``path/kind=postings``: segment, word, n, places (packed 32-bit integers).
    ``path/kind=documents``: segment, start (place of the first word), n (words), doc_id.
    ``gap`` places stay free between documents, so no match spans two.
    NULL texts have no words.  Repeated rows are indexed each.
    """
    id_type = docs.schema[doc_id].dataType
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                         F.spark_partition_id().alias("part"))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, places, held, codebook, end, n_words, number, part = [], [], [], {}, 0, 0, 0, 0

        def close() -> Iterator[pa.RecordBatch]:
            name = f"{part}-{number}"
            ids, starts, counts = zip(*held)
            yield pa.RecordBatch.from_pydict({
                "segment": pa.array([name] * len(ids)), "word": pa.nulls(len(ids), pa.binary()),
                "n": pa.array(counts, pa.int64()), "places": pa.nulls(len(ids), pa.binary()),
                "start": pa.array(starts, pa.int64()), "doc_id": pa.array(ids, kind)})
            if not n_words:
                return
            coded = np.concatenate(codes)
            order = np.argsort(coded, kind="stable")
            counts = np.bincount(coded)
            packed = np.concatenate(places)[order].tobytes()
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32) * 4
            lists = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
            yield pa.RecordBatch.from_pydict({
                "segment": pa.array([name] * len(counts)), "word": pa.array(codebook, pa.binary()),
                "n": pa.array(counts, pa.int64()), "places": lists,
                "start": pa.nulls(len(counts), pa.int64()), "doc_id": pa.nulls(len(counts), kind)})

        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for row in range(batch.num_rows):
                own = words_of(batch.column("text")[row].as_py())
                part = batch.column("part")[row].as_py()
                held.append((batch.column("doc_id")[row].as_py(), end, len(own)))
                codes.append(np.fromiter((codebook.setdefault(word, len(codebook)) for word in own), np.int32, len(own)))
                places.append(np.arange(end, end + len(own), dtype="<i4"))
                end += len(own) + gap
                n_words += len(own)
                if n_words >= SEGMENT_WORDS:
                    yield from close()
                    codes, places, held, codebook, end, n_words, number = [], [], [], {}, 0, 0, number + 1
        if held:
            yield from close()

    made = narrow.mapInArrow(segments, f"segment string, word binary, n bigint, places binary, start bigint, "
                                       f"doc_id {id_type.simpleString()}")
    made.withColumn("kind", F.when(F.col("word").isNull(), "documents").otherwise("postings")) \
        .write.option("compression", "zstd").partitionBy("kind").parquet(path)


def indexed_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/kind=documents").select("segment", "start", "n", "doc_id")


def _pieces(items: DataFrame, window: int, item_id: str, text: str) -> DataFrame:
    """``(item, block, words)``: items cut into pieces that overlap by window - 1 words, dealt into blocks."""
    long = 50 * window

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = [(item, words[at:at + long]) for item, words in zip(frame["item"], map(words_of, frame["text"]))
                    for at in range(0, max(1, len(words) - window + 1), long - window + 1) if words]
            yield pd.DataFrame(rows, columns=["item", "words"])

    pieces = items.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")) \
        .dropna().mapInPandas(cut, "item string, words array<binary>").distinct()
    total = pieces.agg(F.sum(F.size("words"))).first()[0] or 0
    return pieces.withColumn("block", F.pmod(F.xxhash64("item", "words"), F.lit(total // BLOCK_WORDS + 1)))


def _contains(places: np.ndarray, wanted: np.ndarray, slack: int = 0) -> np.ndarray:
    """Whether ``places`` (sorted) has a value within ``slack`` of each wanted one."""
    at = np.searchsorted(places, wanted - slack)
    return (at < len(places)) & (places[np.minimum(at, len(places) - 1)] <= wanted + slack)


def _alignments(lists: list[np.ndarray], window: int, slack: int) -> np.ndarray:
    """Places where the phrase may start, going by the rarest words of each window."""
    sizes = [len(x) for x in lists]
    tried, found = set(), [np.empty(0, np.int64)]
    for at in range(len(lists) - window + 1):
        rarest = tuple(sorted(range(at, at + window), key=sizes.__getitem__)[:RAREST])
        if not sizes[rarest[0]] or rarest in tried:
            continue
        tried.add(rarest)
        starts = lists[rarest[0]].astype(np.int64) - rarest[0]
        for word in rarest[1:]:
            # Both words may be off their places, in opposite directions.
            starts = starts[_contains(lists[word], starts + word, 2 * slack)]
        found += [starts + off for off in range(-slack, slack + 1)]
    return np.unique(np.concatenate(found))


def find_phrase(lists: list[np.ndarray], window: int, slack: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of a phrase occur: ``(first places, words)`` of each run of matching windows.

    ``lists`` has the posting list of each word of the phrase.  A phrase shorter
    than ``window`` is one window.  With a slack, each word may be that many
    places off its own.
    """
    window = min(window, len(lists))
    starts = _alignments(lists, window, slack)
    if not len(starts):
        return starts, starts
    misses = np.zeros((len(lists) + 1, len(starts)), np.int32)
    for at, places in enumerate(lists):
        misses[at + 1] = misses[at] + (1 - _contains(places, starts + at, slack) if len(places) else 1)
    whole = misses[window:] == misses[:-window]
    edges = np.diff(np.pad(whole, ((1, 1), (0, 0))).astype(np.int8), axis=0)
    first, which = np.nonzero(edges.T == 1)[::-1]
    last = np.nonzero(edges.T == -1)[1]
    return starts[which] + first, last - first + window - 1


def _candidates(pieces: DataFrame, postings: DataFrame, window: int) -> DataFrame:
    """``(segment, block, item, words)``: the pieces that each segment may hold a window of.

    A window needs all its words, so its rarest word in the whole index names the segments.
    """
    piece = ["block", "item", "words"]
    words = pieces.select(*piece, F.posexplode("words").alias("at", "word"))
    listed = postings.join(words.select("word").distinct(), "word").select("segment", "word", "n")
    counted = words.join(listed.groupBy("word").agg(F.sum("n").alias("n")), "word", "left")
    ahead = Window.partitionBy(*piece).orderBy("at").rowsBetween(0, window - 1)
    rarest = counted.select(*piece, "at", F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word")).over(ahead).alias("rarest")) \
        .where((F.col("at") <= F.greatest(F.size("words") - window, F.lit(0))) & (F.col("rarest.n") > 0)) \
        .select(*piece, "rarest.word").distinct()
    return rarest.join(listed.select("segment", "word"), "word").select("segment", *piece).distinct()


def _matches(window: int, slack: int):
    """A function from a segment's posting lists, documents and phrases to the documents with a match."""
    def match(postings: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        lists = {bytes(w): np.frombuffer(p, "<i4") for w, p in zip(postings["word"], postings["places"])}
        phrases, firsts = rows.dropna(subset="item"), np.sort(rows["start"].dropna().to_numpy(np.int64))
        none = np.empty(0, "<i4")
        spans, exact, near = {}, {}, {}
        for item, words in zip(phrases["item"], phrases["words"]):
            own = [lists.get(bytes(w), none) for w in words]
            for allowed, into in ((slack, near), (0, exact)):
                at, size = find_phrase(own, window, allowed)
                if not len(at):
                    break  # What does not fit loosely does not fit exactly.
                for doc, a, n in zip(np.searchsorted(firsts, at + allowed, "right") - 1, at, size):
                    into.setdefault(doc, set()).add(item)
                    if not allowed:
                        spans.setdefault(doc, []).append((int(a - firsts[doc]), int(a - firsts[doc] + n)))
        hit = np.array(sorted(near.keys() | exact.keys()), np.int64)
        return pd.DataFrame({
            "segment": pd.Series([rows["segment"].iloc[0]] * len(hit), dtype=object), "start": firsts[hit],
            "spans": pd.Series([[{"first": a, "end": b} for a, b in spans.get(doc, ())] for doc in hit], dtype=object),
            "items": pd.Series([sorted(exact.get(doc, ())) for doc in hit], dtype=object),
            "near_items": pd.Series([sorted(near.get(doc, ())) for doc in hit], dtype=object)})

    return match


def search(spark: SparkSession, path: str, items: DataFrame, window: int = 10, slack: int = 2,
           item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Search every window of ``items`` in the index at ``path``; a row per document with a match.

    Returns ``segment, start`` (the document's place in the index, see
    ``indexed_documents``), ``spans`` (word places in the document that exact windows cover: first,
    end), ``items`` (ids with an exact window there) and ``near_items`` (ids
    with a window that fits there if each word may be ``slack`` places off).
    A task searches one segment for at most about ``BLOCK_WORDS`` words of the
    items.  NULL items and items without words match nothing; repeated items
    count once.
    """
    postings = spark.read.parquet(f"{path}/kind=postings")
    pieces = _pieces(items, window, item_id, text).checkpoint()
    candidates = _candidates(pieces, postings, window).checkpoint()

    task = ["segment", "block"]
    tasks = candidates.select(*task).distinct()
    # The alias keeps the column apart from that of the rows it is grouped with.
    vocabulary = pieces.select(F.col("block").alias("block"), F.explode("words").alias("word")).distinct()
    lists = postings.select("segment", "word", "places").join(vocabulary, "word").join(tasks, task, "left_semi")
    rows = indexed_documents(spark, path).select("segment", "start").join(tasks, "segment").unionByName(candidates, allowMissingColumns=True)
    found = lists.groupBy(*task).cogroup(rows.groupBy(*task)).applyInPandas(
        _matches(window, slack), "segment string, start bigint, spans array<struct<first:bigint,end:bigint>>, "
                                 "items array<string>, near_items array<string>")
    return found.groupBy("segment", "start").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("near_items")))).alias("near_items"))


def covered_words(spans: str) -> F.Column:
    """How many words a sorted array of spans covers, overlaps counted once."""
    return F.expr(f"""aggregate({spans}, named_struct('n', 0L, 'upto', 0L),
        (a, s) -> named_struct('n', a.n + greatest(0L, s.end - greatest(s.first, a.upto)), 'upto', greatest(a.upto, s.end)),
        a -> a.n)""")


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 2,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Words, hit words and matching items of every row of ``docs``.

    Returns ``doc_id, n_words, n_hit, items, near_items``.  A word is hit if an
    exact occurrence of a window of ``window`` item words covers it; an item of
    fewer words is one window.  NULL and empty texts have no words and no hits.
    Repeated rows each return.  Other input columns are ignored.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "word-index")
    build_index(docs, path, window + 2 * slack + 1, doc_id, text)
    found = search(spark, path, items, window, slack)
    none = F.array().cast("array<string>")
    return indexed_documents(spark, path).join(found, ["segment", "start"], "left").select(
        "doc_id", F.col("n").alias("n_words"),
        F.coalesce(covered_words("spans"), F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no exact window of any item, whatever other rows have the same id.

    Rows are told apart by id and text; a text decides alone whether it has a window.
    """
    row = F.concat_ws(" ", F.md5(text), F.col(doc_id).cast("string"))
    keyed = docs.select(row.alias("row"), F.col(text).alias("text"))
    bad = benchmark_overlap(keyed, items, window, 0, "row", "text").where("n_hit > 0").select(F.col("doc_id").alias("row")).distinct()
    key = unused_name(docs, "row")
    return docs.withColumn(key, row).join(bad.withColumnRenamed("row", key), key, "left_anti").select(*docs.columns)


def document_benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    overlap = benchmark_overlap(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return overlap.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "near_items")
