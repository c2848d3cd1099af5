"""Structured Streaming jobs over the lap, pit-stop and results feeds.

Each feed is a folder that new Parquet files land in, read with the
feed's declared schema.  Aggregating jobs keep their state in the stream
checkpoint and emit, after every micro-batch, the keys whose values
changed (update mode); a ``foreachBatch`` sink upserts those rows into a
stored table, so the table always holds the latest standing of every key.

Every sink write is an idempotent keyed upsert.  If a stream stops after
writing a batch but before recording it, the restarted stream replays
that batch and the upsert leaves the table as it was, so nothing is lost
or counted twice.  The aggregates (max, min, distinct sets of laps, drivers
or stop numbers per key) do not depend on batch boundaries or arrival
order, and repeated rows change none of them.  Per-key state is bounded by
the laps of one race or the drivers of one race.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from paddock.functions.racing import stop_number
from paddock.operators.merge import src, tgt
from paddock.plans.loads import DEFAULT_SOURCE, RACES_TOGETHER, RESULTS, prepare
from paddock.plans.store import processed_schema, upsert
from paddock.sources.raw import RAW_SCHEMAS
from paddock.sources.tables import StoredTable, delete_own


#: Folders of the tables that a stream keeps up to date: every batch rewrites many of them.
LIVE_FOLDERS = 24
#: Every batch writes a file of state for each partition, whose number stays as it was at the first start.
STATE_PARTITIONS = 32


def read_feed(spark: SparkSession, feed_dir: str, table: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A raw feed folder as a stream, with the feed's declared schema."""
    return (spark.readStream.schema(RAW_SCHEMAS[table])
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(feed_dir))


def _begin(spark: SparkSession, writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start a stream with at most ``STATE_PARTITIONS`` shuffle partitions, or two for each core if these are more.

    A stream takes the session's options over when it starts, so the session gets its own back at once.
    """
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    option, most = "spark.sql.shuffle.partitions", max(STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    before = spark.conf.get(option)
    spark.conf.set(option, min(int(before), most))
    try:
        return writer.start()
    finally:
        spark.conf.set(option, before)


def _merge_batch(batch: DataFrame, table: StoredTable, merge: Callable[[DataFrame], None]) -> None:
    """Write a micro-batch down beside ``table`` and merge it from there, unless it is empty.

    A merge reads its rows several times; taken from the stream, they and the state would be computed each time.
    """
    spark, path = batch.sparkSession, f"{table.path}.__batch-{uuid.uuid4().hex[:12]}"
    try:
        batch.write.parquet(path)
        rows = spark.read.schema(batch.schema).parquet(path)
        if not rows.isEmpty():
            merge(rows)
    finally:
        delete_own(spark, path)


def _start(rows: DataFrame, table: StoredTable, keys: Sequence[str], checkpoint_dir: str,
           name: str, available_now: bool) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _merge_batch(batch, table, lambda changed: upsert(table, changed, keys))

    writer = (rows.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir).queryName(name))
    return _begin(rows.sparkSession, writer, available_now)


LAP_STANDINGS_SCHEMA = T.StructType([
    T.StructField("race_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("last_lap", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("laps_seen", T.LongType()),
])


def lap_standings(laps: DataFrame) -> DataFrame:
    """Per (race, driver): latest lap seen, the place on that lap, distinct laps seen."""
    return laps.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.max(F.struct("lap", "position")).alias("last"),
        F.collect_set("lap").alias("laps"),
    ).select("race_id", "driver_id", F.col("last.lap").alias("last_lap"),
             F.col("last.position").alias("position"), F.size("laps").cast("bigint").alias("laps_seen"))


def start_live_lap_standings(spark: SparkSession, feed_dir: str, table_path: str, checkpoint_dir: str,
                             available_now: bool = True, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Stream the lap feed into a standings table keyed by (race_id, driver_id)."""
    table = StoredTable(table_path, LAP_STANDINGS_SCHEMA, "race_id", RACES_TOGETHER, LIVE_FOLDERS)
    rows = lap_standings(read_feed(spark, feed_dir, "lap_times", max_files_per_trigger))
    return _start(rows, table, ["race_id", "driver_id"], checkpoint_dir, "live_lap_standings", available_now)


RACE_PROGRESS_SCHEMA = T.StructType([
    T.StructField("race_id", T.LongType()),
    T.StructField("max_lap", T.IntegerType()),
    T.StructField("drivers_seen", T.LongType()),
    T.StructField("fastest_ms", T.IntegerType()),
])


def race_progress(laps: DataFrame) -> DataFrame:
    """Per race: largest lap seen, distinct drivers seen, fastest lap time so far."""
    return laps.groupBy(F.col("raceId").alias("race_id")).agg(
        F.max("lap").alias("max_lap"),
        F.collect_set("driverId").alias("drivers"),
        F.min("milliseconds").alias("fastest_ms"),
    ).select("race_id", "max_lap", F.size("drivers").cast("bigint").alias("drivers_seen"), "fastest_ms")


def start_live_race_progress(spark: SparkSession, feed_dir: str, table_path: str, checkpoint_dir: str,
                             available_now: bool = True, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Stream the lap feed into a per-race progress table."""
    table = StoredTable(table_path, RACE_PROGRESS_SCHEMA)
    rows = race_progress(read_feed(spark, feed_dir, "lap_times", max_files_per_trigger))
    return _start(rows, table, ["race_id"], checkpoint_dir, "live_race_progress", available_now)


PIT_COUNTS_SCHEMA = T.StructType([
    T.StructField("race_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("stops", T.LongType()),
    T.StructField("last_lap", T.IntegerType()),
])


def pit_stop_counts(pits: DataFrame) -> DataFrame:
    """Per (race, driver): distinct stop numbers ('1' and '01' are one) and the last stop lap."""
    return pits.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.collect_set(stop_number(F.col("stop"))).alias("stop_numbers"),
        F.max("lap").alias("last_lap"),
    ).select("race_id", "driver_id", F.size("stop_numbers").cast("bigint").alias("stops"), "last_lap")


def start_pit_stop_counts(spark: SparkSession, feed_dir: str, table_path: str, checkpoint_dir: str,
                          available_now: bool = True, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Stream the pit-stop feed into a per-(race, driver) stop count table."""
    table = StoredTable(table_path, PIT_COUNTS_SCHEMA, "race_id", RACES_TOGETHER, LIVE_FOLDERS)
    rows = pit_stop_counts(read_feed(spark, feed_dir, "pit_stops", max_files_per_trigger))
    return _start(rows, table, ["race_id", "driver_id"], checkpoint_dir, "streaming_pit_stop_counts",
                  available_now)


STOP_PLACES_SCHEMA = T.StructType([
    T.StructField("race_id", T.LongType()),
    T.StructField("driver_id", T.LongType()),
    T.StructField("lap", T.IntegerType()),
    T.StructField("place_before", T.IntegerType()),
    T.StructField("place_after", T.IntegerType()),
    T.StructField("places_lost", T.IntegerType()),
])


def pit_stop_places(pits: DataFrame, laps: DataFrame) -> DataFrame:
    """Per (race, driver, stop lap): the places on the laps before and after, and their difference.

    One aggregation holds what both feeds have to say about a driver in a race, whichever is ahead,
    so no row is ever too late.  Its state is one row per race and driver, with a number for every
    lap: the place above the lap's own 32 bits.
    """
    key = [F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")]
    stops = pits.select(*key, F.struct("lap").alias("stop"), F.lit(None).cast("bigint").alias("place"))
    packed = F.shiftleft(F.col("position").cast("bigint"), 32) + F.col("lap")
    places = laps.where(F.col("position").isNotNull()).select(*key, F.lit(None).cast(stops.schema["stop"].dataType).alias("stop"), packed.alias("place"))

    def place_on(lap: Column) -> Column:
        """The largest place given for a lap."""
        found = F.filter("places", lambda place: _low_int(place) == lap)
        return F.transform(found, lambda place: F.shiftright(place - _low_int(place), 32).cast("int"))

    seen = stops.union(places).groupBy("race_id", "driver_id").agg(F.collect_set("stop").alias("stops"), F.collect_set("place").alias("places"))
    around = seen.select("race_id", "driver_id", F.inline(F.transform("stops", lambda stop: F.struct(
        stop["lap"].alias("lap"), F.array_max(place_on(stop["lap"] - 1)).alias("place_before"), F.array_max(place_on(stop["lap"] + 1)).alias("place_after")))))
    return around.withColumn("places_lost", F.col("place_after") - F.col("place_before"))


def _low_int(number: Column) -> Column:
    """The lower 32 bits of a bigint as a signed int."""
    return F.shiftright(F.shiftleft(number, 32), 32).cast("int")


def start_pit_stop_places(spark: SparkSession, pits_dir: str, laps_dir: str, table_path: str, checkpoint_dir: str,
                          available_now: bool = True, max_files_per_trigger: int = 1) -> StreamingQuery:
    """Stream the pit-stop and lap feeds together into a table of the places lost around every stop.

    A stop is listed as soon as it is known, with NULL for a lap that has not arrived yet.
    """
    table = StoredTable(table_path, STOP_PLACES_SCHEMA, "race_id", RACES_TOGETHER, LIVE_FOLDERS)
    rows = pit_stop_places(read_feed(spark, pits_dir, "pit_stops", max_files_per_trigger),
                           read_feed(spark, laps_dir, "lap_times", max_files_per_trigger))
    return _start(rows, table, ["race_id", "driver_id", "lap"], checkpoint_dir, "live_pit_stop_places", available_now)


# Columns that decide which row of a (race, driver) pair the results load keeps, in order:
# the lowest result id first, then the other feed columns as tie-breakers, NULL last.
_SURVIVOR_ORDER = ["result_id", "constructor_id", "number", "grid", "position", "position_text",
                   "position_order", "points", "laps", "time", "milliseconds", "fastest_lap", "rank",
                   "fastest_lap_time", "fastest_lap_speed"]


def survivor_rank(col: Callable[[str], Column]) -> Column:
    """A sortable key: a smaller key is the row the results load keeps."""
    return F.struct(*[F.struct(col(c).isNull().alias("missing"), col(c).alias("value"))
                      for c in _SURVIVOR_ORDER])


def start_results_load(spark: SparkSession, feed_dir: str, table_path: str, checkpoint_dir: str,
                       tag: str = DEFAULT_SOURCE, available_now: bool = True,
                       max_files_per_trigger: int = 1) -> StreamingQuery:
    """Load the results feed as a stream into the processed results table.

    Each micro-batch keeps its best row per (race, driver) and merges it
    into the table on the pair (NULL counting as a value): a stored row is
    replaced only by a row the batch load would prefer (a lower result
    id), so the table ends exactly as one batch load of the whole feed,
    whatever the batch boundaries or arrival order.  ``ingestion_date`` is
    the time the batch was written.
    """
    table = StoredTable(table_path, processed_schema(spark, RESULTS), RESULTS.partition_by, RESULTS.together, RESULTS.folders)
    feed = read_feed(spark, feed_dir, "results", max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _merge_batch(prepare(RESULTS, batch, tag, dt.datetime.now()), table, lambda rows: upsert(
            table, rows, ["race_id", "driver_id"], null_safe=True, matched_condition=survivor_rank(src) < survivor_rank(tgt)))

    writer = (feed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
              .queryName("streaming_results_load"))
    return _begin(spark, writer, available_now)
