"""Streaming jobs end exactly where the same query over the whole table at rest ends."""

import os

import pytest
from pyspark.sql import functions as F

from paddock.plans import store
from paddock.plans.loads import RESULTS
from paddock.plans.sql import statement
from paddock.plans.store import processed_schema
from paddock.sources.raw import RAW_SCHEMAS
from paddock.sources.tables import StoredTable
from paddock.streaming import jobs
from tests.sqlcheck import spark_rows, sql_rows


def deliver_in_pieces(spark, raw_dir, table, feed, pieces, reverse=False):
    """Write the table into ``feed`` as several files, in file order (or reversed)."""
    rows = spark.read.schema(RAW_SCHEMAS[table]).parquet(os.path.join(raw_dir, f"{table}.parquet"))
    ordered = rows.withColumn("__pos", F.monotonically_increasing_id())
    ids = sorted(r[0] for r in ordered.select("__pos").collect())
    size = len(ids) // pieces + 1
    chunks = [ids[i:i + size] for i in range(0, len(ids), size)]
    if reverse:
        chunks.reverse()
    return [ordered.where(F.col("__pos").between(c[0], c[-1])).drop("__pos") for c in chunks]


def run_stream(spark, raw_dir, table, start, folder, pieces=5, reverse=False):
    feed, out, checkpoint = f"{folder}/feed", f"{folder}/out", f"{folder}/checkpoint"
    parts = deliver_in_pieces(spark, raw_dir, table, feed, pieces, reverse)
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(feed)
        if i % 2 == 1:
            # a stop and restart after every second delivery
            start(spark, feed, out, checkpoint).awaitTermination()
    start(spark, feed, out, checkpoint).awaitTermination()
    return out


LAP_STANDINGS = """
    WITH laps AS (SELECT DISTINCT * FROM lap_times), last AS (
        SELECT raceId, driverId, max(lap) AS last_lap, count(DISTINCT lap) AS laps_seen FROM laps GROUP BY 1, 2)
    SELECT l.raceId, l.driverId, l.last_lap,
           (SELECT max(position) FROM laps x WHERE x.raceId = l.raceId AND x.driverId = l.driverId
                                               AND x.lap = l.last_lap) AS position,
           l.laps_seen
    FROM last l"""

RACE_PROGRESS = """SELECT raceId, max(lap), count(DISTINCT driverId), min(milliseconds) FROM lap_times GROUP BY raceId"""

PIT_COUNTS = """SELECT raceId, driverId, count(DISTINCT TRY_CAST(stop AS INTEGER)), max(lap)
                FROM pit_stops GROUP BY raceId, driverId"""


@pytest.mark.parametrize("reverse", [False, True])
def test_live_lap_standings(spark, data_root, scratch_dir, reverse):
    raw_dir = os.path.join(data_root, "odd")
    out = run_stream(spark, raw_dir, "lap_times", jobs.start_live_lap_standings, scratch_dir, reverse=reverse)
    got = StoredTable(out, jobs.LAP_STANDINGS_SCHEMA, "race_id").read(spark)
    assert spark_rows(got) == sql_rows(raw_dir, LAP_STANDINGS)


def test_live_race_progress(spark, data_root, scratch_dir):
    raw_dir = os.path.join(data_root, "odd")
    out = run_stream(spark, raw_dir, "lap_times", jobs.start_live_race_progress, scratch_dir)
    got = StoredTable(out, jobs.RACE_PROGRESS_SCHEMA).read(spark)
    assert spark_rows(got) == sql_rows(raw_dir, RACE_PROGRESS)


def test_pit_stop_counts(spark, data_root, scratch_dir):
    raw_dir = os.path.join(data_root, "odd")
    out = run_stream(spark, raw_dir, "pit_stops", jobs.start_pit_stop_counts, scratch_dir)
    got = StoredTable(out, jobs.PIT_COUNTS_SCHEMA, "race_id").read(spark)
    assert spark_rows(got) == sql_rows(raw_dir, PIT_COUNTS)


@pytest.mark.parametrize("reverse", [False, True])
def test_results_stream_equals_batch_load(spark, data_root, scratch_dir, reverse):
    raw_dir = os.path.join(data_root, "odd")
    out = run_stream(spark, raw_dir, "results", jobs.start_results_load, scratch_dir, pieces=4, reverse=reverse)
    got = StoredTable(out, processed_schema(spark, RESULTS), "race_id").read(spark).drop("ingestion_date")
    want = store.ingest_results(spark, raw_dir).drop("ingestion_date")
    assert spark_rows(got) == spark_rows(want)


@pytest.mark.parametrize("ahead", ["pit_stops", "lap_times"])
def test_places_around_stops_with_either_feed_ahead(spark, data_root, scratch_dir, ahead):
    raw_dir = os.path.join(data_root, "odd")
    parts = {table: deliver_in_pieces(spark, raw_dir, table, None, 3, reverse=True) for table in ("pit_stops", "lap_times")}
    for round_ in range(3):
        for table, pieces in parts.items():
            # The feed that is ahead has delivered two thirds before the other's first file, and repeats a piece later.
            due = {0: pieces[:2], 1: pieces[2:], 2: pieces[:1]}[round_] if table == ahead else {0: [], 1: pieces[:1], 2: pieces[1:]}[round_]
            for piece in due or [pieces[0].limit(0)]:
                piece.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{table}")
        jobs.start_pit_stop_places(spark, f"{scratch_dir}/pit_stops", f"{scratch_dir}/lap_times", f"{scratch_dir}/out",
                                   f"{scratch_dir}/checkpoint", max_files_per_trigger=2).awaitTermination()
    got = StoredTable(f"{scratch_dir}/out", jobs.STOP_PLACES_SCHEMA, "race_id").read(spark)
    assert spark_rows(got) == sql_rows(raw_dir, statement("live_pit_stop_places"))


def test_a_stream_keeps_few_files_of_state(spark, data_root, scratch_dir):
    """Every batch writes a file for each partition of state, whatever the session's number of shuffle partitions."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        run_stream(spark, os.path.join(data_root, "odd"), "pit_stops", jobs.start_pit_stop_counts, scratch_dir, pieces=2)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    kept = [name for name in os.listdir(f"{scratch_dir}/checkpoint/state/0") if name.isdigit()]
    assert 0 < len(kept) <= max(jobs.STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)


def test_a_batch_is_computed_once_however_often_it_is_read(spark, scratch_dir):
    computed = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            computed.add(len(frame))
            yield frame

    def read_twice(rows):
        assert rows.count() == 50 and rows.distinct().count() == 50

    table = StoredTable(f"{scratch_dir}/table", jobs.RACE_PROGRESS_SCHEMA)
    jobs._merge_batch(spark.range(50).mapInPandas(count, "id bigint"), table, read_twice)
    assert computed.value == 50
    assert not os.listdir(scratch_dir)


def test_places_around_stops_keep_one_row_of_state_for_each_driver_and_race(spark, scratch_dir):
    laps = [(1, driver, lap, driver, "", 90_000) for driver in (1, 2) for lap in range(1, 30)]
    spark.createDataFrame(laps, RAW_SCHEMAS["lap_times"]).coalesce(1).write.parquet(f"{scratch_dir}/laps")
    spark.createDataFrame([(1, 1, "1", 9, "", "", 20_000)], RAW_SCHEMAS["pit_stops"]).coalesce(1).write.parquet(f"{scratch_dir}/pits")
    stream = jobs.start_pit_stop_places(spark, f"{scratch_dir}/pits", f"{scratch_dir}/laps", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    stream.awaitTermination()
    assert max(progress["stateOperators"][0]["numRowsTotal"] for progress in stream.recentProgress if progress["stateOperators"]) == 2
    assert [tuple(row) for row in StoredTable(f"{scratch_dir}/out", jobs.STOP_PLACES_SCHEMA, "race_id").read(spark).collect()] == [(1, 1, 9, 1, 1, 0)]
