"""The eight loads, the later delivery, the presentation merges and the whole job."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paddock.__main__ import main
from paddock.operators.merge import MergeConflict
from paddock.plans import presentation, quality, refresh, reports, standings, store
from paddock.plans.base import processed
from paddock.plans.loads import SPECS
from paddock.sources.raw import read_raw
from tests.sqlcheck import normalise, spark_rows, sql_rows

STORED_RESULTS = """
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY raceId, driverId ORDER BY resultId NULLS LAST) AS rn
        FROM {table})
    WHERE rn = 1"""

RESULT_COLUMNS = """resultId AS result_id, raceId AS race_id, driverId AS driver_id,
    constructorId AS constructor_id, number, grid, position, positionText AS position_text,
    positionOrder AS position_order, points, laps, time, milliseconds, fastestLap AS fastest_lap,
    rank, fastestLaptime AS fastest_lap_time, fastestLapSpeed AS fastest_lap_speed"""

EXPECTED = {
    "ingest_circuits": "SELECT circuitId, circuitRef, name, location, country, lat, lng, alt, 'ergast' FROM circuits",
    "ingest_races": """SELECT raceId, year, round, circuitId, name,
        CASE WHEN regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}') AND regexp_full_match(time, '\\d{2}:\\d{2}:\\d{2}')
             THEN try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') END, 'ergast' FROM races""",
    "ingest_constructors": "SELECT constructorId, constructorRef, name, nationality, 'ergast' FROM constructors",
    "ingest_drivers": """SELECT driverId, driverRef, number, code, forename, surname, dob, nationality,
        forename || ' ' || surname, 'ergast' FROM drivers""",
    "ingest_results": f"SELECT {RESULT_COLUMNS}, 'ergast' FROM ({STORED_RESULTS.format(table='results')})",
    "ingest_pit_stops": "SELECT raceId, driverId, stop, lap, time, duration, milliseconds, 'ergast' FROM pit_stops",
    "ingest_lap_times": "SELECT raceId, driverId, lap, position, time, milliseconds, 'ergast' FROM lap_times",
    "ingest_qualifying": """SELECT qualifyId, raceId, driverId, constructorId, number, position, q1, q2, q3,
        'ergast' FROM qualifying""",
}


def without(df, *cols):
    return df.select(*[c for c in df.columns if c not in cols])


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_load_stores_expected_rows(spark, small_dir, name):
    raw_dir = small_dir
    df = getattr(store, name)(spark, raw_dir)
    assert df.columns == SPECS[name.removeprefix("ingest_")].output_columns
    assert df.select(F.count_distinct("ingestion_date")).first()[0] == 1
    assert spark_rows(without(df, "ingestion_date")) == sql_rows(raw_dir, EXPECTED[name])


MERGED = f"""
    WITH s AS ({STORED_RESULTS.format(table='results')}),
         u AS ({STORED_RESULTS.format(table='result_updates')})
    SELECT {RESULT_COLUMNS} FROM s
    WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.resultId = s.resultId AND u.raceId = s.raceId)
    UNION ALL SELECT {RESULT_COLUMNS} FROM u"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_apply_result_updates(spark, data_root, folder):
    raw_dir = os.path.join(data_root, folder)
    df = store.apply_result_updates(spark, raw_dir)
    assert spark_rows(without(df, "ingestion_date", "data_source")) == sql_rows(raw_dir, MERGED)


def test_results_partition_overwrite(spark, small_dir):
    raw_dir = small_dir
    df = store.results_partition_overwrite(spark, raw_dir)
    sql = f"""
        WITH s AS ({STORED_RESULTS.format(table='results')}),
             u AS ({STORED_RESULTS.format(table='result_updates')})
        SELECT {RESULT_COLUMNS} FROM s WHERE raceId NOT IN (SELECT raceId FROM u WHERE raceId IS NOT NULL)
          AND (raceId IS NOT NULL OR NOT EXISTS (SELECT 1 FROM u WHERE raceId IS NULL))
        UNION ALL SELECT {RESULT_COLUMNS} FROM u"""
    assert spark_rows(without(df, "ingestion_date", "data_source")) == sql_rows(raw_dir, sql)


def test_scored_upsert_twice_sets_audit_dates(spark, small_dir):
    raw_dir = small_dir
    df = presentation.scored_results_upsert(spark, raw_dir)
    scored = presentation.scored_results(spark, raw_dir).withColumn("points", F.col("points").cast("int"))
    assert spark_rows(without(df, "created_date", "updated_date")) == spark_rows(scored)
    dates = df.agg(F.count_distinct("created_date"), F.count_distinct("updated_date"),
                   F.count(F.when(F.col("updated_date") <= F.col("created_date"), 1)),
                   F.count("updated_date"), F.count(F.lit(1))).first()
    assert dates[0] == 1 and dates[1] == 1 and dates[2] == 0 and dates[3] == dates[4]


def rescored(spark, raw_dir):
    """Scored rows after the later delivery, as the presentation table stores them."""
    dimensions = [processed(spark, raw_dir, table) for table in ("drivers", "constructors", "races")]
    scored = presentation.score_results(store.apply_result_updates(spark, raw_dir), *dimensions)
    return scored.withColumn("points", F.col("points").cast("int"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scored_rebuild_holds_exactly_the_current_rows(spark, data_root, folder):
    raw_dir = os.path.join(data_root, folder)
    df = presentation.scored_results_rebuild(spark, raw_dir)
    assert df.where(F.col("updated_date").isNotNull() | F.col("created_date").isNull()).count() == 0
    assert spark_rows(without(df, "created_date", "updated_date")) == spark_rows(rescored(spark, raw_dir))


@pytest.mark.parametrize("reissued", [False, True])
def test_second_presentation_merge_updates_or_refuses(spark, scratch_dir, reissued):
    table = presentation.presentation_table(scratch_dir)
    columns = "race_year int, team_name string, driver_id long, driver_name string, race_id long, position int, " \
              "points double, calculated_points int"
    first = [(2000, "t", 1, "a", 1, 1, 10.0, 10), (2000, "t", 2, "b", 1, 2, 7.5, 9)]
    later = [(2001, "u", 1, "c", 1, 3, 4.5, 8), (2000, "t", 3, "d", 1, 1, 10.0, 10)] + \
        [(2001, "u", 1, "c", 1, 4, 3.0, 7)] * reissued
    presentation.merge_scored(table, spark.createDataFrame(first, columns))
    if reissued:
        with pytest.raises(MergeConflict):
            presentation.merge_scored(table, spark.createDataFrame(later, columns))
        expected = [(2000, "t", 1, "a", 1, 1, 10, 10), (2000, "t", 2, "b", 1, 2, 7, 9)]
    else:
        presentation.merge_scored(table, spark.createDataFrame(later, columns))
        expected = [(2000, "t", 1, "a", 1, 3, 4, 8), (2000, "t", 2, "b", 1, 2, 7, 9), (2000, "t", 3, "d", 1, 1, 10, 10)]
    assert spark_rows(without(table.read(spark), "created_date", "updated_date")) == normalise(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_after_updates_merges_by_driver_and_race(spark, data_root, folder):
    raw_dir = os.path.join(data_root, folder)
    first = presentation.scored_results(spark, raw_dir).withColumn("points", F.col("points").cast("int"))
    stored = {(r.driver_id, r.race_id): r.asDict() for r in first.collect()}
    later = [r.asDict() for r in rescored(spark, raw_dir).collect()]
    matches = Counter((r["driver_id"], r["race_id"]) for r in later)
    if not any(n > 1 and key in stored for key, n in matches.items()):
        for row in later:
            kept = stored.setdefault((row["driver_id"], row["race_id"]), row)
            kept.update({c: row[c] for c in ("position", "points", "calculated_points")})
    after = without(presentation.scored_results_after_updates(spark, raw_dir), "created_date", "updated_date")
    assert spark_rows(after) == normalise(tuple(r[c] for c in after.columns) for r in stored.values())


def test_whole_overwrite_drops_absent_seasons(spark, small_dir, scratch_dir):
    table = store.run_load(spark, SPECS["races"], small_dir, scratch_dir)
    seasons = sorted(r.race_year for r in table.read(spark).select("race_year").distinct().collect())
    table.overwrite(processed(spark, small_dir, "races").where(F.col("race_year") > seasons[0]))
    assert sorted(r.race_year for r in table.read(spark).select("race_year").distinct().collect()) == seasons[1:]


@pytest.fixture(scope="module")
def csv_dir(spark, data_root):
    """The smallest feeds as CSV files with a header."""
    folder = tempfile.mkdtemp(prefix="paddock-csv-")
    for table in quality.RAW_TABLES:
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{table}.parquet")).write \
            .options(header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false") \
            .csv(f"{folder}/{table}.csv")
    return folder


def test_csv_feeds_load_like_parquet(spark, small_dir, csv_dir, scratch_dir):
    quality.assert_raw_schemas(spark, csv_dir, "csv")
    by_csv = refresh.run_loads(spark, csv_dir, f"{scratch_dir}/csv", file_format="csv")
    for name, table in refresh.run_loads(spark, small_dir, f"{scratch_dir}/parquet").items():
        expected = without(table.read(spark), "ingestion_date")
        assert spark_rows(without(by_csv[name].read(spark), "ingestion_date")) == spark_rows(expected), name


def test_csv_null_mark(spark, scratch_dir):
    with open(f"{scratch_dir}/constructors.csv", "w") as file:
        file.write("constructorId,constructorRef,name,nationality,url\n\\N,ref,\\N,,u\n")
    row = read_raw(spark, scratch_dir, "constructors", "csv").first()
    assert tuple(row) == (None, "ref", "\\N", None, "u")


def test_refresh_command_continues_a_run_over_csv(spark, csv_dir, scratch_dir):
    roots = [os.path.join(scratch_dir, n) for n in ("processed", "presentation", "reports")]
    command = ["refresh", csv_dir, *roots, "--format", "csv", "--run-id", "run-1"]
    main(command)
    results = store.table_for(spark, roots[0], SPECS["results"])
    board = presentation.presentation_table(roots[1])
    before = spark_rows(results.read(spark)), spark_rows(board.read(spark))
    main(command)
    assert (spark_rows(results.read(spark)), spark_rows(board.read(spark))) == before


def test_standings_over_stored_tables(spark, small_dir, scratch_dir):
    for name in ("results", "races"):
        store.run_load(spark, SPECS[name], small_dir, scratch_dir)
    store.name_tables(spark, scratch_dir)
    stored = standings.season_standings(spark.table("results"), spark.table("races"))
    assert spark_rows(stored) == spark_rows(standings.season_driver_standings(spark, small_dir))


def test_full_refresh_equals_report(spark, raw_dir):
    got = refresh.full_refresh_run(spark, raw_dir)
    assert got.columns == ["race_year", "driver_name", "total_races", "total_points", "avg_points"]
    assert spark_rows(got) == spark_rows(reports.dominant_driver_trend(spark, raw_dir))


def test_full_refresh_names_failing_step(spark, raw_dir, scratch_dir):
    with pytest.raises(refresh.StepFailed) as err:
        refresh.full_refresh(spark, os.path.join(scratch_dir, "missing"), f"{scratch_dir}/p",
                             f"{scratch_dir}/q", f"{scratch_dir}/r")
    assert err.value.step == "raw_schema_check"


@pytest.mark.parametrize("stop_at", ["circuits", "results", "qualifying"])
def test_resume_after_stop_matches_clean_run(spark, small_dir, scratch_dir, stop_at):
    resumed = {r.table_name: r.row_count for r in
               refresh.resume_loads_after_stop(spark, small_dir, stop_at=stop_at).collect()}
    clean = refresh.run_loads(spark, small_dir, f"{scratch_dir}/clean")
    assert resumed == {name: t.read(spark).count() for name, t in clean.items()}


def test_restart_skips_finished_loads(spark, small_dir, scratch_dir):
    root = f"{scratch_dir}/store"
    tables = refresh.run_loads(spark, small_dir, root, run_id="run-1")
    before = {n: t.read(spark).select(F.max("ingestion_date")).first()[0] for n, t in tables.items()}
    refresh.run_loads(spark, small_dir, root, run_id="run-1")
    after = {n: t.read(spark).select(F.max("ingestion_date")).first()[0] for n, t in tables.items()}
    assert before == after


def test_raw_schema_check_all_ok(spark, raw_dir):
    rows = quality.raw_schema_check(spark, raw_dir).collect()
    assert len(rows) == sum(len(s.fields) for s in quality.RAW_SCHEMAS.values())
    assert all(r.ok for r in rows)


def test_raw_schema_check_flags_changes(spark, scratch_dir, raw_dir):
    df = spark.read.parquet(os.path.join(raw_dir, "circuits.parquet"))
    for table in quality.RAW_TABLES:
        src = spark.read.parquet(os.path.join(raw_dir, f"{table}.parquet"))
        if table == "circuits":
            src = df.drop("url").withColumn("alt", F.col("alt").cast("string")).withColumn("extra", F.lit(1))
        src.limit(5).write.parquet(os.path.join(scratch_dir, f"{table}.parquet"))
    bad = {(r.table_name, r.column_name): r for r in quality.raw_schema_check(spark, scratch_dir).collect()
           if not r.ok}
    assert set(bad) == {("circuits", "url"), ("circuits", "alt"), ("circuits", "extra")}
    assert bad[("circuits", "url")].found_type is None and bad[("circuits", "extra")].expected_type is None
    with pytest.raises(quality.RawSchemaMismatch):
        quality.assert_raw_schemas(spark, scratch_dir)


def test_quality_limits(spark, raw_dir):
    report = quality.results_quality_report(spark, raw_dir)
    assert {r.check_name for r in report.collect()} == set(quality.QUALITY_CHECKS)
    with pytest.raises(quality.QualityLimitExceeded):
        quality.enforce_limits(report, {"rows": 0})
    assert quality.enforce_limits(report, {"rows": 10**9}, on_excess="warn") == []


def test_full_refresh_stops_on_quality_limit(spark, small_dir, scratch_dir):
    with pytest.raises(refresh.StepFailed) as err:
        refresh.full_refresh(spark, small_dir, f"{scratch_dir}/p", f"{scratch_dir}/q", f"{scratch_dir}/r",
                             quality_limits={"rows": 0})
    assert err.value.step == "results_quality_report"
    assert not os.path.exists(f"{scratch_dir}/p/circuits")


def test_quarantine_and_load_split_the_races(spark, raw_dir, scratch_dir):
    loaded, quarantined = quality.load_races_with_quarantine(
        spark, raw_dir, f"{scratch_dir}/p", f"{scratch_dir}/q")
    good = {r.race_id for r in loaded.read(spark).select("race_id").collect()}
    bad = {r.race_id for r in quarantined.read(spark).select("race_id").collect()}
    every = {r[0] for r in spark.read.parquet(os.path.join(raw_dir, "races.parquet")).select("raceId").collect()}
    assert good.isdisjoint(bad) and good | bad == every
    assert loaded.read(spark).where(F.col("race_timestamp").isNull()).count() == 0
