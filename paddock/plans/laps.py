"""Lap-feed analytics: race pace, fastest laps, leaders, position changes, gaps.

The lap feed is the largest table.  Every job here first counts exact
repeated rows once, so each (race, driver, lap) has one row.  Most group by race or by (race, driver), so the lap
rows are hash-partitioned by race before the de-duplication: the same
partitioning then serves the de-duplication and every later per-race or
per-(race, driver) step, and the plan shuffles the lap rows once.  Driver 1
(the hot key of this feed) never forms a group on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.base import raw, stored_results_raw
from paddock.sources.raw import read_raw


# The lap feed promises that rows equal in these columns are copies, so
# de-duplicating on them gives exactly the distinct rows, without comparing
# (or reading) the lap-time text.
LAP_KEY = ["raceId", "driverId", "lap"]


#: Lap rows that one task sorts and groups, about, however large the feed is.
ROWS_PER_TASK = 500_000


def by_race(laps: DataFrame, feed: DataFrame) -> DataFrame:
    """``laps`` hash-partitioned by race, in more parts than usual if the ``feed`` they are from is large.

    With a fixed number of parts the memory of a task would grow with the feed.
    Counting a whole Parquet feed reads only the files' footers.
    """
    parts = feed.count() // ROWS_PER_TASK + 1
    usual = int(laps.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return laps.repartition(parts, "raceId") if parts > usual else laps.repartition("raceId")


def race_partitioned_laps(spark: SparkSession, raw_dir: str, timed_only: bool = False) -> DataFrame:
    """Lap rows, exact repeats once, hash-partitioned by race."""
    laps = feed = read_raw(spark, raw_dir, "lap_times")
    if timed_only:
        laps = laps.where(F.col("milliseconds").isNotNull())
    return by_race(laps, feed).dropDuplicates(LAP_KEY)


def fastest_lap_per_race(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every lap equal to its race's fastest recorded time (ties give several rows).

    The minimum is taken before anything is shuffled, and only the laps that reach it are de-duplicated.
    """
    laps = read_raw(spark, raw_dir, "lap_times").where(F.col("milliseconds").isNotNull())
    best = laps.groupBy("raceId").agg(F.min("milliseconds").alias("milliseconds"))
    return laps.select(*LAP_KEY, "milliseconds").join(best, ["raceId", "milliseconds"]).dropDuplicates(LAP_KEY).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "milliseconds")


def circuit_lap_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All-time fastest lap per circuit, with race, season, driver and lap.

    A circuit record is necessarily a race best, so only race-best laps are
    joined to the race list: the join sees a few rows per race instead of
    the whole lap feed.
    """
    race_best = fastest_lap_per_race(spark, raw_dir)
    races = raw(spark, raw_dir, "races").select(
        F.col("raceId").alias("race_id"), F.col("circuitId").alias("circuit_id"),
        F.col("year").alias("race_year"))
    rows = race_best.join(races, "race_id")
    record = F.min("milliseconds").over(Window.partitionBy("circuit_id"))
    return (rows.withColumn("record", record).where(F.col("milliseconds") == F.col("record"))
            .select("circuit_id", "milliseconds", "race_id", "race_year", "driver_id", "lap"))


def driver_race_pace(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per (race, driver): distinct laps with a time, best and mean lap time."""
    laps = race_partitioned_laps(spark, raw_dir, timed_only=True)
    return laps.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("laps"),
        F.min("milliseconds").alias("best_ms"),
        F.avg("milliseconds").alias("mean_ms"),
    )


def laps_led(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per (race, driver): distinct recorded laps completed in first place."""
    laps = read_raw(spark, raw_dir, "lap_times").where(F.col("position") == 1)
    return laps.repartition("raceId").dropDuplicates(LAP_KEY).groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("laps_led"))


def lap_position_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Places gained and lost between consecutive recorded laps, per (race, driver)."""
    laps = race_partitioned_laps(spark, raw_dir)
    w = Window.partitionBy("raceId", "driverId").orderBy("lap")
    prev_lap = F.lag("lap").over(w)
    prev_pos = F.lag("position").over(w)
    paired = laps.select(
        "raceId", "driverId", "position", prev_pos.alias("prev_pos"),
        ((prev_lap == F.col("lap") - 1) & F.col("position").isNotNull() & prev_pos.isNotNull())
        .alias("is_pair"),
    )
    delta = F.col("prev_pos") - F.col("position")
    return paired.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.when(F.col("is_pair"), 1)).alias("pairs"),
        F.coalesce(F.sum(F.when(F.col("is_pair"), F.greatest(delta, F.lit(0)))), F.lit(0))
        .cast("bigint").alias("places_gained"),
        F.coalesce(F.sum(F.when(F.col("is_pair"), F.greatest(-delta, F.lit(0)))), F.lit(0))
        .cast("bigint").alias("places_lost"),
    )


def gap_to_leader_per_lap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Elapsed time after each lap and the gap to the quickest recorded driver at that lap.

    Elapsed time is defined only while every lap from 1 on is present with a
    time: the running count of timed laps 1..n must equal n.
    """
    laps = race_partitioned_laps(spark, raw_dir)
    upto = Window.partitionBy("raceId", "driverId").orderBy("lap").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = F.col("milliseconds").isNotNull() & (F.col("lap") >= 1)
    elapsed = laps.select(
        "raceId", "driverId", "lap",
        F.sum(F.when(counted, F.col("milliseconds").cast("bigint"))).over(upto).alias("elapsed_ms"),
        F.count(F.when(counted, 1)).over(upto).alias("timed_laps"),
    ).where((F.col("lap") >= 1) & (F.col("timed_laps") == F.col("lap")))
    lead = F.min("elapsed_ms").over(Window.partitionBy("raceId", "lap"))
    return elapsed.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
        "elapsed_ms", (F.col("elapsed_ms") - lead).alias("gap_ms"))


def lap_time_quantiles_by_circuit(spark: SparkSession, raw_dir: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile lap time per circuit, exact lap count.

    ``percentile_approx`` keeps a mergeable sketch per group, so a circuit
    with a huge history is combined map-side and never gathered in one task.
    Its rank error is at most n / ``accuracy``.
    """
    laps = race_partitioned_laps(spark, raw_dir, timed_only=True).select("raceId", "milliseconds")
    races = raw(spark, raw_dir, "races").select("raceId", F.col("circuitId").alias("circuit_id"))
    q = F.percentile_approx("milliseconds", [0.5, 0.9, 0.99], accuracy)
    return laps.join(races, "raceId").groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("laps"), q.alias("q")).select(
        "circuit_id", "laps",
        F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms"))


def lap_sum_vs_result_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each timed result next to the sum of its recorded laps, when laps 1..laps are all there."""
    laps = race_partitioned_laps(spark, raw_dir)
    per_entry = laps.groupBy("raceId", "driverId").agg(
        F.count(F.lit(1)).alias("laps_recorded"),
        F.count("milliseconds").alias("timed"),
        F.min("lap").alias("first_lap"),
        F.max("lap").alias("last_lap"),
        F.sum(F.col("milliseconds").cast("bigint")).alias("lap_sum"),
    )
    results = stored_results_raw(spark, raw_dir).where(F.col("milliseconds").isNotNull()).select(
        "raceId", "driverId", "milliseconds", "laps")
    joined = results.join(per_entry, ["raceId", "driverId"], "left")
    complete = (
        (F.col("laps_recorded") == F.col("laps")) & (F.col("timed") == F.col("laps")) & (F.col("first_lap") == 1)
        & (F.col("last_lap") == F.col("laps"))
    )
    lap_sum = F.when(complete, F.col("lap_sum"))
    return joined.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        F.col("milliseconds").alias("result_ms"), "laps",
        F.coalesce(F.col("laps_recorded"), F.lit(0)).alias("laps_recorded"),
        lap_sum.alias("lap_sum_ms"),
        (lap_sum - F.col("milliseconds")).alias("diff_ms"),
    )


def slow_lap_outliers(spark: SparkSession, raw_dir: str, factor: float = 1.3) -> DataFrame:
    """Laps slower than ``factor`` times the driver's median lap in that race."""
    laps = race_partitioned_laps(spark, raw_dir, timed_only=True)
    median = F.median("milliseconds").over(Window.partitionBy("raceId", "driverId"))
    return (laps.withColumn("median_ms", median.cast("double"))
            .where(F.col("milliseconds") > F.lit(factor) * F.col("median_ms"))
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                    "lap", "milliseconds", "median_ms"))


def first_lap_gains(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Places gained from the grid slot to the end of lap 1."""
    lap1 = race_partitioned_laps(spark, raw_dir).where(
        (F.col("lap") == 1) & F.col("position").isNotNull()).select(
        "raceId", "driverId", F.col("position").alias("lap1_position"))
    results = stored_results_raw(spark, raw_dir).where(F.col("grid") >= 1).select(
        "raceId", "driverId", "grid")
    return results.join(lap1, ["raceId", "driverId"]).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "grid",
        "lap1_position", (F.col("grid") - F.col("lap1_position")).alias("gain"))


def repeated_lap_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lap records delivered more than once: copies and differing versions.

    First per distinct row (NULLs group together), then per lap key, over one
    partitioning by that key.
    """
    laps = read_raw(spark, raw_dir, "lap_times").repartition(*LAP_KEY)
    versions = laps.groupBy(*laps.columns).agg(F.count(F.lit(1)).alias("n"))
    return versions.groupBy(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions")
    ).where(F.col("copies") >= 2)


def neutralised_periods(spark: SparkSession, raw_dir: str, factor: float = 1.2, fewest_drivers: int = 3) -> DataFrame:
    """Runs of laps on which the whole field was slow, as behind a safety car.

    A lap counts when at least ``fewest_drivers`` have a time on it and the
    median of their times, each over the driver's own median in the race, is at
    least ``factor``.
    """
    own = F.median("milliseconds").over(Window.partitionBy("raceId", "driverId"))
    slow = race_partitioned_laps(spark, raw_dir, timed_only=True).withColumn("own", own).where("own != 0") \
        .groupBy("raceId", "lap").agg(F.count("*").alias("drivers"), F.median(F.col("milliseconds") / F.col("own")).alias("slowness")) \
        .where((F.col("drivers") >= fewest_drivers) & (F.col("slowness") >= factor))
    # Consecutive laps keep the same distance to their row number.
    run = F.col("lap") - F.row_number().over(Window.partitionBy("raceId").orderBy("lap"))
    return slow.withColumn("run", run).groupBy("raceId", "run").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count("*").cast("int").alias("laps")).select(
        F.col("raceId").alias("race_id"), "first_lap", "last_lap", "laps")


def on_track_passes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How often each driver passed each other one on track, and in how many races.

    A pass is a change of order between two consecutive laps of both drivers. It
    does not count when either stopped on one of the two laps. Only cars on the
    same lap of the same race are compared.
    """
    feed = read_raw(spark, raw_dir, "lap_times")
    laps = by_race(feed.where(F.col("position").isNotNull()), feed).dropDuplicates(LAP_KEY)
    w = Window.partitionBy("raceId", "driverId").orderBy("lap")
    moved = laps.select(*LAP_KEY, "position", F.when(F.lag("lap").over(w) == F.col("lap") - 1, F.lag("position").over(w))
                        .alias("before")).where(F.col("before").isNotNull())
    stopped = read_raw(spark, raw_dir, "pit_stops").select(
        "raceId", "driverId", F.explode(F.array("lap", F.col("lap") + 1)).alias("lap"))
    racing = moved.join(stopped, LAP_KEY, "left_anti")
    other = racing.select("raceId", "lap", F.col("driverId").alias("passed_driver_id"),
                          F.col("position").alias("other_position"), F.col("before").alias("other_before"))
    passes = racing.join(other, ["raceId", "lap"]).where(
        (F.col("before") > F.col("other_before")) & (F.col("position") < F.col("other_position")))
    return passes.groupBy(F.col("driverId").alias("driver_id"), "passed_driver_id", "raceId").agg(F.count("*").alias("n")) \
        .groupBy("driver_id", "passed_driver_id").agg(F.sum("n").alias("passes"), F.count("*").alias("races"))
