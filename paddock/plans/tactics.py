"""What pit stops did to the race: undercuts, pace lost over a stint, and recurring plans of stops."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.plans.laps import LAP_KEY, race_partitioned_laps
from paddock.plans.pits import pit_stints
from paddock.sources.raw import read_raw


def stop_laps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each driver's distinct stop laps in every race."""
    return read_raw(spark, raw_dir, "pit_stops").select(*LAP_KEY).distinct()


def undercut_attempts(spark: SparkSession, raw_dir: str, laps_apart: int = 5, places: int = 3) -> DataFrame:
    """Stops made up to ``laps_apart`` laps before that of a rival up to ``places`` ahead, and who was ahead afterwards.

    Neither may stop again until the lap after the rival's stop.  Every join is
    on equal keys: a stop is compared only with the cars on the places just
    ahead, and with their stops on the laps just after.
    """
    place = read_raw(spark, raw_dir, "lap_times").where(F.col("position").isNotNull()) \
        .select(*LAP_KEY, "position").dropDuplicates(LAP_KEY)
    order = Window.partitionBy("raceId", "driverId").orderBy("lap")
    stops = stop_laps(spark, raw_dir).withColumn("earlier", F.lag("lap").over(order)).withColumn("later", F.lead("lap").over(order))

    first = stops.select("raceId", "driverId", F.col("lap").alias("stop"), "later", (F.col("lap") - 1).alias("lap")) \
        .join(place, LAP_KEY).withColumn("places_behind", F.explode(F.sequence(F.lit(1), F.lit(places)))) \
        .withColumn("position", F.col("position") - F.col("places_behind"))
    ahead = place.withColumnRenamed("driverId", "rival")
    rivals = first.join(ahead, ["raceId", "lap", "position"]).select(
        "raceId", "driverId", "stop", "later", "rival", "places_behind",
        F.explode(F.sequence(F.col("stop") + 1, F.col("stop") + laps_apart)).alias("rival_stop"))
    second = stops.select("raceId", F.col("driverId").alias("rival"), F.col("lap").alias("rival_stop"),
                          F.col("earlier").alias("rival_earlier"), F.col("later").alias("rival_later"))
    after = F.col("rival_stop") + 1
    attempts = rivals.join(second, ["raceId", "rival", "rival_stop"]).where(
        (F.col("later").isNull() | (F.col("later") > after)) & (F.col("rival_later").isNull() | (F.col("rival_later") > after))
        & (F.col("rival_earlier").isNull() | (F.col("rival_earlier") < F.col("stop")))).withColumn("lap", after)

    own = place.withColumnRenamed("position", "own_place")
    other = place.select("raceId", F.col("driverId").alias("rival"), "lap", F.col("position").alias("rival_place"))
    return attempts.join(own, LAP_KEY, "left").join(other, ["raceId", "rival", "lap"], "left").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), F.col("stop").alias("lap"),
        F.col("rival").alias("rival_id"), F.col("rival_stop").alias("rival_lap"), "places_behind",
        (F.col("own_place") < F.col("rival_place")).alias("ahead_after"))


def median_slope(points: str) -> Column:
    """The median slope between any two of an array of (x, y), sorted by distinct x; unmoved by single outliers."""
    def middle(slopes: Column) -> Column:
        n = F.size(slopes)
        return (F.get(slopes, F.floor((n - 1) / 2).cast("int")) + F.get(slopes, F.floor(n / 2).cast("int"))) / 2

    slopes = F.flatten(F.transform(points, lambda a, at: F.transform(
        F.slice(points, at + 2, F.size(points)), lambda b: (b["y"] - a["y"]) / (b["x"] - a["x"]))))
    # The array of one element lets the slopes be computed and sorted once.
    return F.get(F.transform(F.array(F.array_sort(slopes)), middle), F.lit(0))


def stint_pace_loss(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Milliseconds that a driver lost per lap over each stint, as the median slope between its timed laps.

    Lap 1 and laps with a stop don't count; stints with fewer than two laps left are not listed.
    """
    laps = race_partitioned_laps(spark, raw_dir, timed_only=True).where("lap <> 1") \
        .join(stop_laps(spark, raw_dir), LAP_KEY, "left_anti") \
        .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), F.col("lap").alias("x"),
                F.col("milliseconds").cast("double").alias("y"))
    stints = pit_stints(spark, raw_dir).drop("laps")
    # A driver has few stints in a race, and a stint no more laps than the race.
    timed = laps.join(stints, ["race_id", "driver_id"]).where(F.col("x").between(F.col("start_lap"), F.col("end_lap"))) \
        .groupBy(*stints.columns).agg(F.array_sort(F.collect_list(F.struct("x", "y"))).alias("points")).where(F.size("points") >= 2)
    return timed.select(*stints.columns, F.size("points").cast("bigint").alias("timed_laps"), median_slope("points").alias("loss_ms"))


def stop_plans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each driver's stops in a race as the tenths of the race they fell in, in lap order (``plan``)."""
    length = read_raw(spark, raw_dir, "results").groupBy("raceId").agg(F.max("laps").alias("length")).where("length > 0")
    part = F.ceil(10 * F.col("lap") / F.col("length")).cast("int")
    return stop_laps(spark, raw_dir).join(length, "raceId").groupBy("raceId", "driverId") \
        .agg(F.array_sort(F.collect_list(part)).alias("plan"))


def frequent_stop_plans(spark: SparkSession, raw_dir: str, percent: int = 1) -> DataFrame:
    """Sequences of early, middle and late stops that occur, gaps allowed, in at least ``percent`` % of all plans."""
    plans = stop_plans(spark, raw_dir).select(F.transform("plan", lambda part: F.array(part)).alias("sequence")).persist()
    try:
        size = plans.agg(F.count("*").alias("plans"), F.max(F.size("sequence")).alias("stops")).first()
        # Half a plan less than asked for, so that rounding loses no pattern; the exact bound follows.
        least = max(percent / 100 - 0.5 / max(size.plans, 1), 0.0)
        found = PrefixSpan(minSupport=least, maxPatternLength=size.stops or 1).findFrequentSequentialPatterns(plans)
        return found.where(F.col("freq") * 100 >= percent * size.plans).select(
            F.flatten("sequence").alias("pattern"), F.col("freq").alias("plans"), (F.col("freq") / float(size.plans or 1)).alias("share"))
    finally:
        plans.unpersist()
