"""Championship tables, careers, winners and the race calendar.

All of these start from the stored results (one row per race and driver,
the lowest result id) and the race list.  Groupings are per season, driver,
team or circuit and aggregate map-side before the shuffle; rankings are
partitioned per season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.racing import full_name, safe_ratio
from paddock.plans.base import race_years, raw, stored_results_raw


def _with_season(spark: SparkSession, raw_dir: str) -> DataFrame:
    races = raw(spark, raw_dir, "races").select(
        "raceId", F.col("year").alias("race_year"), F.col("date").alias("race_date"))
    return stored_results_raw(spark, raw_dir).join(races, "raceId")


def _driver_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    return raw(spark, raw_dir, "drivers").select(
        "driverId", full_name("forename", "surname").alias("driver_name"))


def _wins() -> F.Column:
    return F.count(F.when(F.col("position") == 1, 1))


def season_standings(results: DataFrame, races: DataFrame, entrant: str = "driver_id") -> DataFrame:
    """Per season: points, wins, entries and standing (shared ranks) of each driver, or each team over all its cars.

    ``results`` and ``races`` are processed tables; results without a driver or a known race do not count.
    """
    totals = results.where("driver_id is not null").join(races.select("race_id", "race_year"), "race_id") \
        .groupBy("race_year", entrant).agg(
            F.sum("points").alias("points"), _wins().alias("wins"), F.count(F.lit(1)).alias("entries"))
    standing = F.rank().over(Window.partitionBy("race_year").orderBy(F.col("points").desc()))
    return totals.withColumn("standing", standing)


def _standings_from_raw(spark: SparkSession, raw_dir: str, entrant: str) -> DataFrame:
    results = stored_results_raw(spark, raw_dir).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"), "position", "points")
    return season_standings(results, race_years(spark, raw_dir).withColumnRenamed("raceId", "race_id"), entrant)


def season_driver_standings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per season: each driver's points, wins, entries and standing (shared ranks)."""
    return _standings_from_raw(spark, raw_dir, "driver_id")


def season_constructor_standings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per season: each team's points over all its cars, wins, entries and standing."""
    return _standings_from_raw(spark, raw_dir, "constructor_id")


def season_champions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Drivers on top of each season's standings; a shared first place gives several rows."""
    top = season_driver_standings(spark, raw_dir).where(F.col("standing") == 1)
    names = _driver_names(spark, raw_dir).withColumnRenamed("driverId", "driver_id")
    return top.join(names, "driver_id", "left").select(
        "race_year", "driver_id", "driver_name", "points", "wins")


def points_progression(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running season points of every driver after each race entered (by date, then race id)."""
    rows = _with_season(spark, raw_dir)
    upto = Window.partitionBy("driverId", "race_year").orderBy("race_date", "raceId").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return rows.select(
        "race_year", F.col("driverId").alias("driver_id"), F.col("raceId").alias("race_id"),
        "race_date", F.sum("points").over(upto).alias("points_to_date"))


def race_winners(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Winner of every race with season, race, driver and team names."""
    races = raw(spark, raw_dir, "races").select(
        "raceId", F.col("year").alias("race_year"), F.col("name").alias("race_name"))
    teams = raw(spark, raw_dir, "constructors").select("constructorId", F.col("name").alias("team_name"))
    winners = stored_results_raw(spark, raw_dir).where(F.col("position") == 1)
    return (winners.join(races, "raceId")
            .join(_driver_names(spark, raw_dir), "driverId", "left")
            .join(teams, "constructorId", "left")
            .select(F.col("raceId").alias("race_id"), "race_year", "race_name",
                    F.col("driverId").alias("driver_id"), "driver_name",
                    F.col("constructorId").alias("constructor_id"), "team_name"))


def race_classification(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The full result sheet of every race, ordered by race and classification order."""
    races = raw(spark, raw_dir, "races").select(
        "raceId", F.col("year").alias("race_year"), F.col("name").alias("race_name"))
    teams = raw(spark, raw_dir, "constructors").select("constructorId", F.col("name").alias("team_name"))
    return (stored_results_raw(spark, raw_dir).join(races, "raceId")
            .join(_driver_names(spark, raw_dir), "driverId", "left")
            .join(teams, "constructorId", "left")
            .select(F.col("raceId").alias("race_id"), "race_year", "race_name",
                    F.col("positionOrder").alias("position_order"),
                    F.col("positionText").alias("position_text"),
                    F.col("driverId").alias("driver_id"), "driver_name", "team_name",
                    "laps", "time", "points")
            .orderBy("race_id", "position_order"))


def _career(spark: SparkSession, raw_dir: str) -> DataFrame:
    years = raw(spark, raw_dir, "races").select("raceId", F.col("year").alias("race_year"))
    return stored_results_raw(spark, raw_dir).join(years, "raceId", "left")


def driver_career_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Career totals per driver: starts, wins, podiums, poles, classified finishes, points, seasons."""
    return _career(spark, raw_dir).groupBy(F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("starts"),
        _wins().alias("wins"),
        F.count(F.when(F.col("position").between(1, 3), 1)).alias("podiums"),
        F.count(F.when(F.col("grid") == 1, 1)).alias("poles"),
        F.count("position").alias("classified"),
        F.sum("points").alias("points"),
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"),
    )


def constructor_career_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Totals per team: entries, wins, podiums, points, seasons entered, first and last season."""
    return _career(spark, raw_dir).groupBy(F.col("constructorId").alias("constructor_id")).agg(
        F.count(F.lit(1)).alias("entries"),
        _wins().alias("wins"),
        F.count(F.when(F.col("position").between(1, 3), 1)).alias("podiums"),
        F.sum("points").alias("points"),
        F.count_distinct("race_year").alias("seasons"),
        F.min("race_year").alias("first_year"),
        F.max("race_year").alias("last_year"),
    )


def _numbered_in_date_order(rows: DataFrame, key: str, flag: str | None = None) -> DataFrame:
    """Number each row within ``key`` by (race_date, raceId), counting only ``flag`` rows if given.

    A key with a very long history (driver 1 enters every race) is not
    sorted in one task: rows are numbered within (key, year of the date),
    and each year's offset is the running total of the key's earlier years,
    a window over one row per year.
    """
    counted = rows if flag is None else rows.where(F.col(flag))
    name = "n_all" if flag is None else f"n_{flag}"
    with_year = counted.withColumn("date_year", F.substring("race_date", 1, 4))
    in_year = Window.partitionBy(key, "date_year").orderBy("race_date", "raceId")
    numbered = with_year.withColumn("k", F.row_number().over(in_year))
    years = with_year.groupBy(key, "date_year").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(key).orderBy("date_year").rowsBetween(Window.unboundedPreceding, -1)
    offsets = years.select(key, "date_year", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return numbered.join(offsets, [key, "date_year"]).withColumn(
        name, F.col("offset") + F.col("k")).drop("k", "offset", "date_year")


def win_streaks(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each winner's longest run of consecutive entries won (the earliest among equals).

    Gaps and islands: number a driver's entries in date order, and its wins
    in the same order; along a run of wins, (entry number - win number)
    stays constant.  Numbering goes by year and then adds each year's
    offset, so no driver's whole career is sorted in one task; runs and the
    best run per driver are plain aggregations.
    """
    rows = _with_season(spark, raw_dir).select(
        "driverId", "raceId", "race_date", (F.col("position") == 1).alias("won"))
    entries = _numbered_in_date_order(rows, "driverId")
    wins = _numbered_in_date_order(entries.withColumn("won", F.coalesce("won", F.lit(False))),
                                   "driverId", "won")
    runs = wins.withColumn("island", F.col("n_all") - F.col("n_won")).groupBy("driverId", "island").agg(
        F.count(F.lit(1)).alias("longest_streak"),
        F.min_by("raceId", "n_all").alias("start_race_id"),
        F.max_by("raceId", "n_all").alias("end_race_id"),
        F.min("n_all").alias("first_entry"),
    )
    best = runs.groupBy("driverId").agg(F.min(F.struct(
        (-F.col("longest_streak")).alias("neg_len"), "first_entry", "longest_streak",
        "start_race_id", "end_race_id")).alias("b"))
    return best.select(F.col("driverId").alias("driver_id"), "b.longest_streak", "b.start_race_id",
                       "b.end_race_id")


def grid_to_finish_gain(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Average and best places gained from grid slot to finishing place, per driver."""
    rows = stored_results_raw(spark, raw_dir).where((F.col("grid") >= 1) & (F.col("position") >= 1))
    gain = F.col("grid") - F.col("position")
    return rows.groupBy(F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("counted"), F.avg(gain).alias("avg_gain"),
        F.max(gain).alias("best_gain"))


def pole_conversion_by_circuit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per circuit: starts from the first grid slot and how many ended in a win."""
    races = raw(spark, raw_dir, "races").select("raceId", F.col("circuitId").alias("circuit_id"))
    circuits = raw(spark, raw_dir, "circuits").select(
        F.col("circuitId").alias("circuit_id"), F.col("name").alias("circuit_name"))
    poles = stored_results_raw(spark, raw_dir).where(F.col("grid") == 1).join(races, "raceId")
    counts = poles.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("poles"), _wins().alias("pole_wins"))
    return counts.join(circuits, "circuit_id", "left").select(
        "circuit_id", "circuit_name", "poles", "pole_wins",
        safe_ratio("pole_wins", "poles").alias("conversion_rate"))


def nationality_wins(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Race wins and distinct winning drivers per driver nationality (as stored)."""
    drivers = raw(spark, raw_dir, "drivers").select("driverId", "nationality")
    wins = stored_results_raw(spark, raw_dir).where(F.col("position") == 1).join(drivers, "driverId")
    return wins.groupBy("nationality").agg(
        F.count(F.lit(1)).alias("wins"), F.count_distinct("driverId").alias("winners"))


def circuit_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per circuit: races held, first and last season, distinct race winners."""
    races = raw(spark, raw_dir, "races")
    held = races.groupBy(F.col("circuitId").alias("circuit_id")).agg(
        F.count(F.lit(1)).alias("races_held"), F.min("year").alias("first_year"),
        F.max("year").alias("last_year"))
    winners = (stored_results_raw(spark, raw_dir).where(F.col("position") == 1)
               .join(races.select("raceId", F.col("circuitId").alias("circuit_id")), "raceId")
               .groupBy("circuit_id").agg(F.count_distinct("driverId").alias("distinct_winners")))
    circuits = raw(spark, raw_dir, "circuits").select(
        F.col("circuitId").alias("circuit_id"), F.col("name").alias("circuit_name"))
    return held.join(winners, "circuit_id", "left").join(circuits, "circuit_id", "left").select(
        "circuit_id", "circuit_name", "races_held", "first_year", "last_year",
        F.coalesce("distinct_winners", F.lit(0)).alias("distinct_winners"))


def driver_team_spells(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Runs of consecutive seasons a driver entered for the same team."""
    seasons = _with_season(spark, raw_dir).select("driverId", "constructorId", "race_year").distinct()
    w = Window.partitionBy("driverId", "constructorId").orderBy("race_year")
    islands = seasons.withColumn("island", F.col("race_year") - F.row_number().over(w))
    return islands.groupBy("driverId", "constructorId", "island").agg(
        F.min("race_year").alias("first_year"), F.max("race_year").alias("last_year")).select(
        F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"),
        "first_year", "last_year", (F.col("last_year") - F.col("first_year") + 1).alias("seasons"))


def constructor_reliability(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per season and team: entries, retirements ('R') and the retirement share."""
    totals = _with_season(spark, raw_dir).groupBy(
        "race_year", F.col("constructorId").alias("constructor_id")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("positionText") == "R", 1)).alias("retirements"))
    return totals.withColumn("retirement_rate", safe_ratio("retirements", "entries"))


def driver_age_at_first_win(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each winner's first winning race (by date, then race id) and age in days that day.

    The first win per driver is a min over (date, race id): an aggregate
    that combines map-side, not a sort of the driver's whole career.
    """
    first = _with_season(spark, raw_dir).where(F.col("position") == 1).groupBy("driverId").agg(
        F.min(F.struct("race_date", "raceId")).alias("first"))
    dob = raw(spark, raw_dir, "drivers").select("driverId", "dob")
    race_date = F.to_date(F.try_to_timestamp(F.col("first.race_date"), F.lit("yyyy-MM-dd")))
    return first.join(dob, "driverId", "left").select(
        F.col("driverId").alias("driver_id"), F.col("first.raceId").alias("race_id"),
        race_date.alias("race_date"), F.datediff(race_date, F.col("dob")).alias("age_days"))


def season_calendar(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every race with season, round, date, name, circuit name and country, in date order."""
    circuits = raw(spark, raw_dir, "circuits").select(
        "circuitId", F.col("name").alias("circuit_name"), "country")
    return raw(spark, raw_dir, "races").join(circuits, "circuitId", "left").select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "round",
        F.col("date").alias("race_date"), F.col("name").alias("race_name"),
        "circuit_name", "country").orderBy("race_date", "race_id")


def championship_clinch_race(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For each season's champion, the race after which no rival could catch them on points.

    After race k (races in date order, then race id), the champion has
    clinched when their points so far exceed the best rival's points so far
    plus the points still available: the most points any entry scored in
    each remaining race of the season.  The clinch race is the first such
    race.  A season whose top spot is shared has no clinch race (NULL).

    Running totals are per (driver, season) windows; rival bests and points
    still available are per-season windows over one row per race, so no
    season's entries are gathered into one task.
    """
    rows = _with_season(spark, raw_dir).select(
        "race_year", "raceId", "race_date", F.col("driverId").alias("driver_id"), "points")
    races = rows.groupBy("race_year", "raceId", "race_date").agg(
        F.coalesce(F.max("points"), F.lit(0.0)).alias("race_max"))
    in_season = Window.partitionBy("race_year").orderBy("race_date", "raceId")
    races = races.select(
        "race_year", "raceId", "race_date", "race_max",
        F.row_number().over(in_season).alias("race_no"),
        (F.sum("race_max").over(Window.partitionBy("race_year")) - F.sum("race_max").over(
            in_season.rowsBetween(Window.unboundedPreceding, Window.currentRow))).alias("still_available"),
        (F.count(F.lit(1)).over(Window.partitionBy("race_year")) - F.row_number().over(in_season))
        .alias("races_remaining"),
    )
    to_date = rows.select(
        "race_year", "raceId", "driver_id",
        F.sum("points").over(Window.partitionBy("driver_id", "race_year").orderBy("race_date", "raceId")
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("to_date"))
    champions = season_driver_standings(spark, raw_dir).where(F.col("standing") == 1).select(
        "race_year", "driver_id", F.col("points").alias("final_points"))
    shared = champions.groupBy("race_year").agg((F.count(F.lit(1)) > 1).alias("shared"))
    rivals = to_date.join(champions, ["race_year", "driver_id"], "left_anti").groupBy(
        "race_year", "raceId").agg(F.max("to_date").alias("rival_at_race"))
    champ_rows = to_date.join(champions.select("race_year", "driver_id"), ["race_year", "driver_id"])
    timeline = (races.join(champions, "race_year")
                .join(champ_rows, ["race_year", "driver_id", "raceId"], "left")
                .join(rivals, ["race_year", "raceId"], "left"))
    so_far = Window.partitionBy("race_year", "driver_id").orderBy("race_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    timeline = timeline.select(
        "race_year", "driver_id", "raceId", "race_no", "races_remaining", "final_points",
        F.coalesce(F.max("to_date").over(so_far), F.lit(0.0)).alias("champion_points"),
        F.coalesce(F.max("rival_at_race").over(so_far), F.lit(0.0)).alias("best_rival_points"),
        "still_available",
    )
    clinched = timeline.where(
        F.col("champion_points") > F.col("best_rival_points") + F.col("still_available"))
    first = clinched.groupBy("race_year", "driver_id").agg(F.min(F.struct(
        "race_no", "raceId", "races_remaining", "champion_points", "best_rival_points")).alias("c"))
    return (champions.join(shared, "race_year").join(first, ["race_year", "driver_id"], "left")
            .select("race_year", "driver_id",
                    F.when(~F.col("shared"), F.col("c.raceId")).alias("clinch_race_id"),
                    F.when(~F.col("shared"), F.col("c.race_no")).cast("int").alias("clinch_race_no"),
                    F.when(~F.col("shared"), F.col("c.races_remaining")).cast("int").alias("races_remaining"),
                    F.when(~F.col("shared"), F.col("c.champion_points")).alias("points_at_clinch"),
                    F.when(~F.col("shared"), F.col("c.best_rival_points")).alias("best_rival_points"),
                    "final_points"))


def retirement_risk_by_lap(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per season, the risk of retiring on each lap and the share of cars still running after it (Kaplan-Meier).

    A retired entry drops out on the lap after its last; any other one is
    known to have lasted its laps and no more, so it leaves the count without a retirement.
    """
    retired = (F.col("positionText") == "R").cast("int")
    entries = stored_results_raw(spark, raw_dir).join(race_years(spark, raw_dir), "raceId")
    per_lap = entries.groupBy("race_year", (F.col("laps").cast("bigint") + retired).alias("lap")).agg(
        F.count("*").alias("ended"), F.sum(retired).alias("retirements"))
    later = Window.partitionBy("race_year").orderBy(F.desc("lap"))
    risks = per_lap.withColumn("at_risk", F.sum("ended").over(later)).where("retirements > 0") \
        .withColumn("risk", F.col("retirements") / F.col("at_risk"))
    return risks.select("race_year", "lap", "at_risk", "retirements", "risk",
                        F.product(1 - F.col("risk")).over(Window.partitionBy("race_year").orderBy("lap")).alias("still_running"))
