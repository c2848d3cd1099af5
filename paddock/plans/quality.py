"""Checks on the raw feeds before and around the loads.

Schema checks compare file metadata only.  Defect counts are single-pass
aggregations over the feed (map-side combined), with orphan checks as
joins against the distinct key sets of the referenced tables.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.functions.racing import is_missing_text, start_is_valid
from paddock.operators.running import running_totals
from paddock.plans.loads import RACES, RESULT_UPDATES, RESULTS, prepare
from paddock.session import new_work_dir
from paddock.sources.raw import RAW_SCHEMAS, RAW_TABLES, found_columns, read_raw
from paddock.sources.tables import StoredTable

log = logging.getLogger(__name__)

SCHEMA_CHECK = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("expected_type", T.StringType()),
    T.StructField("found_type", T.StringType()),
    T.StructField("ok", T.BooleanType()),
])


def schema_differences(spark: SparkSession, raw_dir: str, file_format: str = "parquet") -> list[tuple]:
    """Declared against found columns of the nine raw feeds (file footers or header lines only)."""
    rows = []
    for table in RAW_TABLES:
        declared = {f.name: f.dataType.simpleString() for f in RAW_SCHEMAS[table].fields}
        found = found_columns(spark, raw_dir, table, file_format)
        for name, expected in declared.items():
            actual = found.get(name)
            rows.append((table, name, expected, actual, actual == expected))
        for name, actual in found.items():
            if name not in declared:
                rows.append((table, name, None, actual, False))
    return rows


def raw_schema_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per declared or found column of each raw feed, with ``ok`` when types agree."""
    return spark.createDataFrame(schema_differences(spark, raw_dir), SCHEMA_CHECK)


class RawSchemaMismatch(RuntimeError):
    pass


def assert_raw_schemas(spark: SparkSession, raw_dir: str, file_format: str = "parquet") -> None:
    """Stop all loads when any raw feed column is missing, extra or of another type."""
    bad = [r for r in schema_differences(spark, raw_dir, file_format) if not r[4]]
    if bad:
        raise RawSchemaMismatch(f"raw feeds differ from their declared schemas: {bad}")


def _keys(df: DataFrame, col: str, alias: str) -> DataFrame:
    return df.select(F.col(col).alias(alias)).where(F.col(alias).isNotNull()).distinct().withColumn(
        f"{alias}_known", F.lit(True))


QUALITY_CHECKS = ("rows", "repeated_rows", "null_race_id", "null_driver_id", "repeated_pairs",
                  "orphan_race", "orphan_driver", "orphan_constructor", "bad_position")


def count_if(cond: F.Column) -> F.Column:
    return F.count(F.when(cond, 1))


def results_quality_report(spark: SparkSession, raw_dir: str, file_format: str = "parquet") -> DataFrame:
    """Counts of the known defects of the raw results feed, one row per check."""
    results = read_raw(spark, raw_dir, "results", file_format)
    pair_ids = (results.where(F.col("raceId").isNotNull() & F.col("driverId").isNotNull())
                .groupBy("raceId", "driverId").agg(F.count_distinct("resultId").alias("ids"))
                .where(F.col("ids") >= 2).select("raceId", "driverId", F.lit(True).alias("reissued")))
    flagged = (results
               .join(_keys(read_raw(spark, raw_dir, "races", file_format), "raceId", "race_key"),
                     F.col("raceId") == F.col("race_key"), "left")
               .join(_keys(read_raw(spark, raw_dir, "drivers", file_format), "driverId", "driver_key"),
                     F.col("driverId") == F.col("driver_key"), "left")
               .join(_keys(read_raw(spark, raw_dir, "constructors", file_format), "constructorId", "team_key"),
                     F.col("constructorId") == F.col("team_key"), "left")
               .join(pair_ids, ["raceId", "driverId"], "left"))
    totals = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("raceId").isNull()).alias("null_race_id"),
        count_if(F.col("driverId").isNull()).alias("null_driver_id"),
        count_if(F.col("reissued")).alias("repeated_pairs"),
        count_if(F.col("raceId").isNotNull() & F.col("race_key_known").isNull()).alias("orphan_race"),
        count_if(F.col("driverId").isNotNull() & F.col("driver_key_known").isNull()).alias("orphan_driver"),
        count_if(F.col("constructorId").isNotNull() & F.col("team_key_known").isNull())
        .alias("orphan_constructor"),
        count_if(F.col("position") < 1).alias("bad_position"),
    )
    copies = results.groupBy(*results.columns).agg(F.count(F.lit(1)).alias("n"))
    repeated = copies.agg((F.sum("n") - F.count(F.lit(1))).alias("failing_rows")).select(
        F.lit("repeated_rows").alias("check_name"),
        F.coalesce(F.col("failing_rows"), F.lit(0)).cast("bigint").alias("failing_rows"))
    long_form = totals.select(F.expr(
        "stack(8, 'rows', rows, 'null_race_id', null_race_id, 'null_driver_id', null_driver_id, "
        "'repeated_pairs', repeated_pairs, 'orphan_race', orphan_race, 'orphan_driver', orphan_driver, "
        "'orphan_constructor', orphan_constructor, 'bad_position', bad_position) "
        "AS (check_name, failing_rows)"))
    return long_form.unionByName(repeated)


class QualityLimitExceeded(RuntimeError):
    pass


def enforce_limits(report: DataFrame, limits: Mapping[str, int], on_excess: str = "fail") -> list[tuple]:
    """Compare a quality report (nine rows) with per-check limits.

    Returns the checks over their limit; with ``on_excess="fail"`` raises
    :class:`QualityLimitExceeded` instead, with ``"warn"`` logs them.
    """
    over = [(r.check_name, r.failing_rows, limits[r.check_name]) for r in report.collect()
            if r.check_name in limits and r.failing_rows > limits[r.check_name]]
    if over and on_excess == "fail":
        raise QualityLimitExceeded(f"results feed defects over their limits: {over}")
    for check, count, limit in over:
        log.warning("results feed: %s = %d exceeds limit %d", check, count, limit)
    return over


# Every id column that refers to another table: (source table, column, target table, target column).
REFERENCES = (
    ("results", "raceId", "races", "raceId"),
    ("result_updates", "raceId", "races", "raceId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("result_updates", "driverId", "drivers", "driverId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("result_updates", "constructorId", "constructors", "constructorId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
    ("races", "circuitId", "circuits", "circuitId"),
)


def orphan_references(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per reference: rows and distinct values that point at nothing (NULL is not an orphan).

    Values are pre-aggregated per distinct value before the anti-join, so a
    hot id (driver 1) travels as one row with its count.
    """
    parts = []
    for source, column, target, target_col in REFERENCES:
        values = (read_raw(spark, raw_dir, source).where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n")))
        known = read_raw(spark, raw_dir, target).select(F.col(target_col).alias("v"))
        orphans = values.join(known, "v", "left_anti")
        parts.append(orphans.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_values"),
        ).select(F.lit(source).alias("source_table"), F.lit(column).alias("source_column"),
                 F.lit(target).alias("target_table"), "orphan_rows", "orphan_values"))
    return reduce(DataFrame.unionByName, parts)


def repeated_result_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Race and driver pairs carried under more than one result id, and the id a load keeps."""
    rows = read_raw(spark, raw_dir, "results").where(
        F.col("raceId").isNotNull() & F.col("driverId").isNotNull() & F.col("resultId").isNotNull())
    ids = rows.groupBy("raceId", "driverId").agg(F.array_sort(F.collect_set("resultId")).alias("result_ids"))
    return ids.where(F.size("result_ids") >= 2).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "result_ids",
        F.col("result_ids")[0].alias("kept_result_id"))


# White space for name matching: every Unicode space separator and control white space.
WHITE_SPACE = r"[\s\p{Z}]"


def plain_name(name: F.Column) -> F.Column:
    """A name with outer white space removed, inner runs made one space, lower-cased."""
    trimmed = F.regexp_replace(name, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
    return F.lower(F.regexp_replace(trimmed, rf"{WHITE_SPACE}+", " "))


def name_key(forename: str, surname: str) -> F.Column:
    """Full name, plain."""
    return plain_name(F.concat(F.col(forename), F.lit(" "), F.col(surname)))


def driver_namesakes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Different driver ids sharing a full name once case and stray white space are ignored."""
    drivers = read_raw(spark, raw_dir, "drivers").where(
        F.col("forename").isNotNull() & F.col("surname").isNotNull())
    keyed = drivers.select(name_key("forename", "surname").alias("name_key"), "driverId")
    groups = keyed.groupBy("name_key").agg(F.array_sort(F.collect_set("driverId")).alias("driver_ids"))
    return groups.where(F.size("driver_ids") >= 2).select(
        "name_key", "driver_ids", F.size("driver_ids").cast("bigint").alias("drivers"))


def one_mistake_apart(names: DataFrame) -> DataFrame:
    """Pairs of different ``names(kind, name, ids)`` of one kind that a single typing mistake turns into each other.

    A mistake adds, drops or replaces a character, or swaps two neighbours.  Two such
    names are equal once a character is left out of one or both, so only names that share
    such a shortened form are compared.
    """
    places = F.when(F.length("name") > 0, F.sequence(F.lit(1), F.length("name"))).otherwise(F.array().cast("array<int>"))
    shortened = F.transform(places, lambda at: F.concat(F.expr("name").substr(F.lit(1), at - 1), F.expr("name").substr(at + 1, F.length("name"))))
    forms = names.withColumn("form", F.explode(F.array_distinct(F.concat(F.array("name"), shortened))))
    a, b = (forms.select("kind", "form", F.col("name").alias(f"name_{side}"), F.col("ids").alias(f"ids_{side}")) for side in "ab")
    pairs = a.join(b, ["kind", "form"]).where("name_a < name_b").drop("form").distinct()
    swapped = F.expr("""length(name_a) = length(name_b) AND length(name_a) > 1 AND exists(sequence(1, length(name_a) - 1), at -> name_b =
        concat(left(name_a, at - 1), substr(name_a, at + 1, 1), substr(name_a, at, 1), substr(name_a, at + 2)))""")
    return pairs.where((F.levenshtein("name_a", "name_b") == 1) | swapped).select("kind", "name_a", "name_b", "ids_a", "ids_b")


def misspelt_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Driver names and team names that differ by one typing mistake, with the ids that carry them."""
    drivers = read_raw(spark, raw_dir, "drivers").select(
        F.lit("driver").alias("kind"), name_key("forename", "surname").alias("name"), F.col("driverId").alias("id"))
    teams = read_raw(spark, raw_dir, "constructors").select(
        F.lit("team").alias("kind"), plain_name(F.col("name")).alias("name"), F.col("constructorId").alias("id"))
    names = drivers.union(teams).where(F.col("name").isNotNull()).groupBy("kind", "name").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    return one_mistake_apart(names)


def distribution_gaps(first: DataFrame, second: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The largest gap between the cumulative shares of each column's values in two tables (Kolmogorov-Smirnov test).

    NULL comes before all values, NaN after them.  ``shifted`` tells whether equally distributed columns would
    have such a gap in fewer than one of a hundred cases.  Without rows on one side the gap is NULL.
    """
    slots = {"string": "text", "float": "real", "double": "real"}

    def value(name: str) -> F.Column:
        slot = slots.get(first.schema[name].dataType.simpleString(), "whole")
        return F.struct(F.lit(name).alias("column_name"), F.col(name).isNotNull().alias("filled"),
                        *(F.col(name).cast(kind).alias(s) if s == slot else F.lit(None).cast(kind).alias(s)
                          for s, kind in (("whole", "bigint"), ("real", "double"), ("text", "string"))))

    sides = [rows.select(F.inline(F.array(*map(value, columns)))).withColumn("first", F.lit(at)).withColumn("second", F.lit(1 - at))
             for rows, at in ((first, 1), (second, 0))]
    key = ["column_name", "filled", "whole", "real", "text"]
    counts = sides[0].union(sides[1]).groupBy(*key).agg(F.sum("first").alias("first"), F.sum("second").alias("second"))
    n, m = first.count(), second.count()
    # Every column before this one adds 1 to both shares.
    gap = F.abs(F.try_divide(F.col("first"), F.lit(n)) - F.try_divide(F.col("second"), F.lit(m)))
    limit = 1.628 * ((n + m) / (n * m)) ** 0.5 if n and m else 0.0
    return running_totals(counts, key, ["first", "second"]).groupBy("column_name").agg(F.max(gap).alias("max_gap")) \
        .withColumn("shifted", F.col("max_gap") > limit)


def delivery_shift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Columns whose values are distributed differently in the later results delivery than in the results so far."""
    results, updates = (read_raw(spark, raw_dir, name).distinct() for name in ("results", "result_updates"))
    return distribution_gaps(results, updates, [c for c in results.columns if c not in ("resultId", "raceId")])


def result_update_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each correction of the later delivery next to the stored place, text and points."""
    stored = prepare(RESULTS, read_raw(spark, raw_dir, "results")).select(
        "result_id", "race_id", F.col("position").alias("old_position"),
        F.col("position_text").alias("old_position_text"), F.col("points").alias("old_points"))
    updates = prepare(RESULT_UPDATES, read_raw(spark, raw_dir, "result_updates")).select(
        "result_id", "race_id", F.col("position").alias("new_position"),
        F.col("position_text").alias("new_position_text"), F.col("points").alias("new_points"))
    joined = stored.join(updates, ["result_id", "race_id"])
    changed = reduce(lambda a, b: a | b, [
        ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in ("position", "position_text", "points")])
    return joined.select("result_id", "race_id", "old_position", "new_position", "old_position_text",
                         "new_position_text", "old_points", "new_points", changed.alias("changed"))


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("race_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("time", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def split_race_starts(races: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw race rows whose start reads as a timestamp, and the others with a reason."""
    valid = start_is_valid("date", "time")
    passing = races.where(valid)
    failing = races.where(~valid).select(
        F.col("raceId").alias("race_id"), "date", "time",
        F.when(is_missing_text("date") | is_missing_text("time"), F.lit("missing"))
        .otherwise(F.lit("malformed")).alias("reason"))
    return passing, failing


def load_races_with_quarantine(spark: SparkSession, raw_dir: str, processed_root: str,
                               quarantine_root: str) -> tuple[StoredTable, StoredTable]:
    """Load the races that pass the start check; set the others aside with a reason."""
    passing, failing = split_race_starts(read_raw(spark, raw_dir, "races"))
    loaded = prepare(RACES, passing)
    races = StoredTable(f"{processed_root}/races", loaded.schema, RACES.partition_by)
    races.overwrite(loaded)
    quarantine = StoredTable(f"{quarantine_root}/races_quarantine", QUARANTINE_SCHEMA)
    quarantine.overwrite(failing)
    return races, quarantine


def race_start_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load races, setting aside every race whose start cannot be read; return the set-aside rows."""
    root = new_work_dir(spark, "races-quarantine")
    _, quarantine = load_races_with_quarantine(spark, raw_dir, f"{root}/processed", f"{root}/quarantine")
    return quarantine.read(spark)


def column_profile(tables: dict[str, DataFrame], leave_out: tuple[str, ...] = ("ingestion_date",)) -> DataFrame:
    """Filled rows and distinct values of every column of each table."""
    profiles = []
    for name, rows in tables.items():
        columns = [c for c in rows.columns if c not in leave_out]
        counts = rows.agg(*[F.struct(F.lit(c).alias("column_name"), F.count(c).alias("filled_rows"),
                                     F.count_distinct(c).alias("distinct_values")).alias(c) for c in columns])
        profiles.append(counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*columns))))
    return reduce(DataFrame.unionByName, profiles)
