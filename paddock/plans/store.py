"""Running the feed loads against a store of processed tables.

A store is a folder with one sub-folder per processed table.  Dimension
loads replace their table; fact loads upsert into a table partitioned by
race, reading and rewriting only the folders of the races that the batch touches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paddock.operators.merge import MATCHES, check_no_conflicts, first_load_rows, merge_dealt_rows, merge_rows
from paddock.plans.loads import DEFAULT_SOURCE, RESULT_UPDATES, RESULTS, SPECS, LoadSpec, prepare
from paddock.session import new_work_dir
from paddock.sources.raw import RAW_SCHEMAS, read_raw
from paddock.sources.tables import StoredTable


def processed_schema(spark: SparkSession, spec: LoadSpec):
    """The stored schema of a spec's table (planned over an empty frame; runs no job)."""
    empty = spark.createDataFrame([], RAW_SCHEMAS[spec.raw])
    return prepare(spec, empty, DEFAULT_SOURCE, dt.datetime(2000, 1, 1)).schema


def table_for(spark: SparkSession, root: str, spec: LoadSpec) -> StoredTable:
    return StoredTable(f"{root.rstrip('/')}/{spec.table}", processed_schema(spark, spec), spec.partition_by, spec.together, spec.folders)


def name_tables(spark: SparkSession, root: str) -> None:
    """Make the processed tables under ``root`` readable by name, as views of this session."""
    for name, spec in SPECS.items():
        table = table_for(spark, root, spec)
        if table.exists(spark):
            table.read(spark).createOrReplaceTempView(name)


def touched_partitions(target: DataFrame, source: DataFrame, part: str) -> DataFrame:
    """Target rows in the partitions the source names (the NULL partition included).

    The range of the batch's partition values filters both sides, so the file
    scan skips partitions outside it and Spark can prune the others at run time.
    """
    span = source.agg(F.min(part).alias("low"), F.max(part).alias("high"),
                      F.count_if(F.col(part).isNull()).alias("nulls")).first()
    within = F.col(part).between(F.lit(span.low), F.lit(span.high))
    touched = source.where(within).select(F.col(part).alias("__part")).distinct()
    rows = target.where(within)
    rows = rows.join(touched, F.col(part) == F.col("__part"), "left_semi")
    return rows.union(target.where(F.col(part).isNull())) if span.nulls else rows


def upsert(
    table: StoredTable,
    source: DataFrame,
    keys: Sequence[str],
    update: Mapping[str, Column] | None = None,
    insert: Mapping[str, Column] | None = None,
    matched_condition: Column | None = None,
    null_safe: bool = False,
    run_id: str | None = None,
    before_publish: Callable[[], None] | None = None,
    repeats: bool = False,
) -> None:
    """Merge ``source`` into a stored table.  With ``repeats``, its exact repeats count once.

    * Missing table: the insert expressions over every source row become
      the table (the first load checks nothing, as a merge into an empty
      table would find no match).
    * Partitioned table: only the folders of the partitions named by the source
      (NULL included) are read, merged and rewritten; the others keep their files.
      If the partition column is not among the keys, so are those that hold
      a row which the source matches.
    * Otherwise the whole table is merged and replaced.

    A target row matched by two source rows fails the merge before anything
    is replaced.
    """
    spark = source.sparkSession
    if not table.exists(spark):
        dealt = repeats and table.together > 1 and insert is None
        if repeats:
            source = table.by_folder(source).distinct() if dealt else source.distinct()
        rows = source if dealt else first_load_rows(source, table.columns, insert)
        table.overwrite(rows, run_id=run_id, before_publish=before_publish, dealt=dealt)
        return
    table = table.as_written(spark)
    if table.together > 1 and table.partition_by in keys and all(source.schema[k].dataType == table.schema[k].dataType for k in keys):
        _upsert_folders(table, source, keys, update, insert, matched_condition, null_safe, run_id, before_publish, repeats)
        return
    # The batch is read up to three times (partition list, conflict check,
    # merge); keep it (memory, spilling to disk) for the length of the merge.
    source = (source.distinct() if repeats else source).persist()
    try:
        target = table.read_folders(spark)
        part = table.folder_column
        if part is not None:
            named = table.with_folder(source).select(part)
            if table.partition_by not in keys:
                wanted = source.select(*(F.col(k).alias(f"__{k}") for k in keys))
                match = [F.col(k).eqNullSafe(F.col(f"__{k}")) if null_safe else F.col(k) == F.col(f"__{k}") for k in keys]
                named = named.union(target.join(wanted, match, "left_semi").select(part))
            target = touched_partitions(target, named, part).select(*table.columns)
        check_no_conflicts(target, source, keys, null_safe)
        merged = merge_rows(target, source, keys, update, insert, matched_condition, null_safe)
        if before_publish is not None:
            before_publish()
        if part is not None:
            table.overwrite_folders(merged, run_id)
        else:
            table.overwrite(merged, run_id=run_id)
    finally:
        source.unpersist()


def _upsert_folders(table: StoredTable, source: DataFrame, keys: Sequence[str], update, insert, matched_condition,
                    null_safe: bool, run_id: str | None, before_publish: Callable[[], None] | None, repeats: bool) -> None:
    """Merge where neighbouring partition values share folders: both sides are shuffled once, by folder, and written from there.

    Conflicts are counted while the merged rows are staged, and looked up only if there are any.
    """
    spark, folder = source.sparkSession, table.folder_column
    touched = [row[0] for row in table.with_folder(source).select(folder).distinct().collect()]
    within = F.col(folder).isin([f for f in touched if f is not None])
    target = table.read_folders(spark).where(within | F.col(folder).isNull() if None in touched else within)
    new = table.by_folder(source)
    if repeats:
        new = new.distinct()
    conflicts = Observation()
    merged = merge_dealt_rows(table.by_folder(target), new, keys, folder, update, insert, matched_condition, null_safe) \
        .observe(conflicts, F.count_if(F.col(MATCHES) > 1).alias("rows"))

    def check() -> None:
        if conflicts.get.get("rows"):
            check_no_conflicts(target, source.distinct() if repeats else source, keys, null_safe)
        if before_publish is not None:
            before_publish()

    table.overwrite_folders(merged, run_id, before_publish=check, dealt=True)


def run_load(
    spark: SparkSession,
    spec: LoadSpec,
    raw_dir: str,
    root: str,
    tag: str = DEFAULT_SOURCE,
    now: dt.datetime | None = None,
    run_id: str | None = None,
    before_publish: Callable[[], None] | None = None,
    file_format: str = "parquet",
) -> StoredTable:
    """Run one load: read the raw feed with its declared schema, prepare, write."""
    now = now or dt.datetime.now()
    rows = prepare(spec, read_raw(spark, raw_dir, spec.raw, file_format), tag, now)
    table = table_for(spark, root, spec)
    if spec.write in ("overwrite", "overwrite_partitioned"):
        table.overwrite(rows, run_id=run_id, before_publish=before_publish)
    elif spec.write == "upsert":
        upsert(table, rows, spec.merge_keys, run_id=run_id, before_publish=before_publish)
    else:
        raise ValueError(f"unknown write mode {spec.write!r}")
    return table


def _load_into_new_store(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    root = new_work_dir(spark, f"processed-{table}")
    return run_load(spark, SPECS[table], raw_dir, root).read(spark)


def ingest_circuits(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load circuits into a fresh store (whole-table overwrite); return the stored table."""
    return _load_into_new_store(spark, raw_dir, "circuits")


def ingest_races(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load races, partitioned by season, into a fresh store; return the stored table."""
    return _load_into_new_store(spark, raw_dir, "races")


def ingest_constructors(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load constructors into a fresh store (whole-table overwrite); return the stored table."""
    return _load_into_new_store(spark, raw_dir, "constructors")


def ingest_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load drivers, with their full names, into a fresh store; return the stored table."""
    return _load_into_new_store(spark, raw_dir, "drivers")


def ingest_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First load of results: one row per race and driver, upserted into a race-partitioned table."""
    return _load_into_new_store(spark, raw_dir, "results")


def ingest_pit_stops(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First load of pit stops into a race-partitioned table (every row kept); return it."""
    return _load_into_new_store(spark, raw_dir, "pit_stops")


def ingest_lap_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First load of lap times into a race-partitioned table (every row kept); return it."""
    return _load_into_new_store(spark, raw_dir, "lap_times")


def ingest_qualifying(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First load of qualifying into a race-partitioned table (every row kept); return it."""
    return _load_into_new_store(spark, raw_dir, "qualifying")


def apply_result_updates_into(spark: SparkSession, raw_dir: str, root: str,
                              tag: str = DEFAULT_SOURCE) -> StoredTable:
    """Merge the later results delivery into the stored results table under ``root``."""
    return run_load(spark, RESULT_UPDATES, raw_dir, root, tag)


def apply_result_updates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load results, then merge the later delivery into them; return the whole table."""
    root = new_work_dir(spark, "processed-updates")
    run_load(spark, RESULTS, raw_dir, root)
    return apply_result_updates_into(spark, raw_dir, root).read(spark)


def results_partition_overwrite(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replace only the race partitions present in the later delivery; return the whole table."""
    root = new_work_dir(spark, "processed-partitions")
    table = run_load(spark, RESULTS, raw_dir, root)
    batch = prepare(RESULT_UPDATES, read_raw(spark, raw_dir, "result_updates"))
    table.overwrite_partitions(batch)
    return table.read(spark)


def distinct_result_race_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct race ids of the results feed (NULL included): the partitions a batch touches."""
    return read_raw(spark, raw_dir, "results").select(F.col("raceId").alias("race_id")).distinct()

